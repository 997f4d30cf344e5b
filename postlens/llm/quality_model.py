"""Quality classifier learned from trusted positives and unlabelled web text.

Nobody labels bad text here: the classifier sees documents known to be good and a
sample of the web, which holds good and bad ones. It minimises the non-negative
unbiased risk, which infers the loss on bad texts from the loss on all texts less the
share of good ones. That share, the class prior, is estimated from the data first.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm.common import words
from postlens.llm.toxicity import list_rows

HIDDEN = 12
STEPS = 500
SAMPLE = 8000  # trusted documents at most, and as many unlabelled ones


def text_features(text: Column) -> Column:
    """What the classifier sees of a text: an array of numbers about its form."""
    whole = F.coalesce(text, F.lit(""))
    tokens = words(whole)
    n = F.greatest(F.size(tokens), F.lit(1))
    chars = F.greatest(F.length(whole), F.lit(1))
    count = lambda signs: F.length(whole) - F.length(F.translate(whole, signs, ""))
    lines = F.split(whole, "\n")
    return F.array(
        F.log1p(F.size(tokens).cast("double")),
        F.log1p(10 * count("#*$%&<>") / n),
        F.log1p(10 * count("|") / n),
        F.log1p(10 * count("!?") / n),
        count("ABCDEFGHIJKLMNOPQRSTUVWXYZ") / chars,
        count("0123456789") / chars,
        F.log1p(chars / n),
        F.size(F.array_distinct(tokens)) / n,
        F.size(F.array_distinct(lines)) / F.size(lines),
        count(".,") / n,
    )


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class PositiveUnlabelledClassifier:
    """A network with one hidden layer over scaled features."""

    def __init__(self, features: np.ndarray, seed: int = 1):
        random = np.random.default_rng(seed)
        self.mean, self.scale = features.mean(axis=0), features.std(axis=0) + 1e-3
        self.weights = [random.normal(0, 0.4, (features.shape[1], HIDDEN)), np.zeros(HIDDEN),
                        random.normal(0, 0.4, HIDDEN), np.zeros(1)]

    def _forward(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        x = np.clip((features - self.mean) / self.scale, -6, 6)
        hidden = np.tanh(x @ self.weights[0] + self.weights[1])
        return x, hidden, hidden @ self.weights[2] + self.weights[3]

    def score(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self._forward(features)[2])

    def fit(self, positive: np.ndarray, unlabelled: np.ndarray, prior: float) -> None:
        """Minimise the non-negative risk with the sigmoid loss by Adam.

        The risk is ``prior * loss(positive as good)`` plus the loss of bad texts,
        ``loss(unlabelled as bad) - prior * loss(positive as bad)``. Once that difference
        is negative the model has begun to fit the sample, and the step goes back up it.
        """
        both = np.vstack([positive, unlabelled])
        n = len(positive)
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in self.weights]
        for step in range(1, STEPS + 1):
            x, hidden, out = self._forward(both)
            good = _sigmoid(out)
            slope = good * (1 - good)
            bad_risk = good[n:].mean() - prior * good[:n].mean()
            as_bad = np.concatenate([-prior * slope[:n] / n, slope[n:] / len(unlabelled)])
            as_good = np.concatenate([-prior * slope[:n] / n, np.zeros(len(unlabelled))])
            back = as_good + as_bad if bad_risk >= 0 else -as_bad
            inner = back[:, None] * self.weights[2] * (1 - hidden ** 2)
            gradients = [x.T @ inner, inner.sum(axis=0), hidden.T @ back, back.sum(keepdims=True)]
            for weight, gradient, (m, v) in zip(self.weights, gradients, moments):
                m += 0.1 * (gradient - m)
                v += 0.01 * (gradient ** 2 - v)
                weight -= 0.02 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)


def estimate_prior(positive: np.ndarray, reach: Callable[[np.ndarray], np.ndarray]) -> float:
    """Share of good texts among all, from their scores by any fair model.

    ``reach`` tells which share of all texts scores at least each of some thresholds. Above
    a high enough score there are only good texts, so all texts are there ``prior`` times
    as frequent as the positives. Lower thresholds add bad texts and raise the ratio; the
    least ratio is the estimate.
    """
    # A little lower, since scores of equal texts may differ in the last digits.
    thresholds = np.quantile(positive, np.linspace(0.02, 0.7, 35)) - 1e-9
    ratios = reach(thresholds) / [(positive >= t).mean() for t in thresholds]
    return float(np.clip(min(ratios), 0.05, 0.98))


def fit_classifier(positive: np.ndarray, unlabelled: np.ndarray,
                   reach: Callable[[PositiveUnlabelledClassifier, np.ndarray], np.ndarray]) -> PositiveUnlabelledClassifier:
    """Estimate the prior with a first model that takes half as the prior, then fit the final one.

    ``reach`` tells which share of all texts a model scores at least at each of some
    thresholds. Without positives or unlabelled texts the model is left untrained and
    scores 0.5.
    """
    width = max(positive.shape[-1], unlabelled.shape[-1])
    if not len(positive) or not len(unlabelled):
        model = PositiveUnlabelledClassifier(np.zeros((1, width)))
        model.weights[2][:] = 0
        return model
    first = PositiveUnlabelledClassifier(unlabelled)
    first.fit(positive, unlabelled, 0.5)
    prior = estimate_prior(first.score(positive), lambda thresholds: reach(first, thresholds))
    model = PositiveUnlabelledClassifier(unlabelled)
    model.fit(positive, unlabelled, prior)
    return model


def fit_quality(docs: DataFrame, trusted: DataFrame, sample: int = SAMPLE) -> PositiveUnlabelledClassifier:
    """Fit on at most ``sample`` documents whose ``doc_id`` is in ``trusted`` and ``sample`` others.

    Both samples are chosen by a hash of the id, so they are the same in every run. The
    class prior comes from the scores of all documents.
    """
    def reach(model: PositiveUnlabelledClassifier, thresholds: np.ndarray) -> np.ndarray:
        reached = [F.avg((F.col("score") >= float(t)).cast("int")) for t in thresholds]
        return np.array(score_quality(docs.select("text"), model).agg(*reached).first())

    draw = F.xxhash64("doc_id")
    good = trusted.select("doc_id").orderBy(draw).limit(sample)
    web = docs.select("doc_id").orderBy(F.xxhash64(F.lit(1), "doc_id")).limit(sample)
    # At most twice ``sample`` ids.
    chosen = good.withColumn("_good", F.lit(True)).unionByName(web.withColumn("_good", F.lit(False)))
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("_good", "doc_id", text_features(F.col("text")).alias("features"))
            .toArrow().sort_by([("_good", "ascending"), ("doc_id", "ascending")]))
    features = np.array(rows["features"].to_pylist(), float).reshape(len(rows), -1 if len(rows) else 1)
    good = rows["_good"].to_numpy()
    return fit_classifier(features[good], features[~good], reach)


def score_quality(docs: DataFrame, model: PositiveUnlabelledClassifier) -> DataFrame:
    """Add ``score``, from 0 to 1, for each whole text; null counts as an empty text."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(features: pa.Array) -> pa.Array:
        rows = list_rows(features)
        return pa.array(sent.value.score(np.vstack(rows)) if rows else np.empty(0))

    return docs.withColumn("score", score(text_features(F.col("text"))))
