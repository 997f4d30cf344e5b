"""Convolutional text classifier for toxicity, trained on all labelled texts.

A word is looked up by two hashes, one of the whole word and one of its beginning, so
that inflected and unseen forms of a known stem still count. The sum of the two
embeddings goes through filters over one, two and three neighbouring words; each
filter keeps its maximum over the whole text, and a logistic layer turns the maxima
into a score. Thresholds are then calibrated for each language on texts held back from
training.

In every epoch copies of the common model train on a part of the labelled texts each, and
the mean of what they changed gives the next common model.
"""

from __future__ import annotations

from collections.abc import Iterator
from copy import deepcopy

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.common import stored

HASHES = 1 << 22
WORD_START = 4  # characters of a word's beginning
WIDTHS = (1, 2, 3)  # words that a filter spans
FILTERS = 8  # of each width
SIZE = 8  # of an embedding
LARGEST_CHUNK = 20_000  # words scored at once, unless one text is longer
PART = 5000  # labelled texts at most that one copy of the model trains on before the copies are averaged
FIXED_POINT = 1 << 32  # changes are added up as integers, so that their order does not matter
EPOCHS = 6
THRESHOLD = 0.3  # before any text is known
USUAL_TEXTS = 40  # how many texts of a language outweigh the threshold of all


def word_hashes(text: Column) -> Column:
    """Two hashes per word, in turn: the word and its beginning. Words are runs of letters."""
    tokens = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}]+"), "")
    slot = lambda kind, part: F.pmod(F.xxhash64(F.lit(kind), part), F.lit(HASHES)).cast("int")
    return F.flatten(F.transform(tokens, lambda w: F.array(slot(0, w), slot(1, F.substring(w, 1, WORD_START)))))


class ConvolutionalClassifier:
    """Embeddings of the hashes seen in training (all others are zero), filters and output layer."""

    def __init__(self, known: np.ndarray, rate: float = 0.5, seed: int = 1):
        random = np.random.default_rng(seed)
        self.known = known
        self.embeddings = random.normal(0, 0.02, (len(known) + 1, SIZE)).astype(np.float32)
        self.embeddings[0] = 0
        self.filters = [random.normal(0, 0.2, (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS]
        for filters in self.filters:  # the first dimension starts as evidence for toxicity
            filters[:, 0] = np.abs(filters[:, 0]) + 0.5
        self.bias = np.zeros(len(WIDTHS) * FILTERS, np.float32)
        self.output = np.full(len(self.bias), 0.1, np.float32)
        self.offset = float(np.log(rate / (1 - rate)))
        self.usual_threshold = THRESHOLD
        self.thresholds: dict[str | None, float] = {}

    def rows(self, hashes: np.ndarray) -> np.ndarray:
        """Embedding row of each hash; 0 for those not seen in training. ``known`` is sorted."""
        if not len(self.known):
            return np.zeros(len(hashes), np.int32)
        place = np.searchsorted(self.known, hashes)
        place[place == len(self.known)] = 0
        return np.where(self.known[place] == hashes, place + 1, 0).astype(np.int32)

    @property
    def parameters(self) -> np.ndarray:
        """All that is learned, in rows of ``SIZE`` numbers: the embeddings, then the layers."""
        layers = np.concatenate([*(f.ravel() for f in self.filters), self.bias, self.output, [self.offset]])
        return np.vstack([self.embeddings, np.pad(layers, (0, -len(layers) % SIZE)).reshape(-1, SIZE)]).astype(np.float32)

    @parameters.setter
    def parameters(self, rows: np.ndarray) -> None:
        n = len(self.embeddings)
        ends = np.cumsum([*(f.size for f in self.filters), len(self.bias), len(self.output), 1])
        *filters, self.bias, self.output, offset, _ = np.split(rows[n:].ravel(), ends)
        self.embeddings, self.offset = rows[:n], float(offset[0])
        self.filters = [new.reshape(old.shape) for new, old in zip(filters, self.filters)]

    def lay_out(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Embedding rows of all words, two per word, and the first word of each text.

        Empty words follow each text, so that no filter sees two texts and every text,
        an empty one too, has a maximum.
        """
        gap = np.full(2 * (max(WIDTHS) - 1), -1, np.int32)  # no word has this hash
        flat = self.rows(np.concatenate([x for text in texts for x in (text, gap)]))
        lengths = [(len(text) + len(gap)) // 2 for text in texts]
        return flat.reshape(-1, 2), np.cumsum([0, *lengths[:-1]])

    def responses(self, x: np.ndarray) -> list[np.ndarray]:
        """Each filter's response at the last word that it spans."""
        out = []
        for width, filters in zip(WIDTHS, self.filters):
            y = x @ filters[0]
            for k in range(1, width):
                y[k:] += x[:-k] @ filters[k]
            out.append(y)
        return out

    def logits(self, peaks: np.ndarray) -> np.ndarray:
        return np.clip(np.maximum(peaks + self.bias, 0) @ self.output + self.offset, -30, 30)

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        """Scores from 0 to 1 of texts given as their word hashes."""
        out, part, size = [np.empty(0)], [], 0
        for i, text in enumerate(texts):
            part.append(text)
            size += len(text) // 2
            if size >= LARGEST_CHUNK or i == len(texts) - 1:
                rows, starts = self.lay_out(part)
                x = self.embeddings[rows[:, 0]] + self.embeddings[rows[:, 1]]
                peaks = np.hstack([np.maximum.reduceat(y, starts, axis=0) for y in self.responses(x)])
                out.append(1 / (1 + np.exp(-self.logits(peaks))))
                part, size = [], 0
        return np.concatenate(out)

    def learn(self, texts: list[np.ndarray], labels: np.ndarray, step: float) -> None:
        """One step down the gradient of the mean log loss over a few texts."""
        rows, starts = self.lay_out(texts)
        x = self.embeddings[rows].sum(axis=1)
        ends = np.append(starts[1:], len(x))
        responses = self.responses(x)
        at = np.stack([np.hstack([a + y[a:b].argmax(axis=0) for y in responses]) for a, b in zip(starts, ends)])
        peaks = np.hstack([y[at[:, f * FILTERS:(f + 1) * FILTERS], np.arange(FILTERS)] for f, y in enumerate(responses)])
        error = (1 / (1 + np.exp(-self.logits(peaks))) - labels) / len(labels)
        active = np.maximum(peaks + self.bias, 0)
        back = (error[:, None] * self.output * (active > 0)).astype(np.float32)
        self.output -= step * (error @ active)
        self.offset -= step * float(error.sum())
        self.bias -= step * back.sum(axis=0)
        changes = []
        for f, (width, filters) in enumerate(zip(WIDTHS, self.filters)):
            part = slice(f * FILTERS, (f + 1) * FILTERS)
            for k in range(width):
                place = at[:, part] - k
                seen = np.where((place >= starts[:, None])[..., None], x[place], 0)
                changes.append((place.ravel(), (back[:, part, None] * filters[k].T).reshape(-1, SIZE)))
                filters[k] -= step * np.einsum("tf,tfs->sf", back[:, part], seen)
        place = np.concatenate([p for p, _ in changes])
        change = np.concatenate([c for _, c in changes])
        for column in (0, 1):
            np.subtract.at(self.embeddings, rows[place, column], 20 * step * change)
        self.embeddings[0] = 0


def train_on_parts(texts: DataFrame, model: ConvolutionalClassifier, epoch: int, part: int) -> None:
    """Let copies of ``model`` train on up to ``part`` texts each, then add the mean of their changes.

    A parameter's mean is taken over the parts that changed it, so rare words learn as fast as others.
    """
    sent = texts.sparkSession.sparkContext.broadcast(model)
    columns = [f"v{k}" for k in range(SIZE)]

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = sent.value.parameters
        for batch in batches:
            for first in range(0, len(batch), part):
                piece = batch.slice(first, part)
                own = deepcopy(sent.value)
                hashes, labels = list_rows(piece["hashes"]), piece["toxic"].to_numpy().astype(np.float64)
                order = np.random.default_rng(epoch).permutation(len(hashes))
                for i in range(0, len(order), 32):
                    own.learn([hashes[j] for j in order[i:i + 32]], labels[order[i:i + 32]], 0.1 / (1 + epoch))
                change = own.parameters.astype(np.float64) - before
                place = np.flatnonzero(change.any(axis=1))
                fixed = np.rint(change[place] * FIXED_POINT).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(place), *map(pa.array, fixed.T.copy())], ["place", *columns])

    changes = texts.select("toxic", "hashes").mapInArrow(train, ", ".join(f"{c} long" for c in ["place", *columns]))
    mean = changes.groupBy("place").agg(*[(F.sum(c) / F.count(c) / FIXED_POINT).cast("float").alias(c) for c in columns]).toArrow()
    parameters = model.parameters
    parameters[mean["place"].to_numpy()] += np.column_stack([mean[c].to_numpy() for c in columns])
    model.parameters = parameters
    sent.destroy()


def calibrate(scores: np.ndarray, labels: np.ndarray, usual: float, of_clean: float = 1.0, of_toxic: float = 1.0,
              counts: np.ndarray | None = None) -> float:
    """The threshold with the fewest errors, drawn towards ``usual`` where there are few texts.

    An error on a clean text counts ``of_clean`` times, one on a toxic text ``of_toxic`` times.
    Each score stands for as many texts as ``counts`` says, or for one. Of thresholds that are
    equally good the one nearest to ``usual`` counts. It weighs as much as the rarer label has
    texts, and ``usual`` as much as ``USUAL_TEXTS``.
    """
    grid = np.arange(1, 100) / 100
    counts = np.ones(len(scores), np.int64) if counts is None else counts
    clean, toxic = np.where(labels == 0, counts, 0), np.where(labels > 0, counts, 0)
    errors = [of_clean * int(clean[scores >= t].sum()) + of_toxic * int(toxic[scores < t].sum()) for t in grid]
    best = min(zip(errors, np.abs(grid - usual), grid))[2]
    n = min(int(clean.sum()), int(toxic.sum()))
    return float((n * best + USUAL_TEXTS * usual) / (n + USUAL_TEXTS))


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``toxic``, ``lang``, ``held_back`` and ``hashes`` of every labelled document, well mixed.

    Every part gets a mixture of all texts, in an order that is the same in every run.
    Labels grow with the documents, so they are joined by merging, however few they are.
    """
    held_back = F.pmod(F.xxhash64(F.lit("held back"), "doc_id"), F.lit(5)) == 0
    mixed = (docs.select("doc_id", "lang", "text").join(labels.hint("merge"), "doc_id").repartition("doc_id")
             .sortWithinPartitions(F.xxhash64("doc_id"), "text", "toxic"))
    return mixed.select("toxic", "lang", held_back.alias("held_back"), word_hashes(F.col("text")).alias("hashes"))


def fit_toxicity(docs: DataFrame, labels: DataFrame, part: int = PART) -> ConvolutionalClassifier:
    """Fit on all documents that ``labels`` (``doc_id``, ``toxic``) marks; see ``train_on_parts`` for ``part``.

    A fifth of them is held back to calibrate the thresholds. Rows with a null label are left
    out; labels of unknown documents have no effect. Without texts of both labels the score is
    the share of toxic texts, kept between 0.01 and 0.99.
    """
    spark = docs.sparkSession
    labels = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    share = docs.select("doc_id").join(labels, "doc_id").agg(F.avg("toxic")).first()[0]
    rate = float(np.clip(share or 0.0, 0.01, 0.99))
    if not share or share == 1:
        return ConvolutionalClassifier(np.empty(0, np.int64), rate)
    texts = stored(labelled_texts(docs, labels), "labelled-texts")

    # Texts of each label that hold a hash; the log odds are the embeddings' first dimension.
    trained = texts.where("NOT held_back")
    n_texts, n_toxic = trained.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    held = (trained.select("toxic", F.explode(F.array_distinct("hashes")).alias("hash")).groupBy("hash")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("toxic")).where("n > 1").toArrow().sort_by("hash"))
    toxic = held["toxic"].to_numpy()
    clean = held["n"].to_numpy() - toxic
    model = ConvolutionalClassifier(held["hash"].to_numpy(), rate)
    n_toxic = max(1, n_toxic)
    odds = np.log((toxic + 0.1) / (n_toxic + 0.2)) - np.log((clean + 0.1) / (max(0, n_texts - n_toxic) + 0.2))
    model.embeddings[1:, 0] += 0.3 * np.clip(odds, -4, 4)
    for epoch in range(EPOCHS):
        train_on_parts(trained, model, epoch, part)

    # Thresholds are whole hundredths, so the middle of a score's hundredth stands for it.
    score = (F.floor(100 * hashes_score(spark, model, F.col("hashes"))) + 0.5) / 100
    back = texts.where("held_back").groupBy("lang", "toxic", score.alias("score")).agg(F.count(F.lit(1)).alias("n")).toPandas()
    threshold = lambda rows, usual: calibrate(rows["score"].to_numpy(), rows["toxic"].to_numpy(), usual, counts=rows["n"].to_numpy())
    model.usual_threshold = threshold(back, THRESHOLD)
    model.thresholds = {None if lang != lang else lang: threshold(rows, model.usual_threshold)
                        for lang, rows in back.groupby("lang", dropna=False)}
    return model


def list_rows(lists: pa.ListArray | pa.ChunkedArray) -> list[np.ndarray]:
    """The rows of a list column without nulls as numpy arrays."""
    if isinstance(lists, pa.ChunkedArray):
        return [row for chunk in lists.chunks for row in list_rows(chunk)]
    values, offsets = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_numpy()
    return [values[a:b] for a, b in zip(offsets[:-1], offsets[1:])]


def hashes_score(spark: SparkSession, model: ConvolutionalClassifier, hashes: Column) -> Column:
    """Score from 0 to 1 of each text given as its ``word_hashes``."""
    sent = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(hashes: pa.Array) -> pa.Array:
        return pa.array(sent.value.score(list_rows(hashes)))

    return score(hashes)


def toxicity_score(spark: SparkSession, model: ConvolutionalClassifier, text: Column) -> Column:
    """Score from 0 to 1 of each whole text; null and empty ones score as texts without known words."""
    return hashes_score(spark, model, word_hashes(text))


def language_threshold(model: ConvolutionalClassifier, lang: Column) -> Column:
    """The calibrated threshold of a language; the one of all texts for unknown languages."""
    threshold = F.lit(model.usual_threshold)
    for name, value in model.thresholds.items():
        threshold = F.when(lang.eqNullSafe(F.lit(name)), F.lit(value)).otherwise(threshold)
    return threshold


def score_toxicity(docs: DataFrame, model: ConvolutionalClassifier) -> DataFrame:
    """Add ``score`` and ``toxic`` (boolean, by the language's threshold); columns of these names are replaced."""
    return (docs.withColumn("score", toxicity_score(docs.sparkSession, model, F.col("text")))
            .withColumn("toxic", F.col("score") >= language_threshold(model, F.col("lang"))))
