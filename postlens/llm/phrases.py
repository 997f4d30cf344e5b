"""Recurring phrases whose words keep company more often than chance explains.

Phrases grow word by word. A phrase can only recur often enough if the phrase without its
last word does, so each pass over the texts looks for the frequent phrases of one length
and notes which words follow them. The phrases of a pass form double-array tries of
bounded size, which are broadcast one by one. All positions of many texts walk down a
trie at the same time, one word per step; counting the states that they end in counts the
phrases. The sums over all tasks give the phrases of the next length.

Words are told apart by a 64-bit hash of language and word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm.common import ASCII_UPPER, stored
from postlens.operators.ranking import rank_within

TRIE_PHRASES = 400_000
TEXTS_AT_ONCE = 500
BASES_AT_ONCE = 256
BREAK = 0  # stands between pieces and after each text; no phrase crosses it
COUNTS = "phrase long, next long, n long"
# Hashes do not compress, but most are frequent words and fit a large dictionary.
SYMBOL_FILES = {"compression": "zstd", "parquet.dictionary.page.size": str(8 << 20)}


def pieces(text: Column) -> Column:
    """A text's words in order with A-Z as a-z; a full stop stands for each break between pieces."""
    lowered = F.translate(F.coalesce(text, F.lit("")), ASCII_UPPER, ASCII_UPPER.lower())
    return F.array_remove(F.split(F.regexp_replace(lowered, "[.,;:!?\n-\r]+", " . "), "[ \t]+"), "")


class DoubleArrayTrie:
    """Phrases of one length. The child of state ``s`` by code ``c`` is ``base[s] + c`` if ``check`` there is ``s``."""

    def __init__(self, words: np.ndarray, names: np.ndarray):
        self.length = words.shape[1]
        self.vocabulary, codes = np.unique(words, return_inverse=True)
        codes = codes.reshape(words.shape).astype(np.int64) + 1
        self.base = np.zeros(1, np.int64)
        self.check = np.full(len(self.vocabulary) + 2, -1, np.int64)
        state = np.zeros(len(words), np.int64)
        for level in range(self.length):
            edges = np.unique(np.stack([state, codes[:, level]], axis=1), axis=0)
            self._add(edges[:, 0], edges[:, 1])
            state = self.base[state] + codes[:, level]
        self.names = np.zeros(len(self.check), np.int64)
        self.names[state] = names

    def _reserve(self, size: int) -> None:
        if size > len(self.check):
            self.check = np.concatenate([self.check, np.full(size, -1, np.int64)])

    def _add(self, parents: np.ndarray, codes: np.ndarray) -> None:
        """Place the children of one level; ``parents`` are sorted."""
        states, first, counts = np.unique(parents, return_index=True, return_counts=True)
        self.base = np.concatenate([self.base, np.zeros(len(self.check) - len(self.base), np.int64)])
        at = 0
        for k in np.argsort(-counts, kind="stable")[:np.count_nonzero(counts > 1)]:
            own = codes[first[k]:first[k] + counts[k]]
            while states[k]:  # the root's base stays 0
                self._reserve(at + BASES_AT_ONCE + int(own[-1]) + 1)
                bases = np.arange(at, at + BASES_AT_ONCE)
                fits = (self.check[bases[:, None] + own] < 0).all(axis=1)
                if fits.any():
                    at = int(bases[fits.argmax()])
                    break
                at += BASES_AT_ONCE
            self.base[states[k]] = at
            self.check[at + own] = states[k]
            at += 1
        alone = counts == 1
        self._reserve(np.count_nonzero(self.check >= 0) + np.count_nonzero(alone) + 2)
        free = np.flatnonzero(self.check[1:-1] < 0)[:np.count_nonzero(alone)] + 1
        if len(states) == 1 and not states[0]:
            free = codes[first[alone]]
        self.base[states[alone]] = free - codes[first[alone]]
        self.check[free] = states[alone]
        self.base = np.concatenate([self.base, np.zeros(len(self.check) - len(self.base), np.int64)])

    def codes(self, symbols: np.ndarray) -> np.ndarray:
        """The code of each word; 0 for a break or a word that is in no phrase."""
        place = np.searchsorted(self.vocabulary, symbols)
        return np.where(self.vocabulary.take(place, mode="clip") == symbols, place + 1, 0)

    def walk(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The positions where a phrase starts, and the state that each ends in."""
        at, state = np.flatnonzero(codes), np.zeros(1, np.int64)
        for level in range(self.length):
            code = codes[at + level]
            child = self.base[state] + code
            valid = (code > 0) & (self.check.take(child, mode="clip") == state)
            at, state = at[valid], child[valid]
        return at, state


def distinct_pairs(states: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of a state and the word after it, with their counts."""
    known, word = np.unique(words, return_inverse=True)
    pairs, counts = np.unique(states * max(len(known), 1) + word, return_counts=True)
    return pairs // max(len(known), 1), known[pairs % max(len(known), 1)], counts


def phrase_counts(texts: DataFrame, phrases: DataFrame, extend: bool, least: int) -> DataFrame:
    """How often each phrase occurs (``next`` is BREAK) and, with ``extend``, each word after it.

    ``texts`` has ``symbols``, ``phrases`` has ``phrase`` and ``words`` of one length; counts
    below ``least`` are left out. Each trie holds about ``TRIE_PHRASES`` phrases at most, and
    more phrases take more passes. While one trie holds all, a word only counts where the
    phrase without its first word is frequent too, and short codes stand for the words.
    """
    tries = -(-phrases.count() // TRIE_PHRASES)
    counted, whole = texts.sparkSession.createDataFrame([], COUNTS), tries == 1
    rows = lambda *columns: pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["phrase", "next", "n"])
    for k in range(tries):
        block = phrases.where(F.pmod("phrase", F.lit(tries)) == k).select("phrase", "words").toArrow()
        if not len(block):
            continue
        words = block["words"].combine_chunks().flatten().to_numpy().reshape(len(block), -1)
        shared = texts.sparkSession.sparkContext.broadcast(DoubleArrayTrie(words, block["phrase"].to_numpy()))

        def count(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            trie = shared.value
            totals = np.zeros(len(trie.check), np.int64)
            for batch in batches:
                for first in range(0, len(batch), TEXTS_AT_ONCE):
                    symbols = batch["symbols"].slice(first, TEXTS_AT_ONCE).flatten().to_numpy()
                    codes = trie.codes(symbols)
                    at, state = trie.walk(codes)
                    totals += np.bincount(state, minlength=len(totals))
                    if extend:
                        after = (codes if whole else symbols)[at + trie.length]
                        goes_on = np.diff(at, append=-1) == 1 if whole else after != BREAK
                        yield rows(*distinct_pairs(state[goes_on], after[goes_on]))
            seen = np.flatnonzero(totals)
            yield rows(seen, np.full(len(seen), BREAK), totals[seen])

        def named(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            trie = shared.value
            for batch in batches:
                after = batch["next"].to_numpy()
                if whole:
                    after = np.where(after == BREAK, BREAK, trie.vocabulary[after - 1])
                yield rows(trie.names[batch["phrase"].to_numpy()], after, batch["n"])

        sums = texts.select("symbols").mapInArrow(count, COUNTS).groupBy("phrase", "next").agg(F.sum("n").alias("n"))
        counted = counted.unionByName(sums.where(F.col("n") >= least).mapInArrow(named, COUNTS))
    return counted


def frequent_phrases(docs: DataFrame, lang: str = "lang", text: str = "text", longest: int = 5,
                     least: int = 100) -> tuple[DataFrame, DataFrame]:
    """Phrases of 1 to ``longest`` words that occur at least ``least`` times, and each language's word count.

    The phrases have ``lang``, ``words`` (hashes), ``text``, ``length`` and ``a``, how often
    each occurs within a piece of text; overlapping occurrences all count. Documents
    without a language belong to ``und``; empty and null texts have no words.
    """
    docs = docs.select(F.coalesce(lang, F.lit("und")).alias("lang"), pieces(F.col(text)).alias("pieces"))
    symbol = lambda w: F.xxhash64("lang", w)
    symbols = F.transform("pieces", lambda w: F.when(w == ".", BREAK).otherwise(symbol(w)))
    texts = stored(docs.select(F.concat(symbols, F.array(F.lit(BREAK).cast("long"))).alias("symbols")), "symbols", **SYMBOL_FILES)

    words = docs.select("lang", F.explode("pieces").alias("word")).where("word <> '.'")
    words = stored(words.groupBy("lang", "word").agg(F.count(F.lit(1)).alias("a")), "words")
    totals = words.groupBy("lang").agg(F.sum("a").alias("n"))
    words = words.where(F.col("a") >= least).select("lang", "word", symbol(F.col("word")).alias("next"))

    phrases = words.select("lang", F.array("next").alias("words"), F.col("word").alias("text"))
    found = []
    for length in range(1, longest + 1):
        phrases = stored(phrases.withColumn("phrase", F.xxhash64("words")), "phrases")
        counts = stored(phrase_counts(texts, phrases, length < longest, least), "phrase-counts")
        own = counts.where(F.col("next") == BREAK).select("phrase", F.col("n").alias("a"))
        found.append(phrases.join(own, "phrase").withColumn("length", F.lit(length)))
        longer = counts.where(F.col("next") != BREAK).join(phrases, "phrase").join(words.select("next", "word"), "next")
        phrases = longer.select("lang", F.concat("words", F.array("next")).alias("words"), F.concat_ws(" ", "text", "word").alias("text"))
        if phrases.isEmpty():
            break
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    return stored(every, "frequent-phrases"), totals


def collocations(docs: DataFrame, top: int, lang: str = "lang", text: str = "text", longest: int = 5,
                 least: int = 100) -> DataFrame:
    """The ``top`` phrases of each language whose parts meet more often than chance explains.

    A phrase is as strong as its weakest cut into two parts, which occur ``l`` and ``r``
    times: ``score`` is 1000 * a * n / (l * r), rounded down, where ``n`` counts the words of
    the language. A phrase that never occurs outside one longer phrase is left out.
    """
    phrases, totals = frequent_phrases(docs, lang, text, longest, least)
    part = lambda first, length: F.xxhash64(F.slice("words", first, length))
    known = lambda key, count: phrases.select(F.col("phrase").alias(key), F.col("a").alias(count))
    candidates = phrases.where("length > 1")
    longer = (candidates.where("length > 2").select("a", F.explode(F.array(
        part(F.lit(1), F.col("length") - 1), part(F.lit(2), F.col("length") - 1))).alias("phrase"))
        .groupBy("phrase").agg(F.max("a").alias("in_longer")))
    kept = candidates.join(longer, "phrase", "left").where("in_longer is null or in_longer < a")

    cuts = kept.select("*", F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("cut"))
    cuts = (cuts.withColumn("left", part(F.lit(1), F.col("cut"))).withColumn("right", part(F.col("cut") + 1, F.col("length") - F.col("cut")))
            .join(known("left", "l"), "left").join(known("right", "r"), "right").join(totals, "lang"))
    exact = lambda c: f"cast({c} as decimal(38,0))"
    score = F.expr(f"({exact(1000)} * a * n) div ({exact('l')} * r)")
    weakest = cuts.groupBy("phrase").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r", "n", "a", "lang", "text")).alias("s"))
    ranked = rank_within(weakest.select("s.*"), ["lang"], [F.desc("score"), F.desc("a"), F.asc("text")], kind="long")
    return ranked.where(F.col("rank") <= top).select("lang", "rank", F.col("text").alias("phrase"), "a", "l", "r", "n", "score")
