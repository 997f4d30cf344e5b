"""Group documents whose sets of word shingles are nearly equal.

1. Each document's set gets a fast similarity sketch. In every round all shingles are
   thrown into the sketch's bins, and a bin keeps the smallest value of the first round
   that reached it. If bins are still empty after as many rounds as there are bins, each
   further round fills one bin for certain. Two sketches agree in a bin with the
   probability that is the sets' Jaccard similarity, tightly around its mean.
2. Bands of bins become bucket keys. Equal sets count once. Documents that share a
   bucket are tied to the bucket's smallest id, and connected ties form a cluster:
   links exist only within clusters.
3. Within a cluster the full sets are compared exactly, as one block. Texts from one form
   are often half alike, which makes clusters too large for a block. Those are first split
   by rare shingles: two sets at the threshold always share one of the rarest of each, so
   documents that only share the form part. What is still too large consists of copies of a
   few texts. Its documents meet a few representatives first, and then only documents that
   these left apart from the largest group are compared with all others.
4. Connected links give the final groups.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.llm.common import ASCII_UPPER, join_counted, stored, words
from postlens.llm.toxicity import list_rows

BAND_ROWS = 8
MISSED = 1e-5  # chance that two documents exactly at the threshold share no bucket
BLOCK_DOCUMENTS = 800
BLOCK_SHINGLES = 2_000_000
REPRESENTATIVES = 16
COLUMNS_AT_ONCE = 4096
DOCUMENTS_AT_ONCE = 500


def mix(x: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit hash of 64-bit integers (the finaliser of splitmix64)."""
    x = x + np.uint64((0x9E3779B97F4A7C15 * (seed + 1)) % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Distinct shingles of ``width`` words as sorted hashes.

    A text with fewer words is one shingle; a text without words has none.
    """
    words = word_hashes.astype(np.uint64)
    if not len(words):
        return words
    width = min(width, len(words))
    out = mix(words[:len(words) - width + 1], width)
    for k in range(1, width):
        out = mix(out ^ words[k:len(words) - width + 1 + k], k)
    return np.unique(out)


def similarity_sketches(sets: list[np.ndarray], bins: int) -> np.ndarray:
    """Fast similarity sketches of non-empty sets, one row of ``bins`` values per set."""
    out = np.full(len(sets) * bins, np.uint64(2 ** 64 - 1))
    lengths = np.array([len(s) for s in sets], np.int64)
    items = np.concatenate([*sets, np.empty(0, np.uint64)])
    owner = np.repeat(np.arange(len(sets)), lengths)
    for turn in range(2 * bins):
        if not len(items):
            break
        hashed = mix(items, turn)
        if turn < bins:
            place = ((hashed >> np.uint64(40)) * np.uint64(bins) >> np.uint64(24)).astype(np.int64)
        else:
            place = np.full(len(items), turn - bins)
        value = (np.uint64(turn) << np.uint64(40)) | (hashed & np.uint64((1 << 40) - 1))
        np.minimum.at(out, owner * bins + place, value)
        full = (out.reshape(-1, bins) < np.uint64(2 ** 64 - 1)).all(axis=1)
        open_items = ~full[owner]
        items, owner = items[open_items], owner[open_items]
    return out.reshape(-1, bins)


def bucket_keys(sets: list[np.ndarray], bands: int) -> np.ndarray:
    """For each non-empty set, a key for every band of its sketch."""
    bins = similarity_sketches(sets, bands * BAND_ROWS).reshape(len(sets), bands, BAND_ROWS)
    keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), bins.shape[:2])
    for k in range(BAND_ROWS):
        keys = mix(keys ^ bins[:, :, k], k)
    return keys


def band_count(percent: int) -> int:
    """Bands needed to miss a pair at the threshold with a chance of at most ``MISSED``."""
    return math.ceil(math.log(MISSED) / math.log(1 - (percent / 100) ** BAND_ROWS))


def word_hashes(text: Column) -> Column:
    """A hash of each word of a text, with A-Z as a-z."""
    return F.transform(words(F.translate(text, ASCII_UPPER, ASCII_UPPER.lower())), lambda w: F.xxhash64(w))


def list_column(rows: list[np.ndarray]) -> pa.ListArray:
    """Arrays of 64-bit values as an ``array<long>`` column."""
    ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*rows, np.empty(0, np.uint64)]).view(np.int64)))


def signatures(docs: DataFrame, row_id: str, text: str, width: int, percent: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, a digest of the whole set and its bucket keys."""
    bands = band_count(percent)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), DOCUMENTS_AT_ONCE):
                part = batch.slice(first, DOCUMENTS_AT_ONCE)
                sets = [shingle_set(h, width) for h in list_rows(part["hashes"])]
                keys = iter(bucket_keys([s for s in sets if len(s)], bands))
                yield pa.RecordBatch.from_arrays([
                    part["doc_id"], pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                    list_column([next(keys) if len(s) else s for s in sets])],
                    ["doc_id", "n_shingles", "digest", "buckets"])

    hashed = docs.select(F.col(row_id).alias("doc_id"), word_hashes(F.col(text)).alias("hashes"))
    return hashed.mapInArrow(sign, "doc_id long, n_shingles long, digest binary, buckets array<long>")


def connected(links: DataFrame) -> DataFrame:
    """Smallest reachable id of every id in ``links`` (``a``, ``b``): ``id``, ``least``.

    Alternates two steps: every id ties itself and its smaller neighbours to the smallest
    of them, then its larger neighbours to the smallest id around it. This ends when every
    id either has larger neighbours only or a single smaller one, the smallest of its group.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links")
    while True:
        ends = F.array(F.struct(F.col("a").alias("id"), F.col("b").alias("smaller")), F.struct(F.col("b").alias("id"), F.lit(None).cast("long").alias("smaller")))
        unsettled = (links.select(F.inline(ends)).groupBy("id")
                     .agg(F.min("smaller").alias("least"), F.max("smaller").alias("most"), F.bool_or(F.isnull("smaller")).alias("has_larger"))
                     .where("least < most OR least IS NOT NULL AND has_larger"))
        if not unsettled.count():
            return links.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("least"))
        least = F.min("b").over(Window.partitionBy("a"))
        tied = (links.repartition("a").distinct().select("a", "b", least.alias("least"))
                .select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b")).where("a > b"))
        lower = tied.groupBy(F.col("a").alias("b")).agg(F.min("b").alias("_lower"))
        links = stored(tied.join(lower, "b", "left").select("a", F.coalesce("_lower", "b").alias("b")), "links")


def links_in_block(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Pairs that tie each document of a block to the smallest id that its links reach, two columns.

    Intersections are counted exactly, as products of a matrix of documents and shingles,
    a few thousand shingles at a time. Shingles of a single document cannot meet.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts[column] > 1
    owner, column = owner[shared], column[shared]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], np.unique(column[order], return_inverse=True)[1]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS_AT_ONCE):
        a, b = np.searchsorted(column, [first, first + COLUMNS_AT_ONCE])
        held = np.zeros((len(sets), COLUMNS_AT_ONCE), np.float32)
        held[owner[a:b], column[a:b] - first] = 1
        common += held @ held.T
    common = common.astype(np.int64)
    linked = 100 * common >= percent * (sizes[:, None] + sizes - common)
    waiting, found = set(range(len(sets))), []
    while waiting:
        front = [waiting.pop()]
        group = list(front)
        while front:
            near = [j for j in linked[front.pop()].nonzero()[0].tolist() if j in waiting]
            waiting.difference_update(near)
            front += near
            group += near
        least = ids[group].min()
        found += [(i, least) for i in ids[group] if i != least]
    return np.array(found, np.int64).reshape(-1, 2)


def clusters_by_key(keyed: DataFrame) -> DataFrame:
    """``id`` and ``cluster`` of all ids that share a key with another one; ``keyed`` has ``id`` and ``key``."""
    shared = keyed.groupBy("key").agg(F.min("id").alias("b"), F.max("id").alias("most")).where("b <> most")
    tied = connected(keyed.join(shared, "key").where("id <> b").select(F.col("id").alias("a"), "b"))
    return tied.unionByName(tied.select(F.col("least").alias("id"), "least").distinct()).withColumnRenamed("least", "cluster")


def parts_needed(n: Column, shingles: Column) -> Column:
    """Into how many parts ``n`` documents are dealt so that two parts make one block."""
    return F.greatest(F.ceil(2 * n / BLOCK_DOCUMENTS), F.ceil(2 * shingles / BLOCK_SHINGLES)).cast("int")


def with_parts(clusters: DataFrame) -> DataFrame:
    """Add to ``id``, ``cluster`` and ``n_shingles`` the cluster's ``parts``: 1 if all of it fits into a block."""
    totals = clusters.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("_shingles"))
    rows = clusters.agg(F.count(F.lit(1))).first()[0]
    parts = parts_needed(F.col("n"), F.col("_shingles"))
    return (join_counted(clusters, totals, ["cluster"], rows)
            .select("id", "cluster", "n_shingles", F.when(parts <= 2, 1).otherwise(parts).alias("parts")))


def links_in_blocks(blocks: DataFrame, percent: int) -> DataFrame:
    """Confirmed links ``a``, ``b`` within each ``cluster`` and ``block``, from ``id`` and ``shingles``."""
    def compare(block: pa.Table) -> pa.Table:
        found = links_in_block(block["id"].to_numpy(), list_rows(block["shingles"]), percent)
        return pa.table({"a": found[:, 0], "b": found[:, 1]})

    return (blocks.select("cluster", F.col("block").cast("long").alias("block"), "id", "shingles")
            .groupBy("cluster", "block").applyInArrow(compare, "a long, b long"))


def rare_shingle_clusters(sets: DataFrame, percent: int) -> DataFrame:
    """Split clusters: ``id`` and ``cluster`` of documents tied by shingles that are rare in their old cluster.

    A set of n shingles shares at least ``percent`` hundredths of them with every set it is
    linked to. So if all sets are sorted alike, rarest shingles first, linked sets have one in
    common before the rest is too short. A shingle that no other document has ties nothing.
    """
    n = F.size("shingles")
    first = n - F.floor((percent * n + 99) / 100) + 1
    each = sets.select("id", "cluster", F.xxhash64("id", "shingles").alias("_set"), n.alias("_size"), first.alias("_first"),
                       F.explode("shingles").alias("shingle"))
    counts = stored(each.groupBy("cluster", "shingle").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "shingle-counts")
    total = sets.agg(F.sum(n)).first()[0]
    common = (join_counted(each, counts, ["cluster", "shingle"], total)
              .groupBy("id", "cluster", "_set", "_size", "_first")
              .agg(F.array_sort(F.collect_set(F.struct("n", "shingle"))).alias("_shared")))
    left = F.greatest(F.col("_first") - (F.col("_size") - F.size("_shared")), F.lit(0)).cast("int")
    rare = common.select("id", "cluster", F.explode(F.slice("_shared", F.lit(1), left)).alias("_rare"))
    return clusters_by_key(stored(rare.select("id", F.xxhash64("cluster", "_rare.shingle").alias("key")), "rare-shingles"))


def links_by_representatives(sets: DataFrame, percent: int) -> DataFrame:
    """Links in clusters too large for a block, from ``id``, ``cluster``, ``parts`` and ``shingles``.

    The first pass deals a cluster into parts, and each part also gets the representatives.
    Documents in the largest group that this finds need no comparison with each other. The
    second pass deals them and the rest into parts of their own, and every part of the rest
    meets all other parts.
    """
    own = F.pmod(F.xxhash64("id"), F.col("parts"))
    turn = F.pmod(F.xxhash64(F.lit("turn"), "id"), F.lit(REPRESENTATIVES))
    chosen = sets.groupBy("cluster", turn.alias("_turn")).agg(F.min("id").alias("id")).select("cluster", "id")
    copies = (sets.join(chosen, ["cluster", "id"], "left_semi").withColumn("_own", own)
              .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts").cast("long") - 1)))
              .where("block <> _own").drop("_own"))
    near = stored(links_in_blocks(sets.withColumn("block", own).unionByName(copies), percent), "links")

    groups = connected(near).withColumnRenamed("least", "_group")
    facts = stored(sets.select("id", "cluster", F.size("shingles").alias("n_shingles")).join(groups, "id", "left")
                   .withColumn("_group", F.coalesce("_group", "id")), "groups")
    sizes = facts.groupBy("cluster", "_group").agg(F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("_shingles"))
    largest = sizes.groupBy("cluster").agg(F.max(F.struct("n", "_group", "_shingles")).alias("_most"), F.sum("n").alias("_n"),
                                           F.sum("_shingles").alias("_all"))
    dealt = largest.where("_n > _most.n").select(
        "cluster", F.col("_n").alias("n"), F.col("_most._group").alias("_largest"),
        parts_needed(F.col("_most.n"), F.col("_most._shingles")).alias("_main"),
        parts_needed(F.col("_n") - F.col("_most.n"), F.col("_all") - F.col("_most._shingles")).alias("_rest"))
    placed = join_counted(facts, dealt, ["cluster"], facts.agg(F.count(F.lit(1))).first()[0])
    apart = F.col("_group") != F.col("_largest")
    part = F.when(apart, F.pmod(F.xxhash64("id"), F.col("_rest"))).otherwise(F.col("_rest") + F.pmod(F.xxhash64("id"), F.col("_main")))
    partners = F.sequence(F.lit(0).cast("long"), F.when(apart, F.col("_rest") + F.col("_main")).otherwise(F.col("_rest")).cast("long") - 1)
    meets = F.transform(F.array_except(partners, F.array("_part")),
                        lambda k: F.least("_part", k) * (F.col("_rest") + F.col("_main")) + F.greatest("_part", k))
    blocks = placed.withColumn("_part", part.cast("long")).select("id", "cluster", meets.alias("_blocks")).distinct()
    left = sets.join(blocks, ["cluster", "id"]).withColumn("block", F.explode("_blocks"))
    return near.unionByName(links_in_blocks(left, percent))


def confirmed_links(docs: DataFrame, clusters: DataFrame, row_id: str, text: str, width: int, percent: int) -> DataFrame:
    """Links between different sets, confirmed on the full sets: ``a``, ``b``.

    ``clusters`` has ``id``, ``cluster`` and ``n_shingles``.
    """
    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(h, width) for h in list_rows(batch["hashes"])]
            yield pa.RecordBatch.from_arrays([batch["id"], batch["cluster"], batch["parts"], list_column(sets)],
                                             ["id", "cluster", "parts", "shingles"])

    # Clusters have no size bound, so the join shuffles at every size instead of broadcasting small ones.
    texts = (docs.select(F.col(row_id).alias("id"), F.col(text).alias("text")).join(with_parts(clusters).hint("merge"), "id")
             .select("id", "cluster", "parts", word_hashes(F.col("text")).alias("hashes")))
    sets = stored(texts.mapInArrow(shingle, "id long, cluster long, parts int, shingles array<long>"), "sets")
    whole = lambda df: links_in_blocks(df.where("parts = 1").withColumn("block", F.lit(0)), percent)
    large = sets.where("parts > 1")
    if large.isEmpty():
        return whole(sets)
    split = rare_shingle_clusters(large, percent)
    sized = with_parts(stored(large.select("id", F.size("shingles").alias("n_shingles")).join(split, "id"), "clusters"))
    narrow = stored(large.select("id", "shingles").join(sized.drop("n_shingles").distinct(), "id"), "sets")
    links, still_large = whole(sets).unionByName(whole(narrow)), narrow.where("parts > 1")
    return links if still_large.isEmpty() else links.unionByName(links_by_representatives(still_large, percent))


def near_duplicates(docs: DataFrame, row_id: str = "doc_id", text: str = "text", width: int = 5,
                    percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Two documents are linked if their shingle sets share at least ``percent`` hundredths of
    their union; a component is what links connect, named by its smallest id. Texts
    without words, null included, are linked with nothing. Rows that repeat an id give a
    row each and share its links.
    """
    signed = stored(signatures(docs, row_id, text, width, percent), "signatures")
    filled = signed.where("n_shingles > 0")
    firsts = stored(filled.groupBy("digest").agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("n")), "distinct-sets")
    reps = filled.join(firsts, ["digest", "doc_id"], "left_semi").select(F.col("doc_id").alias("id"), F.explode("buckets").alias("key"))
    sizes = filled.groupBy(F.col("doc_id").alias("id")).agg(F.max("n_shingles").alias("n_shingles"))
    groups = connected(confirmed_links(docs, stored(clusters_by_key(reps).join(sizes, "id"), "clusters"), row_id, text, width, percent))
    # Equal sets share their first document's group.
    named = (firsts.withColumnRenamed("doc_id", "id").join(groups, "id", "left")
             .select("digest", "n", F.coalesce("least", "id").alias("component_id")))
    alike = join_counted(filled.select("doc_id", "n_shingles", "digest"), named, ["digest"], filled.count())
    columns = ["doc_id", "n_shingles", "component_id"]
    return alike.select(columns).unionByName(signed.where("n_shingles = 0").withColumn("component_id", F.col("doc_id")).select(columns))
