"""Exact top-k search by inner product with a KD-tree in every shard.

Each tree splits its vectors at the median of the widest dimension and keeps a tight
bounding box per node. No vector in a box can score more against a query than the
box's best corner, so a best-first search opens the most promising node next and stops
when no open node can reach the k-th best score so far.

A query first searches the shard that it was dealt to. The k-th score found there goes
with it to all other shards, which can then skip most of their nodes at once. Queries
meet shards in blocks, so neither side is held whole by a task.
"""

from __future__ import annotations

from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.llm.common import stored

SHARD_ROWS = 16_384
BLOCK_QUERIES = 4_096
LEAF_ROWS = 128
HITS = "query_id long, vec_id long, score long"


def scaled_vector(vector: Column, factor: int = 64) -> Column:
    """``floor(factor * x)`` of every component; null if the vector, a component or its value is not finite."""
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")) & ~F.isnan(x))
    return F.when(vector.isNotNull() & usable, F.transform(vector, lambda x: F.floor(x.cast("double") * factor).cast("long")))


class BoxTree:
    """A KD-tree over integer vectors, kept as the boxes of its nodes."""

    def __init__(self, vectors: np.ndarray, leaf_rows: int = LEAF_ROWS):
        self.vectors = vectors
        self.order = np.arange(len(vectors))
        self.children: list[tuple[int, int] | None] = []
        self.slices: list[tuple[int, int]] = []
        low, high = [], []
        waiting = [(0, len(vectors), -1)]
        links: dict[int, list[int]] = {}
        while waiting:
            start, end, parent = waiting.pop()
            node = len(self.slices)
            links.setdefault(parent, []).append(node)
            rows = vectors[self.order[start:end]]
            low.append(rows.min(axis=0))
            high.append(rows.max(axis=0))
            self.slices.append((start, end))
            widest = int((high[-1] - low[-1]).argmax()) if rows.shape[1] else 0
            if end - start > leaf_rows and rows.shape[1] and high[-1][widest] > low[-1][widest]:
                middle = (end - start) // 2
                self.order[start:end] = self.order[start:end][np.argpartition(rows[:, widest], middle)]
                waiting += [(start, start + middle, node), (start + middle, end, node)]
        self.children = [tuple(links[n]) if n in links else None for n in range(len(self.slices))]
        self.low, self.high = np.array(low), np.array(high)

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """For each query and node, the most that a vector in the node's box can score."""
        return np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T

    def search(self, query: np.ndarray, own: int, ids: np.ndarray, bound: np.ndarray, k: int,
               least: int | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores that may be among the query's ``k`` best, given that ``least`` is
        already reached ``k`` times elsewhere. Ties go to smaller ids."""
        found_ids, found = np.empty(0, np.int64), np.empty(0, np.int64)
        kth = least
        queue = [(-bound[0], 0)]
        while queue and (kth is None or -queue[0][0] >= kth):
            _, node = heappop(queue)
            if self.children[node]:
                for child in self.children[node]:
                    if kth is None or bound[child] >= kth:
                        heappush(queue, (-bound[child], child))
                continue
            rows = self.order[slice(*self.slices[node])]
            scores = self.vectors[rows] @ query
            keep = ids[rows] != own
            if kth is not None:
                keep &= scores >= kth
            found_ids = np.concatenate([found_ids, ids[rows[keep]]])
            found = np.concatenate([found, scores[keep]])
            if len(found) > k:
                best = np.lexsort((found_ids, -found))[:k]
                found_ids, found = found_ids[best], found[best]
            if len(found) == k:
                kth = max(int(found.min()), least) if least is not None else int(found.min())
        return found_ids, found


def _matrix(rows: pa.Table) -> np.ndarray:
    """Vectors of one length as a matrix that multiplies exactly: float64 while every
    product of two rows stays below 2^53, else 64-bit integers."""
    column = rows["vector"].combine_chunks()
    column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
    matrix = column.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)
    small = not matrix.size or np.abs(matrix.astype(float)).max() ** 2 * matrix.shape[1] < 2 ** 52
    return matrix.astype(np.float64) if small else matrix


def _search_group(k: int):
    """Search one shard for one block of queries."""
    def search(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        out = [np.empty((3, 0), np.int64)]
        if len(vectors) and len(queries):
            base, wanted = _matrix(vectors), _matrix(queries)
            if base.dtype != wanted.dtype:
                base, wanted = base.astype(np.int64), wanted.astype(np.int64)
            tree, ids = BoxTree(base), vectors["vec_id"].to_numpy()
            bounds = tree.bounds(wanted)
            for query, own, bound, least in zip(wanted, queries["vec_id"].to_numpy(), bounds, queries["least"].to_pylist()):
                hits, scores = tree.search(query, own, ids, bound, k, least)
                out.append(np.stack([np.full(len(hits), own), hits, scores.astype(np.int64)]))
        query_ids, hits, scores = np.hstack(out)
        return pa.table({"query_id": query_ids, "vec_id": hits, "score": scores})

    return search


def _best(hits: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return hits.withColumn("rank", rank).where(F.col("rank") <= k)


def search_top_k(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` highest inner products of each query with all other rows.

    ``vectors`` has ``vec_id`` and ``vector`` (integers). Rows with a null in either take
    no part. A row is never its own candidate, nor are rows that repeat its id. Vectors of
    another length than the query's are no candidates. Returns ``query_id``, ``rank`` from
    1, ``vec_id`` and ``score``, with ties to the smaller id; fewer than ``k`` rows where
    there are fewer candidates, and none for an empty table. Every score must fit 64 bits.
    """
    usable = vectors.dropna(subset=["vec_id", "vector"]).select(
        "vec_id", "vector", F.size("vector").alias("length"), is_query.alias("_query"))
    usable = stored(usable, "vectors")
    rows, queries = usable.agg(F.count(F.lit(1)), F.count_if("_query")).first()
    shards, blocks = max(1, -(-rows // SHARD_ROWS)), max(1, -(-queries // BLOCK_QUERIES))
    dealt = usable.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))
    base = dealt.select("vec_id", "vector", "length", "shard")
    # Aliases tell the queries' columns from those of the vectors that they meet.
    asked = (dealt.where("_query").select(*[F.col(c).alias(c) for c in base.columns])
             .withColumn("block", F.pmod(F.xxhash64(F.lit(1), "vec_id"), F.lit(blocks)).cast("int")))

    # At home: a shard's own queries.
    keys = ["length", "shard"]
    home = (base.groupBy(keys).cogroup(asked.withColumn("least", F.lit(None).cast("long")).groupBy(keys))
            .applyInArrow(_search_group(k), HITS))
    home = stored(home, "home-hits")
    if shards == 1:
        return _best(home, k).select("query_id", "rank", "vec_id", "score")

    # Abroad: all other shards, with the k-th score from home.
    reached = (_best(home, k).where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("least")))
    travelling = (asked.join(reached, "vec_id", "left")
                  .withColumn("to", F.explode(F.array_except(F.sequence(F.lit(0), F.lit(shards - 1)), F.array("shard"))))
                  .select("vec_id", "vector", "length", F.col("to").alias("shard"), "block", "least"))
    copies = base.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    keys = ["length", "shard", "block"]
    abroad = copies.groupBy(keys).cogroup(travelling.groupBy(keys)).applyInArrow(_search_group(k), HITS)
    return _best(home.unionByName(abroad), k).select("query_id", "rank", "vec_id", "score")
