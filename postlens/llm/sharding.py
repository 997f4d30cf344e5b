"""Deal documents into shards of nearly equal bytes with one exchange.

Every document gets a 63-bit key: the upper bits come from its text, the lower bits
from its id. Shards are ranges of keys, so a shard is a random mix of the corpus and
equal texts lie next to each other, yet a text that fills a third of the corpus can
still be cut between two of its copies.

The boundaries come from a histogram sort. Each round sends candidate keys to all
partitions, which count the exact bytes and rows below each candidate; the counts
narrow the range of every boundary until it is within tolerance or no row is left to
decide about. Only counts travel in a round, never rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.llm.common import stored

LAST_KEY = (1 << 63) - 1
TOLERANCE = 0.001  # of a shard's bytes
PROBES = 16  # candidate keys per open boundary and round


def order_key(text: Column, row_id: Column) -> Column:
    """A non-negative key that sorts equal texts together, then by id."""
    of_text = F.shiftrightunsigned(F.xxhash64(text), 28)
    of_row = F.shiftrightunsigned(F.xxhash64(row_id), 37)
    return F.shiftleft(of_text, 27).bitwiseOR(of_row)


def histogram(keys: DataFrame, probes: np.ndarray) -> np.ndarray:
    """What lies between neighbouring probes, over all rows of ``keys`` (``_key``, ``_bytes``).

    One row per cell from the first with rows on: bytes, rows, least key, greatest key.
    Cell ``i`` holds the keys from probe ``i - 1`` up to, but without, probe ``i``.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            order = np.argsort(batch["_key"].to_numpy())
            key, size = batch["_key"].to_numpy()[order], batch["_bytes"].to_numpy()[order]
            cell, first, rows = np.unique(np.searchsorted(probes, key, side="right"), return_index=True, return_counts=True)
            if len(cell):
                columns = cell, np.add.reduceat(size, first), rows, key[first], key[first + rows - 1]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["cell", "bytes", "rows", "least", "most"])

    cells = keys.mapInArrow(count, "cell long, bytes long, rows long, least long, most long").groupBy("cell").agg(
        F.sum("bytes"), F.sum("rows"), F.min("least"), F.max("most"))
    # At most one row of five numbers per probe.
    return np.array(sorted(map(tuple, cells.collect())), np.int64).reshape(-1, 5)[:, 1:]


def find_splitters(keys: DataFrame, parts: int, tolerance: float) -> tuple[np.ndarray, np.ndarray]:
    """``parts - 1`` keys that cut the bytes into equal parts, and the rows below each.

    ``tolerance`` is the part of an equal shard of bytes that a boundary may be off. A
    boundary that falls inside one row, or among rows with the same key, takes the
    nearer side.
    """
    probes = np.empty(0, np.int64)
    splitters, rows_below = np.zeros(parts - 1, np.int64), np.zeros(parts - 1, np.int64)
    waiting = list(range(parts - 1))
    while waiting:
        cells = histogram(keys, probes)
        if not len(cells):
            break
        bytes_up_to, rows_up_to = cells[:, 0].cumsum(), cells[:, 1].cumsum()
        asked: set[int] = set()
        for j in list(waiting):
            goal = int(bytes_up_to[-1]) * (j + 1) / parts
            at = int(np.searchsorted(bytes_up_to, goal))  # the cell in which the goal is reached
            size, rows, least, most = map(int, cells[at])
            before, after = goal - (int(bytes_up_to[at]) - size), int(bytes_up_to[at]) - goal
            if min(before, after) <= tolerance * bytes_up_to[-1] / parts or least == most:
                up = after < before
                splitters[j] = most + 1 if up else least
                rows_below[j] = rows_up_to[at] - (0 if up else rows)
                waiting.remove(j)
                continue
            width = most - least
            guess = least + int(width * (before / size))
            step = max(1, width // rows)  # the usual distance of two rows
            near = [guess + k * step for k in range(-PROBES // 4, PROBES // 4 + 1)]
            even = [least + width * k // (PROBES // 2) for k in range(1, PROBES // 2)]
            # The cell's own limits stay probes, so that the next cells lie within it.
            asked.update({least, min(most + 1, LAST_KEY)}, (min(max(p, least + 1), most) for p in near + even))
        probes = np.array(sorted(asked), np.int64)
    return splitters, rows_below


def shard_documents(docs: DataFrame, shards: int, text: str = "text", row_id: str = "doc_id",
                    tasks_per_shard: int = 6, tolerance: float = TOLERANCE) -> DataFrame:
    """Add ``size``, ``shard`` (from 0) and ``slot`` (position in the shard, gapless from 0).

    ``size`` is the text's UTF-8 bytes plus 16, so null and empty texts count too.
    Shards differ in bytes by the tolerance and by the documents at their boundaries.
    Each shard is exchanged as ``tasks_per_shard`` key ranges, so that no task holds a
    whole shard. An empty table stays empty; columns named like a new one are replaced.
    """
    keyed = (docs.withColumn("size", F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 16)
             .withColumn("_key", order_key(F.col(text), F.col(row_id))))
    keys = stored(keyed.select("_key", F.col("size").alias("_bytes")), "shard-keys")
    parts = shards * tasks_per_shard
    splitters, rows_below = find_splitters(keys, parts, tolerance * tasks_per_shard)
    first_rows = np.array([0, *rows_below])

    @F.arrow_udf("int")
    def part_of(key: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(splitters, key.to_numpy(zero_copy_only=False), side="right").astype(np.int32))

    @F.arrow_udf("long")
    def first_slot(part: pa.Array) -> pa.Array:
        part = part.to_numpy(zero_copy_only=False)
        return pa.array(first_rows[part] - first_rows[part // tasks_per_shard * tasks_per_shard])

    placed = keyed.withColumn("_part", part_of("_key")).repartitionById(parts, F.col("_part"))
    within = F.row_number().over(Window.partitionBy("_part").orderBy("_key", row_id))
    return (placed.withColumn("shard", F.floor(F.col("_part") / tasks_per_shard).cast("int"))
            .withColumn("slot", first_slot("_part") + within - 1)
            .drop("_key", "_part"))
