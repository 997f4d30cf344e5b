"""Format conversations for training, with turns that conversations share written once.

Conversations that begin with the same turns share these as a path in a prefix tree. The
tree is laid out depth first in one long stream of text, so each distinct beginning takes
space once. Every segment (one turn) knows where it starts in the stream and which
position its first character has within its conversation. A character may attend to those
before it in its segment and to the intervals of the turns that lead to it.

Conversations are sorted by their turns. Each one then adds the turns that it does not
share with the conversation before it, and no task needs a whole tree: what a partition has
to know of the earlier ones is the path of their last conversation.

A segment reads ``<turn>role<text>text</turn>``. Within role and text, ``<`` and the
backslash are followed by an additional backslash, so no text can form a control string.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm.common import stored
from postlens.session import checkpoint_root

TURN, TEXT, END = "<turn>", "<text>", "</turn>"
TRAINED_ROLE = "assistant"
PATH = ("start", "size", "position")


def escaped(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"([<\\])", r"$1\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\\])\\", "$1")


def _head(role: Column) -> Column:
    """What stands before a turn's text."""
    return F.concat(F.lit(TURN), escaped(role), F.lit(TEXT))


def _shared(a: list[bytes], b: list[bytes]) -> int:
    """How many first items two lists have in common."""
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


class Layout:
    """Lays out sorted conversations from ``at`` on, after one whose turns are ``keys`` at ``starts``."""

    def __init__(self, keys: list[bytes] = (), starts: list[int] = (), at: int = 0):
        self.keys, self.starts, self.at = list(keys), list(starts), at

    def add(self, keys: list[bytes], sizes: list[int]) -> int:
        """Place one conversation; the number of its turns that are in place already."""
        shared = _shared(self.keys, keys)
        del self.starts[shared:]
        for size in sizes[shared:]:
            self.starts.append(self.at)
            self.at += size
        self.keys = keys
        return shared


def _partition_ends(ordered: DataFrame) -> list[dict]:
    """For each partition, its first conversation and its layout's end, as if it came first."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        layout, first = Layout(), None
        for batch in batches:
            for keys, sizes in zip(batch["keys"].to_pylist(), batch["sizes"].to_pylist()):
                layout.add(keys, sizes)
                first = first or (batch["part"][0].as_py(), keys, sizes)
        if first:
            yield pa.RecordBatch.from_pylist([{"part": first[0], "first": first[1], "sizes": first[2], "keys": layout.keys,
                                               "starts": layout.starts, "at": layout.at}], schema)

    kinds = {"part": "int", "first": "array<binary>", "sizes": "array<long>", "keys": "array<binary>", "starts": "array<long>", "at": "long"}
    arrow = {"int": pa.int32(), "long": pa.int64(), "array<binary>": pa.list_(pa.binary()), "array<long>": pa.list_(pa.int64())}
    schema = pa.schema([(name, arrow[kind]) for name, kind in kinds.items()])
    ends = ordered.select("part", "keys", "sizes").mapInArrow(scan, ", ".join(f"{n} {k}" for n, k in kinds.items()))
    return [row.asDict() for row in ends.orderBy("part").collect()]


def _partition_starts(ends: list[dict]) -> dict[int, tuple[Layout, list[bytes]]]:
    """For each partition, the layout that it continues and the conversation that follows it."""
    starts, layout = {}, Layout()
    for end, after in zip(ends, [*ends[1:], {"first": []}]):
        starts[end["part"]] = layout, after["first"]
        shared = _shared(layout.keys, end["first"])
        saved = sum(end["sizes"][:shared])  # the partition's first turns, which are in place already
        moved = [layout.starts[i] if s < saved else layout.at + s - saved for i, s in enumerate(end["starts"])]
        layout = Layout(end["keys"], moved, layout.at + end["at"] - saved)
    return starts


def _places(paths: DataFrame) -> DataFrame:
    """``conversation``, its ``path``, how many turns come from earlier ones and how many the next one shares.

    The driver sees two paths of each partition, however many rows it has.
    """
    checkpoint_root(paths.sparkSession)
    ordered = paths.orderBy("keys", "conversation").checkpoint().withColumn("part", F.spark_partition_id())
    continued = paths.sparkSession.sparkContext.broadcast(_partition_starts(_partition_ends(ordered)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        layout, waiting = None, None
        for batch in batches:
            rows = []
            for name, keys, sizes in zip(*(batch[c].to_pylist() for c in ("conversation", "keys", "sizes"))):
                if layout is None:
                    before, last = continued.value[batch["part"][0].as_py()]
                    layout = Layout(before.keys, before.starts, before.at)
                if waiting:
                    rows.append((*waiting, _shared(layout.keys, keys)))
                shared = layout.add(keys, sizes)
                positions = accumulate(sizes[:-1], initial=0)
                waiting = name, [dict(zip(PATH, p)) for p in zip(layout.starts, sizes, positions)], shared
            yield as_batch(rows)
        if waiting:
            yield as_batch([(*waiting, _shared(layout.keys, last))])

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        kinds = pa.string(), pa.list_(pa.struct([(name, pa.int64()) for name in PATH])), pa.int32(), pa.int32()
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)],
                                          ["conversation", "path", "shared", "reused"])

    path = f"array<struct<{','.join(f'{name}:long' for name in PATH)}>>"
    return stored(ordered.mapInArrow(place, f"conversation string, path {path}, shared int, reused int"), "chat-places")


def packed_conversations(rows: DataFrame) -> DataFrame:
    """One row per conversation with its ``path`` through the tree and the ``segments`` that it adds.

    ``rows`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns follow by ``turn``, null
    first, then role and text digest. Null texts and roles are empty; rows without a
    ``conv_id`` form one conversation. ``path`` has each turn's ``start`` in the stream, its
    ``size`` and the ``position`` of its first character: a turn attends to the intervals of
    those before it. ``segments`` has the text of the turns that no earlier conversation
    wrote, in three parts so that ``body`` alone can be ``trained`` on. ``shared`` counts the
    turns written by earlier conversations, ``reused`` those that the next one shares.
    """
    head, body = _head(F.col("role")), escaped(F.col("text"))
    name = F.when(F.col("conv_id").isNull(), "").otherwise(F.concat(F.lit("="), F.col("conv_id").cast("string")))
    turns = rows.select(name.alias("conversation"), "conv_id", "turn", head.alias("head"), body.alias("body"))
    key = F.unhex(F.md5(F.concat("head", "body")))
    order = ["turn", "head", key.alias("key")]
    size = (F.length("head") + F.length("body") + len(END)).cast("long")
    paths = turns.groupBy("conversation").agg(F.sort_array(F.collect_list(F.struct(*order, size.alias("size")))).alias("turns"))
    places = _places(paths.select("conversation", F.col("turns.key").alias("keys"), F.col("turns.size").alias("sizes")))

    texts = turns.groupBy("conversation").agg(F.sort_array(F.collect_list(F.struct(*order, "body", "conv_id"))).alias("turns"))
    joined = texts.join(places.hint("merge"), "conversation")
    segment = lambda t, i: F.struct(F.get("path.start", i + F.col("shared")).alias("start"), t["head"].alias("head"), t["body"].alias("body"),
                                    F.lit(END).alias("end"), (t["head"] == TURN + TRAINED_ROLE + TEXT).alias("trained"))
    added = F.transform(F.slice("turns", F.col("shared") + 1, F.size("turns")), segment)
    return joined.select("conversation", F.get("turns.conv_id", F.lit(0)).alias("conv_id"), "path", added.alias("segments"), "shared", "reused")


def unpacked_conversations(packed: DataFrame) -> DataFrame:
    """Each conversation's ``conv_id`` and its whole ``segments`` in order, read from the packed form.

    Segments written by another conversation are looked up by where they start.
    """
    lent = packed.where("reused > shared").select(F.explode(F.slice("segments", 1, F.col("reused") - F.col("shared"))).alias("segment"))
    wanted = packed.where("shared > 0").select("conversation", F.explode(F.slice("path.start", 1, F.col("shared"))).alias("start"))
    borrowed = (wanted.join(lent.select(F.col("segment.start").alias("start"), "segment"), "start")
                .groupBy("conversation").agg(F.sort_array(F.collect_list("segment")).alias("borrowed")))
    whole = packed.join(borrowed.hint("merge"), "conversation", "left")
    return whole.select("conv_id", "path", F.when(F.col("borrowed").isNull(), F.col("segments")).otherwise(F.concat("borrowed", "segments")).alias("segments"))


def segment_role(segment: Column) -> Column:
    return unescaped(F.substring(segment["head"], F.lit(len(TURN) + 1), F.length(segment["head"]) - len(TURN + TEXT)))


def segment_text(segment: Column) -> Column:
    return unescaped(segment["body"])
