"""Byte-level byte-pair encoding and decoding with a published vocabulary file.

A text is split into pieces (words with their leading space, numbers, runs of
signs). Each piece starts as a doubly linked list of single bytes. A priority queue
holds the merge rank of every adjacent pair; the lowest rank is merged first, and
entries whose pair has changed since are skipped. Ids decode by concatenating the
vocabulary's byte strings.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# How a byte-level vocabulary splits a text before merging.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Encoded pieces that a Python worker remembers, in each of two generations.
REMEMBERED_PIECES = 150_000
ID_BITS = 32


def byte_names() -> dict[str, int]:
    """The characters that stand for the 256 bytes in a vocabulary file.

    Printable bytes stand for themselves; the others follow from U+0100 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairVocabulary:
    """Merges and ids of one vocabulary file, given as its JSON text."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        names = byte_names()
        vocabulary = parsed["model"]["vocab"]
        self.bytes = [vocabulary[name] for name, _ in sorted(names.items(), key=lambda x: x[1])]
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.strings = {i: bytes(names[c] for c in token) for token, i in vocabulary.items() if token not in self.special}
        self.strings |= {i: token.encode() for token, i in self.special.items()}
        self.ranks: dict[int, int] = {}  # of two neighbouring ids, packed into one number
        self.merged: list[int] = []  # by rank, the id that a pair becomes
        for rank, pair in enumerate(parsed["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.ranks.setdefault(vocabulary[left] << ID_BITS | vocabulary[right], rank)
            self.merged.append(vocabulary[left + right])
        self._pieces = regex.compile(PIECES)
        self._special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self._known: dict[str, bytes] = {}  # encoded pieces
        self._older: dict[str, bytes] = {}  # those of the generation before

    def merge(self, piece: bytes) -> list[int]:
        """Ids of one piece."""
        n, rank_of = len(piece), self.ranks.get
        symbols = [self.bytes[b] for b in piece]
        after, before = [*range(1, n + 1)], [*range(-1, n - 1)]
        # A queue entry is rank * n + position, so equal ranks merge from left to right.
        queue = [rank * n + i for i in range(n - 1)
                 if (rank := rank_of(symbols[i] << ID_BITS | symbols[i + 1])) is not None]
        heapify(queue)
        while queue:
            rank, i = divmod(heappop(queue), n)
            j = after[i]
            if j >= n or rank_of(symbols[i] << ID_BITS | symbols[j]) != rank:
                continue  # stale: one of the two has merged with another neighbour
            symbols[i], symbols[j] = self.merged[rank], -1
            after[i] = following = after[j]
            if following < n:
                before[following] = i
                if (rank := rank_of(symbols[i] << ID_BITS | symbols[following])) is not None:
                    heappush(queue, rank * n + i)
            if (previous := before[i]) >= 0 and (rank := rank_of(symbols[previous] << ID_BITS | symbols[i])) is not None:
                heappush(queue, rank * n + previous)
        return [s for s in symbols if s >= 0]

    def _encoded(self, piece: str) -> bytes:
        found = self._known.get(piece)
        if found is None:
            found = self._older.get(piece)
            if found is None:
                found = np.array(self.merge(piece.encode()), "<u4").tobytes()
            if len(self._known) >= REMEMBERED_PIECES:
                self._older, self._known = self._known, {}
            if len(piece) <= 40:
                self._known[piece] = found
        return found

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text; special tokens written in it keep their own ids."""
        parts = self._special.split(text) if self._special else [text]
        out = []
        for k, part in enumerate(parts):
            if k % 2:
                out.append(np.array([self.special[part]], "<u4").tobytes())
            else:
                out.extend(map(self._encoded, self._pieces.findall(part)))
        return np.frombuffer(b"".join(out), "<u4")

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids; bytes that are not UTF-8 become U+FFFD."""
        return b"".join(map(self.strings.__getitem__, ids.tolist())).decode("utf-8", "replace")


class BytePairColumns:
    """Encode and decode columns with the vocabulary file at ``path``.

    The file is read once where the job starts and sent to the executors; its size
    does not depend on the data. Null texts encode as empty texts; null ids decode to
    an empty text.
    """

    def __init__(self, spark: SparkSession, path: str):
        with open(path, encoding="utf-8") as file:
            self._definition = spark.sparkContext.broadcast(file.read())

    def encode(self, text: Column) -> Column:
        """Token ids, ``array<int>``."""
        vocabulary = _for_task(self._definition)

        @F.arrow_udf("array<int>")
        def encode(texts: pa.Array) -> pa.Array:
            return _id_lists([vocabulary().encode(t.as_py() or "") for t in texts])

        # Spark would encode again for every use of the ids; it may not repeat what it
        # takes for non-deterministic.
        return encode.asNondeterministic()(text)

    def round_trip(self, text: Column, packed: bool = False) -> Column:
        """A struct of the token ``ids`` and the ``text`` that they decode to.

        Both come from one Python worker per task, which takes half the memory of an
        encoding and a decoding step in turn. With ``packed`` the ids are binary:
        little-endian unsigned 32-bit integers, one after the other.
        """
        vocabulary = _for_task(self._definition)

        @F.arrow_udf(f"struct<ids:{'binary' if packed else 'array<int>'},text:string>")
        def both(texts: pa.Array) -> pa.Array:
            found = [vocabulary().encode(t.as_py() or "") for t in texts]
            decoded = pa.array([vocabulary().decode(ids) for ids in found], pa.string())
            ids = pa.array([i.tobytes() for i in found], pa.binary()) if packed else _id_lists(found)
            return pa.StructArray.from_arrays([ids, decoded], ["ids", "text"])

        return both.asNondeterministic()(text)

    def decode(self, ids: Column) -> Column:
        """The text that token ids stand for."""
        vocabulary = _for_task(self._definition)

        @F.arrow_udf("string")
        def decode(rows: pa.Array) -> pa.Array:
            return pa.array([vocabulary().decode(a) for a in _int_rows(rows)], pa.string())

        return decode(ids)


def _for_task(definition) -> Callable[[], BytePairVocabulary]:
    """A function that gives the vocabulary, parsed once in each task and freed with it."""
    parsed: list[BytePairVocabulary] = []

    def get() -> BytePairVocabulary:
        if not parsed:
            parsed.append(BytePairVocabulary(definition.value))
        return parsed[0]

    return get


def _id_lists(rows: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    ids = np.concatenate([*rows, np.empty(0, "<u4")]).view(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(ids))


def _int_rows(rows: pa.Array):
    """The rows of a list array as numpy arrays; a null row is empty."""
    for row in rows:
        values = row.values
        yield np.empty(0, np.int32) if values is None else values.to_numpy(zero_copy_only=False)
