"""A Merkle manifest of a dataset: proofs that a row belongs to it, unchanged.

Every group of rows has a hash tree over its rows' digests, and one more tree joins the
groups' roots to the dataset's root. A tree is written as an append log: its leaves are
dealt into aligned blocks, and the builder of a block appends every node as soon as it is
complete, children before their parent. Where a node lies in the log follows from the
sizes of the subtrees completed before it, so a proof reads its siblings by position.
Blocks' top nodes are the leaves of the next tier, until each tree has one top node.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm.common import stored
from postlens.operators.ranking import rank_within

BLOCK_BITS = 9  # a block holds 2 ** BLOCK_BITS leaves
PROOF = "array<struct<left:boolean,digest:string>>"


def row_digest(*values: Column) -> Column:
    """The digest of a row: each value as its length in bytes, a colon and the value; null as a dash."""
    text = [v.cast("string") for v in values]
    fields = [F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in text]
    return F.sha2(F.concat(*fields), 256)


def block_height(leaves: int, block: int) -> int:
    """Levels above the leaves of a block; only a tree's sole block may stop early."""
    return BLOCK_BITS if block else (leaves - 1).bit_length()


def completion_log(leaves: Sequence[str], height: int) -> list[str]:
    """All nodes of a block in the order in which they are complete.

    The last node of a level may have no right neighbour; its parent then has one child.
    """
    log, waiting = [], [""] * height  # per level, a left child whose right neighbour is to come
    for i, node in enumerate(leaves):
        log.append(node)
        for level in range(height):
            if i >> level & 1:
                node = waiting[level] + node
            elif i < len(leaves) - 1:
                waiting[level] = node
                break
            node = sha256(node.encode()).hexdigest()
            log.append(node)
    return log


def log_positions(level: int, index: np.ndarray, leaves: int) -> np.ndarray:
    """Where the nodes ``index`` of a level lie in the log of a block with so many leaves.

    When the first ``s`` leaves are in, ``2 * s`` nodes less one per binary 1 of ``s`` are
    complete. A node follows those and the rest of its own subtree.
    """
    first = index << level
    below = np.minimum(leaves - first, 1 << level)
    subtree = sum(-(-below >> k) for k in range(level + 1))
    return 2 * first - np.bitwise_count(first) + subtree - 1


def append_log(nodes: DataFrame) -> DataFrame:
    """The blocks over ``nodes`` (``tree``, ``position``, ``digest``), with their logs.

    A block is a node of the next tier: ``position`` numbers a tree's blocks and ``digest``
    is the top node.
    """
    def build(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        leaves = block.sort_by("position")["digest"].to_pylist()
        log = completion_log(leaves, block_height(len(leaves), key[1].as_py()))
        return pa.table({"tree": [key[0].as_py()], "position": [key[1].as_py()], "digest": [log[-1]],
                         "leaves": [len(leaves)], "log": [log]})

    blocks = nodes.select("tree", F.shiftright("position", BLOCK_BITS).alias("block"), "position", "digest")
    return stored(blocks.groupBy("tree", "block").applyInArrow(
        build, "tree string, position long, digest string, leaves long, log array<string>"), "merkle-log")


def tiers_over(nodes: DataFrame) -> list[DataFrame]:
    """``nodes`` and the tiers of blocks above them, up to one node per tree."""
    tiers = [nodes]
    while not tiers[-1].where("position > 0").isEmpty():
        tiers.append(append_log(tiers[-1]))
    return tiers


def sibling_proofs(index: np.ndarray, leaves: int, height: int, log: pa.Array, above: pa.StructArray) -> pa.ListArray:
    """The siblings on the way from each leaf ``index`` to the block's top, then those ``above`` it.

    A level where a node has no sibling has a null digest.
    """
    at = np.full((len(index), height + len(above)), -1, np.int64)
    left = np.zeros(at.shape, bool)
    for level in range(height):
        own = index >> level
        other = own ^ 1
        there = other < -(-leaves >> level)
        at[there, level] = log_positions(level, other[there], leaves)
        left[:, level] = other < own
    at[:, height:] = len(log) + np.arange(len(above))
    left[:, height:] = above.field("left").to_numpy(zero_copy_only=False)
    digests = pa.concat_arrays([log, above.field("digest")]).take(pa.array(at.ravel(), mask=at.ravel() < 0))
    ends = pa.array(np.arange(len(index) + 1, dtype=np.int32) * at.shape[1])
    return pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays([pa.array(left.ravel()), digests], ["left", "digest"]))


def with_proofs(nodes: DataFrame, blocks: DataFrame) -> DataFrame:
    """``nodes`` with ``proof`` and ``subroot``, from the blocks above them that have both."""
    columns = nodes.columns
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in nodes.schema)}, subroot string, proof {PROOF}"

    def prove(key: tuple[pa.Scalar, ...], below: pa.Table, block: pa.Table) -> pa.Table:
        below = below.select(columns)
        leaves, number = block["leaves"][0].as_py(), key[1].as_py()
        index = below["position"].to_numpy() - (number << BLOCK_BITS)
        proofs = sibling_proofs(index, leaves, block_height(leaves, number), block["log"][0].values, block["proof"][0].values)
        return below.append_column("subroot", pa.array([block["subroot"][0].as_py()] * len(index), pa.string())).append_column("proof", proofs)

    block_of = F.shiftright("position", BLOCK_BITS).alias("block")
    return (nodes.groupBy("tree", block_of)
            .cogroup(blocks.groupBy("tree", F.col("position").alias("block"))).applyInArrow(prove, schema))


def prove_rows(rows: DataFrame, group: str, order: str, digest: str = "digest") -> DataFrame:
    """``rows`` with their group's root ``subroot``, the dataset's ``root`` and a ``proof``.

    A group's leaves are the rows' digests by ascending ``order``, null first, then by
    digest. Groups follow by name in the order of its bytes, null first. Repeated rows are
    leaves of their own. Columns of ``rows`` that are named like a new one are replaced.
    """
    tree = F.when(F.col(group).isNull(), "").otherwise(F.concat(F.lit("="), F.col(group).cast("string")))
    leaves = stored(rows.select(tree.alias("tree"), F.col(order).alias("order"), F.col(digest).alias("digest"), F.struct("*").alias("row")), "leaves")
    ranked = rank_within(leaves, ["tree"], [F.col("order").asc_nulls_first(), F.col("digest")], "position", "long")
    lower = tiers_over(ranked.select("tree", (F.col("position") - 1).alias("position"), "digest", "row"))

    groups = rank_within(lower[-1].select("tree", "digest"), [], [F.col("tree")], "position", "long")
    upper = tiers_over(groups.select(F.lit("").alias("tree"), (F.col("position") - 1).alias("position"), "digest", F.col("tree").alias("group")))
    proved = upper[-1].select("*", F.col("digest").alias("subroot"), F.array().cast(PROOF).alias("proof"))
    top = proved.select("digest").first()
    for below in reversed(upper[:-1]):
        proved = with_proofs(below, proved)

    proved = lower[-1].join(proved.select(F.col("group").alias("tree"), "proof"), "tree").withColumn("subroot", F.col("digest"))
    for below in reversed(lower[:-1]):
        proved = with_proofs(below, proved)
    kept = [F.col("row")[c].alias(c) for c in rows.columns if c not in ("subroot", "root", "proof")]
    return proved.select(*kept, "subroot", F.lit(top and top["digest"]).cast("string").alias("root"), "proof")


def folded_root(digest: Column, proof: Column) -> Column:
    """The root that a row's digest and its proof lead to."""
    beside = lambda step, left: F.when(step["left"] == F.lit(left), step["digest"])
    join = lambda node, step: F.sha2(F.concat_ws("", beside(step, True), node, beside(step, False)), 256)
    return F.aggregate(proof, digest, join)


def proof_digest(proof: Column) -> Column:
    """One digest of all siblings in a proof."""
    return F.sha2(F.concat_ws("", F.transform(proof, lambda step: step["digest"])), 256)
