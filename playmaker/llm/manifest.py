"""A Merkle manifest of a dataset: one digest for the whole, and a short proof for every row.

The rows of each tree are its leaves, in order. Every run of ``FANOUT`` nodes is hashed to one node of
the next level, until one is left. Trees are cut into aligned blocks of ``LIFT`` levels of hashes, each
built by one task; the roots of blocks are the leaves of the next tier of blocks. A block keeps its
nodes in van Emde Boas order: the upper half of its levels first, then each subtree below it, each laid
out in the same way. Whatever the size of a page or a cache line, a walk from a leaf to the root
then touches few of them, and ``address`` finds a node by arithmetic alone.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from playmaker.operators.numbering import numbered
from playmaker.operators.stage import materialize

FANOUT = 8
#: Levels of hashes in a block, which make for 4,096 leaves.
LIFT = 4
#: Characters of a digest.
DIGEST = 64
TIER = "tree bigint, place bigint, total bigint, digest string, width int, nodes binary"


def row_digest(*columns: str | Column) -> Column:
    """The digest of a row: of its columns in turn, each as ``-`` if null, else as its length in bytes, a colon and itself."""
    parts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(p).cast("string"), F.lit(":"), p), F.lit("-"))
                             for p in parts]), 256)


def slots(levels: int) -> int:
    """The nodes of a full tree of so many levels."""
    return (FANOUT ** levels - 1) // (FANOUT - 1)


def address(depth: int, index: np.ndarray, levels: int) -> np.ndarray:
    """Where nodes lie in a block of ``levels`` levels: those with places ``index`` at a depth below the root."""
    if levels == 1:
        return np.zeros_like(index)
    upper = levels // 2
    if depth < upper:
        return address(depth, index, upper)
    lower = levels - upper
    subtree, inside = np.divmod(index, FANOUT ** (depth - upper))
    return slots(upper) + subtree * slots(lower) + address(depth - upper, inside, lower)


def levels_above(total: int, lift: int) -> int:
    """The levels of a block where its tree has ``total`` nodes at the height of the block's leaves."""
    levels = 1
    while total > 1 and levels <= lift:
        total, levels = -(-total // FANOUT), levels + 1
    return levels


def build_block(leaves: list[str], levels: int) -> np.ndarray:
    """All digests of a block in van Emde Boas order; places without a node stay empty."""
    nodes, width = np.zeros(slots(levels), f"S{DIGEST}"), len(leaves)
    nodes[address(levels - 1, np.arange(width), levels)] = leaves
    for depth in range(levels - 1, 0, -1):
        below = nodes[address(depth, np.arange(width), levels)].tobytes()
        width = -(-width // FANOUT)
        nodes[address(depth - 1, np.arange(width), levels)] = [
            sha256(below[at:at + FANOUT * DIGEST]).hexdigest() for at in range(0, len(below), FANOUT * DIGEST)]
    return nodes


def block_proofs(nodes: np.ndarray, width: int, siblings: bytes, turns: bytes) -> list[tuple[bytes, bytes]]:
    """The proof of every leaf of a block, given that of its root."""
    levels, widths = 1, [width]
    while slots(levels) < len(nodes):
        levels += 1
        widths.insert(0, -(-widths[0] // FANOUT))
    proofs = [(siblings, turns)]
    for depth in range(1, levels):
        row = nodes[address(depth, np.arange(widths[depth]), levels)].tobytes()
        upper, proofs = proofs, []
        for parent, (siblings, turns) in enumerate(upper):
            run = row[parent * FANOUT * DIGEST:(parent + 1) * FANOUT * DIGEST]
            others = len(run) // DIGEST - 1
            proofs += [(run[:k * DIGEST] + run[(k + 1) * DIGEST:] + siblings, b"%d%d" % (k, others) + turns)
                       for k in range(others + 1)]
    return proofs


def fold(leaf: str, siblings: str, turns: str) -> str:
    """The root that follows from a leaf and its proof."""
    node, rest, at = leaf.encode(), siblings.encode(), 0
    for k, others in zip(map(int, turns[::2]), map(int, turns[1::2])):
        run, at = rest[at:at + others * DIGEST], at + others * DIGEST
        node = sha256(run[:k * DIGEST] + node + run[k * DIGEST:]).hexdigest().encode()
    return node.decode()


def folded(leaf: Column | str, siblings: Column | str, turns: Column | str) -> Column:
    """``fold`` for columns."""
    def run(leaf: pa.Array, siblings: pa.Array, turns: pa.Array) -> pa.Array:
        return pa.array([fold(*row) for row in zip(leaf.to_pylist(), siblings.to_pylist(), turns.to_pylist())], pa.string())
    run.__annotations__ = {"leaf": pa.Array, "siblings": pa.Array, "turns": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, "string")(leaf, siblings, turns)


def block_of(lift: int) -> Column:
    return F.expr(f"place div {FANOUT ** lift}").alias("block")


def next_tier(nodes: DataFrame, lift: int) -> DataFrame:
    """The blocks over nodes (tree, place, total, digest), which are nodes of the next tier themselves."""
    span = FANOUT ** lift

    def build(group: pa.Table) -> pa.Table:
        group = group.sort_by("place")
        total, place = group["total"][0].as_py(), group["place"][0].as_py()
        block = build_block(group["digest"].to_pylist(), levels_above(total, lift))
        return pa.table({"tree": group["tree"][:1], "place": [place // span], "total": [-(-total // span)],
                         "digest": [block[0].decode()], "width": pa.array([len(group)], pa.int32()), "nodes": [block.tobytes()]})
    return materialize(nodes.select("tree", "place", "total", "digest").groupBy("tree", block_of(lift))
                       .applyInArrow(build, TIER), "manifest")


def tiers(nodes: DataFrame, lift: int) -> list[DataFrame]:
    """Blocks over the nodes, blocks over their roots, and so on until each tree has one root."""
    found = [next_tier(nodes, lift)]
    while found[-1].filter("total > 1").take(1):
        found.append(next_tier(found[-1], lift))
    return found


def below(members: DataFrame, blocks: DataFrame, proofs: DataFrame, lift: int) -> DataFrame:
    """The proofs of the nodes (tree, place, carry) under blocks, from those of the blocks' roots."""
    returns = StructType([*members.schema.fields, StructField("siblings", StringType()),
                          StructField("turns", StringType()), StructField("subroot", StringType())])

    def prove(group: pa.Table, block: pa.Table) -> pa.Table:
        row = block.to_pylist()[0]
        found = block_proofs(np.frombuffer(row["nodes"], f"S{DIGEST}"), row["width"], row["siblings"].encode(), row["turns"].encode())
        own = [found[place % FANOUT ** lift] for place in group["place"].to_pylist()]
        for name, values in (("siblings", [s.decode() for s, _ in own]), ("turns", [t.decode() for _, t in own]),
                             ("subroot", [row["subroot"]] * len(own))):
            group = group.append_column(name, pa.array(values, pa.string()))
        return group

    known = blocks.select("tree", F.col("place").alias("block"), "width", "nodes").join(
        proofs.select("tree", F.col("place").alias("block"), "siblings", "turns", "subroot"), ["tree", "block"])
    return members.groupBy("tree", block_of(lift)).cogroup(known.groupBy("tree", "block")).applyInArrow(prove, returns)


def descend(members: DataFrame, found: list[DataFrame], proofs: DataFrame, lift: int) -> DataFrame:
    """The proofs of the leaves (tree, place, carry) of trees, from those of the trees' roots."""
    for lower, blocks in zip([*found[-2::-1], None], found[::-1]):
        nodes = members if lower is None else lower.select("tree", "place")
        proofs = below(nodes, blocks, proofs, lift)
        proofs = proofs if lower is None else materialize(proofs, "manifest-proofs")
    return proofs


def manifest(rows: DataFrame, tree: str, order: list[str], digest: str, carry: Column,
             lift: int = LIFT) -> tuple[str | None, DataFrame]:
    """The root over all rows, and a proof for each: carry, digest, subroot, siblings, turns.

    Rows with equal ``tree`` form a tree, in which they ascend by ``order``; ties go by digest. The roots
    of the trees, ordered by ``tree``, are the leaves of the last one. Nulls come first in both orders and
    null is a tree like others; rows that occur twice are two leaves. ``siblings`` holds the digests
    beside the path, level by level from the leaf to the root, and ``turns`` two digits for each level: how
    many of them come before the path's own node, and how many there are. ``lift`` is the height of a block and
    changes no digest. An empty table has no root.
    """
    leaves = rows.select(F.col(tree).alias("key"), *[F.col(c).alias(f"order_{i}") for i, c in enumerate(order)],
                         F.col(digest).alias("digest"), carry.alias("carry"))
    # Slim rows are written before they are sorted, so that what they are made from is read only once.
    leaves = numbered(materialize(leaves, "manifest-leaves"), ["key", *[f"order_{i}" for i in range(len(order))], "digest"])
    trees = leaves.groupBy("key").agg(F.min("place").alias("tree"), F.count("*").alias("total"))
    trees = materialize(trees.withColumnRenamed("key", "name"), "manifest-trees")
    leaves = (leaves.join(trees, leaves["key"].eqNullSafe(trees["name"]))
              .select("tree", (F.col("place") - F.col("tree")).alias("place"), "total", "digest", "carry"))
    leaves = materialize(leaves, "manifest-leaves")
    inner = tiers(leaves, lift)
    subroots = numbered(inner[-1].select(F.col("tree").alias("of"), "digest"), ["of"])
    subroots = materialize(subroots.select(F.lit(0).cast("long").alias("tree"), "place", F.lit(trees.count()).alias("total"), "digest", "of"),
                           "manifest-trees")
    outer = tiers(subroots, lift)
    top = outer[-1].select("tree", "place", "digest", F.lit("").alias("siblings"), F.lit("").alias("turns"),
                           F.lit(None).cast("string").alias("subroot"))
    root = top.first()
    of_trees = descend(subroots.select("tree", "place", "of", "digest"), outer, top, lift)
    of_trees = materialize(of_trees.select(F.col("of").alias("tree"), F.lit(0).cast("long").alias("place"), "siblings", "turns",
                                           F.col("digest").alias("subroot")), "manifest-proofs")
    proofs = descend(leaves.select("tree", "place", "digest", "carry"), inner, of_trees, lift)
    return root and root["digest"], proofs.select("carry", "digest", "subroot", "siblings", "turns")
