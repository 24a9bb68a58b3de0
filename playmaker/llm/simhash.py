"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, each the majority vote of the hashes of a text's word shingles. To find
all fingerprints that differ in at most ``max_bits`` bits, they are cut into so few segments that
one segment of any such pair differs in at most one bit. Each segment is indexed as it is and with
each of its bits left out in turn, pairs meet in an equality join, and all their bits are compared.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from playmaker.llm.batches import text_function
from playmaker.llm.components import connected_components
from playmaker.operators.stage import materialize, spread

BITS = 64
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
SEED = 42


def fingerprint(text: str | None, shingle: int) -> int:
    """The fingerprint as a signed 64-bit integer; zero for a text without words."""
    words = (text or "").encode("utf-8", "replace").translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    width = min(shingle, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in
                          zip(starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist())), np.uint64)
    votes = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 100_000):
        part = hashes[at:at + 100_000].astype("<u8")
        votes += np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<i8")[0])


def simhash(text: Column | str, shingle: int = 3) -> Column:
    """Fingerprints of a text column as longs.

    Words are what white space separates, with A-Z lower-cased; shingles are ``shingle`` words in a
    row, repeats included. A shorter text is one shingle; a null or blank text has fingerprint zero.
    """
    returns = StructType([StructField("bits", LongType())])
    return text_function(lambda texts: [(fingerprint(t, shingle),) for t in texts], returns)(text)["bits"]


def segment_keys(max_bits: int) -> Column:
    """The index keys of column ``bits``: every segment, named by its first bit, whole and with each bit left out in turn."""
    count = max_bits // 2 + 1
    edges = [BITS * i // count for i in range(count + 1)]
    keys = []
    for low, high in zip(edges, edges[1:]):
        width = high - low
        value = f"(shiftrightunsigned(bits, {low}) & {(1 << width) - 1 if width < 64 else -1}L)"
        keys.append(f"array(struct({low} segment, -1 hole, {value} value))")
        keys.append(f"transform(sequence(0, {width - 1}), h -> struct({low} segment, h hole, "
                    f"{value} & ~shiftleft(1L, h) value))")
    return F.expr(f"concat({', '.join(keys)})")


def near_links(nodes: DataFrame, max_bits: int) -> DataFrame:
    """Links that connect all nodes whose fingerprints differ in at most ``max_bits`` bits: a, b.

    ``nodes`` has one row (node, bits) per distinct fingerprint. Not every pair is listed. First each
    node is linked to the smallest one that shares a key, where near enough; this joins up dense
    groups at the cost of one link for each key. Only nodes still apart after that are compared in
    pairs, so that the output doesn't grow with the square of a group.
    """
    keyed = nodes.select("node", "bits", F.explode(segment_keys(max_bits)).alias("key"))
    keyed = keyed.select("node", "bits", F.xxhash64("key").alias("key"), F.col("key.hole").alias("hole"),
                         F.expr("if(key.hole < 0, node, shiftrightunsigned(bits, key.hole + key.segment) & 1L)").alias("side"))
    # A key counts where nodes differ in the bit left out, or, for whole segments, where there are two.
    shared = (keyed.groupBy("key").agg(F.min("side").alias("low"), F.max("side").alias("high"),
                                       F.min(F.struct("node", "bits")).alias("hub"))
              .filter("low <> high").select("key", "hub"))
    meeting = materialize(keyed.select("key", "node", "bits").join(spread(shared), "key"), "simhash-keys")
    near = f"bit_count(a.bits ^ b.bits) <= {max_bits}"
    stars = (meeting.filter(f"node <> hub.node and bit_count(bits ^ hub.bits) <= {max_bits}")
             .selectExpr("node a", "hub.node b").distinct())
    groups = materialize(connected_components(stars, "simhash-stars"), "simhash-groups")
    apart = (meeting.join(spread(groups), "node", "left")
             .select("key", "node", "bits", F.coalesce("component", "node").alias("component")))
    rest = (apart.alias("a").join(spread(apart.alias("b")), F.expr(
                f"a.key = b.key and a.component < b.component and {near}"))
            .selectExpr("a.component a", "b.component b").distinct())
    return groups.selectExpr("node a", "component b").union(rest)


def near_duplicates(documents: DataFrame, shingle: int = 3, max_bits: int = 3, carry: Column | None = None) -> DataFrame:
    """Every document with its fingerprint and group: doc_id, bits, component_id, group, and ``carry``, if given.

    ``documents`` has an integer doc_id and a text. Documents are linked if their fingerprints differ in
    at most ``max_bits`` bits; component_id is the smallest doc_id reachable over links, and group the
    smallest fingerprint, which tells groups apart where different texts share a doc_id. Texts without
    words all have fingerprint zero and are linked like others. A null doc_id can't name a group: one
    that has no other has a null component_id. Other columns are ignored, unless ``carry``
    packs them.
    """
    carried = [] if carry is None else [carry.alias("carry")]
    prints = materialize(documents.select("doc_id", simhash("text", shingle).alias("bits"), *carried), "simhash")
    nodes = materialize(prints.groupBy("bits").agg(F.min("doc_id").alias("least")), "simhash-nodes")
    found = connected_components(near_links(nodes.select(F.col("bits").alias("node"), "bits"), max_bits), "simhash-links")
    groups = materialize(nodes.join(spread(found.withColumnRenamed("node", "bits")), "bits", "left")
                         .select("bits", "least", F.coalesce("component", "bits").alias("group")), "simhash-groups")
    names = groups.groupBy("group").agg(F.min("least").alias("component_id"))
    named = groups.select("bits", "group").join(spread(names), "group")
    return prints.join(spread(named), "bits").select("doc_id", "bits", "component_id", "group", *(["carry"] if carried else []))
