"""Near-duplicate documents by the share of word shingles that they have in common.

A text's signature holds the least value of its shingles under each of many universal hash functions; two
texts agree in one with the probability that equals their similarity. Signatures are cut into bands, and
texts that agree in a whole band are candidates. Their signatures are compared first, then their
full sets of shingles, which alone decide. Linked texts are grouped by connected components.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from playmaker.llm.batches import text_function
from playmaker.llm.components import connected_components
from playmaker.operators.stage import materialize, spread

#: At a similarity of 0.85 a pair shares no band once in two million times; more similar pairs, more rarely.
BANDS, BAND_WIDTH = 25, 5
HASHES = BANDS * BAND_WIDTH
#: Multiply-add-shift: h(x) = (a x + b mod 2^64) >> 32 is universal for 32-bit x and random a and b.
FACTORS, TERMS = np.random.default_rng(20).integers(0, 2 ** 64, (2, HASHES, 1), np.uint64)
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
SIGNED = StructType([
    StructField("n_shingles", LongType()), StructField("digest", StringType()),
    StructField("bands", ArrayType(LongType())), StructField("sketch", ArrayType(LongType()))])


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """The distinct shingles of a text as sorted 64-bit hashes; a shorter text is one shingle."""
    words = (text or "").encode("utf-8", "replace").translate(LOWER).split()
    digest, last = xxhash.xxh64_intdigest, max(1, len(words) - width + 1)
    hashes = (digest(b" ".join(words[at:at + width])) for at in range(last if words else 0))
    return np.unique(np.fromiter(hashes, np.uint64))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least value of the shingles under each hash function."""
    least = np.full(HASHES, 2 ** 32 - 1, np.uint64)
    for at in range(0, len(shingles), 4096):
        part = shingles[at:at + 4096] >> np.uint64(32)
        np.minimum(least, ((FACTORS * part + TERMS) >> np.uint64(32)).min(axis=1), out=least)
    return least


def signed(text: str | None, width: int) -> tuple:
    """The size of a text's set of shingles, a digest that names it, its band keys, and four bits of each minimum."""
    shingles = shingle_set(text, width)
    if not len(shingles):
        return 0, None, [], []
    least = signature(shingles)
    rows = least.astype("<u4").reshape(BANDS, BAND_WIDTH)
    keys = np.fromiter((xxhash.xxh64_intdigest(row.tobytes(), band) for band, row in enumerate(rows)), np.uint64)
    bits = np.zeros(-(-HASHES // 16) * 16, np.uint8)
    bits[:HASHES] = least & np.uint64(15)
    sketch = (bits[::2] | bits[1::2] << 4).view("<i8")
    return len(shingles), xxhash.xxh3_128_hexdigest(shingles.tobytes()), keys.view(np.int64), sketch


def differing(one: str, other: str) -> str:
    """SQL for the number of minima in which two sketches differ: of any four bits that do, one is counted."""
    words = (f"({one}[{i}] ^ {other}[{i}])" for i in range(-(-HASHES // 16)))
    return " + ".join(f"bit_count(({w} | shiftright({w}, 1) | shiftright({w}, 2) | shiftright({w}, 3)) & {0x1111111111111111}L)"
                      for w in words)


def most_differing(percent: int) -> int:
    """How many minima may differ: four deviations above what is expected at the limit."""
    odds = (100 - percent) / 100
    return int(HASHES * odds + 4 * (HASHES * odds * (1 - odds)) ** 0.5) + 1


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets of shingles are similar enough."""
    # Most sets are in no pair, and those are left out before any set moves.
    one, other = (sets.select(F.col("node").alias(end), F.col("shingles").alias(f"of_{end}"))
                  .join(spread(pairs.select(end).distinct()), end, "left_semi") for end in "ab")
    common = F.size(F.array_intersect("of_a", "of_b"))
    return (pairs.join(spread(one), "a").join(spread(other), "b")
            .filter(100 * common >= percent * (F.size("of_a") + F.size("of_b") - common)).select("a", "b"))


def alike(one: str, other: str, percent: int) -> str:
    """SQL that holds where the sizes and sketches of two sets allow enough similarity."""
    return (f"100 * least({one}.size, {other}.size) >= {percent} * greatest({one}.size, {other}.size)"
            f" and {differing(f'{one}.sketch', f'{other}.sketch')} <= {most_differing(percent)}")


def nearest_hubs(placed: DataFrame, turn: int, percent: int) -> DataFrame:
    """For each node the most similar of one node drawn for each of its bands, where outside its group: a, b."""
    node = F.struct("node", "component", "size", "sketch")
    hubs = placed.groupBy("key").agg(F.min_by(node, F.xxhash64("node", F.lit(turn))).alias("b"))
    met = placed.select("key", node.alias("a")).join(spread(hubs), "key").filter(f"a.component <> b.component and {alike('a', 'b', percent)}")
    order = F.struct(F.expr(differing("a.sketch", "b.sketch")), "b.node")
    return (met.groupBy("a.node").agg(F.min_by("b.node", order).alias("b"))
            .select(F.least("node", "b").alias("a"), F.greatest("node", "b").alias("b")).distinct())


def within_reach(nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The nodes (node, component, size) that may be similar enough to one of another group: node, common.

    ``common`` counts the shingles of a node that nodes of other groups hold too. It can share no more with any of
    them, so a node with too few is ruled out. Its shingles then no longer count for the others, which rules
    out more of these, until hardly any are left to go. Each turn takes one row for each shingle, and no pairs.
    """
    held = materialize(sets.join(spread(nodes), "node").select("node", "component", "size", F.explode("shingles").alias("shingle")), "minhash-held")
    left, many = nodes.count(), True
    while many:
        shared = held.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low <> high")
        found = held.join(spread(shared.select("shingle")), "shingle").groupBy("node", "size").agg(F.count("*").alias("common"))
        found = materialize(found.filter(100 * F.col("common") >= percent * F.col("size")).select("node", "common"), "minhash-reach")
        before, left = left, found.count()
        many = 10 * (before - left) > before
        if many:
            held = materialize(held.join(spread(found.select("node")), "node"), "minhash-held")
    return found


def still_apart(placed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """All pairs of nodes that share a band but no group, and may be similar enough: a, b."""
    mixed = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low <> high")
    apart = materialize(placed.join(spread(mixed.select("key")), "key"), "minhash-apart")
    reach = within_reach(apart.select("node", "component", "size").distinct(), sets, percent)
    apart = materialize(apart.join(spread(reach), "node"), "minhash-apart")
    common = "least(a.common, b.common)"
    pairs = apart.alias("a").join(spread(apart.alias("b")), F.expr(
        f"a.key = b.key and a.component < b.component and 100 * {common} >= {percent} * (a.size + b.size - {common})"
        f" and {alike('a', 'b', percent)}"))
    return pairs.select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct()


def similar_links(nodes: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links that connect all candidates with similar enough sets: a, b.

    ``nodes`` has one row (node, size, bands, sketch, text_key) for each distinct set, and ``texts`` (text_key, text) the
    texts. Not every pair is listed. Each node is first compared with one other, the most similar of a few drawn from
    its bands, as often as that links many. This joins up large groups at the cost of one pair for each node. At
    last all candidates that are still apart are compared.
    """
    keyed = nodes.select("node", F.explode("bands").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high")).filter("low <> high")
    meeting = materialize(keyed.join(spread(shared.select("key")), "key"), "minhash-keys")
    marks = materialize(nodes.select("node", "size", "sketch", "text_key").join(spread(meeting.select("node").distinct()), "node"), "minhash-marks")
    # Few texts meet another, so only theirs are made into sets again, instead of keeping those of all.
    wanted = texts.join(spread(marks.select("node", "text_key")), "text_key").dropDuplicates(["node"])
    shingles = text_function(lambda texts: [(shingle_set(t, shingle).view(np.int64),) for t in texts],
                             StructType([StructField("shingles", ArrayType(LongType()))]))("text")
    sets = materialize(wanted.select("node", shingles.alias("found")).select("node", "found.shingles"), "minhash-sets")
    meeting = meeting.join(spread(marks.drop("text_key")), "node")
    placed, links, turn, many = meeting.withColumn("component", F.col("node")), None, 0, True
    while many:
        pairs = materialize(nearest_hubs(placed, turn, percent), "minhash-pairs")
        found = materialize(confirmed(pairs, sets, percent), "minhash-found")
        links, turn, many = links.union(found) if links else found, turn + 1, 10 * found.count() > pairs.count()
        groups = materialize(connected_components(links, "minhash-groups"), "minhash-groups")
        placed = meeting.join(spread(groups), "node", "left").withColumn("component", F.coalesce("component", "node"))
    rest = materialize(still_apart(placed, sets, percent), "minhash-pairs")
    return links.union(confirmed(rest, sets, percent))


def near_duplicates(documents: DataFrame, shingle: int = 5, percent: int = 80, carry: Column | None = None) -> DataFrame:
    """Every document with its group: doc_id, n_shingles, component_id, and ``carry``, if given.

    ``documents`` has an integer doc_id and a text. Two documents are linked if the shingles they share are at
    least ``percent`` percent of all that either has; component_id is the smallest doc_id reachable over
    links. A text with fewer words than a shingle is one shingle as a whole; texts of any length are compared in
    full. Texts without words, and nulls, are linked with nothing. Repeated rows are documents like others; a null
    doc_id can't name a group, so a document linked with no other id has a null component_id. Other columns
    are ignored, unless ``carry`` packs them.
    """
    carried = [] if carry is None else [carry.alias("carry")]
    found = text_function(lambda texts: [signed(t, shingle) for t in texts], SIGNED)("text")
    prints = documents.select("doc_id", F.monotonically_increasing_id().alias("row"), found.alias("found"),
                              F.md5("text").alias("text_key"), *carried)
    prints = materialize(prints.select("doc_id", "row", "text_key", "found.*", *(["carry"] if carried else [])), "minhash")
    # Equal sets are one node, named by one of their rows.
    names = materialize(prints.filter("n_shingles > 0").groupBy("digest").agg(
        F.min("row").alias("node"), F.min("doc_id").alias("least")), "minhash-nodes")
    chosen = prints.join(spread(names.select(F.col("node").alias("row"))), "row")
    links = similar_links(chosen.select(F.col("row").alias("node"), F.col("n_shingles").alias("size"), "bands", "sketch", "text_key"),
                          documents.select(F.md5("text").alias("text_key"), "text"), shingle, percent)
    groups = names.join(spread(connected_components(links, "minhash-links")), "node", "left").select(
        "digest", "least", F.coalesce("component", "node").alias("component"))
    groups = materialize(groups, "minhash-groups")
    smallest = groups.groupBy("component").agg(F.min("least").alias("component_id"))
    named = groups.join(spread(smallest), "component").select("digest", "component_id")
    return prints.join(spread(named), "digest", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
        *(["carry"] if carried else []))
