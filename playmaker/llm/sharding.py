"""Equal shards of documents that keep linked documents together, by balanced label propagation.

Documents start on shards drawn by hash. In every round, each group of linked documents that has no
home yet looks where most of its documents are, among the shards with room for all of it, and moves
there whole as far as the shard's size allows. Groups that fit nowhere then spread over as few shards
as hold them; where more of their documents want a shard than it can take, it draws lots. Documents
without links even out the sizes exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmaker.operators.stage import materialize

#: Rows ranked together in one task.
BLOCK_ROWS = 50_000


def lot(*parts) -> Column:
    """A number from 0 up to 1 drawn by hash."""
    return F.pmod(F.xxhash64(*parts), F.lit(1_000_003)) / 1_000_003.0


def ranked(rows: DataFrame, by: list[str], n_rows: int) -> DataFrame:
    """Adds ``rank``: gapless from 0 within each combination of ``by``, in no special order.

    Rows are numbered within blocks of bounded size, and each block starts where those before it end.
    """
    blocks = n_rows // BLOCK_ROWS + 1
    placed = rows.withColumn("block", F.pmod(F.xxhash64("row"), F.lit(blocks)))
    sizes = placed.groupBy(*by, "block").agg(F.count("*").alias("held"))
    before = F.sum("held").over(Window.partitionBy(*by).orderBy("block")) - F.col("held")
    inside = F.row_number().over(Window.partitionBy("block", *by).orderBy("row")) - 1
    return (placed.withColumn("inside", inside)
            .join(sizes.select(*by, "block", before.alias("before")), [*by, "block"])
            .withColumn("rank", F.col("before") + F.col("inside")).drop("block", "before", "inside"))


def targets(linked: DataFrame, room: list[int]) -> DataFrame:
    """Where each group's unsettled documents should go: link, and its best shards with room."""
    still_open = [s for s, left in enumerate(room) if left > 0]
    fair = max(1.0, sum(room[s] for s in still_open) / max(1, len(still_open)))
    counts = linked.groupBy("link", "shard").agg(F.count("*").alias("n"), F.sum((~F.col("settled")).cast("long")).alias("waiting"))
    # Every open shard may be a target, also where the group has no document yet.
    best = F.array_sort(F.transform(F.array(*map(F.lit, still_open)), lambda s: F.struct(
        (-F.coalesce(F.try_element_at("held", s), F.lit(0).cast("long"))).alias("order"),
        F.xxhash64("link", s).alias("tie"), s.alias("shard"))))
    return (counts.groupBy("link").agg(F.sum("waiting").alias("waiting"),
                                       F.map_from_entries(F.collect_list(F.struct("shard", "n"))).alias("held"))
            .filter("waiting > 0")
            .select("link", F.slice(best, F.lit(1), F.ceil(F.col("waiting") / fair).cast("int")).alias("best")))


def find_homes(groups: DataFrame, room: list[int]) -> DataFrame:
    """Whole groups on shards, none beyond its room: link, home (null where no shard has room for the group).

    ``groups`` has link, n, and held: documents by shard. A shard takes the groups that want it in the
    order of blocks and links, up to its room, so every round settles groups until none fits any more.
    """
    groups = materialize(groups.withColumn("home", F.lit(None).cast("int")), "shards")
    blocks, left = groups.count() // BLOCK_ROWS + 1, room
    while True:
        choice = F.array(*[F.struct((-F.coalesce(F.try_element_at("held", F.lit(s)), F.lit(0).cast("long"))).alias("order"),
                                    F.xxhash64("link", F.lit(s)).alias("tie"), F.lit(s).alias("shard"),
                                    F.lit(n).cast("long").alias("room")) for s, n in enumerate(left)])
        best = F.array_min(F.filter(choice, lambda c: c["room"] >= F.col("n")))
        waiting = (groups.filter("home is null").select("link", "n", best.alias("best"))
                   .filter("best is not null").select("link", "n", "best.shard", "best.room")
                   .withColumn("block", F.pmod(F.xxhash64("link"), F.lit(blocks))))
        sizes = waiting.groupBy("shard", "block").agg(F.sum("n").alias("held"))
        before = F.sum("held").over(Window.partitionBy("shard").orderBy("block")) - F.col("held")
        inside = F.sum("n").over(Window.partitionBy("block", "shard").orderBy("link"))
        taken = (waiting.withColumn("inside", inside)
                 .join(sizes.select("shard", "block", before.alias("before")), ["shard", "block"])
                 .filter("before + inside <= room").select("link", "shard"))
        groups = materialize(groups.join(taken, "link", "left").select(
            "link", "n", "held", F.coalesce("home", "shard").alias("home")), "shards")
        used = {r["home"]: r["n"] for r in groups.groupBy("home").agg(F.sum("n").alias("n")).collect()}
        now = [n - used.get(s, 0) for s, n in enumerate(room)]
        if now == left:
            return groups.select("link", "home")
        left = now


def propagate(rows: DataFrame, sizes: list[int], rounds: int) -> DataFrame:
    """Settle linked documents next to their neighbours: row, shard, tier (0 in a whole group, 1 in one
    that is spread, 2 not settled)."""
    shards = len(sizes)
    groups = (rows.filter("link is not null").groupBy("link", "shard").agg(F.count("*").alias("n"))
              .groupBy("link").agg(F.sum("n").alias("n"), F.map_from_entries(F.collect_list(F.struct("shard", "n"))).alias("held"))
              .filter("n > 1"))
    homes = find_homes(groups, sizes)
    found = materialize(rows.join(homes, "link").select("row", "link", "shard", "home"), "shards")
    whole = found.filter("home is not null").select("row", F.col("home").alias("shard"), F.lit(0).alias("tier"))
    taken = {r["shard"]: r["n"] for r in whole.groupBy("shard").agg(F.count("*").alias("n")).collect()}
    linked = found.filter("home is null").select("row", "link", "shard", F.lit(False).alias("settled"))
    for turn in range(rounds):
        held = {r["shard"]: r["n"] for r in linked.filter("settled").groupBy("shard").agg(F.count("*").alias("n")).collect()}
        room = [sizes[s] - taken.get(s, 0) - held.get(s, 0) for s in range(shards)]
        if max(room) <= 0 or linked.filter("not settled").isEmpty():
            break
        wishes = materialize(linked.join(targets(linked, room), "link", "left").select(
            "row", "link", "shard", "settled",
            F.when(~F.col("settled"), F.get("best", F.floor(lot("row") * F.size("best")).cast("int")).getField("shard")).alias("wish")), "shards")
        wanted = {r["wish"]: r["n"] for r in wishes.groupBy("wish").agg(F.count("*").alias("n")).collect()}
        share = F.array(*[F.lit(min(1.0, max(0, room[s]) / wanted.get(s, 1))) for s in range(shards)])
        moves = F.col("wish").isNotNull() & (lot("row", F.lit(turn)) < F.get(share, F.col("wish")))
        linked = materialize(wishes.select("row", "link", F.when(moves, F.col("wish")).otherwise(F.col("shard")).alias("shard"),
                                           (F.col("settled") | F.coalesce(moves, F.lit(False))).alias("settled")), "shards")
    return whole.union(linked.select("row", "shard", F.when(F.col("settled"), 1).otherwise(2)))


def place(counts: dict[tuple[int, int], int], shards: int) -> tuple[list[int], list[int], list[int], list[int]]:
    """From the sizes before evening out: final sizes, where each shard's surplus starts in the line of
    all documents to be moved, where each shard's vacancies end in it, and how many documents stay."""
    total = sum(counts.values())
    now = [sum(counts.get((s, tier), 0) for tier in range(3)) for s in range(shards)]
    final = [total // shards + 0] * shards
    # Shards full of whole groups keep the documents that are over, then the larger ones, so fewer move.
    for s in sorted(range(shards), key=lambda s: (counts.get((s, 0), 0) <= final[s], -now[s]))[:total % shards]:
        final[s] += 1
    surplus, vacant, starts, ends = 0, 0, [], []
    for s in range(shards):
        starts.append(surplus)
        surplus += max(0, now[s] - final[s])
        vacant += max(0, final[s] - now[s])
        ends.append(vacant)
    return final, starts, ends, [min(a, b) for a, b in zip(now, final)]


def balanced_shards(documents: DataFrame, shards: int = 24, rounds: int = 6) -> DataFrame:
    """Put documents into shards whose row counts differ by at most one: key, shard, slot.

    ``documents`` has ``key``, any column or struct to carry along, and ``link``, a number that linked
    documents share (null: no links). Slots count from 0 in each shard without gaps. Repeated rows and
    null keys are rows like others. An empty table gives no rows.
    """
    rows = materialize(documents.select("key", "link").withColumn("row", F.monotonically_increasing_id()), "shards")
    total = rows.count()
    start = rows.select("row", "link", F.floor(lot("row", F.lit("start")) * shards).cast("int").alias("shard"))
    settled = propagate(start, [total // shards + (s < total % shards) for s in range(shards)], rounds)
    chosen = (start.alias("s").join(settled.alias("t"), "row", "left")
              .select("row", F.coalesce("t.shard", "s.shard").alias("shard"),
                      F.coalesce("t.tier", F.lit(2)).alias("tier")))
    chosen = materialize(ranked(chosen, ["shard", "tier"], total), "shards")
    counts = {(r["shard"], r["tier"]): r["n"] for r in
              chosen.groupBy("shard", "tier").agg(F.count("*").alias("n")).collect()}
    final, starts, ends, stay = place(counts, shards)

    def per_shard(values: list[int], shard: Column) -> Column:
        return F.get(F.array(*[F.lit(v).cast("long") for v in values]), shard)

    # Whole groups come first in a shard, then spread ones, so those over its size are others while there are any.
    first, second = ([counts.get((s, tier), 0) for s in range(shards)] for tier in (0, 1))
    at = (F.col("rank") + F.when(F.col("tier") > 0, per_shard(first, F.col("shard"))).otherwise(0)
          + F.when(F.col("tier") > 1, per_shard(second, F.col("shard"))).otherwise(0))
    over = at - per_shard(final, F.col("shard"))
    line = F.when(over >= 0, over + per_shard(starts, F.col("shard")))
    other = F.size(F.filter(F.array(*[F.lit(e).cast("long") for e in ends]), lambda e: e <= F.col("line")))
    placed = (chosen.select("row", "shard", at.alias("at"), line.alias("line"))
              .select("row", "at", "line", F.when(F.col("line").isNull(), F.col("shard")).otherwise(other).alias("shard")))
    slot = F.when(F.col("line").isNull(), F.col("at")).otherwise(
        F.col("line") - per_shard([0, *ends[:-1]], F.col("shard")) + per_shard(stay, F.col("shard")))
    return rows.select("row", "key").join(placed.select("row", "shard", slot.alias("slot")), "row").select("key", "shard", "slot")
