"""Temporal operators over changelogs: validity intervals, latest row per key, as-of joins.

A changelog is any DataFrame with a key and a position column (``seq``). Its validity intervals
say which record of each key was current between which positions; an as-of join attaches to each
probe row the intervals of its key that hold at the probe's position. All of them are plain
DataFrame plans: windows partitioned by the changelog key and equi-joins on a bucketed key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmaker.operators.stage import materialize

# A grid (one row per join key) is broadcast only below this many rows; beyond it the grid is
# joined by a shuffle, and adaptive execution splits skewed partitions.
GRID_BROADCAST_ROWS = 2_000_000


def validity_intervals(df: DataFrame, keys, pos: str = "seq", valid_from: str = "valid_from",
                       valid_to: str = "valid_to") -> DataFrame:
    """Add ``valid_from`` (this record's position) and ``valid_to`` (the next record's, or null).

    ``lead`` is computed over every record, so a record that closes or deletes still ends the
    version before it.
    """
    w = Window.partitionBy(*keys).orderBy(pos)
    return df.withColumn(valid_from, F.col(pos)).withColumn(valid_to, F.lead(pos).over(w))


def blocked_validity_intervals(df: DataFrame, keys, pos: str = "seq", valid_from: str = "valid_from",
                               valid_to: str = "valid_to", rows_per_block: int = 1_000_000) -> DataFrame:
    """``validity_intervals`` for changelogs with few keys and long histories.

    A window partitioned by the key alone would put each key's whole history in one task. Here
    positions are cut into global blocks of about ``rows_per_block`` rows; ``lead`` runs per
    (key, block), and the last record of a block takes the first position of the key in a later
    block from a small per-(key, block) table. Rows with a null position sort first, as in an
    ascending window, and end at the key's first position.
    """
    stats = df.agg(F.min(pos).alias("lo"), F.max(pos).alias("hi"), F.count(pos).alias("n")).first()
    if not stats["n"]:
        return validity_intervals(df, keys, pos, valid_from, valid_to)
    blocks = max(1, -(-stats["n"] // rows_per_block))
    width = max(1, -(-(stats["hi"] - stats["lo"] + 1) // blocks))
    blk = F.when(F.col(pos).isNull(), F.lit(-1)).otherwise(
        F.expr(f"({pos} - {stats['lo']}) div {width}"))
    blocked = df.withColumn("_blk", blk)
    firsts = blocked.groupBy(*keys, "_blk").agg(F.min(pos).alias("_first"))
    later = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(1, Window.unboundedFollowing)
    carry = firsts.withColumn("_next_block_first", F.min("_first").over(later)).drop("_first")
    carry = carry.select(*[F.col(k).alias(f"_c_{k}") for k in keys], F.col("_blk").alias("_c_blk"),
                         "_next_block_first")
    inner = Window.partitionBy(*keys, "_blk").orderBy(pos)
    with_lead = blocked.withColumn("_lead", F.lead(pos).over(inner))
    # Null keys form their own group, as in a window, so the join is null-safe.
    cond = [with_lead[k].eqNullSafe(carry[f"_c_{k}"]) for k in keys] + [with_lead["_blk"] == carry["_c_blk"]]
    joined = with_lead.join(carry, cond, "left").drop(*[f"_c_{k}" for k in keys], "_c_blk")
    return (joined.withColumn(valid_from, F.col(pos))
            .withColumn(valid_to, F.coalesce("_lead", "_next_block_first"))
            .drop("_blk", "_lead", "_next_block_first"))


def latest_per_key(df: DataFrame, keys, order, columns) -> DataFrame:
    """The row with the greatest ``order`` per key, as a partial (map-side) aggregate.

    ``order`` may be a column name or a struct for composite orders. Null values in the latest row
    are kept, so a delete is seen as the latest state rather than skipped.
    """
    order_col = F.col(order) if isinstance(order, str) else order
    packed = F.struct(*[F.col(c) for c in columns])
    agg = df.groupBy(*keys).agg(F.max_by(packed, order_col).alias("_latest"))
    return agg.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in columns])


def broadcast_if_small(df: DataFrame, max_rows: int = GRID_BROADCAST_ROWS) -> DataFrame:
    """Broadcast a table only after counting it; callers pass a materialised one."""
    return F.broadcast(df) if df.count() <= max_rows else df


def asof_join(left: DataFrame, right: DataFrame, *, key: str, at: str,
              valid_from: str = "valid_from", valid_to: str = "valid_to", how: str = "inner",
              salt_by: str | None = None, left_rows_per_bucket: int = 512,
              right_rows_per_salt: int = 4096, right_sizes: DataFrame | None = None,
              left_stats: DataFrame | None = None, broadcast_right_rows: int = 0,
              right_rows_bound: int | None = None, grid_rows_bound: int | None = None) -> DataFrame:
    """Join each left row to the right intervals of the same key that hold at ``left[at]``.

    An interval holds at position ``s`` when ``valid_from`` is null or at most ``s`` and
    ``valid_to`` is null or greater than ``s``. ``at`` must be unique per left row.

    The plan is an equi-join on ``(key, bucket, salt)`` plus the range test:

    * per key, the left positions are cut into buckets of about ``left_rows_per_bucket`` rows;
      each interval is clipped to the key's left range and copied to the buckets it overlaps, so a
      long history is not compared with every probe;
    * per key, the right rows are spread over ``ceil(n / right_rows_per_salt)`` salts (hash of
      ``salt_by``) and each left row is copied to every salt, so one hot key is split into many
      tasks instead of one.

    The per-key grid is computed with partial aggregates, materialised and broadcast only when its
    row count is below a checked bound. ``right_sizes`` (key, ``_nr``) may give the per-key size
    of the right side from a cheaper source, such as a count of the raw log, so the right side
    is computed only once; likewise ``left_stats`` (key, ``_lo``, ``_hi``, ``_nl``) may come from
    the raw probe log, as long as its positions cover every left row. ``how="left"`` keeps left rows that meet no interval, with null right
    columns; they are found by an anti-join on ``at`` against the matched positions, which are
    materialised first so the join runs once.

    When ``broadcast_right_rows`` is set and the right side has at most that many rows, it is
    broadcast whole and joined on the key and the range test in one pass. The size is checked
    with ``right_rows_bound`` (an upper bound from a cheap count, such as the raw log's) when
    given, else by counting the right side. Likewise ``grid_rows_bound`` (an upper bound on the
    number of keys) lets a small grid be broadcast without first materialising it.
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    right_rows = right_rows_bound if right_rows_bound is not None else None
    if broadcast_right_rows and (right_rows if right_rows is not None else right.count()) <= broadcast_right_rows:
        r = right.withColumnRenamed(key, "_rkey")
        cond = ((left[key] == r["_rkey"])
                & (r[valid_from].isNull() | (r[valid_from] <= left[at]))
                & (r[valid_to].isNull() | (left[at] < r[valid_to])))
        return left.join(F.broadcast(r), cond, how).drop("_rkey")
    lstats = (left_stats if left_stats is not None
              else left.groupBy(key).agg(F.min(at).alias("_lo"), F.max(at).alias("_hi"),
                                         F.count(F.lit(1)).alias("_nl")))
    rstats = (right_sizes if right_sizes is not None
              else right.groupBy(key).agg(F.count(F.lit(1)).alias("_nr")))
    nb = F.greatest(F.lit(1), F.ceil(F.col("_nl") / F.lit(left_rows_per_bucket)))
    grid = (lstats.where(F.col(key).isNotNull()).join(rstats, key, "inner")
            .select(key, "_lo", "_hi",
                    F.greatest(F.lit(1), F.ceil((F.col("_hi") - F.col("_lo") + 1) / nb)).alias("_w"),
                    F.greatest(F.lit(1), F.ceil(F.col("_nr") / F.lit(right_rows_per_salt))).alias("_ns")))
    if grid_rows_bound is not None and grid_rows_bound <= GRID_BROADCAST_ROWS:
        grid = F.broadcast(grid)
    else:
        grid = broadcast_if_small(materialize(grid, "asof-grid"))

    lb = left.join(grid, key, "inner").select(
        *left.columns,
        F.expr(f"({at} - _lo) div _w").alias("_b"),
        F.explode(F.sequence(F.lit(0), (F.col("_ns") - 1).cast("int"))).alias("_s"))

    start = F.greatest(F.coalesce(F.col(valid_from), F.col("_lo")), F.col("_lo"))
    end = F.least(F.coalesce(F.col(valid_to) - 1, F.col("_hi")), F.col("_hi"))
    salt_src = F.col(salt_by) if salt_by else F.col(valid_from)
    rb = (right.join(grid, key, "inner")
          .select(*right.columns, "_lo", "_w", "_ns", start.alias("_start"), end.alias("_end"))
          .where(F.col("_start") <= F.col("_end"))
          .select(*right.columns,
                  F.explode(F.sequence(F.expr("(_start - _lo) div _w"),
                                       F.expr("(_end - _lo) div _w"))).alias("_b"),
                  F.pmod(F.xxhash64(salt_src), F.col("_ns")).cast("int").alias("_s")))

    lcols = list(left.columns)
    rcols = [c for c in right.columns if c != key]
    clash = set(lcols) & set(rcols)
    if clash:
        raise ValueError(f"left and right share columns {sorted(clash)}")
    # The output of a fan-out join is far larger than its input, so the exchange keeps the full
    # shuffle parallelism instead of being coalesced to the (small) input's size.
    parts = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lb = lb.repartition(parts, key, "_b", "_s").alias("_l")
    rb = rb.repartition(parts, key, "_b", "_s").alias("_r")
    L, R = (lambda n: F.col(f"_l.{n}")), (lambda n: F.col(f"_r.{n}"))
    cond = ((L(key) == R(key)) & (L("_b") == R("_b")) & (L("_s") == R("_s"))
            & (R(valid_from).isNull() | (R(valid_from) <= L(at)))
            & (R(valid_to).isNull() | (L(at) < R(valid_to))))
    matched = lb.join(rb, cond, "inner").select(*[L(c).alias(c) for c in lcols],
                                                 *[R(c).alias(c) for c in rcols])
    if how == "inner":
        return matched
    matched = materialize(matched, "asof-matched")
    hit = matched.select(F.col(at)).distinct()
    missed = left.join(hit, at, "left_anti")
    for c in rcols:
        missed = missed.withColumn(c, F.lit(None).cast(right.schema[c].dataType))
    return matched.unionByName(missed.select(*lcols, *rcols))


def running_total(probes: DataFrame, changes: DataFrame, key: str, at: str, inclusive: bool = True,
                  name: str = "total", rows_per_block: int = 1_000_000) -> DataFrame:
    """``probes`` with the sum of the changes of the same key up to position ``at``, as column ``name``.

    ``changes`` has ``key``, ``at`` and ``delta``. A change at a probe's own position counts if ``inclusive``. Counting
    what is open at a moment this way (+1 where it opens, -1 where it closes) takes one row for each change,
    where a join would make one for each pair. Positions are cut into blocks, so that a hot key's running sum is
    spread over tasks: each block is summed by itself, and starts with the sum of the key's blocks before it.
    """
    stats = changes.agg(F.min(at).alias("lo"), F.max(at).alias("hi"), F.count(F.lit(1)).alias("n")).first()
    low, high = stats["lo"] or 0, stats["hi"] or 0
    width = max(1, -(-(high - low + 1) // max(1, -(-stats["n"] // rows_per_block))))
    block = F.expr(f"(greatest(least({at}, {high}), {low}) - {low}) div {width}")
    rank = F.lit(1 if inclusive else -1)
    packed = F.struct(*probes.columns)
    rows = (changes.select(key, at, F.lit(0).alias("_rank"), F.col("delta").cast("bigint").alias("_delta"))
            .unionByName(probes.select(key, at, rank.alias("_rank"), F.lit(0).cast("bigint").alias("_delta"), packed.alias("_probe")),
                         allowMissingColumns=True).withColumn("_block", block))
    sums = changes.select(key, block.alias("_block"), "delta").groupBy(key, "_block").agg(F.sum("delta").alias("_held"))
    reached = probes.select(key, block.alias("_block")).distinct()
    starts = (sums.join(reached, [key, "_block"], "full_outer")
              .withColumn("_start", F.sum("_held").over(Window.partitionBy(key).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)))
              .select(key, "_block", "_start"))
    inside = F.sum("_delta").over(Window.partitionBy(key, "_block").orderBy(at, "_rank").rowsBetween(Window.unboundedPreceding, 0))
    return (rows.withColumn("_inside", inside).where(F.col("_probe").isNotNull()).join(starts, [key, "_block"], "left")
            .select("_probe.*", (F.col("_inside") + F.coalesce("_start", F.lit(0))).alias(name)))
