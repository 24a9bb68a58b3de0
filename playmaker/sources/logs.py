"""The bet and match event logs in batch form: copies removed once, invalid records set aside.

A row sharing its ``seq`` with another is the same record delivered again, so keeping one row per
``seq`` is exact. A bet is valid when ``bet_id``, ``event_id``, ``status`` and ``stake`` are all
present; a match event when ``event_id`` is. Values are never trimmed or case-folded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmaker.functions.records import BET_REQUIRED, bet_is_valid, first_null_reason

BET_COLUMNS = ["seq", "record_ts", "bet_id", "player_id", "event_id", "market", "stake", "status"]
MATCH_EVENT_COLUMNS = ["seq", "record_ts", "event_id", "minute", "event_type", "home_score",
                       "away_score", "ts"]
# Match event fields whose absence is reported, in reporting order.
MATCH_EVENT_REPORTED = ("event_id", "event_type", "minute", "home_score", "away_score", "ts")


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per ``seq``: redelivered copies are identical, so any one of them stands for all."""
    return df.dropDuplicates(["seq"])


def valid_bets(bets: DataFrame) -> DataFrame:
    """Valid bet records, once each."""
    return distinct_records(bets.where(bet_is_valid())).select(*BET_COLUMNS)


def valid_match_events(events: DataFrame) -> DataFrame:
    """Valid match events, once each. Re-sent events under a new ``seq`` are all kept."""
    return distinct_records(events.where(F.col("event_id").isNotNull())).select(*MATCH_EVENT_COLUMNS)


def bet_record_validation(bets: DataFrame) -> DataFrame:
    """Distinct bet records the engine skips, with the first missing required field."""
    return (distinct_records(bets.where(~bet_is_valid()))
            .select("seq", "bet_id", "event_id", "player_id", "status",
                    first_null_reason(BET_REQUIRED).alias("reason")))


def match_event_validation(events: DataFrame) -> DataFrame:
    """Distinct match events with a missing field; only a missing match drops the event."""
    reason = first_null_reason(MATCH_EVENT_REPORTED)
    return (distinct_records(events).withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("seq", "event_id", "event_type", "reason",
                    F.col("event_id").isNull().alias("dropped")))


def redelivered(df: DataFrame, source: str) -> DataFrame:
    """Positions delivered on more than one row, with the number of copies."""
    return (df.groupBy("seq").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
            .select(F.lit(source).alias("source"), "seq", "copies"))


def prior_max(df: DataFrame, order: str, value: str, out: str, rows_per_block: int = 1_000_000
              ) -> DataFrame:
    """Add ``out`` = max of ``value`` over rows with a smaller ``order`` (null for the first).

    A running maximum over the whole table, computed as a parallel prefix scan: rows are cut
    into ranges of ``order`` (blocks of about ``rows_per_block`` rows), each block is scanned by
    its own window, and the maxima of earlier blocks come from a small per-block table.
    """
    stats = df.agg(F.min(order).alias("lo"), F.max(order).alias("hi"),
                   F.count(F.lit(1)).alias("n")).first()
    if stats["n"] == 0:
        return df.withColumn(out, F.lit(None).cast(df.schema[value].dataType))
    blocks = max(1, -(-stats["n"] // rows_per_block))
    width = max(1, -(-(stats["hi"] - stats["lo"] + 1) // blocks))
    blocked = df.withColumn("_blk", F.expr(f"({order} - {stats['lo']}) div {width}"))
    per_block = blocked.groupBy("_blk").agg(F.max(value).alias("_bmax"))
    before = (per_block.withColumn(
        "_carry", F.max("_bmax").over(Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)))
        .select("_blk", "_carry"))
    inner = Window.partitionBy("_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (blocked.withColumn("_run", F.max(value).over(inner))
            .join(F.broadcast(before), "_blk", "left")
            .withColumn(out, F.greatest("_run", "_carry"))
            .drop("_blk", "_run", "_carry"))


def late_records(df: DataFrame, source: str, slack_seconds: float = 60.0) -> DataFrame:
    """Records whose producer time lags the newest time already processed by more than slack."""
    scanned = prior_max(distinct_records(df.select("seq", "record_ts")), "seq", "record_ts", "_newest")
    behind = (F.unix_micros("_newest") - F.unix_micros("record_ts")).cast("double") / F.lit(1e6)
    return (scanned.withColumn("behind_seconds", behind)
            .where(F.col("behind_seconds") > F.lit(float(slack_seconds)))
            .select(F.lit(source).alias("source"), "seq", "record_ts", "behind_seconds"))
