"""Change capture of the rules table: filter, unwrap and flatten raw change envelopes.

The raw feed holds one row per captured change: a struct key (``key.event_type``) and a change
envelope (``before``, ``after``, ``source``, ``op``, ``ts_ms``), or a null value for a tombstone
that follows a delete. The capture also sees writes to other tables, which must not feed back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmaker.sources.logs import distinct_records

# The captured table that holds the campaign rules.
RULES_TABLE = "promo_rules"
RULES_SCHEMA = "public"

CHANGELOG_COLUMNS = ["seq", "event_type", "op", "min_stake", "reward", "active", "commit_ts"]


def of_other_table(table: str = RULES_TABLE, schema: str = RULES_SCHEMA) -> Column:
    """A change whose source isn't the rules table. Tombstones name no source, and are not of another table."""
    own = (F.col("value.source.table") == F.lit(table)) & (F.col("value.source.schema") == F.lit(schema))
    return F.col("value").isNotNull() & ~F.coalesce(own, F.lit(False))


def cdc_table_filter(raw: DataFrame, table: str = RULES_TABLE, schema: str = RULES_SCHEMA) -> DataFrame:
    """Keep each change of ``schema.table`` once; tombstones are kept when they name a rule key."""
    is_table = (F.col("value.source.table") == F.lit(table)) & (F.col("value.source.schema") == F.lit(schema))
    tombstone = F.col("value").isNull() & F.col("key.event_type").isNotNull()
    return distinct_records(raw.where(F.coalesce(is_table, F.lit(False)) | tombstone))


def cdc_unwrap(kept: DataFrame) -> DataFrame:
    """Flatten kept changes to the after-image, keyed by ``event_type``; decimals as doubles.

    ``op`` is the envelope's, or ``d`` for a tombstone; a delete carries no image. The
    before-image and columns added to the table later (such as ``updated_by``) are not carried.
    """
    op = F.coalesce(F.col("value.op"), F.lit("d"))
    live = op != F.lit("d")
    return kept.select(
        "seq", "record_ts",
        F.col("key.event_type").alias("event_type"),
        op.alias("op"),
        F.when(live, F.col("value.after.min_stake").cast("double")).alias("min_stake"),
        F.when(live, F.col("value.after.reward")).alias("reward"),
        F.when(live, F.col("value.after.active")).alias("active"),
        F.timestamp_millis(F.col("value.source.ts_ms")).alias("commit_ts"),
    )


def rule_capture_job(raw: DataFrame, table: str = RULES_TABLE) -> DataFrame:
    """The keyed rule changelog that running jobs read."""
    return cdc_unwrap(cdc_table_filter(raw, table)).select(*CHANGELOG_COLUMNS)


def rule_capture_lag(raw: DataFrame, table: str = RULES_TABLE) -> DataFrame:
    """Delay from commit in the database to capture, per change envelope (tombstones excluded)."""
    kept = cdc_table_filter(raw, table).where(F.col("value").isNotNull())
    commit_ts = F.timestamp_millis(F.col("value.source.ts_ms"))
    lag = (F.unix_micros("record_ts") - F.col("value.source.ts_ms") * F.lit(1000)).cast("double") / F.lit(1e3)
    return kept.select("seq", F.col("key.event_type").alias("event_type"),
                       F.col("value.op").alias("op"), commit_ts.alias("commit_ts"),
                       lag.alias("lag_ms"))


SCAN_COLUMNS = ["seq", "op", "event_type", "min_stake", "reward", "active"]


def snapshot_rows(rules: DataFrame) -> DataFrame:
    """The rules table at capture start, as changelog rows with op 'r' and no position."""
    return rules.select(F.lit(None).cast("bigint").alias("seq"),
                        F.lit(None).cast("timestamp").alias("record_ts"), F.lit("r").alias("op"),
                        "event_type", F.col("min_stake").cast("double").alias("min_stake"),
                        "reward", "active")


def rule_changelog(rules: DataFrame, raw: DataFrame, table: str = RULES_TABLE) -> DataFrame:
    """Snapshot rows and captured changes, with each change's capture time (``record_ts``)."""
    changes = cdc_unwrap(cdc_table_filter(raw, table)).select("seq", "record_ts", *SCAN_COLUMNS[1:])
    return snapshot_rows(rules).unionByName(changes)


def rule_cdc_scan(rules: DataFrame, raw: DataFrame, table: str = RULES_TABLE) -> DataFrame:
    """The rules table as one flat changelog: snapshot rows, then every captured change."""
    return rule_changelog(rules, raw, table).select(*SCAN_COLUMNS)
