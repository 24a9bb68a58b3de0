"""Jobs over the captured rules: the flat changelog, versions, rules in force and their effect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmaker.functions.records import seconds_between
from playmaker.operators import reports
from playmaker.operators import rules as ops
from playmaker.plans.inputs import Inputs
from playmaker.plans.expected_sql import BASE_CTES
from playmaker.sources import cdc


def rule_cdc_scan(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    return cdc.rule_cdc_scan(inp.promo_rules, inp.rule_changes)


RULE_CDC_SCAN_SQL = BASE_CTES + """
SELECT seq, op, event_type, min_stake, reward, active FROM changelog
"""


def rule_capture_job(spark: SparkSession, root: str) -> DataFrame:
    return cdc.rule_capture_job(Inputs(spark, root).rule_changes)


RULE_CAPTURE_JOB_SQL = BASE_CTES + """
SELECT seq, event_type, op, min_stake, reward, active, commit_ts FROM changes
"""


def rule_capture_lag(spark: SparkSession, root: str) -> DataFrame:
    return cdc.rule_capture_lag(Inputs(spark, root).rule_changes)


RULE_CAPTURE_LAG_SQL = BASE_CTES + """
SELECT seq, event_type, op, commit_ts, (epoch_us(record_ts) - commit_ms * 1000) / 1e3 AS lag_ms
FROM changes WHERE commit_ms IS NOT NULL
"""


def rule_versions(spark: SparkSession, root: str) -> DataFrame:
    return Inputs(spark, root).versions.select(*ops.VERSION_COLUMNS)


RULE_VERSIONS_SQL = BASE_CTES + """
SELECT event_type, valid_from, valid_to, deleted, min_stake, reward, active FROM versions
"""


def current_rules(spark: SparkSession, root: str) -> DataFrame:
    return ops.current_rules(Inputs(spark, root).changelog)


CURRENT_RULES_SQL = BASE_CTES + """
SELECT event_type, min_stake, reward, active, valid_from AS since_seq FROM versions
WHERE valid_to IS NULL AND NOT deleted
"""


def rules_as_of(spark: SparkSession, root: str) -> DataFrame:
    return Inputs(spark, root).judged.select(
        "event_seq", "event_id", "event_type", "rule_found", "min_stake", "reward", "active")


RULES_AS_OF_SQL = BASE_CTES + """
SELECT event_seq, event_id, event_type, rule_found, min_stake, reward, active FROM judged
"""


def unruled_event_types(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    return reports.unruled_event_types(inp.judged, inp.versions)


UNRULED_EVENT_TYPES_SQL = BASE_CTES + """
SELECT j.event_type, count(*) AS events, count(*) FILTER (WHERE NOT rule_found) AS without_rule,
       coalesce(bool_or(r.event_type IS NOT NULL), false) AS ever_ruled
FROM judged j
LEFT JOIN (SELECT DISTINCT event_type FROM versions WHERE NOT deleted) r ON r.event_type = j.event_type
GROUP BY j.event_type
"""


def rule_effect_delay(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    return reports.rule_effect_delay(inp.versions, inp.judged)


RULE_EFFECT_DELAY_SQL = BASE_CTES + """
SELECT v.event_type, v.valid_from, v.deleted, f.first_event_seq,
       (epoch_us(f.first_ts) - epoch_us(v.record_ts)) / 1e6 AS delay_seconds
FROM versions v
LEFT JOIN (SELECT event_type, rule_from, min(event_seq) AS first_event_seq,
                  arg_min(event_ts, event_seq) AS first_ts
           FROM judged WHERE rule_from IS NOT NULL GROUP BY ALL) f
  ON f.event_type = v.event_type AND f.rule_from = v.valid_from
WHERE v.valid_from IS NOT NULL
"""


def cdc_table_filter(spark: SparkSession, root: str) -> DataFrame:
    """The captured changes that belong to the rules table, once each, as raw envelopes."""
    kept = cdc.cdc_table_filter(Inputs(spark, root).rule_changes)
    return kept.select("seq", "record_ts", F.col("key.event_type").alias("event_type"),
                       F.coalesce(F.col("value.op"), F.lit("d")).alias("op"),
                       F.col("value").isNull().alias("tombstone"))


CDC_TABLE_FILTER_SQL = BASE_CTES + """
SELECT seq, record_ts, key.event_type AS event_type, coalesce(value.op, 'd') AS op, value IS NULL AS tombstone
FROM kept
"""


def live_rule_edit_latency(spark: SparkSession, root: str) -> DataFrame:
    """Per rule edit: when it was committed, when it was captured, and when the first match
    event was judged under it, with the delays between them in seconds.

    The edit-to-effect delay a running deployment sees is at least the capture delay plus the
    wait for the next event of that type; events are judged in the micro-batch that reads them.
    """
    inp = Inputs(spark, root)
    kept = cdc.cdc_table_filter(inp.rule_changes).select(
        "seq", F.col("record_ts").alias("captured_ts"),
        F.timestamp_millis(F.col("value.source.ts_ms")).alias("commit_ts"))
    effect = reports.rule_effect_delay(inp.versions, inp.judged)
    first_ts = inp.judged.select(F.col("event_seq").alias("first_event_seq"),
                                 F.col("event_ts").alias("first_event_ts"))
    joined = (effect.join(kept, effect["valid_from"] == kept["seq"], "left")
              .join(first_ts, "first_event_seq", "left"))
    return joined.select(
        "event_type", "valid_from", "deleted", "commit_ts", "captured_ts", "first_event_seq",
        "first_event_ts",
        seconds_between("captured_ts", "commit_ts").alias("capture_seconds"),
        seconds_between("first_event_ts", "commit_ts").alias("edit_to_effect_seconds"))


LIVE_RULE_EDIT_LATENCY_SQL = BASE_CTES + """
SELECT v.event_type, v.valid_from, v.deleted, k.commit_ts, k.record_ts AS captured_ts,
       f.first_event_seq, f.first_ts AS first_event_ts,
       (epoch_us(k.record_ts) - k.commit_ms * 1000) / 1e6 AS capture_seconds,
       (epoch_us(f.first_ts) - k.commit_ms * 1000) / 1e6 AS edit_to_effect_seconds
FROM versions v
LEFT JOIN changes k ON k.seq = v.valid_from
LEFT JOIN (SELECT event_type, rule_from, min(event_seq) AS first_event_seq,
                  arg_min(event_ts, event_seq) AS first_ts
           FROM judged WHERE rule_from IS NOT NULL GROUP BY ALL) f
  ON f.event_type = v.event_type AND f.rule_from = v.valid_from
WHERE v.valid_from IS NOT NULL
"""
