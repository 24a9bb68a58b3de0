"""Jobs that audit the input logs: invalid, redelivered, re-sent and late records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmaker.plans.inputs import Inputs
from playmaker.plans.expected_sql import BASE_CTES
from playmaker.sources import cdc, logs


def bet_record_validation(spark: SparkSession, root: str) -> DataFrame:
    return logs.bet_record_validation(Inputs(spark, root).bets)


BET_RECORD_VALIDATION_SQL = """
SELECT seq, bet_id, event_id, player_id, status,
       CASE WHEN bet_id IS NULL THEN 'null_bet_id' WHEN event_id IS NULL THEN 'null_event_id'
            WHEN status IS NULL THEN 'null_status' ELSE 'null_stake' END AS reason
FROM (SELECT DISTINCT ON (seq) * FROM bets)
WHERE bet_id IS NULL OR event_id IS NULL OR status IS NULL OR stake IS NULL
"""


def match_event_validation(spark: SparkSession, root: str) -> DataFrame:
    return logs.match_event_validation(Inputs(spark, root).match_events)


MATCH_EVENT_VALIDATION_SQL = """
SELECT seq, event_id, event_type,
       CASE WHEN event_id IS NULL THEN 'null_event_id' WHEN event_type IS NULL THEN 'null_event_type'
            WHEN minute IS NULL THEN 'null_minute' WHEN home_score IS NULL THEN 'null_home_score'
            WHEN away_score IS NULL THEN 'null_away_score' ELSE 'null_ts' END AS reason,
       event_id IS NULL AS dropped
FROM (SELECT DISTINCT ON (seq) * FROM match_events)
WHERE event_id IS NULL OR event_type IS NULL OR minute IS NULL OR home_score IS NULL
   OR away_score IS NULL OR ts IS NULL
"""


def redelivered_records(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    return (logs.redelivered(inp.bets, "bets")
            .unionByName(logs.redelivered(inp.match_events, "match_events"))
            .unionByName(logs.redelivered(inp.rule_changes, "rule_changes")))


REDELIVERED_RECORDS_SQL = """
SELECT 'bets' AS source, seq, count(*) AS copies FROM bets GROUP BY seq HAVING count(*) > 1
UNION ALL
SELECT 'match_events', seq, count(*) FROM match_events GROUP BY seq HAVING count(*) > 1
UNION ALL
SELECT 'rule_changes', seq, count(*) FROM rule_changes GROUP BY seq HAVING count(*) > 1
"""


def late_records(spark: SparkSession, root: str, slack_seconds: float = 60.0) -> DataFrame:
    inp = Inputs(spark, root)
    return (logs.late_records(inp.bets, "bets", slack_seconds)
            .unionByName(logs.late_records(inp.match_events, "match_events", slack_seconds)))


LATE_RECORDS_SQL = """
WITH b AS (SELECT DISTINCT ON (seq) seq, record_ts FROM bets),
     e AS (SELECT DISTINCT ON (seq) seq, record_ts FROM match_events),
     s AS (
  SELECT 'bets' AS source, seq, record_ts,
         max(record_ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest FROM b
  UNION ALL
  SELECT 'match_events', seq, record_ts,
         max(record_ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) FROM e)
SELECT source, seq, record_ts, (epoch_us(newest) - epoch_us(record_ts)) / 1e6 AS behind_seconds
FROM s WHERE (epoch_us(newest) - epoch_us(record_ts)) / 1e6 > 60
"""


def match_event_resends(spark: SparkSession, root: str) -> DataFrame:
    """Events sent again with identical content under a new position (null equals null)."""
    events = Inputs(spark, root).valid_events
    content = ["event_id", "minute", "event_type", "home_score", "away_score", "ts"]
    return (events.groupBy(*content).agg(F.count(F.lit(1)).alias("copies"),
                                         F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))
            .where(F.col("copies") >= 2))


MATCH_EVENT_RESENDS_SQL = BASE_CTES + """
SELECT event_id, minute, event_type, home_score, away_score, ts, count(*) AS copies,
       min(seq) AS first_seq, max(seq) AS last_seq
FROM vev GROUP BY ALL HAVING count(*) >= 2
"""


def bet_stream_scan_batch(spark: SparkSession, root: str) -> DataFrame:
    """The valid bet records once each, read as a batch (the stream job gives the same rows)."""
    return Inputs(spark, root).valid_bets


BET_STREAM_SCAN_SQL = BASE_CTES + """
SELECT seq, record_ts, bet_id, player_id, event_id, market, stake, status FROM vbets
"""


def match_event_stream_scan_batch(spark: SparkSession, root: str) -> DataFrame:
    return Inputs(spark, root).valid_events


MATCH_EVENT_STREAM_SCAN_SQL = BASE_CTES + """
SELECT seq, record_ts, event_id, minute, event_type, home_score, away_score, ts FROM vev
"""


def stream_ordered_merge_batch(spark: SparkSession, root: str) -> DataFrame:
    """All distinct valid records of the three logs in one order: seq, then bets and rules first."""
    inp = Inputs(spark, root)
    rules = cdc.cdc_table_filter(inp.rule_changes)
    return (inp.valid_bets.select(F.lit("bet").alias("source"), "seq", "record_ts",
                                  F.col("bet_id").alias("key"))
            .unionByName(rules.select(F.lit("rule").alias("source"), "seq", "record_ts",
                                      F.col("key.event_type").alias("key")))
            .unionByName(inp.valid_events.select(F.lit("match_event").alias("source"), "seq",
                                                 "record_ts", F.col("event_id").alias("key"))))


STREAM_ORDERED_MERGE_SQL = BASE_CTES + """
SELECT 'bet' AS source, seq, record_ts, bet_id AS key FROM vbets
UNION ALL SELECT 'rule', seq, record_ts, key.event_type FROM kept
UNION ALL SELECT 'match_event', seq, record_ts, event_id FROM vev
"""
