"""Jobs that turn raw input into records: the CSV loader and the message-log decoder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmaker.session import job_dir
from playmaker.sources import feed_csv, topic_decode
from playmaker.sources.tables import Tables


def csv_bet_rows(spark: SparkSession, root: str) -> DataFrame:
    return feed_csv.csv_rows(Tables(spark, root).feed_lines, "bets")


def csv_match_event_rows(spark: SparkSession, root: str) -> DataFrame:
    return feed_csv.csv_rows(Tables(spark, root).feed_lines, "match_events")


def csv_rejected_lines(spark: SparkSession, root: str) -> DataFrame:
    return feed_csv.rejected_lines(Tables(spark, root).feed_lines)


def feed_file_load(spark: SparkSession, root: str) -> DataFrame:
    """Publish every feed file to its log and quarantine, then report per file."""
    lines = Tables(spark, root).feed_lines
    feed_csv.publish(lines, job_dir(spark, "feed-load"))
    return feed_csv.load_summary(lines)


def record_decode_bets(spark: SparkSession, root: str) -> DataFrame:
    return topic_decode.decoded(Tables(spark, root).topic_records, "bets")


def record_decode_match_events(spark: SparkSession, root: str) -> DataFrame:
    return topic_decode.decoded(Tables(spark, root).topic_records, "match_events")


def corrupt_records(spark: SparkSession, root: str) -> DataFrame:
    return topic_decode.corrupt_records(Tables(spark, root).topic_records)


def corrupt_record_counts(spark: SparkSession, root: str) -> DataFrame:
    return topic_decode.corrupt_record_counts(Tables(spark, root).topic_records)


def topic_key_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return topic_decode.topic_key_mismatch(Tables(spark, root).topic_records)


# DuckDB statement of the CSV rules: strip one CR, skip blank lines, split on every comma, drop
# trailing empty fields, bind six fields, parse numbers strictly.
_CSV_CTES = r"""
WITH l AS (SELECT DISTINCT ON (file, line_no) * FROM feed_lines WHERE line_no > 1),
t AS (SELECT *, CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END AS txt FROM l),
s AS (SELECT *, regexp_matches(txt, '^[ \t\n\x0B\f\r]*$') AS blank, string_split(txt, ',') AS parts FROM t),
f AS (SELECT *, coalesce(list_position(list_transform(list_reverse(parts), lambda x: x <> ''), true), 0) AS lastpos FROM s),
g AS (SELECT *, CASE WHEN lastpos = 0 THEN 0 ELSE len(parts) - lastpos + 1 END AS n_fields FROM f WHERE NOT blank),
b AS (
  SELECT file, line_no, topic, line, n_fields, parts[1] AS bet_id, parts[2] AS player_id, parts[3] AS event_id,
         parts[4] AS market, parts[5] AS stake_txt, parts[6] AS status,
         CASE WHEN regexp_matches(parts[5], '^[ \t\n\x0B\f\r]*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)[ \t\n\x0B\f\r]*$')
              THEN TRY_CAST(trim(parts[5], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END AS stake
  FROM g WHERE topic = 'bets'),
m AS (
  SELECT file, line_no, topic, line, n_fields, parts[1] AS event_id, parts[3] AS event_type,
         CASE WHEN regexp_matches(parts[2], '^[+-]?[0-9]+$') THEN TRY_CAST(parts[2] AS INTEGER) END AS minute,
         CASE WHEN regexp_matches(parts[4], '^[+-]?[0-9]+$') THEN TRY_CAST(parts[4] AS INTEGER) END AS home_score,
         CASE WHEN regexp_matches(parts[5], '^[+-]?[0-9]+$') THEN TRY_CAST(parts[5] AS INTEGER) END AS away_score,
         CASE WHEN regexp_matches(parts[6], '^[+-]?[0-9]+$') THEN TRY_CAST(parts[6] AS BIGINT) END AS ts
  FROM g WHERE topic = 'match_events')
"""

CSV_BET_ROWS_SQL = _CSV_CTES + """
SELECT file, line_no, bet_id, player_id, event_id, market, stake, status FROM b
WHERE n_fields >= 6 AND stake IS NOT NULL
"""

CSV_MATCH_EVENT_ROWS_SQL = _CSV_CTES + """
SELECT file, line_no, event_id, minute, event_type, home_score, away_score, ts FROM m
WHERE n_fields >= 6 AND minute IS NOT NULL AND home_score IS NOT NULL AND away_score IS NOT NULL AND ts IS NOT NULL
"""

CSV_REJECTED_LINES_SQL = _CSV_CTES + """
SELECT file, line_no, topic, line, CASE WHEN n_fields < 6 THEN 'short_row' ELSE 'bad_number' END AS reason
FROM b WHERE n_fields < 6 OR stake IS NULL
UNION ALL
SELECT file, line_no, topic, line, CASE WHEN n_fields < 6 THEN 'short_row' ELSE 'bad_number' END
FROM m WHERE n_fields < 6 OR minute IS NULL OR home_score IS NULL OR away_score IS NULL OR ts IS NULL
"""

# DuckDB statement of the decoding rules, by the JSON type of each field.
_DECODE_CTES = """
WITH r0 AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_records),
r AS (SELECT * EXCLUDE (value), value AS raw, CASE WHEN json_valid(value) THEN value END AS value FROM r0),
j AS (SELECT *, coalesce(json_type(value) = 'OBJECT', false) AS obj FROM r),
d AS (
  SELECT *,
    CASE WHEN raw IS NULL THEN 'null_value'
         WHEN NOT obj THEN 'bad_json'
         WHEN topic = 'bets' AND (
              coalesce(json_type(value, '$.bet_id'), 'NULL') = 'NULL' OR coalesce(json_type(value, '$.player_id'), 'NULL') = 'NULL'
           OR coalesce(json_type(value, '$.event_id'), 'NULL') = 'NULL' OR coalesce(json_type(value, '$.market'), 'NULL') = 'NULL'
           OR coalesce(json_type(value, '$.stake'), 'NULL') = 'NULL' OR coalesce(json_type(value, '$.status'), 'NULL') = 'NULL')
           THEN 'missing_field'
         WHEN topic = 'bets' AND NOT (
              json_type(value, '$.bet_id') = 'VARCHAR' AND json_type(value, '$.player_id') = 'VARCHAR'
          AND json_type(value, '$.event_id') = 'VARCHAR' AND json_type(value, '$.market') = 'VARCHAR'
          AND json_type(value, '$.status') = 'VARCHAR'
          AND json_type(value, '$.stake') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT'))
           THEN 'wrong_type'
         WHEN topic = 'match_events' AND (
              coalesce(json_type(value, '$.event_id'), 'NULL') = 'NULL' OR coalesce(json_type(value, '$.minute'), 'NULL') = 'NULL'
           OR coalesce(json_type(value, '$.event_type'), 'NULL') = 'NULL' OR coalesce(json_type(value, '$.home_score'), 'NULL') = 'NULL'
           OR coalesce(json_type(value, '$.away_score'), 'NULL') = 'NULL' OR coalesce(json_type(value, '$.ts'), 'NULL') = 'NULL')
           THEN 'missing_field'
         WHEN topic = 'match_events' AND NOT (
              json_type(value, '$.event_id') = 'VARCHAR' AND json_type(value, '$.event_type') = 'VARCHAR'
          AND json_type(value, '$.minute') IN ('BIGINT', 'UBIGINT') AND json_type(value, '$.home_score') IN ('BIGINT', 'UBIGINT')
          AND json_type(value, '$.away_score') IN ('BIGINT', 'UBIGINT') AND json_type(value, '$.ts') IN ('BIGINT', 'UBIGINT')
          AND TRY_CAST(json_extract(value, '$.minute') AS INTEGER) IS NOT NULL
          AND TRY_CAST(json_extract(value, '$.home_score') AS INTEGER) IS NOT NULL
          AND TRY_CAST(json_extract(value, '$.away_score') AS INTEGER) IS NOT NULL
          AND TRY_CAST(json_extract(value, '$.ts') AS BIGINT) IS NOT NULL)
           THEN 'wrong_type'
    END AS reason
  FROM j)
"""

RECORD_DECODE_BETS_SQL = _DECODE_CTES + """
SELECT "partition", "offset", "timestamp", key,
       json_extract_string(value, '$.bet_id') AS bet_id, json_extract_string(value, '$.player_id') AS player_id,
       json_extract_string(value, '$.event_id') AS event_id, json_extract_string(value, '$.market') AS market,
       CAST(json_extract(value, '$.stake') AS DOUBLE) AS stake, json_extract_string(value, '$.status') AS status
FROM d WHERE topic = 'bets' AND reason IS NULL
"""

RECORD_DECODE_MATCH_EVENTS_SQL = _DECODE_CTES + """
SELECT "partition", "offset", "timestamp", key,
       json_extract_string(value, '$.event_id') AS event_id, CAST(json_extract(value, '$.minute') AS INTEGER) AS minute,
       json_extract_string(value, '$.event_type') AS event_type,
       CAST(json_extract(value, '$.home_score') AS INTEGER) AS home_score,
       CAST(json_extract(value, '$.away_score') AS INTEGER) AS away_score,
       CAST(json_extract(value, '$.ts') AS BIGINT) AS ts
FROM d WHERE topic = 'match_events' AND reason IS NULL
"""

CORRUPT_RECORDS_SQL = _DECODE_CTES + """
SELECT topic, "partition", "offset", key, reason FROM d WHERE reason IS NOT NULL
"""

CORRUPT_RECORD_COUNTS_SQL = _DECODE_CTES + """
SELECT topic, reason, count(*) AS records FROM d WHERE reason IS NOT NULL GROUP BY ALL
"""

TOPIC_KEY_MISMATCH_SQL = _DECODE_CTES + """
SELECT topic, "partition", "offset", key,
       json_extract_string(value, CASE WHEN topic = 'bets' THEN '$.bet_id' ELSE '$.event_id' END) AS payload_key
FROM d WHERE reason IS NULL
  AND (key IS NULL OR key <> json_extract_string(value, CASE WHEN topic = 'bets' THEN '$.bet_id' ELSE '$.event_id' END))
"""
