"""Shared building blocks of the expected-result SQL kept beside each job as its own test.

The SQL runs on DuckDB over views named after the input tables. Each job module appends its own
final ``SELECT`` to these common table expressions, so the test states the expected result in
plain relational terms, independent of the Spark plan.
"""

# NaN stakes are flagged once, right after the scan, by their text form: DuckDB's isnan() can
# answer false for a NaN read through a pushed-down IS NOT NULL filter.
# Valid records once each, the bet history with neighbours, rule versions, judged events and
# candidates with their decisions.
BASE_CTES = """
WITH
vbets AS (
  SELECT DISTINCT ON (seq) seq, record_ts, bet_id, player_id, event_id, market, stake, status,
         coalesce(CAST(stake AS VARCHAR) IN ('nan', '-nan'), false) AS stake_nan
  FROM bets
  WHERE bet_id IS NOT NULL AND event_id IS NOT NULL AND status IS NOT NULL AND stake IS NOT NULL
),
hist AS (
  SELECT *, seq AS valid_from, lead(seq) OVER w AS valid_to,
         coalesce(status = 'OPEN', false) AS is_open,
         lag(coalesce(status = 'OPEN', false)) OVER w AS prev_open,
         lead(coalesce(status = 'OPEN', false)) OVER w AS next_open,
         lead(status) OVER w AS next_status,
         lead(record_ts) OVER w AS next_ts
  FROM vbets
  WINDOW w AS (PARTITION BY event_id, bet_id ORDER BY seq)
),
vev AS (
  SELECT DISTINCT ON (seq) seq, record_ts, event_id, minute, event_type, home_score, away_score, ts
  FROM match_events WHERE event_id IS NOT NULL
),
kept AS (
  SELECT DISTINCT ON (seq) * FROM rule_changes
  WHERE coalesce(struct_extract(struct_extract(value, 'source'), 'table') = 'promo_rules', false)
     OR (value IS NULL AND key.event_type IS NOT NULL)
),
changes AS (
  SELECT seq, record_ts, coalesce(value.op, 'd') AS op, key.event_type AS event_type,
         CASE WHEN coalesce(value.op, 'd') <> 'd' THEN CAST(value.after.min_stake AS DOUBLE) END AS min_stake,
         CASE WHEN coalesce(value.op, 'd') <> 'd' THEN value.after.reward END AS reward,
         CASE WHEN coalesce(value.op, 'd') <> 'd' THEN value.after.active END AS active,
         make_timestamp(value.source.ts_ms * 1000) AS commit_ts,
         value.source.ts_ms AS commit_ms
  FROM kept
),
changelog AS (
  SELECT CAST(NULL AS BIGINT) AS seq, CAST(NULL AS TIMESTAMPTZ) AS record_ts, 'r' AS op, event_type,
         CAST(min_stake AS DOUBLE) AS min_stake, reward, active
  FROM promo_rules
  UNION ALL
  SELECT seq, record_ts, op, event_type, min_stake, reward, active FROM changes
),
versions AS (
  SELECT event_type, seq AS valid_from,
         lead(seq) OVER (PARTITION BY event_type ORDER BY seq ASC NULLS FIRST) AS valid_to,
         op = 'd' AS deleted,
         CASE WHEN op <> 'd' THEN min_stake END AS min_stake,
         CASE WHEN op <> 'd' THEN reward END AS reward,
         CASE WHEN op <> 'd' THEN active END AS active,
         record_ts
  FROM changelog
),
judged AS (
  SELECT e.seq AS event_seq, e.event_id, e.event_type, e.record_ts AS event_ts,
         v.valid_from AS rule_from, v.deleted AS rule_deleted,
         coalesce(NOT v.deleted, false) AS rule_found,
         CASE WHEN NOT v.deleted THEN v.min_stake END AS min_stake,
         CASE WHEN NOT v.deleted THEN v.reward END AS reward,
         CASE WHEN NOT v.deleted THEN v.active END AS active
  FROM vev e LEFT JOIN versions v
    ON v.event_type = e.event_type
   AND (v.valid_from IS NULL OR v.valid_from <= e.seq)
   AND (v.valid_to IS NULL OR e.seq < v.valid_to)
),
pairs AS (
  SELECT j.*, h.valid_from AS bet_seq, h.bet_id, h.player_id, h.stake, h.stake_nan
  FROM judged j JOIN hist h
    ON h.event_id = j.event_id AND h.is_open
   AND h.valid_from <= j.event_seq AND (h.valid_to IS NULL OR j.event_seq < h.valid_to)
),
cands AS (
  SELECT event_seq, event_id, event_type, event_ts, bet_seq, bet_id, player_id, stake, stake_nan,
         rule_from, rule_deleted, rule_found, min_stake, active,
         CASE WHEN NOT rule_found THEN 'no_rule'
              WHEN active = false THEN 'inactive'
              WHEN NOT stake_nan AND NOT isnan(min_stake) AND stake < min_stake THEN 'below_min_stake'
              ELSE 'offered' END AS decision,
         reward AS rule_reward
  FROM pairs
),
cand AS (
  SELECT *, CASE WHEN decision = 'offered' THEN rule_reward END AS reward FROM cands
),
offer_rows AS (
  SELECT player_id, bet_id, event_id, event_type, stake, reward, event_seq, bet_seq, event_ts, stake_nan
  FROM cand WHERE decision = 'offered'
)
"""
