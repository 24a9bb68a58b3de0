"""Jobs over judged events and candidates: the fan-out, the decisions, the offers and their reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmaker.operators import bets as bet_ops
from playmaker.operators import offers as ops
from playmaker.operators import reports
from playmaker.operators import rules as rule_ops
from playmaker.plans.inputs import Inputs
from playmaker.plans.expected_sql import BASE_CTES
from playmaker.sinks.offers_table import dead_letters


def open_bets_asof_join(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    return ops.open_bets_asof_join(inp.valid_events, inp.history, inp.bets, inp.match_events)


OPEN_BETS_ASOF_JOIN_SQL = BASE_CTES + """
SELECT e.seq AS event_seq, e.event_id, e.event_type, h.valid_from AS bet_seq, h.bet_id, h.player_id, h.stake
FROM vev e LEFT JOIN hist h
  ON h.event_id = e.event_id AND h.is_open AND h.valid_from <= e.seq
 AND (h.valid_to IS NULL OR e.seq < h.valid_to)
"""


def event_fanout_counts(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    return ops.event_fanout_counts(inp.valid_events, inp.history)


EVENT_FANOUT_COUNTS_SQL = BASE_CTES + """
SELECT e.seq AS event_seq, e.event_id, e.event_type, count(h.bet_id) AS open_bets
FROM vev e LEFT JOIN hist h
  ON h.event_id = e.event_id AND h.is_open AND h.valid_from <= e.seq
 AND (h.valid_to IS NULL OR e.seq < h.valid_to)
GROUP BY ALL
"""


def hot_match_candidate_skew(spark: SparkSession, root: str) -> DataFrame:
    """How evenly the candidates of each match spread over salts of the bet id."""
    inp = Inputs(spark, root)
    return ops.candidate_skew(inp.valid_events, inp.history)


def idle_match_events(spark: SparkSession, root: str) -> DataFrame:
    return reports.idle_match_events(event_fanout_counts(spark, root))


IDLE_MATCH_EVENTS_SQL = BASE_CTES + """,
fan AS (
  SELECT e.seq AS event_seq, e.event_id, count(h.bet_id) AS open_bets
  FROM vev e LEFT JOIN hist h
    ON h.event_id = e.event_id AND h.is_open AND h.valid_from <= e.seq
   AND (h.valid_to IS NULL OR e.seq < h.valid_to)
  GROUP BY ALL)
SELECT event_id, count(*) AS events, count(*) FILTER (WHERE open_bets = 0) AS idle_events
FROM fan GROUP BY event_id
"""


def approx_fanout_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Quantiles of open bets met per event type, from a mergeable sketch (0.01% rank error)."""
    fan = event_fanout_counts(spark, root)
    q = F.percentile_approx("open_bets", [0.5, 0.9, 0.99], 10_000)
    return (fan.groupBy("event_type").agg(F.count(F.lit(1)).alias("events"), q.alias("_q"),
                                          F.max("open_bets").alias("max_open"))
            .select("event_type", "events", *[F.col("_q")[i].cast("double").alias(n)
                                              for i, n in enumerate(["p50", "p90", "p99"])],
                    "max_open"))


def candidate_decisions(spark: SparkSession, root: str) -> DataFrame:
    return Inputs(spark, root).candidates.select(*ops.CANDIDATE_COLUMNS)


CANDIDATE_DECISIONS_SQL = BASE_CTES + """
SELECT event_seq, event_id, event_type, bet_seq, bet_id, player_id, stake, decision, reward FROM cand
"""


def offers(spark: SparkSession, root: str) -> DataFrame:
    """Every offer earned, computed without writing any output (see offer_replay for the job)."""
    return Inputs(spark, root).offers


OFFER_REPLAY_SQL = BASE_CTES + """
SELECT player_id, bet_id, event_id, event_type, stake, reward, event_seq, bet_seq FROM offer_rows
"""


def latest_offer_per_player(spark: SparkSession, root: str) -> DataFrame:
    return reports.latest_offer_per_player(Inputs(spark, root).offers)


LATEST_OFFER_PER_PLAYER_SQL = BASE_CTES + """
SELECT player_id, arg_max(bet_id, (event_seq, bet_seq)) AS bet_id,
       arg_max(event_id, (event_seq, bet_seq)) AS event_id,
       arg_max(event_type, (event_seq, bet_seq)) AS event_type,
       arg_max(stake, (event_seq, bet_seq)) AS stake, arg_max(reward, (event_seq, bet_seq)) AS reward,
       max(event_seq) AS event_seq, arg_max(bet_seq, (event_seq, bet_seq)) AS bet_seq
FROM offer_rows WHERE player_id IS NOT NULL GROUP BY player_id
"""


def offer_first_seen(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    return reports.offer_first_seen(inp.candidates.where(F.col("decision") == F.lit("offered")))


OFFER_FIRST_SEEN_SQL = BASE_CTES + """
SELECT player_id, min(event_seq) AS first_event_seq, arg_min(event_ts, event_seq) AS first_offer_ts,
       count(*) AS offers
FROM offer_rows WHERE player_id IS NOT NULL GROUP BY player_id
"""


def rejection_audit(spark: SparkSession, root: str) -> DataFrame:
    return ops.rejection_audit(Inputs(spark, root).candidates)


REJECTION_AUDIT_SQL = BASE_CTES + """
SELECT event_seq, bet_seq, event_id, event_type, bet_id, player_id, stake, decision AS reason, min_stake
FROM cand WHERE decision <> 'offered'
"""


def rejection_totals(spark: SparkSession, root: str) -> DataFrame:
    return reports.rejection_totals(Inputs(spark, root).candidates)


REJECTION_TOTALS_SQL = BASE_CTES + """
SELECT event_type, decision, count(*) AS candidates FROM cand GROUP BY ALL
"""


def top_matches_by_candidates(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_matches_by_candidates(Inputs(spark, root).candidates)


TOP_MATCHES_BY_CANDIDATES_SQL = BASE_CTES + """
SELECT row_number() OVER (ORDER BY candidates DESC, event_id) AS rank, event_id, candidates, offered
FROM (SELECT event_id, count(*) AS candidates, count(*) FILTER (WHERE decision = 'offered') AS offered
      FROM cand GROUP BY event_id)
ORDER BY candidates DESC, event_id LIMIT 10
"""


def top_players_by_offers(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_players_by_offers(Inputs(spark, root).offers)


TOP_PLAYERS_BY_OFFERS_SQL = BASE_CTES + """
SELECT row_number() OVER (ORDER BY offers DESC, player_id) AS rank, player_id, offers, stake_sum
FROM (SELECT player_id, count(*) AS offers, sum(CASE WHEN NOT stake_nan THEN stake END) AS stake_sum
      FROM offer_rows WHERE player_id IS NOT NULL GROUP BY player_id)
ORDER BY offers DESC, player_id LIMIT 20
"""


def reward_liability_daily(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    return reports.reward_liability_daily(inp.candidates.where(F.col("decision") == F.lit("offered")))


REWARD_LIABILITY_DAILY_SQL = BASE_CTES + """
SELECT CAST(timezone('UTC', event_ts) AS DATE) AS day, reward, count(*) AS offers,
       count(DISTINCT player_id) AS players, sum(CASE WHEN NOT stake_nan THEN stake END) AS stake_sum
FROM offer_rows GROUP BY ALL
"""


def player_offer_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.player_offer_summary(Inputs(spark, root).candidates)


PLAYER_OFFER_SUMMARY_SQL = BASE_CTES + """
SELECT player_id, count(*) AS candidates, count(*) FILTER (WHERE decision = 'offered') AS offers,
       count(DISTINCT event_id) FILTER (WHERE decision = 'offered') AS matches_offered,
       coalesce(list_sort(list(DISTINCT reward) FILTER (WHERE decision = 'offered' AND reward IS NOT NULL)),
                []::VARCHAR[]) AS rewards
FROM cand WHERE player_id IS NOT NULL GROUP BY player_id
"""


def players_multi_offer_per_event(spark: SparkSession, root: str) -> DataFrame:
    return reports.players_multi_offer_per_event(Inputs(spark, root).offers)


PLAYERS_MULTI_OFFER_PER_EVENT_SQL = BASE_CTES + """
SELECT event_seq, player_id, any_value(event_id) AS event_id, count(*) AS offers,
       list(bet_id ORDER BY bet_seq) AS bet_ids
FROM offer_rows WHERE player_id IS NOT NULL GROUP BY event_seq, player_id HAVING count(*) >= 2
"""


def offers_per_match_type(spark: SparkSession, root: str) -> DataFrame:
    return reports.offers_per_match_type(Inputs(spark, root).offers)


OFFERS_PER_MATCH_TYPE_SQL = BASE_CTES + """
SELECT event_id, event_type, count(*) AS offers, count(DISTINCT player_id) AS players,
       sum(CASE WHEN NOT stake_nan THEN stake END) AS stake_sum
FROM offer_rows GROUP BY ALL
"""


def offers_by_rule_version(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    return reports.offers_by_rule_version(inp.versions, inp.judged, inp.candidates)


OFFERS_BY_RULE_VERSION_SQL = BASE_CTES + """
SELECT v.event_type, v.valid_from, v.deleted,
       (SELECT count(*) FROM judged j WHERE j.event_type = v.event_type AND j.rule_deleted IS NOT NULL
          AND j.rule_from IS NOT DISTINCT FROM v.valid_from) AS events,
       count(c.event_seq) AS candidates,
       count(c.event_seq) FILTER (WHERE c.decision = 'offered') AS offered,
       count(c.event_seq) FILTER (WHERE c.decision = 'inactive') AS inactive,
       count(c.event_seq) FILTER (WHERE c.decision = 'below_min_stake') AS below_min_stake,
       count(c.event_seq) FILTER (WHERE c.decision = 'no_rule') AS no_rule
FROM versions v LEFT JOIN cand c
  ON c.event_type = v.event_type AND c.rule_deleted IS NOT NULL
 AND c.rule_from IS NOT DISTINCT FROM v.valid_from
GROUP BY v.event_type, v.valid_from, v.deleted
"""


def offers_on_closed_bets(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    return reports.offers_on_closed_bets(inp.offers, bet_ops.closed_intervals(inp.history))


OFFERS_ON_CLOSED_BETS_SQL = BASE_CTES + """
SELECT o.event_seq, o.bet_seq, o.player_id, o.bet_id, o.event_id, h.valid_to AS close_seq,
       h.next_status AS close_status
FROM offer_rows o JOIN hist h
  ON h.event_id = o.event_id AND h.bet_id = o.bet_id AND h.valid_from = o.bet_seq
WHERE h.next_open = false
"""


def rule_backtest(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    return reports.rule_backtest(inp.candidates, rule_ops.current_rules(inp.changelog))


RULE_BACKTEST_SQL = BASE_CTES + """,
cur AS (SELECT event_type, min_stake, active FROM versions WHERE valid_to IS NULL AND NOT deleted)
SELECT c.event_type, c.decision,
       CASE WHEN r.event_type IS NULL THEN 'no_rule' WHEN r.active = false THEN 'inactive'
            WHEN NOT isnan(c.stake) AND NOT isnan(r.min_stake) AND c.stake < r.min_stake THEN 'below_min_stake'
            ELSE 'offered' END AS backtest_decision,
       count(*) AS candidates
FROM cand c LEFT JOIN cur r ON r.event_type = c.event_type
GROUP BY ALL
"""


def stake_threshold_for_budget(spark: SparkSession, root: str, share: float = 0.1) -> DataFrame:
    inp = Inputs(spark, root)
    return reports.stake_threshold_for_budget(inp.candidates, rule_ops.current_rules(inp.changelog), share)


def offer_dead_letters(spark: SparkSession, root: str) -> DataFrame:
    return dead_letters(Inputs(spark, root).offers)


OFFER_DEAD_LETTERS_SQL = BASE_CTES + """
SELECT player_id, bet_id, event_id, event_type, stake, reward, event_seq, bet_seq, 'null_key' AS error
FROM offer_rows WHERE player_id IS NULL
"""


STAKE_THRESHOLD_FOR_BUDGET_SQL = BASE_CTES + """,
cur AS (SELECT event_type FROM versions WHERE valid_to IS NULL AND NOT deleted),
c AS (SELECT c.event_type, c.stake, c.stake_nan,
             CAST(floor(CASE WHEN c.stake_nan OR isinf(c.stake) THEN 0 ELSE c.stake END * 100) AS BIGINT) AS f
      FROM cand c JOIN cur ON cur.event_type = c.event_type),
k AS (SELECT event_type, stake_nan OR stake = 'inf'::DOUBLE AS always,
             CASE WHEN stake_nan OR isinf(stake) THEN 0
                  WHEN (f - 1) / 100.0 > stake THEN greatest(f - 1, 0)
                  WHEN f / 100.0 > stake THEN greatest(f, 0)
                  WHEN (f + 1) / 100.0 > stake THEN greatest(f + 1, 0)
                  ELSE greatest(f + 2, 0) END AS cut
      FROM c),
tot AS (SELECT event_type, count(*) AS candidates, CAST(floor(0.1 * count(*)) AS BIGINT) AS budget,
               count(*) FILTER (WHERE always) AS always_n,
               count(*) FILTER (WHERE NOT always AND cut > 0) AS above_zero
        FROM k GROUP BY event_type),
cut_hist AS (SELECT event_type, cut, count(*) AS n FROM k WHERE NOT always AND cut > 0 GROUP BY ALL),
opts AS (
  SELECT event_type, 0 AS t, above_zero AS above FROM tot
  UNION ALL
  SELECT event_type, cut, coalesce(sum(n) OVER (PARTITION BY event_type ORDER BY cut
                                                ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 0)
  FROM cut_hist),
best AS (SELECT o.event_type, min(o.t) AS t FROM opts o JOIN tot USING (event_type)
         WHERE tot.always_n + o.above <= tot.budget GROUP BY o.event_type)
SELECT cur.event_type, coalesce(tot.candidates, 0) AS candidates, coalesce(tot.budget, 0) AS budget,
       CASE WHEN tot.event_type IS NULL THEN 0.0 ELSE best.t / 100.0 END AS threshold,
       CASE WHEN tot.event_type IS NULL THEN 0
            WHEN best.t IS NULL THEN NULL
            ELSE tot.always_n + (SELECT o.above FROM opts o WHERE o.event_type = best.event_type AND o.t = best.t LIMIT 1)
       END AS passing
FROM cur LEFT JOIN tot ON tot.event_type = cur.event_type LEFT JOIN best ON best.event_type = cur.event_type
"""
