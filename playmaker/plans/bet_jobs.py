"""Jobs over the bet log: validity intervals, open bets, lifecycle audits and bet statistics.

Each job takes a Spark session and the folder holding the input tables. The ``*_SQL`` constants
state the same results in DuckDB SQL over views named after the tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmaker.functions.records import not_nan
from playmaker.operators import bets as ops
from playmaker.plans.inputs import Inputs
from playmaker.plans.expected_sql import BASE_CTES

# The processing position that open_bets_at_time reports on unless told otherwise.
DEFAULT_AS_OF = 227010000000000000


def bet_validity_intervals(spark: SparkSession, root: str) -> DataFrame:
    return ops.bet_validity_intervals(Inputs(spark, root).history)


BET_VALIDITY_INTERVALS_SQL = BASE_CTES + """
SELECT event_id, bet_id, valid_from, valid_to, is_open, player_id, stake, market FROM hist
"""


def open_bets_per_match(spark: SparkSession, root: str) -> DataFrame:
    return ops.open_bets_per_match(Inputs(spark, root).history)


OPEN_BETS_PER_MATCH_SQL = BASE_CTES + """
SELECT event_id, count(*) AS n_open,
       list({'seq': seq, 'bet_id': bet_id, 'player_id': player_id, 'market': market,
             'stake': stake, 'status': status} ORDER BY seq) AS bets
FROM hist WHERE valid_to IS NULL AND is_open GROUP BY event_id
"""


def open_bets_by_player(spark: SparkSession, root: str) -> DataFrame:
    return ops.open_bets_by_player(Inputs(spark, root).history)


OPEN_BETS_BY_PLAYER_SQL = BASE_CTES + """
SELECT player_id, count(*) AS n_open, count(DISTINCT event_id) AS matches,
       sum(CASE WHEN NOT stake_nan THEN stake END) AS total_stake
FROM hist WHERE valid_to IS NULL AND is_open AND player_id IS NOT NULL GROUP BY player_id
"""


def open_exposure_per_match(spark: SparkSession, root: str) -> DataFrame:
    return ops.open_exposure_per_match(Inputs(spark, root).history)


OPEN_EXPOSURE_PER_MATCH_SQL = BASE_CTES + """
SELECT event_id, count(*) AS n_open, count(DISTINCT player_id) AS players,
       sum(CASE WHEN NOT stake_nan THEN stake END) AS total_stake,
       max(CASE WHEN NOT stake_nan THEN stake END) AS max_stake
FROM hist WHERE valid_to IS NULL AND is_open GROUP BY event_id
"""


def open_bets_at_time(spark: SparkSession, root: str, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    return ops.open_bets_at_time(Inputs(spark, root).history, as_of)


OPEN_BETS_AT_TIME_SQL = BASE_CTES + f"""
SELECT event_id, bet_id, valid_from AS bet_seq, player_id, stake FROM hist
WHERE is_open AND valid_from <= {DEFAULT_AS_OF} AND (valid_to IS NULL OR valid_to > {DEFAULT_AS_OF})
"""


def bet_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    return ops.bet_lifecycle(Inputs(spark, root).history)


BET_LIFECYCLE_SQL = BASE_CTES + """
SELECT event_id, bet_id, count(*) AS records, count(*) FILTER (WHERE is_open) AS opens,
       count(*) FILTER (WHERE NOT is_open) AS closes, min(seq) AS first_seq, max(seq) AS last_seq,
       arg_max(status, seq) AS final_status, arg_max(status, seq) = 'OPEN' AS open_at_end,
       coalesce(bool_or(is_open AND prev_open = false), false) AS reopened
FROM hist GROUP BY event_id, bet_id
"""


def orphan_closures(spark: SparkSession, root: str) -> DataFrame:
    return ops.orphan_closures(Inputs(spark, root).history)


ORPHAN_CLOSURES_SQL = BASE_CTES + """
SELECT h.seq, h.event_id, h.bet_id, h.status,
       EXISTS (SELECT 1 FROM hist l WHERE l.event_id = h.event_id AND l.bet_id = h.bet_id
               AND l.seq > h.seq AND l.is_open) AS opened_later
FROM hist h WHERE NOT h.is_open AND coalesce(NOT h.prev_open, true)
"""


def multi_match_bets(spark: SparkSession, root: str) -> DataFrame:
    return ops.multi_match_bets(Inputs(spark, root).history)


MULTI_MATCH_BETS_SQL = BASE_CTES + """
SELECT bet_id, count(*) AS n_matches, list(event_id ORDER BY event_id) AS matches,
       count(*) FILTER (WHERE is_open) AS open_at_end
FROM hist WHERE valid_to IS NULL GROUP BY bet_id HAVING count(*) >= 2
"""


def bet_resend_changes(spark: SparkSession, root: str) -> DataFrame:
    return ops.bet_resend_changes(Inputs(spark, root).history)


BET_RESEND_CHANGES_SQL = BASE_CTES + """
SELECT event_id, bet_id, count(*) AS open_records, arg_min(stake, seq) AS first_stake,
       arg_max(stake, seq) AS last_stake,
       NOT (arg_min(stake, seq) = arg_max(stake, seq)
            OR (arg_min(stake_nan, seq) AND arg_max(stake_nan, seq))) AS stake_changed
FROM hist WHERE is_open GROUP BY event_id, bet_id HAVING count(*) >= 2
"""


def settlement_latency(spark: SparkSession, root: str) -> DataFrame:
    return ops.settlement_latency(Inputs(spark, root).history)


SETTLEMENT_LATENCY_SQL = BASE_CTES + """
SELECT event_id, bet_id, valid_from AS open_seq, valid_to AS close_seq, next_status AS close_status,
       (epoch_us(next_ts) - epoch_us(record_ts)) / 1e6 AS held_seconds
FROM hist WHERE is_open AND next_open = false
"""


def approx_distinct_players_per_match(spark: SparkSession, root: str) -> DataFrame:
    """Distinct players per match from a HyperLogLog sketch (about 1% relative standard error).

    The sketches start small and grow with the number of players, since most matches have few.
    """
    bets = Inputs(spark, root).valid_bets
    # As hashes, since the sketch itself would leave out a player whose id is an empty text.
    player = F.when(F.col("player_id").isNotNull(), F.xxhash64("player_id"))
    return bets.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(player, 14)), F.lit(0)).cast("double").alias("players_est"))


def approx_stake_quantiles_by_market(spark: SparkSession, root: str) -> DataFrame:
    """Median and 95th percentile of open stakes per market from a mergeable quantile sketch."""
    bets = Inputs(spark, root).valid_bets
    opens = bets.where((F.col("status") == F.lit("OPEN")) & not_nan("stake"))
    q = F.percentile_approx("stake", [0.5, 0.95], 10_000)
    return (opens.groupBy("market").agg(F.count(F.lit(1)).alias("records"), q.alias("_q"))
            .select("market", "records", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95")))


def approx_heavy_bettors(spark: SparkSession, root: str, share: float = 0.00075) -> DataFrame:
    """Players sending at least ``share`` of all bet records with a player.

    One pass keeps a sketch of the most frequent players, of the same size for any log. Its counts are at
    most 0.004% of all records off, so a cut at 0.075% keeps every player with 0.1% and none with less than 0.05%.
    """
    bets = Inputs(spark, root).valid_bets.where(F.col("player_id").isNotNull())
    most = int(1 / share) + 1  # no more players can have such a share
    found = bets.agg(F.expr(f"approx_top_k(player_id, {most}, 100000)").alias("top"), F.count(F.lit(1)).alias("total"))
    return (found.select(F.explode("top").alias("top"), "total").where(F.col("top.count") >= F.col("total") * F.lit(share))
            .select(F.col("top.item").alias("player_id"), F.col("top.count").cast("double").alias("records_est")))
