"""Jobs around the offers table: refresh by upsert, scan, diff and the schema guard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmaker import schemas
from playmaker.operators import offers as offer_ops
from playmaker.operators.stage import materialize
from playmaker.operators.temporal import blocked_validity_intervals
from playmaker.plans.inputs import Inputs
from playmaker.plans.expected_sql import BASE_CTES
from playmaker.session import job_dir
from playmaker.sinks.offers_log import publish_offers, read_offers_log
from playmaker.sinks.offers_table import OffersTable, check_schema, dead_letters, schema_guard
from playmaker.sources.tables import stored_schema


def refresh_offers_table(spark: SparkSession, root: str, table_path_: str) -> OffersTable:
    """Create the table from ``stored_offers`` when new, then upsert this data's offers.

    Offers that the table can't key go to ``dead_letters`` beside it, with the error.
    """
    inp = Inputs(spark, root)
    table = OffersTable(spark, table_path_)
    if not table.exists():
        check_schema(stored_schema(spark, root, "stored_offers"))
        table.create_from(inp.stored_offers)
    offers = materialize(inp.candidates.where(F.col("decision") == F.lit("offered"))
                         .select(*offer_ops.OFFER_COLUMNS, "event_ts"), "refresh-offers")
    dead_letters(offers.drop("event_ts")).write.mode("overwrite").parquet(f"{table.path}/dead_letters")
    table.upsert(offers)
    return table


def offer_table_refresh(spark: SparkSession, root: str) -> DataFrame:
    return refresh_offers_table(spark, root, job_dir(spark, "offers-table")).read()


OFFER_TABLE_REFRESH_SQL = BASE_CTES + """,
latest AS (
  SELECT player_id, arg_max(bet_id, (event_seq, bet_seq)) AS bet_id,
         arg_max(event_id, (event_seq, bet_seq)) AS event_id,
         arg_max(event_type, (event_seq, bet_seq)) AS event_type,
         arg_max(stake, (event_seq, bet_seq)) AS stake, arg_max(reward, (event_seq, bet_seq)) AS reward,
         CAST(timezone('UTC', arg_min(event_ts, event_seq)) AS TIMESTAMP) AS first_ts
  FROM offer_rows WHERE player_id IS NOT NULL GROUP BY player_id)
SELECT coalesce(l.player_id, s.player_id) AS player_id,
       CASE WHEN l.player_id IS NOT NULL THEN l.bet_id ELSE s.bet_id END AS bet_id,
       CASE WHEN l.player_id IS NOT NULL THEN l.event_id ELSE s.event_id END AS event_id,
       CASE WHEN l.player_id IS NOT NULL THEN l.event_type ELSE s.event_type END AS event_type,
       CASE WHEN l.player_id IS NOT NULL THEN l.stake ELSE s.stake END AS stake,
       CASE WHEN l.player_id IS NOT NULL THEN l.reward ELSE s.reward END AS reward,
       CASE WHEN s.player_id IS NOT NULL THEN s.updated_at ELSE l.first_ts END AS updated_at
FROM latest l FULL OUTER JOIN stored_offers s ON s.player_id = l.player_id
"""


def offers_log_publish(spark: SparkSession, root: str) -> DataFrame:
    """Publish every offer to a new offers log, and return what lies there."""
    path = f"{job_dir(spark, 'offers-log')}/offers"
    publish_offers(Inputs(spark, root).offers, path)
    return read_offers_log(spark, path)


def offers_table_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each player's row in the offers table, with the positions between which it held."""
    inp = Inputs(spark, root)
    fields = ["bet_id", "event_id", "event_type", "stake", "reward"]
    earned = (inp.offers.where(F.col("player_id").isNotNull()).groupBy("player_id", "event_seq")
              .agg(F.max_by(F.struct(*fields), "bet_seq").alias("offer")).select("player_id", F.col("event_seq").alias("seq"), "offer.*"))
    stored = inp.stored_offers.select("player_id", F.lit(None).cast("bigint").alias("seq"), *fields)
    versions = blocked_validity_intervals(materialize(stored.unionByName(earned), "offer-versions"), ["player_id"])
    return versions.select("player_id", "valid_from", "valid_to", *fields)


OFFERS_TABLE_HISTORY_SQL = BASE_CTES + """,
versions_of AS (
  SELECT player_id, event_seq AS valid_from, unnest(arg_max({b: bet_id, m: event_id, t: event_type, s: stake, r: reward}, bet_seq))
  FROM offer_rows WHERE player_id IS NOT NULL GROUP BY player_id, event_seq
  UNION ALL
  SELECT player_id, NULL, bet_id, event_id, event_type, stake, reward FROM stored_offers)
SELECT player_id, valid_from, lead(valid_from) OVER (PARTITION BY player_id ORDER BY valid_from NULLS FIRST) AS valid_to,
       b AS bet_id, m AS event_id, t AS event_type, s AS stake, r AS reward
FROM versions_of
"""


def offers_table_scan(spark: SparkSession, root: str) -> DataFrame:
    """The latest committed version of the offers table after a refresh."""
    path = job_dir(spark, "offers-table")
    refresh_offers_table(spark, root, path)
    return OffersTable(spark, path).read()


OFFERS_TABLE_SCAN_SQL = OFFER_TABLE_REFRESH_SQL


def offer_table_diff(spark: SparkSession, root: str) -> DataFrame:
    """Per player in the refreshed table: inserted, updated or unchanged against the stored rows."""
    inp = Inputs(spark, root)
    before = inp.stored_offers.select(
        "player_id", *[F.col(c).alias(f"b_{c}") for c in ("bet_id", "event_id", "event_type", "stake", "reward")],
        F.lit(True).alias("_was"))
    after = offer_table_refresh(spark, root)
    same = None
    for c in ("bet_id", "event_id", "event_type", "stake", "reward"):
        # eqNullSafe treats null as equal to null and, for doubles, NaN as equal to NaN.
        eq = F.col(c).eqNullSafe(F.col(f"b_{c}"))
        same = eq if same is None else same & eq
    change = (F.when(F.col("_was").isNull(), F.lit("inserted"))
              .when(same, F.lit("unchanged")).otherwise(F.lit("updated")))
    return after.join(before, "player_id", "left").select("player_id", change.alias("change"))


OFFER_TABLE_DIFF_SQL = OFFER_TABLE_REFRESH_SQL.replace(
    "SELECT coalesce(l.player_id, s.player_id) AS player_id,", ", after AS (SELECT coalesce(l.player_id, s.player_id) AS player_id,"
) + """)
SELECT a.player_id,
       CASE WHEN s.player_id IS NULL THEN 'inserted'
            WHEN a.bet_id IS NOT DISTINCT FROM s.bet_id AND a.event_id IS NOT DISTINCT FROM s.event_id
             AND a.event_type IS NOT DISTINCT FROM s.event_type AND a.stake IS NOT DISTINCT FROM s.stake
             AND a.reward IS NOT DISTINCT FROM s.reward THEN 'unchanged'
            ELSE 'updated' END AS change
FROM after a LEFT JOIN stored_offers s ON s.player_id = a.player_id
"""


def sink_schema_guard(spark: SparkSession, root: str) -> DataFrame:
    """Each offer field against the same-named column of the target table, as found on disk."""
    target = stored_schema(spark, root, "stored_offers")
    return spark.createDataFrame(schema_guard(target, schemas.OFFER),
                                 "field STRING, offer_type STRING, target_type STRING, ok BOOLEAN")


SINK_SCHEMA_GUARD_SQL = """
WITH f AS (SELECT * FROM (VALUES ('player_id', 'string'), ('bet_id', 'string'), ('event_id', 'string'),
                                  ('event_type', 'string'), ('stake', 'double'), ('reward', 'string')) v(field, offer_type)),
t AS (SELECT column_name,
             CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' WHEN 'BIGINT' THEN 'bigint'
                              WHEN 'INTEGER' THEN 'int' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                              WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' ELSE lower(column_type) END AS target_type
      FROM (DESCRIBE stored_offers))
SELECT f.field, f.offer_type, t.target_type, coalesce(t.target_type = f.offer_type, false) AS ok
FROM f LEFT JOIN t ON t.column_name = f.field
"""
