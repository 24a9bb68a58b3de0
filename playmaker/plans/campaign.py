"""A whole campaign from raw files: load them, judge every match event, and keep the offers table.

All bet files count as sent before the match event files; within each kind, records go by file name and line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmaker import schemas
from playmaker.functions.records import utc_wall_clock
from playmaker.operators import bets as bet_ops
from playmaker.operators import offers as offer_ops
from playmaker.operators import rules as rule_ops
from playmaker.operators.numbering import numbered
from playmaker.session import job_dir
from playmaker.sinks.offers_log import publish_offers, read_offers_log
from playmaker.sinks.offers_table import OffersTable
from playmaker.sources import cdc, feed_csv
from playmaker.sources.tables import Tables


def run_campaign(lines: DataFrame, rules: DataFrame, out: str) -> DataFrame:
    """Load the lines, publish the offers and refresh the offers table under ``out``: each player's last offer and their number.

    Accepted lines lie in ``out/log``, rejected ones with the reason in ``out/quarantine``. Running it again on
    the same files changes nothing.
    """
    spark = lines.sparkSession
    feed_csv.publish(lines, out)
    no_time = F.lit(None).cast("timestamp").alias("record_ts")
    bets, events = (numbered(feed_csv.csv_rows(lines, topic), ["file", "line_no"], "seq").select("*", no_time)
                    for topic in ("bets", "match_events"))
    events = events.withColumn("seq", F.col("seq") + F.lit(bets.count()))
    versions = rule_ops.rule_versions(cdc.snapshot_rows(rules))
    judged = offer_ops.judged_events(events, versions, rules.count())
    publish_offers(offer_ops.offers(offer_ops.candidate_decisions(judged, bet_ops.bet_history(bets), bets, events)), f"{out}/offers_log")

    offers = read_offers_log(spark, f"{out}/offers_log").withColumnRenamed("key", "player_id")
    table = OffersTable(spark, f"{out}/offers_table")
    if not table.exists():
        table.create_from(spark.createDataFrame([], schemas.OFFERS_TABLE))
    table.upsert(offers, first_written=utc_wall_clock("current_timestamp()"))
    counts = offers.groupBy("player_id").agg(F.count(F.lit(1)).alias("offers"))
    return table.read().drop("updated_at").join(counts, "player_id")


def file_campaign_run(spark: SparkSession, root: str) -> DataFrame:
    """Run the campaign of a data folder's raw files into a new folder."""
    t = Tables(spark, root)
    return run_campaign(t.feed_lines, t.promo_rules, job_dir(spark, "campaign"))
