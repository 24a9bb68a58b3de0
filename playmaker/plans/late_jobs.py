"""What late data costs: the offers of a replay in order of producer time against those of the real order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmaker.operators import bets as bet_ops
from playmaker.operators import offers as offer_ops
from playmaker.operators import rules as rule_ops
from playmaker.operators.numbering import numbered
from playmaker.plans.inputs import Inputs
from playmaker.sources import cdc
from playmaker.streaming.jobs import log_records


def on_time_offers(inp: Inputs) -> DataFrame:
    """The offers earned if every record had been processed at its producer time; ``event_seq`` stays the real one."""
    records = log_records(inp.bets, inp.match_events, inp.rule_changes).where(F.col("reason").isNull())
    # Only what decides on offers is moved and written.
    records = (records.drop("reason", "market").dropDuplicates(["source", "seq"])
               .withColumn("position", F.unix_micros("record_ts")))
    # One order over all three logs: its places take the part of ``seq``. They are written once, by ``numbered``.
    placed = numbered(records, ["position", "rank", "source", "seq"])
    bets, events, rules = (placed.where(F.col("source") == source).withColumn("real_seq", F.col("seq")).withColumn("seq", F.col("place"))
                           for source in ("bets", "match_events", "rule_changes"))
    judged = offer_ops.judged_events(events, rule_ops.rule_versions(cdc.rule_changelog(inp.promo_rules, rules)), inp.versions_bound)
    found = offer_ops.offers(offer_ops.candidate_decisions(judged, bet_ops.bet_history(bets), bets, events))
    return (found.join(events.select(F.col("seq").alias("event_seq"), "real_seq"), "event_seq")
            .select(F.col("real_seq").alias("event_seq"), "bet_id", "event_id", "stake", "reward"))


def late_data_offer_impact(spark: SparkSession, root: str) -> DataFrame:
    """Offers that were missed, unearned or different because records came late."""
    inp = Inputs(spark, root)
    real = inp.offers.select("event_seq", "bet_id", "event_id", "stake", "reward", F.lit(True).alias("earned"))
    other = on_time_offers(inp).select("event_seq", "bet_id", F.col("event_id").alias("on_time_match"), F.col("stake").alias("on_time_stake"),
                                       F.col("reward").alias("on_time_reward"), F.lit(True).alias("due"))
    same = F.col("stake").eqNullSafe(F.col("on_time_stake")) & F.col("reward").eqNullSafe(F.col("on_time_reward"))
    change = (F.when(F.col("earned").isNull(), F.lit("missed")).when(F.col("due").isNull(), F.lit("unearned"))
              .when(~same, F.lit("changed")))
    return (real.join(other, ["event_seq", "bet_id"], "full_outer").withColumn("change", change).where(F.col("change").isNotNull())
            .select("event_seq", "bet_id", F.coalesce("event_id", "on_time_match").alias("event_id"), "change", "stake", "reward",
                    "on_time_stake", "on_time_reward"))
