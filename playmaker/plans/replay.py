"""The whole batch job: bets, match events and the rule change feed in; offers out.

``run_offer_replay`` writes, under one output folder:

* ``offer_log``: every offer, in a folder per run id that a rerun overwrites, so rerunning the
  same input adds no duplicates;
* ``offers_table``: the offers table upserted from the offers (see ``OffersTable``);
* ``dead_letters``: offers the table cannot key, with the error;
* ``decisions``: every candidate with its decision; the rows not offered are the audit of every
  rejected candidate;
* ``skipped``: counts of invalid and redelivered input records per log.

The candidates are computed and written once; every other output is derived from that write.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmaker.operators import offers as offer_ops
from playmaker.plans.inputs import Inputs
from playmaker.functions.records import bet_is_valid
from playmaker.session import job_dir
from playmaker.sinks.offers_table import OffersTable, check_schema, dead_letters
from playmaker.sources.cdc import of_other_table
from playmaker.sources.tables import stored_schema

OFFER_LOG_COLUMNS = offer_ops.OFFER_COLUMNS


@dataclass
class ReplayOutputs:
    root: str
    run_id: str

    @property
    def offer_log(self) -> str:
        return f"{self.root}/offer_log/run={self.run_id}"

    @property
    def offers_table(self) -> str:
        return f"{self.root}/offers_table"

    @property
    def dead_letters(self) -> str:
        return f"{self.root}/dead_letters/run={self.run_id}"

    @property
    def decisions(self) -> str:
        """Every candidate with its decision; all but ``offered`` are the rejection audit."""
        return f"{self.root}/decisions/run={self.run_id}"

    @property
    def skipped(self) -> str:
        return f"{self.root}/skipped/run={self.run_id}"


def skipped_counts(inp: Inputs) -> DataFrame:
    """Invalid and redelivered records per input log, the counts the job reports as skipped."""
    def per_log(df: DataFrame, source: str, valid) -> DataFrame:
        return df.groupBy("seq").agg(F.count(F.lit(1)).alias("_rows"), F.first(valid).alias("_ok")).agg(
            F.sum(F.col("_rows") - 1).alias("redelivered"),
            F.coalesce(F.sum("_rows"), F.lit(0)).alias("delivered"),
            F.count(F.when(~F.col("_ok"), 1)).alias("invalid")).select(
            F.lit(source).alias("source"), "delivered", F.coalesce("redelivered", F.lit(0)).alias("redelivered"),
            "invalid").withColumn("used", F.col("delivered") - F.col("redelivered") - F.col("invalid"))

    return (per_log(inp.bets, "bets", bet_is_valid())
            .unionByName(per_log(inp.match_events, "match_events", F.col("event_id").isNotNull()))
            .unionByName(per_log(inp.rule_changes, "rule_changes", ~of_other_table(inp.rules_table))))


def run_offer_replay(spark: SparkSession, root: str, out: str, run_id: str = "replay",
                     stored_offers: DataFrame | None = None) -> ReplayOutputs:
    inp = Inputs(spark, root)
    paths = ReplayOutputs(out.rstrip("/"), run_id)
    # One pass over the candidates: written once with their decisions; the offers and the
    # rejection audit are both read from that write.
    audit_cols = ["event_seq", "bet_seq", "event_id", "event_type", "bet_id", "player_id", "stake",
                  "min_stake", "reward", "event_ts"]
    inp.candidates.select(*audit_cols, "decision").write.mode("overwrite").parquet(paths.decisions)
    decided = spark.read.parquet(paths.decisions)
    offers_with_ts = decided.where(F.col("decision") == F.lit("offered")).select(
        *OFFER_LOG_COLUMNS, "event_ts")

    offers_with_ts.select(*OFFER_LOG_COLUMNS).write.mode("overwrite").parquet(paths.offer_log)
    logged = spark.read.parquet(paths.offer_log)
    dead_letters(logged).write.mode("overwrite").parquet(paths.dead_letters)
    skipped_counts(inp).write.mode("overwrite").parquet(paths.skipped)

    table = OffersTable(spark, paths.offers_table)
    if not table.exists():
        if stored_offers is None:
            check_schema(stored_schema(spark, inp.root, "stored_offers"))
        base = inp.stored_offers if stored_offers is None else stored_offers
        table.create_from(base)
    table.upsert(offers_with_ts)
    return paths


def rejection_audit_of(spark: SparkSession, paths: ReplayOutputs) -> DataFrame:
    """The rejection audit written by a run: every candidate not offered, with its reason."""
    decided = spark.read.parquet(paths.decisions)
    return (decided.where(F.col("decision") != F.lit("offered"))
            .select("event_seq", "bet_seq", "event_id", "event_type", "bet_id", "player_id", "stake",
                    F.col("decision").alias("reason"), "min_stake"))


def offer_replay(spark: SparkSession, root: str) -> DataFrame:
    """Run the whole batch job into a new folder and return the offer log it wrote."""
    paths = run_offer_replay(spark, root, job_dir(spark, "offer-replay"))
    return spark.read.parquet(paths.offer_log).select(*OFFER_LOG_COLUMNS)


def offer_replay_skipped_counts(spark: SparkSession, root: str) -> DataFrame:
    """Invalid and redelivered records per input log, as the batch job reports them."""
    return skipped_counts(Inputs(spark, root))
