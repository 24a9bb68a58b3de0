"""The streaming jobs as runnable queries over a data folder.

Each reads the folder's logs as streams from the earliest record, runs until everything
available is processed (``availableNow``) with its checkpoint in the shared work folder, and
returns what its sink holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmaker.operators import offers as offer_ops
from playmaker.operators.rules import rules_as_of
from playmaker.plans.inputs import Inputs
from playmaker.session import job_dir
from playmaker.sinks.offers_table import OffersTable, check_schema
from playmaker.sources.tables import Tables, stored_schema, table_path
from playmaker.streaming import jobs
from playmaker.streaming.merge import OrderedMerge
from playmaker.streaming.sources import read_log_stream


def _stream(spark: SparkSession, root: str, name: str) -> DataFrame:
    # As a pattern, the path may be one file or a folder of part files; a stream takes no plain file.
    return read_log_stream(spark, f"{table_path(root, name)[:-1]}[t]", name)


def bet_stream_scan(spark: SparkSession, root: str) -> DataFrame:
    out = job_dir(spark, "bet-stream-scan")
    jobs.bet_scan(_stream(spark, root, "bets"), f"{out}/sink", f"{out}/checkpoint")
    return jobs.read_batches(spark, f"{out}/sink")


def match_event_stream_scan(spark: SparkSession, root: str) -> DataFrame:
    out = job_dir(spark, "match-event-stream-scan")
    jobs.match_event_scan(_stream(spark, root, "match_events"), f"{out}/sink", f"{out}/checkpoint")
    return jobs.read_batches(spark, f"{out}/sink")


def rule_capture_stream(spark: SparkSession, root: str) -> DataFrame:
    out = job_dir(spark, "rule-capture")
    jobs.rule_capture(_stream(spark, root, "rule_changes"), f"{out}/sink", f"{out}/checkpoint")
    return jobs.read_batches(spark, f"{out}/sink")


def stream_ordered_merge(spark: SparkSession, root: str) -> DataFrame:
    out = job_dir(spark, "ordered-merge")
    merge = jobs.merge_scan(*[_stream(spark, root, name) for name in jobs.LOGS], f"{out}/merge", f"{out}/checkpoint")
    return jobs.read_batches(spark, merge.released).select("source", "seq", "record_ts", "key")


def stream_open_bets_state(spark: SparkSession, root: str) -> DataFrame:
    out = job_dir(spark, "open-bets-state")
    jobs.open_bets_state_job(_stream(spark, root, "bets"), f"{out}/checkpoint")
    return jobs.read_open_bets_state(spark, f"{out}/checkpoint")


def stream_live_rules(spark: SparkSession, root: str) -> DataFrame:
    out = job_dir(spark, "live-rules")
    jobs.live_rules_job(_stream(spark, root, "match_events"), _stream(spark, root, "rule_changes"),
                        Tables(spark, root).promo_rules, out, f"{out}/checkpoint")
    return jobs.read_batches(spark, f"{out}/judged")


def _offer_stream(spark: SparkSession, root: str, name: str) -> jobs.StreamPaths:
    out = job_dir(spark, name)
    t = Tables(spark, root)
    check_schema(stored_schema(spark, root, "stored_offers"))
    return jobs.offer_stream(_stream(spark, root, "bets"), _stream(spark, root, "match_events"),
                             _stream(spark, root, "rule_changes"), t.promo_rules, t.stored_offers,
                             out, f"{out}/checkpoint")


def offer_stream_job(spark: SparkSession, root: str) -> DataFrame:
    paths = _offer_stream(spark, root, "offer-stream")
    return jobs.read_batches(spark, paths.offer_log).select(*offer_ops.OFFER_COLUMNS)


def offer_stream_bootstrap(spark: SparkSession, root: str, as_of: int = 227010000000000000) -> DataFrame:
    """The offers after position ``as_of``, from a stream that starts with a snapshot instead of the whole log."""
    out, inp = job_dir(spark, "offer-bootstrap"), Inputs(spark, root)
    jobs.write_snapshot(inp.history, inp.changelog, as_of, f"{out}/snapshot")
    logs = [_stream(spark, root, name) for name in jobs.LOGS]
    paths = jobs.offer_stream_from(f"{out}/snapshot", as_of, *logs, inp.stored_offers, out, f"{out}/checkpoint")
    return jobs.read_batches(spark, paths.offer_log).select(*offer_ops.OFFER_COLUMNS)


def encoded_log_offer_job(spark: SparkSession, root: str) -> DataFrame:
    """The offer job on encoded bet and match event records, as the message log delivers them."""
    out = job_dir(spark, "encoded-offer-stream")
    t = Tables(spark, root)
    merge = jobs.encoded_offer_stream(_stream(spark, root, "topic_records"), _stream(spark, root, "rule_changes"),
                                      t.promo_rules, t.stored_offers, out, f"{out}/checkpoint")
    return jobs.encoded_offers(merge, f"{out}/offer_log")


def stream_skipped_records(spark: SparkSession, root: str) -> DataFrame:
    """Every record that the offer job skipped, with the reason and the number of deliveries skipped."""
    paths = _offer_stream(spark, root, "skipped-records")
    return OrderedMerge(spark, paths.merge, jobs.LOGS).skipped()


def stream_redelivered_counts(spark: SparkSession, root: str) -> DataFrame:
    """Copies that the offer job dropped, per log and micro-batch."""
    return OrderedMerge(spark, _offer_stream(spark, root, "redelivered-counts").merge, jobs.LOGS).redelivered()


def stream_rule_effect_batches(spark: SparkSession, root: str) -> DataFrame:
    """Per rule edit, the first match event that the offer job judged under it, and in which micro-batch."""
    times = jobs.read_batches(spark, _offer_stream(spark, root, "rule-effect").decision_times)
    inp = Inputs(spark, root)
    events = times.select(F.col("event_seq").alias("seq"), "event_id", "event_type", F.col("decided_at").alias("record_ts"))
    first = (rules_as_of(events, inp.versions, inp.versions_bound).where(F.col("rule_from").isNotNull())
             .groupBy("event_type", F.col("rule_from").alias("valid_from")).agg(F.min("event_seq").alias("first_event_seq")))
    return (inp.versions.where(F.col("valid_from").isNotNull()).select("event_type", "valid_from", "deleted")
            .join(first, ["event_type", "valid_from"], "left")
            .join(times.select(F.col("event_seq").alias("first_event_seq"), "batch_id"), "first_event_seq", "left")
            .select("event_type", "valid_from", "deleted", "first_event_seq", "batch_id"))


def stream_decision_times(spark: SparkSession, root: str) -> DataFrame:
    """When the offer job judged each match event, and in which micro-batch."""
    return jobs.read_batches(spark, _offer_stream(spark, root, "decision-times").decision_times)


def offer_table_stream_job(spark: SparkSession, root: str) -> DataFrame:
    paths = _offer_stream(spark, root, "offer-table-stream")
    return OffersTable(spark, paths.offers_table).read()


def stream_decision_counts(spark: SparkSession, root: str) -> DataFrame:
    """Candidates by event type and decision, as the offer job's micro-batches add to them."""
    return jobs.decision_totals(spark, _offer_stream(spark, root, "decision-counts").decision_counts)


def run_offer_stream(spark: SparkSession, root: str, out: str, every: float) -> None:
    """Run the offer job until it is stopped, looking for new files of the data folder's logs every few seconds."""
    t = Tables(spark, root)
    jobs.offer_stream(*[_stream(spark, root, name) for name in jobs.LOGS], t.promo_rules, t.stored_offers, out,
                      f"{out}/checkpoint", every=every)
