"""The continuous jobs on Structured Streaming.

Every job reads its logs as file streams from the earliest record and writes through
``foreachBatch`` into one folder per batch id, never rewritten once it is complete, so a batch
delivered twice changes nothing. Records sharing a ``seq`` are one record delivered again, and count
once, whichever batch the copy arrives in.

``offer_stream`` is the whole offer job. It first merges the three logs into one processing order
(``OrderedMerge``), holding match events back for a log that lags. Released bets update the open bets, which
are kept from batch to batch (``OpenBets``). Rule changes are appended to the rule changelog and the whole
changelog is re-read for every batch, so an edit applies from the next event without a restart. Each batch
looks up the rule for its match events, joins them to the bets open at that moment, judges these candidates,
appends the offer log, the decisions, their times and the dead letters, and upserts the offers table.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playmaker.functions.records import BET_REQUIRED, bet_is_valid, first_null_reason, is_open, utc_wall_clock
from playmaker.operators import offers as offer_ops
from playmaker.operators.bets import OPEN_BET_FIELDS
from playmaker.operators.rules import current_rules, rule_versions, rules_as_of
from playmaker.operators.stage import materialize
from playmaker.operators.temporal import asof_join
from playmaker.session import scratch_space
from playmaker.sinks.offers_table import OffersTable, dead_letters
from playmaker.sources import cdc, topic_decode
from playmaker.sources.logs import BET_COLUMNS, MATCH_EVENT_COLUMNS
from playmaker.streaming.batches import batch_dir, unseen, write_batch
from playmaker.streaming.merge import OrderedMerge
from playmaker.streaming.state import OpenBets


@dataclass
class StreamPaths:
    root: str

    def __getattr__(self, name: str) -> str:
        return f"{self.root}/{name}"


def run_stream(stream: DataFrame, checkpoint: str, handler, trigger: dict | None = None) -> None:
    """Process the stream through ``handler(df, batch_id)``.

    By default everything available now, then stop. With another trigger, such as
    ``{"processingTime": "5 seconds"}``, the job runs until it is stopped.
    """
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handler)
    query = writer.trigger(**(trigger or {"availableNow": True})).start()
    query.awaitTermination()


def append_batches(path: str, transform, keys: tuple[str, ...] = ("seq",), order: tuple[str, ...] = ()):
    """A foreachBatch handler writing each batch's new records under ``path``, sorted by ``order``."""
    def handle(df: DataFrame, batch_id: int) -> None:
        out = unseen(transform(df), path, batch_id, keys)
        write_batch(out.sortWithinPartitions(*order) if order else out, path, batch_id)
    return handle


def read_batches(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{path}/batch=*")


# Scans -----------------------------------------------------------------------------------------

def bet_scan(stream: DataFrame, out: str, checkpoint: str) -> None:
    def clean(df: DataFrame) -> DataFrame:
        return df.where(bet_is_valid()).select(*BET_COLUMNS)
    run_stream(stream, checkpoint, append_batches(out, clean))


def match_event_scan(stream: DataFrame, out: str, checkpoint: str) -> None:
    def clean(df: DataFrame) -> DataFrame:
        return df.where(F.col("event_id").isNotNull()).select(*MATCH_EVENT_COLUMNS)
    run_stream(stream, checkpoint, append_batches(out, clean))


def rule_capture(stream: DataFrame, out: str, checkpoint: str, table: str = cdc.RULES_TABLE) -> None:
    run_stream(stream, checkpoint, append_batches(out, lambda df: cdc.rule_capture_job(df, table)))


def ordered_merge(bets: DataFrame, events: DataFrame, rules: DataFrame) -> DataFrame:
    """One stream of the valid records of all three logs, tagged by source, keyed for routing."""
    return (bets.where(bet_is_valid()).select(F.lit("bet").alias("source"), "seq", "record_ts",
                                              F.col("bet_id").alias("key"))
            .unionByName(rules.where(F.coalesce((F.col("value.source.table") == F.lit(cdc.RULES_TABLE))
                                                & (F.col("value.source.schema") == F.lit(cdc.RULES_SCHEMA)),
                                                F.lit(False))
                                     | (F.col("value").isNull() & F.col("key.event_type").isNotNull()))
                         .select(F.lit("rule").alias("source"), "seq", "record_ts",
                                 F.col("key.event_type").alias("key")))
            .unionByName(events.where(F.col("event_id").isNotNull())
                         .select(F.lit("match_event").alias("source"), "seq", "record_ts",
                                 F.col("event_id").alias("key"))))


def merge_scan(bets: DataFrame, events: DataFrame, rules: DataFrame, out: str, checkpoint: str,
               hold_seconds: float = 5.0) -> OrderedMerge:
    """Write all three logs in processing order under ``out``, match events held back for a log that lags."""
    rank = F.when(F.col("source") == F.lit("match_event"), 1).otherwise(0)
    records = ordered_merge(bets, events, rules).select(
        "*", F.col("seq").alias("position"), rank.alias("rank"), F.lit(None).cast("string").alias("reason"))
    merge = OrderedMerge(bets.sparkSession, out, ("bet", "rule", "match_event"), hold_seconds=hold_seconds)
    merge.run(records, checkpoint)
    return merge


def decode_records(stream: DataFrame, out: str, checkpoint: str) -> None:
    """Decode the landed message log as it arrives: decodable records per topic to
    ``<out>/decoded/<topic>``, corrupt ones with their reason to ``<out>/corrupt``; a bad record
    never stops the stream."""
    def handle(df: DataFrame, batch_id: int) -> None:
        df = materialize(df, "decode-batch")
        for topic in topic_decode.TOPIC_FIELDS:
            topic_decode.decoded(df, topic).write.mode("overwrite").parquet(
                batch_dir(f"{out}/decoded/{topic}", batch_id))
        topic_decode.corrupt_records(df).write.mode("overwrite").parquet(batch_dir(f"{out}/corrupt", batch_id))
    run_stream(stream, checkpoint, handle)


def corrupt_counts(spark: SparkSession, out: str) -> DataFrame:
    """Corrupt records per topic and reason over every batch decoded so far."""
    return (read_batches(spark, f"{out}/corrupt").groupBy("topic", "reason")
            .agg(F.count(F.lit(1)).alias("records")))


# Open bets state -------------------------------------------------------------------------------

def open_bets_state_job(bets: DataFrame, checkpoint: str) -> None:
    """Maintain the open bets per match from the bet stream, in state kept with the checkpoint."""
    spark, landed = bets.sparkSession, f"{checkpoint}/bets"
    state = OpenBets(spark, f"{checkpoint}/open_bets")

    def handle(df: DataFrame, batch_id: int) -> None:
        # A late copy of an older record changes nothing here, except that it could reopen a closed bet.
        write_batch(unseen(df.where(bet_is_valid()).select("event_id", *OPEN_BET_FIELDS), landed, batch_id), landed, batch_id)
        state.keep(state.spans(spark.read.parquet(batch_dir(landed, batch_id)), batch_id), batch_id)

    run_stream(bets, checkpoint, handle)


def read_open_bets_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The state read back from the checkpoint: one row per match with its open bets in order."""
    return (OpenBets(spark, f"{checkpoint}/open_bets").now().groupBy("event_id")
            .agg(F.count(F.lit(1)).alias("n_open"), F.array_sort(F.collect_list(F.struct(*OPEN_BET_FIELDS))).alias("bets")))


# Live rules ------------------------------------------------------------------------------------

RULE_ROW_COLUMNS = ["seq", "record_ts", "op", "event_type", "min_stake", "reward", "active"]


class RuleStore:
    """The rule changelog a running query appends to and re-reads for every batch."""

    def __init__(self, spark: SparkSession, path: str, promo_rules: DataFrame):
        self.spark, self.path, self.promo_rules = spark, path, promo_rules

    def append(self, raw_rules: DataFrame, batch_id: int) -> None:
        rows = cdc.cdc_unwrap(cdc.cdc_table_filter(raw_rules)).select(*RULE_ROW_COLUMNS)
        write_batch(unseen(rows, self.path, batch_id), self.path, batch_id)

    def versions(self) -> DataFrame:
        changes = self.spark.read.parquet(f"{self.path}/batch=*").select(*RULE_ROW_COLUMNS)
        return materialize(rule_versions(cdc.snapshot_rows(self.promo_rules).unionByName(changes)),
                           "rule-versions")


def live_rules_job(events: DataFrame, rules: DataFrame, promo_rules: DataFrame, out: str,
                   checkpoint: str) -> None:
    """For each match event, the rule in force at its seq, with rule edits read as they arrive."""
    spark = events.sparkSession
    store = RuleStore(spark, f"{out}/rules", promo_rules)
    ev = events.where(F.col("event_id").isNotNull()).select(
        F.lit("event").alias("_kind"), F.col("seq").alias("event_seq"), "event_id", "event_type",
        F.lit(None).cast(rules.schema["key"].dataType).alias("key"),
        F.lit(None).cast(rules.schema["value"].dataType).alias("value"),
        F.col("record_ts"))
    rl = rules.select(F.lit("rule").alias("_kind"), F.col("seq").alias("event_seq"),
                      F.lit(None).cast("string").alias("event_id"), F.lit(None).cast("string").alias("event_type"),
                      "key", "value", "record_ts")

    def handle(df: DataFrame, batch_id: int) -> None:
        df = materialize(df, "live-rules-batch")
        store.append(df.where(F.col("_kind") == "rule").select(F.col("event_seq").alias("seq"),
                                                                "record_ts", "key", "value"), batch_id)
        batch = unseen(df.where(F.col("_kind") == "event"), f"{out}/judged", batch_id, ("event_seq",))
        judged = rules_as_of(batch.withColumnRenamed("event_seq", "seq"), store.versions())
        write_batch(judged.select("event_seq", "event_id", "event_type", "rule_found", "min_stake", "reward", "active"),
                    f"{out}/judged", batch_id)

    run_stream(ev.unionByName(rl), checkpoint, handle)


# The whole offer job ---------------------------------------------------------------------------

LOGS = ("bets", "match_events", "rule_changes")


def tagged(df: DataFrame, source: str, rank: int, reason) -> DataFrame:
    return df.select(F.lit(source).alias("source"), F.col("seq").alias("position"), F.lit(rank).alias("rank"),
                     reason.cast("string").alias("reason"), *df.columns)


def log_rules(rules: DataFrame) -> DataFrame:
    return tagged(rules, "rule_changes", 0, F.when(cdc.of_other_table(), F.lit("other_table")))


def log_records(bets: DataFrame, events: DataFrame, rules: DataFrame) -> DataFrame:
    """The records of all three logs as one stream for ``OrderedMerge``, those to skip with the reason."""
    return (tagged(bets, "bets", 0, first_null_reason(BET_REQUIRED))
            .unionByName(tagged(events.select("seq", "record_ts", "event_id", "event_type"), "match_events", 1,
                                first_null_reason(("event_id",))), allowMissingColumns=True)
            .unionByName(log_rules(rules), allowMissingColumns=True))


def open_bet_candidates(events: DataFrame, spans: DataFrame, versions: DataFrame) -> DataFrame:
    """A candidate for each bet open at each match event, judged by the rule in force then."""
    stats = events.groupBy("event_id").agg(F.min("seq").alias("_lo"), F.max("seq").alias("_hi"), F.count(F.lit(1)).alias("_nl"))
    bets = spans.where(is_open()).select("event_id", "open_from", "open_to", F.col("seq").alias("bet_seq"), "bet_id", "player_id", "stake")
    return offer_ops.decide(asof_join(rules_as_of(events, versions), bets, key="event_id", at="event_seq", valid_from="open_from",
                                      valid_to="open_to", salt_by="bet_id", left_stats=stats))


def judge_stream(released: DataFrame, store: RuleStore, table: OffersTable, paths: StreamPaths, checkpoint: str,
                 held: DataFrame | None = None) -> None:
    """Judge the records released since the last call: state, decisions, offer log, dead letters, offers table."""
    state = OpenBets(released.sparkSession, f"{checkpoint}/open_bets", held)

    def handle(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        # Every use of a micro-batch reads all of it again, so what is used more than once is set apart.
        bets, rest = df.where(F.col("source") == "bets"), df.where(F.col("source") != "bets")
        rest = materialize(rest.select("source", "seq", "record_ts", "event_id", "event_type", "key", "value"), "events-and-rules")
        events, rules = (rest.where(F.col("source") == name) for name in LOGS[1:])
        store.append(rules.select("seq", "record_ts", "key", "value"), batch_id)
        spans = materialize(state.spans(bets, batch_id), "bet-spans")
        state.keep(spans, batch_id)
        write_batch(open_bet_candidates(events, spans, store.versions()).select(*offer_ops.CANDIDATE_COLUMNS), paths.decisions, batch_id)
        decided = spark.read.parquet(batch_dir(paths.decisions, batch_id))
        by_event = materialize(decided.groupBy("event_seq", "event_type", "decision").agg(F.count(F.lit(1)).alias("candidates")), "by-event")
        write_batch(by_event.groupBy("event_type", "decision").agg(F.sum("candidates").alias("candidates")), paths.decision_counts, batch_id)
        offers = decided.where(F.col("decision") == F.lit("offered")).select(*offer_ops.OFFER_COLUMNS)
        write_batch(offers, paths.offer_log, batch_id)
        counts = by_event.groupBy("event_seq").agg(
            F.sum("candidates").alias("candidates"), F.sum(F.when(F.col("decision") == F.lit("offered"), F.col("candidates"))).alias("offers"))
        # The clock is read once the batch is judged, and a batch that runs again keeps what it wrote first.
        write_batch(events.select(F.col("seq").alias("event_seq"), "event_id", "event_type")
                    .join(counts, "event_seq", "left").fillna(0, ["candidates", "offers"])
                    .select("*", F.lit(batch_id).cast("long").alias("batch_id"), F.current_timestamp().alias("decided_at")),
                    paths.decision_times, batch_id)
        offers = spark.read.parquet(batch_dir(paths.offer_log, batch_id))
        write_batch(dead_letters(offers), paths.dead_letters, batch_id)
        if table.exists():
            table.upsert(offers, first_written=utc_wall_clock("current_timestamp()"))

    def handle_and_clean(df: DataFrame, batch_id: int) -> None:
        with scratch_space():
            handle(df, batch_id)

    run_stream(released, checkpoint, handle_and_clean)


def offer_stream_of(records: DataFrame, merge: OrderedMerge, promo_rules: DataFrame, stored_offers: DataFrame | None,
                    out: str, checkpoint: str, every: float | None = None,
                    small_batches: bool = False, held: DataFrame | None = None) -> StreamPaths:
    """Judge merged records (see ``offer_stream``), whatever log they come from."""
    spark = records.sparkSession
    paths = StreamPaths(out.rstrip("/"))
    store, table = RuleStore(spark, paths.rules, promo_rules), OffersTable(spark, paths.offers_table)
    if stored_offers is not None and not table.exists():
        table.create_from(stored_offers)
    schema = T.StructType([f for f in records.schema.fields if f.name not in ("reason", "seq")] + [T.StructField("seq", T.LongType())])

    def deliver() -> None:
        released = spark.readStream.schema(schema).parquet(f"{merge.released}/batch=*")
        judge_stream(released, store, table, paths, f"{checkpoint}/judge", held)

    while True:
        merge.run(records, f"{checkpoint}/merge", deliver if small_batches else None)
        deliver()
        if every is None:
            return paths
        time.sleep(every)


def offer_stream(bets: DataFrame, events: DataFrame, rules: DataFrame, promo_rules: DataFrame,
                 stored_offers: DataFrame | None, out: str, checkpoint: str,
                 every: float | None = None, hold_seconds: float = 5.0,
                 small_batches: bool = False, held: DataFrame | None = None) -> StreamPaths:
    """The offer job: every match event judged against the bets and rules that precede it.

    Match events wait up to ``hold_seconds`` for a log that lags (see ``OrderedMerge``). By default the job
    takes what is there and ends; with ``every``, it looks for more input after so many seconds, until it is
    stopped. Either way it goes on from its checkpoint when it is started again. ``small_batches`` judges each
    release by itself, which needs less memory but more time to catch up with a long backlog. ``held`` starts a
    new checkpoint with the bets of a snapshot (see ``offer_stream_from``).
    """
    merge = OrderedMerge(bets.sparkSession, f"{out.rstrip('/')}/merge", LOGS, hold_seconds=hold_seconds)
    return offer_stream_of(log_records(bets, events, rules), merge, promo_rules, stored_offers, out, checkpoint, every, small_batches, held)


def write_snapshot(history: DataFrame, changelog: DataFrame, as_of: int, path: str) -> None:
    """Write the bets open and the rules in force after all records up to position ``as_of``."""
    held = history.where(F.col("is_open") & (F.col("valid_from") <= as_of) & (F.coalesce("valid_to", F.lit(as_of + 1)) > as_of))
    held.select("event_id", "bet_id", "seq", "player_id", "market", "stake").write.mode("overwrite").parquet(f"{path}/open_bets")
    rules = current_rules(changelog.where(F.col("seq").isNull() | (F.col("seq") <= as_of)))
    rules.drop("since_seq").write.mode("overwrite").parquet(f"{path}/rules")


def offer_stream_from(snapshot: str, as_of: int, bets: DataFrame, events: DataFrame, rules: DataFrame,
                      stored_offers: DataFrame | None, out: str, checkpoint: str, **options) -> StreamPaths:
    """``offer_stream`` on the records after ``as_of`` only, starting from a snapshot written for that position.

    The snapshot is loaded into the state before the first record is judged. A restart goes on from the checkpoint.
    """
    read, later = bets.sparkSession.read, F.col("seq") > as_of
    return offer_stream(bets.where(later), events.where(later), rules.where(later), read.parquet(f"{snapshot}/rules"), stored_offers,
                        out, checkpoint, held=read.parquet(f"{snapshot}/open_bets"), **options)


def encoded_records(records: DataFrame, rules: DataFrame) -> DataFrame:
    """Encoded bet and match event records and rule changes as one stream for ``OrderedMerge``, in order of time.

    A match event belongs to the match that its message key names, a bet to the one in its payload. Corrupt
    records, and match events without a key, are to be skipped.
    """
    def decoded(topic: str, rank: int, reason=F.lit(None)) -> DataFrame:
        rows = topic_decode.decode_topic(records, topic)
        return rows.select(F.lit(topic).alias("source"), F.unix_micros("timestamp").alias("position"), F.lit(rank).alias("rank"),
                           F.coalesce("reason", reason).alias("reason"), "partition", "offset", F.col("timestamp").alias("record_ts"),
                           *(["bet_id", "player_id", "event_id", "market", "stake", "status"] if topic == "bets"
                             else [F.col("key").alias("event_id"), "event_type"]))

    changes = log_rules(rules).select("source", F.unix_micros("record_ts").alias("position"), "rank", "reason",
                                      F.lit(-1).alias("partition"), F.col("seq").alias("offset"), "record_ts", "key", "value")
    return (decoded("bets", 0).unionByName(decoded("match_events", 1, F.when(F.col("key").isNull(), F.lit("null_key"))),
                                           allowMissingColumns=True)
            .unionByName(changes, allowMissingColumns=True))


def encoded_offer_stream(records: DataFrame, rules: DataFrame, promo_rules: DataFrame, stored_offers: DataFrame, out: str,
                         checkpoint: str, every: float | None = None, hold_seconds: float = 5.0) -> OrderedMerge:
    """``offer_stream`` for encoded records as they lie in the message log, in order of time."""
    merge = OrderedMerge(records.sparkSession, f"{out.rstrip('/')}/merge", LOGS, identity=("partition", "offset"),
                         hold_seconds=hold_seconds, number=True)
    offer_stream_of(encoded_records(records, rules), merge, promo_rules, stored_offers, out, checkpoint, every=every)
    return merge


def encoded_offers(merge: OrderedMerge, offer_log: str) -> DataFrame:
    """The offers of ``encoded_offer_stream`` with the log places of their match event and bet."""
    spark = merge.spark
    places = read_batches(spark, merge.released)
    event, bet = (places.where(F.col("source") == source).select(
        F.col("seq").alias(f"{name}_seq"), F.col("partition").alias(f"{name}_partition"), F.col("offset").alias(f"{name}_offset"))
        for source, name in (("match_events", "event"), ("bets", "bet")))
    return (read_batches(spark, offer_log).join(event, "event_seq").join(bet, "bet_seq")
            .select("player_id", "bet_id", "event_id", "event_type", "stake", "reward", "event_partition", "event_offset",
                    "bet_partition", "bet_offset"))


def decision_totals(spark: SparkSession, counts_path: str) -> DataFrame:
    """Totals by event type and decision over every micro-batch judged so far."""
    return (read_batches(spark, counts_path).groupBy("event_type", "decision")
            .agg(F.sum("candidates").cast("bigint").alias("candidates")))
