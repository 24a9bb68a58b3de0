"""The offer pipeline in batch: each match event meets the bets open on its match at that moment
and the rule in force at that moment; every candidate is judged and the offers are kept.

Rules are looked up once per event, before the fan-out to bets, and both lookups are as-of joins
on ``seq``: a bet or rule record at the same ``seq`` as an event already applies. Joining
against final state would be wrong, since a later bet or rule edit never changes a past event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmaker.functions.records import decision
from playmaker.operators.rules import rules_as_of
from playmaker.operators.temporal import asof_join, running_total

ASOF_COLUMNS = ["event_seq", "event_id", "event_type", "bet_seq", "bet_id", "player_id", "stake"]
CANDIDATE_COLUMNS = ["event_seq", "event_id", "event_type", "bet_seq", "bet_id", "player_id",
                     "stake", "decision", "reward"]
OFFER_COLUMNS = ["player_id", "bet_id", "event_id", "event_type", "stake", "reward", "event_seq",
                 "bet_seq"]


def open_intervals(history: DataFrame) -> DataFrame:
    """Intervals during which a bet is open, as the right side of the fan-out join."""
    return history.where(F.col("is_open")).select(
        F.col("event_id").alias("bet_match"), F.col("valid_from").alias("bet_seq"),
        F.col("valid_to").alias("bet_to"), "bet_id", "player_id", "stake")


def fan_out(judged: DataFrame, history: DataFrame, how: str = "inner",
            bets: DataFrame | None = None, events: DataFrame | None = None) -> DataFrame:
    """Join judged events to the bets open on their match at the event (one row per pair).

    ``bets`` and ``events`` (the raw logs) size the join grid from cheap aggregates over the
    logs themselves, so neither the bet history nor the judged events are computed twice.
    """
    probe = judged.withColumnRenamed("event_id", "bet_match")
    sizes = stats = None
    if bets is not None:
        sizes = (bets.groupBy(F.col("event_id").alias("bet_match"))
                 .agg(F.count(F.lit(1)).alias("_nr")))
    if events is not None:
        stats = (events.groupBy(F.col("event_id").alias("bet_match"))
                 .agg(F.min("seq").alias("_lo"), F.max("seq").alias("_hi"),
                      F.count(F.lit(1)).alias("_nl")))
    # The grid has one row per match, so the raw event count bounds its size.
    bound = events.count() if events is not None else None
    out = asof_join(probe, open_intervals(history), key="bet_match", at="event_seq",
                    valid_from="bet_seq", valid_to="bet_to", how=how, salt_by="bet_id",
                    right_sizes=sizes, left_stats=stats, grid_rows_bound=bound)
    return out.withColumnRenamed("bet_match", "event_id").drop("bet_to")


def open_bets_asof_join(events: DataFrame, history: DataFrame, bets: DataFrame | None = None,
                        raw_events: DataFrame | None = None) -> DataFrame:
    """Each valid match event with the bets open on its match at that event, or one null row."""
    probe = events.select(F.col("seq").alias("event_seq"), "event_id", "event_type")
    return fan_out(probe, history, how="left", bets=bets, events=raw_events).select(*ASOF_COLUMNS)


def event_fanout_counts(events: DataFrame, history: DataFrame) -> DataFrame:
    """For each valid match event, the number of bets open on its match then (zero included)."""
    spans = history.where(F.col("is_open"))
    changes = (spans.select("event_id", F.col("valid_from").alias("event_seq"), F.lit(1).alias("delta"))
               .union(spans.where(F.col("valid_to").isNotNull()).select("event_id", "valid_to", F.lit(-1))))
    probe = events.select(F.col("seq").alias("event_seq"), "event_id", "event_type")
    return running_total(probe, changes, "event_id", "event_seq", name="open_bets")


def candidate_skew(events: DataFrame, history: DataFrame, salts: int = 16) -> DataFrame:
    """Per match with candidates and per salt of the bet id: distinct bets, candidates, and those of the whole match.

    A bet's candidates are the match events while it was open: those before its end less those before its start.
    """
    fired = events.select("event_id", F.col("seq").alias("at"), F.lit(1).alias("delta"))
    spans = history.where(F.col("is_open")).select("event_id", "bet_id", "valid_from", "valid_to")
    ends = spans.select("event_id", "bet_id", F.explode(F.array(
        F.struct(F.col("valid_from").alias("at"), F.lit(-1).alias("sign")),
        F.struct(F.coalesce("valid_to", F.lit(2 ** 63 - 1)).alias("at"), F.lit(1).alias("sign")))).alias("end"))
    counted = running_total(ends.select("event_id", "bet_id", "end.*"), fired, "event_id", "at", inclusive=False, name="before")
    bets = (counted.groupBy("event_id", "bet_id").agg(F.sum(F.col("sign") * F.col("before")).alias("candidates"))
            .where(F.col("candidates") > 0).withColumn("salt", F.pmod(F.xxhash64("bet_id"), F.lit(salts)).cast("int")))
    held = bets.groupBy("event_id", "salt").agg(F.count(F.lit(1)).alias("bets"), F.sum("candidates").alias("candidates"))
    totals = held.groupBy("event_id").agg(F.sum("candidates").alias("match_candidates"))
    grid = totals.select("*", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("salt"))
    return (grid.join(held, ["event_id", "salt"], "left").fillna(0, ["bets", "candidates"])
            .select("event_id", "salt", "bets", "candidates", "match_candidates"))


def judged_events(events: DataFrame, versions: DataFrame, versions_bound: int | None = None) -> DataFrame:
    """Valid match events with the rule in force at each (see ``rules_as_of``)."""
    return rules_as_of(events, versions, versions_bound)


def candidate_decisions(judged: DataFrame, history: DataFrame,
                        bets: DataFrame | None = None, events: DataFrame | None = None) -> DataFrame:
    """Every candidate, one per open bet per judged event, with the decision and the reward.

    Columns of the result: the candidate columns plus ``event_ts``, ``rule_from``,
    ``rule_deleted``, ``rule_found``, ``min_stake`` and ``active`` for the reports built on it.
    """
    return decide(fan_out(judged, history, how="inner", bets=bets, events=events))


def decide(pairs: DataFrame) -> DataFrame:
    """Judged events paired with open bets, with the decision on each and the reward of those offered."""
    decided = pairs.withColumn("decision", decision())
    return decided.withColumn(
        "reward", F.when(F.col("decision") == F.lit("offered"), F.col("reward")))


def offers(candidates: DataFrame) -> DataFrame:
    """The offers earned: candidates whose decision is 'offered', never retracted."""
    return candidates.where(F.col("decision") == F.lit("offered")).select(*OFFER_COLUMNS)


def rejection_audit(candidates: DataFrame) -> DataFrame:
    """Every rejected candidate with its reason and the threshold of the rule it met."""
    return (candidates.where(F.col("decision") != F.lit("offered"))
            .select("event_seq", "bet_seq", "event_id", "event_type", "bet_id", "player_id",
                    "stake", F.col("decision").alias("reason"), "min_stake"))
