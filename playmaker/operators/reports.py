"""Reports over judged events, candidates and offers: the audit trail a campaign team reads.

All of them are partial aggregates over the candidates or judged events; the only driver-side
values are a few counts and the ten or twenty rows of the top lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmaker.functions.records import decision, nan_free_sum, utc_date
from playmaker.operators.stage import materialize
from playmaker.operators.temporal import broadcast_if_small

DECISIONS = ("offered", "inactive", "below_min_stake", "no_rule")


def rejection_totals(candidates: DataFrame) -> DataFrame:
    return (candidates.groupBy("event_type", "decision")
            .agg(F.count(F.lit(1)).alias("candidates")))


def top_ranked(df: DataFrame, n: int, order) -> DataFrame:
    """The first ``n`` rows in ``order`` with ``rank`` 1..n (a distributed top-k, then n rows)."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def top_matches_by_candidates(candidates: DataFrame, n: int = 10) -> DataFrame:
    per_match = candidates.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("candidates"),
        F.count(F.when(F.col("decision") == F.lit("offered"), 1)).alias("offered"))
    return top_ranked(per_match, n, [F.col("candidates").desc(), F.col("event_id").asc()]).select(
        "rank", "event_id", "candidates", "offered")


def top_players_by_offers(offers: DataFrame, n: int = 20) -> DataFrame:
    per_player = (offers.where(F.col("player_id").isNotNull()).groupBy("player_id")
                  .agg(F.count(F.lit(1)).alias("offers"), nan_free_sum("stake").alias("stake_sum")))
    return top_ranked(per_player, n, [F.col("offers").desc(), F.col("player_id").asc()]).select(
        "rank", "player_id", "offers", "stake_sum")


def reward_liability_daily(offers_with_ts: DataFrame) -> DataFrame:
    return (offers_with_ts.withColumn("day", utc_date("event_ts")).groupBy("day", "reward")
            .agg(F.count(F.lit(1)).alias("offers"),
                 F.countDistinct("player_id").alias("players"),
                 nan_free_sum("stake").alias("stake_sum")))


def player_offer_summary(candidates: DataFrame) -> DataFrame:
    offered = F.col("decision") == F.lit("offered")
    return (candidates.where(F.col("player_id").isNotNull()).groupBy("player_id").agg(
        F.count(F.lit(1)).alias("candidates"),
        F.count(F.when(offered, 1)).alias("offers"),
        F.countDistinct(F.when(offered, F.col("event_id"))).alias("matches_offered"),
        F.array_sort(F.collect_set(F.when(offered, F.col("reward")))).alias("rewards")))


def players_multi_offer_per_event(offers: DataFrame) -> DataFrame:
    grouped = (offers.where(F.col("player_id").isNotNull()).groupBy("event_seq", "player_id").agg(
        F.first("event_id").alias("event_id"),
        F.count(F.lit(1)).alias("offers"),
        F.array_sort(F.collect_list(F.struct("bet_seq", "bet_id"))).alias("_bets")))
    return (grouped.where(F.col("offers") >= 2)
            .select("event_seq", "player_id", "event_id", "offers",
                    F.transform("_bets", lambda b: b["bet_id"]).alias("bet_ids")))


def idle_match_events(fanout: DataFrame) -> DataFrame:
    return fanout.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("open_bets") == 0, 1)).alias("idle_events"))


def offers_per_match_type(offers: DataFrame) -> DataFrame:
    return offers.groupBy("event_id", "event_type").agg(
        F.count(F.lit(1)).alias("offers"),
        F.countDistinct("player_id").alias("players"),
        nan_free_sum("stake").alias("stake_sum"))


def latest_offer_per_player(offers: DataFrame) -> DataFrame:
    """Last write wins per player: the offer with the greatest (event_seq, bet_seq)."""
    cols = ["bet_id", "event_id", "event_type", "stake", "reward", "event_seq", "bet_seq"]
    latest = (offers.where(F.col("player_id").isNotNull()).groupBy("player_id")
              .agg(F.max_by(F.struct(*cols), F.struct("event_seq", "bet_seq")).alias("_o")))
    return latest.select("player_id", *[F.col(f"_o.{c}").alias(c) for c in cols])


def offer_first_seen(offers_with_ts: DataFrame) -> DataFrame:
    return (offers_with_ts.where(F.col("player_id").isNotNull()).groupBy("player_id").agg(
        F.min("event_seq").alias("first_event_seq"),
        F.min_by("event_ts", "event_seq").alias("first_offer_ts"),
        F.count(F.lit(1)).alias("offers")))


def offers_on_closed_bets(offers: DataFrame, closed: DataFrame) -> DataFrame:
    """Offers whose open interval was later ended by a closing record of the same bet."""
    return (offers.join(closed, ["event_id", "bet_id", "bet_seq"], "inner")
            .select("event_seq", "bet_seq", "player_id", "bet_id", "event_id", "close_seq",
                    "close_status"))


def unruled_event_types(judged: DataFrame, versions: DataFrame) -> DataFrame:
    per_type = judged.groupBy("event_type").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(~F.col("rule_found"), 1)).alias("without_rule"))
    ruled = (versions.where(~F.col("deleted") & F.col("event_type").isNotNull())
             .select("event_type").distinct().withColumn("ever_ruled", F.lit(True)))
    return (per_type.join(broadcast_if_small(ruled), "event_type", "left")
            .select("event_type", "events", "without_rule",
                    F.coalesce("ever_ruled", F.lit(False)).alias("ever_ruled")))


def _version_key(df: DataFrame, type_col: str, from_col: str):
    return df.withColumnRenamed(type_col, "_vt").withColumnRenamed(from_col, "_vf")


def offers_by_rule_version(versions: DataFrame, judged: DataFrame, candidates: DataFrame) -> DataFrame:
    """Events, candidates and decisions per rule version (snapshot and deleted versions included)."""
    in_version = F.col("rule_deleted").isNotNull()
    events = (judged.where(in_version).groupBy("event_type", "rule_from")
              .agg(F.count(F.lit(1)).alias("events")))
    counts = (candidates.where(in_version).groupBy("event_type", "rule_from").agg(
        F.count(F.lit(1)).alias("candidates"),
        *[F.count(F.when(F.col("decision") == F.lit(d), 1)).alias(d) for d in DECISIONS]))
    v = versions.select("event_type", "valid_from", "deleted")
    e, c = _version_key(events, "event_type", "rule_from"), _version_key(counts, "event_type", "rule_from")
    joined = (v.join(e, (v["event_type"] == e["_vt"]) & v["valid_from"].eqNullSafe(e["_vf"]), "left")
              .drop("_vt", "_vf"))
    joined = (joined.join(c, (joined["event_type"] == c["_vt"]) & joined["valid_from"].eqNullSafe(c["_vf"]),
                          "left").drop("_vt", "_vf"))
    def zero(name: str):
        return F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(name)

    return joined.select("event_type", "valid_from", "deleted", zero("events"), zero("candidates"),
                         zero("offered"), zero("inactive"), zero("below_min_stake"), zero("no_rule"))


def rule_effect_delay(versions: DataFrame, judged: DataFrame) -> DataFrame:
    """Per rule edit, the first event judged under it and its delay after the edit."""
    first = (judged.where(F.col("rule_from").isNotNull()).groupBy("event_type", "rule_from").agg(
        F.min("event_seq").alias("first_event_seq"),
        F.min_by("event_ts", "event_seq").alias("_first_ts")))
    edits = versions.where(F.col("valid_from").isNotNull()).select(
        "event_type", "valid_from", "deleted", F.col("record_ts").alias("_edit_ts"))
    f = _version_key(first, "event_type", "rule_from")
    joined = edits.join(f, (edits["event_type"] == f["_vt"]) & (edits["valid_from"] == f["_vf"]), "left")
    delay = (F.unix_micros("_first_ts") - F.unix_micros("_edit_ts")).cast("double") / F.lit(1e6)
    return joined.select("event_type", "valid_from", "deleted", "first_event_seq",
                         delay.alias("delay_seconds"))


def rule_backtest(candidates: DataFrame, rule_set: DataFrame) -> DataFrame:
    """Judge every candidate again under one fixed rule set and compare with the real decision."""
    rules = rule_set.select(F.col("event_type").alias("_rt"), F.col("min_stake").alias("_min"),
                            F.col("active").alias("_active"), F.lit(True).alias("_found"))
    rules = broadcast_if_small(rules)
    again = candidates.select("event_type", "stake", "decision").join(
        rules, candidates["event_type"] == rules["_rt"], "left")
    return (again.withColumn("backtest_decision", decision("_found", "_active", "stake", "_min"))
            .groupBy("event_type", "decision", "backtest_decision")
            .agg(F.count(F.lit(1)).alias("candidates")))


def stake_threshold_for_budget(candidates: DataFrame, rules: DataFrame, share: float = 0.1) -> DataFrame:
    """Per current rule, the smallest non-negative threshold (a multiple of 0.01) that keeps the
    candidates with ``stake >= threshold`` plus those with NaN stake within ``share`` of all.

    Exact and distributed: each stake maps to the smallest cent count ``n`` with ``n/100 > stake``
    (the lowest threshold that turns it away); a histogram of those per event type, summed from
    the top, gives the answer without sorting any group's candidates.
    """
    types = rules.select("event_type").distinct()
    c = candidates.select("event_type", "stake").join(broadcast_if_small(types), "event_type", "inner")
    s = F.col("stake")
    cents = s * F.lit(100.0)
    # Whole numbers as doubles; above 2^53 every double is one, and neighbours lie further apart.
    exact = F.abs(cents) < F.lit(2.0 ** 53)
    n0 = F.when(exact, F.floor(F.when(exact, cents)).cast("double")).otherwise(cents)
    step = F.greatest(F.lit(1.0), F.abs(cents) * F.lit(2.0 ** -52))
    # Smallest n among n0-1 .. n0+2 steps with n/100 > stake, evaluated in doubles as the test will be.
    cut = F.lit(float("inf"))
    for k in (2, 1, 0, -1):
        cut = F.when((n0 + F.lit(k) * step) / F.lit(100.0) > s, n0 + F.lit(k) * step).otherwise(cut)
    always = F.isnan(s) | (s == F.lit(float("inf")))
    # One pass over the candidates: a histogram of cut values per type, with always-passing
    # stakes under a sentinel and stakes that never pass a non-negative threshold under 0.
    sentinel = F.lit(float("inf"))
    never = s == F.lit(float("-inf"))
    keyed = c.withColumn("_cut", F.when(always, sentinel).when(never, F.lit(0.0))
                         .otherwise(F.greatest(cut, F.lit(0.0))))
    counts = materialize(keyed.groupBy("event_type", "_cut").agg(F.count(F.lit(1)).alias("_n")),
                         "threshold-histogram")
    totals = counts.groupBy("event_type").agg(
        F.sum("_n").alias("candidates"),
        F.coalesce(F.sum(F.when(F.col("_cut") == sentinel, F.col("_n"))), F.lit(0)).alias("_always_n"))
    hist = counts.where((F.col("_cut") > 0) & (F.col("_cut") != sentinel))
    totals = totals.withColumn("budget", F.floor(F.col("candidates") * F.lit(float(share))).cast("bigint"))
    w = Window.partitionBy("event_type").orderBy(F.col("_cut").desc())
    hist = (hist.withColumn("_at_or_above", F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, 0)))
            .join(totals.select("event_type", "budget", "_always_n"), "event_type"))
    # The largest cut value whose inclusion exceeds the room left after the always-passing ones.
    over = (hist.where(F.col("_at_or_above") > F.col("budget") - F.col("_always_n"))
            .groupBy("event_type").agg(F.max("_cut").alias("_need")))
    answer = (totals.join(over, "event_type", "left")
              .withColumn("_n", F.when(F.col("_always_n") <= F.col("budget"),
                                       F.greatest(F.coalesce("_need", F.lit(0.0)), F.lit(0.0)))))
    passing = (hist.join(answer.select("event_type", F.col("_n").alias("_thr")), "event_type")
               .where(F.col("_cut") > F.col("_thr")).groupBy("event_type")
               .agg(F.sum("_n").alias("_above")))
    return (answer.join(passing, "event_type", "left")
            .select("event_type", "candidates", "budget",
                    (F.col("_n") / F.lit(100.0)).alias("threshold"),
                    F.when(F.col("_n").isNotNull(),
                           F.col("_always_n") + F.coalesce("_above", F.lit(0))).cast("bigint").alias("passing"))
            .join(types, "event_type", "right")
            .select("event_type", F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"),
                    F.coalesce("budget", F.lit(0)).cast("bigint").alias("budget"),
                    F.when(F.col("candidates").isNull(), F.lit(0.0)).otherwise(F.col("threshold")).alias("threshold"),
                    F.when(F.col("candidates").isNull(), F.lit(0)).otherwise(F.col("passing")).cast("bigint").alias("passing")))
