"""Bets as a changelog: validity intervals per held bet and the reports built on them.

A held bet is identified by ``(event_id, bet_id)``: the same bet id on two matches is two bets.
A record with status exactly ``OPEN`` places or replaces the bet; any other status removes it.
Nothing expires by time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmaker.functions.records import bet_is_valid, is_open, nan_free_max, nan_free_sum

IDENTITY = ["event_id", "bet_id"]
INTERVAL_COLUMNS = ["event_id", "bet_id", "valid_from", "valid_to", "is_open", "player_id",
                    "stake", "market"]
OPEN_BET_FIELDS = ["seq", "bet_id", "player_id", "market", "stake", "status"]


def bet_history(bets: DataFrame) -> DataFrame:
    """Every valid bet record once, with its neighbours in the bet's own history.

    One exchange on the identity and one sort by ``seq`` serve everything: redelivered copies
    share identity and ``seq``, so they are adjacent and dropped here without a separate
    shuffle; ``lead``/``lag`` then give the interval end and the neighbouring statuses.
    Columns: the record's fields, ``valid_from``/``valid_to``, ``is_open``, ``prev_open`` and
    ``next_open`` (null at the ends), ``next_status``, ``next_ts`` and ``open_later`` (some later
    record of the bet is OPEN).
    """
    w = Window.partitionBy(*IDENTITY).orderBy("seq")
    once = (bets.where(bet_is_valid())
            .withColumn("_prev_seq", F.lag("seq").over(w))
            .where(F.col("_prev_seq").isNull() | (F.col("_prev_seq") != F.col("seq")))
            .drop("_prev_seq")
            .withColumn("is_open", is_open()))
    later = w.rowsBetween(1, Window.unboundedFollowing)
    return once.withColumns({
        "valid_from": F.col("seq"),
        "valid_to": F.lead("seq").over(w),
        "prev_open": F.lag("is_open").over(w),
        "next_open": F.lead("is_open").over(w),
        "next_status": F.lead("status").over(w),
        "next_ts": F.lead("record_ts").over(w),
        "open_later": F.coalesce(F.max(F.col("is_open").cast("int")).over(later) == 1, F.lit(False)),
    })


def bet_validity_intervals(history: DataFrame) -> DataFrame:
    return history.select(*INTERVAL_COLUMNS)


def open_at_end(history: DataFrame) -> DataFrame:
    """The latest record of each held bet that is still open after all records."""
    return history.where(F.col("valid_to").isNull() & F.col("is_open"))


def open_bets_per_match(history: DataFrame) -> DataFrame:
    """One row per match with open bets, ordered by the ``seq`` of each bet's latest record."""
    return (open_at_end(history).groupBy("event_id")
            .agg(F.count(F.lit(1)).alias("n_open"),
                 F.array_sort(F.collect_list(F.struct(*OPEN_BET_FIELDS))).alias("bets")))


def open_bets_at_time(history: DataFrame, as_of: int) -> DataFrame:
    """The bets open at processing position ``as_of``; later records play no part."""
    return (history.where(F.col("is_open") & (F.col("valid_from") <= F.lit(as_of))
                          & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(as_of))))
            .select("event_id", "bet_id", F.col("valid_from").alias("bet_seq"), "player_id", "stake"))


def open_bets_by_player(history: DataFrame) -> DataFrame:
    return (open_at_end(history).where(F.col("player_id").isNotNull()).groupBy("player_id")
            .agg(F.count(F.lit(1)).alias("n_open"),
                 F.countDistinct("event_id").alias("matches"),
                 nan_free_sum("stake").alias("total_stake")))


def open_exposure_per_match(history: DataFrame) -> DataFrame:
    return (open_at_end(history).groupBy("event_id")
            .agg(F.count(F.lit(1)).alias("n_open"),
                 F.countDistinct("player_id").alias("players"),
                 nan_free_sum("stake").alias("total_stake"),
                 nan_free_max("stake").alias("max_stake")))


def bet_lifecycle(history: DataFrame) -> DataFrame:
    """One summary row per held bet: records, opens, closes, ends, final status, reopened."""
    return (history.groupBy(*IDENTITY).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("is_open"), 1)).alias("opens"),
        F.count(F.when(~F.col("is_open"), 1)).alias("closes"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.max_by("status", "seq").alias("final_status"),
        F.coalesce(F.max(F.when(F.col("is_open") & (F.col("prev_open") == F.lit(False)), 1)) == 1,
                   F.lit(False)).alias("reopened"))
        .withColumn("open_at_end", F.col("final_status") == F.lit("OPEN"))
        .select(*IDENTITY, "records", "opens", "closes", "first_seq", "last_seq", "final_status",
                "open_at_end", "reopened"))


def orphan_closures(history: DataFrame) -> DataFrame:
    """Closing records that closed nothing: the bet was not open just before them."""
    return (history.where(~F.col("is_open") & F.coalesce(~F.col("prev_open"), F.lit(True)))
            .select("seq", "event_id", "bet_id", "status", F.col("open_later").alias("opened_later")))


def multi_match_bets(history: DataFrame) -> DataFrame:
    """Bet ids held on more than one match, with the matches where each is still open."""
    ends = history.where(F.col("valid_to").isNull()).select("bet_id", "event_id", "is_open")
    return (ends.groupBy("bet_id").agg(
        F.count(F.lit(1)).alias("n_matches"),
        F.array_sort(F.collect_list("event_id")).alias("matches"),
        F.count(F.when(F.col("is_open"), 1)).alias("open_at_end"))
        .where(F.col("n_matches") >= 2))


def bet_resend_changes(history: DataFrame) -> DataFrame:
    """Held bets sent OPEN at least twice, with the first and the latest stake."""
    opens = history.where(F.col("is_open"))
    return (opens.groupBy(*IDENTITY).agg(
        F.count(F.lit(1)).alias("open_records"),
        F.min_by("stake", "seq").alias("first_stake"),
        F.max_by("stake", "seq").alias("last_stake"))
        .where(F.col("open_records") >= 2)
        # Spark's = treats NaN as equal to NaN, as the comparison here requires.
        .withColumn("stake_changed", ~(F.col("first_stake") == F.col("last_stake"))))


def settlement_latency(history: DataFrame) -> DataFrame:
    """Open intervals ended by a closing record, with the time the bet was held."""
    held = (F.unix_micros("next_ts") - F.unix_micros("record_ts")).cast("double") / F.lit(1e6)
    return (history.where(F.col("is_open") & (F.col("next_open") == F.lit(False)))
            .select("event_id", "bet_id", F.col("valid_from").alias("open_seq"),
                    F.col("valid_to").alias("close_seq"), F.col("next_status").alias("close_status"),
                    held.alias("held_seconds")))


def closed_intervals(history: DataFrame) -> DataFrame:
    """Open intervals ended by a closing record: identity, start, closing seq and status."""
    return (history.where(F.col("is_open") & (F.col("next_open") == F.lit(False)))
            .select("event_id", "bet_id", F.col("valid_from").alias("bet_seq"),
                    F.col("valid_to").alias("close_seq"), F.col("next_status").alias("close_status")))
