"""Rule versions, the rules in force now, and the rule in force at each match event."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmaker.operators.temporal import asof_join, blocked_validity_intervals, latest_per_key

# Rule histories up to this many versions are broadcast whole to the event scan. Each event is then compared with all
# versions of its type, so longer histories are cut into ranges of positions instead.
RULE_BROADCAST_ROWS = 5_000

VERSION_COLUMNS = ["event_type", "valid_from", "valid_to", "deleted", "min_stake", "reward", "active"]


def rule_versions(changelog: DataFrame) -> DataFrame:
    """Validity intervals of every rule version, snapshot rows first (``valid_from`` null).

    ``changelog`` is the flat form of ``rule_cdc_scan`` (seq, op, event_type, min_stake, reward,
    active). A delete or tombstone starts a deleted version, so it hides the older ones.
    ``valid_to`` is taken over all versions before deleted ones are considered.
    """
    deleted = F.col("op") == F.lit("d")
    versions = changelog.select(
        "event_type", "seq", deleted.alias("deleted"),
        F.when(~deleted, F.col("min_stake")).alias("min_stake"),
        F.when(~deleted, F.col("reward")).alias("reward"),
        F.when(~deleted, F.col("active")).alias("active"),
        "record_ts" if "record_ts" in changelog.columns else F.lit(None).cast("timestamp").alias("record_ts"),
    )
    # Few keys with long histories: the blocked form keeps one key's history out of one task.
    # Snapshot rows have a null seq and come first.
    return blocked_validity_intervals(versions, ["event_type"], "seq").select(*VERSION_COLUMNS, "record_ts")


def current_rules(changelog: DataFrame) -> DataFrame:
    """The rules in force after every change: the latest change per key, taken as a partial
    (map-side) aggregate, and only then dropped when it is a delete.

    ``changelog`` is the flat form of ``rule_cdc_scan``; snapshot rows (null ``seq``) count as
    older than every change. ``since_seq`` is the position of that change, null for a snapshot row.
    """
    order = F.struct(F.col("seq").isNotNull(), F.col("seq"))
    latest = latest_per_key(changelog, ["event_type"], order,
                            ["seq", "op", "min_stake", "reward", "active"])
    return (latest.where(F.col("op") != F.lit("d"))
            .select("event_type", "min_stake", "reward", "active", F.col("seq").alias("since_seq")))


def rules_as_of(events: DataFrame, versions: DataFrame, versions_bound: int | None = None) -> DataFrame:
    """For each match event, the version of its type in force at its ``seq`` (deleted included).

    A change at the same ``seq`` as the event already applies. Returns the event columns
    (event_seq, event_id, event_type, event_ts) with ``rule_from`` (that version's valid_from),
    ``rule_deleted``, ``rule_found`` (a live version holds) and the rule's min_stake, reward and
    active (null when none is found). ``versions_bound``, an upper bound on the number of
    versions (such as the row count of the raw feed plus the snapshot), saves counting them.
    """
    probe = events.select(F.col("seq").alias("event_seq"), "event_id", "event_type",
                          F.col("record_ts").alias("event_ts"))
    right = versions.select("event_type", F.col("valid_from").alias("rule_from"),
                            F.col("valid_to").alias("rule_to"), F.col("deleted").alias("rule_deleted"),
                            "min_stake", "reward", "active")
    joined = asof_join(probe, right, key="event_type", at="event_seq", valid_from="rule_from",
                       valid_to="rule_to", how="left", broadcast_right_rows=RULE_BROADCAST_ROWS,
                       right_rows_bound=versions_bound)
    found = F.coalesce(~F.col("rule_deleted"), F.lit(False))
    return joined.select(
        "event_seq", "event_id", "event_type", "event_ts", "rule_from",
        F.col("rule_deleted"), found.alias("rule_found"),
        F.when(found, F.col("min_stake")).alias("min_stake"),
        F.when(found, F.col("reward")).alias("reward"),
        F.when(found, F.col("active")).alias("active"))
