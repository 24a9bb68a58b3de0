"""The versioned offers table: schema guard, idempotent upserts, newest offer wins."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from playmaker.sinks.offers_table import OffersTable, SchemaMismatch, schema_guard

TABLE = ("player_id STRING, bet_id STRING, event_id STRING, event_type STRING, stake DOUBLE, "
         "reward STRING, updated_at TIMESTAMP_NTZ")
OFFERS = ("player_id STRING, bet_id STRING, event_id STRING, event_type STRING, stake DOUBLE, "
          "reward STRING, event_seq BIGINT, bet_seq BIGINT, event_ts TIMESTAMP")
T = dt.datetime(2026, 3, 2, 10, 0, tzinfo=dt.timezone.utc)


def offers(spark, rows):
    return spark.createDataFrame(rows, OFFERS)


def test_schema_guard_refuses_missing_or_mistyped(spark):
    good = spark.createDataFrame([], TABLE).schema
    assert all(r[3] for r in schema_guard(good))
    bad = spark.createDataFrame([], TABLE.replace("stake DOUBLE", "stake STRING")).schema
    assert [r[0] for r in schema_guard(bad) if not r[3]] == ["stake"]
    table = OffersTable(spark, tempfile.mkdtemp(prefix="tbl-", dir="/tmp") + "/t")
    with pytest.raises(SchemaMismatch):
        table.create_from(spark.createDataFrame([], TABLE.replace(", reward STRING", "")))
    assert not table.exists()


def test_upsert_keeps_first_written_and_newest_offer(spark):
    stamp = dt.datetime(2025, 5, 5, 5, 5)
    table = OffersTable(spark, tempfile.mkdtemp(prefix="tbl-", dir="/tmp") + "/t")
    table.create_from(spark.createDataFrame([("p1", "b0", "m0", "GOAL", 1.0, "old", stamp)], TABLE))
    batch = offers(spark, [("p1", "b1", "m1", "GOAL", 10.0, "r1", 200, 100, T),
                           ("p1", "b2", "m1", "GOAL", 20.0, "r1", 200, 150, T),   # later bet wins
                           ("p2", "b3", "m1", "GOAL", 30.0, "r1", 300, 120, T)])
    table.upsert(batch)
    first = {r.player_id: r for r in table.read().collect()}
    assert first["p1"].bet_id == "b2" and first["p1"].updated_at == stamp
    assert first["p2"].updated_at == T.replace(tzinfo=None)
    table.upsert(batch)                                        # a retried batch changes nothing
    older = offers(spark, [("p2", "b9", "m9", "GOAL", 1.0, "r0", 250, 1, T)])
    table.upsert(older)                                        # an older offer never wins
    again = {r.player_id: r for r in table.read().collect()}
    assert again == first
    assert table.latest_version() == 4


def test_batch_job_rerun_adds_nothing(spark):
    import sys
    import os
    sys.path.insert(0, os.path.dirname(__file__))
    from world import World
    from playmaker.plans.replay import rejection_audit_of, run_offer_replay
    w = World().rule("GOAL", 15)
    w.bet(1, 10), w.bet(2, 20), w.bet(3, 30, player=None)
    w.goal(), w.goal()
    root = w.write(spark, tempfile.mkdtemp(prefix="world-", dir="/tmp"))
    out = tempfile.mkdtemp(prefix="replay-", dir="/tmp")
    first = run_offer_replay(spark, root, out)
    log1 = sorted((tuple(r) for r in spark.read.parquet(first.offer_log).collect()), key=str)
    table1 = sorted(tuple(r) for r in OffersTable(spark, first.offers_table).read().collect())
    second = run_offer_replay(spark, root, out)                 # the same input again
    log2 = sorted((tuple(r) for r in spark.read.parquet(second.offer_log).collect()), key=str)
    table2 = sorted(tuple(r) for r in OffersTable(spark, second.offers_table).read().collect())
    assert log1 == log2 and len(log1) == 4
    assert table1 == table2 and [r[0] for r in table1] == ["player-2"]
    assert spark.read.parquet(second.dead_letters).count() == 2
    assert {r.reason for r in rejection_audit_of(spark, second).collect()} == {"below_min_stake"}
