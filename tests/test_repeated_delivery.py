"""Copies that arrive in later files, tables of several files, stopped writes and odd input text.

All records, the damaged ones included, are made up for these tests.
"""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from playmaker.operators import reports
from playmaker.plans import stream_jobs
from playmaker.sinks.offers_table import OffersTable
from playmaker.sources import feed_csv, topic_decode
from playmaker.streaming import jobs
from playmaker.streaming.merge import OrderedMerge
from test_streaming import run_stream, stream_inputs
from world import World, _write_file


def folder(name: str) -> str:
    return tempfile.mkdtemp(prefix=f"{name}-", dir="/tmp")


def redelivered(spark):
    """Two files of each log; the second repeats a bet since closed, a match event and a rule change."""
    w = World().rule("GOAL", 5)
    w.bet(1, 10)
    w.bet(2, 20)
    change = w.change("u", "GOAL", min_stake=8)
    w.goal()
    w.settle(1)
    cut = w.seq + 1
    w.goal()
    root = w.write_split(spark, folder("copies"), [cut])
    later = {"bets": [w.bets[0]], "match_events": [w.events[0], w.events[1]],
             "rule_changes": [r for r in w.changes if r[0] == change]}
    for name, rows in later.items():
        path = os.path.join(root, name, f"{name}-001.parquet")
        _write_file(spark, rows, name, path)
        os.utime(path, (1_700_000_010, 1_700_000_010))
    return w, root


def test_copies_in_later_files_count_once(spark):
    w, root = redelivered(spark)
    out = folder("out")
    run_stream(spark, w, root, out, f"{out}/ckpt")
    offers = jobs.read_batches(spark, f"{out}/offer_log").select("event_seq", "bet_id").collect()
    first, second = (e[0] for e in w.events)
    assert sorted(map(tuple, offers)) == [(first, "bet-1"), (first, "bet-2"), (second, "bet-2")]
    skipped = OrderedMerge(spark, f"{out}/merge", jobs.LOGS).skipped().collect()
    assert sorted(map(tuple, skipped)) == sorted(
        [("bets", w.bets[0][0], "redelivered", 1), ("match_events", first, "redelivered", 1), ("rule_changes", w.changes[0][0], "redelivered", 1)])
    copies = OrderedMerge(spark, f"{out}/merge", jobs.LOGS).redelivered().collect()
    assert sorted(map(tuple, copies)) == [("bets", 1, 1), ("match_events", 1, 1), ("rule_changes", 1, 1)]
    bets, events, rules = stream_inputs(spark, root)
    merge = jobs.merge_scan(bets, events, rules, f"{out}/merged", f"{out}/merge-ckpt", hold_seconds=0.5)
    merged = jobs.read_batches(spark, merge.released).select("source", "seq").collect()
    assert len(merged) == len(set(merged)) == 3 + 2 + 1


def test_landing_reads_every_delivery_once(spark, tmp_path):
    read = spark.sparkContext.accumulator(0)

    def unusable(seq):
        read.add(1)
        return None if seq else "null_stake"

    records = spark.createDataFrame([("bets", 1), ("bets", 1), ("bets", 2), ("bets", 0)], "source STRING, seq BIGINT")
    merge = OrderedMerge(spark, str(tmp_path), ("bets",))
    merge.land(records.withColumn("reason", F.udf(unusable, "string")("seq")), 0)
    assert read.value == 4
    assert sorted(map(tuple, merge.skipped().collect())) == [("bets", 0, "null_stake", 1), ("bets", 1, "redelivered", 1)]
    assert sorted(map(tuple, merge.landed(0).collect())) == [("bets", 1), ("bets", 2)]


def test_streams_read_a_table_of_several_files(spark):
    w = World()
    w.bet(1, 10)
    w.bet(2, 20)
    root = folder("parts")
    os.makedirs(os.path.join(root, "bets.parquet"))
    for i, row in enumerate(w.bets):
        _write_file(spark, [row], "bets", os.path.join(root, "bets.parquet", f"part-{i}.parquet"))
    assert {r.bet_id for r in stream_jobs.bet_stream_scan(spark, root).collect()} == {"bet-1", "bet-2"}


def test_upsert_after_a_stopped_write(spark):
    table = OffersTable(spark, folder("table"))
    stored = spark.createDataFrame([("p", "b", "m", "GOAL", 1.0, "r", None)],
                                   "player_id STRING, bet_id STRING, event_id STRING, event_type STRING, stake DOUBLE, "
                                   "reward STRING, updated_at TIMESTAMP_NTZ")
    table.create_from(stored)
    full = table.read_full()

    class Stopped(Exception):
        pass

    def stop(*_):
        raise Stopped

    interrupted = OffersTable(spark, table.path)
    interrupted.spark = type("NoCommit", (), {"read": spark.read, "range": stop})()
    with pytest.raises(Stopped):
        interrupted.commit(full)
    assert table.latest_version() == 1
    assert table.commit(full) == 2
    assert table.read().count() == 1


def test_text_after_an_object_is_corrupt(spark):
    good = '{"bet_id":"b","player_id":"p","event_id":"m","market":"x","stake":%s,"status":"OPEN"}'
    values = [good % 5, good % '"NaN"', good % '"5"', good % 5 + " tail", good % 5 + "," + good % 5, "[1]", "", None]
    rows = spark.createDataFrame([("bets", 0, i, None, "b", v) for i, v in enumerate(values)],
                                 "topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, key STRING, value STRING")
    assert [r.offset for r in topic_decode.decoded(rows, "bets").collect()] == [0]
    # Only the loader's own log writes a number that JSON lacks as text.
    loaded = topic_decode.decode_topic(rows, "bets", nan_text=True).where("reason is null").collect()
    assert sorted((r.offset, str(r.stake)) for r in loaded) == [(0, "5.0"), (1, "nan")]
    reasons = {r.offset: r.reason for r in topic_decode.corrupt_records(rows).collect()}
    assert reasons == {1: "wrong_type", 2: "wrong_type", 3: "bad_json", 4: "bad_json", 5: "bad_json", 6: "bad_json", 7: "null_value"}


def test_line_ends_in_numbers_and_lone_headers(spark):
    lines = spark.createDataFrame(
        [("a.csv", "match_events", 1, "header"), ("a.csv", "match_events", 2, "m,17\r,GOAL,1,0,5"),
         ("a.csv", "match_events", 3, "m,17,GOAL,1,0,5\r"), ("b.csv", "bets", 1, "header")],
        "file STRING, topic STRING, line_no INT, line STRING")
    assert [r.line_no for r in feed_csv.csv_rows(lines, "match_events").collect()] == [3]
    assert sorted(map(tuple, feed_csv.load_summary(lines).collect())) == [
        ("a.csv", "match_events", 2, 0, 1, 1), ("b.csv", "bets", 0, 0, 0, 0)]


def test_threshold_with_very_large_stakes(spark):
    stakes = [1e17, 1e15, 3.0, 2.0]
    candidates = spark.createDataFrame([("GOAL", s) for s in stakes], "event_type STRING, stake DOUBLE")
    rules = spark.createDataFrame([("GOAL",)], "event_type STRING")
    row = reports.stake_threshold_for_budget(candidates, rules, share=0.5).first()
    assert (row.threshold, row.passing) == (3.01, 2)
    row = reports.stake_threshold_for_budget(candidates, rules, share=0.25).first()
    assert 1e15 < row.threshold <= 1e17 and row.passing == 1
