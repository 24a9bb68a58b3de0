"""The streaming jobs equal the batch jobs for any split of the input into micro-batches in ``seq``
order, across a stop and restart, and when the last batch is delivered again."""

import glob
import os
import random
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

import compare
from playmaker.operators import offers as offer_ops
from playmaker.operators.rules import rule_versions
from playmaker.plans.catalog import EXPECTED_SQL
from playmaker.plans.inputs import Inputs
from playmaker.sinks.offers_table import OffersTable
from playmaker.streaming import jobs, state
from playmaker.streaming.sources import read_log_stream
from world import World, _write_file


def scenario(seed=7) -> World:
    rnd = random.Random(seed)
    w = World().rule("GOAL", 10).rule("RED_CARD", 20)
    for _ in range(150):
        x = rnd.random()
        match, n = f"match-{rnd.randint(1, 3)}", rnd.randint(1, 10)
        if x < 0.5:
            w.bet(n, rnd.choice([5, 10, 15, 25, float("nan")]), match=match,
                  status=rnd.choice(["OPEN", "OPEN", "SETTLED"]), copies=rnd.choice([1, 1, 2]))
        elif x < 0.88:
            w.goal(match, rnd.choice(["GOAL", "RED_CARD", "CORNER"]))
        elif x < 0.96:
            w.change("u", rnd.choice(["GOAL", "RED_CARD"]), min_stake=rnd.choice([5, 15, 30]))
        else:
            w.delete_rule("RED_CARD")
    return w


def stream_inputs(spark, folder):
    return [read_log_stream(spark, os.path.join(folder, n), n, max_files_per_trigger=1)
            for n in ("bets", "match_events", "rule_changes")]


def batch_offers(spark, w):
    root = w.write(spark, tempfile.mkdtemp(prefix="batch-", dir="/tmp"))
    return root, Inputs(spark, root).offers


def run_stream(spark, w, folder, out, ckpt, **options):
    bets, events, rules = stream_inputs(spark, folder)
    t = spark.createDataFrame(w.rules, "event_type STRING, min_stake DECIMAL(10,2), reward STRING, active BOOLEAN")
    return jobs.offer_stream(bets, events, rules, t, None, out, ckpt, hold_seconds=0.5, **options)


def streamed_offers(spark, out):
    return jobs.read_batches(spark, f"{out}/offer_log").select(*offer_ops.OFFER_COLUMNS)


def same(a, b):
    cols = offer_ops.OFFER_COLUMNS
    assert compare.canonical_rows(compare.spark_rows(a.select(*cols)), cols) == \
        compare.canonical_rows(compare.spark_rows(b.select(*cols)), cols)


def test_stream_equals_batch_for_seq_ordered_splits(spark):
    w = scenario()
    _, expected = batch_offers(spark, w)
    seqs = sorted({r[0] for r in w.bets + w.events + w.changes})
    cuts = [seqs[len(seqs) // 4], seqs[len(seqs) // 2], seqs[3 * len(seqs) // 4]]
    folder = w.write_split(spark, tempfile.mkdtemp(prefix="split-", dir="/tmp"), cuts)
    out = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    run_stream(spark, w, folder, out, f"{out}/ckpt", small_batches=True)
    # One batch for each part of the input, and one for what was held back at its end.
    assert len(glob.glob(f"{out}/offer_log/batch=*")) == 5
    same(streamed_offers(spark, out), expected)


def test_restart_and_redelivered_batch_change_nothing(spark):
    w = scenario(11)
    _, expected = batch_offers(spark, w)
    seqs = sorted({r[0] for r in w.bets + w.events + w.changes})
    cuts = [seqs[len(seqs) // 3], seqs[2 * len(seqs) // 3]]
    full = w.write_split(spark, tempfile.mkdtemp(prefix="split-", dir="/tmp"), cuts)
    live = tempfile.mkdtemp(prefix="live-", dir="/tmp")
    for name in ("bets", "match_events", "rule_changes"):
        os.makedirs(os.path.join(live, name))
        shutil.copy2(os.path.join(full, name, f"{name}-000.parquet"), os.path.join(live, name))
    out = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    run_stream(spark, w, live, out, f"{out}/ckpt")            # first part, then stop
    for name in ("bets", "match_events", "rule_changes"):     # more input arrives
        for i in (1, 2):
            shutil.copy2(os.path.join(full, name, f"{name}-{i:03d}.parquet"), os.path.join(live, name))
    run_stream(spark, w, live, out, f"{out}/ckpt")            # restart from the checkpoint
    same(streamed_offers(spark, out), expected)
    # Forget that the last batches were committed: the restart runs them again, to no effect.
    for part in ("merge", "judge"):
        last = max(glob.glob(f"{out}/ckpt/{part}/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
        os.remove(last)
        crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
        if os.path.exists(crc):
            os.remove(crc)
    times = jobs.read_batches(spark, f"{out}/decision_times")
    before = sorted(map(tuple, times.collect()))
    run_stream(spark, w, live, out, f"{out}/ckpt")
    same(streamed_offers(spark, out), expected)
    # Every judged event has one time, and running its batch again did not change it.
    assert sorted(map(tuple, jobs.read_batches(spark, f"{out}/decision_times").collect())) == before
    assert sorted(r[0] for r in before) == sorted({e[0] for e in w.events if e[2] is not None})


def late_logs(spark, w, cut):
    """The first file of each log has what came before ``cut``, but that of the bets and rules comes a batch later."""
    folder = w.write_split(spark, tempfile.mkdtemp(prefix="late-", dir="/tmp"), [cut])
    for name, rows in (("bets", w.bets), ("rule_changes", w.changes)):
        for i, part in enumerate(([], rows)):
            path = os.path.join(folder, name, f"{name}-{i:03d}.parquet")
            _write_file(spark, part, name, path)
            os.utime(path, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))
    return folder


def test_events_wait_for_bets_and_rules_read_later(spark):
    w = World().rule("GOAL", 5)
    w.bet(1, 10)
    w.bet(2, 4)
    w.change("u", "GOAL", min_stake=3)
    first = w.goal()
    w.settle(1)
    second = w.goal()
    folder = late_logs(spark, w, second + 1)
    out = tempfile.mkdtemp(prefix="held-", dir="/tmp")
    bets, events, rules = stream_inputs(spark, folder)
    snapshot = spark.createDataFrame(w.rules, "event_type STRING, min_stake DECIMAL(10,2), reward STRING, active BOOLEAN")
    jobs.offer_stream(bets, events, rules, snapshot, None, out, f"{out}/ckpt", hold_seconds=12, small_batches=True)
    offers = jobs.read_batches(spark, f"{out}/offer_log").select("event_seq", "bet_id").collect()
    assert sorted(map(tuple, offers)) == [(first, "bet-1"), (first, "bet-2"), (second, "bet-2")]


def test_open_bets_state_equals_batch(spark):
    w = scenario(5)
    root, _ = batch_offers(spark, w)
    seqs = sorted({r[0] for r in w.bets})
    folder = w.write_split(spark, tempfile.mkdtemp(prefix="split-", dir="/tmp"), [seqs[len(seqs) // 2]])
    ckpt = tempfile.mkdtemp(prefix="state-", dir="/tmp")
    bets = read_log_stream(spark, os.path.join(folder, "bets"), "bets", max_files_per_trigger=1)
    jobs.open_bets_state_job(bets, ckpt)
    got = jobs.read_open_bets_state(spark, ckpt)
    expected = compare.duckdb_result(EXPECTED_SQL["open_bets_per_match"], root)
    compare.assert_same(got, expected, "open bets state")


def test_offers_table_stream_keeps_newest_offer(spark):
    w = scenario(3)
    root, expected = batch_offers(spark, w)
    seqs = sorted({r[0] for r in w.bets + w.events + w.changes})
    folder = w.write_split(spark, tempfile.mkdtemp(prefix="split-", dir="/tmp"), [seqs[len(seqs) // 2]])
    out = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    bets, events, rules = stream_inputs(spark, folder)
    t = spark.createDataFrame(w.rules, "event_type STRING, min_stake DECIMAL(10,2), reward STRING, active BOOLEAN")
    stored = spark.createDataFrame([], "player_id STRING, bet_id STRING, event_id STRING, event_type STRING, "
                                       "stake DOUBLE, reward STRING, updated_at TIMESTAMP_NTZ")
    jobs.offer_stream(bets, events, rules, t, stored, out, f"{out}/ckpt", hold_seconds=0.5)
    table = OffersTable(spark, f"{out}/offers_table").read().drop("updated_at")
    latest = (expected.where(F.col("player_id").isNotNull()).groupBy("player_id")
              .agg(F.max_by(F.struct("bet_id", "event_id", "event_type", "stake", "reward"),
                            F.struct("event_seq", "bet_seq")).alias("o"))
              .select("player_id", "o.*"))
    cols = ["player_id", "bet_id", "event_id", "event_type", "stake", "reward"]
    assert compare.canonical_rows(compare.spark_rows(table), cols) == \
        compare.canonical_rows(compare.spark_rows(latest), cols)


def test_live_rules_stream_equals_rules_as_of(spark):
    w = scenario(13)
    root, _ = batch_offers(spark, w)
    seqs = sorted({r[0] for r in w.events + w.changes})
    folder = w.write_split(spark, tempfile.mkdtemp(prefix="split-", dir="/tmp"),
                           [seqs[len(seqs) // 3], seqs[2 * len(seqs) // 3]])
    _, events, rules = stream_inputs(spark, folder)
    t = spark.createDataFrame(w.rules, "event_type STRING, min_stake DECIMAL(10,2), reward STRING, active BOOLEAN")
    out = tempfile.mkdtemp(prefix="live-", dir="/tmp")
    jobs.live_rules_job(events, rules, t, out, f"{out}/ckpt")
    got = jobs.read_batches(spark, f"{out}/judged")
    assert len(glob.glob(f"{out}/judged/batch=*")) == 3
    compare.assert_same(got, compare.duckdb_result(EXPECTED_SQL["rules_as_of"], root), "live rules")


def test_bet_scan_restart_neither_loses_nor_repeats(spark):
    w = scenario(17)
    root, _ = batch_offers(spark, w)
    seqs = sorted({r[0] for r in w.bets})
    full = w.write_split(spark, tempfile.mkdtemp(prefix="split-", dir="/tmp"), [seqs[len(seqs) // 2]])
    live = tempfile.mkdtemp(prefix="live-", dir="/tmp")
    os.makedirs(os.path.join(live, "bets"))
    shutil.copy2(os.path.join(full, "bets", "bets-000.parquet"), os.path.join(live, "bets"))
    out = tempfile.mkdtemp(prefix="scan-", dir="/tmp")
    jobs.bet_scan(read_log_stream(spark, os.path.join(live, "bets"), "bets"), f"{out}/sink", f"{out}/ckpt")
    shutil.copy2(os.path.join(full, "bets", "bets-001.parquet"), os.path.join(live, "bets"))
    jobs.bet_scan(read_log_stream(spark, os.path.join(live, "bets"), "bets"), f"{out}/sink", f"{out}/ckpt")
    got = jobs.read_batches(spark, f"{out}/sink")
    compare.assert_same(got, compare.duckdb_result(EXPECTED_SQL["bet_stream_scan"], root), "bet scan")


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_decode_stream_counts_equal_batch(spark, data_root, folder):
    from playmaker.sources import topic_decode
    from playmaker.sources.tables import Tables
    root = os.path.join(data_root, folder)
    out = tempfile.mkdtemp(prefix="decode-", dir="/tmp")
    stream = read_log_stream(spark, root, "topic_records", glob="topic_records.parquet")
    jobs.decode_records(stream, out, f"{out}/ckpt")
    batch = topic_decode.corrupt_record_counts(Tables(spark, root).topic_records)
    cols = ["topic", "reason", "records"]
    assert compare.canonical_rows(compare.spark_rows(jobs.corrupt_counts(spark, out)), cols) == \
        compare.canonical_rows(compare.spark_rows(batch), cols)
    decoded = jobs.read_batches(spark, f"{out}/decoded/bets")
    assert decoded.count() == topic_decode.decoded(Tables(spark, root).topic_records, "bets").count()


def test_open_bets_outlast_many_batches_and_meet_late_events(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(state, "WHOLE_EVERY", 2)
    columns = "event_id STRING, seq BIGINT, bet_id STRING, player_id STRING, market STRING, stake DOUBLE, status STRING"
    # Each batch holds (seq, bet, status). The last one brings an old record that must not replace a newer one.
    batches = [[(10, "a", "OPEN"), (11, "b", "OPEN")], [(20, "a", "SETTLED"), (21, "c", "OPEN")], [(30, "b", "OPEN")],
               [(40, "c", "OPEN"), (29, "b", "SETTLED")]]
    bets, versions = state.OpenBets(spark, str(tmp_path)), rule_versions(spark.createDataFrame(
        [(None, "r", "GOAL", 5.0, "free", True)], "seq BIGINT, op STRING, event_type STRING, min_stake DOUBLE, reward STRING, active BOOLEAN"))
    for i, rows in enumerate(batches):
        new = spark.createDataFrame([("m", seq, bet, "p", "x", 7.0, status) for seq, bet, status in rows], columns)
        spans = bets.spans(new, i)
        bets.keep(spans, i)
    assert {(r.bet_id, r.seq) for r in bets.now().collect()} == {("b", 30), ("c", 40)}
    # An event from before the batch meets the bets held when the batch started.
    events = spark.createDataFrame([(5, "m", "GOAL", None), (45, "m", "GOAL", None)], "seq BIGINT, event_id STRING, event_type STRING, record_ts TIMESTAMP")
    found = jobs.open_bet_candidates(events, spans, versions)
    assert {(r.event_seq, r.bet_seq, r.decision) for r in found.collect()} == {
        (5, 30, "offered"), (5, 21, "offered"), (45, 30, "offered"), (45, 40, "offered")}


def test_open_bets_written_whole_are_read_as_they_are(spark, tmp_path):
    rows = spark.createDataFrame([("m", "b", 1, "p", "x", 5.0, "OPEN"), ("m", "c", 2, "p", "x", 5.0, "LOST")],
                                 "event_id STRING, bet_id STRING, seq BIGINT, player_id STRING, market STRING, stake DOUBLE, status STRING")
    bets = state.OpenBets(spark, str(tmp_path))
    bets.keep(bets.spans(rows, 0), 0)
    assert [r.bet_id for r in bets.now().collect()] == ["b"]
    assert "Aggregate" not in bets.now()._jdf.queryExecution().toString()
