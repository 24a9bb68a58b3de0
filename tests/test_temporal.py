"""The temporal operators against brute force on small random changelogs, with tiny block,
bucket and salt sizes so every cut, copy and carry path is taken."""

import random

import pytest

from playmaker.operators.temporal import asof_join, blocked_validity_intervals, validity_intervals


def changelog(spark, seed, keys=3, n=200):
    rnd = random.Random(seed)
    seqs = rnd.sample(range(1, 10_000), n)
    rows = [(rnd.choice([f"k{i}" for i in range(keys)] + [None]), s, rnd.random() < 0.7) for s in seqs]
    rows += [(f"k{i}", None, True) for i in range(keys)]          # snapshot rows, no position
    return spark.createDataFrame(rows, "key STRING, seq BIGINT, live BOOLEAN")


@pytest.mark.parametrize("seed", [1, 2])
def test_blocked_intervals_equal_plain_window(spark, seed):
    df = changelog(spark, seed)
    plain = {(r.key, r.seq): r.valid_to for r in validity_intervals(df, ["key"], "seq").collect()}
    blocked = {(r.key, r.seq): r.valid_to
               for r in blocked_validity_intervals(df, ["key"], "seq", rows_per_block=7).collect()}
    assert blocked == plain


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("seed", [3, 4])
def test_asof_join_equals_brute_force(spark, seed, how):
    rnd = random.Random(seed)
    right = validity_intervals(changelog(spark, seed, keys=2, n=150), ["key"], "seq").where("live") \
        .selectExpr("key", "valid_from", "valid_to", "seq AS r_seq", "concat('r', seq) AS tag")
    probes = [(rnd.choice(["k0", "k1", "k9", None]), p) for p in rnd.sample(range(0, 10_050), 120)]
    left = spark.createDataFrame(probes, "key STRING, at BIGINT")
    got = asof_join(left, right, key="key", at="at", how=how, salt_by="tag",
                    left_rows_per_bucket=5, right_rows_per_salt=9)
    got = sorted(((r.key, r.at, r.tag) for r in got.collect()), key=str)
    rrows = right.collect()
    expected = []
    for k, at in probes:
        hits = [r.tag for r in rrows if k is not None and r.key == k
                and (r.valid_from is None or r.valid_from <= at) and (r.valid_to is None or at < r.valid_to)]
        expected += [(k, at, t) for t in hits] or ([(k, at, None)] if how == "left" else [])
    assert got == sorted(expected, key=str)


def test_prior_max_is_a_running_maximum(spark):
    from playmaker.sources.logs import prior_max
    rnd = random.Random(9)
    rows = [(s, rnd.randint(0, 1000)) for s in rnd.sample(range(1, 5000), 300)]
    df = spark.createDataFrame(rows, "seq BIGINT, v BIGINT")
    got = {r.seq: r.m for r in prior_max(df, "seq", "v", "m", rows_per_block=11).collect()}
    best, expected = None, {}
    for s, v in sorted(rows):
        expected[s] = best
        best = v if best is None else max(best, v)
    assert got == expected


def test_long_rule_history_is_not_compared_whole_with_each_event(spark):
    from playmaker.operators.rules import rules_as_of
    versions = spark.range(6000).selectExpr(
        "'GOAL' event_type", "10 * id valid_from", "if(id < 5999, 10 * id + 10, null) valid_to", "id % 7 = 0 deleted",
        "cast(id as decimal(10,2)) min_stake", "'r' reward", "true active")
    events = spark.range(0, 61_000, 37).selectExpr("id - 500 seq", "'m' event_id", "'GOAL' event_type", "timestamp_micros(id) record_ts")
    judged = rules_as_of(events, versions)
    assert "<= event_seq" not in judged._jdf.queryExecution().toString()
    expected = {s: None if s < 0 else min(s // 10, 5999) * 10 for s in range(-500, 60_500, 37)}
    assert {r.event_seq: r.rule_from for r in judged.collect()} == expected
