"""Approximate statistics against exact ones, and the budget threshold against a brute force."""

import math
import os

import pytest
from pyspark.sql import functions as F

from playmaker.plans import bet_jobs, offer_jobs
from playmaker.plans.inputs import Inputs
from playmaker.operators.rules import current_rules
from world import World


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def root(request, data_root):
    return os.path.join(data_root, request.param)


def test_distinct_players_within_five_percent(spark, root):
    bets = Inputs(spark, root).valid_bets
    exact = {r.event_id: r.n for r in bets.groupBy("event_id").agg(F.countDistinct("player_id").alias("n")).collect()}
    for r in bet_jobs.approx_distinct_players_per_match(spark, root).collect():
        assert abs(r.players_est - exact[r.event_id]) <= 0.05 * exact[r.event_id] + 1e-9


def test_distinct_players_take_little_memory_for_small_matches(spark, tmp_path):
    w = World().rule()
    for n, player in enumerate(["a", "a", "b", "", None]):
        w.bet(n, 5, player=player)
    w.bet(9, 5, match="match-2", player=None)
    found = bet_jobs.approx_distinct_players_per_match(spark, w.write(spark, str(tmp_path)))
    assert {tuple(r) for r in found.collect()} == {("match-1", 5, 3.0), ("match-2", 1, 0.0)}
    # Fixed registers of full size for every match would fill a task's memory.
    assert "approx_count_distinct" not in found._jdf.queryExecution().toString()


def _rank_ok(values, got, q, n):
    """``got`` is a value of the group whose ascending rank is within 1% of n of q * n."""
    values = sorted(values)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_stake_quantiles_rank_error(spark, root):
    bets = Inputs(spark, root).valid_bets.where((F.col("status") == "OPEN") & ~F.isnan("stake"))
    groups = {}
    for r in bets.select("market", "stake").collect():
        groups.setdefault(r.market, []).append(r.stake)
    for r in bet_jobs.approx_stake_quantiles_by_market(spark, root).collect():
        vals = groups[r.market]
        assert r.records == len(vals)
        assert _rank_ok(vals, r.p50, 0.5, len(vals)) and _rank_ok(vals, r.p95, 0.95, len(vals))


def test_fanout_quantiles_rank_error(spark, root):
    fan = offer_jobs.event_fanout_counts(spark, root).collect()
    groups = {}
    for r in fan:
        groups.setdefault(r.event_type, []).append(r.open_bets)
    for r in offer_jobs.approx_fanout_quantiles(spark, root).collect():
        vals = groups[r.event_type]
        assert r.events == len(vals) and r.max_open == max(vals)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(vals, got, q, len(vals))


def test_heavy_bettors_bounds(spark, root):
    bets = Inputs(spark, root).valid_bets.where(F.col("player_id").isNotNull())
    counts = {r.player_id: r["count"] for r in bets.groupBy("player_id").count().collect()}
    n = sum(counts.values())
    got = {r.player_id: r.records_est for r in bet_jobs.approx_heavy_bettors(spark, root).collect()}
    for p, c in counts.items():
        if c >= 0.001 * n:
            assert p in got
        if c < 0.0005 * n:
            assert p not in got
    for p, est in got.items():
        assert abs(est - counts[p]) <= 0.0005 * n


def test_stake_threshold_matches_brute_force(spark, root):
    inp = Inputs(spark, root)
    cands = inp.candidates.select("event_type", "stake").collect()
    rules = [r.event_type for r in current_rules(inp.changelog).collect()]
    got = {r.event_type: r for r in offer_jobs.stake_threshold_for_budget(spark, root).collect()}
    assert set(got) == set(rules)
    for t in rules:
        stakes = [r.stake for r in cands if r.event_type == t]
        budget = math.floor(0.1 * len(stakes))
        assert got[t].candidates == len(stakes) and got[t].budget == budget

        def passing(n):
            return sum(1 for s in stakes if math.isnan(s) or s >= n / 100.0)
        finite = [s for s in stakes if not math.isnan(s) and not math.isinf(s)]
        candidates = sorted({0} | {max(0, math.floor(s * 100) + k) for s in finite for k in (-1, 0, 1, 2)})
        ok = [n for n in candidates if passing(n) <= budget]
        if not ok:
            assert got[t].threshold is None and got[t].passing is None
        else:
            assert got[t].threshold == ok[0] / 100.0 and got[t].passing == passing(ok[0])
