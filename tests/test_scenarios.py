"""The engine's behaviour on small made-up scenarios, in batch.

The first five are the classic cases of the offer engine: two bets under an active rule, a stake
under the minimum, an inactive rule, a bet settled between two goals and a rule raised between two
goals. The rest pin down edge cases of bet identity, rule history and the offers table. Every
scenario is also checked against the record-by-record model in ``model.py``.
"""

import math
import tempfile

import pytest

import model
from playmaker import session
from playmaker.plans import late_jobs
from playmaker.plans import offer_jobs, table_jobs
from playmaker.plans.inputs import Inputs
from world import World


def run(spark, w: World):
    folder = w.write(spark, tempfile.mkdtemp(prefix="world-", dir="/tmp"))
    inp = Inputs(spark, folder)
    cands = {(r.event_seq, r.bet_seq): r for r in inp.candidates.collect()}
    expected = model.replay(w.bets, w.events, w.changes, w.rules)
    assert {k: (r.decision, r.reward) for k, r in cands.items()} == expected
    return folder, inp, cands


def offered_players(cands, event_seq=None):
    return sorted(r.player_id for r in cands.values()
                  if r.decision == "offered" and (event_seq is None or r.event_seq == event_seq))


def test_two_open_bets_active_rule(spark):
    w = World().rule("GOAL", 5)
    w.bet(1, 10), w.bet(2, 20)
    g = w.goal()
    _, _, cands = run(spark, w)
    assert offered_players(cands, g) == ["player-1", "player-2"]
    assert {r.reward for r in cands.values()} == {"free_bet_5"}


def test_stake_below_minimum(spark):
    w = World().rule("GOAL", 25)
    w.bet(1, 10), w.bet(2, 30)
    g = w.goal()
    _, _, cands = run(spark, w)
    assert offered_players(cands, g) == ["player-2"]


def test_inactive_rule(spark):
    w = World().rule("GOAL", 5, active=False)
    w.bet(1, 10), w.bet(2, 20)
    w.goal()
    _, _, cands = run(spark, w)
    assert offered_players(cands) == []


def test_bet_settled_between_goals(spark):
    w = World().rule("GOAL", 5)
    w.bet(1, 10), w.bet(2, 20)
    w.goal()
    w.settle(1)
    g2 = w.goal()
    _, _, cands = run(spark, w)
    assert offered_players(cands, g2) == ["player-2"]
    assert len(offered_players(cands)) == 3


def test_rule_raised_between_goals(spark):
    w = World().rule("GOAL", 5)
    w.bet(1, 10)
    w.goal()
    w.change("u", "GOAL", min_stake=50)
    g2 = w.goal()
    _, _, cands = run(spark, w)
    assert offered_players(cands, g2) == []
    assert len(offered_players(cands)) == 1


def test_resent_bet_replaces_and_same_id_on_two_matches(spark):
    w = World().rule("GOAL", 5)
    w.bet(1, 10)
    w.bet(1, 30)                           # re-sent with a new stake: one candidate, later stake
    w.bet(1, 40, match="match-2")          # same bet id on another match: held separately
    g1 = w.goal("match-1")
    g2 = w.goal("match-2")
    _, _, cands = run(spark, w)
    assert [r.stake for r in cands.values() if r.event_seq == g1] == [30.0]
    assert [r.stake for r in cands.values() if r.event_seq == g2] == [40.0]


def test_closing_statuses_and_close_before_open(spark):
    w = World().rule("GOAL", 5)
    w.bet(1, 10), w.bet(2, 10), w.bet(3, 10)
    w.settle(1, status="VOID")
    w.settle(2, status="open")             # lower case closes too
    w.settle(4)                            # closes a bet never opened
    w.bet(4, 10)                           # opened afterwards: open
    g = w.goal()
    _, _, cands = run(spark, w)
    assert offered_players(cands, g) == ["player-3", "player-4"]


def test_goal_before_any_bet_and_identical_goals(spark):
    w = World().rule("GOAL", 5)
    early = w.goal()
    w.bet(1, 10)
    g1, g2 = w.goal(), w.goal()            # two identical goals fire twice
    folder, inp, cands = run(spark, w)
    assert offered_players(cands, early) == []
    assert len(offered_players(cands, g1)) == 1 and len(offered_players(cands, g2)) == 1
    fan = {r.event_seq: r.open_bets for r in offer_jobs.event_fanout_counts(spark, folder).collect()}
    assert fan[early] == 0 and fan[g1] == 1


def test_precedence_threshold_and_nan(spark):
    w = World().rule("GOAL", 25, active=False).rule("RED_CARD", 25)
    w.bet(1, 10)                           # inactive rule and too low: inactive
    w.goal("match-1", "GOAL")
    w.bet(2, 25, match="match-2")          # equal to the minimum: offered
    w.bet(3, float("nan"), match="match-2")  # NaN never counts as below: offered
    w.bet(4, 24.99, match="match-2")
    g = w.goal("match-2", "RED_CARD")
    _, _, cands = run(spark, w)
    decisions = {r.player_id: r.decision for r in cands.values()}
    assert decisions["player-1"] == "inactive"
    assert decisions["player-2"] == "offered" and decisions["player-3"] == "offered"
    assert decisions["player-4"] == "below_min_stake"
    nan_stakes = [r.stake for r in cands.values() if r.event_seq == g and r.player_id == "player-3"]
    assert math.isnan(nan_stakes[0])


def test_rule_deleted_then_recreated(spark):
    w = World().rule("GOAL", 5)
    w.bet(1, 10)
    w.delete_rule("GOAL")
    g1 = w.goal()
    w.change("c", "GOAL", min_stake=5, reward="new_reward")
    g2 = w.goal()
    _, _, cands = run(spark, w)
    by_event = {r.event_seq: (r.decision, r.reward) for r in cands.values()}
    assert by_event[g1] == ("no_rule", None)
    assert by_event[g2] == ("offered", "new_reward")


def test_other_table_changes_are_ignored(spark):
    w = World().rule("GOAL", 5)
    w.bet(1, 10)
    w.change("u", "GOAL", min_stake=500, table="offers")   # another table: no effect
    g = w.goal()
    _, _, cands = run(spark, w)
    assert offered_players(cands, g) == ["player-1"]


def test_redelivered_records_count_once(spark):
    w = World().rule("GOAL", 5)
    w.bet(1, 10, copies=3)
    w.goal(copies=2)
    _, _, cands = run(spark, w)
    assert len(cands) == 1


def test_offers_table_latest_and_first_written(spark):
    w = World().rule("GOAL", 5)
    w.bet(1, 10, bet_id="bet-a")
    w.bet(1, 20, bet_id="bet-b")           # same player, two qualifying bets
    w.goal()
    w.settle(1, bet_id="bet-b")            # settling after the offer changes nothing stored
    w.bet(5, 10, player=None)              # an offer without a player goes to dead letters
    w.goal()
    folder, inp, cands = run(spark, w)
    table = {r.player_id: r for r in table_jobs.offer_table_refresh(spark, folder).collect()}
    assert table["player-1"].bet_id == "bet-a"   # bet-b was settled before the second goal
    first_goal_ts = min(r.event_seq for r in cands.values())
    assert table["player-1"].updated_at == w.ts(first_goal_ts).replace(tzinfo=None)
    dead = offer_jobs.offer_dead_letters(spark, folder).collect()
    assert len(dead) == 1 and dead[0].error == "null_key"


def test_stored_row_keeps_first_written_time(spark):
    import datetime as dt
    w = World().rule("GOAL", 5)
    stamp = dt.datetime(2025, 1, 1, 8, 0, 0)
    w.stored.append(("player-1", "bet-old", "match-0", "GOAL", 3.0, "old", stamp))
    w.stored.append(("player-9", "bet-x", "match-0", "GOAL", 3.0, "old", None))
    w.bet(1, 10)
    w.goal()
    folder, _, _ = run(spark, w)
    table = {r.player_id: r for r in table_jobs.offer_table_refresh(spark, folder).collect()}
    assert table["player-1"].bet_id == "bet-1" and table["player-1"].updated_at == stamp
    assert table["player-9"].bet_id == "bet-x" and table["player-9"].updated_at is None
    diff = {r.player_id: r.change for r in table_jobs.offer_table_diff(spark, folder).collect()}
    assert diff == {"player-1": "updated", "player-9": "unchanged"}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_interleavings_match_model(spark, seed):
    import random
    rnd = random.Random(seed)
    w = World().rule("GOAL", 10).rule("RED_CARD", 20, active=False)
    for _ in range(120):
        x = rnd.random()
        match = f"match-{rnd.randint(1, 3)}"
        n = rnd.randint(1, 12)
        if x < 0.45:
            w.bet(n, rnd.choice([5, 10, 15, 20, 25, float("nan")]), match=match,
                  status=rnd.choice(["OPEN", "OPEN", "OPEN", "SETTLED", "VOID"]),
                  copies=rnd.choice([1, 1, 2]))
        elif x < 0.85:
            w.goal(match, rnd.choice(["GOAL", "RED_CARD", "CORNER", "goal"]), copies=rnd.choice([1, 1, 2]))
        elif x < 0.95:
            w.change(rnd.choice(["u", "c"]), rnd.choice(["GOAL", "RED_CARD"]),
                     min_stake=rnd.choice([5, 10, 20]), active=rnd.random() < 0.8)
        else:
            w.delete_rule(rnd.choice(["GOAL", "RED_CARD"]))
    run(spark, w)


def test_generated_histories_match_model(spark):
    """Hypothesis draws short histories of bets, goals and rule edits on two matches."""
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    step = st.one_of(
        st.tuples(st.just("bet"), st.integers(1, 4), st.sampled_from([5.0, 10.0, 20.0, float("nan")]),
                  st.sampled_from(["OPEN", "OPEN", "SETTLED", "VOID"]), st.sampled_from(["match-1", "match-2"])),
        st.tuples(st.just("goal"), st.sampled_from(["match-1", "match-2"]), st.sampled_from(["GOAL", "RED_CARD"])),
        st.tuples(st.just("rule"), st.sampled_from(["GOAL", "RED_CARD"]), st.sampled_from([5, 15]),
                  st.booleans()),
        st.tuples(st.just("delete"), st.sampled_from(["GOAL", "RED_CARD"])))

    @settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
    @given(st.lists(step, min_size=5, max_size=30))
    def check(steps):
        w = World().rule("GOAL", 10)
        for s in steps:
            if s[0] == "bet":
                w.bet(s[1], s[2], status=s[3], match=s[4])
            elif s[0] == "goal":
                w.goal(s[1], s[2])
            elif s[0] == "rule":
                w.change("u", s[1], min_stake=s[2], active=s[3])
            else:
                w.delete_rule(s[1])
        run(spark, w)

    check()


def test_late_data_replay_writes_each_record_once(spark, tmp_path):
    w = World().rule("GOAL", 5)
    w.bet(1, 10)
    w.goal()
    before = set(session._scratch)
    late_jobs.on_time_offers(Inputs(spark, w.write(spark, str(tmp_path))))
    written = [spark.read.parquet(path).columns for path in set(session._scratch) - before]
    logs = [columns for columns in written if "source" in columns]
    assert len(logs) == 1 and "market" not in logs[0]
