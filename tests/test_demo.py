"""A small campaign worked out by hand: two matches, five bets and five match events.

The players, bets and rewards are made up for this test.
"""

import tempfile

from playmaker.plans import table_jobs
from playmaker.plans.inputs import Inputs
from world import World


def campaign() -> World:
    w = World().rule("GOAL", 10, "scarf_voucher").rule("PENALTY", 20, "free_entry")
    w.bet(1, 12, match="harbour-hill", player="ana")
    w.bet(2, 8, match="harbour-hill", player="ben")
    w.bet(3, 25, match="harbour-hill", player="cleo")
    w.bet(4, 30, match="mill-lake", player="ana")
    w.bet(5, 20, match="mill-lake", player="dev")
    w.goal("harbour-hill", "GOAL")       # ana and cleo earn an offer, ben staked too little
    w.goal("mill-lake", "PENALTY")       # both earn one; 20 just reaches the minimum
    w.settle(3, match="harbour-hill")
    w.goal("harbour-hill", "GOAL")       # cleo's bet is closed: only ana earns one
    w.goal("harbour-hill", "CORNER")     # no rule for corners
    w.change("u", "GOAL", min_stake=10, reward="scarf_voucher", active=False)
    w.goal("mill-lake", "GOAL")          # the rule is switched off
    return w


def test_every_decision(spark):
    root = campaign().write(spark, tempfile.mkdtemp(prefix="demo-", dir="/tmp"))
    rows = Inputs(spark, root).candidates.select("event_type", "bet_id", "decision").collect()
    assert sorted(map(tuple, rows)) == sorted([
        ("GOAL", "bet-1", "offered"), ("GOAL", "bet-2", "below_min_stake"), ("GOAL", "bet-3", "offered"),
        ("PENALTY", "bet-4", "offered"), ("PENALTY", "bet-5", "offered"),
        ("GOAL", "bet-1", "offered"), ("GOAL", "bet-2", "below_min_stake"),
        ("CORNER", "bet-1", "no_rule"), ("CORNER", "bet-2", "no_rule"),
        ("GOAL", "bet-4", "inactive"), ("GOAL", "bet-5", "inactive")])


def test_final_table(spark):
    root = campaign().write(spark, tempfile.mkdtemp(prefix="demo-", dir="/tmp"))
    rows = table_jobs.offer_table_refresh(spark, root).select("player_id", "bet_id", "reward").collect()
    assert sorted(map(tuple, rows)) == [("ana", "bet-1", "scarf_voucher"), ("cleo", "bet-3", "scarf_voucher"),
                                        ("dev", "bet-5", "free_entry")]
