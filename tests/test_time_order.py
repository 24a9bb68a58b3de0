"""Jobs that process records in order of time, against the record-by-record model. All records are made up."""

import datetime as dt
import json
import random
import tempfile

import model
from playmaker.operators.numbering import numbered
from playmaker.operators.temporal import running_total
from playmaker.plans import late_jobs, table_jobs
from playmaker.plans.campaign import run_campaign
from playmaker.plans.inputs import Inputs
from playmaker.sinks.offers_log import publish_offers, read_offers_log
from playmaker.streaming import jobs
from playmaker.streaming.sources import read_log_stream
from test_streaming import scenario, stream_inputs
from world import World, _write_file


def folder(name: str) -> str:
    return tempfile.mkdtemp(prefix=f"{name}-", dir="/tmp")


def offers_of(w, bets, events, changes) -> dict:
    """The model's offers: (event position, bet position) to reward."""
    return {k: reward for k, (decision, reward) in model.replay(bets, events, changes, w.rules).items() if decision == "offered"}


def in_order(w, order):
    """The three logs with each record's place in ``order`` as its ``seq``, and the records by that place."""
    logs = [(0, name, r) for name in ("bets", "changes") for r in dict.fromkeys(map(repr_row, getattr(w, name)))]
    logs += [(1, "events", r) for r in dict.fromkeys(map(repr_row, w.events))]
    placed = {i: (name, r.row) for i, (_, name, r) in enumerate(sorted(logs, key=lambda x: order(*x[:2], x[2].row)))}
    return [[(i, *r[1:]) for i, (name, r) in placed.items() if name == log] for log in ("bets", "events", "changes")], placed


class repr_row:
    """A row that equals its copies, NaN stakes included."""

    def __init__(self, row):
        self.row = row

    def __eq__(self, other):
        return repr(self.row) == repr(other.row)

    def __hash__(self):
        return hash(repr(self.row))


def test_late_data_changes_offers_as_the_model_says(spark):
    w, chance = scenario(23), random.Random(2)
    late = {r[0]: r[1] - dt.timedelta(seconds=chance.choice([0, 0, 0, 300, 900])) for r in w.bets + w.events + w.changes}
    w.bets, w.events, w.changes = ([(r[0], late[r[0]], *r[2:]) for r in rows] for rows in (w.bets, w.events, w.changes))
    stake = {r[0]: (r[2], r[6]) for r in w.bets}
    real = {(e, stake[b][0]): (str(stake[b][1]), reward) for (e, b), reward in offers_of(w, w.bets, w.events, w.changes).items()}
    logs, placed = in_order(w, lambda rank, name, r: (r[1], rank, name, r[0]))
    due = {(placed[e][1][0], placed[b][1][2]): (str(placed[b][1][6]), reward) for (e, b), reward in offers_of(w, *logs).items()}
    expected = {k: ("missed" if k not in real else "unearned" if k not in due else "changed", real.get(k), due.get(k))
                for k in real.keys() | due.keys() if real.get(k) != due.get(k)}
    found = late_jobs.late_data_offer_impact(spark, w.write(spark, folder("late"))).collect()
    side = lambda stake, reward: None if reward is None else (str(stake), reward)
    assert expected and len(found) == len(expected)
    assert {(r.event_seq, r.bet_id): (r.change, side(r.stake, r.reward), side(r.on_time_stake, r.on_time_reward)) for r in found} == expected


def test_encoded_records_earn_the_same_offers(spark):
    w, chance = scenario(31), random.Random(6)
    places, rows = {}, []
    fields = {"bets": ["bet_id", "player_id", "event_id", "market", "stake", "status"],
              "match_events": ["event_id", "minute", "event_type", "home_score", "away_score", "ts"]}
    w.bets = [r for r in w.bets if r[6] == r[6]]  # JSON has no NaN
    for topic, log in (("bets", w.bets), ("match_events", w.events)):
        for r in dict.fromkeys(log):
            places[r[0]] = (chance.randrange(3), len(rows))
            value = dict(zip(fields[topic], r[2:]))
            key = r[2]
            if topic == "match_events":
                value["event_id"] = "the key decides"
            rows.append((topic, *places[r[0]], r[1], key, json.dumps(value)))
    rows += [("bets", 0, 9000, w.ts(1000), "b", "{broken"), ("match_events", 0, 9001, w.ts(1000), None, rows[-1][5])]
    root = w.write(spark, folder("encoded"))
    _write_file(spark, rows, "topic_records", f"{root}/topic_records.parquet")
    stream = lambda name: read_log_stream(spark, root, name, glob=f"{name}.parquet")
    tables, out = Inputs(spark, root), folder("encoded-out")
    merge = jobs.encoded_offer_stream(stream("topic_records"), stream("rule_changes"), tables.promo_rules, tables.stored_offers,
                                      out, f"{out}/ckpt", hold_seconds=0.5)
    found = {((r.event_partition, r.event_offset), (r.bet_partition, r.bet_offset)): r.reward
             for r in jobs.encoded_offers(merge, f"{out}/offer_log").collect()}
    assert found == {(places[e], places[b]): reward for (e, b), reward in offers_of(w, w.bets, w.events, w.changes).items()}
    assert {(r.source, r.offset, r.reason) for r in merge.skipped().where("partition >= 0").collect()} == {
        ("bets", 9000, "bad_json"), ("match_events", 9001, "null_key")}


def test_publishing_again_adds_only_new_offers(spark):
    offers = Inputs(spark, scenario(5).write(spark, folder("log"))).offers.cache()
    path, half = f"{folder('published')}/offers", offers.selectExpr("percentile_approx(event_seq, 0.5) v").first().v
    for part in (offers.where(f"event_seq <= {half}"), offers, offers):
        publish_offers(part, path)
    log = read_offers_log(spark, path).orderBy("partition", "offset").collect()
    assert sorted((r.event_seq, r.bet_seq) for r in log) == sorted((r.event_seq, r.bet_seq) for r in offers.collect())
    held, last = {}, {}
    for r in log:
        assert r.offset == held.get(r.partition, 0)
        held[r.partition] = r.offset + 1
        assert last.get(r.key, (r.partition,)) < (r.partition, r.event_seq, r.bet_seq)
        last[r.key] = (r.partition, r.event_seq, r.bet_seq)


def test_refresh_sets_offers_without_a_player_aside(spark):
    w = scenario(5)
    w.bet(99, 50, player=None)
    goal = w.goal()
    path = f"{folder('refresh')}/table"
    table_jobs.refresh_offers_table(spark, w.write(spark, folder("refresh-in")), path)
    assert ("bet-99", goal, "null_key") in {(r.bet_id, r.event_seq, r.error) for r in spark.read.parquet(f"{path}/dead_letters").collect()}


def test_numbers_and_running_totals_equal_a_loop(spark):
    chance = random.Random(9)
    changes = [(chance.choice("ab"), chance.randrange(60), chance.choice([1, -1, 2])) for _ in range(80)]
    probes = [(chance.choice("abc"), chance.randrange(-5, 70), i) for i in range(60)]
    left, right = spark.createDataFrame(probes, "key STRING, at BIGINT, id INT"), spark.createDataFrame(changes, "key STRING, at BIGINT, delta INT")
    for inclusive in (True, False):
        found = {r.id: r.total for r in running_total(left, right, "key", "at", inclusive, rows_per_block=7).collect()}
        assert found == {i: sum(d for k, p, d in changes if k == key and (p < at or inclusive and p == at)) for key, at, i in probes}
    places = numbered(left, ["key", "at", "id"]).collect()
    assert [r.id for r in sorted(places, key=lambda r: r.place)] == [i for _, _, i in sorted(probes)]
    assert sorted(r.place for r in places) == list(range(60))


def test_stream_from_a_snapshot_goes_on_as_the_whole_log_would(spark):
    w = scenario(41)
    root, out = w.write(spark, folder("boot")), folder("boot-out")
    inp, seqs = Inputs(spark, root), sorted({r[0] for r in w.bets + w.events + w.changes})
    as_of, cut = seqs[len(seqs) // 2], seqs[3 * len(seqs) // 4]
    jobs.write_snapshot(inp.history, inp.changelog, as_of, f"{out}/snapshot")
    split = w.write_split(spark, folder("boot-split"), [as_of + 1, cut])
    logs = stream_inputs(spark, split)
    paths = jobs.offer_stream_from(f"{out}/snapshot", as_of, *logs, None, out, f"{out}/ckpt", hold_seconds=0.5)
    jobs.offer_stream_from(f"{out}/snapshot", as_of, *logs, None, out, f"{out}/ckpt", hold_seconds=0.5)  # a restart
    found = {(r.event_seq, r.bet_seq): r.reward for r in jobs.read_batches(spark, paths.offer_log).collect()}
    expected = {k: reward for k, reward in offers_of(w, w.bets, w.events, w.changes).items() if k[0] > as_of}
    assert found == expected and any(b <= as_of for _, b in expected)


def test_campaign_from_files(spark):
    bet = "{},{},m1,winner,{},{}".format
    files = {"b2.csv": ["header", bet("b1", "ann", 9, "SETTLED"), bet("b4", "", 7, "OPEN")],
             "b1.csv": ["header", bet("b1", "ann", 9, "OPEN"), bet("b2", "ann", 8, "OPEN"), bet("b3", "bob", "x", "OPEN"), bet("b3", "bob", 2, "OPEN")],
             "e1.csv": ["header", "m1,5,GOAL,1,0,0", "m1,6,CORNER,1,0,0", "m1,7,GOAL,2,0,0"]}
    rows = [(name, "bets" if name[0] == "b" else "match_events", i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    lines = spark.createDataFrame(rows, "file STRING, topic STRING, line_no INT, line STRING")
    rules = Inputs(spark, World().rule("GOAL", 5, "free").write(spark, folder("rules"))).promo_rules
    out = folder("campaign")
    for _ in range(2):  # the second run changes nothing
        found = run_campaign(lines, rules, out)
        assert sorted(map(tuple, found.collect())) == [("", "b4", "m1", "GOAL", 7.0, "free", 2), ("ann", "b2", "m1", "GOAL", 8.0, "free", 2)]
    assert [r.reason for r in spark.read.parquet(f"{out}/quarantine").collect()] == ["bad_number"]
