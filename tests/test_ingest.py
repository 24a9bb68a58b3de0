"""The CSV loader and the message-log decoder on odd, made-up lines and records."""

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from playmaker import schemas
from playmaker.sources import feed_csv, topic_decode

BET_HEADER = "bet_id,player_id,event_id,market,stake,status"
EVENT_HEADER = "event_id,minute,event_type,home_score,away_score,ts"


def lines(spark, topic, rows, file="feeds/f.csv"):
    # Every line below is made up for the test.
    data = [(file, topic, i + 1, text) for i, text in enumerate(rows)]
    return spark.createDataFrame(data, schemas.FEED_LINES)


def test_csv_bets_positional_and_strict(spark):
    df = lines(spark, "bets", [
        BET_HEADER + "\r",
        "b1,p1,m1,win,10.5,OPEN\r",          # carriage return removed
        "   ",                               # blank: skipped
        "b2,p2,m2,win, 5 ,OPEN,extra,,",     # spaces around a number and extra fields are fine
        "b3,p3,m3,win,abc,OPEN",             # bad number
        "b4,p4,m4,win,12,50,OPEN",           # the comma splits the stake: status is "50"
        "b5,p5,m5,win,NaN,SETTLED",
        "b6,p6,m6,win,1e2,OPEN",
        "b7,p7,m7,,,",                       # trailing empty fields dropped: short row
        '"b8",p8,m8,win,3,OPEN',             # quotes are kept as text
        "b9,p9,m9,win,,OPEN",                # empty stake in the middle: bad number
    ])
    rows = {r.line_no: r for r in feed_csv.csv_rows(df, "bets").collect()}
    assert sorted(rows) == [2, 4, 6, 7, 8, 10]
    assert rows[2].status == "OPEN" and rows[2].stake == 10.5
    assert rows[4].stake == 5.0 and rows[6].status == "50"
    assert rows[7].stake != rows[7].stake and rows[8].stake == 100.0
    assert rows[10].bet_id == '"b8"'
    rejected = {r.line_no: r.reason for r in feed_csv.rejected_lines(df).collect()}
    assert rejected == {5: "bad_number", 9: "short_row", 11: "bad_number"}
    summary = feed_csv.load_summary(df).collect()[0]
    assert (summary.data_lines, summary.blank, summary.loaded, summary.rejected) == (10, 1, 6, 3)


def test_csv_match_event_integers(spark):
    df = lines(spark, "match_events", [
        EVENT_HEADER,
        "m1,12,GOAL,1,0,1772499631000",
        "m1, 12,GOAL,1,0,1772499631000",      # a space makes it a bad integer
        "m1,+7,Corner ,0,0,1772499631000",    # a sign is allowed; text kept exactly
        "m1,99999999999,GOAL,1,0,1",          # out of INT range
        "m1,1.0,GOAL,1,0,1",                  # no fraction
        "m1,5,GOAL,1",                        # short
    ])
    rows = {r.line_no: r for r in feed_csv.csv_rows(df, "match_events").collect()}
    assert sorted(rows) == [2, 4]
    assert rows[4].minute == 7 and rows[4].event_type == "Corner "
    rejected = {r.line_no: r.reason for r in feed_csv.rejected_lines(df).collect()}
    assert rejected == {3: "bad_number", 5: "bad_number", 6: "bad_number", 7: "short_row"}


def test_publish_is_idempotent(spark):
    df = lines(spark, "bets", [BET_HEADER, "b1,p1,m1,win,10,OPEN", "b2,p2,m2,win,x,OPEN"])
    out = tempfile.mkdtemp(prefix="feed-", dir="/tmp")
    feed_csv.publish(df, out)
    feed_csv.publish(df, out)                # a rerun of the same file
    log = spark.read.parquet(f"{out}/log/topic=bets")
    assert [(r.key, r.line_no) for r in log.collect()] == [("b1", 2)]
    assert json.loads(log.collect()[0].value)["stake"] == 10.0
    assert spark.read.parquet(f"{out}/quarantine").count() == 1


def records(spark, rows):
    # Every record below is made up for the test.
    data = [(t, 0, i, None, k, v) for i, (t, k, v) in enumerate(rows)]
    return spark.createDataFrame(data, "topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, "
                                       "key STRING, value STRING")


def test_decode_reasons_and_types(spark):
    good_bet = {"bet_id": "b1", "player_id": "p", "event_id": "m", "market": "w", "stake": 5, "status": "OPEN"}
    df = records(spark, [
        ("bets", "b1", json.dumps(good_bet)),
        ("bets", "b2", None),
        ("bets", "b3", '{"bet_id": "b3", "player_id"'),
        ("bets", "b4", json.dumps({**good_bet, "stake": "5"})),
        ("bets", "b5", json.dumps({**good_bet, "market": None})),
        ("bets", "bX", json.dumps({**good_bet, "bet_id": "b6é", "extra": [1]})),
        ("bets", "b7", "[1, 2]"),
        ("match_events", "m1", json.dumps({"event_id": "m1", "minute": 3, "event_type": "GOAL",
                                           "home_score": 1, "away_score": 0, "ts": 1772499631000})),
        ("match_events", "m2", json.dumps({"event_id": "m2", "minute": 3.5, "event_type": "GOAL",
                                           "home_score": 1, "away_score": 0, "ts": 1})),
        ("match_events", "m3", json.dumps({"event_id": "m3", "minute": 2 ** 40, "event_type": "GOAL",
                                           "home_score": 1, "away_score": 0, "ts": 1})),
    ])
    corrupt = {r.offset: r.reason for r in topic_decode.corrupt_records(df).collect()}
    assert corrupt == {1: "null_value", 2: "bad_json", 3: "wrong_type", 4: "missing_field",
                       6: "bad_json", 8: "wrong_type", 9: "wrong_type"}
    bets = {r.offset: r for r in topic_decode.decoded(df, "bets").collect()}
    assert sorted(bets) == [0, 5] and bets[0].stake == 5.0 and bets[5].bet_id == "b6é"
    events = topic_decode.decoded(df, "match_events").collect()
    assert [(e.offset, e.ts) for e in events] == [(7, 1772499631000)]
    mismatch = {r.offset: r.payload_key for r in topic_decode.topic_key_mismatch(df).collect()}
    assert mismatch == {5: "b6é"}
