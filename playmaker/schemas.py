"""Declared schemas of every input and output. Readers always pass these; nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

S, D, L, I, B = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(), T.BooleanType()
TS, TS_NTZ = T.TimestampType(), T.TimestampNTZType()


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The bet record, without log position.
BET_FIELDS = (("bet_id", S), ("player_id", S), ("event_id", S), ("market", S), ("stake", D),
              ("status", S))
BET = _struct(*BET_FIELDS)

# The match event record; event_id names the match, not the event.
MATCH_EVENT_FIELDS = (("event_id", S), ("minute", I), ("event_type", S), ("home_score", I),
                      ("away_score", I), ("ts", L))
MATCH_EVENT = _struct(*MATCH_EVENT_FIELDS)

# Records as read from the logs: processing position and producer time first.
BETS_LOG = _struct(("seq", L), ("record_ts", TS), *BET_FIELDS)
MATCH_EVENTS_LOG = _struct(("seq", L), ("record_ts", TS), *MATCH_EVENT_FIELDS)

# A row of the rules table, as stored (decimal threshold) and as captured (with updated_by).
RULE_ROW = _struct(("event_type", S), ("min_stake", T.DecimalType(10, 2)), ("reward", S),
                   ("active", B))
RULE_IMAGE = _struct(("event_type", S), ("min_stake", T.DecimalType(10, 2)), ("reward", S),
                     ("active", B), ("updated_by", S))
CDC_SOURCE = _struct(("db", S), ("schema", S), ("table", S), ("lsn", L), ("ts_ms", L))
CDC_ENVELOPE = _struct(("before", RULE_IMAGE), ("after", RULE_IMAGE), ("source", CDC_SOURCE),
                       ("op", S), ("ts_ms", L))
RULE_CHANGES_LOG = _struct(("seq", L), ("record_ts", TS), ("key", _struct(("event_type", S))),
                           ("value", CDC_ENVELOPE))

# The offer record and the offers table keyed by player.
OFFER_FIELDS = (("player_id", S), ("bet_id", S), ("event_id", S), ("event_type", S),
                ("stake", D), ("reward", S))
OFFER = _struct(*OFFER_FIELDS)
OFFERS_TABLE = _struct(*OFFER_FIELDS, ("updated_at", TS_NTZ))

# Raw loader input and the landed message log.
FEED_LINES = _struct(("file", S), ("topic", S), ("line_no", I), ("line", S))
TOPIC_RECORDS = _struct(("topic", S), ("partition", I), ("offset", L), ("timestamp", TS),
                        ("key", S), ("value", S))

# Open bets of a match, one element per bet in the order of its latest record.
OPEN_BET_ELEMENT = _struct(("seq", L), ("bet_id", S), ("player_id", S), ("market", S),
                           ("stake", D), ("status", S))

TABLES = {
    "bets": BETS_LOG,
    "match_events": MATCH_EVENTS_LOG,
    "rule_changes": RULE_CHANGES_LOG,
    "promo_rules": RULE_ROW,
    "stored_offers": OFFERS_TABLE,
    "feed_lines": FEED_LINES,
    "topic_records": TOPIC_RECORDS,
}
