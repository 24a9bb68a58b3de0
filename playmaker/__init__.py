"""Event-triggered betting offers on Spark.

Bets, live match events and a change feed of editable campaign rules go in; the bets open at each
match event, the rule in force at that moment, the offers earned, the latest offer per player and
an audit of every rejected candidate come out. The same operators run as a batch replay over
DataFrames and continuously on Structured Streaming.
"""

__all__ = ["schemas", "session"]
