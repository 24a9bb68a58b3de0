"""Decoding keyed records landed from the message log, with a fixed schema per topic.

Each value must be one JSON object holding every required field, non-null and of the declared
JSON type; extra fields are ignored. Anything else is a corrupt record, set aside with the first
reason that applies (``null_value``, ``bad_json``, ``missing_field``, ``wrong_type``) while the
rest is still processed. Values are parsed once into Spark's VARIANT type, which keeps each
field's JSON type, so the checks and the typed extraction all run as built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END_MARK = "end of record"
INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1

# Per topic: (field, kind, Spark type). "string" fields need a JSON string, "number" any JSON
# number, "int"/"long" a JSON integer in range.
TOPIC_FIELDS = {
    "bets": [("bet_id", "string", "string"), ("player_id", "string", "string"),
             ("event_id", "string", "string"), ("market", "string", "string"),
             ("stake", "number", "double"), ("status", "string", "string")],
    "match_events": [("event_id", "string", "string"), ("minute", "int", "int"),
                     ("event_type", "string", "string"), ("home_score", "int", "int"),
                     ("away_score", "int", "int"), ("ts", "long", "bigint")],
}
# The payload field that the message key should equal.
KEY_FIELDS = {"bets": "bet_id", "match_events": "event_id"}


def _field(name: str) -> Column:
    return F.expr(f"variant_get(_v, '$.{name}', 'variant')")


def _json_type(name: str) -> Column:
    return F.expr(f"schema_of_variant(variant_get(_v, '$.{name}', 'variant'))")


def _type_ok(name: str, kind: str, nan_text: bool) -> Column:
    t = _json_type(name)
    if kind == "string":
        return t == F.lit("STRING")
    if kind == "number":
        number = t.isin("BIGINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL")
        return number | (F.expr(f"try_variant_get(_v, '$.{name}', 'string')") == F.lit("NaN")) if nan_text else number
    is_integer = t == F.lit("BIGINT")
    if kind == "int":
        v = F.expr(f"variant_get(_v, '$.{name}', 'bigint')")
        return is_integer & v.between(INT_MIN, INT_MAX)
    return is_integer


def _once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is computed once per row.

    Catalyst copies a plain column's expression into every filter and column that uses it, here a whole
    JSON parse; it doesn't copy what comes out of an ``explode``.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


def decode_topic(records: DataFrame, topic: str, nan_text: bool = False) -> DataFrame:
    """All records of ``topic`` with ``reason`` (null when decodable) and the typed fields.

    ``nan_text`` also takes the text "NaN" for a number: JSON has none, and the loader publishes it so.
    """
    fields = TOPIC_FIELDS[topic]
    # The parser stops after the first JSON value, so the text is read as a list that must hold
    # just this value and an end mark: text after the object makes the record corrupt.
    listed = F.try_parse_json(F.concat(F.lit("["), "value", F.lit(f',"{END_MARK}"]')))
    parsed = _once(records.where(F.col("topic") == F.lit(topic)), "_list", listed)
    parsed = _once(parsed, "_v", F.expr(f"""if(try_variant_get(_list, '$[1]', 'string') = '{END_MARK}',
                                              try_variant_get(_list, '$[0]', 'variant'), null)"""))
    is_object = F.coalesce(F.expr("schema_of_variant(_v)").startswith("OBJECT"), F.lit(False))
    missing = F.lit(False)
    wrong = F.lit(False)
    for name, kind, _ in fields:
        f = _field(name)
        missing = missing | f.isNull() | F.expr(f"is_variant_null(variant_get(_v, '$.{name}', 'variant'))")
        wrong = wrong | ~F.coalesce(_type_ok(name, kind, nan_text), F.lit(False))
    reason = (F.when(F.col("value").isNull(), F.lit("null_value"))
              .when(F.col("_v").isNull() | ~is_object, F.lit("bad_json"))
              .when(missing, F.lit("missing_field"))
              .when(wrong, F.lit("wrong_type")))
    out = _once(parsed, "reason", reason)
    for name, _, spark_type in fields:
        out = out.withColumn(name, F.when(F.col("reason").isNull(),
                                          F.expr(f"variant_get(_v, '$.{name}', '{spark_type}')")))
    return out.drop("_v", "_list")


def decoded(records: DataFrame, topic: str) -> DataFrame:
    names = [f[0] for f in TOPIC_FIELDS[topic]]
    return (decode_topic(records, topic).where(F.col("reason").isNull())
            .select("partition", "offset", "timestamp", "key", *names))


def corrupt_records(records: DataFrame) -> DataFrame:
    parts = [decode_topic(records, t).where(F.col("reason").isNotNull())
             .select("topic", "partition", "offset", "key", "reason") for t in TOPIC_FIELDS]
    return parts[0].unionByName(parts[1])


def corrupt_record_counts(records: DataFrame) -> DataFrame:
    return corrupt_records(records).groupBy("topic", "reason").agg(F.count(F.lit(1)).alias("records"))


def topic_key_mismatch(records: DataFrame) -> DataFrame:
    parts = []
    for topic, key_field in KEY_FIELDS.items():
        d = decoded(records, topic)
        parts.append(d.where(F.col("key").isNull() | (F.col("key") != F.col(key_field)))
                     .select(F.lit(topic).alias("topic"), "partition", "offset", "key",
                             F.col(key_field).alias("payload_key")))
    return parts[0].unionByName(parts[1])
