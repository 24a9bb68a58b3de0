"""The loader: raw CSV feed files, one row per physical line, parsed by position.

Line 1 of each file is a header. One trailing carriage return is removed; lines that are then
empty or white space are skipped. Fields are split on every comma with no quoting, trailing empty
fields are dropped (as a plain ``split`` on a comma does), the first six are bound by position and
the rest ignored. Strings are kept exactly; numbers must parse strictly or the line is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A decimal number (optional sign, fraction, exponent, surrounding white space) or NaN/Infinity.
DECIMAL_PATTERN = r"^\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|Infinity)\s*\z"
# An integer: optional sign and ASCII digits only.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

BET_FIELDS = ["bet_id", "player_id", "event_id", "market", "stake", "status"]
MATCH_EVENT_FIELDS = ["event_id", "minute", "event_type", "home_score", "away_score", "ts"]


def _double(x: Column) -> Column:
    return F.when(x.rlike(DECIMAL_PATTERN), F.trim(x).try_cast("double"))


def _integer(x: Column, kind: str) -> Column:
    return F.when(x.rlike(INTEGER_PATTERN), x.try_cast(kind))


# Per topic: field names and the typed value of each numeric field (null when it does not parse).
TOPICS = {
    "bets": (BET_FIELDS, {"stake": _double}),
    "match_events": (MATCH_EVENT_FIELDS, {"minute": lambda x: _integer(x, "int"),
                                          "home_score": lambda x: _integer(x, "int"),
                                          "away_score": lambda x: _integer(x, "int"),
                                          "ts": lambda x: _integer(x, "bigint")}),
}


def split_lines(lines: DataFrame) -> DataFrame:
    """Data lines (all but line 1) as ``split_fields`` gives them."""
    return split_fields(lines.where(F.col("line_no") > 1))


def split_fields(lines: DataFrame) -> DataFrame:
    """Lines with ``blank``, the split ``fields`` and their count ``n_fields``."""
    text = F.when(F.col("line").endswith("\r"), F.expr("substring(line, 1, length(line) - 1)")) \
        .otherwise(F.col("line"))
    parts = F.split(text, ",", -1)
    # Position from the end of the last non-empty field; 0 when every field is empty.
    last = F.array_position(F.transform(F.reverse(parts), lambda x: x != F.lit("")), True)
    n_fields = F.when(last == 0, F.lit(0)).otherwise(F.size(parts) - last + 1)
    return (lines.withColumn("_text", text)
            .withColumn("blank", F.col("_text").rlike(r"^\s*$"))
            .withColumn("fields", parts)
            .withColumn("n_fields", n_fields.cast("int")))


def parse_topic(split: DataFrame, topic: str) -> DataFrame:
    """Add the typed fields of ``topic`` and ``reason`` (null when the line is accepted)."""
    names, numeric = TOPICS[topic]
    out = split.where((F.col("topic") == F.lit(topic)) & ~F.col("blank"))
    bad_number = F.lit(False)
    for i, name in enumerate(names):
        raw = F.get(F.col("fields"), i)
        if name in numeric:
            value = numeric[name](raw)
            out = out.withColumn(name, value)
            bad_number = bad_number | F.col(name).isNull()
        else:
            out = out.withColumn(name, raw)
    short = F.col("n_fields") < F.lit(len(names))
    reason = F.when(short, F.lit("short_row")).when(bad_number, F.lit("bad_number"))
    return out.withColumn("reason", reason)


def csv_rows(lines: DataFrame, topic: str) -> DataFrame:
    names, _ = TOPICS[topic]
    parsed = parse_topic(split_lines(lines), topic)
    return parsed.where(F.col("reason").isNull()).select("file", "line_no", *names)


def rejected_lines(lines: DataFrame) -> DataFrame:
    split = split_lines(lines)
    parts = [parse_topic(split, t).where(F.col("reason").isNotNull())
             .select("file", "line_no", "topic", "line", "reason") for t in TOPICS]
    return parts[0].unionByName(parts[1])


def load_summary(lines: DataFrame) -> DataFrame:
    """Per file: data lines, blank lines, loaded lines and rejected lines; zeros for a lone header."""
    split = split_lines(lines)
    judged = [parse_topic(split, t).select("file", "line_no", "reason") for t in TOPICS]
    outcome = judged[0].unionByName(judged[1])
    counts = outcome.groupBy("file").agg(
        F.count(F.when(F.col("reason").isNull(), 1)).alias("loaded"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("rejected"))
    is_data = F.col("line_no") > 1
    per_file = split_fields(lines).groupBy("file").agg(
        F.first("topic").alias("topic"), F.count(F.when(is_data, 1)).alias("data_lines"),
        F.count(F.when(is_data & F.col("blank"), 1)).alias("blank"))
    return (per_file.join(counts, "file", "left")
            .select("file", "topic", "data_lines", "blank",
                    F.coalesce("loaded", F.lit(0)).alias("loaded"),
                    F.coalesce("rejected", F.lit(0)).alias("rejected")))


def publish(lines: DataFrame, out: str) -> None:
    """Write loaded records to their topic's log keyed by the first field, and rejected lines to
    quarantine, one folder per file: a rerun of the same file replaces its folder, so it
    publishes no duplicates. ``line_no`` keeps the file order as the record order.
    """
    split = split_lines(lines)
    for topic, (names, _) in TOPICS.items():
        parsed = parse_topic(split, topic)
        record = parsed.where(F.col("reason").isNull()).select(
            "file", "line_no", F.col(names[0]).cast("string").alias("key"),
            F.to_json(F.struct(*names)).alias("value"))
        # Ranges of lines, not whole files: a large file is written by several tasks.
        (record.repartitionByRange("file", "line_no").sortWithinPartitions("file", "line_no").write
         .mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("file").parquet(f"{out}/log/topic={topic}"))
    (rejected_lines(lines).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("file").parquet(f"{out}/quarantine"))
