"""Order-insensitive comparison of a Spark result with a DuckDB result of the same query."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

INPUT_TABLES = ("bets", "match_events", "rule_changes", "promo_rules", "stored_offers",
                "feed_lines", "topic_records")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


class Result:
    """Rows of a DuckDB result as Python values (None and NaN kept apart) with its columns."""

    def __init__(self, columns, rows):
        self.columns, self.rows = list(columns), rows

    def __len__(self):
        return len(self.rows)


def duckdb_result(sql: str, root: str) -> Result:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in INPUT_TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    table = con.sql(sql).to_arrow_table()
    return Result(table.column_names, table.to_pylist())


def _norm(v):
    if v is None:
        return "<null>"
    if isinstance(v, float):
        if math.isnan(v):
            return "<nan>"
        return f"{v:.9g}"
    if isinstance(v, dict):
        return "{" + ",".join(f"{k}:{_norm(x)}" for k, x in v.items()) + "}"
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and not isinstance(v, str)):
        items = v.tolist() if hasattr(v, "tolist") else v
        return "[" + ",".join(_norm(x) for x in items) + "]"
    if isinstance(v, pd.Timestamp) or hasattr(v, "isoformat"):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(v, bool):
        return str(v)
    try:
        if pd.isna(v):
            return "<null>"
    except (TypeError, ValueError):
        pass
    if isinstance(v, (int,)) or type(v).__name__.startswith(("int", "uint")):
        return str(int(v))
    if type(v).__name__.startswith("float"):
        return _norm(float(v))
    return str(v)


def canonical_rows(rows, columns) -> list[tuple]:
    return sorted(tuple(_norm(r[c]) for c in columns) for r in rows)


def spark_rows(df):
    return [r.asDict(recursive=True) for r in df.collect()]


def assert_same(spark_df, duck: Result, label: str = ""):
    cols = list(spark_df.columns)
    assert duck.columns == cols, f"{label}: columns {duck.columns} != {cols}"
    a = canonical_rows(spark_rows(spark_df), cols)
    b = canonical_rows(duck.rows, cols)
    assert len(a) == len(b), f"{label}: {len(a)} rows from Spark, {len(b)} expected"
    diff = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diff, f"{label}: {len(diff)} rows differ, e.g. {diff[:3]}"
