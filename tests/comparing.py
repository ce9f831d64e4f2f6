"""Order-insensitive comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os


def normalize(value):
    """Comparable form of one result value (floats to 9 significant digits)."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return float(f"{value:.9g}")
    if isinstance(value, decimal.Decimal):
        return float(f"{float(value):.9g}")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value).hex()
    if isinstance(value, dict):
        return tuple(sorted((k, normalize(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(normalize(v) for v in value)
    return value


def sorted_rows(rows):
    def key(r):
        return tuple((x is None, repr(x)) for x in r)
    return sorted((tuple(normalize(v) for v in r) for r in rows), key=key)


def duckdb_rows(sql: str, base_dir: str, tables) -> tuple[list, list]:
    """Run DuckDB SQL over Parquet tables registered as views."""
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in tables:
        path = os.path.join(base_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def assert_same_rows(spark_df, sql: str, base_dir: str, tables) -> int:
    """The Spark result and the DuckDB reference hold the same rows."""
    names, expected = duckdb_rows(sql, base_dir, tables)
    assert spark_df.columns == names, (spark_df.columns, names)
    got = spark_df.collect()
    left, right = sorted_rows(got), sorted_rows(expected)
    assert len(left) == len(right), (len(left), len(right))
    for a, b in zip(left, right):
        assert a == b, (a, b)
    return len(left)


def plan_text(df, mode: str = "formatted") -> str:
    """The text that ``df.explain(mode)`` prints."""
    import contextlib
    import io
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode)
    return buffer.getvalue()
