"""Order-insensitive comparison of a Spark result with rows from DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
from pyspark.sql import DataFrame


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, decimal.Decimal):
        return value.normalize() if value == value else value
    return value


def _key(row):
    return tuple((v is None, str(v) if not isinstance(v, float) else f"{v:.6e}") for v in row)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    if isinstance(a, decimal.Decimal) or isinstance(b, decimal.Decimal):
        return decimal.Decimal(str(a)) == decimal.Decimal(str(b))
    return a == b


def spark_rows(df: DataFrame) -> list[tuple]:
    """Collect with timestamps as UTC-naive datetimes, whatever the session zone."""
    spark = df.sparkSession
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    try:
        rows = [tuple(_norm(v) for v in r) for r in df.collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    return rows


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    return names, [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def assert_same(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str, rel: float = 1e-9,
                sort_by: list[str] | None = None) -> int:
    """Same columns, same number of rows and equal values (floats to ``rel``)."""
    names, expected = duck_rows(con, sql)
    assert df.columns == names, (df.columns, names)
    got = spark_rows(df)
    assert len(got) == len(expected), (len(got), len(expected))
    if sort_by:
        idx = [names.index(c) for c in sort_by]
        got.sort(key=lambda r: tuple((r[i] is None, r[i]) for i in idx))
        expected.sort(key=lambda r: tuple((r[i] is None, r[i]) for i in idx))
    else:
        got.sort(key=_key)
        expected.sort(key=_key)
    for g, e in zip(got, expected):
        assert len(g) == len(e)
        for name, a, b in zip(names, g, e):
            assert _close(a, b, rel), (name, a, b, g, e)
    return len(got)
