"""Helpers that compare a Spark result with a DuckDB result as bags of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

RAW_TABLES = ["raw_events", "raw_events_next", "ip_locations", "products", "exchange_rate", "exchange_rate_history"]


def duckdb_over(folder: str):
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def spark_bag(df) -> Counter:
    return bag([tuple(r) for r in df.collect()])


def _close(a: Counter, b: Counter) -> bool:
    """Whether rows differ only in the last kept digit of floats, where a rounding tie fell."""

    def by_exact_part(rows: Counter):
        parts = [
            (repr([None if isinstance(v, float) else v for v in row]), [v for v in row if isinstance(v, float)])
            for row in rows.elements()
        ]
        return sorted(parts)

    left, right = by_exact_part(a), by_exact_part(b)
    return len(left) == len(right) and all(
        x[0] == y[0] and len(x[1]) == len(y[1]) and all(math.isclose(p, q, rel_tol=1.1e-8) for p, q in zip(x[1], y[1]))
        for x, y in zip(left, right)
    )


def assert_same_bag(spark_df, duck_rows, columns=None):
    got = spark_bag(spark_df)
    want = bag(duck_rows)
    missing, extra = want - got, got - want
    if not _close(missing, extra):
        missing, extra = list(missing.items())[:5], list(extra.items())[:5]
        raise AssertionError(f"rows differ; expected but missing: {missing}; unexpected: {extra}")
