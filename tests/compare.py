"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("movement_feed", "shipment_feed", "customs_feed", "reefer_feed", "landing_lines",
          "throughput_daily", "on_time_daily", "clearance_daily")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, float):
        if math.isnan(v):
            return (2, "nan")
        return (2, f"{v:.9g}")
    if isinstance(v, (int, decimal.Decimal)):
        d = decimal.Decimal(v)
        return (2, f"{float(d):.9g}") if d != d.to_integral_value() else (2, str(int(d)))
    if isinstance(v, dt.datetime):
        return (3, v.strftime("%Y-%m-%d %H:%M:%S.%f"))
    if isinstance(v, dt.date):
        return (4, v.isoformat())
    return (5, str(v))


def normalized(rows) -> list:
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def spark_rows(df) -> list:
    return [tuple(r) for r in df.collect()]


def duck_rows(folder: str, sql: str) -> list:
    return duck(folder).execute(sql).fetchall()


def assert_same(df, folder: str, sql: str) -> None:
    got = normalized(spark_rows(df))
    want = normalized(duck_rows(folder, sql))
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        assert g == w, f"row {i}: {g} != {w}"
