"""Scalar functions on small rows built here, including odd values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from harborlake.functions import (hour_boundaries, nullify, parse_number, parse_timestamp,
                                  percentage, rounded_ratio)


def _one(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_null_tokens_are_exact(spark):
    got = _one(spark, ["NULL", "null", "", "Null", " NULL", None, "x"], nullify)
    assert got == [None, None, None, "Null", " NULL", None, "x"]


def test_timestamp_accepts_only_the_padded_layout(spark):
    values = ["2025-08-01 05:52:26", "2025-02-30 10:00:00", "2025-8-01 05:52:26",
              "2025-08-01T05:52:26", "2025-08-01 05:52:26.5", " 2025-08-01 05:52:26",
              "2025-08-01", "01/08/2025 05:52", "2025-08-01 24:00:00", "n/a", None,
              "2024-02-29 23:59:59"]
    got = _one(spark, values, parse_timestamp)
    assert got[0] == dt.datetime(2025, 8, 1, 5, 52, 26)
    assert got[1:11] == [None] * 10
    assert got[11] == dt.datetime(2024, 2, 29, 23, 59, 59)


def test_weight_rounds_half_away_from_zero(spark):
    values = ["1200.5", "-12.5", "0.5", "12,450", "12450.00 kg", "heavy", "26" * 13, "700", None]
    got = _one(spark, values, parse_number)
    assert got[:3] == [Decimal(1201), Decimal(-13), Decimal(1)]
    assert got[3:6] == [None, None, None]
    assert got[6] == Decimal("26" * 13)
    assert got[7:] == [Decimal(700), None]


def test_hour_boundaries_count_clock_hours(spark):
    rows = [("2024-03-01 10:59:00", "2024-03-01 11:01:00", 1),
            ("2024-03-01 10:50:00", "2024-03-01 10:10:00", 0),
            ("2024-03-01 08:00:00", "2024-03-02 10:00:00", 26),
            ("2024-03-01 11:01:00", "2024-03-01 10:59:00", -1),
            ("2024-12-31 23:30:00", "2025-01-01 00:10:00", 1)]
    df = spark.createDataFrame(rows, "a string, b string, want int").select(
        F.col("a").cast("timestamp_ntz").alias("a"), F.col("b").cast("timestamp_ntz").alias("b"),
        "want")
    for r in df.select(hour_boundaries(F.col("a"), F.col("b")).alias("h"), "want").collect():
        assert r.h == r.want


def test_rounded_ratio_is_exact_half_up(spark):
    rows = [(2, 3), (1, 8), (5, 8), (7, 40), (-1, 8), (10, 0), (1409, 40)]
    df = spark.createDataFrame(rows, "n long, d long")
    got = [r[0] for r in df.select(rounded_ratio(F.col("n"), F.col("d"), 2)).collect()]
    assert got == [Decimal("0.67"), Decimal("0.13"), Decimal("0.63"), Decimal("0.18"),
                   Decimal("-0.13"), None, Decimal("35.23")]
    shares = spark.createDataFrame([(2, 3), (0, 5), (7, 7)], "n long, d long")
    pct = [r[0] for r in shares.select(percentage(F.col("n"), F.col("d"))).collect()]
    assert pct == [Decimal("66.67"), Decimal("0.00"), Decimal("100.00")]
