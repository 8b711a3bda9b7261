"""Keyed upsert: null-safe keys, repeated stored keys, inserts and idempotence."""

from __future__ import annotations

import datetime as dt

from harborlake.operators.merge import upsert

D = dt.date
OLD = dt.datetime(2025, 10, 1, 6, 0, 0)
NOW = "2025-10-31 06:00:00"
STAMP = dt.datetime(2025, 10, 31, 6, 0, 0)
SCHEMA = "terminal_id string, event_date date, container_count bigint, last_updated_ts timestamp_ntz"


def test_upsert_matches_null_keys_and_keeps_other_rows(spark):
    # Made-up stored rows: a NULL-terminal day stored twice and an untouched day.
    target = spark.createDataFrame([
        (None, D(2025, 10, 30), 3, OLD), (None, D(2025, 10, 30), 4, OLD),
        ("T1", D(2025, 10, 29), 9, OLD), ("T1", D(2025, 10, 30), 1, OLD)], SCHEMA)
    source = spark.createDataFrame([
        (None, D(2025, 10, 30), 7), ("T1", D(2025, 10, 30), 2), ("T2", D(2025, 10, 31), 5)],
        "terminal_id string, event_date date, container_count bigint")
    keys, values = ["terminal_id", "event_date"], ["container_count"]
    once = upsert(target, source, keys, values, NOW)
    got = sorted(map(tuple, once.collect()), key=repr)
    assert got == sorted([(None, D(2025, 10, 30), 7, STAMP), (None, D(2025, 10, 30), 7, STAMP),
                          ("T1", D(2025, 10, 29), 9, OLD), ("T1", D(2025, 10, 30), 2, STAMP),
                          ("T2", D(2025, 10, 31), 5, STAMP)], key=repr)
    twice = upsert(once, source, keys, values, NOW)
    assert sorted(map(tuple, twice.collect()), key=repr) == got
