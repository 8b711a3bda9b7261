"""The hand-written edge files through load, typing, validation, star schema and KPIs."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from harborlake import schemas as S
from harborlake.operators import kpis, silver
from harborlake.sources.landing import parse_feed_files
from tests import edge_files as E

D = dt.date


@pytest.fixture(scope="module")
def routed(spark):
    lines = E.lines_frame(spark)
    out = {}
    for feed in S.FEEDS:
        raw, bad = parse_feed_files(lines, feed)
        assert bad.count() == 0
        typed = silver.TYPERS[feed.name](raw, ("file_name", "landed_at"))
        out[feed.name] = silver.SPLITTERS[feed.name](typed, E.NOW).cache()
    return out


def _clean(routed, name):
    return silver.clean_rows(routed[name])


def test_clean_and_error_counts(routed):
    got = {k: (v.where("route = 'clean'").count(), v.where("route = 'error'").count())
           for k, v in routed.items()}
    assert got == {"movements": (6, 5), "shipments": (5, 4), "customs": (4, 4)}


def test_reasons_dwell_and_weight(routed):
    m = routed["movements"]
    reasons = sorted(r.error_reason for r in m.where("route = 'error'").collect())
    assert reasons == sorted(["MISSING_CONTAINER_ID", "UNKNOWN", "INVALID_ARRIVAL_TIME",
                              "INVALID_DEPARTURE_TIME", "NEGATIVE_DWELL_TIME"])
    clean = {(r.container_id, r.shipment_id): (r.dwell_hours, r.weight_kg)
             for r in m.where("route = 'clean'").collect()}
    assert clean == {("C1", "S1"): (26, Decimal(1201)), ("C2", "S1"): (1, None),
                     ("C3", "S2"): (0, Decimal(900)), ("C4", "S9"): (5, Decimal(-13)),
                     ("C1", "S3"): (3, None), ("C5", "S4"): (1, Decimal(700))}
    errors = m.where("route = 'error'")
    assert errors.where(F.col("error_logged_time").isNull()).count() == 0
    s = sorted(r.error_reason for r in routed["shipments"].where("route = 'error'").collect())
    assert s == sorted(["MISSING_SHIPMENT_ID", "INVALID_ETA", "INVALID_ETD", "ETD_BEFORE_ETA"])
    c = sorted(r.error_reason for r in routed["customs"].where("route = 'error'").collect())
    assert c == sorted(["MISSING_CONTAINER_ID", "INVALID_CLEARANCE_TIME", "MISSING_CLEARANCE",
                        "UNKNOWN_CLEARANCE_STATUS"])


def test_quoted_fields_keep_commas_and_quotes(routed):
    names = {r.vessel_name for r in routed["shipments"].collect()}
    assert {"Aurora, II", 'The "Tern"'} <= names


def test_daily_kpis(routed):
    m, s, c = (_clean(routed, n) for n in ("movements", "shipments", "customs"))
    thr = {(r.terminal_id, r.event_date): r.container_count
           for r in kpis.daily_throughput(m, E.AS_OF).collect()}
    assert thr == {("T1", D(2024, 3, 1)): 3, ("T2", D(2024, 3, 1)): 1, (None, D(2024, 3, 2)): 1}
    on_time = [tuple(r) for r in kpis.on_time_performance(
        kpis.shipment_arrival_delay(s, m), E.AS_OF).collect()]
    assert on_time == [(D(2024, 3, 1), 3, 2, 1, Decimal("66.67"))]
    lag = kpis.customs_clearance_lag(c, m)
    clr = sorted(tuple(r) for r in kpis.clearance_metrics(lag, E.AS_OF).collect())
    assert clr == [(D(2024, 3, 1), 1, Decimal("1.00"), 0), (D(2024, 3, 2), 3, Decimal("24.50"), 1)]
