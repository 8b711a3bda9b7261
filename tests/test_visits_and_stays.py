"""Visits, stays, plugs and booking versions return the same rows as DuckDB, odd rows included."""

from __future__ import annotations

import pytest

from harborlake.operators import stays, tracking
from harborlake.plans import catalog, visit_sql
from tests.compare import assert_same
from tests.conftest import data_dir

QUERIES = ["container_visit_outcomes", "booking_release_status", "customs_scan_backlog",
           "shipment_dimension_history", "containers_in_two_places", "reefer_plug_occupancy", "reefer_power_gaps",
           "container_timeline", "vessel_calls"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference_sql(spark, name, scale):
    folder = data_dir(scale)
    assert_same(getattr(catalog, name)(spark, folder), folder, getattr(visit_sql, name.upper()))


def test_conflicts_across_midnight_count_once(spark):
    # Made-up stays: two terminals overlap from 22:00 to 02:00, a third joins for an hour.
    rows = [("B1", "T1", "2025-08-01 20:00:00", "2025-08-02 02:00:00"),
            ("B1", " t1", "2025-08-01 21:00:00", "2025-08-01 23:00:00"),
            ("B1", "T2", "2025-08-01 22:00:00", "2025-08-03 00:00:00"),
            ("B1", "T3", "2025-08-01 23:30:00", "2025-08-02 00:30:00"),
            ("B2", "T1", "2025-08-01 20:00:00", "2025-08-02 02:00:00"),
            ("B2", "T2", "2025-08-02 02:00:00", "2025-08-02 03:00:00")]
    moves = spark.createDataFrame(rows, "container_id string, terminal_id string, a string, d string").selectExpr(
        "container_id", "terminal_id", "cast(a as timestamp_ntz) arrival_time", "cast(d as timestamp_ntz) departure_time")
    got = stays.containers_in_two_places(moves).collect()
    assert [(r.container_id, r.conflict_seconds, r.terminals, str(r.first_conflict), str(r.last_conflict_end))
            for r in got] == [("B1", 4 * 3600, 3, "2025-08-01 22:00:00", "2025-08-02 02:00:00")]


def test_a_call_goes_on_until_a_day_without_crane_moves(spark):
    # Made-up crane moves of one vessel under two bookings; the last follows a pause of over a day.
    rows = [("K1", "T1", "Q1", "2025-08-01 10:00:00"), ("K2", " t1 ", "Q2", "2025-08-02 10:00:00"),
            ("K1", "T1", "Q1", "2025-08-03 10:00:01"), ("K3", "T1", "Q1", "2025-08-03 11:00:00"),
            ("BKG000000000", "T1", "Q9", "2025-08-02 20:00:00"), ("K1", "T1", None, "2025-08-02 20:00:00")]
    moves = spark.createDataFrame(rows, "shipment_id string, terminal_id string, crane_id string, a string").selectExpr(
        "shipment_id", "terminal_id", "crane_id", "cast(a as timestamp_ntz) arrival_time", "'C1' container_id",
        "cast(a as timestamp_ntz) departure_time", "'IN' status", "'G1' gate_id", "cast(1 as decimal(38,0)) weight_kg",
        "0L dwell_hours")
    versions = spark.sql("""select *, timestamp_ntz'2025-08-01 10:01:30' eta, true is_current
        from values ('K1', 'Dawn', '1W'), ('K2', 'DAWN ', '1W'), ('K3', null, '1W'), ('BKG000000000', 'Dawn', '1W')
        t(shipment_id, vessel_name, voyage_no)""")
    got = tracking.vessel_calls(moves.union(moves), versions).orderBy("call_no").collect()
    assert [(r.vessel_name, r.call_no, r.moves, r.cranes, r.delay_minutes) for r in got] == [
        ("DAWN", 1, 2, 2, -1), ("DAWN", 2, 1, 1, 2878)]
