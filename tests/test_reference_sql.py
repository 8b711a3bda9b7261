"""Every query with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from harborlake.plans import catalog, reference_sql
from tests.compare import assert_same
from tests.conftest import data_dir

# Query name -> reference statement; the name is also the catalog function.
PAIRS = sorted(
    (name.lower(), getattr(reference_sql, name)) for name in dir(reference_sql)
    if name.isupper() and not name.startswith("_") and hasattr(catalog, name.lower())
    and isinstance(getattr(reference_sql, name), str))


def test_pairs_cover_the_core_queries():
    names = {n for n, _ in PAIRS}
    assert {"split_movements", "avg_dwell_by_carrier", "customs_clearance_metrics",
            "yard_occupancy_hourly", "port_network_reachability"} <= names
    assert len(names) >= 40


@pytest.mark.parametrize("name,sql", PAIRS, ids=[n for n, _ in PAIRS])
def test_matches_reference_sql(spark, name, sql):
    folder = data_dir("sf0.01")
    assert_same(getattr(catalog, name)(spark, folder), folder, sql)


ODD = ["split_movements", "split_customs", "split_shipments", "avg_dwell_by_carrier",
       "clearance_status_counts", "port_pair_volume", "customs_clearance_lag",
       "container_visit_history", "resent_file_detection", "duplicate_feed_rows",
       "throughput_reconciliation", "file_quality_report"]


@pytest.mark.parametrize("name", ODD)
def test_odd_sample_matches_reference_sql(spark, name):
    folder = data_dir("odd")
    assert_same(getattr(catalog, name)(spark, folder), folder,
                getattr(reference_sql, name.upper()))
