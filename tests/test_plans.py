"""Physical plans: no Python evaluation, no Cartesian products, pruned scans and
pushed filters where the stored types allow them."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from harborlake import schemas as S
from harborlake.functions import lookback_start
from harborlake.plans import catalog, jobs
from harborlake.sources.tables import Store
from tests import edge_files as E
from tests.conftest import data_dir

CORE = ["split_movements", "avg_dwell_by_carrier", "containers_per_terminal",
        "clearance_status_counts", "port_pair_volume", "daily_container_throughput",
        "shipment_on_time_performance", "customs_clearance_metrics", "container_visit_history",
        "yard_occupancy_hourly", "top_tariff_codes", "file_quality_report",
        "resent_file_detection", "landing_file_inventory", "throughput_rolling_7day"]


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", CORE)
def test_core_plans_stay_in_the_jvm(spark, name):
    text = plan_text(getattr(catalog, name)(spark, data_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin", "FlatMapGroupsInPandas"):
        assert bad not in text


def test_report_scans_read_only_needed_columns(spark):
    text = plan_text(catalog.avg_dwell_by_carrier(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<container_id:string,shipment_id:string,arrival_time:string," \
           "departure_time:string>" in text
    assert "gate_id" not in text and "weight" not in text


def test_lookback_reaches_the_silver_scan(spark, tmp_path):
    store = Store(str(tmp_path / "store"))
    jobs.run_once(spark, store, E.lines_frame(spark), E.AS_OF, E.NOW)
    clean = jobs.clean_from_store(spark, store, S.MOVEMENTS)
    recent = clean.where(F.col("arrival_time") >= lookback_start(E.AS_OF))
    text = plan_text(recent)
    assert "PartitionFilters: [isnotnull(route" in text and "(route" in text
    assert "PushedFilters: [IsNotNull(arrival_time), GreaterThanOrEqual(arrival_time" in text
