"""File layout, live positions and port connections against plain versions; hand-written rows are made up."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from harborlake import schemas as S
from harborlake.operators import graph
from harborlake.plans import catalog, visit_sql
from harborlake.sources import layout
from harborlake.sources.tables import read_table
from harborlake.streaming import jobs as streams
from tests.compare import assert_same
from tests.conftest import data_dir


def _connections(legs, days):
    """Earliest arrivals by trying every leg until nothing improves."""
    out = {}
    for day in days:
        for start in {a for a, *_ in legs}:
            at, changed = {start: dt.datetime.combine(day, dt.time())}, True
            while changed:
                changed = False
                for a, b, leaves, arrives in legs:
                    if a in at and leaves >= at[a] and (b not in at or arrives < at[b]):
                        at[b], changed = arrives, True
            for port in at.keys() - {start}:
                direct = [x for a, b, leaves, x in legs if (a, b) == (start, port) and leaves.date() >= day]
                out[day, start, port] = at[port], min(direct, default=None)
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_port_connections_equal_a_plain_search(spark, scale):
    versions = catalog.shipment_dimension_history(spark, data_dir(scale))
    legs = {(r.origin_port, r.destination_port, r.eta, r.etd) for r in versions.collect()
            if r.is_current and r.origin_port and r.destination_port}
    days = [dt.date(2025, 8, 1) + dt.timedelta(k) for k in range(0, 92)]
    got = {(r.start_date, r.from_port, r.to_port): (r.arrival, r.direct_arrival)
           for r in catalog.earliest_port_connections(spark, data_dir(scale)).collect()}
    assert got and got == _connections(legs, days)


def test_vessels_may_be_changed_at_the_instant_of_arrival(spark):
    rows = [("A", "B", "2025-08-01 00:00:00", "2025-08-02 10:00:00", True), ("B", "C", "2025-08-02 10:00:00", "2025-08-02 10:00:00", True),
            ("C", "D", "2025-08-02 10:00:00", "2025-08-03 00:00:00", True), ("C", "D", "2025-08-02 09:59:59", "2025-08-02 11:00:00", True),
            ("A", "D", "2025-08-01 05:00:00", "2025-08-09 00:00:00", True), ("A", "D", "2025-08-01 05:00:00", "2025-08-01 06:00:00", False),
            (None, "D", "2025-08-01 05:00:00", "2025-08-01 06:00:00", True), ("D", "D", "2025-08-01 05:00:00", "2025-08-01 06:00:00", True)]
    versions = spark.createDataFrame(rows, "origin_port string, destination_port string, a string, b string, is_current boolean") \
        .selectExpr("*", "cast(a as timestamp_ntz) eta", "cast(b as timestamp_ntz) etd")
    got = {(r.from_port, r.to_port): (str(r.arrival), r.direct_arrival and str(r.direct_arrival)) for r in
           graph.earliest_port_connections(graph.timetable(versions), "2025-08-01", "2025-08-01").collect()}
    assert got["A", "D"] == ("2025-08-03 00:00:00", "2025-08-09 00:00:00")
    assert got["A", "C"] == ("2025-08-02 10:00:00", None)
    assert graph.earliest_port_connections(graph.timetable(versions.limit(0)), "2025-08-01", "2025-08-02").count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_positions_equal_reference_sql(spark, scale):
    folder = data_dir(scale)
    assert_same(catalog.live_container_positions(spark, folder), folder, visit_sql.LIVE_CONTAINER_POSITIONS)


def test_positions_do_not_depend_on_order_batches_or_restarts(spark, tmp_path):
    feed = read_table(spark, data_dir("odd"), "movement_feed")
    raw, routed, out = (str(tmp_path / n) for n in ("raw", "routed", "out"))
    # The newest rows come first.
    middle = feed.agg(F.max("landed_at")).first()[0] - dt.timedelta(60)
    for part in (F.col("landed_at") > F.lit(middle), F.col("landed_at") <= F.lit(middle)):
        feed.where(part).repartition(2).write.mode("append").parquet(raw)
        streams.start_split(spark, raw, routed, str(tmp_path / "k1"), catalog.NOW, max_files_per_trigger=1).awaitTermination()
        rows = streams.routed_stream(spark, routed, S.MOVEMENTS, None, 1)
        streams.start_positions(rows, out, str(tmp_path / "k2")).awaitTermination()
    assert_same(streams.current_positions(spark, out), data_dir("odd"), visit_sql.LIVE_CONTAINER_POSITIONS)


def test_layout_keeps_all_rows_and_opens_few_files(spark, tmp_path):
    # 120,000 made-up moves; one box holds 9% of them.
    moves = spark.range(120_000).select(
        F.when(F.col("id") % 100 < 9, "BOX").otherwise(F.concat(F.lit("C"), F.hash("id") % 5000)).alias("container_id"),
        F.timestamp_add("HOUR", (F.hash("id", F.lit(1)) % 1000).cast("int"), F.lit("2025-09-01").cast("timestamp_ntz")).alias("arrival_time"),
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in S.MOVEMENT_TYPED if f.name not in ("container_id", "arrival_time")]
    ).select(*S.MOVEMENT_TYPED.fieldNames())
    folder = str(tmp_path / "grid")
    layout.write_grid(moves, folder)
    files = spark.read.parquet(f"{folder}/index").collect()
    stored = layout.stored_rows(spark, folder)
    assert moves.exceptAll(stored).isEmpty() and stored.count() == 120_000
    assert len(files) >= 16 and max(r.row_count for r in files) <= 3 * 120_000 / len(files)
    for name in layout.LOOKUPS:
        values = [r[0] for r in moves.select(layout.LOOKUPS[name](name)).distinct().collect()]
        opened = sum(r[f"least_{name}"] <= v <= r[f"most_{name}"] for r in files for v in values) / len(values)
        cost = layout.lookup_cost(spark, folder, name).first()
        assert tuple(cost)[:4] == (name, 120_000, len(values), len(files))
        assert cost.mean_files_read == pytest.approx(opened) and opened <= 2 * len(files) ** 0.5
    day = dt.date(2025, 9, 3)
    want = moves.where(F.to_date("arrival_time") == F.lit(day))
    found = layout.look_up(spark, folder, arrival_date=day)
    assert Counter(found.collect()) == Counter(want.collect())
    assert found.select(F.input_file_name()).distinct().count() < len(files)
    assert layout.look_up(spark, folder, "BOX", day).count() == want.where("container_id = 'BOX'").count()
    assert layout.look_up(spark, folder, "none such", day).count() == 0


def test_layout_of_no_rows(spark, tmp_path):
    folder, nothing = str(tmp_path / "grid"), spark.createDataFrame([], S.MOVEMENT_TYPED)
    layout.write_grid(nothing, folder)
    assert tuple(layout.lookup_cost(spark, folder, "container_id").first()) == ("container_id", 0, 0, 0, None)
    assert layout.look_up(spark, folder, "BOX").count() == 0
