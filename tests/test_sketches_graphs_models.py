"""Approximate summaries, graph fixpoints and learned scores against brute force."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from harborlake.operators import approx, graph
from harborlake.plans import catalog
from tests.conftest import data_dir


def _exact_rank_ok(values, got, p, rows):
    values = sorted(values)
    want_rank = math.ceil(p * rows)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return got in values and min(abs(r - want_rank) for r in ranks) <= 0.01 * rows + 1


def test_dwell_percentiles_within_rank_tolerance(spark):
    folder = data_dir("sf0.01")
    m = catalog.layers(spark, folder).clean_movements()
    groups = defaultdict(list)
    for r in m.select("terminal_id", "dwell_hours").collect():
        groups[r.terminal_id].append(r.dwell_hours)
    for r in approx.dwell_percentiles_by_terminal(m).collect():
        vals = groups[r.terminal_id]
        assert r.rows == len(vals)
        for p, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _exact_rank_ok(vals, got, p, len(vals))


def test_clearance_percentiles_within_rank_tolerance(spark):
    lag = catalog.customs_clearance_lag(spark, data_dir("sf0.01"))
    groups = defaultdict(list)
    for r in lag.where(F.col("clearance_hours").isNotNull()).select(
            F.trunc(F.to_date("clearance_time"), "month").alias("m"), "clearance_hours").collect():
        groups[r.m].append(r.clearance_hours)
    for r in approx.clearance_lag_percentiles(lag).collect():
        vals = groups[r.month]
        for p, got in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.95, r.p95)):
            assert _exact_rank_ok(vals, got, p, len(vals))


def test_approx_distinct_containers_is_close(spark):
    m = catalog.layers(spark, data_dir("sf0.01")).clean_movements()
    exact = {(r.terminal_id, r.d): r.n for r in m.groupBy(
        "terminal_id", F.to_date("arrival_time").alias("d")).agg(
        F.countDistinct("container_id").alias("n")).collect()}
    rows = approx.approx_distinct_containers_per_day(m).collect()
    good = 0
    for r in rows:
        want = exact[(r.terminal_id, r.event_date)]
        assert r.containers <= r.moves
        good += abs(r.containers - want) <= (2 if want < 40 else 0.05 * want)
    assert good >= 0.95 * len(rows)


def _components(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    by_booking = defaultdict(list)
    for box, booking in edges:
        find(box)
        if booking is not None:
            by_booking[booking].append(box)
    for boxes in by_booking.values():
        for b in boxes[1:]:
            ra, rb = find(boxes[0]), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(set)
    for x in list(parent):
        groups[find(x)].add(x)
    return {x: (min(g), len(g)) for g in groups.values() for x in g}


def test_co_travel_groups_match_union_find(spark):
    # Made-up boxes and bookings: two chains, a loner and the placeholder booking.
    rows = [("A", "B1"), ("B", "B1"), ("B", "B2"), ("C", "B2"), ("D", "B3"), ("E", "B3"),
            ("F", "BKG000000000"), ("A", "BKG000000000"), ("G", "B4"), ("C", "B5"), ("H", "B5")]
    df = spark.createDataFrame(rows, "container_id string, shipment_id string")
    got = {r.container_id: (r.group_id, r.group_size)
           for r in graph.container_co_travel_groups(df).collect()}
    want = _components([(b, None if s == "BKG000000000" else s) for b, s in rows])
    assert got == want


def test_co_travel_groups_read_movements_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch
    # Made-up boxes: a frequent one on many bookings, a ring, and boxes without number or booking.
    rows = [("HUB", f"B{k:02d}") for k in range(30)] + [(f"C{k}", f"B{k:02d}") for k in range(30)] + \
           [(f"R{k}", f"Z{(k + j) % 9}") for k in range(9) for j in (0, 1)] + [(None, "B01"), ("N", None)]
    schema = "container_id string, shipment_id string"
    df = spark.createDataFrame(rows, schema).mapInArrow(counted, schema)
    got = {r.container_id: (r.group_id, r.group_size) for r in graph.container_co_travel_groups(df).collect()}
    assert got == _components([x for x in rows if x[0]])
    assert read.value == len(rows)


def test_co_travel_groups_on_sample(spark):
    m = catalog.layers(spark, data_dir("sf0.001")).clean_movements()
    edges = [(r.container_id, None if r.shipment_id == "BKG000000000" else r.shipment_id)
             for r in m.select("container_id", "shipment_id").collect()]
    got = {r.container_id: (r.group_id, r.group_size)
           for r in graph.container_co_travel_groups(m).collect()}
    assert got == _components(edges)


def test_reachability_matches_breadth_first_search(spark):
    # Made-up legs: a cycle, a branch and a self leg.
    legs = [("P1", "P2"), ("P2", "P3"), ("P3", "P1"), ("P3", "P4"), ("P5", "P5"), ("P4", "P6")]
    df = spark.createDataFrame(legs + [("P1", "P2")], "origin_port string, destination_port string")
    got = {(r.from_port, r.to_port): (r.hops, r.via_count)
           for r in graph.port_network_reachability(df).collect()}
    adj = defaultdict(set)
    for a, b in legs:
        adj[a].add(b)
    want = {}
    for start in list(adj):
        seen, frontier, hops = {}, {start}, 0
        while frontier:
            hops += 1
            nxt = set()
            for x in frontier:
                for y in adj.get(x, ()):
                    if y not in seen:
                        seen[y] = hops
                        nxt.add(y)
            frontier = nxt
        for y, h in seen.items():
            if y != start:
                want[(start, y)] = (h, len(adj[start]))
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_dwell_forecast_beats_the_mean(spark, scale):
    folder = data_dir(scale)
    m = catalog.layers(spark, folder).clean_movements()
    mean = m.where(F.col("arrival_time") < "2025-10-01").agg(F.avg("dwell_hours")).first()[0]
    pred = catalog.dwell_time_forecast(spark, folder)
    r = pred.agg(F.avg(F.abs(F.col("dwell_hours") - F.col("predicted_dwell_hours"))).alias("mae"),
                 F.avg(F.abs(F.col("dwell_hours") - F.lit(mean))).alias("base"),
                 F.count(F.lit(1)).alias("n")).first()
    assert r.n == m.where(F.col("arrival_time") >= "2025-10-01").count()
    assert r.mae <= 0.92 * r.base
    again = catalog.dwell_time_forecast(spark, folder)
    assert sorted(map(tuple, pred.collect()), key=repr) == sorted(map(tuple, again.collect()), key=repr)


def test_open_scores_are_whole(spark):
    folder = data_dir("sf0.001")
    m = catalog.layers(spark, folder).clean_movements()
    weights = catalog.weight_anomaly_scoring(spark, folder)
    assert weights.count() == m.count()
    assert weights.where(F.col("weight_kg").isNull() & ~F.col("is_anomaly")).count() == 0
    forecast = catalog.terminal_load_forecast(spark, folder)
    assert forecast.groupBy("terminal_id").count().where("count != 7").count() == 0


def test_co_travel_groups_long_chain(spark):
    # Made-up chain: box i and box i+1 share booking i, so the component is one
    # path of 40 boxes whose smallest number sits at the far end.
    boxes = [f"X{i:03d}" for i in range(40, 0, -1)]
    rows = [(b, f"L{i}") for i, b in enumerate(boxes[:-1])] + \
           [(b, f"L{i - 1}") for i, b in enumerate(boxes) if i > 0]
    df = spark.createDataFrame(rows, "container_id string, shipment_id string")
    got = {r.container_id: (r.group_id, r.group_size)
           for r in graph.container_co_travel_groups(df).collect()}
    assert got == {b: ("X001", 40) for b in boxes}
