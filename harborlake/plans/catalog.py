"""Named queries over a folder of raw feed and KPI tables.

Every function takes ``(spark, source_dir)``: ``source_dir`` holds the raw
feeds (``movement_feed``, ``shipment_feed``, ``customs_feed``, ``reefer_feed``), the landing
area (``landing_lines``) and the stored KPI tables as Parquet.  Each returns a
lazy DataFrame; jobs that must write (loads, refreshes, the star schema,
streams) do so below the session's shared folder and return what they wrote.

The parameters below are the reporting instants the stored KPI tables were
prepared for: the refresh date, the run clock, the yard snapshot instant, the
model training cutoff and the occupancy window.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harborlake import schemas as S
from harborlake.operators import (approx, containers, graph, kpis, models, quality, silver, star, stays,
                                   throughput, tracking, visits)
from harborlake.operators.period_counts import boxes_in_periods
from harborlake.plans import history, jobs
from harborlake.plans.sources import FeedLayers
from harborlake.session import new_run_dir
from harborlake.sources import archive, landing, layout, tables
from harborlake.sources.tables import Store, read_table
from harborlake.streaming import jobs as streams

AS_OF = "2025-10-31"
NOW = "2025-10-31 06:00:00"
YARD_AT = "2025-10-15 12:00:00"
TRAIN_CUTOFF = "2025-10-01 00:00:00"
OCCUPANCY_FROM = "2025-08-01 00:00:00"
OCCUPANCY_TO = "2025-10-31 23:00:00"


def layers(spark: SparkSession, source_dir: str) -> FeedLayers:
    return FeedLayers(spark, source_dir, NOW)


def _silver3(spark, source_dir):
    L = layers(spark, source_dir)
    return L.clean_movements(), L.clean_shipments(), L.clean_customs()


# Typing and validation -------------------------------------------------------

def _typed(spark: SparkSession, source_dir: str, feed: S.Feed) -> DataFrame:
    """Run the typing step over the raw feed; its table without the lineage columns."""
    store = Store(new_run_dir(spark, f"type-{feed.name}"), source_dir)
    jobs.type_new_rows(spark, store, feed)
    return jobs.read(spark, store, f"typed_{feed.name}").drop(*jobs.LINEAGE)


def _split(spark: SparkSession, source_dir: str, feed: S.Feed) -> DataFrame:
    """Run the typing and the splitting step; clean and error rows as stored."""
    store = Store(new_run_dir(spark, f"split-{feed.name}"), source_dir)
    jobs.type_new_rows(spark, store, feed)
    jobs.split_new_rows(spark, store, feed, NOW)
    return jobs.read(spark, store, f"routed_{feed.name}").drop(*jobs.LINEAGE)


def type_movements(spark: SparkSession, source_dir: str) -> DataFrame:
    return _typed(spark, source_dir, S.MOVEMENTS)


def type_shipments(spark: SparkSession, source_dir: str) -> DataFrame:
    return _typed(spark, source_dir, S.SHIPMENTS)


def type_customs(spark: SparkSession, source_dir: str) -> DataFrame:
    return _typed(spark, source_dir, S.CUSTOMS)


def split_movements(spark: SparkSession, source_dir: str) -> DataFrame:
    return _split(spark, source_dir, S.MOVEMENTS)


def split_shipments(spark: SparkSession, source_dir: str) -> DataFrame:
    return _split(spark, source_dir, S.SHIPMENTS)


def split_customs(spark: SparkSession, source_dir: str) -> DataFrame:
    return _split(spark, source_dir, S.CUSTOMS)


# Star schema and reports -----------------------------------------------------

def dim_container(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.dim_container(layers(spark, source_dir).clean_movements())


def dim_shipment(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.dim_shipment(layers(spark, source_dir).clean_shipments())


def dim_terminal(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.dim_terminal(layers(spark, source_dir).clean_movements())


def fact_container_movement(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.build_fact(*_silver3(spark, source_dir))


def containers_per_terminal(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.containers_per_terminal_from_silver(*_silver3(spark, source_dir))


def avg_dwell_by_carrier(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.avg_dwell_by_carrier_from_silver(*_silver3(spark, source_dir))


def clearance_status_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.clearance_status_counts_from_silver(*_silver3(spark, source_dir))


def port_pair_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.port_pair_volume_from_silver(*_silver3(spark, source_dir))


# KPIs ---------------------------------------------------------------------

def daily_container_throughput(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.daily_throughput(layers(spark, source_dir).clean_movements(), AS_OF)


def shipment_arrival_delay(spark: SparkSession, source_dir: str) -> DataFrame:
    L = layers(spark, source_dir)
    return kpis.shipment_arrival_delay(L.clean_shipments(), L.clean_movements())


def shipment_on_time_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    L = layers(spark, source_dir)
    return kpis.on_time_source(L.clean_shipments(), L.clean_movements(), AS_OF)


def customs_clearance_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    L = layers(spark, source_dir)
    return kpis.customs_clearance_lag(L.clean_customs(), L.clean_movements())


def customs_clearance_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    L = layers(spark, source_dir)
    return kpis.clearance_source(L.clean_customs(), L.clean_movements(), AS_OF)




# Throughput analytics ----------------------------------------------------------

def _cm(spark, source_dir, lineage=False):
    return layers(spark, source_dir).clean_movements(lineage)


def throughput_rolling_7day(spark: SparkSession, source_dir: str) -> DataFrame:
    return throughput.throughput_rolling_7day(_cm(spark, source_dir))


def terminal_daily_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    return throughput.terminal_daily_rank(_cm(spark, source_dir))


def throughput_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return throughput.throughput_rollup(_cm(spark, source_dir))


def terminal_peak_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    return throughput.terminal_peak_hours(_cm(spark, source_dir))


def crane_productivity_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return throughput.crane_productivity_daily(_cm(spark, source_dir))


def gate_daily_traffic(spark: SparkSession, source_dir: str) -> DataFrame:
    return throughput.gate_daily_traffic(_cm(spark, source_dir))


def yard_inventory_at(spark: SparkSession, source_dir: str) -> DataFrame:
    return throughput.yard_inventory_at(_cm(spark, source_dir), YARD_AT)


def yard_occupancy_hourly(spark: SparkSession, source_dir: str) -> DataFrame:
    return throughput.yard_occupancy_hourly(_cm(spark, source_dir), OCCUPANCY_FROM, OCCUPANCY_TO)


# Containers, customs and bookings -----------------------------------------------

def container_visit_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return containers.container_visit_history(_cm(spark, source_dir)).drop("dwell_hours")


def container_turnaround(spark: SparkSession, source_dir: str) -> DataFrame:
    return containers.container_turnaround(containers.container_visit_history(_cm(spark, source_dir)))


def customs_latest_status(spark: SparkSession, source_dir: str) -> DataFrame:
    return containers.customs_latest_status(layers(spark, source_dir).clean_customs())


def customs_hold_to_release(spark: SparkSession, source_dir: str) -> DataFrame:
    return containers.customs_hold_to_release(layers(spark, source_dir).clean_customs())


def containers_without_clearance(spark: SparkSession, source_dir: str) -> DataFrame:
    L = layers(spark, source_dir)
    return containers.containers_without_clearance(L.clean_movements(), L.clean_customs())


def orphan_customs_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    L = layers(spark, source_dir)
    return containers.orphan_customs_rows(L.clean_customs(), L.clean_movements())


def orphan_movements(spark: SparkSession, source_dir: str) -> DataFrame:
    L = layers(spark, source_dir)
    return containers.orphan_movements(L.clean_movements(), L.clean_shipments())


def top_tariff_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    return containers.top_tariff_codes(layers(spark, source_dir).clean_customs())


def carrier_delay_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return containers.carrier_delay_stats(shipment_arrival_delay(spark, source_dir))


def shipment_latest_revision(spark: SparkSession, source_dir: str) -> DataFrame:
    return containers.shipment_latest_revision(layers(spark, source_dir).clean_shipments(True))


def shipment_schedule_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return containers.shipment_schedule_changes(layers(spark, source_dir).clean_shipments(True))


# Visits, stays and booking versions --------------------------------------------

def container_visit_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    L = layers(spark, source_dir)
    return visits.container_visit_outcomes(L.clean_movements(), L.clean_shipments(True), L.clean_customs())


def booking_release_status(spark: SparkSession, source_dir: str) -> DataFrame:
    return visits.booking_release_status(container_visit_outcomes(spark, source_dir))


def customs_scan_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    L = layers(spark, source_dir)
    return visits.customs_scan_backlog(L.clean_customs(), L.clean_movements(), OCCUPANCY_FROM[:10], OCCUPANCY_TO[:10])


def shipment_dimension_history(spark: SparkSession, source_dir: str) -> DataFrame:
    L = layers(spark, source_dir)
    resent = quality.resent_file_detection([(S.SHIPMENTS.name, L.raw(S.SHIPMENTS), S.SHIPMENTS.columns)])
    return visits.shipment_dimension_history(L.clean_shipments(True), resent)


def container_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Everything recorded about each box, in order."""
    L = layers(spark, source_dir)
    return tracking.container_timeline(L.clean_movements(), L.clean_customs(), read_table(spark, source_dir, "reefer_feed"))


def vessel_calls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each vessel's calls at terminals, with crane work and delay."""
    return tracking.vessel_calls(_cm(spark, source_dir), shipment_dimension_history(spark, source_dir))


def earliest_port_connections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Earliest arrival between ports for cargo that may change vessels, per start day of the period."""
    legs = graph.timetable(shipment_dimension_history(spark, source_dir))
    return graph.earliest_port_connections(legs, OCCUPANCY_FROM[:10], OCCUPANCY_TO[:10])


def container_lookup_layout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the clean movements for lookups by box and by day; what each lookup costs."""
    folder = new_run_dir(spark, "lookup")
    layout.write_grid(_cm(spark, source_dir), folder)
    return reduce(DataFrame.unionByName, [layout.lookup_cost(spark, folder, name) for name in layout.LOOKUPS])


def containers_in_two_places(spark: SparkSession, source_dir: str) -> DataFrame:
    return stays.containers_in_two_places(_cm(spark, source_dir))


def _plug_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    return stays.plug_sessions(read_table(spark, source_dir, "reefer_feed"))


def reefer_plug_occupancy(spark: SparkSession, source_dir: str) -> DataFrame:
    return stays.reefer_plug_occupancy(_plug_sessions(spark, source_dir), OCCUPANCY_FROM, OCCUPANCY_TO)


def reefer_power_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    return stays.reefer_power_gaps(_cm(spark, source_dir), _plug_sessions(spark, source_dir))


# Data quality ----------------------------------------------------------------

def _raw_feeds(spark, source_dir):
    L = layers(spark, source_dir)
    return [(f.name, L.raw(f), f.columns) for f in S.FEEDS]


def _routed_feeds(spark, source_dir):
    L = layers(spark, source_dir)
    return [(f.name, L.routed(f, lineage=True)) for f in S.FEEDS]


def duplicate_feed_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicate_feed_rows(_raw_feeds(spark, source_dir))


def resent_file_detection(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.resent_file_detection(_raw_feeds(spark, source_dir))


def file_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.file_quality_report(_routed_feeds(spark, source_dir))


def validation_error_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.validation_error_summary(_routed_feeds(spark, source_dir))


def late_landed_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.late_landed_rows(layers(spark, source_dir).typed(S.MOVEMENTS, lineage=True))


def late_data_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.late_data_refresh(_cm(spark, source_dir, lineage=True))


def throughput_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    stored = read_table(spark, source_dir, "throughput_daily")
    return quality.throughput_reconciliation(stored, kpis.daily_throughput(_cm(spark, source_dir)))


# Approximate summaries and graphs ---------------------------------------------

def dwell_percentiles_by_terminal(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.dwell_percentiles_by_terminal(_cm(spark, source_dir))


def clearance_lag_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.clearance_lag_percentiles(customs_clearance_lag(spark, source_dir))


def approx_distinct_containers_per_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_distinct_containers_per_day(_cm(spark, source_dir))


def port_network_reachability(spark: SparkSession, source_dir: str) -> DataFrame:
    return graph.port_network_reachability(layers(spark, source_dir).clean_shipments())


def container_co_travel_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    return graph.container_co_travel_groups(_cm(spark, source_dir))


# Jobs that write below the shared folder -------------------------------------

def _lines(spark, source_dir):
    return read_table(spark, source_dir, "landing_lines")


def _load(spark: SparkSession, source_dir: str, feed: S.Feed) -> DataFrame:
    """Load the files that the raw feed does not hold yet; the rows that came in."""
    store = Store(new_run_dir(spark, f"load-{feed.name}"), source_dir)
    jobs.load_new_files(spark, store, _lines(spark, source_dir), feed)
    return Store(store.root).read(spark, feed.raw_table)


def load_movement_files(spark: SparkSession, source_dir: str) -> DataFrame:
    return _load(spark, source_dir, S.MOVEMENTS)


def load_shipment_files(spark: SparkSession, source_dir: str) -> DataFrame:
    return _load(spark, source_dir, S.SHIPMENTS)


def load_customs_files(spark: SparkSession, source_dir: str) -> DataFrame:
    return _load(spark, source_dir, S.CUSTOMS)


def landing_file_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    loaded = {f.name: read_table(spark, source_dir, f.raw_table).select("file_name")
              for f in S.FEEDS}
    return landing.landing_file_inventory(_lines(spark, source_dir), loaded)


KPI_SOURCES = ("throughput_daily", "on_time_daily", "clearance_daily")


def _store_with(spark: SparkSession, source_dir: str, name: str, tables) -> Store:
    """A new store below the shared folder that holds copies of the named tables of
    ``source_dir`` and reads its raw feeds in place."""
    store = Store(new_run_dir(spark, name), source_dir)
    with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
        list(pool.map(lambda t: jobs.import_table(spark, store, t, read_table(spark, source_dir, t)),
                      tables))
    return store


def _refresh(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    store = _store_with(spark, source_dir, f"refresh-{name}", [name])
    L = layers(spark, source_dir)
    source = jobs.kpi_sources(L.clean_movements(), L.clean_shipments(), L.clean_customs(),
                              AS_OF)[name]
    jobs.refresh_kpi(spark, store, name, source, AS_OF, NOW)
    return jobs.read(spark, store, name)


def refresh_daily_throughput(spark: SparkSession, source_dir: str) -> DataFrame:
    return _refresh(spark, source_dir, "throughput_daily")


def refresh_on_time_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return _refresh(spark, source_dir, "on_time_daily")


def refresh_clearance_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return _refresh(spark, source_dir, "clearance_daily")


def backfill_daily_throughput(spark: SparkSession, source_dir: str) -> DataFrame:
    store = _store_with(spark, source_dir, "backfill", ["throughput_daily"])
    jobs.backfill_throughput(spark, store, _cm(spark, source_dir), NOW)
    return jobs.read(spark, store, "throughput_daily")


def build_star_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split the raw feeds into a new store, then rebuild the star schema from one
    snapshot of its clean rows; returns the fact as written."""
    store = Store(new_run_dir(spark, "star"))
    L = layers(spark, source_dir)
    jobs.split_all(spark, store, {f.name: L.raw(f) for f in S.FEEDS}, NOW)
    jobs.build_star_schema_from_store(spark, store)
    return jobs.read(spark, store, "fact_container_movement")


def _run_store(spark: SparkSession, source_dir: str, name: str) -> Store:
    return _store_with(spark, source_dir, name, KPI_SOURCES)


def run_once(spark: SparkSession, source_dir: str) -> DataFrame:
    store = _run_store(spark, source_dir, "run")
    return jobs.run_once(spark, store, _lines(spark, source_dir), AS_OF, NOW)


def reprocess_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return jobs.reprocess_history(spark, _run_store(spark, source_dir, "reprocess"), NOW)


def run_history(spark: SparkSession, source_dir: str, step: str | None = None,
                since: str | None = None) -> DataFrame:
    """The log of one incremental run: step, target, start, end, state and rows written,
    optionally of one step or from a start time onward."""
    store = _run_store(spark, source_dir, "history")
    jobs.run_once(spark, store, _lines(spark, source_dir), AS_OF, NOW)
    return history.run_history(spark, store, step, since)


def pending_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows loaded from the landing area that the typing step has not taken yet.

    The stored feeds are typed first, then the new files are loaded, so the
    pending rows are exactly the newly loaded ones; reading them consumes nothing.
    """
    store = _run_store(spark, source_dir, "pending")
    lines = _lines(spark, source_dir)
    for feed in S.FEEDS:
        jobs.type_new_rows(spark, store, feed)
    for feed in S.FEEDS:
        jobs.load_new_files(spark, store, lines, feed)
    return reduce(DataFrame.unionByName, [_as_text(jobs.pending_changes(spark, store, feed, "typed"), feed.name)
                                          for feed in S.FEEDS])


def _as_text(rows: DataFrame, feed: str) -> DataFrame:
    """Raw rows of any feed in the same columns: the values but for the lineage joined to one text."""
    values = [F.coalesce(F.col(c), F.lit("\\N")) for c in rows.columns if c not in jobs.LINEAGE]
    return rows.select(F.lit(feed).alias("feed"), "file_name", "landed_at", F.concat_ws("\u001f", *values).alias("row_text"))


def quarantine_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repair the quarantined rows of all feeds and count them by old and new reason (NULL: clean now)."""
    store = Store(new_run_dir(spark, "repair"), source_dir)
    jobs.repair_all(spark, store, NOW)
    return reduce(DataFrame.unionByName, [
        store.read(spark, f"repaired_{feed.name}").groupBy("old_reason", F.col("error_reason").alias("new_reason"))
        .agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(feed.name).alias("feed"), "old_reason", "new_reason", "row_count")
        for feed in S.FEEDS])


def distinct_containers_any_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct boxes per terminal in the 7, 28 and 91 days up to each day, from stored daily summaries."""
    store = Store(new_run_dir(spark, "periods"), source_dir)
    jobs.type_new_rows(spark, store, S.MOVEMENTS)
    jobs.split_new_rows(spark, store, S.MOVEMENTS, NOW)
    jobs.summarize_boxes(spark, store)
    return boxes_in_periods(jobs.box_summaries(spark, store))


def restore_raw_archive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive the raw feeds as CSV files, fill empty raw tables from those, and give back their rows."""
    run, feeds = new_run_dir(spark, "archive"), {feed.name: feed.raw_table for feed in S.FEEDS} | {"reefers": "reefer_feed"}
    out = []
    for name, table in feeds.items():
        rows = read_table(spark, source_dir, table)
        archive.write_archive(rows, f"{run}/csv/{table}")
        out.append(_as_text(archive.restore_table(spark, f"{run}/csv/{table}", rows.columns, f"{run}/restored/{table}"), name))
    return reduce(DataFrame.unionByName, out)


# Streams -------------------------------------------------------------------------

def _split_stream(spark: SparkSession, source_dir: str, feed: S.Feed, run: str) -> str:
    """The folder of the feed's routed rows, split by a stream that has read the whole feed."""
    out = f"{run}/routed-{feed.name}"
    streams.start_split(spark, f"{source_dir.rstrip('/')}/{feed.raw_table}.parquet", out, f"{run}/_checkpoints/{feed.name}",
                        NOW, feed).awaitTermination()
    return out


def streaming_movement_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Movements as typed and routed by the continuous job."""
    return streams.read_routed(spark, _split_stream(spark, source_dir, S.MOVEMENTS, new_run_dir(spark, "stream-split"))) \
        .drop(*jobs.LINEAGE)


def streaming_terminal_throughput(spark: SparkSession, source_dir: str) -> DataFrame:
    """Throughput per terminal and day as the continuous job keeps it."""
    run = new_run_dir(spark, "stream-throughput")
    clean = streams.routed_stream(spark, _split_stream(spark, source_dir, S.MOVEMENTS, run), S.MOVEMENTS)
    streams.start_terminal_throughput(clean, f"{run}/throughput", f"{run}/_checkpoints/throughput").awaitTermination()
    return streams.current_throughput(spark, f"{run}/throughput")


def live_container_positions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each box is, as the continuous job keeps it, with boxes that went silent marked."""
    run = new_run_dir(spark, "stream-positions")
    rows = streams.routed_stream(spark, _split_stream(spark, source_dir, S.MOVEMENTS, run), S.MOVEMENTS, None)
    streams.start_positions(rows, f"{run}/positions", f"{run}/_checkpoints/positions").awaitTermination()
    return streams.current_positions(spark, f"{run}/positions")


def clearance_sla_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decisions made too late, as alerted by the continuous job over movements that were split once."""
    run = new_run_dir(spark, "stream-alerts")
    movements = silver.clean_rows(streams.read_routed(spark, _split_stream(spark, source_dir, S.MOVEMENTS, run)))
    decisions = streams.routed_stream(spark, _split_stream(spark, source_dir, S.CUSTOMS, run), S.CUSTOMS)
    streams.start_clearance_alerts(decisions, movements, f"{run}/alerts", f"{run}/_checkpoints/alerts").awaitTermination()
    return streams.read_alerts(spark, f"{run}/alerts")


def create_layer_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create every layer table in a new store over the given raw feeds, take over the
    KPI tables, and list each table with its row count."""
    store = Store(new_run_dir(spark, "layers"), source_dir)
    listing = tables.create_layer_tables(spark, store)
    for t in KPI_SOURCES:
        jobs.import_table(spark, store, t, read_table(spark, source_dir, t))
    counts = spark.createDataFrame(
        [(t, jobs.read(spark, store, t).count()) for t in tables.LAYER_TABLES],
        "table_name string, row_count bigint")
    return listing.join(counts, "table_name").drop("path")


# Learned scores ------------------------------------------------------------------

SHIPMENT_FACTS = ("origin_port", "destination_port", "vessel_name", "etd")


def dwell_time_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    L = layers(spark, source_dir)
    return models.dwell_time_forecast(L.clean_movements(), L.clean_shipments(), TRAIN_CUTOFF)


def late_arrival_prediction(spark: SparkSession, source_dir: str) -> DataFrame:
    L = layers(spark, source_dir)
    delay = kpis.shipment_arrival_delay(L.clean_shipments(), L.clean_movements(), SHIPMENT_FACTS)
    return models.late_arrival_prediction(delay, TRAIN_CUTOFF)


def customs_hold_prediction(spark: SparkSession, source_dir: str) -> DataFrame:
    L = layers(spark, source_dir)
    return models.customs_hold_prediction(L.clean_customs(), L.clean_movements(),
                                          L.clean_shipments(), TRAIN_CUTOFF)


def weight_anomaly_scoring(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.weight_anomaly_scoring(_cm(spark, source_dir))


def terminal_load_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    daily = kpis.daily_throughput(_cm(spark, source_dir)).withColumnRenamed("container_count", "day_count")
    return models.terminal_load_forecast(daily, AS_OF)


def carrier_dwell_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    L = layers(spark, source_dir)
    return throughput.carrier_dwell_monthly(L.clean_movements(), L.clean_shipments())


def truck_gate_turns(spark: SparkSession, source_dir: str) -> DataFrame:
    return throughput.truck_gate_turns(_cm(spark, source_dir))
