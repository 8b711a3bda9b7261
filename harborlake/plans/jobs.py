"""Jobs that write to a store: file loads, typing, splitting, KPI refreshes,
backfill, the star schema and the whole incremental run.

Exactly-once across reruns: a load takes only landed files the raw table
does not name yet (every row carries its landed file's name) and its rows
appear all at once; typing and splitting are Structured Streaming steps run to the
end of their input, whose checkpoints remember which files they took, so
each run reads only new files.  Clean and error rows of a
split are one dataset partitioned by route and commit in one write.  KPI
tables are partitioned by date and refreshed by dynamic partition overwrite of
the lookback days only, with the merged rows checkpointed first so the write
never reads the partitions it replaces.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from harborlake import schemas as S
from harborlake.operators import kpis, silver, star
from harborlake.operators.merge import upsert
from harborlake.operators.period_counts import daily_sketches
from harborlake.operators.repair import repaired_text
from harborlake.plans.history import RunLog, now_utc
from harborlake.session import shared_dir, write_routes_unsorted
from harborlake.sources.landing import parse_feed_files
from harborlake.sources.tables import LAYER_TABLES, LOADED_FILES, Store, create_layer_tables, move
from harborlake.sources.tables import exists as store_exists

LINEAGE = ("file_name", "landed_at")

# Keys, value columns and date partition of the three KPI tables.
KPI_TABLES = {
    "throughput_daily": (("terminal_id", "event_date"), ("container_count",), "event_date"),
    "on_time_daily": (("shipment_date",),
                      ("total_shipments", "on_time_shipments", "delayed_shipments",
                       "on_time_percentage"), "shipment_date"),
    "clearance_daily": (("clearance_date",),
                        ("total_containers", "avg_clearance_hours", "delayed_containers"),
                        "clearance_date"),
}


def _partition(name: str) -> str | None:
    if name in KPI_TABLES:
        return KPI_TABLES[name][2]
    if "route" in LAYER_TABLES[name][1].fieldNames():
        return "route"
    return None


def read(spark: SparkSession, store: Store, name: str) -> DataFrame:
    """A store table with its declared column order.

    The frame reads the files that are there now, whatever is appended later.  In a routed
    table, rows that :func:`repair_quarantine` has looked at again count as it left them.
    """
    columns = LAYER_TABLES[name][1].fieldNames()
    rows = store.read(spark, name).select(*columns)
    repaired = name.replace("routed_", "repaired_")
    if repaired == name or not store.exists(spark, repaired):
        return rows
    again = store.read(spark, repaired).select(*columns)
    waiting = rows.where("route = 'error'").join(again.select("file_name").distinct(), "file_name", "left_anti")
    return rows.where("route = 'clean'").unionByName(waiting).unionByName(again)


def write(df: DataFrame, store: Store, name: str, mode: str = "overwrite") -> None:
    """Write a store table in its layout; overwrite replaces only the partitions written."""
    part = _partition(name)
    writer = df.select(*LAYER_TABLES[name][1].fieldNames()).write.mode(mode)
    if part:
        writer = writer.partitionBy(part).option("partitionOverwriteMode", "dynamic")
    writer.parquet(store.path(name))


def import_table(spark: SparkSession, store: Store, name: str, df: DataFrame) -> None:
    """Replace store table ``name`` with the rows of ``df`` (an existing table taken over)."""
    schema = LAYER_TABLES[name][1]
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    part = _partition(name)
    writer = df.select(*cols).write.mode("overwrite")
    if part:
        writer = writer.partitionBy(part).option("partitionOverwriteMode", "static")
    writer.parquet(store.path(name))


def _counted(df: DataFrame, name: str, *extra) -> tuple[DataFrame, Observation]:
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows"), *extra), obs


def _cut(df: DataFrame) -> DataFrame:
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


# Loads -----------------------------------------------------------------------

def _index_files(spark: SparkSession, store: Store, table: str, name: str) -> None:
    """Bring index ``name``, a row per landed file in ``table``, up to date.

    A checkpointed ``availableNow`` stream reads only files it has not
    indexed and appends one row per file name; each micro-batch overwrites
    its own ``batch_id`` partition, so a replayed batch writes the same rows.
    """
    stream = store.stream(spark, table)
    if stream is None:
        return
    target = store.path(name)

    def index(batch: DataFrame, batch_id: int) -> None:
        (batch.groupBy("file_name").agg(F.min("landed_at").alias("landed_at"),
                                        F.count(F.lit(1)).alias("row_count"),
                                        F.collect_set("path").alias("paths"))
         .withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(target))

    query = (stream.select("file_name", "landed_at", F.input_file_name().alias("path")).writeStream.foreachBatch(index)
             .option("checkpointLocation", store.checkpoint(spark, f"index_{name}"))
             .trigger(availableNow=True).start())
    query.awaitTermination()


def index_loaded_files(spark: SparkSession, store: Store, feed: S.Feed) -> None:
    """Bring the feed's index of loaded file names up to date with its raw table."""
    _index_files(spark, store, feed.raw_table, f"loaded_{feed.name}")


def _indexed(spark: SparkSession, store: Store, name: str) -> DataFrame:
    path = store.path(name)
    if not store_exists(spark, path):
        return spark.createDataFrame([], LOADED_FILES)
    return spark.read.schema(LOADED_FILES).parquet(path)


def loaded_file_names(spark: SparkSession, store: Store, feed: S.Feed) -> DataFrame:
    """Names of the files the feed's raw table holds, from the index (one row per file)."""
    return _indexed(spark, store, f"loaded_{feed.name}").select("file_name")


def load_new_files(spark: SparkSession, store: Store, lines: DataFrame,
                   feed: S.Feed) -> tuple[int, int]:
    """Load the feed's new landed files into the store's raw table.

    Returns the rows loaded and the number of malformed files, which load
    nothing and are listed by :func:`rejected_files`.

    The index of loaded names is caught up first (it reads only raw files it
    has not seen), so the skip test costs one row per file rather than a scan
    of the raw table.  A load is written to a folder that readers pass over and
    takes its place in the table by one renaming: a stopped load leaves no row
    behind, and a stop before the indexing is repaired by the next load.
    """
    index_loaded_files(spark, store, feed)
    rejected = store.path(f"rejected_{feed.name}")

    def keep(names: DataFrame) -> DataFrame:
        names.write.mode("overwrite").parquet(rejected)
        return rejected_files(spark, store, feed)

    rows, bad = parse_feed_files(lines, feed, loaded_file_names(spark, store, feed), keep)
    rows, obs = _counted(rows, f"load_{feed.name}")
    table, load = store.path(feed.raw_table), uuid.uuid4().hex
    rows.write.parquet(f"{table}/_load-{load}")
    move(spark, f"{table}/_load-{load}", f"{table}/load-{load}")
    index_loaded_files(spark, store, feed)
    return int(obs.get.get("rows", 0)), bad.count()


def rejected_files(spark: SparkSession, store: Store, feed: S.Feed) -> DataFrame:
    """Names (file_name) of the malformed files that the feed's last load left out."""
    path = store.path(f"rejected_{feed.name}")
    if not store_exists(spark, path):
        return spark.createDataFrame([], "file_name string")
    return spark.read.schema("file_name string").parquet(path)


def _observed(query, name: str) -> dict:
    """Sum the metrics a streaming query observed under ``name`` over this run."""
    totals: dict = {}
    for progress in query.recentProgress:
        metrics = getattr(progress, "observedMetrics", None)
        if metrics is None and isinstance(progress, dict):
            metrics = progress.get("observedMetrics")
        row = (metrics or {}).get(name)
        if row is None:
            continue
        values = row.asDict() if hasattr(row, "asDict") else dict(row)
        for k, v in values.items():
            totals[k] = totals.get(k, 0) + int(v or 0)
    return totals


def _increment(spark: SparkSession, store: Store, source: str, target: str, step: str,
               transform, metrics: Sequence, partition: str | None = None) -> dict:
    """Run one incremental step: read the files of ``source`` this step has not
    taken yet, transform them and append to ``target``, exactly once.

    The step is a Structured Streaming query run to the end of its input
    (``availableNow``): its checkpoint remembers which source files were
    taken, and the file sink's metadata log makes each batch's output appear
    whole or not at all, so a rerun after a stop repeats no row and loses
    none, and each run reads only new files, however large the source grows.
    """
    stream = store.stream(spark, source)
    if stream is None:
        return {}
    out = transform(stream).observe(step, *metrics)
    writer = (out.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", store.checkpoint(spark, step)))
    if partition:
        write_routes_unsorted(spark)
        writer = writer.partitionBy(partition)
    query = writer.trigger(availableNow=True).start(store.path(target))
    query.awaitTermination()
    return _observed(query, step)


def type_new_rows(spark: SparkSession, store: Store, feed: S.Feed) -> int:
    """Type the raw rows of files the typing step has not taken yet, and append them."""
    typed_name = f"typed_{feed.name}"
    got = _increment(spark, store, feed.raw_table, typed_name, f"type_{feed.name}",
                     lambda raw: silver.TYPERS[feed.name](raw, LINEAGE),
                     [F.count(F.lit(1)).alias("rows")])
    return int(got.get("rows", 0))


def split_new_rows(spark: SparkSession, store: Store, feed: S.Feed, now: str) -> tuple[int, int]:
    """Route typed rows not yet split; clean and error rows commit in one write."""
    got = _increment(spark, store, f"typed_{feed.name}", f"routed_{feed.name}",
                     f"split_{feed.name}",
                     lambda typed: silver.SPLITTERS[feed.name](typed, now, LINEAGE),
                     [F.count(F.lit(1)).alias("rows"),
                      F.count_if(F.col("route") == "clean").alias("clean")],
                     partition="route")
    total, clean = int(got.get("rows", 0)), int(got.get("clean", 0))
    return clean, total - clean


def clean_from_store(spark: SparkSession, store: Store, feed: S.Feed,
                     lineage: bool = False) -> DataFrame:
    rows = silver.clean_rows(read(spark, store, f"routed_{feed.name}"))
    return rows if lineage else rows.drop(*LINEAGE)


def pending_changes(spark: SparkSession, store: Store, feed: S.Feed,
                    consumer: str = "typed") -> DataFrame:
    """Rows that the consumer step ('typed' or 'routed') has not taken yet; takes none.

    Two indexes with a row per landed file, each brought up to date from new files alone,
    tell which files are pending; only the Parquet files that hold those are read.
    """
    table, name = (feed.raw_table, f"loaded_{feed.name}") if consumer == "typed" else \
        (f"typed_{feed.name}", f"files_typed_{feed.name}")
    _index_files(spark, store, table, name)
    _index_files(spark, store, f"{consumer}_{feed.name}", f"files_{consumer}_{feed.name}")
    pending = _indexed(spark, store, name).join(
        _indexed(spark, store, f"files_{consumer}_{feed.name}").select("file_name").distinct(), "file_name", "left_anti")
    paths = [unquote(r.path) for r in pending.select(F.explode("paths").alias("path")).distinct().collect()]
    schema = LAYER_TABLES[table][1]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths).join(pending.select("file_name").distinct(), "file_name", "left_semi") \
        .select(*schema.fieldNames())


# Quarantine ----------------------------------------------------------------------

def repair_quarantine(spark: SparkSession, store: Store, feed: S.Feed, now: str) -> int:
    """Look at the feed's quarantined rows again after repairs to their raw text.

    Rows that now pass become clean, the others stay errors with their new reason; from
    then on :func:`read` gives them as such.  Every raw file is taken once, as in the other
    incremental steps, so a second run repairs nothing.  Returns the number of rows that passed.
    """
    typed, split = silver.TYPERS[feed.name], silver.SPLITTERS[feed.name]

    def again(raw: DataFrame) -> DataFrame:
        kept = ("_raw", *LINEAGE)
        failed = split(typed(raw.withColumn("_raw", F.struct(*feed.columns)), kept), now, kept).where("route = 'error'")
        text = repaired_text(failed.select("_raw.*", F.col("error_reason").alias("old_reason"), *LINEAGE))
        return split(typed(text, ("old_reason", *LINEAGE)), now, ("old_reason", *LINEAGE))

    got = _increment(spark, store, feed.raw_table, f"repaired_{feed.name}", f"repair_{feed.name}", again,
                     [F.count_if(F.col("route") == "clean").alias("clean")], partition="route")
    return int(got.get("clean", 0))


def repair_all(spark: SparkSession, store: Store, now: str) -> dict[str, int]:
    """Bring all feeds' typing and splitting up to date, then repair their quarantined rows."""
    def one(feed: S.Feed) -> tuple[str, int]:
        type_new_rows(spark, store, feed)
        split_new_rows(spark, store, feed, now)
        return feed.name, repair_quarantine(spark, store, feed, now)
    return dict(_each_feed(one, S.FEEDS))


# Summaries ------------------------------------------------------------------------

def summarize_boxes(spark: SparkSession, store: Store) -> None:
    """Add sketches of the clean movements that came since the last call, per terminal and day.

    Each micro-batch has a partition of its own, so one that is repeated writes the same rows.
    """
    target = store.path("daily_boxes")

    def add(batch: DataFrame, batch_id: int) -> None:
        (daily_sketches(batch).withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(target))

    stream = store.stream(spark, "routed_movements")
    if stream is not None:
        (stream.where("route = 'clean'").writeStream.foreachBatch(add)
         .option("checkpointLocation", store.checkpoint(spark, "daily_boxes"))
         .trigger(availableNow=True).start().awaitTermination())


def box_summaries(spark: SparkSession, store: Store) -> DataFrame:
    """The stored sketches (terminal_id, event_date, boxes), several for days with late rows."""
    schema, path = "terminal_id string, event_date date, boxes binary, batch_id bigint", store.path("daily_boxes")
    rows = spark.read.schema(schema).parquet(path) if store_exists(spark, path) else spark.createDataFrame([], schema)
    return rows.drop("batch_id")


# KPI refresh and backfill ------------------------------------------------------

def refresh_kpi(spark: SparkSession, store: Store, name: str, source: DataFrame,
                as_of: str, now: str, lookback_days: int = 1) -> int:
    """Upsert ``source`` into KPI table ``name``, rewriting only the lookback dates.

    Returns the number of rows updated or inserted.  Reapplying the same
    source gives the same table, so a rerun repairs a half-finished refresh.
    """
    keys, values, date_col = KPI_TABLES[name]
    start = dt.date.fromisoformat(str(as_of)[:10]) - dt.timedelta(days=lookback_days)
    target = read(spark, store, name).where(F.col(date_col) >= F.lit(start.isoformat()).cast("date"))
    merged = upsert(target, source.select(*keys, *values), keys, values, now, changed="_changed")
    merged = _cut(merged)
    changed = merged.where(F.col("_changed")).count()
    write(merged.drop("_changed"), store, name)
    return int(changed)


def kpi_sources(clean_m: DataFrame, clean_s: DataFrame, clean_c: DataFrame,
                as_of: str) -> dict[str, DataFrame]:
    """Lookback rows of the three KPIs from clean rows of all days."""
    return {
        "throughput_daily": kpis.daily_throughput(clean_m, as_of),
        "on_time_daily": kpis.on_time_source(clean_s, clean_m, as_of),
        "clearance_daily": kpis.clearance_source(clean_c, clean_m, as_of),
    }


def backfill_throughput(spark: SparkSession, store: Store, clean_m: DataFrame, now: str) -> int:
    """Recount throughput for every day from all clean rows and replace the whole table."""
    full = kpis.daily_throughput(clean_m).withColumn(
        "last_updated_ts", F.lit(now).cast("timestamp_ntz"))
    full, obs = _counted(full, "backfill")
    full.select(*LAYER_TABLES["throughput_daily"][1].fieldNames()).write.mode("overwrite") \
        .option("partitionOverwriteMode", "static").partitionBy("event_date") \
        .parquet(store.path("throughput_daily"))
    return int(obs.get.get("rows", 0))


# Star schema ------------------------------------------------------------------

def build_star_schema(spark: SparkSession, store: Store, clean_m: DataFrame, clean_s: DataFrame,
                      clean_c: DataFrame) -> dict[str, int]:
    """Replace the three dimensions and the fact from one snapshot of clean rows."""
    outputs = {
        "dim_container": star.dim_container(clean_m),
        "dim_shipment": star.dim_shipment(clean_s),
        "dim_terminal": star.dim_terminal(clean_m),
        "fact_container_movement": star.build_fact(clean_m, clean_s, clean_c),
    }

    def one(item):
        name, df = item
        df, obs = _counted(df, name)
        write(df, store, name)
        return name, int(obs.get.get("rows", 0))
    with ThreadPoolExecutor(max_workers=len(outputs)) as pool:
        return dict(pool.map(one, outputs.items()))


def split_all(spark: SparkSession, store: Store, raw: dict[str, DataFrame], now: str) -> None:
    """Type and route given raw tables into the store's routed tables (one write each)."""
    def one(feed):
        routed = silver.SPLITTERS[feed.name](silver.TYPERS[feed.name](raw[feed.name], LINEAGE),
                                            now, LINEAGE)
        write(routed, store, f"routed_{feed.name}")
    _each_feed(one, list(S.FEEDS))


def build_star_schema_from_store(spark: SparkSession, store: Store) -> dict[str, int]:
    """The star schema from the clean rows as they are now; one frame per feed serves all four tables."""
    return build_star_schema(spark, store, *[clean_from_store(spark, store, feed) for feed in S.FEEDS])


def reprocess_history(spark: SparkSession, store: Store, now: str) -> DataFrame:
    """Empty every table below the raw feeds and rebuild them all from the whole raw history.

    The progress of all steps goes with the rows, so each raw row is typed and split
    once again and later incremental runs go on from there.  The KPI tables get every
    day, stamped with ``now``.  If it is stopped, it has to be repeated.  Returns the
    number of rows per table.
    """
    create_layer_tables(spark, store, replace=True, keep_raw=True)

    def rebuild(feed: S.Feed) -> dict[str, int]:
        typed = type_new_rows(spark, store, feed)
        clean, error = split_new_rows(spark, store, feed, now)
        return {f"typed_{feed.name}": typed, f"clean_{feed.name}": clean, f"error_{feed.name}": error}
    rows: dict[str, int] = {}
    for counts in _each_feed(rebuild, S.FEEDS):
        rows |= counts
    clean_m, clean_s, clean_c = (clean_from_store(spark, store, feed) for feed in S.FEEDS)
    rows |= build_star_schema(spark, store, clean_m, clean_s, clean_c)
    every_day = {
        "throughput_daily": kpis.daily_throughput(clean_m),
        "on_time_daily": kpis.on_time_performance(kpis.shipment_arrival_delay(clean_s, clean_m), None),
        "clearance_daily": kpis.clearance_metrics(kpis.customs_clearance_lag(clean_c, clean_m), None)}

    def replace(name: str) -> tuple[str, int]:
        import_table(spark, store, name, every_day[name].withColumn("last_updated_ts", F.lit(now).cast("timestamp_ntz")))
        return name, read(spark, store, name).count()
    rows |= dict(_each_feed(replace, list(every_day)))
    return spark.createDataFrame(list(rows.items()), "target string, row_count bigint")


# The whole incremental run ------------------------------------------------------

RUN_TARGETS = ("movement_feed", "shipment_feed", "customs_feed",
               "typed_movements", "typed_shipments", "typed_customs",
               "clean_movements", "clean_shipments", "clean_customs",
               "error_movements", "error_shipments", "error_customs",
               "throughput_daily", "on_time_daily", "clearance_daily")


def _each_feed(fn, feeds: Sequence[S.Feed]) -> list:
    """Run ``fn(feed)`` for the feeds concurrently; the three chains are independent,
    so their Spark jobs share the cluster instead of queueing behind each other."""
    with ThreadPoolExecutor(max_workers=max(1, len(feeds))) as pool:
        return list(pool.map(fn, feeds))


def run_once(spark: SparkSession, store: Store, lines: DataFrame, as_of: str | None = None,
             now: str | None = None, feeds: Sequence[S.Feed] = S.FEEDS, log: RunLog | None = None) -> DataFrame:
    """Load new files, type, split, then refresh the three KPI tables.

    Each step commits on its own and is recorded in the run history, so a
    failed step leaves earlier steps in place and a rerun resumes where the
    last one stopped.  Within a phase the feeds run concurrently; the KPIs
    start only after all three splits, since two of them join across feeds.
    ``now`` is the current time (UTC) and ``as_of`` its date unless given.
    Returns rows written per target.
    """
    now = now or f"{now_utc():%Y-%m-%d %H:%M:%S}"
    as_of = as_of or now[:10]
    log = log or RunLog(spark, store)
    written: dict[str, int] = {}

    def phase(step: str, items, target, work, summary):
        """Do ``work`` for all items at once; each records its own outcome as soon as it is known."""
        def one(item):
            started = now_utc()
            try:
                result = work(item)
            except Exception as exc:
                log.record(step, target(item), started, "FAILED", None, str(exc))
                raise
            log.record(step, target(item), started, "SUCCEEDED", *summary(result))
            return result
        try:
            return zip(items, _each_feed(one, items))
        finally:
            log.flush()

    for feed, (n, _) in phase(
            "load", list(feeds), lambda f: f.raw_table, lambda f: load_new_files(spark, store, lines, f),
            lambda r: (r[0], f"{r[1]} malformed files left out" if r[1] else None)):
        written[feed.raw_table] = n
    for feed, n in phase("type", list(feeds), lambda f: f"typed_{f.name}",
                         lambda f: type_new_rows(spark, store, f), lambda n: (n,)):
        written[f"typed_{feed.name}"] = n
    for feed, (clean, error) in phase("split", list(feeds), lambda f: f"routed_{f.name}",
                                      lambda f: split_new_rows(spark, store, f, now), lambda r: (sum(r),)):
        written[f"clean_{feed.name}"] = clean
        written[f"error_{feed.name}"] = error
    sources = kpi_sources(clean_from_store(spark, store, S.MOVEMENTS),
                          clean_from_store(spark, store, S.SHIPMENTS),
                          clean_from_store(spark, store, S.CUSTOMS), as_of)
    written |= phase("refresh", list(sources), lambda name: name,
                     lambda name: refresh_kpi(spark, store, name, sources[name], as_of, now), lambda n: (n,))
    rows = [(t, int(written.get(t, 0))) for t in RUN_TARGETS]
    return spark.createDataFrame(rows, "target string, rows_written bigint")
