"""Continuous jobs over append-only Parquet folders.

* ``start_split`` types and routes raw rows of one feed.  Its file sink
  partitions by route, so the clean and error rows of a micro-batch commit in
  one entry of the sink's metadata log, exactly once across restarts.
* ``start_terminal_throughput`` keeps per-terminal, per-day counts in the
  state store (no watermark, so a late row is never dropped; the key space is
  terminals x days).  Each micro-batch's updated counts go to a partition
  named by the batch id with a dynamic overwrite, so a replayed batch rewrites
  the same rows; the current count of a key is the one of its latest batch.
* ``start_clearance_alerts`` joins each micro-batch of clean customs rows with
  the clean movements as they stand (the as-of join of the batch KPI) and
  writes the delayed decisions the same idempotent way.
* ``start_positions`` keeps the latest place of every box in the state store.  It
  takes maxima only, so the order of rows, their split into batches and repeated
  batches change nothing.

All take the checkpoint folder as an argument; use one below the session's
shared folder so a restarted query on any machine resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from harborlake import schemas as S
from harborlake.operators import kpis, silver
from harborlake.session import write_routes_unsorted
from harborlake.sources.tables import LAYER_TABLES, file_stream

LINEAGE = ("file_name", "landed_at")


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or "2 minutes")


def raw_stream(spark: SparkSession, folder: str, feed: S.Feed,
               max_files_per_trigger: int | None = None) -> DataFrame:
    # The recursive lookup also takes a single file for a folder.
    reader = file_stream(spark).schema(feed.raw_schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def routed_stream(spark: SparkSession, folder: str, feed: S.Feed, route: str | None = "clean",
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows of one route (None: of all) from a routed folder written by a split stream."""
    reader = file_stream(spark).schema(LAYER_TABLES[f"routed_{feed.name}"][1])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    rows = reader.parquet(folder)
    return rows if route is None else rows.where(F.col("route") == route)


def start_split(spark: SparkSession, raw_folder: str, out_folder: str, checkpoint: str, now: str,
                feed: S.Feed = S.MOVEMENTS, max_files_per_trigger: int | None = None,
                available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    write_routes_unsorted(spark)
    raw = raw_stream(spark, raw_folder, feed, max_files_per_trigger)
    routed = silver.SPLITTERS[feed.name](silver.TYPERS[feed.name](raw, LINEAGE), now, LINEAGE)
    writer = (routed.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).partitionBy("route"))
    return _trigger(writer, available_now, interval).start(out_folder)


def read_routed(spark: SparkSession, out_folder: str, feed: S.Feed = S.MOVEMENTS) -> DataFrame:
    """Committed rows of a split stream's output (its metadata log decides which)."""
    schema = LAYER_TABLES[f"routed_{feed.name}"][1]
    return spark.read.schema(schema).parquet(out_folder).select(*schema.fieldNames())


def _per_batch_writer(out_folder: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id")
         .parquet(out_folder))
    return write


def start_terminal_throughput(clean_movements: DataFrame, out_folder: str, checkpoint: str,
                              available_now: bool = True,
                              interval: str | None = None) -> StreamingQuery:
    counts = (clean_movements
              .groupBy("terminal_id", F.to_date("arrival_time").alias("event_date"))
              .agg(F.count(F.lit(1)).alias("container_count")))
    writer = (counts.writeStream.outputMode("update").foreachBatch(_per_batch_writer(out_folder))
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, interval).start()


def current_throughput(spark: SparkSession, out_folder: str) -> DataFrame:
    """Latest count per (terminal, day) from the throughput stream's output."""
    df = spark.read.schema("terminal_id string, event_date date, container_count bigint, "
                           "batch_id bigint").parquet(out_folder)
    return (df.groupBy("terminal_id", "event_date")
            .agg(F.max_by("container_count", "batch_id").alias("container_count")))


ALERT_COLUMNS = ("container_id", "clearance_status", "clearance_time", "arrival_time",
                 "clearance_hours")


def start_clearance_alerts(clean_customs: DataFrame, clean_movements: DataFrame, out_folder: str,
                           checkpoint: str, available_now: bool = True,
                           interval: str | None = None) -> StreamingQuery:
    sink = _per_batch_writer(out_folder)

    def alerts(batch: DataFrame, batch_id: int) -> None:
        decisions = batch.drop(*LINEAGE, "route", "error_reason", "error_logged_time")
        # Only the arrivals of boxes decided in this batch take part in the as-of join.
        boxes = decisions.select("container_id").distinct()
        arrivals = clean_movements.join(boxes, "container_id", "left_semi")
        lag = kpis.customs_clearance_lag(decisions, arrivals)
        sink(lag.where(F.col("delayed")).select(*ALERT_COLUMNS), batch_id)

    writer = (clean_customs.writeStream.foreachBatch(alerts)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, interval).start()


def read_alerts(spark: SparkSession, out_folder: str) -> DataFrame:
    return spark.read.schema(
        "container_id string, clearance_status string, clearance_time timestamp_ntz, "
        "arrival_time timestamp_ntz, clearance_hours bigint, batch_id bigint"
    ).parquet(out_folder).select(*ALERT_COLUMNS)


def start_positions(routed_movements: DataFrame, out_folder: str, checkpoint: str,
                    available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Keep each box's latest place from clean rows and those of boxes that have not left.

    All other rows only tell how far the feed has come.
    """
    placed = (F.col("route") == "clean") | (F.col("error_reason") == "INVALID_DEPARTURE_TIME")
    places = routed_movements.groupBy("container_id").agg(
        F.max(F.when(placed, F.struct("arrival_time", "departure_time", "terminal_id"))).alias("place"),
        F.max(F.when(placed, F.col("landed_at"))).alias("last_report"), F.max("landed_at").alias("heard"))
    writer = (places.writeStream.outputMode("update").foreachBatch(_per_batch_writer(out_folder))
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, interval).start()


def current_positions(spark: SparkSession, out_folder: str, silent_days: int = 14) -> DataFrame:
    """The board of boxes: LEFT, PRESENT, or SILENT when the feed has gone on for ``silent_days`` without them.

    Silence is read off the newest row of the whole feed, so a box needs no row of its own to fall silent.
    """
    changes = spark.read.schema(
        "container_id string, place struct<arrival_time timestamp_ntz, departure_time timestamp_ntz, terminal_id string>, "
        "last_report timestamp_ntz, heard timestamp_ntz").parquet(out_folder)
    boxes = changes.groupBy("container_id").agg(F.max("place").alias("place"), F.max("last_report").alias("last_report"))
    silent = F.col("last_report") < F.timestamp_add("DAY", F.lit(-silent_days), F.col("newest"))
    return (boxes.where("place is not null").join(F.broadcast(changes.agg(F.max("heard").alias("newest"))))
            .select("container_id", "place.terminal_id", "place.arrival_time", "place.departure_time", "last_report",
                    F.when(F.col("place.departure_time").isNotNull(), "LEFT").when(silent, "SILENT")
                    .otherwise("PRESENT").alias("state")))
