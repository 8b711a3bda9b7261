"""Data-quality reports over the raw feeds and their routing.

All reports are grouped aggregates keyed by file or landing day.  Exact file
content comparison uses an order-free multiset fingerprint per file (row count
plus two independent 64-bit row-hash sums), so finding resent files needs one
aggregate per file instead of comparing files pairwise.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harborlake.functions import timestamp_literal
from harborlake.functions.scalar import whole_hours

# Separator and NULL marker of the row fingerprint text (unit separator, \N).
UNIT_SEPARATOR = "\u001f"
NULL_MARK = "\\N"


def _feed_rows(named: Iterable[tuple[str, DataFrame]], build) -> DataFrame:
    out = None
    for feed, df in named:
        part = build(feed, df)
        out = part if out is None else out.unionByName(part)
    return out


def duplicate_feed_rows(raw_feeds: Sequence[tuple[str, DataFrame, Sequence[str]]]) -> DataFrame:
    """Rows occurring more than once within one loaded file, per feed.

    ``raw_feeds`` holds (feed name, raw table, business columns in order).
    """
    def build(feed, df, cols):
        grouped = df.groupBy("file_name", *cols).agg(F.count(F.lit(1)).alias("copies"))
        text = F.concat_ws(UNIT_SEPARATOR, *[F.coalesce(F.col(c), F.lit(NULL_MARK)) for c in cols])
        return grouped.where(F.col("copies") > 1).select(
            F.lit(feed).alias("feed"), "file_name", F.col(cols[0]).alias("first_key"),
            text.alias("row_text"), "copies")
    out = None
    for feed, df, cols in raw_feeds:
        part = build(feed, df, list(cols))
        out = part if out is None else out.unionByName(part)
    return out


def _row_hash(cols: Sequence[str], salt: str) -> F.Column:
    # Each value is hashed with its NULL flag, so (a, NULL) and (NULL, a) differ.
    parts = [F.lit(salt)]
    for c in cols:
        parts += [F.col(c), F.col(c).isNull()]
    return F.xxhash64(*parts).cast("decimal(20,0)")


def resent_file_detection(raw_feeds: Sequence[tuple[str, DataFrame, Sequence[str]]]) -> DataFrame:
    """Files whose multiset of rows equals that of an earlier landed file of the same feed.

    Each file gets an order-free fingerprint (row count and two independent
    64-bit hash sums over its rows, NULL flags included) in one aggregate;
    files with equal fingerprints are candidate twins of the earliest such
    file.  Candidates are then confirmed exactly: the per-row copy counts of
    the file and its original must agree on every distinct row, which only
    touches the rows of candidate files.
    """
    out = None
    for feed, df, cols in raw_feeds:
        cols = list(cols)
        prints = df.groupBy("file_name").agg(
            F.min("landed_at").alias("landed_at"),
            F.count(F.lit(1)).alias("row_count"),
            F.sum(_row_hash(cols, "a")).alias("h1"),
            F.sum(_row_hash(cols, "b")).alias("h2"))
        w = Window.partitionBy("row_count", "h1", "h2").orderBy("landed_at", "file_name")
        pairs = (prints.withColumn("original_file", F.first("file_name").over(w))
                 .withColumn("_n", F.row_number().over(w))
                 .where(F.col("_n") > 1)
                 .select("file_name", "original_file", "row_count"))
        involved = (pairs.select("file_name")
                    .unionByName(pairs.select(F.col("original_file").alias("file_name"))).distinct())
        copies = (df.join(involved, "file_name", "left_semi")
                  .groupBy("file_name", *cols).agg(F.count(F.lit(1)).alias("_k")))
        mine = pairs.join(copies, "file_name")
        theirs = copies.withColumnRenamed("file_name", "original_file") \
            .withColumnRenamed("_k", "_k_original")
        # Equal totals: every row of the file must match a row of the original
        # with the same copy count.
        cond = (mine.original_file == theirs.original_file)
        for c in cols:
            cond = cond & mine[c].eqNullSafe(theirs[c])
        checked = (mine.join(theirs, cond, "left")
                   .groupBy(mine.file_name, mine.original_file, mine.row_count)
                   .agg(F.bool_and(F.coalesce(F.col("_k") == F.col("_k_original"), F.lit(False)))
                        .alias("_same"))
                   .where(F.col("_same")))
        part = checked.select(F.lit(feed).alias("feed"), "file_name", "original_file", "row_count")
        out = part if out is None else out.unionByName(part)
    return out


def file_quality_report(routed_feeds: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Per feed and loaded file: total, clean and error rows and the most common reason."""
    def build(feed, routed):
        per_reason = routed.groupBy("file_name", "error_reason").agg(
            F.count(F.lit(1)).alias("n"), F.min("landed_at").alias("landed_at"))
        is_err = F.col("error_reason").isNotNull()
        agg = per_reason.groupBy("file_name").agg(
            F.min("landed_at").alias("landed_at"),
            F.sum("n").alias("total_rows"),
            F.sum(F.when(is_err, F.col("n")).otherwise(0)).alias("error_rows"),
            F.min(F.when(is_err, F.struct((-F.col("n")).alias("neg"),
                                          F.col("error_reason").alias("r")))).alias("top"))
        return agg.select(
            F.lit(feed).alias("feed"), "file_name", "landed_at",
            F.col("total_rows").cast("long").alias("total_rows"),
            (F.col("total_rows") - F.col("error_rows")).cast("long").alias("clean_rows"),
            F.col("error_rows").cast("long").alias("error_rows"),
            F.col("top.r").alias("top_reason"))
    return _feed_rows(routed_feeds, build)


def validation_error_summary(routed_feeds: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Quarantined rows per feed, landing day and reason, next to the day's total."""
    def build(feed, routed):
        per = routed.groupBy(F.to_date("landed_at").alias("landing_date"), "error_reason").agg(
            F.count(F.lit(1)).alias("n"))
        day = Window.partitionBy("landing_date")
        return (per.withColumn("total_rows", F.sum("n").over(day))
                .where(F.col("error_reason").isNotNull())
                .select(F.lit(feed).alias("feed"), "landing_date", "error_reason",
                        F.col("n").alias("error_rows"), F.col("total_rows").cast("long"),
                        (F.col("n") / F.col("total_rows")).alias("error_share")))
    return _feed_rows(routed_feeds, build)


def late_landed_rows(typed_movements_landed: DataFrame, threshold_hours: int = 48) -> DataFrame:
    """Rows landing more than ``threshold_hours`` after the move ended, per terminal and day."""
    end = F.coalesce(F.col("departure_time"), F.col("arrival_time"))
    m = typed_movements_landed.where(end.isNotNull()).select(
        "terminal_id", F.to_date("arrival_time").alias("arrival_date"),
        (F.col("landed_at") > F.timestamp_add("HOUR", F.lit(threshold_hours), end)).alias("late"),
        whole_hours(end, F.col("landed_at")).alias("lag"))
    agg = m.groupBy("terminal_id", "arrival_date").agg(
        F.count_if("late").alias("late_rows"),
        F.max(F.when(F.col("late"), F.col("lag"))).cast("long").alias("max_lag_hours"),
        F.count(F.lit(1)).alias("total_rows"))
    return agg.where(F.col("late_rows") > 0)


def late_data_refresh(clean_movements_landed: DataFrame, lookback_days: int = 1) -> DataFrame:
    """Late clean rows per terminal and arrival day: still counted by a refresh at
    landing time, or frozen out of their day's KPI."""
    day = F.to_date("arrival_time")
    late = clean_movements_landed.where(
        F.col("landed_at") >= F.date_add(day, 1).cast("timestamp_ntz"))
    counted = F.col("arrival_time") >= F.date_sub(F.to_date("landed_at"), lookback_days).cast(
        "timestamp_ntz")
    agg = late.groupBy("terminal_id", day.alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("late_rows"), F.count_if(counted).alias("counted_rows"))
    return agg.withColumn("frozen_rows", F.col("late_rows") - F.col("counted_rows"))


def throughput_reconciliation(stored: DataFrame, recount: DataFrame) -> DataFrame:
    """Keys where stored daily throughput and a full recount differ (missing side = 0)."""
    s = stored.groupBy("terminal_id", "event_date").agg(
        F.sum("container_count").alias("stored_count"))
    s = s.select(F.col("terminal_id").alias("s_t"), F.col("event_date").alias("s_d"), "stored_count")
    r = recount.select(F.col("terminal_id").alias("r_t"), F.col("event_date").alias("r_d"),
                       F.col("container_count").alias("recount"))
    j = s.join(r, s.s_t.eqNullSafe(r.r_t) & (s.s_d == r.r_d), "full")
    stored_c = F.coalesce(F.col("stored_count"), F.lit(0)).cast("long")
    recount_c = F.coalesce(F.col("recount"), F.lit(0)).cast("long")
    both = F.col("s_d").isNotNull()
    return (j.select(F.when(both, F.col("s_t")).otherwise(F.col("r_t")).alias("terminal_id"),
                     F.coalesce("s_d", "r_d").alias("event_date"),
                     stored_c.alias("stored_count"), recount_c.alias("recount"),
                     (recount_c - stored_c).alias("difference"))
            .where(F.col("difference") != 0))
