"""Clean movements stored so that looking up one box, or one day, opens few files.

The copy is a grid: boxes are cut into ranges of about equal row counts, and each range
into spans of arrival days, so a file holds one range of boxes over one span of days.  A
range that a very frequent box makes large gets more spans.  An index with the smallest
and largest box and day of every file names the files that a lookup has to open.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from harborlake import schemas as S
from harborlake.session import shared_dir

ROWS_PER_FILE = 1_000_000
# Files of a table of at least 100,000 rows; smaller ones get a file per 5,000 rows.
LEAST_FILES = 20
LOOKUPS = {"container_id": F.col, "arrival_date": lambda _: F.to_date("arrival_time")}


def _rows_before(values: DataFrame, size: str) -> DataFrame:
    """Adds ``before``, the sum of ``size`` over all smaller values of the unique column ``value``.

    Every task sorts one range of values; only the ranges' sums, a row per task, meet in one.
    """
    shared_dir(values.sparkSession)
    parts = values.repartitionByRange("value").withColumn("part", F.spark_partition_id()).checkpoint()
    sums = parts.groupBy("part").agg(F.sum(size).alias("rows"))
    earlier = sums.select("part", (F.sum("rows").over(Window.orderBy("part")) - F.col("rows")).alias("earlier"))
    within = Window.partitionBy("part").orderBy("value")
    return (parts.join(earlier, "part")
            .withColumn("before", F.col("earlier") + F.sum(size).over(within) - F.col(size))
            .drop("part", "earlier"))


def write_grid(clean_movements: DataFrame, folder: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write the copy to ``folder``/data and its file index to ``folder``/index.

    No more files are made than the square of the number of days: beyond that, each further
    file would only hold part of a day and make the lookup of a day dearer.
    """
    spark, day = clean_movements.sparkSession, F.to_date("arrival_time")
    boxes = _rows_before(clean_movements.groupBy(F.col("container_id").alias("value"))
                         .agg(F.count(F.lit(1)).alias("n")), "n")
    total = boxes.agg(F.sum("n")).first()[0] or 0
    days = clean_movements.select(day).distinct().count()
    files = max(1, min(max(math.ceil(total / rows_per_file), min(LEAST_FILES, total // 5000)), days * days))
    # The first box of each range: at most as many as days.
    place = F.floor(F.col("before") * math.ceil(math.sqrt(files)) / F.lit(max(total, 1)))
    starts = [r.first for r in boxes.groupBy(place.alias("range")).agg(F.min("value").alias("first")).collect()]
    bounds = F.array(*[F.lit(s) for s in sorted(starts)]).cast("array<string>")
    rows = clean_movements.withColumn("box_range", F.size(F.filter(bounds, lambda b: b <= F.col("container_id"))))
    counts = rows.groupBy("box_range", day.alias("day")).agg(F.count(F.lit(1)).alias("n"))
    in_range = Window.partitionBy("box_range")
    spans = counts.select("box_range", "day", "n", F.sum("n").over(in_range).alias("range_rows"),
                          (F.sum("n").over(in_range.orderBy("day")) - F.col("n")).alias("before"))
    # A day cut by the end of a file is dealt by a hash of its rows, the same in every attempt.
    share = F.pmod(F.xxhash64(*clean_movements.columns), F.lit(1 << 20)) / F.lit(float(1 << 20))
    pieces = F.ceil(F.col("range_rows") * files / F.lit(max(total, 1)))
    placed = (rows.withColumn("day", day).join(spans, ["box_range", "day"])
              .withColumn("day_span", F.floor(pieces * (F.col("before") + F.col("n") * share) / F.col("range_rows")))
              .select(*clean_movements.columns, "box_range", "day_span"))
    (placed.repartition(files, "box_range", "day_span").write.partitionBy("box_range", "day_span")
     .parquet(f"{folder}/data"))
    stored = spark.read.schema(clean_movements.schema).parquet(f"{folder}/data")
    stats = [f(LOOKUPS[name](name)).alias(f"{end}_{name}") for name in LOOKUPS for end, f in (("least", F.min), ("most", F.max))]
    (stored.groupBy(F.col("_metadata.file_path").alias("path")).agg(F.count(F.lit(1)).alias("row_count"), *stats)
     .coalesce(1).write.parquet(f"{folder}/index"))


def stored_rows(spark: SparkSession, folder: str) -> DataFrame:
    """All rows of the copy."""
    return spark.read.schema(S.MOVEMENT_TYPED).parquet(f"{folder}/data").select(*S.MOVEMENT_TYPED.fieldNames())


def look_up(spark: SparkSession, folder: str, container_id: str | None = None,
            arrival_date: dt.date | None = None) -> DataFrame:
    """The stored rows of one box, of one day, or of one box on one day; other files stay closed."""
    wanted = {k: v for k, v in (("container_id", container_id), ("arrival_date", arrival_date)) if v is not None}
    index = spark.read.parquet(f"{folder}/index")
    for name, value in wanted.items():
        index = index.where(F.lit(value).between(F.col(f"least_{name}"), F.col(f"most_{name}")))
    paths = [r.path for r in index.select("path").collect()]
    found = spark.read.schema(S.MOVEMENT_TYPED).parquet(*paths) if paths else spark.createDataFrame([], S.MOVEMENT_TYPED)
    for name, value in wanted.items():
        found = found.where(LOOKUPS[name](name) == F.lit(value))
    return found


def lookup_cost(spark: SparkSession, folder: str, lookup: str) -> DataFrame:
    """One row: rows, different values and files of the copy, and the mean number of files a lookup opens.

    A file is opened for every value from its smallest to its largest, so the places of
    those two among all values give its share without comparing values with files.
    """
    index = spark.read.parquet(f"{folder}/index")
    values = stored_rows(spark, folder).select(LOOKUPS[lookup](lookup).alias("value")).distinct().withColumn("one", F.lit(1))
    places = _rows_before(values, "one")
    ends = index.select(F.explode(F.array(F.struct(F.col(f"least_{lookup}").alias("value"), F.lit(-1).alias("sign")),
                                          F.struct(F.col(f"most_{lookup}").alias("value"), F.lit(1).alias("sign")))).alias("end"))
    opened = ends.select("end.*").join(places, "value").agg(F.sum(F.col("sign") * F.col("before")).alias("steps"))
    sizes = index.agg(F.coalesce(F.sum("row_count"), F.lit(0)).alias("row_count"), F.count(F.lit(1)).alias("files"))
    distinct = places.agg(F.count(F.lit(1)).alias("distinct_values"))
    return sizes.join(distinct).join(opened).select(
        F.lit(lookup).alias("lookup"), "row_count", "distinct_values", "files",
        F.when(F.col("distinct_values") > 0, (F.col("steps") + F.col("files")) / F.col("distinct_values").cast("double"))
        .alias("mean_files_read"))
