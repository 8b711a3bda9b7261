"""Landing folders of CSV files read with Spark's own CSV source.

The feeds' format: comma-separated, one header line per file, optional
double quotes with doubled quotes inside, blank lines skipped, and the
tokens NULL, null and the empty string meaning NULL.  Records are read by
position into all-text columns (``multiLine`` so quoted newlines and the
field count are always checked, ``FAILFAST`` so a malformed file fails the
load instead of loading partly).  A feed takes the files whose whole base
name matches its pattern, selected through the ``_metadata`` column before
any file of another feed is parsed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from harborlake import schemas as S
from harborlake.functions import nullify
from harborlake.sources.landing import whole_name
from harborlake.sources.tables import file_stream

CSV_OPTIONS = {"header": "true", "sep": ",", "quote": '"', "escape": '"',
               "multiLine": "true", "mode": "FAILFAST", "nullValue": "",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
               "recursiveFileLookup": "true"}


def _text_schema(feed: S.Feed) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in feed.columns])


def _with_lineage(df: DataFrame, feed: S.Feed) -> DataFrame:
    name = F.col("_metadata.file_name")
    return (df.where(name.rlike(whole_name(feed.pattern)))
            .select(*[nullify(F.col(c)).alias(c) for c in feed.columns],
                    name.alias("file_name"),
                    F.col("_metadata.file_modification_time").cast("timestamp_ntz")
                    .alias("landed_at")))


def read_csv(spark: SparkSession, landing: str, feed: S.Feed) -> DataFrame:
    """Raw rows of every file of ``feed`` in the landing folder, with file name and time.

    ``landed_at`` is the file's modification time as a zone-less timestamp in
    the session time zone.
    """
    reader = spark.read.schema(_text_schema(feed))
    for k, v in CSV_OPTIONS.items():
        reader = reader.option(k, v)
    return _with_lineage(reader.csv(landing), feed)


def list_landing_files(spark: SparkSession, landing: str, with_checksum: bool = False) -> DataFrame:
    """Every file in the landing folder: name, feed, size, modification time
    and optionally an MD5 checksum of its bytes (only then is content read)."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(landing))
    name = F.element_at(F.split(F.col("path"), "/"), -1)
    feed = None
    for f in S.FEEDS:
        hit = name.rlike(whole_name(f.pattern))
        feed = F.when(hit, F.lit(f.name)) if feed is None else feed.when(hit, F.lit(f.name))
    cols = [name.alias("file_name"), feed.alias("feed"), F.col("length").alias("size_bytes"),
            F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"), "path"]
    if with_checksum:
        cols.append(F.md5("content").alias("md5"))
    return files.select(*cols)


def start_csv_ingest(spark: SparkSession, landing: str, feed: S.Feed, raw_table: str,
                     checkpoint: str, available_now: bool = True,
                     interval: str | None = None) -> StreamingQuery:
    """Append each newly landed file of ``feed`` to the raw table, once.

    The file source's log remembers which files were taken, so reruns and
    restarts load nothing twice; a malformed file fails its micro-batch, nothing
    of it becomes visible, and the next run retries it.  Files are tracked by
    path, so a corrected file must land under a new name.
    """
    reader = file_stream(spark).schema(_text_schema(feed))
    for k, v in CSV_OPTIONS.items():
        reader = reader.option(k, v)
    rows = _with_lineage(reader.csv(landing), feed)
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=interval or "2 minutes")
    return writer.start(raw_table)
