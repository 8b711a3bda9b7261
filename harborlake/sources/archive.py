"""Raw feeds as an archive of compressed CSV files, and raw tables filled from one.

Every value is written in double quotes with inner quotes doubled, so commas,
blanks, backslashes and line breaks come back as they were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from harborlake.functions import nullify

FORMAT = {"header": "true", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
          "ignoreTrailingWhiteSpace": "false", "encoding": "UTF-8"}
# Files with line breaks inside values can't be split for reading, so each one stays small.
ROWS_PER_FILE = 500_000
LINEAGE = {"file_name": T.StringType(), "landed_at": T.TimestampNTZType()}


def write_archive(feed: DataFrame, folder: str) -> None:
    """Write a raw feed to CSV files, packed with gzip, in ``folder``, which must not exist yet."""
    text = feed.select([F.col(c).cast("string").alias(c) for c in feed.columns])
    (text.write.options(**FORMAT, quoteAll="true", compression="gzip", maxRecordsPerFile=str(ROWS_PER_FILE)).csv(folder))


def read_archive(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    """The archived rows, with null tokens as NULL in all columns but file name and landing time."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    rows = spark.read.schema(schema).options(**FORMAT, multiLine="true", mode="FAILFAST", enforceSchema="false").csv(folder)
    return rows.select([F.col(c).cast(LINEAGE[c]).alias(c) if c in LINEAGE else nullify(F.col(c)).alias(c)
                        for c in columns])


def restore_table(spark: SparkSession, archive: str, columns: list[str], table: str) -> DataFrame:
    """Fill the raw table at ``table`` from the archive alone; doing it again gives the same table."""
    read_archive(spark, archive, columns).write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(table)
    return spark.read.parquet(table)
