"""Parquet-backed layer tables.

A store is one root folder with ``bronze``, ``silver`` and ``gold`` below it.
Each table is a Parquet dataset read with its declared schema, so an empty or
missing table still has the right columns.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamReader

from harborlake import schemas as S


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def file_stream(spark: SparkSession) -> DataStreamReader:
    """A stream reader for files of any age.

    By default the file source passes over files a week older than the newest
    one, which loses restored files and those copied with their old dates.
    """
    return spark.readStream.option("maxFileAge", "36500d")


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Give a folder another name in one step."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(source).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.rename(path(source), path(target)):
        raise OSError(f"cannot move {source} to {target}")


RESETS = "reset string"
LOADED_FILES = "file_name string, landed_at timestamp_ntz, row_count bigint, paths array<string>, batch_id bigint"

# Every table of the store: layer, name and declared schema.
LAYER_TABLES: dict[str, tuple[str, T.StructType]] = {
    "movement_feed": ("bronze", S.MOVEMENT_RAW),
    "shipment_feed": ("bronze", S.SHIPMENT_RAW),
    "customs_feed": ("bronze", S.CUSTOMS_RAW),
    # Typed rows keep the lineage of their raw row (file and landing time).
    "typed_movements": ("silver", S.struct(*[(f.name, f.dataType) for f in S.MOVEMENT_TYPED.fields], *S.LINEAGE)),
    "typed_shipments": ("silver", S.struct(*[(f.name, f.dataType) for f in S.SHIPMENT_TYPED.fields], *S.LINEAGE)),
    "typed_customs": ("silver", S.struct(*[(f.name, f.dataType) for f in S.CUSTOMS_TYPED.fields], *S.LINEAGE)),
    # Clean and error rows of a feed live in one dataset partitioned by route,
    # so both outputs of a split commit in one write.
    "routed_movements": ("silver", S.struct(*[(f.name, f.dataType) for f in S.routed(S.MOVEMENT_TYPED).fields], *S.LINEAGE)),
    "routed_shipments": ("silver", S.struct(*[(f.name, f.dataType) for f in S.routed(S.SHIPMENT_TYPED).fields], *S.LINEAGE)),
    "routed_customs": ("silver", S.struct(*[(f.name, f.dataType) for f in S.routed(S.CUSTOMS_TYPED).fields], *S.LINEAGE)),
    # What became of quarantined rows after repairs to their raw text; it takes the place of their error rows.
    "repaired_movements": ("silver", S.repaired(S.MOVEMENT_TYPED)),
    "repaired_shipments": ("silver", S.repaired(S.SHIPMENT_TYPED)),
    "repaired_customs": ("silver", S.repaired(S.CUSTOMS_TYPED)),
    "dim_container": ("gold", S.DIM_CONTAINER),
    "dim_shipment": ("gold", S.DIM_SHIPMENT),
    "dim_terminal": ("gold", S.DIM_TERMINAL),
    "fact_container_movement": ("gold", S.FACT),
    "throughput_daily": ("gold", S.THROUGHPUT_DAILY),
    "on_time_daily": ("gold", S.ON_TIME_DAILY),
    "clearance_daily": ("gold", S.CLEARANCE_DAILY),
}


@dataclass(frozen=True)
class Store:
    """Locations of the layer tables below one root folder.

    ``given`` may name a folder of raw tables kept elsewhere: the store reads them
    in place, together with the rows it loads itself, and never writes there.
    """

    root: str
    given: str | None = None

    def path(self, name: str) -> str:
        layer = LAYER_TABLES[name][0] if name in LAYER_TABLES else "state"
        return f"{self.root.rstrip('/')}/{layer}/{name}.parquet"

    def schema(self, name: str) -> T.StructType:
        return LAYER_TABLES[name][1]

    def _places(self, spark: SparkSession, name: str) -> list[str]:
        given = [f"{self.given.rstrip('/')}/{name}.parquet"] if self.given and self._raw(name) else []
        return [path for path in [*given, self.path(name)] if exists(spark, path)]

    @staticmethod
    def _raw(name: str) -> bool:
        """Raw tables hold a folder per load."""
        return LAYER_TABLES[name][0] == "bronze"

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """The table's rows, or an empty frame with its schema when never written."""
        places = self._places(spark, name)
        if not places:
            return spark.createDataFrame([], self.schema(name))
        return (spark.read.schema(self.schema(name)).option("recursiveFileLookup", self._raw(name))
                .parquet(*places))

    def stream(self, spark: SparkSession, name: str) -> DataFrame | None:
        """The table as a stream of the files that keep coming in; None before its first."""
        if self.given and self._raw(name) and not self.exists(spark, name):
            # A stream keeps its number of folders from its first run on.
            spark.createDataFrame([], self.schema(name)).write.parquet(self.path(name))
        parts = [file_stream(spark).schema(self.schema(name)).option("recursiveFileLookup", self._raw(name))
                 .parquet(path) for path in self._places(spark, name)]
        return reduce(DataFrame.unionByName, parts) if parts else None

    def exists(self, spark: SparkSession, name: str) -> bool:
        return exists(spark, self.path(name))

    def checkpoint(self, spark: SparkSession, step: str) -> str:
        """Checkpoint folder of one incremental step (its progress and offsets).

        Every reset of the store starts new ones, so no step goes on from
        progress made over rows that are gone.
        """
        resets = self.path("resets")
        made = spark.read.schema(RESETS).parquet(resets).count() if exists(spark, resets) else 0
        return f"{self.root.rstrip('/')}/_checkpoints/{f'{made}/' if made else ''}{step}"


def create_layer_tables(spark: SparkSession, store: Store, replace: bool = False,
                        names: list[str] | None = None, keep_raw: bool = False) -> DataFrame:
    """Create the declared tables of ``store``; with ``replace`` reset the whole store.

    Idempotent: an existing table is left as it is unless ``replace`` is set.  A
    reset empties every table together with the index of loaded files and the
    progress of all steps, so the next run starts as the first one did; only the
    run history stays, and the raw feeds with ``keep_raw``.  If it is stopped half-way, it has to be repeated.
    Returns one row per table: name, layer, path, column list and whether it
    was created by this call.
    """
    if replace and names:
        raise ValueError("a reset covers the whole store; its tables depend on each other")
    if replace:
        for feed in S.FEEDS:
            for index in (store.path(f"{kind}_{feed.name}") for kind in ("loaded", "files_typed", "files_routed")):
                if exists(spark, index):
                    spark.createDataFrame([], LOADED_FILES).write.mode("overwrite") \
                        .option("partitionOverwriteMode", "static").parquet(index)
        spark.range(1).selectExpr("uuid() as reset").write.mode("append").parquet(store.path("resets"))
    rows = []
    for name in names or list(LAYER_TABLES):
        layer, schema = LAYER_TABLES[name]
        made = False
        if (replace and not (keep_raw and layer == "bronze")) or not store.exists(spark, name):
            empty = spark.createDataFrame([], schema)
            writer = empty.write.mode("overwrite").option("partitionOverwriteMode", "static")
            if "route" in schema.fieldNames():
                writer = writer.partitionBy("route")
            writer.parquet(store.path(name))
            made = True
        rows.append((name, layer, store.path(name), ", ".join(f.name for f in schema.fields), made))
    return spark.createDataFrame(
        rows, "table_name string, layer string, path string, columns string, created boolean")
