"""Session construction and shared storage locations."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution (coalescing, skew-join
# splitting) and partition sizes that keep tasks bounded at any input size.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}

OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def build_session(master: str | None = None, app: str = "harborlake",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = (SparkSession.builder.appName(app).config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job state.

    Taken from the session (``spark.checkpoint.dir``).  A local session that names
    none gets a fresh temporary folder; on a cluster the setting is required,
    because executors do not see each other's disks.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
            "spark.checkpoint.dir", None)
        if not current:
            if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            current = tempfile.mkdtemp(prefix="harborlake-")
        sc.setCheckpointDir(current)
        current = sc.getCheckpointDir()
    # The context keeps its checkpoints in a per-application folder below the
    # configured one; job folders go there too.
    return current.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A new, empty folder below the shared folder for one job run."""
    base = shared_dir(spark)
    path = f"{base}/{name}-{uuid.uuid4().hex[:12]}"
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)
    return path


def write_routes_unsorted(spark: SparkSession) -> None:
    """Let a task keep a file open for each of a few partition values, instead of sorting its rows by them first.

    Such a sort holds all rows of a task in memory.  Writes with more values still sort; a
    number of open files that the session sets itself stays.
    """
    if spark.conf.get(OPEN_FILES) == "0":
        spark.conf.set(OPEN_FILES, "4")


def kept(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once: written to a new folder of the shared folder and read back."""
    path = new_run_dir(df.sparkSession, name) + "/data"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
