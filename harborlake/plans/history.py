"""Audit log of job steps: one row per step run, appended to the store."""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harborlake.functions import timestamp_literal
from harborlake.sources.tables import Store, exists

HISTORY_SCHEMA = ("run_id string, step string, target string, started_at timestamp_ntz, "
                  "ended_at timestamp_ntz, state string, rows_written bigint, message string")


def _utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


@dataclass
class RunLog:
    """Collects the steps of one run and appends them to ``state/run_history``."""

    spark: SparkSession
    store: Store
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex[:12])

    pending: list = field(default_factory=list)

    def record(self, step: str, target: str, started: dt.datetime, state: str,
               rows: int | None, message: str | None = None) -> None:
        """Note one step run; ``flush`` appends the noted steps in one small write."""
        self.pending.append((self.run_id, step, target, started, _utc_now(), state, rows, message))

    def flush(self) -> None:
        if not self.pending:
            return
        df = self.spark.createDataFrame(self.pending, HISTORY_SCHEMA)
        df.coalesce(1).write.mode("append").parquet(self.store.path("run_history"))
        self.pending = []


def run_history(spark: SparkSession, store: Store, step: str | None = None,
                since: str | None = None) -> DataFrame:
    """Logged step runs, optionally for one step and from a start time onward."""
    path = store.path("run_history")
    if not exists(spark, path):
        return spark.createDataFrame([], HISTORY_SCHEMA)
    df = spark.read.schema(HISTORY_SCHEMA).parquet(path)
    if step is not None:
        df = df.where(F.col("step") == step)
    if since is not None:
        df = df.where(F.col("started_at") >= timestamp_literal(since))
    return df


def now_utc() -> dt.datetime:
    return _utc_now()
