"""Distinct boxes per terminal over any period, from one small sketch per terminal and day.

Counts of distinct boxes cannot be added up over days, but their sketches can be
merged.  A later load adds sketches of its own rows, also for days that have one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2**13 registers: a standard error of about 1.2%.
LOG_K = 13


def daily_sketches(movements: DataFrame) -> DataFrame:
    """(terminal_id, event_date, boxes): a sketch of the boxes that arrived on each day."""
    return (movements.groupBy("terminal_id", F.to_date("arrival_time").alias("event_date"))
            .agg(F.hll_sketch_agg("container_id", F.lit(LOG_K)).alias("boxes")))


def boxes_in_periods(sketches: DataFrame, days: tuple[int, ...] = (7, 28, 91)) -> DataFrame:
    """Estimated distinct boxes in the periods that end with each terminal's days.

    Columns ``terminal_id``, ``end_date`` and ``containers_<n>d`` for each of ``days``, which must rise.
    A longer period never gets a smaller estimate.
    """
    per_day = sketches.groupBy("terminal_id", "event_date").agg(F.hll_union_agg("boxes").alias("boxes"))
    ends = per_day.select(F.col("terminal_id").alias("at"), F.col("event_date").alias("end_date"))
    # Every day takes part in the periods that end on it or up to the longest period later.
    later = per_day.withColumn("end_date", F.explode(F.sequence("event_date", F.date_add("event_date", days[-1] - 1))))
    held = later.join(ends.withColumnRenamed("end_date", "end"),
                      F.col("terminal_id").eqNullSafe(F.col("at")) & (F.col("end_date") == F.col("end")), "left_semi")
    age = F.datediff("end_date", "event_date")
    counts = held.groupBy("terminal_id", "end_date").agg(*[
        F.hll_sketch_estimate(F.hll_union_agg(F.when(age < n, F.col("boxes")))).alias(f"_{n}") for n in days])
    return counts.select("terminal_id", "end_date", *[
        (F.greatest(*[f"_{m}" for m in days[:k + 1]]) if k else F.col(f"_{n}")).alias(f"containers_{n}d")
        for k, n in enumerate(days)])
