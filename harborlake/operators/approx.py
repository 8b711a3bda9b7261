"""Approximate distribution and cardinality summaries for dashboards at full volume.

``percentile_approx`` keeps a mergeable quantile sketch per group and
``approx_count_distinct`` a HyperLogLog++ sketch, so both aggregate partially
on the map side and never gather a group's values into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sketch accuracy: rank error at most 1/ACCURACY of the group size.
PERCENTILE_ACCURACY = 10000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def _quantiles(df: DataFrame, keys, value: str, probs: dict[str, float]) -> DataFrame:
    q = F.percentile_approx(value, list(probs.values()), PERCENTILE_ACCURACY)
    agg = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
    return agg.select(*keys, "rows",
                      *[F.col("_q")[i].cast("long").alias(n) for i, n in enumerate(probs)])


def dwell_percentiles_by_terminal(clean_movements: DataFrame) -> DataFrame:
    """Rows and approximate p50, p90, p99 of dwell hours per terminal."""
    return _quantiles(clean_movements, ["terminal_id"], "dwell_hours",
                      {"p50": 0.5, "p90": 0.9, "p99": 0.99})


def clearance_lag_percentiles(clearance_lag: DataFrame) -> DataFrame:
    """Rows and approximate quartiles and p95 of clearance hours per decision month."""
    d = (clearance_lag.where(F.col("clearance_hours").isNotNull())
         .withColumn("month", F.trunc(F.to_date("clearance_time"), "month")))
    return _quantiles(d, ["month"], "clearance_hours",
                      {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95})


def approx_distinct_containers_per_day(clean_movements: DataFrame) -> DataFrame:
    """Exact moves and approximate distinct boxes per terminal and arrival day."""
    agg = (clean_movements.groupBy("terminal_id", F.to_date("arrival_time").alias("event_date"))
           .agg(F.count(F.lit(1)).alias("moves"),
                F.approx_count_distinct("container_id", DISTINCT_RSD).alias("_c")))
    return agg.select("terminal_id", "event_date", "moves",
                      F.least(F.col("_c"), F.col("moves")).cast("long").alias("containers"))
