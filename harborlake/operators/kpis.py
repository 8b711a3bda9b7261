"""Daily KPIs and the two arrival look-ups they depend on.

* actual arrival of a booking: its earliest clean movement arrival;
* arrival of a customs decision: the box's latest clean arrival at or before
  the decision (an as-of join).

The lookback keeps rows from midnight before the as-of date onward with no
upper bound.  It is applied after the look-ups, because both need arrivals
from before the cutoff.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harborlake.functions import (hour_boundaries, lookback_start, percentage, rounded_ratio,
                                  whole_minutes)
from harborlake.functions.scalar import hour_number

# Decisions more than this many hour boundaries after arrival count as delayed.
CLEARANCE_SLA_HOURS = 24


def daily_throughput(clean_movements: DataFrame, as_of: str | None = None,
                     lookback_days: int = 1) -> DataFrame:
    """Clean movement rows per terminal and arrival day (all days when as_of is None)."""
    m = clean_movements
    if as_of is not None:
        m = m.where(F.col("arrival_time") >= lookback_start(as_of, lookback_days))
    return (m.groupBy("terminal_id", F.to_date("arrival_time").alias("event_date"))
            .agg(F.count(F.lit(1)).alias("container_count")))


def actual_arrivals(clean_movements: DataFrame) -> DataFrame:
    """Earliest clean arrival per booking (a partial aggregate, skew-safe)."""
    return (clean_movements.groupBy("shipment_id")
            .agg(F.min("arrival_time").alias("actual_eta")))


def shipment_arrival_delay(clean_shipments: DataFrame, clean_movements: DataFrame,
                           keep: tuple[str, ...] = ()) -> DataFrame:
    """Each clean shipment row with its planned and actual arrival and the delay."""
    actual = actual_arrivals(clean_movements)
    return (clean_shipments.select("shipment_id", "carrier", F.col("eta").alias("planned_eta"), *keep)
            .join(actual, "shipment_id", "inner")
            .select("shipment_id", "carrier", "planned_eta", "actual_eta",
                    whole_minutes(F.col("planned_eta"), F.col("actual_eta")).alias("delay_minutes"),
                    (F.col("actual_eta") <= F.col("planned_eta")).alias("on_time"), *keep))


def on_time_performance(arrival_delay: DataFrame, as_of: str | None,
                        lookback_days: int = 1) -> DataFrame:
    """Per actual-arrival day: shipments, on time, delayed and the on-time percentage."""
    d = arrival_delay
    if as_of is not None:
        d = d.where(F.col("actual_eta") >= lookback_start(as_of, lookback_days))
    agg = d.groupBy(F.to_date("actual_eta").alias("shipment_date")).agg(
        F.count(F.lit(1)).alias("total_shipments"),
        F.count_if(F.col("actual_eta") <= F.col("planned_eta")).alias("on_time_shipments"),
        F.count_if(F.col("actual_eta") > F.col("planned_eta")).alias("delayed_shipments"))
    return agg.withColumn("on_time_percentage",
                          percentage(F.col("on_time_shipments"), F.col("total_shipments")))


def latest_arrival_asof(events: DataFrame, arrivals: DataFrame, key: str, event_time: str,
                        arrival_time: str = "arrival_time",
                        out: str = "arrival_time") -> DataFrame:
    """As-of join: for each events row, the latest arrival of its key at or before it.

    Work is bucketed by (key, hour), so a key holding a large share of all rows
    is spread over its hours instead of landing in one task:

    1. arrivals are reduced to their latest time per (key, hour) (a partial
       aggregate), and a window per key over those rows, which number at most
       the hours in the data, gives the latest arrival in any earlier hour;
    2. that value enters each (key, hour) holding events as one synthetic
       arrival ahead of all others;
    3. per (key, hour), events and arrivals are ordered by time (arrivals
       before events on ties) and a running ``last(ignorenulls)`` carries the
       latest arrival forward to every event.

    Every events row is kept once, repeats included; a NULL key matches nothing.
    """
    ev_cols = events.columns
    ar = (arrivals.where(F.col(arrival_time).isNotNull() & F.col(key).isNotNull())
          .select(key, F.col(arrival_time).alias("_t")))
    hourly = ar.groupBy(key, hour_number(F.col("_t")).alias("_h")).agg(F.max("_t").alias("_hour_max"))
    event_hours = (events.where(F.col(key).isNotNull())
                  .select(key, hour_number(F.col(event_time)).alias("_h")).distinct()
                  .withColumn("_hour_max", F.lit(None).cast("timestamp_ntz")))
    hours_ = hourly.withColumn("_ev", F.lit(False)).unionByName(event_hours.withColumn("_ev", F.lit(True)))
    earlier = (Window.partitionBy(key).orderBy("_h")
               .rangeBetween(Window.unboundedPreceding, -1))
    carried = (hours_.withColumn("_prior", F.max("_hour_max").over(earlier))
               .where(F.col("_ev") & F.col("_prior").isNotNull())
               .select(key, "_h", F.lit(None).cast("timestamp_ntz").alias("_t"),
                       F.col("_prior").alias("_arr"), F.lit(-1).alias("_kind")))
    real = ar.select(key, hour_number(F.col("_t")).alias("_h"), "_t", F.col("_t").alias("_arr"),
                     F.lit(0).alias("_kind"))
    others = [c for c in ev_cols if c != key]
    nulls = [F.lit(None).cast(events.schema[c].dataType).alias(c) for c in others]
    ev = events.select(*ev_cols, hour_number(F.col(event_time)).alias("_h"),
                       F.col(event_time).alias("_t"),
                       F.lit(None).cast("timestamp_ntz").alias("_arr"), F.lit(1).alias("_kind"))
    both = ev.unionByName(carried.select(*nulls, key, "_h", "_t", "_arr", "_kind"),
                          allowMissingColumns=False) \
        .unionByName(real.select(*nulls, key, "_h", "_t", "_arr", "_kind"))
    w = (Window.partitionBy(key, "_h").orderBy(F.col("_t").asc_nulls_first(), "_kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (both.withColumn(out, F.last("_arr", ignorenulls=True).over(w))
            .where(F.col("_kind") == 1)
            .select(*[c for c in ev_cols if c != out], out))


def customs_clearance_lag(clean_customs: DataFrame, clean_movements: DataFrame,
                          keep: tuple[str, ...] = ()) -> DataFrame:
    """Each clean customs row with the box's latest arrival before it and the hours between."""
    cust = clean_customs.select("container_id", "clearance_status", "clearance_time", *keep)
    lag = latest_arrival_asof(cust, clean_movements.select("container_id", "arrival_time"),
                              "container_id", "clearance_time")
    hours = hour_boundaries(F.col("arrival_time"), F.col("clearance_time"))
    return lag.select("container_id", "clearance_status", "clearance_time", "arrival_time",
                      hours.alias("clearance_hours"),
                      (hours > CLEARANCE_SLA_HOURS).alias("delayed"), *keep)


def clearance_metrics(clearance_lag: DataFrame, as_of: str | None,
                      lookback_days: int = 1) -> DataFrame:
    """Per decision day: rows, mean hours since arrival (2 places) and delayed rows."""
    d = clearance_lag
    if as_of is not None:
        d = d.where(F.col("clearance_time") >= lookback_start(as_of, lookback_days))
    agg = d.groupBy(F.to_date("clearance_time").alias("clearance_date")).agg(
        F.count(F.lit(1)).alias("total_containers"),
        F.sum("clearance_hours").alias("_hsum"),
        F.count("clearance_hours").alias("_hcnt"),
        F.count_if(F.col("clearance_hours") > CLEARANCE_SLA_HOURS).alias("delayed_containers"))
    return agg.select(
        "clearance_date", "total_containers",
        rounded_ratio(F.col("_hsum"), F.col("_hcnt"), 2, 18).alias("avg_clearance_hours"),
        "delayed_containers")


def on_time_source(clean_shipments: DataFrame, clean_movements: DataFrame, as_of: str,
                   lookback_days: int = 1) -> DataFrame:
    """The on-time KPI rows of the lookback, joining only bookings whose first
    arrival falls in it (the first arrival itself needs all earlier arrivals)."""
    first = actual_arrivals(clean_movements).where(
        F.col("actual_eta") >= lookback_start(as_of, lookback_days))
    delay = (clean_shipments.select("shipment_id", "carrier", F.col("eta").alias("planned_eta"))
             .join(first, "shipment_id", "inner"))
    return on_time_performance(delay, as_of, lookback_days)


def clearance_source(clean_customs: DataFrame, clean_movements: DataFrame, as_of: str,
                     lookback_days: int = 1) -> DataFrame:
    """The clearance KPI rows of the lookback: only decisions in the lookback
    take part in the as-of join, against the arrivals of their boxes only."""
    recent = clean_customs.where(F.col("clearance_time") >= lookback_start(as_of, lookback_days))
    boxes = recent.select("container_id").distinct()
    arrivals = clean_movements.join(boxes, "container_id", "left_semi")
    return clearance_metrics(customs_clearance_lag(recent, arrivals), as_of, lookback_days)
