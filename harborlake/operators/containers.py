"""Per-container and per-booking views: visit history, turnaround, customs state,
holds, awaiting boxes, orphans, tariff top list and booking revisions.

Per-key results are single aggregates (``max`` over a struct picks "the row
with the latest time" without a sort), so a hot key costs one partial
aggregate.  Only the visit history needs a per-container ordered window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harborlake.functions.scalar import hour_number, whole_hours, whole_minutes
from harborlake.schemas import MOVEMENT_TYPED

# Booking number used by senders when the real booking is unknown; it links nothing.
PLACEHOLDER_BOOKING = "BKG000000000"


# Visit order within a box; the columns after shipment_id only make the order
# of otherwise equal visits stable.
VISIT_ORDER = ("arrival_time", "departure_time", "terminal_id", "shipment_id", "status",
               "gate_id", "crane_id", "weight_kg", "dwell_hours")


def container_visit_history(clean_movements: DataFrame) -> DataFrame:
    """Each distinct clean movement numbered per container in time order, with the
    previous departure and the gap in whole hours (toward zero).

    Numbering is split by arrival hour so no box's visits must meet in one task:
    visits are numbered within (box, hour); a window per box over the per-hour
    summaries (at most one row per hour) gives each hour's offset and the last
    departure of the box's previous hour with visits.
    """
    # A missing arrival becomes the least hour, which also sorts first, so the
    # hour is a plain join key and the rows keep their partitioning.  One hash
    # exchange on (box, hour) serves the de-duplication, the numbering window
    # and the per-hour summary alike.
    visits = (clean_movements.select(*MOVEMENT_TYPED.fieldNames())
              .withColumn("_h", F.coalesce(hour_number(F.col("arrival_time")),
                                           F.lit(-(1 << 62))))
              .repartition("container_id", "_h").dropDuplicates())
    order = [F.col(c).asc_nulls_first() for c in VISIT_ORDER]
    in_hour = Window.partitionBy("container_id", "_h").orderBy(*order)
    numbered = (visits.withColumn("_rn", F.row_number().over(in_hour))
                .withColumn("_lag", F.lag("departure_time").over(in_hour)))
    hours = numbered.groupBy("container_id", "_h").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max(F.struct(*VISIT_ORDER)).alias("_last"))
    by_hour = Window.partitionBy("container_id").orderBy("_h")
    hours = hours.select(
        "container_id", "_h",
        F.coalesce(F.sum("_n").over(by_hour.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"),
        F.lag("_last.departure_time").over(by_hour).alias("_prev_hour_dep"))
    joined = numbered.join(hours, ["container_id", "_h"])
    prev = F.when(F.col("_rn") == 1, F.col("_prev_hour_dep")).otherwise(F.col("_lag"))
    return joined.select(
        "container_id", (F.col("_offset") + F.col("_rn")).cast("int").alias("visit_no"),
        "terminal_id", "shipment_id", "arrival_time", "departure_time",
        prev.alias("prev_departure"),
        whole_hours(prev, F.col("arrival_time")).alias("gap_hours"),
        "dwell_hours")


def container_turnaround(visit_history: DataFrame) -> DataFrame:
    """Visits, total dwell, first arrival, last departure and mean idle gap per box."""
    return visit_history.groupBy("container_id").agg(
        F.count(F.lit(1)).alias("visits"),
        F.sum("dwell_hours").cast("long").alias("total_dwell_hours"),
        F.min("arrival_time").alias("first_arrival"),
        F.max("departure_time").alias("last_departure"),
        F.avg(F.col("gap_hours").cast("double")).alias("mean_gap_hours"))


# Precedence of statuses decided at the same instant: a hold outranks a scan,
# which outranks a clearance.
STATUS_PRECEDENCE = ("CLEARED", "SCAN_REQUIRED", "HOLD")


def customs_latest_status(clean_customs: DataFrame) -> DataFrame:
    """Latest decision per box (ties by precedence), decision count and whether ever held."""
    u = F.upper("clearance_status")
    prec = F.array_position(F.array(*[F.lit(s) for s in STATUS_PRECEDENCE]), u)
    agg = clean_customs.groupBy("container_id").agg(
        F.max(F.struct(F.col("clearance_time").alias("t"), prec.alias("p"), u.alias("s"))).alias("last"),
        F.count(F.lit(1)).alias("decisions"),
        F.bool_or(u == "HOLD").alias("ever_held"))
    return agg.select("container_id", F.col("last.s").alias("latest_status"),
                      F.col("last.t").alias("latest_time"), "decisions", "ever_held")


def customs_hold_to_release(clean_customs: DataFrame) -> DataFrame:
    """First hold per box, first clearance strictly after it and the whole hours between."""
    u = F.upper("clearance_status")
    holds = (clean_customs.where(u == "HOLD").groupBy("container_id")
             .agg(F.min("clearance_time").alias("first_hold")))
    released = (clean_customs.where(u == "CLEARED").select("container_id", "clearance_time")
                .join(holds, "container_id")
                .where(F.col("clearance_time") > F.col("first_hold"))
                .groupBy("container_id").agg(F.min("clearance_time").alias("released")))
    out = holds.join(released, "container_id", "left")
    return out.select(
        "container_id", "first_hold", "released",
        whole_hours(F.col("first_hold"), F.col("released")).alias("hold_hours"),
        F.col("released").isNull().alias("still_held"))


def containers_without_clearance(clean_movements: DataFrame, clean_customs: DataFrame) -> DataFrame:
    """Distinct movements with no clean decision on the box at or after arrival."""
    latest = (clean_customs.groupBy("container_id")
              .agg(F.max("clearance_time").alias("_latest")))
    cols = ["container_id", "terminal_id", "shipment_id", "arrival_time", "departure_time"]
    return (clean_movements.select(*cols).join(latest, "container_id", "left")
            .where(F.col("_latest").isNull() | (F.col("_latest") < F.col("arrival_time")))
            .select(*cols).distinct())


def orphan_customs_rows(clean_customs: DataFrame, clean_movements: DataFrame) -> DataFrame:
    """Clean decisions about boxes no clean movement ever brought in, repeats kept."""
    boxes = clean_movements.select("container_id").distinct()
    return (clean_customs.join(boxes, "container_id", "left_anti")
            .select("container_id", "clearance_status", "clearance_time", "officer_id"))


def orphan_movements(clean_movements: DataFrame, clean_shipments: DataFrame) -> DataFrame:
    """Per booking with clean movements but no clean shipment row: rows, boxes, first arrival."""
    per_booking = clean_movements.groupBy("shipment_id").agg(
        F.count(F.lit(1)).alias("movements"),
        F.countDistinct("container_id").alias("containers"),
        F.min("arrival_time").alias("first_arrival"))
    known = clean_shipments.select("shipment_id").distinct()
    return per_booking.join(known, "shipment_id", "left_anti")


def top_tariff_codes(clean_customs: DataFrame, top: int = 20) -> DataFrame:
    """Tariff codes whose dense rank by decisions is within ``top``, with the hold share.

    Only the ``top`` largest distinct counts are ranked (a distributed top-k),
    so the ranking never gathers all codes into one task; that table has at
    most ``top`` rows and is broadcast.
    """
    codes = (clean_customs.where(F.col("tariff_code").isNotNull()).groupBy("tariff_code")
             .agg(F.count(F.lit(1)).alias("decisions"),
                  F.count_if(F.upper("clearance_status") == "HOLD").alias("holds")))
    top_counts = codes.select("decisions").distinct().orderBy(F.desc("decisions")).limit(top)
    ranked = top_counts.withColumn(
        "rank", F.dense_rank().over(Window.orderBy(F.desc("decisions"))).cast("int"))
    return (codes.join(F.broadcast(ranked), "decisions")
            .select("tariff_code", "decisions", "rank",
                    (F.col("holds") / F.col("decisions")).alias("hold_share")))


def carrier_delay_stats(arrival_delay: DataFrame) -> DataFrame:
    """Per carrier and actual-arrival month: shipments, on-time share, mean and max delay."""
    return (arrival_delay
            .groupBy("carrier", F.trunc(F.to_date("actual_eta"), "month").alias("arrival_month"))
            .agg(F.count(F.lit(1)).alias("shipments"),
                 (F.count_if("on_time") / F.count(F.lit(1))).alias("on_time_share"),
                 F.avg(F.col("delay_minutes").cast("double")).alias("mean_delay_minutes"),
                 F.max("delay_minutes").alias("max_delay_minutes")))


SHIPMENT_VALUE_COLUMNS = ("vessel_name", "carrier", "origin_port", "destination_port", "eta",
                          "etd", "voyage_no")


def shipment_latest_revision(clean_shipments_landed: DataFrame) -> DataFrame:
    """The most recently landed clean row per booking, its revision count and landing."""
    latest = F.max(F.struct("landed_at", *SHIPMENT_VALUE_COLUMNS)).alias("last")
    agg = clean_shipments_landed.groupBy("shipment_id").agg(
        latest, F.count(F.lit(1)).alias("revision_count"),
        F.max("landed_at").alias("last_landed_at"))
    return agg.select("shipment_id", *[F.col(f"last.{c}").alias(c) for c in SHIPMENT_VALUE_COLUMNS],
                      "revision_count", "last_landed_at")


def shipment_schedule_changes(clean_shipments_landed: DataFrame) -> DataFrame:
    """Bookings whose planned arrival moved between landed versions."""
    agg = clean_shipments_landed.groupBy("shipment_id").agg(
        F.min(F.struct("landed_at", "eta")).alias("first"),
        F.max(F.struct("landed_at", "eta")).alias("last"),
        F.countDistinct("eta").alias("distinct_etas"))
    return (agg.where(F.col("distinct_etas") >= 2)
            .select("shipment_id", F.col("first.eta").alias("first_eta"),
                    F.col("last.eta").alias("last_eta"),
                    whole_minutes(F.col("first.eta"), F.col("last.eta"))
                    .cast("long").alias("shift_minutes"),
                    "distinct_etas"))
