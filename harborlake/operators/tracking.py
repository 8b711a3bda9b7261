"""What happened when: the timeline of a box over all feeds, and vessels' calls at terminals.

Both work on hours first.  A box or vessel that very many rows name is spread over its
hours, and only one short row per hour meets the others of its key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harborlake.functions import nullify, parse_timestamp, whole_minutes
from harborlake.functions.scalar import hour_number
from harborlake.operators.containers import PLACEHOLDER_BOOKING
from harborlake.schemas import MOVEMENT_TYPED

# Order of events that happened to a box in the same second.
EVENT_ORDER = ("ARRIVED", "PLUGGED", "HOLD", "SCAN_REQUIRED", "CLEARED", "UNPLUGGED", "DEPARTED")
TIMELINE = ("container_id", "event_time", "event", "terminal_id", "shipment_id")


def _events(rows: DataFrame, times: dict[str, Column], terminal: Column, shipment: Column) -> DataFrame:
    """One row per event of ``times`` (name to time) that has a time."""
    at = F.explode(F.array(*[F.struct(time.alias("event_time"), F.lit(name).alias("event"))
                             for name, time in times.items()]))
    return (rows.select("container_id", at.alias("at"), terminal.alias("terminal_id"), shipment.alias("shipment_id"))
            .select("container_id", "at.event_time", "at.event", "terminal_id", "shipment_id")
            .where("event_time is not null"))


def container_timeline(clean_movements: DataFrame, clean_customs: DataFrame, reefer_feed: DataFrame) -> DataFrame:
    """Everything recorded about each box as one list of events, numbered from 1 in time order.

    Equal events count once, so repeated rows and resent files change nothing.
    """
    none = F.lit(None).cast("string")
    moves = _events(clean_movements, {"ARRIVED": F.col("arrival_time"), "DEPARTED": F.col("departure_time")},
                    F.col("terminal_id"), F.col("shipment_id"))
    decisions = clean_customs.select("container_id", F.col("clearance_time").alias("event_time"),
                                     F.upper("clearance_status").alias("event"), none.alias("terminal_id"),
                                     none.alias("shipment_id"))
    plugs = _events(reefer_feed.withColumn("container_id", nullify(F.col("container_id"))).where("container_id is not null"),
                    {name: parse_timestamp(nullify(F.col(c)))
                     for name, c in (("PLUGGED", "plugged_at"), ("UNPLUGGED", "unplugged_at"))},
                    nullify(F.col("terminal_id")), none)
    # Every event has a time.  An hour that cannot be null needs no filter in the join below,
    # so both of its sides share one shuffle.
    events = (reduce(DataFrame.unionByName, [moves, decisions, plugs])
              .withColumn("hour", F.coalesce(hour_number(F.col("event_time")), F.lit(0)))
              .repartition("container_id", "hour").dropDuplicates([*TIMELINE, "hour"]))
    rank = F.array_position(F.array(*map(F.lit, EVENT_ORDER)), F.col("event"))
    in_hour = Window.partitionBy("container_id", "hour").orderBy("event_time", rank, "terminal_id", "shipment_id")
    numbered = events.withColumn("place", F.row_number().over(in_hour))
    earlier = Window.partitionBy("container_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = (events.groupBy("container_id", "hour").agg(F.count(F.lit(1)).alias("events"))
             .select("container_id", "hour", F.coalesce(F.sum("events").over(earlier), F.lit(0)).alias("before")))
    return numbered.join(hours, ["container_id", "hour"]).select(
        "container_id", (F.col("before") + F.col("place")).alias("event_no"), "event_time", "event", "terminal_id",
        "shipment_id")


def vessel_calls(clean_movements: DataFrame, booking_versions: DataFrame, pause_hours: int = 24) -> DataFrame:
    """Calls of vessels at terminals, from the crane moves of their bookings.

    A crane move belongs to the call of the one before it unless more than ``pause_hours``
    lie between them.  Vessel, voyage and plan come from the booking's current version;
    moves under the placeholder booking belong to no vessel.
    """
    moves = (clean_movements.where(F.col("crane_id").isNotNull() & (F.col("shipment_id") != PLACEHOLDER_BOOKING))
             .select(*MOVEMENT_TYPED.fieldNames()).distinct())
    # Work of one crane in one hour, so a large booking meets its version in few rows.
    work = (moves.groupBy("shipment_id", F.upper(F.trim("terminal_id")).alias("terminal_id"), "crane_id",
                          hour_number(F.col("arrival_time")).alias("hour"))
            .agg(F.min("arrival_time").alias("first"), F.max("arrival_time").alias("last"),
                 F.count(F.lit(1)).alias("moves")))
    bookings = booking_versions.where("is_current and vessel_name is not null").select(
        "shipment_id", F.upper(F.trim("vessel_name")).alias("vessel_name"), "voyage_no", "eta")
    vessel = ["terminal_id", "vessel_name", "voyage_no"]
    hours = work.join(bookings, "shipment_id").groupBy(*vessel, "crane_id", "hour").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("moves").alias("moves"),
        F.min("eta").alias("eta"))
    along = Window.partitionBy(*vessel).orderBy("first", "last", "crane_id")
    until = F.max("last").over(along.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.col("first") > F.timestamp_add("HOUR", F.lit(pause_hours), until), F.lit(True))
    calls = (hours.withColumn("starts", starts.cast("int")).withColumn("call_no", F.sum("starts").over(along))
             .groupBy(*vessel, "call_no")
             .agg(F.min("first").alias("first_move"), F.max("last").alias("last_move"), F.sum("moves").alias("moves"),
                  F.countDistinct("crane_id").alias("cranes"), F.min("eta").alias("planned_eta")))
    return calls.withColumn("delay_minutes", whole_minutes(F.col("planned_eta"), F.col("first_move")))
