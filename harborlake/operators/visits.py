"""Container visits with their booking and customs outcome, and what follows from them:
release of bookings, the backlog of scans and the history of bookings.

A visit is one row however often it was sent, so nothing here multiplies rows as
the star schema's fact does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harborlake.operators.containers import STATUS_PRECEDENCE
from harborlake.operators.kpis import latest_arrival_asof

VISIT = ("container_id", "terminal_id", "shipment_id", "arrival_time", "departure_time")
# Order in which rows of one booking that landed together are compared.
VERSION_ORDER = ("eta", "etd", "vessel_name", "carrier", "origin_port", "destination_port", "voyage_no")


def container_visit_outcomes(clean_movements: DataFrame, clean_shipments_landed: DataFrame,
                             clean_customs: DataFrame) -> DataFrame:
    """Each visit with the booking as known at arrival and the customs decisions made on it.

    The booking's row is the last one landed by then.  A decision belongs to the box's
    latest arrival before it, so each box and arrival time has one outcome.
    """
    visits = clean_movements.select(*VISIT).distinct()
    landed = clean_shipments_landed.groupBy("shipment_id", "landed_at").agg(
        F.max(F.struct("eta", "carrier")).alias("booking"))
    booked = latest_arrival_asof(visits, landed.select("shipment_id", "landed_at"), "shipment_id",
                                 "arrival_time", arrival_time="landed_at", out="landed_at")
    status = F.upper("clearance_status")
    rank = F.array_position(F.array(*[F.lit(s) for s in STATUS_PRECEDENCE]), status)
    decisions = latest_arrival_asof(
        clean_customs.select("container_id", "clearance_time", status.alias("status"), rank.alias("rank")),
        visits.select("container_id", "arrival_time"), "container_id", "clearance_time")
    outcomes = decisions.where("arrival_time is not null").groupBy("container_id", "arrival_time").agg(
        F.max(F.struct("clearance_time", "rank", "status")).alias("last"),
        F.bool_or(F.col("status") == "HOLD").alias("held"))
    return (booked.join(landed, ["shipment_id", "landed_at"], "left")
            .join(outcomes, ["container_id", "arrival_time"], "left")
            .select(*VISIT, "booking.carrier", F.col("booking.eta").alias("planned_eta"),
                    F.col("last.status").alias("final_status"), F.col("last.clearance_time").alias("decided_at"),
                    F.coalesce("held", F.lit(False)).alias("ever_held")))


def booking_release_status(visit_outcomes: DataFrame) -> DataFrame:
    """Per booking how many boxes customs cleared, held, sent to scanning or left undecided.

    A box counts with the outcome of its latest visit under the booking.
    """
    boxes = visit_outcomes.groupBy("shipment_id", "container_id").agg(
        F.max(F.struct("arrival_time", "final_status")).alias("last"))
    state = F.col("last.final_status")
    counts = boxes.groupBy("shipment_id").agg(
        F.count(F.lit(1)).alias("boxes"), F.count_if(state == "CLEARED").alias("cleared_boxes"),
        F.count_if(state == "HOLD").alias("held_boxes"), F.count_if(state == "SCAN_REQUIRED").alias("scan_boxes"),
        F.count_if(state.isNull()).alias("undecided_boxes"), F.max("last.arrival_time").alias("last_arrival"))
    return counts.withColumn("all_cleared", F.col("cleared_boxes") == F.col("boxes"))


def customs_scan_backlog(clean_customs: DataFrame, clean_movements: DataFrame, start: str, end: str) -> DataFrame:
    """Boxes waiting for a scan at the end of each day, per terminal of their latest arrival.

    A box's decisions and arrivals are first reduced to a row per day.  Each such row
    holds until the box's next one, so it adds a box to its terminal on one day and
    takes it off on another; running sums per terminal give the backlog.
    """
    status = F.upper("clearance_status")
    decided = clean_customs.groupBy("container_id", F.to_date("clearance_time").alias("day")).agg(
        F.max(F.when(status == "SCAN_REQUIRED", F.col("clearance_time"))).alias("scan"),
        F.max(F.when(status == "CLEARED", F.col("clearance_time"))).alias("cleared"))
    scanned = decided.where("scan is not null").select("container_id").distinct()
    arrived = (clean_movements.join(scanned, "container_id", "left_semi")
               .groupBy("container_id", "arrival_time").agg(F.min("terminal_id").alias("terminal_id"))
               .groupBy("container_id", F.to_date("arrival_time").alias("day"))
               .agg(F.max(F.struct("arrival_time", "terminal_id")).alias("arrival")))
    days = (decided.join(scanned, "container_id", "left_semi").unionByName(arrived, allowMissingColumns=True)
            .groupBy("container_id", "day").agg(*[F.max(c).alias(c) for c in ("scan", "cleared", "arrival")]))
    along = Window.partitionBy("container_id").orderBy("day")
    so_far = along.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = days.select("day", F.lead("day").over(along).alias("next"),
                        *[F.max(c).over(so_far).alias(c) for c in ("scan", "cleared", "arrival")])
    first, last = (F.lit(d).cast("date") for d in (start, end))
    waiting = (known.where("scan is not null and (cleared is null or cleared <= scan)")
               .select(F.col("arrival.terminal_id").alias("terminal_id"), F.explode(F.array(
                   F.struct(F.greatest("day", first).alias("day"), F.lit(1).alias("change")),
                   F.struct(F.greatest("next", first).alias("day"), F.lit(-1).alias("change")))).alias("at"),
                   "next"))
    changes = (waiting.where((F.col("at.day") <= last) & ((F.col("at.change") > 0) | F.col("next").isNotNull()))
               .groupBy("terminal_id", F.col("at.day").alias("day")).agg(F.sum("at.change").alias("change")))
    per_terminal = Window.partitionBy("terminal_id").orderBy("day")
    levels = changes.select("terminal_id", "day", F.sum("change").over(per_terminal).alias("waiting_boxes"),
                            F.coalesce(F.date_sub(F.lead("day").over(per_terminal), 1), last).alias("until"))
    return levels.where("waiting_boxes > 0").select(
        "terminal_id", F.explode(F.sequence("day", "until")).alias("backlog_date"), "waiting_boxes")


def shipment_dimension_history(clean_shipments_landed: DataFrame, resent_files: DataFrame) -> DataFrame:
    """Versions of each booking in landing order with the time span in which each was current.

    Files that repeat an earlier one are left out, so they never bring back an old
    version; a landing that changes nothing makes no version.
    """
    landed = (clean_shipments_landed.join(resent_files.select("file_name").distinct(), "file_name", "left_anti")
              .groupBy("shipment_id", "landed_at").agg(F.max(F.struct(*VERSION_ORDER)).alias("version")))
    along = Window.partitionBy("shipment_id").orderBy("landed_at")
    changed = (landed.withColumn("before", F.lag("version").over(along))
               .where(~F.col("version").eqNullSafe(F.col("before"))))
    until = F.lead("landed_at").over(along)
    return changed.select(
        "shipment_id", F.row_number().over(along).cast("int").alias("version_no"),
        *[F.col(f"version.{c}").alias(c) for c in ("vessel_name", "carrier", "origin_port", "destination_port",
                                                   "eta", "etd", "voyage_no")],
        F.col("landed_at").alias("valid_from"), until.alias("valid_to"), until.isNull().alias("is_current"))
