"""Time spent somewhere: boxes on terminals and on reefer plugs, overlaps and gaps.

Stays are cut at midnight, so all work on one box is spread over its days: a box
number that very many rows share never has to meet in one task.  Within a box and
day, overlapping stays are merged before they are counted or joined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harborlake.functions import nullify, parse_timestamp, timestamp_literal
from harborlake.operators.throughput import yard_occupancy_hourly

DAY = 86_400
EPOCH = "1970-01-01 00:00:00"


def clock_seconds(c: Column) -> Column:
    """Whole seconds from 1970 to a zone-less time, whatever the session's time zone."""
    days = F.datediff(F.to_date(c), F.lit("1970-01-01").cast("date")).cast("long")
    return days * DAY + F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c)


def clock_time(seconds: Column) -> Column:
    """The zone-less time that :func:`clock_seconds` turned into ``seconds``."""
    return F.timestamp_add("SECOND", seconds, timestamp_literal(EPOCH))


def _by_day(rows: DataFrame, start: str, end: str) -> DataFrame:
    """One row per day that [start, end) touches, as ``day`` with its part [``s``, ``e``).

    Stays that do not end after they start give no row.
    """
    s, e = clock_seconds(F.col(start)), clock_seconds(F.col(end))
    spans = rows.withColumns({"s": s, "e": e}).where("s < e")
    days = spans.withColumn("day", F.explode(F.expr(f"sequence(s div {DAY}, (e - 1) div {DAY})")))
    return days.withColumns({"s": F.greatest("s", F.col("day") * DAY),
                             "e": F.least("e", (F.col("day") + 1) * DAY)})


def _merged(parts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Overlapping and adjoining parts of the same ``keys`` and day as one part each."""
    along = Window.partitionBy(*keys, "day").orderBy("s", "e")
    before = along.rowsBetween(Window.unboundedPreceding, -1)
    starts = F.coalesce(F.col("s") > F.max("e").over(before), F.lit(True)).cast("int")
    return (parts.select(*keys, "day", "s", "e").distinct()
            .withColumn("starts", starts).withColumn("part", F.sum("starts").over(along))
            .groupBy(*keys, "day", "part").agg(F.min("s").alias("s"), F.max("e").alias("e")).drop("part"))


def containers_in_two_places(clean_movements: DataFrame) -> DataFrame:
    """Boxes recorded on two or more terminals at once: for how long, where and when.

    In order of their starts, a stay conflicts with the earlier ones until the latest
    of their ends; what lies before the end of an earlier conflict is not counted again.
    """
    rows = (clean_movements.where(F.col("terminal_id").isNotNull())
            .select("container_id", F.upper(F.trim("terminal_id")).alias("terminal"), "arrival_time", "departure_time"))
    stays = _merged(_by_day(rows, "arrival_time", "departure_time"), ["container_id", "terminal"])
    along = Window.partitionBy("container_id", "day").orderBy("s", "e", "terminal")
    before = along.rowsBetween(Window.unboundedPreceding, -1)
    clashes = (stays.withColumns({"busy_until": F.max("e").over(before), "next": F.lead("s").over(along)})
               .withColumn("until", F.when(F.col("busy_until") > F.col("s"), F.least("e", "busy_until")))
               .withColumn("since", F.greatest("s", F.max("until").over(before)))
               .where("until is not null or next < e"))
    return (clashes.groupBy("container_id").agg(
        F.sum(F.greatest(F.col("until") - F.col("since"), F.lit(0))).alias("conflict_seconds"),
        F.countDistinct("terminal").alias("terminals"),
        F.min(F.when(F.col("until").isNotNull(), F.col("s"))).alias("first"), F.max("until").alias("last"))
        .select("container_id", "conflict_seconds", "terminals", clock_time(F.col("first")).alias("first_conflict"),
                clock_time(F.col("last")).alias("last_conflict_end")))


def plug_sessions(reefer_feed: DataFrame) -> DataFrame:
    """Typed reefer sessions that name their box and both times."""
    return reefer_feed.select(
        nullify(F.col("container_id")).alias("container_id"), nullify(F.col("terminal_id")).alias("terminal_id"),
        parse_timestamp(nullify(F.col("plugged_at"))).alias("plugged_at"),
        parse_timestamp(nullify(F.col("unplugged_at"))).alias("unplugged_at")).dropna(
            subset=["container_id", "plugged_at", "unplugged_at"])


def reefer_plug_occupancy(sessions: DataFrame, start: str, end: str) -> DataFrame:
    """Different boxes on reefer plugs per terminal at each full hour from ``start`` to ``end``."""
    boxes = _merged(_by_day(sessions, "plugged_at", "unplugged_at"), ["terminal_id", "container_id"])
    stays = boxes.select("terminal_id", clock_time(F.col("s")).alias("arrival_time"),
                         clock_time(F.col("e")).alias("departure_time"))
    # Terminals whose sessions all end before they start still get their hours.
    every = sessions.select("terminal_id").distinct()
    return (yard_occupancy_hourly(stays.unionByName(every, allowMissingColumns=True), start, end)
            .select("terminal_id", "hour_start", F.col("occupancy").alias("boxes_on_plug")))


def reefer_power_gaps(clean_movements: DataFrame, sessions: DataFrame) -> DataFrame:
    """Seconds without power, in all and at a stretch, per terminal stay of a refrigerated box.

    Refrigerated boxes are those with a session that ends after it starts.
    """
    stay = ["container_id", "terminal_id", "arrival_time", "departure_time"]
    power = _merged(_by_day(sessions, "plugged_at", "unplugged_at"), ["container_id"])
    boxes = sessions.where("plugged_at < unplugged_at").select("container_id").distinct()
    days = _by_day(clean_movements.select(*stay).join(boxes, "container_id", "left_semi").distinct(),
                   "arrival_time", "departure_time")
    powered = power.select("container_id", "day", F.col("s").alias("on"), F.col("e").alias("off"))
    parts = days.join(powered, ["container_id", "day"], "left")
    # Merged sessions do not overlap, so a stay meets few of them.
    covered = F.when((F.col("on") < F.col("e")) & (F.col("off") > F.col("s")),
                     F.struct(F.greatest("on", "s").alias("on"), F.least("off", "e").alias("off")))
    stays = (parts.groupBy(*stay).agg(F.sort_array(F.collect_list(covered)).alias("covered"))
             .withColumns({"s": clock_seconds(F.col("arrival_time")), "e": clock_seconds(F.col("departure_time"))}))
    ends = F.concat(F.array("s"), F.col("covered.off"))
    gaps = F.zip_with(ends, F.concat(F.col("covered.on"), F.array("e")), lambda off, on: on - off)
    return (stays.withColumn("gaps", gaps)
            .select(*stay, F.aggregate("gaps", F.lit(0).cast("long"), lambda a, b: a + b).alias("unpowered_seconds"),
                    F.array_max("gaps").alias("longest_gap_seconds")))
