"""Terminal throughput analytics over clean movements: trends, ranks, rollups,
peak hours, cranes, gates and yard occupancy.

All of these aggregate first (one partial-then-final hash aggregate per
query) and only then apply windows, so each window runs over per-day or
per-hour summary rows whose number does not grow with the movement count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harborlake.functions import timestamp_literal
from harborlake.functions.scalar import whole_hours


def _nse(a: Column, b: Column) -> Column:
    return a.eqNullSafe(b)


def throughput_rolling_7day(clean_movements: DataFrame) -> DataFrame:
    """Daily count per terminal on every calendar day from its first to its last
    arrival day, with the trailing seven-day total and mean."""
    daily = (clean_movements.groupBy("terminal_id", F.to_date("arrival_time").alias("event_date"))
             .agg(F.count(F.lit(1)).alias("day_count")))
    bounds = daily.groupBy("terminal_id").agg(F.min("event_date").alias("lo"),
                                              F.max("event_date").alias("hi"))
    grid = bounds.select(F.col("terminal_id").alias("g_terminal"),
                         F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("g_date"))
    full = (grid.join(daily, _nse(grid.g_terminal, daily.terminal_id)
                      & (grid.g_date == daily.event_date), "left")
            .select(F.col("g_terminal").alias("terminal_id"), F.col("g_date").alias("event_date"),
                    F.coalesce(F.col("day_count"), F.lit(0)).cast("long").alias("day_count")))
    w = Window.partitionBy("terminal_id").orderBy("event_date").rowsBetween(-6, 0)
    rolling = F.sum("day_count").over(w)
    return full.select("terminal_id", "event_date", "day_count",
                       rolling.cast("long").alias("rolling_7d"),
                       (rolling / F.lit(7.0)).alias("rolling_mean_7d"))


def terminal_daily_rank(clean_movements: DataFrame) -> DataFrame:
    """Rank terminals within each arrival day by arrivals, with their share of the day."""
    daily = (clean_movements.where(F.col("terminal_id").isNotNull())
             .groupBy(F.to_date("arrival_time").alias("event_date"), "terminal_id")
             .agg(F.count(F.lit(1)).alias("arrivals")))
    by_day = Window.partitionBy("event_date")
    return daily.select(
        "event_date", "terminal_id", "arrivals",
        F.rank().over(by_day.orderBy(F.desc("arrivals"))).cast("int").alias("day_rank"),
        (F.col("arrivals") / F.sum("arrivals").over(by_day)).alias("day_share"))


def throughput_rollup(clean_movements: DataFrame) -> DataFrame:
    """Arrivals and weight by terminal and month, with terminal subtotals and a total."""
    m = clean_movements.withColumn("month", F.trunc(F.to_date("arrival_time"), "month"))
    agg = m.rollup("terminal_id", "month").agg(
        F.count(F.lit(1)).alias("arrivals"),
        F.sum("weight_kg").cast("decimal(38,0)").alias("weight_kg"),
        F.grouping_id().alias("_g"))
    level = (F.when(F.col("_g") == 0, "detail").when(F.col("_g") == 1, "terminal")
             .otherwise("total"))
    return agg.select(level.alias("level"), "terminal_id", "month", "arrivals", "weight_kg")


def terminal_peak_hours(clean_movements: DataFrame, top: int = 3) -> DataFrame:
    """Hours of the day ranked by arrivals per terminal; dense ranks 1 to ``top``."""
    hourly = (clean_movements
              .groupBy("terminal_id", F.hour("arrival_time").alias("hour_of_day"))
              .agg(F.count(F.lit(1)).alias("arrivals")))
    per_terminal = Window.partitionBy("terminal_id")
    ranked = hourly.select(
        "terminal_id", F.col("hour_of_day").cast("int").alias("hour_of_day"), "arrivals",
        F.dense_rank().over(per_terminal.orderBy(F.desc("arrivals"))).cast("int").alias("peak_rank"),
        (F.col("arrivals") / F.sum("arrivals").over(per_terminal)).alias("share"))
    return ranked.where(F.col("peak_rank") <= top)


def crane_productivity_daily(clean_movements: DataFrame) -> DataFrame:
    """Moves, distinct boxes and weight per quay crane and arrival day."""
    return (clean_movements.where(F.col("crane_id").isNotNull())
            .groupBy("terminal_id", "crane_id", F.to_date("arrival_time").alias("move_date"))
            .agg(F.count(F.lit(1)).alias("moves"),
                 F.countDistinct("container_id").alias("containers"),
                 F.sum("weight_kg").cast("decimal(38,0)").alias("total_weight_kg")))


def gate_daily_traffic(clean_movements: DataFrame) -> DataFrame:
    """Gate-in (arrival) and gate-out (departure) counts per gate and day, one pass."""
    events = clean_movements.select(
        "terminal_id", "gate_id",
        F.explode(F.array(
            F.struct(F.to_date("arrival_time").alias("d"), F.lit(1).alias("i"), F.lit(0).alias("o")),
            F.struct(F.to_date("departure_time").alias("d"), F.lit(0).alias("i"), F.lit(1).alias("o")),
        )).alias("e"))
    agg = (events.where(F.col("e.d").isNotNull())
           .groupBy("terminal_id", "gate_id", F.col("e.d").alias("traffic_date"))
           .agg(F.sum("e.i").cast("long").alias("arrivals"),
                F.sum("e.o").cast("long").alias("departures")))
    return agg.withColumn("net", F.col("arrivals") - F.col("departures"))


def yard_inventory_at(clean_movements: DataFrame, at: str) -> DataFrame:
    """Boxes on each terminal at instant ``at``: arrived at or before it, not yet departed."""
    t = timestamp_literal(at)
    on_yard = clean_movements.where((F.col("arrival_time") <= t) & (t < F.col("departure_time")))
    agg = on_yard.groupBy("terminal_id", "container_id").agg(
        F.max(F.struct("arrival_time", "departure_time")).alias("last"),
        F.count(F.lit(1)).alias("movements"))
    return agg.select(
        "terminal_id", "container_id", F.col("last.arrival_time").alias("arrived"),
        F.col("last.departure_time").alias("due_out"),
        whole_hours(F.col("last.arrival_time"), t).alias("hours_on_terminal"),
        "movements")


def _hour_index(ts: Column) -> Column:
    """Whole hours since 1970-01-01 00:00 of the hour containing ``ts`` (zone-less)."""
    return (F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long") * 24
            + F.hour(ts))


def _ceil_hour_index(ts: Column) -> Column:
    exact = (F.minute(ts) == 0) & (F.second(ts) == 0) & (F.date_trunc("second", ts) == ts)
    return _hour_index(ts) + F.when(exact, 0).otherwise(1)


def yard_occupancy_hourly(clean_movements: DataFrame, start: str, end: str) -> DataFrame:
    """Rows on the terminal at the start of each hour in [start, end], and arrivals per hour.

    A stay [arrival, departure) covers the hour starts from ceil(arrival) up to
    but excluding ceil(departure).  Each stay becomes a +1 and a -1 at those
    hours; per (terminal, hour) the changes are summed, and a running sum over
    the dense hour grid of each terminal gives the occupancy.  The work is one
    aggregate of the movements plus a window over terminals x hours.
    """
    s_idx = _hour_index(timestamp_literal(start))
    e_idx = _hour_index(timestamp_literal(end))
    m = clean_movements.select(
        "terminal_id", _ceil_hour_index(F.col("arrival_time")).alias("a"),
        _ceil_hour_index(F.col("departure_time")).alias("d"),
        _hour_index(F.col("arrival_time")).alias("af"))
    changes = m.select("terminal_id", F.explode(F.array(
        F.struct(F.when(F.col("a") < F.col("d"), F.greatest("a", s_idx)).alias("h"),
                 F.lit(1).alias("delta"), F.lit(0).alias("arr")),
        F.struct(F.when(F.col("a") < F.col("d"), F.greatest("d", s_idx)).alias("h"),
                 F.lit(-1).alias("delta"), F.lit(0).alias("arr")),
        F.struct(F.col("af").alias("h"), F.lit(0).alias("delta"), F.lit(1).alias("arr")),
    )).alias("e"))
    per_hour = (changes.where(F.col("e.h").isNotNull() & (F.col("e.h") <= e_idx)
                              & ((F.col("e.arr") == 0) | (F.col("e.h") >= s_idx)))
                .groupBy("terminal_id", F.col("e.h").alias("h"))
                .agg(F.sum("e.delta").alias("delta"), F.sum("e.arr").alias("arrivals")))
    terminals = clean_movements.select("terminal_id").distinct()
    grid = terminals.select(F.col("terminal_id").alias("g_terminal"),
                            F.explode(F.sequence(s_idx, e_idx)).alias("g_h"))
    full = grid.join(per_hour, _nse(grid.g_terminal, per_hour.terminal_id)
                     & (grid.g_h == per_hour.h), "left")
    w = (Window.partitionBy("g_terminal").orderBy("g_h")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return full.select(
        F.col("g_terminal").alias("terminal_id"),
        F.timestamp_add("HOUR", F.col("g_h") - s_idx, timestamp_literal(start)).alias("hour_start"),
        F.sum(F.coalesce(F.col("delta"), F.lit(0))).over(w).cast("long").alias("occupancy"),
        F.coalesce(F.col("arrivals"), F.lit(0)).cast("long").alias("arrivals_in_hour"))


def carrier_dwell_monthly(clean_movements: DataFrame, clean_shipments: DataFrame) -> DataFrame:
    """Moves, mean and longest dwell per shipping line and arrival month.

    The line of a move is its booking's carrier, upper-cased and trimmed (the
    smallest such value when revisions disagree), so every move counts once
    and case or padding variants of a line report together; moves whose
    booking has no clean shipment row form the NULL group.
    """
    carriers = (clean_shipments.groupBy("shipment_id")
                .agg(F.min(F.nullif(F.upper(F.trim("carrier")), F.lit(""))).alias("carrier")))
    m = clean_movements.join(carriers, "shipment_id", "left")
    return (m.groupBy("carrier", F.trunc(F.to_date("arrival_time"), "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("moves"),
                 F.avg(F.col("dwell_hours").cast("double")).alias("mean_dwell_hours"),
                 F.max("dwell_hours").alias("max_dwell_hours")))


def truck_gate_turns(clean_movements: DataFrame) -> DataFrame:
    """Truck visits (moves with no quay crane) per terminal, gate and hour of arrival,
    with their mean dwell, for gate staffing."""
    return (clean_movements.where(F.col("crane_id").isNull())
            .groupBy("terminal_id", "gate_id", F.hour("arrival_time").cast("int").alias("hour_of_day"))
            .agg(F.count(F.lit(1)).alias("visits"),
                 F.avg(F.col("dwell_hours").cast("double")).alias("mean_dwell_hours")))
