"""Graph queries over shipment legs and shared bookings, as iterated DataFrame joins.

Port queries are breadth-first fixpoints, groups of boxes merge linked bookings: each round is one join and one aggregate
over the current frontier, the loop stops when a round adds nothing, and the
lineage is cut every round by files in the session's shared
folder, so plans stay small and a lost executor recomputes one round only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harborlake.operators.containers import PLACEHOLDER_BOOKING
from harborlake.session import kept


def _cut(df: DataFrame) -> DataFrame:
    return kept(df, "graph")


def port_network_reachability(clean_shipments: DataFrame) -> DataFrame:
    """Every (from_port, to_port) reachable by one or more legs, with the fewest legs
    and the number of distinct legs leaving from_port."""
    legs = (clean_shipments.where(F.col("origin_port").isNotNull()
                                  & F.col("destination_port").isNotNull())
            .select(F.col("origin_port").alias("src"), F.col("destination_port").alias("dst"))
            .distinct())
    legs = _cut(legs)
    reached = _cut(legs.select(F.col("src").alias("from_port"), F.col("dst").alias("to_port"),
                               F.lit(1).alias("hops")))
    frontier = reached
    rounds = 1
    while True:
        step = (frontier.join(legs, frontier.to_port == legs.src)
                .select("from_port", F.col("dst").alias("to_port"))
                .distinct()
                .join(reached.select("from_port", "to_port"), ["from_port", "to_port"], "left_anti")
                .withColumn("hops", F.lit(rounds + 1)))
        step = _cut(step)
        if step.isEmpty():
            break
        reached = _cut(reached.unionByName(step))
        frontier = step
        rounds += 1
    via = legs.groupBy(F.col("src").alias("from_port")).agg(F.count(F.lit(1)).alias("via_count"))
    return (reached.where(F.col("from_port") != F.col("to_port"))
            .join(via, "from_port")
            .select("from_port", "to_port", F.col("hops").cast("int"), "via_count"))


def timetable(booking_versions: DataFrame) -> DataFrame:
    """Legs between different ports from the current booking versions: a leg leaves at eta and arrives at etd.

    Legs that a later or equal departure between the same ports beats or equals are left
    out.  One task sorts a pair of ports by its distinct departure times, which the span
    of the timetable bounds, however many bookings there are.
    """
    legs = (booking_versions.where("is_current and origin_port <> destination_port")
            .groupBy(F.col("origin_port").alias("port"), F.col("destination_port").alias("next_port"),
                     F.col("eta").alias("time")).agg(F.min("etd").alias("arrival")))
    later = Window.partitionBy("port", "next_port").orderBy(F.desc("time")).rowsBetween(Window.unboundedPreceding, -1)
    return (legs.withColumn("later", F.min("arrival").over(later))
            .where("later is null or arrival < later").drop("later"))


def earliest_port_connections(legs: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Earliest arrival per start day and pair of ports, by any number of legs and by one.

    Each round takes every port reached earlier than before and looks up the best leg
    to each next port from that time on: a running minimum over legs and arrivals in
    order of time.  It ends when no port is reached earlier any more.
    """
    legs = _cut(legs)
    routes = legs.select("port", "next_port").distinct()
    key = ["start_date", "from_port", "port"]
    day = F.explode(F.sequence(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
    reached = _cut(routes.select(F.col("port").alias("from_port"), "port").distinct().withColumn("start_date", day)
                   .select(*key, F.col("start_date").cast("timestamp_ntz").alias("arrival")))
    # Legs come before arrivals of the same instant, so that changing at that instant is possible.
    onward = (Window.partitionBy("port", "next_port").orderBy(F.desc("time"), F.col("start_date").isNotNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    direct, newer = None, reached
    while direct is None or not newer.isEmpty():
        waiting = newer.withColumnRenamed("arrival", "time").join(routes, "port")
        found = (waiting.unionByName(legs, allowMissingColumns=True)
                 .withColumn("arrival", F.min("arrival").over(onward))
                 .where("start_date is not null and arrival is not null")
                 .groupBy("start_date", "from_port", F.col("next_port").alias("port")).agg(F.min("arrival").alias("arrival")))
        known = reached.withColumnRenamed("arrival", "known")
        newer = _cut(found.join(known, key, "left").where("known is null or arrival < known").drop("known"))
        if direct is None:
            direct = newer.withColumnRenamed("arrival", "direct_arrival")
        reached = _cut(known.join(newer, key, "full").select(*key, F.coalesce("arrival", "known").alias("arrival")))
    return (reached.where("from_port <> port").join(direct, key, "left")
            .select("start_date", "from_port", F.col("port").alias("to_port"), "arrival", "direct_arrival"))


def _contracted(edges: DataFrame) -> DataFrame:
    """(node, label) for every node of ``edges`` (a, b); nodes have the same label where edges connect them.

    Each round every node joins the first of its neighbours or stays itself, and only edges
    between different nodes go on to the next.  The first round takes nodes in their own order,
    later ones in a new mixed order each, so that any shape, long chains too, shrinks by a
    constant share a round and all rounds together cost little more than the first.
    """
    rounds, edges = [], _cut(edges)
    while not edges.isEmpty():
        def place(node: str) -> Column:
            mixed = F.xxhash64(F.lit(len(rounds)), node) if rounds else F.lit(0).cast("long")
            return F.struct(mixed.alias("place"), F.col(node).alias("node"))
        both = edges.select("a", "b").union(edges.select("b", "a"))
        joined = _cut(both.groupBy("a").agg(F.min(place("b")).alias("first"))
                      .select(F.col("a").alias("node"), F.least("first", place("a"))["node"].alias("label")))
        rounds.append(joined)
        edges = _cut(edges.join(joined.toDF("a", "_a"), "a").join(joined.toDF("b", "_b"), "b").where("_a <> _b")
                     .select(F.least("_a", "_b").alias("a"), F.greatest("_a", "_b").alias("b")).distinct())
    if not rounds:
        return edges.toDF("node", "label")
    labels = rounds.pop()
    while rounds:
        later = labels.toDF("label", "_label")
        labels = _cut(rounds.pop().join(later, "label", "left").select("node", F.coalesce("_label", "label").alias("label")))
    return labels


def container_co_travel_groups(clean_movements: DataFrame,
                               placeholder: str = PLACEHOLDER_BOOKING) -> DataFrame:
    """Connected components of boxes linked through shared bookings.

    Bookings are far fewer than boxes, so the components are those of bookings: each box
    links its first booking with its others.  A box without a booking is a group alone.
    The group's name is the smallest container_id in it.
    """
    pairs = _cut(clean_movements.where(F.col("container_id").isNotNull())
                 .select("container_id", F.when(F.col("shipment_id") != placeholder, F.col("shipment_id")).alias("shipment_id"))
                 .distinct())
    boxes = _cut(pairs.groupBy("container_id").agg(F.min("shipment_id").alias("a")))
    links = (pairs.join(boxes, "container_id").where(F.col("shipment_id") > F.col("a"))
             .select("a", F.col("shipment_id").alias("b")).distinct())
    placed = (boxes.where("a is not null").join(_contracted(links).toDF("a", "label"), "a", "left")
              .select("container_id", F.coalesce("label", "a").alias("label")))
    groups = placed.groupBy("label").agg(F.min("container_id").alias("group_id"), F.count(F.lit(1)).alias("group_size"))
    alone = boxes.where("a is null").select("container_id", F.col("container_id").alias("group_id"),
                                            F.lit(1).cast("long").alias("group_size"))
    return placed.join(groups, "label").select("container_id", "group_id", "group_size").union(alone)
