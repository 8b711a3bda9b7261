"""Declared schemas of every layer and the three feed definitions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampNTZType()
DATE = T.DateType()
LONG = T.LongType()
WEIGHT = T.DecimalType(38, 0)


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Columns of the raw feeds, in file order.
MOVEMENT_COLUMNS = ("container_id", "shipment_id", "terminal_id", "arrival_time",
                    "departure_time", "status", "gate_id", "crane_id", "weight")
SHIPMENT_COLUMNS = ("shipment_id", "vessel_name", "carrier", "origin_port",
                    "destination_port", "eta", "etd", "voyage_no")
CUSTOMS_COLUMNS = ("container_id", "import_export", "clearance_status",
                   "clearance_time", "officer_id", "tariff_code")

# Every raw row remembers the landed file it came from.
LINEAGE = (("file_name", S), ("landed_at", TS))

MOVEMENT_RAW = struct(*[(c, S) for c in MOVEMENT_COLUMNS], *LINEAGE)
SHIPMENT_RAW = struct(*[(c, S) for c in SHIPMENT_COLUMNS], *LINEAGE)
CUSTOMS_RAW = struct(*[(c, S) for c in CUSTOMS_COLUMNS], *LINEAGE)

MOVEMENT_TYPED = struct(
    ("container_id", S), ("shipment_id", S), ("terminal_id", S),
    ("arrival_time", TS), ("departure_time", TS), ("status", S), ("gate_id", S),
    ("crane_id", S), ("weight_kg", WEIGHT), ("dwell_hours", LONG))
SHIPMENT_TYPED = struct(
    ("shipment_id", S), ("vessel_name", S), ("carrier", S), ("origin_port", S),
    ("destination_port", S), ("eta", TS), ("etd", TS), ("voyage_no", S))
CUSTOMS_TYPED = struct(
    ("container_id", S), ("import_export", S), ("clearance_status", S),
    ("clearance_time", TS), ("officer_id", S), ("tariff_code", S))

ROUTE_FIELDS = (("route", S), ("error_reason", S), ("error_logged_time", TS))


def routed(typed: T.StructType) -> T.StructType:
    return struct(*[(f.name, f.dataType) for f in typed.fields], *ROUTE_FIELDS)


def repaired(typed: T.StructType) -> T.StructType:
    return struct(*[(f.name, f.dataType) for f in routed(typed).fields], ("old_reason", S), *LINEAGE)


def with_error(typed: T.StructType) -> T.StructType:
    return struct(*[(f.name, f.dataType) for f in typed.fields],
                  ("error_logged_time", TS), ("error_reason", S))


DIM_CONTAINER = struct(("container_id", S))
DIM_SHIPMENT = struct(("shipment_id", S), ("vessel_name", S), ("carrier", S),
                      ("origin_port", S), ("destination_port", S), ("voyage_no", S))
DIM_TERMINAL = struct(("terminal_id", S))
FACT = struct(
    ("container_id", S), ("shipment_id", S), ("terminal_id", S), ("arrival_time", TS),
    ("departure_time", TS), ("dwell_hours", LONG), ("weight_kg", WEIGHT), ("carrier", S),
    ("vessel_name", S), ("origin_port", S), ("destination_port", S),
    ("import_export", S), ("clearance_status", S), ("clearance_time", TS))

THROUGHPUT_DAILY = struct(("terminal_id", S), ("event_date", DATE),
                          ("container_count", LONG), ("last_updated_ts", TS))
ON_TIME_DAILY = struct(("shipment_date", DATE), ("total_shipments", LONG),
                       ("on_time_shipments", LONG), ("delayed_shipments", LONG),
                       ("on_time_percentage", T.DecimalType(5, 2)), ("last_updated_ts", TS))
CLEARANCE_DAILY = struct(("clearance_date", DATE), ("total_containers", LONG),
                         ("avg_clearance_hours", T.DecimalType(18, 2)),
                         ("delayed_containers", LONG), ("last_updated_ts", TS))


@dataclass(frozen=True)
class Feed:
    """One CSV feed: its name, raw table, file-name pattern and columns."""

    name: str            # movements, shipments or customs
    raw_table: str       # bronze table name
    pattern: str         # whole-name regular expression of its landed files
    columns: tuple[str, ...]
    raw_schema: T.StructType
    typed_schema: T.StructType


# File-name patterns of the three feeds (whole base name, case-sensitive);
# only the customs pattern admits a prefix.
MOVEMENTS = Feed("movements", "movement_feed", r"container_movement.*\.csv",
                 MOVEMENT_COLUMNS, MOVEMENT_RAW, MOVEMENT_TYPED)
SHIPMENTS = Feed("shipments", "shipment_feed", r"shipment_details.*\.csv",
                 SHIPMENT_COLUMNS, SHIPMENT_RAW, SHIPMENT_TYPED)
CUSTOMS = Feed("customs", "customs_feed", r".*customs_data.*\.csv",
               CUSTOMS_COLUMNS, CUSTOMS_RAW, CUSTOMS_TYPED)
FEEDS = (MOVEMENTS, SHIPMENTS, CUSTOMS)
FEEDS_BY_NAME = {f.name: f for f in FEEDS}
