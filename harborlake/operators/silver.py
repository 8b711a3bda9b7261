"""Typing and validation of the three feeds.

Each function is a pure projection over a DataFrame, so the same code types a
batch table, one micro-batch or an unbounded stream.  Validation tags every row
with its first failing rule in one pass, so clean and error rows come from one
scan and ``clean + error = typed`` holds by construction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harborlake import schemas as S
from harborlake.functions import (first_failure, hour_boundaries, in_allow_list, nullify,
                                  parse_number, parse_timestamp, timestamp_literal)

# Customs statuses accepted after upper-casing.
CLEARANCE_STATUSES = ("CLEARED", "HOLD", "SCAN_REQUIRED")


def _text(name: str) -> Column:
    return nullify(F.col(name)).alias(name)


def type_movements(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse both times, upper-case status, parse weight and derive dwell hours."""
    arrival = parse_timestamp(nullify(F.col("arrival_time")))
    departure = parse_timestamp(nullify(F.col("departure_time")))
    parsed = raw.select(
        _text("container_id"), _text("shipment_id"), _text("terminal_id"),
        arrival.alias("arrival_time"), departure.alias("departure_time"),
        F.upper(nullify(F.col("status"))).alias("status"), _text("gate_id"), _text("crane_id"),
        parse_number(nullify(F.col("weight"))).alias("weight_kg"), *keep)
    return parsed.select(
        *[c for c in S.MOVEMENT_TYPED.fieldNames() if c != "dwell_hours"],
        hour_boundaries(F.col("arrival_time"), F.col("departure_time")).alias("dwell_hours"),
        *keep)


def type_shipments(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse eta and etd; every other column passes through after null tokens."""
    return raw.select(
        _text("shipment_id"), _text("vessel_name"), _text("carrier"), _text("origin_port"),
        _text("destination_port"),
        parse_timestamp(nullify(F.col("eta"))).alias("eta"),
        parse_timestamp(nullify(F.col("etd"))).alias("etd"),
        _text("voyage_no"), *keep)


def type_customs(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse clearance_time; the status keeps its original case."""
    return raw.select(
        _text("container_id"), _text("import_export"), _text("clearance_status"),
        parse_timestamp(nullify(F.col("clearance_time"))).alias("clearance_time"),
        _text("officer_id"), _text("tariff_code"), *keep)


def movement_rules() -> list[tuple[Column, str]]:
    """Movement validation rules in priority order: (fails, reason)."""
    return [
        (F.col("container_id").isNull(), "MISSING_CONTAINER_ID"),
        (F.col("arrival_time").isNull(), "INVALID_ARRIVAL_TIME"),
        (F.col("departure_time").isNull(), "INVALID_DEPARTURE_TIME"),
        (F.col("dwell_hours") < 0, "NEGATIVE_DWELL_TIME"),
        (F.col("shipment_id").isNull(), "UNKNOWN"),
    ]


def shipment_rules() -> list[tuple[Column, str]]:
    return [
        (F.col("shipment_id").isNull(), "MISSING_SHIPMENT_ID"),
        (F.col("eta").isNull(), "INVALID_ETA"),
        (F.col("etd").isNull(), "INVALID_ETD"),
        (F.col("etd") < F.col("eta"), "ETD_BEFORE_ETA"),
    ]


def customs_rules() -> list[tuple[Column, str]]:
    return [
        (F.col("container_id").isNull(), "MISSING_CONTAINER_ID"),
        (F.col("clearance_time").isNull(), "INVALID_CLEARANCE_TIME"),
        (F.col("clearance_status").isNull(), "MISSING_CLEARANCE"),
        (~in_allow_list(F.col("clearance_status"), CLEARANCE_STATUSES), "UNKNOWN_CLEARANCE_STATUS"),
    ]


def route(typed: DataFrame, rules: Sequence[tuple[Column, str]], now: str) -> DataFrame:
    """Tag each row: route 'clean' or 'error', the first failing reason and the log time."""
    reason = first_failure(rules)
    return (typed
            .withColumn("error_reason", reason)
            .withColumn("route", F.when(F.col("error_reason").isNull(), F.lit("clean"))
                        .otherwise(F.lit("error")))
            .withColumn("error_logged_time",
                        F.when(F.col("route") == "error", timestamp_literal(now))))


def routed_columns(typed_schema, keep: Sequence[str] = ()) -> list[str]:
    return [*typed_schema.fieldNames(), "route", "error_reason", "error_logged_time", *keep]


def split_movements(typed: DataFrame, now: str, keep: Sequence[str] = ()) -> DataFrame:
    return route(typed, movement_rules(), now).select(*routed_columns(S.MOVEMENT_TYPED, keep))


def split_shipments(typed: DataFrame, now: str, keep: Sequence[str] = ()) -> DataFrame:
    return route(typed, shipment_rules(), now).select(*routed_columns(S.SHIPMENT_TYPED, keep))


def split_customs(typed: DataFrame, now: str, keep: Sequence[str] = ()) -> DataFrame:
    return route(typed, customs_rules(), now).select(*routed_columns(S.CUSTOMS_TYPED, keep))


def clean_rows(routed: DataFrame) -> DataFrame:
    """The clean rows of a routed frame, without the routing columns."""
    return routed.where(F.col("route") == "clean").drop("route", "error_reason", "error_logged_time")


def error_rows(routed: DataFrame) -> DataFrame:
    """Error rows as the error table stores them: typed columns, log time, reason."""
    return routed.where(F.col("route") == "error").drop("route")


TYPERS = {"movements": type_movements, "shipments": type_shipments, "customs": type_customs}
SPLITTERS = {"movements": split_movements, "shipments": split_shipments, "customs": split_customs}
