"""Column expressions shared by the jobs; all are built-in Spark functions."""

from harborlake.functions.scalar import (
    NULL_TOKENS, hour_boundaries, in_allow_list, lookback_start, nullify,
    parse_number, parse_timestamp, percentage, rounded_ratio, timestamp_literal, whole_hours,
    whole_minutes, first_failure,
)
