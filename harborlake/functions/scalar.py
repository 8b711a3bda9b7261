"""Scalar column functions: null tokens, strict parsing, hour arithmetic, rules.

Everything here is a composition of built-in expressions, so it stays inside
whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values that the CSV format turns into NULL (exact, case-sensitive).
NULL_TOKENS = ("NULL", "null", "")

# The one accepted time layout, yyyy-MM-dd HH:mm:ss with padded fields and a
# 00-23 hour; the cast then rejects impossible calendar dates.
TIMESTAMP_LAYOUT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"

# A plain decimal number: optional sign, digits, optional fraction.
NUMBER_LAYOUT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def nullify(c: Column, tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """NULL when the text is exactly one of the null tokens, else unchanged."""
    return F.when(~c.isin(*tokens), c)


def parse_timestamp(c: Column) -> Column:
    """Zone-less timestamp from exactly ``yyyy-MM-dd HH:mm:ss``; NULL otherwise."""
    return F.when(c.rlike(TIMESTAMP_LAYOUT), c.try_cast("timestamp_ntz"))


def parse_number(c: Column) -> Column:
    """Whole number, rounded half away from zero; NULL for anything else."""
    return F.when(c.rlike(NUMBER_LAYOUT), c.try_cast("decimal(38,0)"))


def hour_boundaries(start: Column, end: Column) -> Column:
    """Signed count of clock-hour boundaries crossed from ``start`` to ``end``.

    Whole days between the dates times 24 plus the difference of the hours, so
    10:59 to 11:01 is 1 and a later time within the same clock hour is 0.
    """
    return (F.datediff(F.to_date(end), F.to_date(start)).cast("long") * 24
            + F.hour(end) - F.hour(start)).cast("long")


def hour_number(c: Column) -> Column:
    """Clock hours since 1970 as a whole number, independent of the session time zone."""
    return hour_boundaries(F.lit("1970-01-01").cast("timestamp_ntz"), c)


def whole_minutes(start: Column, end: Column) -> Column:
    """Minutes from ``start`` to ``end``, rounded toward zero."""
    return _whole(start, end, 60)


def whole_hours(start: Column, end: Column) -> Column:
    """Hours from ``start`` to ``end``, rounded toward zero."""
    return _whole(start, end, 3600)


def _clock_micros(c: Column) -> Column:
    seconds = F.hour(c) * 3600 + F.minute(c) * 60 + F.extract(F.lit("SECOND"), c)
    return (seconds * 1_000_000).cast("long")


def _whole(start: Column, end: Column, seconds: int) -> Column:
    """Whole units between two zone-less times, from their dates and clock readings.

    A built-in difference would go through the session's time zone and lose or
    gain an hour where its clocks change.
    """
    micros = (F.datediff(F.to_date(end), F.to_date(start)).cast("long") * 86_400_000_000
              + _clock_micros(end) - _clock_micros(start))
    unit = seconds * 1_000_000
    return ((micros - micros % unit) / unit).cast("long")


def timestamp_literal(value: str | dt.datetime) -> Column:
    """A zone-less timestamp literal, independent of the session time zone."""
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S")
    return F.lit(str(value)).cast("timestamp_ntz")


def lookback_start(as_of: str | dt.date, days: int = 1) -> Column:
    """Midnight ``days`` days before the as-of date, as a zone-less timestamp."""
    return F.date_sub(F.lit(str(as_of)).cast("date"), days).cast("timestamp_ntz")


def in_allow_list(c: Column, values: Sequence[str]) -> Column:
    """Case-insensitive membership; NULL (neither in nor out) for a NULL value."""
    return F.upper(c).isin(*[v.upper() for v in values])


def first_failure(rules: Sequence[tuple[Column, str]]) -> Column:
    """The reason of the first rule whose failure condition is true, else NULL.

    Each rule is ``(fails, reason)``; a NULL condition counts as passing.
    """
    out = None
    for fails, reason in rules:
        out = F.when(fails, F.lit(reason)) if out is None else out.when(fails, F.lit(reason))
    return out


def rounded_ratio(num: Column, den: Column, scale: int = 2,
                  precision: int = 18) -> Column:
    """num / den rounded half away from zero to ``scale`` places, computed exactly.

    q = floor((2 * 10^scale * |num| + den) / (2 * den)) in whole numbers, so no
    intermediate rounding can move a result across a half.  NULL when ``den``
    is 0 or NULL.
    """
    unit = 10 ** scale
    num = num.cast("long")
    den = den.cast("long")
    top = F.abs(num) * (2 * unit) + den
    bottom = den * 2
    # top - (top mod bottom) is an exact multiple of bottom, so the quotient is whole.
    q = F.when(den > 0, ((top - F.pmod(top, bottom)) / bottom).cast("long"))
    signed = F.when(num < 0, -q).otherwise(q)
    return (signed.cast("decimal(38,0)") / F.lit(unit).cast(f"decimal({scale + 1},0)")).cast(
        f"decimal({precision},{scale})")


def percentage(part: Column, total: Column, scale: int = 2) -> Column:
    """part * 100 / total, rounded half up to ``scale`` places, as decimal(5, scale)."""
    return rounded_ratio(part.cast("long") * 100, total, scale, precision=3 + scale)
