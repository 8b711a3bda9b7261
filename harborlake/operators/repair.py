"""Repairs to raw text of rows that failed validation for their format alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TIMES = ("arrival_time", "departure_time", "eta", "etd", "clearance_time")
# A time with one-digit fields, a T before the clock time or a fraction of a second.
LOOSE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}[ T][0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}(\.[0-9]+)?\z"
DAY_FIRST = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}):([0-9]{2})\z"


def repaired_time(text: Column) -> Column:
    """The time as yyyy-MM-dd HH:mm:ss where its format is a known one, else unchanged but for blanks around it."""
    text = F.trim(text)
    plain = F.regexp_replace(F.regexp_replace(text, r"\.[0-9]+\z", ""), "T", " ")
    return (F.when(text.rlike(LOOSE), F.regexp_replace(plain, r"\b([0-9])\b", "0$1"))
            .when(text.rlike(DAY_FIRST), F.regexp_replace(text, DAY_FIRST, "$3-$2-$1 $4:$5:00")).otherwise(text))


def repaired_text(raw: DataFrame) -> DataFrame:
    """Raw rows with known time formats made regular and without blanks around customs statuses."""
    return raw.withColumns({c: repaired_time(F.col(c)) for c in TIMES if c in raw.columns}
                           | {c: F.trim(c) for c in ("clearance_status",) if c in raw.columns})
