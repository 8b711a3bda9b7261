"""Loading landed CSV files, given as one row per line of text.

The landing area is a table of ``(file_name, landed_at, line_no, line)``.
Parsing is a projection of built-in expressions: drop one trailing carriage
return, skip the header and empty lines, split at commas outside double
quotes, strip enclosing quotes, undouble inner quotes and turn the null tokens
into NULL.  A file with any record of the wrong field count is rejected whole
through an anti-join on its name, so files load all or nothing and no file's
lines ever need to meet in one task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harborlake import schemas as S
from harborlake.functions import nullify

# A comma and the field after it.  A comma inside quotes belongs to the field; quotes that
# are not closed reach to the end of the record.
FIELD = r',([^",]*+(?:"[^"]*+(?:"|\z)[^",]*+)*+)'


def whole_name(pattern: str) -> str:
    return f"^(?:{pattern})$"


def record_text(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, "\r\\z", "")


def split_fields(text: Column) -> Column:
    """Fields of one CSV record: enclosing quotes removed, doubled quotes undoubled."""
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD)), _unquote)


def _unquote(x: Column) -> Column:
    quoted = (F.length(x) >= 2) & x.startswith('"') & x.endswith('"')
    inner = F.regexp_replace(F.regexp_extract(x, r'(?s)^"(.*)"$', 1), '""', '"')
    return F.when(quoted, inner).otherwise(x)


def feed_of(file_name: Column) -> Column:
    """The feed whose name pattern matches the whole file name, checked in feed order."""
    out = None
    for feed in S.FEEDS:
        hit = file_name.rlike(whole_name(feed.pattern))
        out = F.when(hit, F.lit(feed.name)) if out is None else out.when(hit, F.lit(feed.name))
    return out


def records(lines: DataFrame) -> DataFrame:
    """Record lines (not the header, not empty) with their parsed fields."""
    text = record_text(F.col("line"))
    return (lines.where((F.col("line_no") > 1) & (text != ""))
            .select("file_name", "landed_at", "line_no", split_fields(text).alias("fields")))


def parse_feed_files(lines: DataFrame, feed: S.Feed,
                     loaded_names: DataFrame | None = None,
                     keep: Callable[[DataFrame], DataFrame] = lambda names: names,
                     ) -> tuple[DataFrame, DataFrame]:
    """Rows of the feed's new, well-formed files and the names of its malformed files.

    ``loaded_names`` (one column, file_name) lists files already loaded; they
    are skipped even when their content changed.  ``keep`` may store the names of
    the malformed files and return them reread, so that they are looked for once.
    """
    mine = lines.where(F.col("file_name").rlike(whole_name(feed.pattern)))
    if loaded_names is not None:
        mine = mine.join(loaded_names.select("file_name").distinct(), "file_name", "left_anti")
    recs = records(mine)
    width = len(feed.columns)
    bad = keep(recs.where(F.size("fields") != width).select("file_name").distinct())
    good = recs.join(bad, "file_name", "left_anti")
    rows = good.select(*[nullify(F.col("fields")[i]).alias(c) for i, c in enumerate(feed.columns)],
                       "file_name", F.col("landed_at").cast("timestamp_ntz").alias("landed_at"))
    return rows, bad


def landing_file_inventory(lines: DataFrame, loaded: dict[str, DataFrame]) -> DataFrame:
    """Every landed file: feed, size, line and record counts, and what the next load does.

    ``loaded`` maps a feed name to a frame of the file names its table holds.
    State is 'ignored' (no feed), 'already_loaded', 'malformed' or 'new'.
    """
    text = record_text(F.col("line"))
    is_record = (F.col("line_no") > 1) & (text != "")
    width = F.lit(None).cast("int")
    for feed in S.FEEDS:
        width = F.when(F.col("feed") == feed.name, F.lit(len(feed.columns))).otherwise(width)
    tagged = lines.withColumn("feed", feed_of(F.col("file_name")))
    bad_record = is_record & (F.size(split_fields(text)) != width)
    per_file = tagged.groupBy("file_name").agg(
        F.min("landed_at").cast("timestamp_ntz").alias("landed_at"),
        F.first("feed").alias("feed"),
        F.count(F.lit(1)).alias("line_count"),
        F.count_if(is_record).alias("record_count"),
        F.sum(F.octet_length("line")).cast("long").alias("text_bytes"),
        F.bool_or(bad_record).alias("_bad"))
    names = None
    for feed in S.FEEDS:
        if feed.name in loaded:
            part = loaded[feed.name].select("file_name").distinct().withColumn(
                "_feed", F.lit(feed.name))
            names = part if names is None else names.unionByName(part)
    if names is not None:
        names = names.withColumn("_loaded", F.lit(True))
        per_file = per_file.join(
            names, (per_file.file_name == names.file_name) & (per_file.feed == names._feed),
            "left").drop(names.file_name).drop("_feed")
    else:
        per_file = per_file.withColumn("_loaded", F.lit(None).cast("boolean"))
    state = (F.when(F.col("feed").isNull(), "ignored")
             .when(F.col("_loaded"), "already_loaded")
             .when(F.col("_bad"), "malformed").otherwise("new"))
    return per_file.select("file_name", "landed_at", "feed", "line_count", "record_count",
                           "text_bytes", state.alias("state"))
