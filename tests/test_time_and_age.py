"""Times beside line breaks and clock changes, and stream files with old dates."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from harborlake.functions.scalar import parse_number, parse_timestamp, whole_hours, whole_minutes
from harborlake.sources.tables import file_stream


def test_a_trailing_line_break_is_not_part_of_a_value(spark):
    row = spark.range(1).select(parse_timestamp(F.lit("2025-10-01 10:00:00\n")).alias("t"),
                                parse_number(F.lit("12\n")).alias("n")).first()
    assert row.t is None and row.n is None


@pytest.mark.parametrize("zone", ["UTC", "Europe/Berlin"])
def test_differences_do_not_depend_on_the_session_time_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        a, b = (F.lit(t).cast("timestamp_ntz") for t in ("2025-03-30 01:30:00", "2025-03-30 03:29:59"))
        assert tuple(spark.range(1).select(whole_hours(a, b), whole_minutes(a, b), whole_minutes(b, a)).first()) == (1, 119, -119)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_a_stream_reads_files_of_any_age(spark, tmp_path):
    folder = str(tmp_path / "in")
    for k in range(2):
        spark.range(k, k + 1).coalesce(1).write.mode("append").parquet(folder)
    old = next(f for f in os.listdir(folder) if f.endswith(".parquet"))
    os.utime(os.path.join(folder, old), (1e9, 1e9))
    query = (file_stream(spark).schema("id long").parquet(folder).writeStream.format("parquet")
             .option("checkpointLocation", str(tmp_path / "progress")).trigger(availableNow=True).start(str(tmp_path / "out")))
    query.awaitTermination()
    assert sorted(r.id for r in spark.read.parquet(str(tmp_path / "out")).collect()) == [0, 1]
