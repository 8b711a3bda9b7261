"""Unclosed quotes, quarantine repairs and the CSV archive, on text corrupted on purpose for these tests."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from harborlake import schemas as S
from harborlake.operators.repair import repaired_time
from harborlake.plans import catalog, jobs
from harborlake.sources.archive import restore_table, write_archive
from harborlake.sources.landing import split_fields
from harborlake.sources.tables import Store
from tests.conftest import data_dir


@pytest.mark.parametrize("line, fields", [
    ('a,b,c', ["a", "b", "c"]), (',,', ["", "", ""]), ('', [""]), ('"a,b",c', ["a,b", "c"]),
    ('"C1,b,c', ['"C1,b,c']), ('a,b,"c', ["a", "b", '"c']), ('a,"b,c', ["a", '"b,c']), ('a",b",c', ['a",b"', "c"]),
    ('"say ""x, y""",z', ['say "x, y"', "z"]), ('x"y"z,"",q', ['x"y"z', "", "q"]), ("r" * 50_000 + ",b", ["r" * 50_000, "b"]),
])
def test_commas_separate_outside_quotes(spark, line, fields):
    assert spark.createDataFrame([(line,)], "line string").select(split_fields(F.col("line"))).first()[0] == fields


def test_known_time_formats_become_regular(spark):
    same = ["2025-08-01", "n/a", "01/13/25 10:00", "1/8/2025 10:00", "2025-08-01 10:00", None, "tomorrow 2025"]
    cases = {" 2025-08-01 10:00:00 ": "2025-08-01 10:00:00", "2025-8-1 9:5:7": "2025-08-01 09:05:07",
             "2025-08-01T10:00:00": "2025-08-01 10:00:00", "2025-08-01 10:00:00.987": "2025-08-01 10:00:00",
             "31/08/2025 07:45": "2025-08-31 07:45:00", "2025-2-30T1:00:00": "2025-02-30 01:00:00"} | {x: x for x in same}
    rows = spark.createDataFrame([(k,) for k in cases], "t string").select("t", repaired_time(F.col("t")).alias("r")).collect()
    assert {r.t: r.r for r in rows} == cases


def _plain_time(text: str | None) -> dt.datetime | None:
    text = (text or "").strip(" ")
    found = re.fullmatch(r"(\d{4})-(\d\d?)-(\d\d?)[ T](\d\d?):(\d\d?):(\d\d?)(?:\.\d+)?", text)
    parts = found.groups() if found else None
    if found := re.fullmatch(r"(\d\d)/(\d\d)/(\d{4}) (\d\d):(\d\d)", text):
        parts = (*found.group(3, 2, 1, 4, 5), "0")
    try:
        return dt.datetime(*map(int, parts)) if parts else None
    except ValueError:
        return None


def _plain_reason(r) -> str | None:
    """The reason of a customs row after repairs."""
    status = (r.clearance_status or "").strip(" ")
    if r.container_id in (None, "", "NULL", "null"):
        return "MISSING_CONTAINER_ID"
    if _plain_time(r.clearance_time) is None:
        return "INVALID_CLEARANCE_TIME"
    if status in ("", "NULL", "null"):
        return "MISSING_CLEARANCE"
    return None if status.upper() in ("CLEARED", "HOLD", "SCAN_REQUIRED") else "UNKNOWN_CLEARANCE_STATUS"


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_repaired_rows_move_to_the_clean_table(spark, tmp_path, sample):
    folder = data_dir(sample)
    store = Store(str(tmp_path / "store"), folder)
    for feed in S.FEEDS:
        jobs.type_new_rows(spark, store, feed)
        jobs.split_new_rows(spark, store, feed, catalog.NOW)
    before = {f.name: Counter(r.route for r in jobs.read(spark, store, f"routed_{f.name}").collect()) for f in S.FEEDS}
    moved = jobs.repair_all(spark, store, catalog.NOW)
    after = {f.name: Counter(r.route for r in jobs.read(spark, store, f"routed_{f.name}").collect()) for f in S.FEEDS}
    assert all(n > 0 for n in moved.values())
    assert all(after[k]["clean"] == before[k]["clean"] + n and after[k]["error"] == before[k]["error"] - n
               for k, n in moved.items())
    raw = spark.read.parquet(f"{folder}/customs_feed.parquet").collect()
    assert Counter(map(_plain_reason, raw)) == Counter(
        r.error_reason for r in jobs.read(spark, store, "routed_customs").collect())
    assert jobs.repair_all(spark, store, catalog.NOW) == dict.fromkeys(moved, 0)
    assert after["customs"] == Counter(r.route for r in jobs.read(spark, store, "routed_customs").collect())


def test_every_error_row_is_counted_once(spark):
    rows = catalog.quarantine_repair(spark, data_dir("odd")).collect()
    errors = catalog.layers(spark, data_dir("odd")).routed(S.MOVEMENTS).where("route = 'error'")
    want = {r.error_reason: r["count"] for r in errors.groupBy("error_reason").count().collect()}
    found = Counter()
    for r in rows:
        found[r.old_reason] += r.row_count if r.feed == "movements" else 0
    assert +found == want and len({r[:3] for r in rows}) == len(rows)


def test_archive_gives_back_every_value(spark, tmp_path):
    texts = ["plain", None, "", "NULL", "null", "Null", " padded ", 'a "quoted", b', "back\\slash\\", "two\r\nlines\n", "\r",
             '"', '""', "#note", "é ", "tab\t", "\\N", '\\"', ","]
    at = dt.datetime(2025, 8, 1, 10, 0, 0, 123456)
    rows = [(t, "x", "a file.csv", at) for t in texts] + [(None, None, "null", at)]
    feed = spark.createDataFrame(rows, "a string, b string, file_name string, landed_at timestamp_ntz")
    write_archive(feed, str(tmp_path / "csv"))
    for _ in range(2):
        back = restore_table(spark, str(tmp_path / "csv"), feed.columns, str(tmp_path / "table"))
        assert Counter(map(tuple, back.collect())) == Counter(
            (None if r[0] in ("", "NULL", "null") else r[0], *r[1:]) for r in rows)
    write_archive(feed.where("false"), str(tmp_path / "none"))
    assert restore_table(spark, str(tmp_path / "none"), feed.columns, str(tmp_path / "empty")).count() == 0


def test_all_raw_feeds_come_back_from_their_archive(spark):
    counts = {r.feed: r["count"] for r in catalog.restore_raw_archive(spark, data_dir("odd")).groupBy("feed").count().collect()}
    assert counts == {name: spark.read.parquet(f"{data_dir('odd')}/{table}.parquet").count() for name, table in (
        ("movements", "movement_feed"), ("shipments", "shipment_feed"), ("customs", "customs_feed"), ("reefers", "reefer_feed"))}


def test_archive_takes_less_room_than_the_text_it_holds(spark, tmp_path):
    feed = spark.range(5000).select(F.lit("GATE_IN").alias("status"), F.lit("movements_20250801.csv").alias("file_name"))
    write_archive(feed, str(tmp_path / "csv"))
    assert sum(p.stat().st_size for p in (tmp_path / "csv").glob("part-*")) < 5000 * 29 / 2
