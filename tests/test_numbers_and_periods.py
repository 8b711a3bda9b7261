"""Near container numbers and box counts over periods against plain versions; the numbers are made up."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from harborlake import schemas as S
from harborlake.operators.box_numbers import has_check_digit, near_numbers
from harborlake.operators.period_counts import boxes_in_periods
from harborlake.plans import catalog, jobs
from harborlake.sources.tables import Store
from tests.conftest import data_dir


def test_check_digits(spark):
    cases = {"CSQU3054383": True, "CSQU3054384": False, "ABCU1234560": True, "ABCU1234565": False, "abcu1234560": False,
             "ABCU123456": False, "": False, None: False}
    rows = spark.createDataFrame([(k,) for k in cases], "n string").select("n", has_check_digit(F.col("n")).alias("ok")).collect()
    assert {r.n: r.ok for r in rows} == cases


def _edits(text: str, signs: str) -> set[str]:
    cuts = [(text[:k], text[k:]) for k in range(len(text) + 1)]
    return ({a + b[1:] for a, b in cuts if b} | {a + x + b for a, b in cuts for x in signs}
            | {a + x + b[1:] for a, b in cuts if b for x in signs} | {a + b[1] + b[0] + b[2:] for a, b in cuts if len(b) > 1})


def test_all_known_numbers_one_edit_away_are_found(spark):
    rng = random.Random(1)
    known = {"".join(rng.choices("AB12", k=rng.randint(4, 6))) for _ in range(150)}
    typed = {"".join(rng.choices("AB12", k=rng.randint(3, 7))) for _ in range(150)} | {"", "A", "completely other"}
    want = set()
    for t in typed:
        near = {t} if t in known else known & _edits(t, "AB12")
        want |= {(t, k, len(near)) for k in near or [None]}
    out = near_numbers(spark.createDataFrame([(t,) for t in [*typed, None, "A"]], "typed_id string"),
                       spark.createDataFrame([(k,) for k in [*known, *known, None]], "known_id string")).collect()
    assert sorted(map(repr, map(tuple, out))) == sorted(map(repr, want))


def test_numbers_are_read_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch
    typed, known = (spark.createDataFrame([(x,) for x in rows], f"{name} string").mapInArrow(counted, f"{name} string")
                    for name, rows in (("typed_id", ["AB1", "AB2", "XX"]), ("known_id", ["AB2", "AB3"])))
    assert sorted(map(repr, map(tuple, near_numbers(typed, known).collect()))) == sorted(map(repr, [
        ("AB1", "AB2", 2), ("AB1", "AB3", 2), ("AB2", "AB2", 1), ("XX", None, 0)]))
    assert read.value == 5


def test_periods_are_counted_from_summaries_and_late_rows_added(spark, tmp_path):
    store = Store(str(tmp_path / "store"), data_dir("odd"))
    jobs.type_new_rows(spark, store, S.MOVEMENTS)
    jobs.split_new_rows(spark, store, S.MOVEMENTS, catalog.NOW)
    jobs.summarize_boxes(spark, store)
    first = jobs.box_summaries(spark, store).count()
    late = [("LATE0000001", None, "TRM-ALDER", "2025-08-20 10:00:00", "2025-08-20 12:00:00", "x", None, None, None,
             "late.csv", dt.datetime(2025, 11, 1))]
    spark.createDataFrame([(r[0], "BKG1", *r[2:]) for r in late], S.MOVEMENT_RAW).write.parquet(
        store.path("movement_feed") + "/load-late")
    jobs.type_new_rows(spark, store, S.MOVEMENTS)
    jobs.split_new_rows(spark, store, S.MOVEMENTS, catalog.NOW)
    jobs.summarize_boxes(spark, store)
    assert jobs.box_summaries(spark, store).count() == first + 1
    seen: dict[str | None, list] = {}
    for r in jobs.clean_from_store(spark, store, S.MOVEMENTS).collect():
        seen.setdefault(r.terminal_id, []).append((r.arrival_time.date(), r.container_id))
    rows = boxes_in_periods(jobs.box_summaries(spark, store)).collect()
    assert {(r.terminal_id, r.end_date) for r in rows} == {(t, d) for t, x in seen.items() for d, _ in x}
    tests = good = 0
    for r in rows:
        for n in (7, 28, 91):
            exact = len({box for day, box in seen[r.terminal_id] if 0 <= (r.end_date - day).days < n})
            off = abs(r[f"containers_{n}d"] - exact)
            tests, good = tests + 1, good + (off <= 2 if exact < 40 else off <= 0.05 * exact)
        assert r.containers_7d <= r.containers_28d <= r.containers_91d
    assert good >= 0.95 * tests
