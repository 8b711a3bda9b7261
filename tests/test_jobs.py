"""Incremental runs over the edge files: reruns, late rows, copies, stray and
malformed files, pending rows and idempotent KPI refreshes."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from harborlake import schemas as S
from harborlake.plans import history, jobs
from harborlake.sources.landing import landing_file_inventory
from harborlake.sources.tables import LAYER_TABLES, Store, create_layer_tables
from tests import edge_files as E
from tests.conftest import data_dir

D = dt.date


def _counts(df):
    return {r.target: r.rows_written for r in df.collect()}


def _throughput(spark, store):
    return {(r.terminal_id, r.event_date): r.container_count
            for r in jobs.read(spark, store, "throughput_daily").collect()}


@pytest.fixture()
def store(tmp_path):
    return Store(str(tmp_path / "store"))


def test_first_run_then_rerun_writes_nothing_new(spark, store):
    lines = E.lines_frame(spark)
    first = _counts(jobs.run_once(spark, store, lines, E.AS_OF, E.NOW))
    assert first["movement_feed"] == 11 and first["shipment_feed"] == 9
    assert first["customs_feed"] == 8 and first["typed_movements"] == 11
    assert (first["clean_movements"], first["error_movements"]) == (6, 5)
    assert (first["clean_shipments"], first["error_shipments"]) == (5, 4)
    assert (first["clean_customs"], first["error_customs"]) == (4, 4)
    assert first["throughput_daily"] == 3
    assert first["on_time_daily"] == 1 and first["clearance_daily"] == 2
    before = {n: sorted(map(tuple, jobs.read(spark, store, n).collect()), key=repr)
              for n in jobs.KPI_TABLES}
    second = _counts(jobs.run_once(spark, store, lines, E.AS_OF, E.NOW))
    assert all(v == 0 for k, v in second.items() if k not in jobs.KPI_TABLES)
    after = {n: sorted(map(tuple, jobs.read(spark, store, n).collect()), key=repr)
             for n in jobs.KPI_TABLES}
    assert before == after
    thr = jobs.read(spark, store, "throughput_daily")
    assert thr.where(F.col("terminal_id").isNull()).count() == 1
    steps = history.run_history(spark, store, step="load").count()
    assert steps == 6


def test_new_late_copied_stray_and_malformed_files(spark, store):
    jobs.run_once(spark, store, E.lines_frame(spark), E.AS_OF, E.NOW)
    header = E.MOVEMENTS.split("\n")[0]
    # Made-up files: an on-time arrival, a late arrival, a copy, a stray and a broken file.
    files = {
        "container_movement_2.csv": "\n".join([header,
                                                "C20,S1,T1,2024-03-01 13:00:00,2024-03-01 15:00:00,yard,G1,K1,100",
                                                "C21,S1,T1,2024-02-20 13:00:00,2024-02-20 15:00:00,yard,G1,K1,100"]),
        "container_movement_1_copy.csv": E.MOVEMENTS,
        "notes.csv": "just,some,notes",
        "container_movement_3.csv": "\n".join([header, "C30,S1,T1,2024-03-01 13:00:00,"
                                                        "2024-03-01 15:00:00,yard,G1,K1,100,EXTRA"]),
    }
    lines = E.lines_frame(spark, files, landed=dt.datetime(2024, 3, 2, 3, 0, 0), crlf=True)
    inventory = {r.file_name: r.state for r in landing_file_inventory(
        lines, {"movements": jobs.read(spark, store, "movement_feed")}).collect()}
    assert inventory == {"container_movement_2.csv": "new", "container_movement_1_copy.csv": "new",
                         "notes.csv": "ignored", "container_movement_3.csv": "malformed"}
    n, _ = jobs.load_new_files(spark, store, lines, S.MOVEMENTS)
    rejected = [r.file_name for r in jobs.rejected_files(spark, store, S.MOVEMENTS).collect()]
    assert n == 2 + 11 and rejected == ["container_movement_3.csv"]
    pending_a = sorted(map(tuple, jobs.pending_changes(spark, store, S.MOVEMENTS).collect()), key=repr)
    pending_b = sorted(map(tuple, jobs.pending_changes(spark, store, S.MOVEMENTS).collect()), key=repr)
    assert len(pending_a) == 13 and pending_a == pending_b
    counts = _counts(jobs.run_once(spark, store, lines, E.AS_OF, E.NOW))
    assert counts["movement_feed"] == 0 and counts["typed_movements"] == 13
    assert jobs.pending_changes(spark, store, S.MOVEMENTS).count() == 0
    thr = _throughput(spark, store)
    # The copy doubles the 03-01 T1 rows (3 -> 6), plus the new on-time arrival.
    assert thr[("T1", D(2024, 3, 1))] == 7
    assert ("T1", D(2024, 2, 20)) not in thr
    clean = jobs.clean_from_store(spark, store, S.MOVEMENTS)
    assert clean.where("container_id = 'C21'").count() == 1
    fixed = {"container_movement_3.csv": "\n".join([header, "C30,S1,T1,2024-03-01 13:00:00,"
                                                             "2024-03-01 15:00:00,yard,G1,K1,100"])}
    n, rejected = jobs.load_new_files(spark, store, E.lines_frame(spark, fixed), S.MOVEMENTS)
    assert (n, rejected) == (1, 0)


def test_refresh_twice_equals_once_and_keeps_old_days(spark, store):
    jobs.run_once(spark, store, E.lines_frame(spark), E.AS_OF, E.NOW)
    m = jobs.clean_from_store(spark, store, S.MOVEMENTS)
    s = jobs.clean_from_store(spark, store, S.SHIPMENTS)
    c = jobs.clean_from_store(spark, store, S.CUSTOMS)
    later = "2024-03-04"
    sources = jobs.kpi_sources(m, s, c, later)
    jobs.refresh_kpi(spark, store, "throughput_daily", sources["throughput_daily"], later,
                     "2024-03-04 06:00:00")
    once = sorted(map(tuple, jobs.read(spark, store, "throughput_daily").collect()), key=repr)
    jobs.refresh_kpi(spark, store, "throughput_daily", sources["throughput_daily"], later,
                     "2024-03-04 06:00:00")
    twice = sorted(map(tuple, jobs.read(spark, store, "throughput_daily").collect()), key=repr)
    assert once == twice
    kept = [r for r in once if r[1] == D(2024, 3, 1)]
    assert all(r[3] == dt.datetime(2024, 3, 2, 6, 0) for r in kept)


def test_backfill_replaces_every_day(spark, store):
    jobs.run_once(spark, store, E.lines_frame(spark), E.AS_OF, E.NOW)
    m = jobs.clean_from_store(spark, store, S.MOVEMENTS)
    jobs.backfill_throughput(spark, store, m, "2024-03-05 00:00:00")
    thr = _throughput(spark, store)
    assert thr[("T2", D(2024, 2, 20))] == 1 and thr[("T1", D(2024, 3, 1))] == 3


def test_reset_then_run_equals_a_first_run(spark, store):
    lines = E.lines_frame(spark)
    first = _counts(jobs.run_once(spark, store, lines, E.AS_OF, E.NOW))
    create_layer_tables(spark, store, replace=True)
    assert all(jobs.read(spark, store, name).isEmpty() for name in LAYER_TABLES)
    assert _counts(jobs.run_once(spark, store, lines, E.AS_OF, E.NOW)) == first


def test_a_failing_feed_leaves_the_others_in_the_history(spark, store, monkeypatch):
    work = jobs.type_new_rows

    def typed(spark, store, feed):
        if feed is S.CUSTOMS:
            raise ValueError("made up for this test")
        return work(spark, store, feed)

    monkeypatch.setattr(jobs, "type_new_rows", typed)
    with pytest.raises(ValueError):
        jobs.run_once(spark, store, E.lines_frame(spark), E.AS_OF, E.NOW)
    steps = {r.target: r.state for r in history.run_history(spark, store, step="type").collect()}
    assert steps == {"typed_movements": "SUCCEEDED", "typed_shipments": "SUCCEEDED", "typed_customs": "FAILED"}


def test_a_stopped_load_leaves_nothing_and_is_repeated_whole(spark, store, monkeypatch):
    lines = E.lines_frame(spark)

    def stop(*args):
        raise OSError("made up for this test")

    with monkeypatch.context() as m:
        m.setattr(jobs, "move", stop)
        with pytest.raises(OSError):
            jobs.load_new_files(spark, store, lines, S.MOVEMENTS)
    assert jobs.read(spark, store, "movement_feed").isEmpty()
    assert jobs.type_new_rows(spark, store, S.MOVEMENTS) == 0
    assert jobs.load_new_files(spark, store, lines, S.MOVEMENTS) == (11, 0)
    assert jobs.load_new_files(spark, store, lines, S.MOVEMENTS) == (0, 0)
    assert jobs.type_new_rows(spark, store, S.MOVEMENTS) == 11


def test_raw_tables_kept_elsewhere_are_read_in_place(spark, tmp_path):
    jobs.load_new_files(spark, Store(str(tmp_path / "first")), E.lines_frame(spark), S.MOVEMENTS)
    given = tmp_path / "given"
    jobs.read(spark, Store(str(tmp_path / "first")), "movement_feed").write.parquet(str(given / "movement_feed.parquet"))
    store = Store(str(tmp_path / "second"), str(given))
    header, row = E.MOVEMENTS.split("\n")[:2]
    # A made-up new file beside the ones that the given table holds.
    files = {**E.FILES, "container_movement_9.csv": f"{header}\n{row}"}
    for loaded, typed in ((1, 12), (0, 0)):
        assert jobs.load_new_files(spark, store, E.lines_frame(spark, files), S.MOVEMENTS) == (loaded, 0)
        assert jobs.type_new_rows(spark, store, S.MOVEMENTS) == typed
        assert sum(jobs.split_new_rows(spark, store, S.MOVEMENTS, E.NOW)) == typed
    assert Store(store.root).read(spark, "movement_feed").count() == 1


def test_reprocessing_rebuilds_everything_and_leaves_nothing_to_do(spark, tmp_path):
    store = Store(str(tmp_path / "again"), data_dir("sf0.001"))
    first = sorted(jobs.reprocess_history(spark, store, E.NOW).collect())
    assert sorted(jobs.reprocess_history(spark, store, E.NOW).collect()) == first
    assert [jobs.type_new_rows(spark, store, f) for f in S.FEEDS] == [0, 0, 0]
    assert [jobs.split_new_rows(spark, store, f, E.NOW) for f in S.FEEDS] == [(0, 0)] * 3
    stamps = jobs.read(spark, store, "throughput_daily").select("last_updated_ts").distinct().collect()
    assert [str(r[0]) for r in stamps] == [E.NOW]
