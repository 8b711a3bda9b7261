"""Streaming jobs: restarts with new files process every raw row exactly once,
and the streamed results equal the batch results."""

from __future__ import annotations


from pyspark.sql import functions as F

from harborlake import schemas as S
from harborlake.operators import kpis, silver
from harborlake.sources.landing import parse_feed_files
from harborlake.streaming import jobs
from tests import edge_files as E

NOW = E.NOW


def _raw(spark, feed, files=None):
    rows, _ = parse_feed_files(E.lines_frame(spark, files), feed)
    return rows


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_split_stream_restarts_without_loss_or_repeats(spark, tmp_path):
    raw_dir, out, ckpt = (str(tmp_path / n) for n in ("raw", "out", "ckpt"))
    raw = _raw(spark, S.MOVEMENTS).cache()
    first, second = raw.where("container_id < 'C4'"), raw.where("NOT container_id < 'C4' "
                                                                "OR container_id IS NULL")
    first.write.mode("append").parquet(raw_dir)
    jobs.start_split(spark, raw_dir, out, ckpt, NOW, max_files_per_trigger=1).awaitTermination()
    # A restart with nothing new adds nothing.
    jobs.start_split(spark, raw_dir, out, ckpt, NOW).awaitTermination()
    assert jobs.read_routed(spark, out).count() == first.count()
    second.write.mode("append").parquet(raw_dir)
    jobs.start_split(spark, raw_dir, out, ckpt, NOW).awaitTermination()
    got = jobs.read_routed(spark, out)
    want = silver.split_movements(silver.type_movements(raw, jobs.LINEAGE), NOW, jobs.LINEAGE)
    assert _rows(got) == _rows(want.select(*got.columns))


def test_split_stream_writes_both_routes_without_sorting_unless_the_session_sets_its_own_way(spark, tmp_path):
    key, raw_dir = "spark.sql.maxConcurrentOutputFileWriters", str(tmp_path / "raw")
    raw = _raw(spark, S.MOVEMENTS)
    raw.write.parquet(raw_dir)
    before = spark.conf.get(key)
    try:
        for given, then in (("0", "4"), ("7", "7")):
            spark.conf.set(key, given)
            out = str(tmp_path / given)
            jobs.start_split(spark, raw_dir, out, f"{out}-steps", NOW).awaitTermination()
            assert spark.conf.get(key) == then
            got = jobs.read_routed(spark, out)
            assert {r.route for r in got.select("route").distinct().collect()} == {"clean", "error"}
            assert got.count() == raw.count()
    finally:
        spark.conf.set(key, before)


def test_throughput_and_alert_streams_equal_batch(spark, tmp_path):
    m_raw, c_raw = _raw(spark, S.MOVEMENTS), _raw(spark, S.CUSTOMS)
    m_dir, c_dir = str(tmp_path / "m_raw"), str(tmp_path / "c_raw")
    m_raw.repartition(3).write.parquet(m_dir)
    c_raw.repartition(3).write.parquet(c_dir)
    m_routed, c_routed = str(tmp_path / "m_routed"), str(tmp_path / "c_routed")
    jobs.start_split(spark, m_dir, m_routed, str(tmp_path / "k1"), NOW,
                              max_files_per_trigger=1).awaitTermination()
    c_stream = jobs.raw_stream(spark, c_dir, S.CUSTOMS, 1)
    routed = silver.split_customs(silver.type_customs(c_stream, jobs.LINEAGE), NOW, jobs.LINEAGE)
    (routed.writeStream.format("parquet").option("checkpointLocation", str(tmp_path / "k2"))
     .partitionBy("route").trigger(availableNow=True).start(c_routed).awaitTermination())
    clean_m = silver.clean_rows(jobs.read_routed(spark, m_routed)).drop(*jobs.LINEAGE)
    thr_out = str(tmp_path / "thr")
    for _ in range(2):
        jobs.start_terminal_throughput(
            jobs.routed_stream(spark, m_routed, S.MOVEMENTS, "clean", 1), thr_out,
            str(tmp_path / "k3")).awaitTermination()
    assert _rows(jobs.current_throughput(spark, thr_out)) == _rows(kpis.daily_throughput(clean_m))
    alerts_out = str(tmp_path / "alerts")
    jobs.start_clearance_alerts(jobs.routed_stream(spark, c_routed, S.CUSTOMS, "clean", 1),
                                clean_m, alerts_out, str(tmp_path / "k4")).awaitTermination()
    clean_c = silver.clean_rows(jobs.read_routed(spark, c_routed, S.CUSTOMS)).drop(*jobs.LINEAGE)
    want = (kpis.customs_clearance_lag(clean_c, clean_m).where(F.col("delayed"))
            .select(*jobs.ALERT_COLUMNS))
    assert _rows(jobs.read_alerts(spark, alerts_out)) == _rows(want)
    assert jobs.read_alerts(spark, alerts_out).count() == 1


