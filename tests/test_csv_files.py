"""CSV files in a landing folder read with Spark's CSV source agree with the
line-table loader, and the ingest stream loads each file once."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from harborlake import schemas as S
from harborlake.sources import csv_files
from harborlake.sources.landing import parse_feed_files
from tests import edge_files as E


def _land(folder, files):
    os.makedirs(folder, exist_ok=True)
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
            fh.write(text.replace("\n", "\r\n") + "\r\n")


def _rows(df, feed):
    return sorted((tuple(r) for r in df.select(*feed.columns).collect()), key=repr)


@pytest.mark.parametrize("feed", S.FEEDS, ids=[f.name for f in S.FEEDS])
def test_csv_reader_matches_line_loader(spark, tmp_path, feed):
    landing = str(tmp_path / "landing")
    # Made-up stray file that belongs to no feed.
    _land(landing, {**E.FILES, "notes.csv": "a,b\n1,2"})
    got = csv_files.read_csv(spark, landing, feed)
    want, _ = parse_feed_files(E.lines_frame(spark), feed)
    assert _rows(got, feed) == _rows(want, feed)
    assert {r.file_name for r in got.select("file_name").distinct().collect()} <= set(E.FILES)


def test_listing_and_ingest_once(spark, tmp_path):
    landing, raw, ckpt = (str(tmp_path / n) for n in ("landing", "raw", "ckpt"))
    _land(landing, {"container_movement_1.csv": E.MOVEMENTS, "notes.csv": "a,b\n1,2"})
    listing = {r.file_name: r.feed for r in csv_files.list_landing_files(spark, landing).collect()}
    assert listing == {"container_movement_1.csv": "movements", "notes.csv": None}
    for _ in range(2):
        csv_files.start_csv_ingest(spark, landing, S.MOVEMENTS, raw, ckpt).awaitTermination()
    assert spark.read.parquet(raw).count() == 11
    _land(landing, {"container_movement_2.csv": E.MOVEMENTS.split("\n")[0] +
                    "\nC40,S1,T1,2024-03-01 13:00:00,2024-03-01 15:00:00,yard,G1,K1,100"})
    csv_files.start_csv_ingest(spark, landing, S.MOVEMENTS, raw, ckpt).awaitTermination()
    loaded = spark.read.parquet(raw)
    assert loaded.count() == 12
    assert loaded.where(F.col("container_id") == "C40").count() == 1
