"""Resent files are exact multiset copies; near copies are not."""

from __future__ import annotations

import datetime as dt

from harborlake.operators.quality import duplicate_feed_rows, resent_file_detection


def test_resent_files_are_exact_multiset_copies(spark):
    t = dt.datetime(2025, 8, 1, 6, 0, 0)
    # Made-up files: B reorders A; C has A's row count but other copy counts;
    # D moves a NULL to another column; E repeats B's content and lands last.
    rows = [
        ("A", t, "x", "1"), ("A", t, "y", "2"), ("A", t, "y", "2"),
        ("B", t + dt.timedelta(hours=1), "y", "2"), ("B", t + dt.timedelta(hours=1), "x", "1"),
        ("B", t + dt.timedelta(hours=1), "y", "2"),
        ("C", t + dt.timedelta(hours=2), "x", "1"), ("C", t + dt.timedelta(hours=2), "x", "1"),
        ("C", t + dt.timedelta(hours=2), "y", "2"),
        ("D", t, None, "n"), ("F", t + dt.timedelta(hours=3), "n", None),
        ("E", t + dt.timedelta(hours=4), "x", "1"), ("E", t + dt.timedelta(hours=4), "y", "2"),
        ("E", t + dt.timedelta(hours=4), "y", "2"),
    ]
    df = spark.createDataFrame(rows, "file_name string, landed_at timestamp_ntz, a string, b string")
    got = {(r.file_name, r.original_file, r.row_count)
           for r in resent_file_detection([("test", df, ["a", "b"])]).collect()}
    assert got == {("B", "A", 3), ("E", "A", 3)}
    dups = {(r.file_name, r.row_text, r.copies)
            for r in duplicate_feed_rows([("test", df, ["a", "b"])]).collect()}
    assert dups == {("A", "y\u001f2", 2), ("B", "y\u001f2", 2), ("C", "x\u001f1", 2),
                    ("E", "y\u001f2", 2)}
