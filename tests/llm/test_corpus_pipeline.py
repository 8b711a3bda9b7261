"""The five pipeline stages from start to end, on tables made up for these tests."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _text(seed: int, n: int = 90) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdeklmno", k=rng.randint(3, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    passage, item = _text(1, 60), _text(2, 40)
    rows = [(k, _text(100 + k), "en", f"s{k % 3}") for k in range(60)]
    rows += [(60, rows[3][1], "en", "s1"), (61, rows[3][1] + " changed", "en", "s2"), rows[5],
             (62, f"{_text(62)}\n{passage}", "en", "s0"), (63, f"{_text(63)}\n{passage}", "en", "s1"),
             (64, f"{_text(64)} {item} {_text(65, 20)}", "en", "s2"), (65, "too short", "en", "s0"),
             (66, None, None, None), (None, _text(67), None, None)]
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], SCHEMA).write.parquet(path + "/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(path + "/benchmark.parquet")
    spark.createDataFrame([(k, 1, 0) for k in range(9)], "doc_id long, quality int, toxic int") \
        .write.parquet(path + "/labels.parquet")
    return path


def test_every_stage_takes_effect_and_keeps_clean_documents(spark, folder):
    docs = spark.read.parquet(folder + "/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, folder).collect(), SCHEMA)
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
        assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    clean = {*range(60), None}
    assert set(kept["quality"]) == clean | {60, 61, 62, 63, 64}
    assert set(kept["repeated_lines"]) == set(kept["quality"])
    assert _text(1, 60) in kept["repeated_lines"][62] and kept["repeated_lines"][63] == _text(63)
    assert set(kept["near_duplicates"]) == clean | {62, 63, 64}
    assert set(kept["benchmark_leaks"]) == clean | {62, 63} and docs.count() == len(clean) + 2


def test_run_leaves_only_the_results_of_its_stages(spark, folder):
    shared = spark.sparkContext.getCheckpointDir() or ""
    before = set(os.listdir(shared.removeprefix("file:"))) if shared else set()
    out = corpus_pipeline.run(spark, folder).collect()
    assert out and all(r.taken > 0 and r.taken % len(r.text.split()) == 0 for r in out)
    made = set(os.listdir(spark.sparkContext.getCheckpointDir().removeprefix("file:"))) - before
    assert {name.rpartition("-")[0] for name in made} == {name for name, _ in corpus_pipeline.STAGES} and len(made) == 5


def test_run_over_empty_tables(spark, folder, tmp_path):
    for name in ("documents", "benchmark", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").where("false").write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
