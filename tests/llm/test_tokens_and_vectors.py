"""Byte-pair tokens and embedding operators against plain versions, on small rows made up for these tests."""

from __future__ import annotations

import itertools
import json
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from harborlake.llm import bpe, eigen, metric_tree, vector_codes, whitening

VECTORS = "vec_id long, embedding array<float>, label int, id string, x int, code string, whitened int"


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(3)
    signs = "ab the  \n\t'sré1\u3000\u0d9a\U0001f600\U00013ad4\ufffe."
    mixed = ["".join(rng.choices(signs, k=rng.randint(0, 60))) for _ in range(300)]
    words = ["".join(rng.choices("aehrts", k=n)) for n in (99, 100, 101, 5000)]
    return [None, "", " ", "x<|endoftext|> y", "a" * 30_000, *words, *mixed, mixed[0], " ".join(mixed * 20)]


def test_tokens_equal_those_of_the_library(spark, texts):
    docs = spark.createDataFrame([(k if k != 7 else None, t, k) for k, t in enumerate(texts)],
                                 "doc_id long, text string, token_ids int")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    tokens = bpe.encode_texts(docs, path)
    rows = {r.doc_id: r for r in tokens.collect()}
    back = {r.doc_id: r.text for r in bpe.decode_texts(tokens, path).collect()}
    for k, text in enumerate(texts):
        want, row = library.encode(text or "", add_special_tokens=False).ids, rows[k if k != 7 else None]
        assert np.frombuffer(row.token_ids, "<u4").tolist() == want and row.n_tokens == len(want)
        assert back[k if k != 7 else None] == library.decode(want, skip_special_tokens=False)
    assert bpe.encode_texts(docs.where("false"), path).count() == 0


def test_long_words_are_merged_like_short_ones(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        codec = bpe.Codec(json.load(file))
    rng = random.Random(4)
    words = [bytes(rng.choices(b"aehrtsn", k=rng.randint(1, 90))) for _ in range(400)]
    short = [codec.boundaries(w) for w in words]
    monkeypatch.setattr(bpe, "SHORT_WORD", 0)
    assert [codec.boundaries(w) for w in words] == short


def test_metric_tree_finds_the_nearest_entries():
    rng = np.random.default_rng(0)
    for n, k, spread in ((1, 1, 3), (40, 5, 2), (900, 64, 3), (2000, 64, 900), (700, 64, 0)):
        points = np.floor(rng.normal(size=(n, 4)) * spread).astype(np.int64)
        entries = points[:k]
        away = ((points[:, None] - entries) ** 2).sum(axis=2)
        tree = metric_tree.MetricTree.from_bytes(metric_tree.MetricTree(points).to_bytes())
        entry, error = tree.nearest(entries)
        assert (entry == away.argmin(axis=1)).all() and (error == away.min(axis=1)).all()
        sums, counts = tree.sums_by_entry(entries)
        assert (counts == np.bincount(entry, minlength=len(entries))).all()
        assert all((sums[e] == points[entry == e].sum(axis=0)).all() for e in range(len(entries)))


def _vectors(n: int) -> list[tuple]:
    """Made-up embeddings with ties, repeated rows and rows that cannot be used."""
    rng = np.random.default_rng(7)
    rows = [(k, rng.normal(size=8).round(1).tolist(), k % 3 or None, "i", 1, "c", 2) for k in range(n)]
    odd = [(n + 1, None), (n + 2, [1.0] * 7 + [None]), (n + 3, [float("nan")] * 8), (n + 4, [float("inf")] * 8),
           (n + 5, [1.0] * 9), (n + 6, [])]
    return [*rows, rows[3], (None, rows[5][1], 1, "i", 1, "c", 2), *((k, v, 1, "i", 1, "c", 2) for k, v in odd)]


def test_vector_codes_equal_plain_rounds(spark):
    rows = _vectors(300)
    codes, books = vector_codes.compress_vectors(spark.createDataFrame(rows, VECTORS), parts=4, entries=16)
    used = sorted(rows[:302], key=lambda r: (r[0] is None, r[0]))
    x = np.floor(256 * np.array([r[1] for r in used], np.float32).astype(float)).astype(np.int64).reshape(-1, 4, 2)
    plain = x[:16].transpose(1, 0, 2).copy()

    def away() -> np.ndarray:
        return ((x[:, :, None] - plain) ** 2).sum(axis=3)

    for _ in range(2):
        near = away().argmin(axis=2)
        for part, entry in itertools.product(range(4), range(16)):
            if (mine := near[:, part] == entry).any():
                plain[part, entry] = x[mine, part].sum(axis=0) // mine.sum()
    assert (books == plain).all()
    want = zip((r[0] for r in used), away().argmin(axis=2).tolist(), away().min(axis=2).sum(axis=1).tolist())
    assert sorted(map(str, want)) == sorted(str((r.id, r.code, r.error)) for r in codes.collect())


def test_few_or_no_vectors(spark):
    one = spark.createDataFrame(_vectors(300)[2:3], VECTORS)
    codes, books = vector_codes.compress_vectors(one, parts=4)
    assert [(r.code, r.error) for r in codes.collect()] == [([0] * 4, 0)] and books.shape == (4, 1, 2)
    rows, summary = whitening.whiten_vectors(one)
    assert [r.whitened for r in rows.collect()] == [[None] * 8] and summary == (1, [0.0] * 8, 0.0)
    none = one.where("false")
    assert vector_codes.compress_vectors(none)[0].count() == whitening.whiten_vectors(none)[0].count() == 0


def test_whitened_vectors_have_no_correlation(spark):
    rows = _vectors(300)
    out, summary = whitening.whiten_vectors(spark.createDataFrame(rows, VECTORS), components=5)
    out = {(r.id, r.deviation, tuple(r.whitened)) for r in out.collect()}
    x = np.floor(64 * np.array([r[1] for r in rows[:302]], np.float32).astype(float)).astype(np.int64) + 1_000_000
    away = len(x) * x - x.sum(axis=0)
    values, vectors = np.linalg.eigh(away.T @ (away / len(x) ** 3))
    plain = away / len(x) @ vectors[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    found = {k: w for k, _, w in out}
    assert {(r[0], int(d)) for r, d in zip(rows, (away ** 2).sum(axis=1))} == {(k, d) for k, d, _ in out}
    assert all(np.abs(np.abs(found[r[0]]) - np.abs(p)).max() < 1e-9 for r, p in zip(rows, plain))
    assert summary.n == 302 and summary.identity_error < 1e-9
    assert summary.explained == pytest.approx((values[::-1] / values.sum())[:5].tolist())


@pytest.mark.parametrize("values", [
    np.linspace(1, 50, 40), np.r_[3 + 1e-9 * np.arange(20), np.full(10, 5.0), 6:9:10j], 10.0 ** np.linspace(-8, 4, 40),
    np.r_[np.zeros(20), 1.0:20.0], 1 + 1e-7 * np.arange(30), np.zeros(4)])
def test_eigenvectors_of_close_and_equal_values(values):
    n = len(values)
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(n, n)))[0]
    a = (turn * values) @ turn.T
    a = (a + a.T) / 2
    found, x = eigen.eigenvectors(a)
    scale = max(values.max(), 1.0)
    assert (np.diff(found) <= 0).all() and np.abs(x.T @ x - np.eye(n)).max() < 1e-14
    assert np.abs(a @ x - x * found).max() < 1e-15 * n * scale
