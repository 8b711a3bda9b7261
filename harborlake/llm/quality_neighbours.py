"""A quality score for texts by the votes of their nearest labelled neighbours.

Texts become weighted counts of hashed three-byte runs, projected onto the main
directions of a labelled sample (latent semantic analysis).  The sample's
vectors go to every task, which compares each text with all of them in blocks
and lets the closest vote with their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harborlake.llm.words import byte_chunks

BINS = 1 << 11
DIRECTIONS = 96
NEIGHBOURS = 15
BLOCK = 1024


def _counts(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """(first text, square roots of the counts of hashed three-byte runs per text)."""
    for first, data, offsets in byte_chunks(texts):
        n = len(offsets) - 1
        wide = data.astype(np.uint32)
        runs = (wide[:-2] | wide[1:-1] << np.uint32(8) | wide[2:] << np.uint32(16)) * np.uint32(0x9E3779B1)
        bins = (runs >> np.uint32(32 - BINS.bit_length() + 1)).astype(np.int64)
        owner = np.repeat(np.arange(n), np.diff(offsets))
        inside = owner[:-2] == owner[2:]
        counts = np.bincount((owner[:-2] * BINS + bins)[inside], minlength=n * BINS).reshape(n, BINS)
        yield first, np.sqrt(counts, dtype=np.float32)


def _sample_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, counts in _counts(batch.column("text")):
            norm = np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1e-9)
            packed = [row.tobytes() for row in (counts / norm).astype(np.float16)]
            yield pa.record_batch([batch.column("good").slice(first, len(counts)), pa.array(packed, pa.binary())],
                                  names=["good", "counts"])


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _vote(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        project, vectors, good, prior = model.value
        k = min(NEIGHBOURS, len(good))
        for batch in batches:
            for first, counts in _counts(batch.column("text")):
                score = np.full(len(counts), prior)
                for low in range(0, len(counts) if k else 0, BLOCK):
                    near = _unit(_unit(counts[low:low + BLOCK]) @ project) @ vectors.T
                    best = np.argpartition(-near, k - 1, axis=1)[:, :k]
                    weight = np.maximum(np.take_along_axis(near, best, axis=1), 0).astype(np.float64)
                    total = weight.sum(axis=1)
                    score[low:low + BLOCK] = np.where(
                        total > 0, (weight * good[best]).sum(axis=1) / np.maximum(total, 1e-12), prior)
                part = batch.slice(first, len(counts))
                yield pa.record_batch([part.column("doc_id"), part.column("held_out"), pa.array(np.clip(score, 0, 1))],
                                      names=["doc_id", "held_out", "score"])
    return run


def score_quality(docs: DataFrame, labels: DataFrame, sample: int = 6000, cutoff: float = 0.3,
                  folds: int = 5, held_out: int = 0) -> DataFrame:
    """One row per document (doc_id, text): ``held_out``, ``score`` (0 to 1) and ``predicted``.

    Neighbours come from at most ``sample`` labelled documents, chosen by a hash of the id
    among those whose crc32 of the id as text is not ``held_out`` modulo ``folds``; an id
    labelled twice is good only if both labels say so.  Texts without a three-byte run, null
    ones included, get the sample's share of good documents, or 0.5 if nothing is labelled.
    Ids and all columns but the text have no part in the score.
    """
    fold = F.crc32(F.col("doc_id").cast("string")) % folds == held_out
    rows = docs.select("doc_id", F.coalesce(fold, F.lit(False)).alias("held_out"), "text")
    marks = (labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull() & ~fold)
             .groupBy("doc_id").agg((F.min("quality") == 1).alias("good"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    taken = rows.join(marks, "doc_id").select("good", "text").mapInArrow(_sample_rows, "good boolean, counts binary") \
        .collect()
    good = np.array([r.good for r in taken], float)
    counts = np.frombuffer(b"".join(bytes(r.counts) for r in taken), np.float16).reshape(-1, BINS).astype(np.float32)
    rarity = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + np.float32(0.1)
    weighted = counts * rarity
    _, directions = np.linalg.eigh(weighted.T @ weighted)
    project = rarity[:, None] * directions[:, ::-1][:, :DIRECTIONS].astype(np.float32)
    model = docs.sparkSession.sparkContext.broadcast(
        (project, _unit(counts @ project), good, float(good.mean()) if len(good) else 0.5))
    kind = dict(rows.dtypes)["doc_id"]
    return rows.mapInArrow(_vote(model), f"doc_id {kind}, held_out boolean, score double") \
        .withColumn("predicted", (F.col("score") >= cutoff).cast("int"))
