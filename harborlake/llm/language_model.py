"""Scoring of texts with a hashed maximum-entropy language model.

The words are the leaves' contents of a tree: a word's last letters choose its class,
its hash the two branches below.  A text's context decides every branch by a softmax over
hashed features of the last three words (n-grams and skips), so it tells apart words of
one class too; within a leaf, which holds a 4,096th of the vocabulary, words count as
often as they occur.  Unseen words have a leaf as well.

Every task runs gradient steps over its own share of the training texts.  The resulting
weights are averaged in two stages, each row by how often the task met it.  Their number
grows with the vocabulary, up to 2**16 rows per feature: every task holds them all.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harborlake.llm.common import stored
from harborlake.llm.words import _LOWER, byte_chunks, mix, span_hashes, word_spans

# Branches below each node, levels of the tree, and the nodes above each level.
BRANCHES = 16
LEVELS = 3
NODES = (0, 1, 17, 273)
LEAVES = BRANCHES ** LEVELS
# Hashed features; one more has a row per node.
FEATURES = 4
# A row of weights as one value, which is faster to store.
ROW = np.dtype((np.void, 4 * BRANCHES))
BATCH = 32768
RATE = 0.5
# Words looked up inside the tasks; the counts of all others are joined.
COMMON_WORDS = 1 << 18
# Slices of the weights, and tasks whose weights are added first.
SLICES = 128
TOGETHER = 512
END = np.uint64(0x5CA1AB1E)
_U = np.uint64


def _tokens(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(first text, hashes, leaves, ranges) of the lower-cased words, each text closed by an end token."""
    for first, data, offsets in byte_chunks(texts):
        data = _LOWER[data]
        starts, ends, ranges = word_spans(data, offsets)
        words = span_hashes(data, starts, ends)
        last = data[ends - 1].astype(np.uint64) if len(ends) else np.zeros(0, np.uint64)
        second = np.where(ends - starts > 1, data[np.maximum(ends, 2) - 2], 0).astype(np.uint64) \
            if len(ends) else last
        kinds = mix(last * _U(256) + second + _U(1)) % _U(BRANCHES - 1)
        n = np.diff(ranges)
        total = np.concatenate([[0], np.cumsum(n + 1)])
        at = np.arange(len(words)) + np.repeat(np.arange(len(n)), n)
        hashes = np.full(total[-1], END)
        leaves = np.full(total[-1], LEAVES - 1)
        hashes[at], leaves[at] = words, kinds * _U(256) + (mix(words) >> _U(56))
        yield first, hashes, leaves, total


def _examples(hashes: np.ndarray, leaves: np.ndarray, ranges: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Weight rows and branch taken, for every level of the tree and token; places before the text count as ends."""
    place = np.arange(len(hashes)) - np.repeat(ranges[:-1], np.diff(ranges))

    def back(values: np.ndarray, k: int, start: int) -> np.ndarray:
        out = np.full(len(values), start, np.uint64)
        out[k:] = values[:-k]
        out[place < k] = start
        return out

    w1, w2 = back(hashes, 1, END), back(hashes, 2, END)
    c1, c2, c3 = (back(leaves >> 8, k, BRANCHES - 1) for k in (1, 2, 3))
    contexts = [mix(x + _U(k)) for k, x in enumerate((w1, w2, mix(w1) + w2, (c1 * _U(BRANCHES) + c2) * _U(BRANCHES) + c3))]
    rows = np.empty((FEATURES + 1, LEVELS, len(hashes)), np.int32)
    branches = np.empty((LEVELS, len(hashes)), np.int8)
    for level in range(LEVELS):
        node = NODES[level] + (leaves >> 4 * (LEVELS - level))
        branches[level] = leaves >> 4 * (LEVELS - 1 - level) & BRANCHES - 1
        salt = mix(node.astype(np.uint64) + _U(1))
        rows[0, level] = node
        for k, context in enumerate(contexts):
            rows[k + 1, level] = ((context ^ salt) & _U(size - 1)).astype(np.int32) + (NODES[-1] + k * size)
    return rows.reshape(FEATURES + 1, -1), branches.ravel()


def _odds(weights: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every branch's score below the best one's, its exponential, and their sum, for each column of features."""
    z = weights.take(rows[0], axis=0)
    for row in rows[1:]:
        z += weights.take(row, axis=0)
    best = z
    while best.shape[1] > 1:
        half = best.shape[1] // 2
        best = np.maximum(best[:, :half], best[:, half:])
    z -= best
    odds = np.exp(z)
    return z, odds, np.einsum("ij->i", odds)


def _start(masses: np.ndarray, size: int) -> np.ndarray:
    """Weights before training: every branch as likely as its leaves are frequent, whatever the context."""
    weights = np.zeros((NODES[-1] + FEATURES * size, BRANCHES), np.float32)
    for level in range(LEVELS):
        below = masses.reshape(BRANCHES ** (level + 1), -1).sum(axis=1)
        weights[NODES[level]:NODES[level + 1]] = np.log(below).reshape(-1, BRANCHES)
    return weights


def _step(rows: np.ndarray, slope: np.ndarray, weights: np.ndarray, squares: np.ndarray, met: np.ndarray) -> None:
    """One gradient step of one feature's rows, in place."""
    order = np.argsort((rows - rows.min()).astype(np.uint16), kind="stable")
    rows = rows.take(order)
    first = np.flatnonzero(np.concatenate([[True], rows[1:] != rows[:-1]]))
    times = np.diff(first, append=len(order))
    total, rows = slope.take(order.take(first), axis=0), rows.take(first)
    # Most rows are met once; only the others need sums.
    again = np.flatnonzero(times > 1)
    if len(again):
        later = np.repeat(times > 1, times)
        later[first] = False
        more = times[again] - 1
        total[again] += np.add.reduceat(slope.take(order.take(np.flatnonzero(later)), axis=0), np.cumsum(more) - more, axis=0)
    squares[rows] = sums = squares.take(rows) + np.einsum("ij,ij->i", total, total)
    total *= (RATE / np.sqrt(sums))[:, None]
    total += weights.take(rows, axis=0)
    weights.view(ROW)[rows] = total.view(ROW)
    met[rows] += times


def _train(masses: np.ndarray, size: int):
    """Weights, times the rows' counts, and those counts after one pass over a task's texts, in slices."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = _start(masses, size)
        squares = np.full(len(weights), 1e-3, np.float32)
        met = np.zeros(len(weights), np.float32)
        for batch in batches:
            for _, hashes, leaves, ranges in _tokens(batch.column("text")):
                rows, branches = _examples(hashes, leaves, ranges, size)
                # Strided batches mix the texts of the chunk.
                steps = math.ceil(len(branches) / BATCH)
                for k in range(steps):
                    x, y = rows[:, k::steps], branches[k::steps]
                    _, slope, sums = _odds(weights, x)
                    slope *= (-1 / sums)[:, None]
                    slope[np.arange(len(y)), y] += 1
                    for row in x:
                        _step(row, slope, weights, squares, met)
        if met.any():
            parts = np.array_split(np.arange(len(weights)), SLICES)
            yield pa.record_batch([
                pa.array(np.arange(len(parts), dtype=np.int32)),
                pa.array(np.full(len(parts), TaskContext.get().partitionId() // TOGETHER, np.int32)),
                pa.array([(weights[p] * met[p, None]).tobytes() for p in parts], pa.binary()),
                pa.array([met[p].tobytes() for p in parts], pa.binary())], names=["part", "tasks", "weights", "met"])
    return run


def _add(table: pa.Table) -> pa.Table:
    """The sums of one slice's weights and counts."""
    sums = [sum(np.frombuffer(x.as_buffer(), np.float32) for x in table.column(c)).tobytes() for c in ("weights", "met")]
    return pa.table({"part": table.column("part")[:1], **{c: pa.array([x], pa.binary()) for c, x in zip(("weights", "met"), sums)}})


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words of the task's texts with leaf and count, passed on every few million words."""
    held, size = [], 0

    def merged() -> pa.RecordBatch:
        words, at, counts = np.unique(np.concatenate([h for h, _ in held]), return_index=True, return_counts=True)
        leaves = np.concatenate([c for _, c in held])[at]
        return pa.record_batch([pa.array(words.view(np.int64)), pa.array(leaves.astype(np.int32)), pa.array(counts)],
                               names=["word", "leaf", "n"])

    for batch in batches:
        for _, hashes, leaves, _ in _tokens(batch.column("text")):
            held.append((hashes, leaves.astype(np.int16)))
            size += len(hashes)
            if size > 4_000_000:
                yield merged()
                held, size = [], 0
    if held:
        yield merged()


def _score(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, common, log_counts, log_sizes = model.value
        size = (len(weights) - NODES[-1]) // FEATURES
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            for first, hashes, leaves, ranges in _tokens(batch.column("text")):
                n = len(ranges) - 1
                examples, branches = _examples(hashes, leaves, ranges, size)
                token = np.zeros(len(branches))
                for low in range(0, len(branches), BATCH):
                    part = slice(low, low + BATCH)
                    z, _, sums = _odds(weights, examples[:, part])
                    token[part] = z[np.arange(len(z)), branches[part]] - np.log(sums)
                token = token.reshape(LEVELS, -1).sum(axis=0) / math.log(10) - log_sizes[leaves]
                at = np.minimum(np.searchsorted(common, hashes), max(len(common) - 1, 0))
                known = common[at] == hashes if len(common) else np.zeros(len(hashes), bool)
                counts = np.where(known, log_counts[at], 0.0) if len(common) else np.zeros(len(hashes))
                rest = np.flatnonzero(~known)
                docs = batch.slice(first, n)
                yield pa.record_batch([
                    pa.array(row + np.arange(n)), docs.column("doc_id"), docs.column("held_out"),
                    pa.array(np.diff(ranges)), pa.array(np.add.reduceat(known.astype(np.int64), ranges[:-1])),
                    pa.array(np.add.reduceat(counts, ranges[:-1])), pa.array(np.add.reduceat(token, ranges[:-1])),
                    pa.LargeListArray.from_arrays(np.searchsorted(rest, ranges), pa.array(hashes[rest].view(np.int64)))
                    .cast(pa.list_(pa.int64()))],
                    names=["row", "doc_id", "held_out", "n_tokens", "known", "counts", "token", "rest"])
                row += n
    return run


def score_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                folds: int = 7, held_out: int = 2) -> DataFrame:
    """One row per document: log10 probability of its text by a unigram model and by this one.

    Learns from documents whose crc32 of the id as text is not ``held_out`` modulo ``folds``
    (null ids are never held out).  Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and
    one end), ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (unigrams
    with add-one smoothing) and ``score``.  Null texts are empty: one end token.  Without any
    training text every leaf is equally likely.
    """
    spark = docs.sparkSession
    fold = F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds == held_out, F.lit(False))
    rows = docs.select(F.col(id_col).alias("doc_id"), fold.alias("held_out"), F.col(text_col).alias("text"))
    train = rows.where("not held_out").select("text")
    counts = stored(train.mapInArrow(_count, "word long, leaf int, n long").groupBy("word")
                    .agg(F.first("leaf").alias("leaf"), F.sum("n").alias("n")), "words")
    leaves = counts.groupBy("leaf").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).collect()
    total, distinct = sum(r.n for r in leaves), sum(r.words for r in leaves)
    masses = np.ones(LEAVES)
    for r in leaves:
        masses[r.leaf] += r.n + r.words
    # The least count with no more than COMMON_WORDS words at or above it (by powers of 2**(1/4)).
    steps = counts.groupBy(F.floor(4 * F.log2("n")).alias("step")).agg(F.count(F.lit(1)).alias("n")).collect()
    room, least = COMMON_WORDS, math.inf
    for r in sorted(steps, key=lambda r: -r.step):
        room -= r.n
        if room < 0:
            break
        least = r.step
    common = counts.where(F.floor(4 * F.log2("n")) >= F.lit(float(least))).select("word", "n").toPandas()
    words = common["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(words)
    size = 1 << min(max(distinct.bit_length(), 12), 16)
    sums = "part int, weights binary, met binary"
    parts = (train.mapInArrow(_train(masses, size), "part int, tasks int, weights binary, met binary")
             .groupBy("part", "tasks").applyInArrow(_add, sums).groupBy("part").applyInArrow(_add, sums).collect())
    weights = _start(masses, size)
    if parts:
        summed, met = (np.frombuffer(b"".join(bytes(r[c]) for r in sorted(parts, key=lambda r: r.part)), np.float32)
                       for c in ("weights", "met"))
        weights = np.where(met[:, None] > 0, summed.reshape(-1, BRANCHES) / np.maximum(met, 1)[:, None], weights)
    model = spark.sparkContext.broadcast(
        (weights, words[order], np.log10(common["n"].to_numpy(np.float64)[order] + 1), np.log10(masses)))
    kind = dict(rows.dtypes)["doc_id"]
    scored = stored(rows.mapInArrow(_score(model), f"row long, doc_id {kind}, held_out boolean, n_tokens long, "
                                    "known long, counts double, token double, rest array<long>"), "scored")
    rare = (scored.select("row", F.explode("rest").alias("word")).groupBy("row", "word").agg(F.count(F.lit(1)).alias("m"))
            .join(counts.select("word", "n"), "word")
            .groupBy("row").agg(F.sum("m").alias("more"), F.sum(F.col("m") * F.log10(F.col("n") + 1)).alias("rare")))
    counted = F.col("counts") + F.coalesce("rare", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (counted - F.col("n_tokens") * math.log10(total + distinct + 1)).alias("base_score"),
        (counted + F.col("token")).alias("score"))
