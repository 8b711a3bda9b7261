"""Compression of vectors to short codes: each part of a vector becomes the number of a similar entry.

The entries of a part's codebook are means of the parts nearest to them, found by
a few rounds of assignment.  Metric trees over the parts are built and stored
once; a round sends the codebooks to the trees and gets back sums per entry.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harborlake.llm.common import stored
from harborlake.llm.metric_tree import MetricTree
from harborlake.llm.vectors import matrix, whole_vectors

BLOCK = 4096


def _blocks(length: int, parts: int):
    """A row per block of vectors with a tree for each part."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, BLOCK):
                block = batch.slice(first, BLOCK)
                points = matrix(block.column("x"), length)
                trees = [MetricTree(part).to_bytes() for part in np.split(points, parts, axis=1)]
                members = pa.StructArray.from_arrays([block.column("id"), block.column("label")], names=["id", "label"])
                yield pa.record_batch([pa.ListArray.from_arrays(pa.array([0, len(members)], pa.int32()), members),
                                       pa.array([trees], pa.list_(pa.binary()))], names=["members", "trees"])
    return run


def _entry_sums(books: np.ndarray):
    """The task's sums and counts per part, entry and place."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(books), np.zeros_like(books)
        for batch in batches:
            for trees in batch.column("trees"):
                for part, tree in enumerate(trees):
                    s, n = MetricTree.from_bytes(tree.as_py()).sums_by_entry(books[part])
                    sums[part] += s
                    counts[part] += n[:, None]
        cell = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(cell), pa.array(sums.ravel()[cell]), pa.array(counts.ravel()[cell])],
                              names=["cell", "total", "n"])
    return run


def _codes(books: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for members, trees in zip(batch.column("members"), batch.column("trees")):
                found = [MetricTree.from_bytes(tree.as_py()).nearest(books[part]) for part, tree in enumerate(trees)]
                codes = np.stack([entry for entry, _ in found], axis=1)
                yield pa.record_batch([
                    members.values.field("id"), members.values.field("label"),
                    pa.array(codes.tolist(), pa.list_(pa.int32())), pa.array(sum(away for _, away in found))],
                    names=["id", "label", "code", "error"])
    return run


def compress_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                     parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256) -> tuple[DataFrame, np.ndarray]:
    """(codes, codebooks): ``id``, ``label``, ``code`` (entry of each part) and ``error`` per vector.

    Components become whole numbers by ``scale``.  Each of the ``parts`` codebooks starts as
    that part of the ``entries`` first vectors by id; every round makes an entry the mean,
    rounded down, of the parts nearest to it, of equally near entries the first counting.  An
    entry without parts stays.  ``error`` is the squared distance of the vector from its entries.
    Vectors that :func:`whole_vectors` leaves out get no row; with fewer vectors than entries
    the codebooks are smaller.  Components must stay below 2**26 after scaling.
    """
    rows, length = whole_vectors(vectors, id_col, vector_col, scale, 0, F.col(label_col).alias("label"))
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    kinds = dict(rows.dtypes)
    first = [r.x for r in rows.orderBy(F.col("id").asc_nulls_last(), "x").limit(entries).collect()]
    books = np.array(first, np.int64).reshape(len(first), parts, length // parts).transpose(1, 0, 2).copy()
    blocks = stored(rows.mapInArrow(_blocks(length, parts), f"members array<struct<id: {kinds['id']}, label: {kinds['label']}>>, "
                                    "trees array<binary>"), "trees")
    for _ in range(rounds):
        sums = (blocks.select("trees").mapInArrow(_entry_sums(books), "cell long, total long, n long")
                .groupBy("cell").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect())
        for r in sums:
            books.ravel()[r.cell] = r.total // r.n
    return stored(blocks.mapInArrow(_codes(books), f"id {kinds['id']}, label {kinds['label']}, code array<int>, error long"),
                  "codes"), books
