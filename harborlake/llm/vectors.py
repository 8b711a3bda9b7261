"""Embedding tables as whole-number vectors of one length, and sums over them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, scale: int, shift: int = 0,
                  *others: str) -> tuple[DataFrame, int]:
    """(id, *others, x) with every component c as floor(scale * c) + shift, and the vectors' length.

    Rows whose vector is null, empty or holds null or non-finite components are left out, and
    so are those whose length differs from that of the first vector by id.  An empty table
    has length 0.
    """
    vector = F.col(vector_col)
    usable = F.coalesce((F.size(vector) > 0) & F.forall(
        vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))), F.lit(False))
    rows = vectors.where(usable).select(
        F.col(id_col).alias("id"), *others,
        F.transform(vector, lambda c: F.floor(c.cast("double") * scale) + shift).alias("x"))
    first = rows.orderBy(F.col("id").asc_nulls_last(), F.size("x")).select(F.size("x")).first()
    length = first[0] if first else 0
    return rows.where(F.size("x") == length), length


def matrix(column: pa.Array, length: int) -> np.ndarray:
    """The vectors of a batch as rows."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, length)


def summed(rows: DataFrame, term: Callable[[np.ndarray], np.ndarray], length: int) -> np.ndarray:
    """The sum over all vectors of ``term``, which maps a matrix of vectors to one matrix.

    Each task adds up its own rows; the tasks' cells are added by Spark, and only one matrix
    reaches the driver.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(term(matrix(batch.column("x"), length)) for batch in batches if batch.num_rows)
        if np.ndim(total):
            i, j = np.indices(total.shape)
            yield pa.record_batch([pa.array(i.ravel()), pa.array(j.ravel()), pa.array(total.ravel())],
                                  names=["i", "j", "cell"])

    shape = term(np.zeros((1, length), np.int64))
    kind = "long" if shape.dtype.kind == "i" else "double"
    cells = rows.select("x").mapInArrow(run, f"i long, j long, cell {kind}").groupBy("i", "j").agg(F.sum("cell").alias("cell"))
    out = np.zeros_like(shape)
    for cell in cells.toLocalIterator():
        out[cell.i, cell.j] = cell["cell"]
    return out
