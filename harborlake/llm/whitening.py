"""Whitening of vectors: components without correlation, each with variance one.

Sums and the covariance are worked out on the executors; the eigenvectors of the
covariance, whose size depends on the vectors' length alone, on the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from harborlake.llm.eigen import eigenvectors
from harborlake.llm.vectors import matrix, summed, whole_vectors


class Whitening(NamedTuple):
    """What the whitened vectors have in common."""

    n: int
    explained: list[float]
    identity_error: float


def whiten_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 32,
                   scale: int = 64, shift: int = 1_000_000) -> tuple[DataFrame, Whitening]:
    """(rows, summary): ``id``, ``deviation`` and ``whitened`` (a value per component) per vector.

    Vectors become whole numbers, see :func:`whole_vectors`, which also says what is left out.
    The mean and covariance are those of all others.  Components go by falling variance;
    their number is at most the vectors' length.  One without variance has null values.
    ``deviation`` is the sum over dimensions of (n * x - sum)**2, null where that exceeds 63 bits.
    The summary has the number of vectors, each component's share of the whole variance, and the
    largest cell by which the whitened vectors' covariance differs from the identity.
    """
    rows, length = whole_vectors(vectors, id_col, vector_col, scale, shift)
    sums = summed(rows, lambda x: np.vstack([x.sum(axis=0), np.full(length, len(x), np.int64)]), length) if length else None
    n = int(sums[1, 0]) if length else 0
    total = sums[0] if length else np.zeros(0, np.int64)

    def centred(x: np.ndarray) -> np.ndarray:
        return (n * x - total) / n

    def products(x: np.ndarray) -> np.ndarray:
        y = centred(x)
        return y.T @ y

    variances, turns = eigenvectors(summed(rows, products, length) / n) if n else (np.zeros(0), np.zeros((0, 0)))
    whole = variances.sum()
    variances, turns = variances[:components], turns[:, :components]
    varied = variances > max(whole, 0) * 1e-14
    factors = turns / np.sqrt(np.where(varied, variances, np.nan))

    def covariance(x: np.ndarray) -> np.ndarray:
        y = centred(x) @ factors[:, varied]
        return y.T @ y

    error = np.abs(summed(rows, covariance, length) / n - np.eye(varied.sum())).max(initial=0) if varied.any() else 0.0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column("x"), length)
            away = n * x - total
            fits = (away.astype(float) ** 2).sum(axis=1) < 9.2e18
            values = centred(x) @ factors
            lists = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * values.shape[1],
                                             pa.array(values.ravel(), from_pandas=True))
            yield pa.record_batch([batch.column("id"), pa.array((away ** 2).sum(axis=1), mask=~fits), lists],
                                  names=["id", "deviation", "whitened"])

    out = rows.mapInArrow(run, f"id {dict(rows.dtypes)['id']}, deviation long, whitened array<double>")
    return out, Whitening(n, (variances / whole if whole > 0 else variances * 0).tolist(), float(error))
