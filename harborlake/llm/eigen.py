"""Eigenvectors to full precision from a fast single-precision start.

Each step corrects all vectors at once by matrix products (Ogita and Aishima's
iteration).  It cannot turn vectors whose eigenvalues are too close to tell
apart, so each such cluster is turned by a small eigenproblem of its own.
"""

from __future__ import annotations

import numpy as np

STEPS = 12
# Eigenvalues closer than this part of the largest cell are equal as far as doubles can tell.
EQUAL = 1e-13


def _clusters(values: np.ndarray, bound: float) -> list[np.ndarray]:
    """Groups of places whose values follow each other in steps of at most ``bound``."""
    order = np.argsort(values)
    cuts = np.flatnonzero(np.diff(values[order]) > bound) + 1
    return [group for group in np.split(order, cuts) if len(group) > 1]


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(values, vectors in columns) of a symmetric matrix, by falling value."""
    size = np.abs(matrix).max(initial=0) or 1.0
    a = matrix.astype(np.longdouble) / size
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.longdouble)
    for _ in range(STEPS):
        r = np.eye(len(a)) - x.T @ x
        s = x.T @ a @ x
        # Rounding errors that differ across the diagonal would be divided by small gaps below.
        r, s = (r + r.T) / 2, (s + s.T) / 2
        values = np.diag(s) / (1 - np.diag(r))
        rest = s - np.diag(values)
        bound = max(EQUAL, 2 * (np.linalg.norm(rest.astype(float))
                                + np.linalg.norm(a.astype(float)) * np.linalg.norm(r.astype(float))))
        gaps = values - values[:, None]
        apart = np.abs(gaps) > bound
        change = np.where(apart, (s + values * r) / np.where(apart, gaps, 1), r / 2)
        x = x + x @ change
        turned = False
        for group in _clusters(values, bound):
            part = x[:, group].T @ a @ x[:, group]
            middle = np.trace(part) / len(group)
            part = part - middle * np.eye(len(group))
            # Without cells beside the diagonal the cluster's vectors are eigenvectors already.
            if np.abs(part - np.diag(np.diag(part))).max() > 1e-17:
                x[:, group] = x[:, group] @ np.linalg.eigh((part / np.abs(part).max()).astype(float))[1]
                turned = True
        if not turned and np.abs(change).max() < 1e-17:
            break
    values = np.einsum("ij,ij->j", x, a @ x) / np.einsum("ij,ij->j", x, x)
    order = np.argsort(-values, kind="stable")
    x = x[:, order] / np.linalg.norm(x[:, order].astype(float), axis=0)
    return (values[order] * size).astype(float), x.astype(float)
