"""Metric trees that find the nearest of a few entries for many points at once.

A tree is built from the middle: anchors take the points nearest to them, each
new anchor being the point worst served so far; anchors are then joined upwards,
closest balls first, and split downwards in the same way.  Every ball knows the
sum and the number of its points, so one that belongs to a single entry is
settled without a look at them.
"""

from __future__ import annotations

import io
import math

import numpy as np

LEAF = 48


def _anchored(points: np.ndarray, anchors: int) -> np.ndarray:
    """Each point's anchor, as numbers from 0 without gaps."""
    owner = np.zeros(len(points), np.int64)
    away = np.linalg.norm(points - points[0], axis=1)
    chosen = points[:1]
    while len(chosen) < anchors and away[far := int(away.argmax())] > 0:
        # A point nearer to its anchor than half the way to the new one cannot change.
        half = np.linalg.norm(chosen - points[far], axis=1) / 2
        open_ = np.flatnonzero(away >= half[owner])
        new = np.linalg.norm(points[open_] - points[far], axis=1)
        won = new < away[open_]
        owner[open_[won]], away[open_[won]] = len(chosen), new[won]
        chosen = np.concatenate([chosen, points[far:far + 1]])
    return np.unique(owner, return_inverse=True)[1]


class MetricTree:
    """Balls over whole-number ``points``; those of a ball lie side by side in ``order``.

    Rows of ``balls`` are (first, end, left, right), the last two -1 in leaves; the root is last.
    """

    def __init__(self, points: np.ndarray):
        self._points = points.astype(np.float64)
        self._balls: list[tuple[int, int, int, int]] = []
        self.order = np.arange(len(points))
        self._grow(0, len(points))
        self.balls = np.array(self._balls)
        self.points = points[self.order]
        total = np.concatenate([np.zeros((1, points.shape[1]), np.int64), np.cumsum(self.points, axis=0)])
        self.sums = total[self.balls[:, 1]] - total[self.balls[:, 0]]
        self.centres = self.sums / (self.balls[:, 1] - self.balls[:, 0])[:, None]
        self.radii = self._reach()

    def _reach(self) -> np.ndarray:
        """A radius for every ball that covers its points: exact in leaves, else that of its two parts."""
        leaves = np.flatnonzero(self.balls[:, 2] < 0)
        leaves = leaves[np.argsort(self.balls[leaves, 0])]
        first, end = self.balls[leaves, :2].T
        away = np.linalg.norm(self.points - np.repeat(self.centres[leaves], end - first, axis=0), axis=1)
        radii = np.zeros(len(self.balls))
        radii[leaves] = np.maximum.reduceat(away, first)
        radii, centres = radii.tolist(), self.centres.tolist()
        for k, (_, _, a, b) in enumerate(self._balls):
            if a >= 0:
                radii[k] = max(math.dist(centres[k], centres[x]) + radii[x] for x in (a, b))
        return np.array(radii)

    def _add(self, first: int, end: int, left: int = -1, right: int = -1) -> int:
        self._balls.append((first, end, left, right))
        return len(self._balls) - 1

    def _grow(self, first: int, end: int) -> int:
        """Adds the balls over ``order[first:end]``, which it rearranges; the number of the top one."""
        if end - first <= LEAF:
            return self._add(first, end)
        members = self.order[first:end]
        points = self._points[members]
        owner = _anchored(points, math.isqrt(end - first))
        groups = int(owner.max()) + 1
        if groups == 1:
            return self._add(first, end)
        counts = np.bincount(owner)
        centres = np.stack([np.bincount(owner, x) for x in points.T], axis=1) / counts[:, None]
        radii = np.zeros(groups)
        np.maximum.at(radii, owner, np.linalg.norm(points - centres[owner], axis=1))
        joins, place = self._joins(centres, radii, counts)
        # Groups are laid out in the order in which the joined tree visits them.
        self.order[first:end] = members[np.argsort(place[owner], kind="stable")]
        edges = first + np.concatenate([[0], np.cumsum(counts[np.argsort(place)])])
        tops = {k: self._grow(int(edges[place[k]]), int(edges[place[k] + 1])) for k in range(groups)}
        for k, (a, b) in enumerate(joins, groups):
            a, b = tops[a], tops[b]
            tops[k] = self._add(self._balls[a][0], self._balls[b][1], a, b)
        return tops[groups + len(joins) - 1]

    @staticmethod
    def _joins(centres: np.ndarray, radii: np.ndarray, counts: np.ndarray) -> tuple[list[tuple[int, int]], np.ndarray]:
        """Pairs of balls to join, smallest joint ball first, and each group's place from left to right."""
        groups = len(radii)
        centres, radii, counts, names = centres.copy(), radii.copy(), counts.copy(), list(range(groups))
        inside = {k: [k] for k in range(groups)}

        def sizes(k: int) -> np.ndarray:
            return (np.linalg.norm(centres - centres[k], axis=1) + radii + radii[k]) / 2

        joint = np.stack([sizes(k) for k in range(groups)])
        np.fill_diagonal(joint, np.inf)
        joins = []
        for new in range(groups, 2 * groups - 1):
            a, b = divmod(int(joint.argmin()), groups)
            joins.append((names[a], names[b]))
            inside[new] = inside.pop(names[a]) + inside.pop(names[b])
            names[a] = new
            radii[a] = max(joint[a, b], radii[a], radii[b])
            centres[a] = (centres[a] * counts[a] + centres[b] * counts[b]) / (counts[a] + counts[b])
            counts[a] += counts[b]
            joint[b] = joint[:, b] = np.inf
            gone = np.isinf(joint[a])
            joint[a] = np.where(gone, np.inf, sizes(a))
            joint[:, a] = joint[a]
        place = np.empty(groups, np.int64)
        place[inside[2 * groups - 2]] = np.arange(groups)
        return joins, place

    def settled(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(balls, their entry, points, their entry): the nearest entry, of equal ones the first.

        Points are places in ``order``.  Going down, a ball tests only the entries that its
        parent left over.
        """
        balls, one = np.array([len(self.balls) - 1]), []
        left_over = np.ones((1, len(entries)), bool)
        points, nearest = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        while len(balls):
            away = np.linalg.norm(self.centres[balls, None] - entries, axis=2)
            away[~left_over] = np.inf
            most = away.min(axis=1) + 2 * self.radii[balls]
            left_over = away <= (most * (1 + 1e-9) + 1e-9)[:, None]
            alone = left_over.sum(axis=1) == 1
            one.append((balls[alone], left_over[alone].argmax(axis=1)))
            leaf = ~alone & (self.balls[balls, 2] < 0)
            if leaf.any():
                p, e = self._compared(balls[leaf], left_over[leaf], entries)
                points.append(p)
                nearest.append(e)
            down = ~alone & ~leaf
            balls, left_over = self.balls[balls[down], 2:].ravel(), np.repeat(left_over[down], 2, axis=0)
        return (np.concatenate([b for b, _ in one]), np.concatenate([e for _, e in one]),
                np.concatenate(points), np.concatenate(nearest))

    def _compared(self, leaves: np.ndarray, left_over: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every point of the leaves against every entry left over there, in whole numbers."""
        first, end = self.balls[leaves, 0], self.balls[leaves, 1]
        tests = left_over.sum(axis=1)
        owner = np.repeat(np.arange(len(leaves)), end - first)
        points = np.arange(len(owner)) - np.repeat(np.cumsum(end - first) - (end - first), end - first) + first[owner]
        width = tests[owner]
        starts = np.cumsum(width) - width
        candidates = np.nonzero(left_over)[1]
        entry = candidates[np.arange(width.sum()) - np.repeat(starts - (np.cumsum(tests) - tests)[owner], width)]
        away = ((np.repeat(self.points[points], width, axis=0) - entries[entry]) ** 2).sum(axis=1)
        return points, np.minimum.reduceat(away * len(entries) + entry, starts) % len(entries)

    def sums_by_entry(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sum and number of the points nearest to each entry."""
        balls, owner, points, nearest = self.settled(entries)
        sums, counts = np.zeros_like(entries), np.zeros(len(entries), np.int64)
        np.add.at(sums, owner, self.sums[balls])
        np.add.at(counts, owner, self.balls[balls, 1] - self.balls[balls, 0])
        np.add.at(sums, nearest, self.points[points])
        np.add.at(counts, nearest, 1)
        return sums, counts

    def nearest(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each point's entry and squared distance, in the order in which the points were given."""
        balls, owner, points, found = self.settled(entries)
        entry = np.empty(len(self.order), np.int64)
        for (first, end), k in zip(self.balls[balls, :2], owner):
            entry[first:end] = k
        entry[points] = found
        out, away = np.empty_like(entry), np.empty_like(entry)
        out[self.order] = entry
        away[self.order] = ((self.points - entries[entry]) ** 2).sum(axis=1)
        return out, away

    def to_bytes(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, **{k: v for k, v in vars(self).items() if not k.startswith("_")})
        return out.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> MetricTree:
        tree = cls.__new__(cls)
        vars(tree).update(np.load(io.BytesIO(data)))
        return tree
