"""Mixing of sources to target weights with exact budgets of words.

Every source gets a budget of words.  Whole copies of the source fill what they
can; the rest is a subset-sum problem over the histogram of document lengths:
a seeded draw gives every length its even share, and a bounded-knapsack dynamic
programme fits the last few documents to the words still open.  Its answer is a
number of documents per length, and a seeded hash picks that many documents.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harborlake.llm.common import stored, words

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MOST_COPIES = 2.0
SLOTS = 1024
# Documents that the draw leaves to the exact part.
LAST = 16
SEED = 17


def targets(sizes: list[tuple[object, int]], weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
            most: float = MOST_COPIES) -> dict:
    """Words to take from each source of ``sizes`` (name, words), in the order given.

    Weights repeat over the sources and divide ``share`` times all words; no source gives
    more than ``most`` times its size, and what it cannot give goes to the others by weight.
    """
    left = share * sum(size for _, size in sizes)
    open_ = {name: (weights[k % len(weights)], most * size) for k, (name, size) in enumerate(sizes)}
    out = {}
    while open_:
        total = sum(w for w, _ in open_.values())
        full = {name: cap for name, (w, cap) in open_.items() if left * w / total > cap}
        if not full:
            return out | {name: left * w / total for name, (w, _) in open_.items()}
        out |= full
        left -= sum(full.values())
        open_ = {name: x for name, x in open_.items() if name not in full}
    return out


def _even_share(counts: np.ndarray, number: float, start: float) -> np.ndarray:
    """``number`` documents spread evenly over all, counted on from one length to the next."""
    marks = np.floor(np.concatenate([[0], np.cumsum(counts)]) * (number / counts.sum()) + start)
    return np.minimum(np.diff(marks).astype(np.int64), counts)


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int = SEED) -> np.ndarray:
    """How many documents of each length (over 0, rising) to take to come as near ``budget`` as possible.

    Any run of lengths gives its share of documents but for one or two, before the last
    ``LAST`` are chosen.  The budget is met exactly wherever those can reach it, and never exceeded.
    """
    total, rng = int((lengths * counts).sum()), np.random.default_rng(seed)
    if budget >= total:
        return counts.copy()
    take = _even_share(counts, max(0.0, counts.sum() * budget / total - LAST), rng.random())
    left = budget - int((lengths * take).sum())
    while left < 0:
        # The shortest document that makes room enough, or else the longest taken.
        taken = np.flatnonzero(take)
        k = taken[min(int(np.searchsorted(lengths[taken], -left)), len(taken) - 1)]
        take[k] -= 1
        left += int(lengths[k])
    reached = np.zeros(left + 1, bool)
    reached[0] = True
    via_item = np.zeros(left + 1, np.int32)
    items = []
    for k in rng.permutation(np.flatnonzero(counts > take)):
        spare, part = min(int(counts[k] - take[k]), left // int(lengths[k])), 1
        while spare and not reached[left]:
            part = min(part, spare)
            weight = part * int(lengths[k])
            if weight <= left:
                new = np.flatnonzero(reached[:left + 1 - weight] & ~reached[weight:]) + weight
                reached[new] = True
                items.append((int(k), part))
                via_item[new] = len(items) - 1
            spare -= part
            part *= 2
    at = int(np.flatnonzero(reached)[-1])
    while at:
        k, part = items[via_item[at]]
        take[k] += part
        at -= part * int(lengths[k])
    return take


def _plans(budgets: dict[str | None, tuple[float, int]]):
    def run(groups: pd.DataFrame) -> pd.DataFrame:
        source, groups = groups["source"].iloc[0], groups.sort_values("size")
        target, size = budgets[None if pd.isna(source) else source]
        copies = int(target // size) if size else 0
        lengths, counts = groups["size"].to_numpy(np.int64), groups["n"].to_numpy(np.int64)
        extra = fit_budget(lengths, counts, round(target - copies * size))
        return groups.assign(copies=copies, extra=extra)[["source", "size", "n", "copies", "extra"]]
    return run


def mix_sources(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
                weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: float = MOST_COPIES,
                seed: int = SEED) -> DataFrame:
    """One row per document: ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target`` and ``taken``.

    ``taken`` is the words the mix takes of the document, repeats counted: a multiple of its
    size, at most ``most`` rounded up times.  Sources go by code point, null last.  Null and
    empty texts have size 0 and are not taken.  Equal rows may differ in ``taken`` where only
    one of them is needed.  Reruns over the same rows agree.
    """
    rows = stored(docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).cast("string").alias("source"),
        F.size(words(F.col(text_col))).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)).alias("draw")), "sizes")
    histogram = rows.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n"))
    # One row per source: the list of sources is part of the mix's definition.
    totals = [(r.source, r.words) for r in histogram.groupBy("source")
              .agg(F.sum(F.col("size") * F.col("n")).alias("words")).collect()]
    totals.sort(key=lambda x: (x[0] is None, (x[0] or "").encode()))
    wanted = targets(totals, weights, share, most)
    budgets = {name: (wanted[name], size) for name, size in totals}
    # The histogram has a row per length, so a source's share of it stays small however many rows it has.
    plan = stored(histogram.where("size > 0").groupBy("source").applyInPandas(
        _plans(budgets), "source string, size long, n long, copies int, extra long"), "plan")
    slot = F.shiftrightunsigned("draw", 64 - SLOTS.bit_length() + 1)
    # Documents of one length are ordered by hash in two steps, slots first, so that no
    # window holds more than a slot even where one length has a third of all rows.
    slots = rows.where("size > 0").groupBy("source", "size", slot.alias("slot")).agg(F.count(F.lit(1)).alias("m"))
    before = slots.withColumn("before", F.sum("m").over(
        Window.partitionBy("source", "size").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)))
    cuts = (before.join(plan.withColumnsRenamed({"source": "s", "size": "z"}),
                        F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("z")))
            .select(F.col("source").alias("s"), F.col("size").alias("z"), F.col("slot").alias("t"), "copies",
                    (F.col("extra") - F.coalesce("before", F.lit(0))).alias("open"), "m"))
    marked = rows.join(cuts, F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("z"))
                       & (slot == F.col("t")), "left")
    whole = marked.where("open is null or open <= 0 or open >= m") \
        .withColumn("more", F.coalesce((F.col("open") > 0).cast("int"), F.lit(0)))
    partly = marked.where("open > 0 and open < m").withColumn("more", (F.row_number().over(
        Window.partitionBy("s", "z", "t").orderBy("draw", "doc_id")) <= F.col("open")).cast("int"))
    by_source = docs.sparkSession.createDataFrame(
        [(name, int(size), float(target)) for name, (target, size) in budgets.items()],
        "s2 string, source_size long, target double")
    return (whole.unionByName(partly)
            .join(F.broadcast(by_source), F.col("source").eqNullSafe(F.col("s2")), "left")
            .select("doc_id", "source", "size", "source_size", "target",
                    (F.col("size") * (F.coalesce("copies", F.lit(0)) + F.col("more"))).alias("taken"), "draw"))


def with_taken_words(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, source, text, ...) with the column ``taken``; see :func:`mix_sources`."""
    plan = mix_sources(docs).groupBy(F.col("doc_id").alias("__doc"), F.col("draw").alias("__draw")) \
        .agg(F.max("taken").alias("taken"))
    return (docs.drop("taken").join(plan, docs["doc_id"].eqNullSafe(F.col("__doc")) & (
        F.xxhash64(F.lit(SEED), docs["doc_id"], docs["text"]) == F.col("__draw")))
        .drop("__doc", "__draw"))
