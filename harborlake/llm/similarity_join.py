"""Similarity self-join of texts on word n-grams, by the chosen-path method.

Every distinct word sequence is a node holding 64 min-hashes of its shingles.
A run starts with all nodes in one bucket and splits it: the bucket draws a few
of the 64 places at random and nodes agreeing in a drawn place share a child
bucket.  Small buckets are compared by brute force; large ones link similar
members to their centre, let go of those close to it, and split again.  Runs
repeat until a pair at the threshold is met with the target probability.

The links found so far only gather candidates: they are looser than the
threshold.  Each gathered set is then compared exactly on its shingles, once per
pair of blocks of bounded size, so no pair is ever written out and no large set
lands in one task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harborlake.llm.common import identified, stored
from harborlake.llm.components import connected_components
from harborlake.llm.words import mix, sequence_keys, shingles, word_hashes

PLACES = 64
# Two min-hash signatures agree in a share of places that scatters by about 0.05
# around the similarity, so candidates are linked this far below the threshold.
SLACK = 0.2
SMALL_BUCKET = 512
CENTRE_DRAW = 64
BLOCK_TEXTS = 1024
BLOCK_WORDS = 1 << 20
_U = np.uint64


def runs_needed(recall: float, levels: int = 2) -> int:
    """Runs after which a pair at the threshold shared a bucket with probability ``recall``.

    One split keeps such a pair together at least once with probability
    1 - 1/e; later splits keep a share of what came through.
    """
    kept = 1.0
    for _ in range(levels):
        kept = 1 - math.exp(-kept)
    return math.ceil(math.log(1 - recall) / math.log(1 - kept))


def _fixed(values: np.ndarray) -> pa.Array:
    """Rows of a matrix as binary values."""
    values = np.ascontiguousarray(values)
    width = values.shape[1] * values.itemsize
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(width), len(values),
                                                [None, pa.py_buffer(values)]).cast(pa.binary())


def _matrix(column: pa.Array, dtype: type, width: int) -> np.ndarray:
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros((0, width), dtype)
    first = np.frombuffer(offsets, np.int64)[column.offset]
    return np.frombuffer(data, np.uint8)[first:].view(np.uint8)[:len(column) * width * np.dtype(dtype).itemsize] \
        .copy().view(dtype).reshape(len(column), width)


def _signatures(size: int):
    factors = (mix(np.arange(1, PLACES + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, hashes, ranges in word_hashes(batch.column("text")):
                n = len(ranges) - 1
                keys = np.stack(sequence_keys(hashes, ranges), axis=1)
                grams, spans = shingles(hashes, ranges, size)
                filled = np.flatnonzero(np.diff(spans))
                places = np.zeros((n, PLACES), np.uint32)
                if len(filled):
                    low = (grams >> _U(32)).astype(np.uint32)
                    for j, factor in enumerate(factors):
                        places[filled, j] = np.minimum.reduceat(low * factor, spans[filled])
                part = batch.slice(first, n)
                yield pa.record_batch([part.column("doc"), part.column("text_hash"), _fixed(keys),
                                       pa.array(np.diff(ranges)), _fixed(places)],
                                      names=["doc", "text_hash", "node", "n_words", "places"])
    return run


def _split(paths: np.ndarray, places: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """(row, child path) for every drawn place of every row's bucket."""
    draw = mix(paths[:, None] + np.arange(1, PLACES + 1, dtype=np.uint64) * _U(0x9E3779B97F4A7C15))
    rows, drawn = np.nonzero(draw < _U(int(2**64 / (threshold * PLACES))))
    return rows, mix(draw[rows, drawn] ^ mix(places[rows, drawn].astype(np.uint64) + _U(1)))


def _first_split(runs: int, threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds = mix(np.arange(1, runs + 1, dtype=np.uint64))
        for batch in batches:
            places = _matrix(batch.column("places"), np.uint32, PLACES)
            for seed in seeds:
                rows, paths = _split(np.full(len(places), seed), places, threshold)
                yield pa.record_batch([pa.array(paths.view(np.int64)),
                                       batch.column("node").take(pa.array(rows))], names=["path", "node"])
    return run


def _centres(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per bucket the commonest value of every place among the drawn members.

    Edited copies of one text agree with this centre more than with each other.
    """
    for batch in batches:
        out = []
        for members in batch.column("drawn"):
            places = np.sort(_matrix(members.values, np.uint32, PLACES), axis=0)
            same = np.zeros(places.shape, np.int32)
            for k in range(1, len(places)):
                same[k] = np.where(places[k] == places[k - 1], same[k - 1] + 1, 0)
            out.append(places[same.argmax(axis=0), np.arange(PLACES)])
        if out:
            yield pa.record_batch([batch.column("path"), _fixed(np.stack(out))], names=["path", "centre"])


def _next_split(threshold: float, loose: float):
    """Links to the bucket's centre (near set, path null) and children of those that stay."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = _matrix(batch.column("places"), np.uint32, PLACES)
            agree = (places == _matrix(batch.column("centre"), np.uint32, PLACES)).mean(axis=1)
            paths = batch.column("path").to_numpy().view(np.uint64)
            near = np.flatnonzero(agree >= loose)
            yield pa.record_batch([pa.nulls(len(near), pa.int64()), batch.column("node").take(pa.array(near)),
                                   _fixed(paths[near, None])], names=["path", "node", "near"])
            # Distances add up: whatever is similar to a text this close to the centre was
            # linked to the centre too, so the text can go.
            stay = np.flatnonzero(agree < threshold)
            rows, children = _split(paths[stay], places[stay], threshold)
            nodes = batch.column("node").take(pa.array(stay[rows]))
            yield pa.record_batch([pa.array(children.view(np.int64)), nodes,
                                   pa.nulls(len(nodes), pa.binary())], names=["path", "node", "near"])
    return run


def _brute_force(loose: float):
    """Links between the similar members of small buckets, given as lists."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("members")
            sizes = np.diff(lists.offsets.to_numpy())
            members = lists.flatten()
            nodes = members.field("node")
            places = _matrix(members.field("places"), np.uint32, PLACES)
            starts = np.concatenate([[0], np.cumsum(sizes)])
            left, right = [], []
            for shift in range(1, int(sizes.max(initial=1))):
                # Each member against the one ``shift`` places on in the same bucket.
                fits = np.flatnonzero(sizes > shift)
                lengths = sizes[fits] - shift
                a = np.repeat(starts[fits] - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths) \
                    + np.arange(lengths.sum())
                hit = a[(places[a] == places[a + shift]).mean(axis=1) >= loose]
                left.append(hit)
                right.append(hit + shift)
            if left:
                a, b = np.concatenate(left), np.concatenate(right)
                # One link to the first similar member before it is enough to hold a member.
                order = np.lexsort((a, b))
                once = order[np.concatenate([[True], np.diff(b[order]) != 0])] if len(order) else order
                spare = np.setdiff1d(np.arange(len(a)), once)
                joined = _chained(a[once], b[once], a[spare], b[spare], len(nodes))
                yield pa.record_batch([nodes.take(pa.array(joined[0])), nodes.take(pa.array(joined[1]))],
                                      names=["a", "b"])
    return run


def _roots(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """Least member of each member's component."""
    root = np.arange(size)
    while True:
        before = root.copy()
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        np.minimum.at(root, before, root)
        root = root[root]
        if (root == before).all():
            return root


def _chained(a, b, spare_a, spare_b, size) -> tuple[np.ndarray, np.ndarray]:
    """A star per component of all given links."""
    root = _roots(np.concatenate([a, spare_a]), np.concatenate([b, spare_b]), size)
    members = np.flatnonzero(root != np.arange(size))
    return root[members], members


def _gathered(nodes: DataFrame, threshold: float, recall: float) -> DataFrame:
    """Loose links (a, b) that hold together everything similar."""
    loose = threshold - SLACK
    nodes_only = nodes.select("node", "places")
    level = nodes_only.mapInArrow(_first_split(runs_needed(recall), threshold), "path long, node binary")
    links = small = None
    while True:
        level = stored(level, "buckets")
        sizes = level.groupBy("path").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
        shared = stored(level.join(sizes, "path").join(nodes_only, "node"), "shared")
        few = shared.where(F.col("size") <= SMALL_BUCKET)
        small = few if small is None else small.union(few)
        large = shared.where(F.col("size") > SMALL_BUCKET)
        if large.isEmpty():
            compared = (small.groupBy("path").agg(F.collect_list(F.struct("node", "places")).alias("members"))
                        .select("members").mapInArrow(_brute_force(loose), "a binary, b binary"))
            return compared if links is None else compared.union(links)
        # About CENTRE_DRAW members, drawn by hash, are enough to find a bucket's centre.
        drawn = F.pmod(F.xxhash64("node", "path"), F.col("size")) < CENTRE_DRAW
        centres = (large.where(drawn).groupBy("path").agg(F.collect_list("places").alias("drawn"))
                   .mapInArrow(_centres, "path long, centre binary"))
        step = stored(large.join(centres, "path").select("path", "node", "places", "centre")
                      .mapInArrow(_next_split(threshold, loose), "path long, node binary, near binary"), "splits")
        central = step.where("near is not null").select("near", "node")
        links = central if links is None else links.union(central)
        level = step.where("near is null").select("path", "node")


def _token_rows(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, hashes, ranges in word_hashes(batch.column("text")):
                grams, spans = shingles(hashes, ranges, size)
                part = batch.slice(first, len(ranges) - 1)
                grams = pa.LargeListArray.from_arrays(spans, pa.array(grams.view(np.int64))) \
                    .cast(pa.list_(pa.int64()))
                yield pa.record_batch([*(part.column(c) for c in ("label", "block", "blocks", "node")), grams],
                                      names=["label", "block", "blocks", "node", "grams"])
    return run


def _overlaps(tokens: list[np.ndarray]) -> np.ndarray:
    """Number of shared tokens for every pair of token sets."""
    n = len(tokens)
    owner = np.repeat(np.arange(n), [len(t) for t in tokens])
    values = np.concatenate(tokens)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    first = np.concatenate([[True], values[1:] != values[:-1]])
    token = np.cumsum(first) - 1
    often = np.bincount(token) > 1
    keep = often[token]
    token, owner = (np.cumsum(often) - 1)[token[keep]], owner[keep]
    shared = np.zeros((n, n), np.float32)
    for low in range(0, int(often.sum()), 4096):
        part = slice(*np.searchsorted(token, [low, low + 4096]))
        has = np.zeros((n, 4096), np.float32)
        has[owner[part], token[part] - low] = 1
        shared += has @ has.T
    return shared


def _exact(threshold: float):
    """Per cell of two blocks: each text's number of links and links that keep them together."""
    def run(table: pa.Table) -> pa.Table:
        i, j = table.column("i")[0].as_py(), table.column("j")[0].as_py()
        nodes = table.column("node").to_pylist()
        at = sorted({x: k for k, x in enumerate(nodes)}.values())
        nodes = [nodes[k] for k in at]
        block = table.column("block").to_numpy()[at]
        grams = table.column("grams").combine_chunks()
        tokens = [np.unique(grams[k].values.to_numpy(zero_copy_only=False)) for k in at]
        sizes = np.array([len(t) for t in tokens], np.float64)
        shared = _overlaps(tokens)
        # Written without a division, so that a pair exactly at the threshold counts.
        linked = shared.astype(np.float64) * (1 + threshold) >= threshold * (sizes[:, None] + sizes) - 1e-6
        np.fill_diagonal(linked, False)
        if i != j:
            linked &= block[:, None] != block
        a, b = np.nonzero(np.triu(linked))
        root = _roots(a, b, len(nodes))
        return pa.table({"node": pa.array(nodes, pa.binary()), "near": pa.array([nodes[r] for r in root], pa.binary()),
                         "links": pa.array(linked.sum(axis=1), pa.int64())})
    return run


def similar_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5,
                  threshold: float = 0.8, recall: float = 0.99) -> DataFrame:
    """One row per row of ``docs``: its class of similar texts and its number of links.

    Returns ``doc`` (the id), ``text_hash``, ``class_id`` (least id of all documents
    connected by links), ``first`` (this row is the class's first document),
    ``n_links`` (different word sequences whose sets of ``size``-word shingles have
    Jaccard similarity ``threshold`` or more) and ``n_copies`` (rows with the same word
    sequence, itself included).

    Null texts count as empty; texts without words are copies of each other.  Texts
    of fewer than ``size`` words have one shingle of all their words.  Null ids sort
    last.  Other columns are ignored.  An empty table gives no rows.
    """
    rows = identified(docs, id_col, text_col)
    kind = dict(rows.dtypes)["doc"]
    signed = stored(rows.mapInArrow(
        _signatures(size), f"doc {kind}, text_hash long, node binary, n_words long, places binary"), "signatures")
    name = F.struct(F.col("doc").isNull().alias("no_id"), "doc", "text_hash")
    nodes = stored(signed.groupBy("node").agg(
        F.min(name).alias("name"), F.max("n_words").alias("n_words"), F.max("places").alias("places"),
        F.count(F.lit(1)).alias("n_copies")), "nodes")
    gathered = connected_components(_gathered(nodes.where("n_words > 0"), threshold, recall).toDF("a", "b"))
    members = gathered.join(nodes.select("node", "name", "n_words"), "node")
    blocks = members.groupBy("label").agg(F.greatest(
        F.ceil(F.count(F.lit(1)) / BLOCK_TEXTS), F.ceil(F.sum("n_words") / BLOCK_WORDS)).cast("int").alias("blocks"))
    members = members.join(blocks, "label").select(
        "label", "blocks", "node", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int").alias("block"),
        F.col("name.doc").alias("m_doc"), F.col("name.text_hash").alias("m_hash"))
    grams = (rows.join(members.hint("shuffle_hash"), F.col("doc").eqNullSafe(F.col("m_doc"))
                       & (F.col("text_hash") == F.col("m_hash")))
             .select("label", "block", "blocks", "node", "text")
             .mapInArrow(_token_rows(size), "label binary, block int, blocks int, node binary, grams array<long>"))
    cells = (grams.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("i", F.least("block", "other")).withColumn("j", F.greatest("block", "other")))
    compared = stored(cells.groupBy("label", "i", "j").applyInArrow(
        _exact(threshold), "node binary, near binary, links long"), "compared")
    classes = connected_components(compared.where("node != near").toDF("a", "b", "links"))
    links = compared.groupBy("node").agg(F.sum("links").alias("n_links"))
    found = (nodes.join(classes, "node", "left").join(links, "node", "left")
             .select("node", "name", "n_copies", F.coalesce("label", "node").alias("class"),
                     F.coalesce("n_links", F.lit(0)).alias("n_links")))
    firsts = found.groupBy("class").agg(F.min("name").alias("lead"))
    found = found.join(firsts, "class").select("node", "lead", "n_links", "n_copies")
    return (signed.join(found, "node")
            .select("doc", "text_hash", F.col("lead.doc").alias("class_id"),
                    (F.col("doc").eqNullSafe(F.col("lead.doc"))
                     & (F.col("text_hash") == F.col("lead.text_hash"))).alias("first"),
                    "n_links", "n_copies"))
