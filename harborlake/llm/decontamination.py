"""Search for benchmark items inside documents by rare shingles and exact comparison.

A window similar enough to an item holds most of its five-word shingles, so it
holds one of the item's rarest few.  Documents that share one of those are
compared with the item: windows as long as the item are laid at each shingle the
two share, which is where the best window starts, and those with enough shared
shingles are compared exactly by weighted Jaccard similarity.  Nothing is missed.
Items too short for a shingle must occur word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harborlake.llm.common import identified, stored, without, words

SHINGLE = 5


def _grams(size: int) -> Column:
    """Hashes of all runs of ``size`` words of the column ``words``."""
    run = ", ".join(f"words[i + {k}]" for k in range(size))
    return F.expr(f"if(size(words) < {size}, array(), transform(sequence(0, size(words) - {size}), i -> xxhash64({run})))")


def _with_grams(rows: DataFrame) -> DataFrame:
    """Columns ``grams`` (hashes of all runs of five words of ``text``) and ``n_grams``."""
    return (rows.withColumn("words", words(F.col("text")))
            .withColumns({"grams": _grams(SHINGLE),
                          "n_grams": F.greatest(F.size("words") - (SHINGLE - 1), F.lit(0))}).drop("words"))


def _rarest(items: DataFrame, shared: DataFrame, threshold: float) -> DataFrame:
    """(item, gram): of each item so many of its rarest shingles that no similar window lacks them all."""
    often = shared.groupBy("gram").agg(F.count(F.lit(1)).alias("often"))
    copies = (items.select("item", "n_grams", F.explode("grams").alias("gram"))
              .groupBy("item", "n_grams", "gram").agg(F.count(F.lit(1)).alias("copies")))
    before = F.sum("copies").over(Window.partitionBy("item").orderBy(F.coalesce("often", F.lit(0)), "gram")
                                  .rowsBetween(Window.unboundedPreceding, -1))
    return (copies.join(often, "gram", "left").withColumn("before", F.coalesce(before, F.lit(0)))
            .where(F.col("before") <= F.col("n_grams") - F.ceil(threshold * F.col("n_grams") - 1e-9))
            .select("item", "gram"))


def _short_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(doc, item, best) for items of fewer words than a shingle, found word by word."""
    short = stored(items.withColumn("words", words(F.col("text"))).withColumn("size", F.size("words"))
                   .where(F.col("size").between(1, SHINGLE - 1)).select("item", "size", "words"), "short-items")
    sizes = [r.size for r in short.select("size").distinct().collect()]
    rows = docs.withColumn("words", words(F.col("text")))
    found = None
    for size in sizes:
        runs = (rows.select("doc", F.posexplode_outer(_grams(size)).alias("start", "gram"))
                .join(short.where(F.col("size") == size).select("item", _grams(size)[0].alias("gram")), "gram")
                .groupBy("doc", "item").agg(F.min("start").alias("start"))
                .select("doc", "item", F.struct(F.lit(1.0).alias("similarity"), "start", F.lit(size).alias("n_words")).alias("best")))
        found = runs if found is None else found.union(runs)
    return found


def find_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_id: str = "item_id", item_text: str = "text", threshold: float = 0.8) -> DataFrame:
    """(doc, text_hash, item, similarity, start, n_words): items found in documents.

    An item is in a document if a window of as many words, or the whole document where that
    is shorter, has a weighted shingle similarity of ``threshold`` or more; the best window's
    first word and size are given.  Items of fewer than five words must be there word by
    word; those without words are never found.  Null texts are empty, null ids are ids of
    their own, items with equal ids and texts are one.  Other columns are ignored.
    """
    # Structs as keys, because a null inside a struct equals another one.
    key = F.struct("doc", "text_hash")
    docs = identified(docs, id_col, text_col).select(key.alias("doc"), "text")
    listed = identified(items, item_id, item_text).distinct().select(key.alias("item"), "text")
    items = stored(_with_grams(listed).where("n_grams > 0").select("item", "grams", "n_grams"), "items")
    known = stored(items.select(F.explode_outer("grams").alias("gram")).distinct(), "known")
    # The plain explode adds a test for empty arrays, which would work out the words per shingle again.
    shared = stored(_with_grams(docs).select("doc", F.col("n_grams").alias("length"),
                                             F.posexplode_outer("grams").alias("at", "gram"))
                    .join(known, "gram").distinct(), "shared")
    pairs = shared.select("doc", "gram").join(_rarest(items, shared, threshold), "gram").select("doc", "item").distinct()
    # Each item meets only those places of a document that hold one of its own shingles.
    wanted = pairs.join(items, "item").select("doc", "item", F.explode(F.array_distinct("grams")).alias("gram"))
    hits = (wanted.join(shared, ["doc", "gram"]).groupBy("doc", "item", "length")
            .agg(F.array_sort(F.collect_list(F.struct("at", "gram"))).alias("hits"))
            .join(items, "item")
            .withColumn("size", F.least("n_grams", "length"))
            .withColumn("least", F.ceil(threshold * (F.col("n_grams") + F.col("size")) / (1 + threshold) - 1e-9).cast("int"))
            .where("size(hits) >= least"))
    # A window moved on to its first shared shingle loses none, unless the document ends before.
    begins = F.expr("""transform(filter(sequence(0, size(hits) - least), i -> hits[i].at <= length - size
        and hits[i + least - 1].at < hits[i].at + size), i -> struct(hits[i].at as start, i as first))""")
    last = F.expr("""if(hits[size(hits) - least].at >= length - size,
        array(struct(length - size as start, greatest(0, size(hits) - size) as first)), array())""")
    windows = (hits.withColumn("window", F.explode(F.concat(begins, last))).withColumn("start", F.col("window.start"))
               .withColumn("inside", F.expr("""transform(filter(slice(hits, window.first + 1, size),
                   x -> x.at >= start and x.at < start + size), x -> x.gram)""")))
    both = F.expr("""if(size(array_distinct(grams)) = size(grams), size(array_distinct(inside)),
        aggregate(array_distinct(inside), 0, (s, g) -> s +
            least(size(filter(inside, x -> x = g)), size(filter(grams, x -> x = g)))))""")
    best = F.max_by(F.struct("similarity", "start", (F.col("size") + SHINGLE - 1).alias("n_words")),
                    F.struct("similarity", -F.col("start")))
    found = (windows.withColumn("both", both)
             .withColumn("similarity", F.col("both") / (F.col("n_grams") + F.col("size") - F.col("both")))
             .where(F.col("similarity") >= threshold)
             .groupBy("doc", "item").agg(best.alias("best")))
    short = _short_items(docs, listed)
    found = found if short is None else found.union(short)
    return (found.groupBy("doc", F.col("item.doc").alias("name"))
            .agg(F.max_by("best", F.struct("best.similarity", -F.col("best.start"))).alias("best"))
            .select("doc.doc", "doc.text_hash", F.col("name").alias("item"), "best.*"))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold an item; see :func:`find_leaks`."""
    return without(docs, find_leaks(docs, items))
