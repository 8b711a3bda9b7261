"""Removal of repeated lines by the number of distinct sites or documents they appear in.

One sketch of sites per line, merged by aggregation, tells clear cases apart;
lines whose estimate is close to the limit get an exact distinct count.  Long
lines are never alike by chance, so a second document is enough for them.  Of a
line that spread far enough the first occurrence stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harborlake.llm.common import SEPARATORS, identified, stored, words

LOG_K = 10
# Four standard errors of a sketch with 2**10 registers.
MARGIN = 4 * 1.04 / 2 ** (LOG_K / 2)


def _lines(docs: DataFrame, id_col: str, site_col: str, text_col: str, min_sites: int, min_words: int,
           short_sites: int, long_words: int) -> DataFrame:
    """One row per line: key, limit, site (of long lines: document), place (doc, text_hash, line number)."""
    rows = identified(docs.withColumn("__pair", F.struct(F.col(id_col), F.col(site_col))), "__pair", text_col)
    line = F.btrim(F.col("line"), F.lit(SEPARATORS))
    site = F.coalesce(F.concat(F.lit("s"), F.col(f"doc.{site_col}").cast("string")), F.lit(""))
    document = F.concat_ws(" ", "text_hash", F.col(f"doc.{id_col}").cast("string"))
    return (rows.withColumn("n_words", F.size(words(F.col("text"))))
            .select("doc", "text_hash", "n_words", F.posexplode(F.split("text", "\n")).alias("at", "line"))
            .withColumn("size", F.size(words(F.col("line"))))
            .where((F.col("size") >= min_words) | F.col("line").rlike(r"\p{L}"))
            .select(F.struct(F.xxhash64(line).alias("a"), F.xxhash64(F.lit(1), line).alias("b")).alias("key"),
                    F.when(F.col("size") >= long_words, 2).when(F.col("size") >= min_words, min_sites)
                    .otherwise(short_sites).alias("limit"),
                    F.when(F.col("size") >= long_words, document).otherwise(site).alias("site"), "size",
                    F.struct(F.col(f"doc.{id_col}").isNull().alias("no_id"), F.col(f"doc.{id_col}").alias("doc"),
                             "text_hash", "at", "n_words").alias("place")))


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", site_col: str = "source", text_col: str = "text",
                   min_sites: int = 3, min_words: int = 4, short_sites: int = 10, long_words: int = 20,
                   whole_copies: float = 1.0) -> DataFrame:
    """(doc, text_hash, lines): the 0-based numbers of the lines to remove from each document.

    Lines are compared without the white space around them.  A line is a repeat if
    ``min_sites`` different sites have it (null is a site of its own).  One of fewer than
    ``min_words`` words needs ``short_sites`` sites and a letter, so that rules and brackets
    stay; one of ``long_words`` words or more needs only two documents, of whatever site.
    The occurrence with the least (id, line number) stays; null ids come last.

    A document that has repeats in common with an earlier one loses none of them if they are more
    than ``whole_copies`` of all words of the two: it is a copy to be dropped as a whole, which is
    easy to see only as long as the document is whole.
    """
    lines = stored(_lines(docs, id_col, site_col, text_col, min_sites, min_words, short_sites, long_words), "lines")
    limit = F.col("limit")
    # Two different sites need no sketch: the least and the greatest name differ.
    spread = lines.groupBy("key", "limit").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.when(limit != 2, F.col("site")), F.lit(LOG_K))).alias("sites"),
        (F.min("site") != F.max("site")).alias("two"), F.min("place").alias("first"))
    near = (limit != 2) & (F.abs(F.col("sites") - limit) <= F.greatest(F.lit(1.0), MARGIN * limit))
    above = F.when(limit == 2, F.col("two")).otherwise(F.col("sites") > limit)
    spread = stored(spread.where(near | above).withColumn("near", near), "spread")
    exact = (lines.join(spread.where("near").select("key"), "key").select("key", "limit", "site").distinct()
             .groupBy("key", "limit").agg(F.count(F.lit(1)).alias("exact")).where("exact >= limit"))
    widespread = (spread.where("not near").select("key", "first")
                  .union(spread.where("near").join(exact, "key").select("key", "first")))
    repeats = lines.join(widespread, "key").where("place != first")
    own, other, shared = F.first("place.n_words"), F.first("first.n_words"), F.sum("size")
    by_origin = repeats.groupBy(F.struct("place.no_id", "place.doc", "place.text_hash").alias("of"),
                                F.struct("first.no_id", "first.doc", "first.text_hash").alias("origin")).agg(
        F.collect_set("place.at").alias("lines"), (shared > whole_copies * (own + other - shared)).alias("copy"))
    return (by_origin.groupBy("of").agg(F.array_distinct(F.flatten(F.collect_list("lines"))).alias("lines"),
                                        F.bool_or(F.col("copy") & (F.col("of") != F.col("origin"))).alias("copy"))
            .where("not copy").select("of.doc", "of.text_hash", "lines"))


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", site_col: str = "source",
                           text_col: str = "text", min_sites: int = 3, min_words: int = 4,
                           short_sites: int = 10, long_words: int = 20, whole_copies: float = 1.0) -> DataFrame:
    """``docs`` with repeated lines cut from the text and their number as ``__removed``.

    All rows and columns stay; texts that lose nothing, null ones included, stay as they
    are.  A text may end up empty.  Rows equal in id and text are cut alike.  See
    :func:`repeated_lines` for what is removed.
    """
    gone = repeated_lines(docs, id_col, site_col, text_col, min_sites, min_words, short_sites, long_words,
                          whole_copies).select(
        F.col("doc").alias("__doc"), F.col("text_hash").alias("__hash"), F.col("lines").alias("__gone"))
    text = F.coalesce(docs[text_col], F.lit(""))
    return (docs.join(gone.hint("shuffle_hash"), docs[id_col].eqNullSafe(F.col("__doc"))
                      & (F.xxhash64(text) == F.col("__hash")), "left")
            .withColumn("__lines", F.when(F.col("__gone").isNotNull(), F.split(F.col(text_col), "\n")))
            .withColumn(text_col, F.coalesce(F.expr("""array_join(transform(
                array_except(sequence(0, size(__lines) - 1), __gone), i -> __lines[i]), '\n')"""), F.col(text_col)))
            .withColumn("__removed", F.coalesce(F.size("__gone"), F.lit(0)))
            .drop("__doc", "__hash", "__gone", "__lines"))


def drop_repeated_lines(docs: DataFrame, whole_copies: float = 0.5) -> DataFrame:
    """Documents (doc_id, text, source, n_chars, ...) without repeated lines.

    ``n_chars`` is brought up to date.  Documents left without a word by it are dropped:
    everything they said stays elsewhere.  Copies that share more than ``whole_copies`` of
    their words with the original, line by line, stay whole for the search of near duplicates.
    """
    return (without_repeated_lines(docs, whole_copies=whole_copies)
            .where((F.col("__removed") == 0) | (F.translate("text", SEPARATORS, "") != ""))
            .withColumn("n_chars", F.when(F.col("__removed") == 0, F.col("n_chars"))
                        .otherwise(F.char_length("text").cast("long")))
            .drop("__removed"))
