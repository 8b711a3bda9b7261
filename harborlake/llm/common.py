"""Helpers shared by the corpus operators: word rules, stored intermediates, doc identity."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harborlake.session import new_run_dir

# Characters that separate words: blank, tab, line feed, vertical tab, form feed, return.
SEPARATORS = " \t\n\x0b\x0c\r"

_passing: ContextVar[list[str] | None] = ContextVar("passing", default=None)


@contextmanager
def passing_files(spark: SparkSession) -> Iterator[None]:
    """Deletes at its end what :func:`stored` wrote inside the block.

    Results that read those files must have been written by then.
    """
    made: list[str] = []
    token = _passing.set(made)
    try:
        yield
    finally:
        _passing.reset(token)
        for path in made:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once below the session's shared folder and read back.

    Cuts the lineage: a lost executor re-reads the files instead of repeating
    the work, and an expensive Python stage runs exactly once.
    """
    folder = new_run_dir(df.sparkSession, name)
    if (made := _passing.get()) is not None:
        made.append(folder)
    path = folder + "/data"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def words(text: Column) -> Column:
    """The words of a text (null: none), split at ASCII white space only."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")


def identified(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only the id and text columns, as ``doc`` and ``text`` (null: empty), with ``text_hash``.

    The pair (doc, text_hash) names a document even where ids are null or repeated.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col).alias("doc"), text.alias("text"),
                       F.xxhash64(text).alias("text_hash"))


def without(docs: DataFrame, dropped: DataFrame, id_col: str = "doc_id",
            text_col: str = "text") -> DataFrame:
    """``docs`` without the documents named by ``dropped`` (doc, text_hash); all columns stay."""
    gone = dropped.select(F.col("doc").alias("__doc"), F.col("text_hash").alias("__hash")).distinct()
    text = F.coalesce(docs[text_col], F.lit(""))
    return docs.join(gone.hint("shuffle_hash"),
                     docs[id_col].eqNullSafe(F.col("__doc")) & (F.xxhash64(text) == F.col("__hash")),
                     "left_anti")


def first_of_each(docs: DataFrame, dropped: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without those named by ``dropped``, and with one row of those equal in id and text.

    Null texts are empty.  Repeated rows are reduced before the join, which then needs no
    second shuffle of the texts.
    """
    key = F.struct(F.col(id_col).alias("doc"), F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias("text_hash"))
    gone = dropped.select(F.struct("doc", "text_hash").alias("__key")).distinct()
    return docs.withColumn("__key", key).dropDuplicates(["__key"]).join(gone, "__key", "left_anti").drop("__key")
