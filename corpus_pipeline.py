"""The training corpus from start to end: five stages over the documents table.

``run`` writes each stage's result below the session's shared folder and hands
the reread table to the next one.  All stages but the last return the columns
of documents; the last one adds how many words the mixture takes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harborlake.llm.common import first_of_each, passing_files
from harborlake.llm.decontamination import drop_contaminated
from harborlake.llm.line_dedup import drop_repeated_lines
from harborlake.llm.mixing import with_taken_words
from harborlake.llm.quality_rules import keep_good
from harborlake.llm.similarity_join import similar_texts
from harborlake.session import new_run_dir


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_good(docs, _table(spark, sf_dir, "labels"))


def repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without repeated lines; near copies stay whole, so that the next stage finds them."""
    return drop_repeated_lines(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each class of near duplicates, once where its row is repeated."""
    return first_of_each(docs, similar_texts(docs).where(~F.col("first")))


def benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_contaminated(docs, _table(spark, sf_dir, "benchmark"))


def mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of the mixture with ``taken``, the words it takes of each, repeats counted."""
    return with_taken_words(docs).where("taken > 0")


STAGES = [
    ("quality", quality),
    ("repeated_lines", repeated_lines),
    ("near_duplicates", near_duplicates),
    ("benchmark_leaks", benchmark_leaks),
    ("mixture", mixture),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents below ``sf_dir``; only the stages' results stay in the shared folder."""
    docs = _table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_run_dir(spark, name) + "/data"
        with passing_files(spark):
            result = stage(spark, docs, sf_dir)
            result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs
