"""The corpus operators applied to a folder of tables, with the parameters used in production."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harborlake.llm.bpe import decode_texts, encode_texts
from harborlake.llm.common import stored
from harborlake.llm.decontamination import find_leaks
from harborlake.llm.language_model import score_texts
from harborlake.llm.line_dedup import without_repeated_lines
from harborlake.llm.mixing import mix_sources
from harborlake.llm.quality_neighbours import score_quality
from harborlake.llm.quality_rules import quality_verdicts
from harborlake.llm.similarity_join import similar_texts
from harborlake.llm.token_counts import count_tokens
from harborlake.llm.vector_codes import compress_vectors
from harborlake.llm.warc import archived
from harborlake.llm.whitening import whiten_vectors


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def ngram_jaccard_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document its class of near duplicates and how many different texts it resembles."""
    return similar_texts(_table(spark, source_dir, "documents")).select(
        F.col("doc").alias("doc_id"), "class_id", "n_links", "n_copies")


def benchmark_decontamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document and benchmark item found in it, where and how similar."""
    found = find_leaks(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))
    return found.select(F.col("doc").alias("doc_id"), F.col("item").alias("item_id"), "similarity", "start", "n_words")


def source_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document how many of its words the training mixture takes."""
    return mix_sources(_table(spark, source_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source")


def line_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the lines that many sources share."""
    return without_repeated_lines(_table(spark, source_dir, "documents")).select(
        "doc_id", F.col("__removed").alias("n_removed_lines"), "text")


def document_quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document its counts and the verdict of the quality rules."""
    return quality_verdicts(_table(spark, source_dir, "documents"), _table(spark, source_dir, "labels"))


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document the log10 probability of its text by unigrams and by the language model."""
    return score_texts(_table(spark, source_dir, "documents"))


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document its number of words and of word-piece tokens."""
    return count_tokens(_table(spark, source_dir, "documents"))


def page_archive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per page its record as read back from the archives written for all pages."""
    page = F.regexp_extract("record_id", "^urn:page:(.*)$", 1)
    return archived(_table(spark, source_dir, "pages")).select(
        page.try_cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.regexp_extract("refers_to", "^urn:page:(.*)$", 1).try_cast("long").alias("refers_to"))


def document_quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document how likely it is good, by its labelled neighbours."""
    return score_quality(_table(spark, source_dir, "documents"), _table(spark, source_dir, "labels"))


def vector_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per embedding its code, its error and that of all embeddings with its label."""
    codes, books = compress_vectors(_table(spark, source_dir, "embeddings"))
    # Stored, so that Spark knows its size and broadcasts it only where it is small.
    errors = stored(codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label-errors")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    code = F.array_join(F.transform("code", lambda x: F.lower(F.lpad(F.hex(x), 2, "0"))), "")
    return codes.join(errors, F.col("label").eqNullSafe(F.col("of"))).select(
        F.col("id").alias("vec_id"), code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per embedding and component its whitened value."""
    rows, summary = whiten_vectors(_table(spark, source_dir, "embeddings"))
    share = F.array(*map(F.lit, summary.explained)).cast("array<double>")
    return rows.select(F.col("id").alias("vec_id"), "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(summary.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(share, F.col("at")).alias("explained"), F.lit(summary.identity_error).alias("identity_error"))


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document its number of byte-pair tokens, with digests of them and of the text they give back."""
    tokens = encode_texts(_table(spark, source_dir, "documents"))
    return decode_texts(tokens.withColumn("ids_sha256", F.sha2("token_ids", 256))).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))
