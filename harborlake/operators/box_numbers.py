"""Container numbers: the check digit, and known numbers close to a mistyped one."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harborlake.session import kept

FORM = r"^[A-Z]{4}[0-9]{7}\z"


def has_check_digit(number: Column) -> Column:
    """Whether the number has the right form and its last digit fits the ten characters before.

    Letters count from 10 on, passing over multiples of 11; character k weighs 2**k.
    """
    def value(k: int) -> Column:
        sign = F.substring(number, k + 1, 1)
        if k > 3:
            return sign.try_cast("int")
        letter = F.ascii(sign) - F.ascii(F.lit("A"))
        return letter + 10 + F.ceil(letter / 10)
    total = reduce(Column.__add__, [value(k) * 2 ** k for k in range(10)])
    return F.coalesce(number.rlike(FORM) & (total % 11 % 10 == value(10)), F.lit(False))


def _keyed(texts: DataFrame, text: str) -> DataFrame:
    """Each text with a hash of itself and of every shortening by one character; texts one edit apart share one."""
    at = F.col("at")
    # Of equal neighbours only the last is left out, as leaving out another gives the same text.
    return (texts.select(text, F.explode(F.sequence(F.lit(0), F.length(text))).alias("at"))
            .where((at == 0) | (F.substr(text, at, F.lit(1)) != F.substr(text, at + 1, F.lit(1))))
            .select(text, F.xxhash64(F.when(at == 0, F.col(text)).otherwise(
                F.concat(F.substr(text, F.lit(1), at - 1), F.substr(text, at + 1)))).alias("key")))


def _one_edit(a: Column, b: Column) -> Column:
    """One character replaced, added or removed, or two neighbours swapped."""
    swapped = F.exists(F.sequence(F.lit(1), F.greatest(F.length(a) - 1, F.lit(1))), lambda i: F.concat(
        F.substr(a, F.lit(1), i - 1), F.substr(a, i + 1, F.lit(1)), F.substr(a, i, F.lit(1)), F.substr(a, i + 2)) == b)
    return (F.levenshtein(a, b, 1) == 1) | ((F.length(a) == F.length(b)) & swapped)


def near_numbers(typed: DataFrame, known: DataFrame) -> DataFrame:
    """(typed_id, known_id, candidates) for every text in ``typed`` (typed_id).

    A known number (``known``: known_id) is its own only candidate.  For others all known numbers
    one edit away are, each in a row; a text without any has one row with known_id NULL and 0
    candidates.  Nulls in either table are left out, repeated rows count once.
    """
    known = kept(known.where("known_id is not null").distinct(), "known")
    typed = kept(typed.where("typed_id is not null").distinct()
                 .join(known.withColumn("right", F.lit(True)), F.col("typed_id") == F.col("known_id"), "left")
                 .select("typed_id", "right"), "typed")
    wrong = typed.where("right is null").select("typed_id")
    near = (_keyed(wrong, "typed_id").join(_keyed(known, "known_id"), "key")
            .where(_one_edit(F.col("typed_id"), F.col("known_id")))
            .groupBy("typed_id").agg(F.collect_set("known_id").alias("near")))
    found = wrong.join(near, "typed_id", "left").select(
        "typed_id", F.explode_outer("near").alias("known_id"),
        F.coalesce(F.array_size("near"), F.lit(0)).cast("long").alias("candidates"))
    return found.unionByName(typed.where("right").select(
        "typed_id", F.col("typed_id").alias("known_id"), F.lit(1).cast("long").alias("candidates")))
