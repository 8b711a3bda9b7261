"""Document quality rules whose cut-offs come with a bound on false rejections.

Each rule rejects documents whose ratio lies above a cut-off.  Cut-offs are
chosen per rule and language on labelled documents: going from mild to strict
with all rules at once, cut-offs are allowed while the exact binomial bound
proves, jointly over all languages, that together they reject no more than a
given share of good documents; of the allowed ones, the one of each rule that
sorts the labelled documents best is taken.  A language with too few labels to prove anything gets no cut-off.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harborlake.llm.common import SEPARATORS, stored, words

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
RATIOS = [1.0, 0.7, 0.5, 0.35, 0.25, 0.18, 0.12, 0.08, 0.05, 0.03]
MEAN_LENGTHS = [30.0, 25.0, 20.0, 17.0, 15.0, 13.0, 12.0, 11.0, 10.0]


def _rules(m: Column) -> dict[str, tuple[Column, list[float]]]:
    n = F.greatest(m.n_words, F.lit(1))
    return {
        "symbols": (m.n_symbols / n, RATIOS),
        "shouts": (m.n_shouts / n, RATIOS),
        "repeated_lines": (m.n_dup_lines / F.greatest(m.n_lines, F.lit(1)), RATIOS),
        "repeated_words": (m.n_repeat_words / n, RATIOS),
        "long_words": (m.word_chars / n, MEAN_LENGTHS),
    }


def _windows() -> Column:
    """All three-word windows as (hash, place), sorted so that equal ones lie side by side."""
    return F.expr("""sort_array(if(size(__words) < 3, cast(array() as array<struct<h: bigint, i: int>>),
        transform(sequence(0, size(__words) - 3),
        i -> struct(xxhash64(__words[i], __words[i + 1], __words[i + 2]) as h, i as i))))""")


def measured(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with a struct ``__measures`` of counts over the whole text (null: empty).

    n_words, word_chars (characters in words), n_symbols, n_shouts (exclamation
    marks), n_lines (lines with a word), n_dup_lines (those equal to an earlier
    line) and n_repeat_words.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))

    def without(characters: str) -> Column:
        return F.char_length(F.translate(text, characters, ""))

    size = F.char_length(text)
    return (docs.withColumn("__words", words(F.col(text_col)))
            .withColumn("__windows", _windows())
            .withColumn("__again", F.expr("""array_sort(transform(filter(sequence(0, size(__windows)), j ->
                (j > 0 and get(__windows, j).h = get(__windows, j - 1).h) or get(__windows, j).h = get(__windows, j + 1).h),
                j -> cast(__windows[j].i as bigint)))"""))
            .withColumn("__lines", F.filter(F.split(text, "\n"), lambda x: F.translate(x, SEPARATORS, "") != ""))
            .withColumn("__measures", F.struct(
                F.size("__words").cast("long").alias("n_words"),
                without(SEPARATORS).cast("long").alias("word_chars"),
                (size - without(SYMBOLS)).cast("long").alias("n_symbols"),
                (size - without("!")).cast("long").alias("n_shouts"),
                F.size("__lines").cast("long").alias("n_lines"),
                (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long").alias("n_dup_lines"),
                F.expr("""aggregate(__again, named_struct('n', 0L, 'last', -3L), (a, p) -> named_struct(
                    'n', a.n + least(3L, p - a.last), 'last', p), a -> a.n)""").alias("n_repeat_words")))
            .drop("__words", "__windows", "__again", "__lines"))


def base_failed(m: Column) -> Column:
    """Fewer than 50 words, or more than half of the words in repeated windows."""
    return (m.n_words < MIN_WORDS) | (100 * m.n_repeat_words > 50 * m.n_words)


def _log_factorial(n: str) -> str:
    return (f"if({n} < 20, ln(factorial(cast(least({n}, 20) as int))), ({n} + 0.5D) * ln({n}) - {n} + "
            f"0.9189385332046727D + 1D / (12D * {n}) - 1D / (360D * {n} * {n} * {n}))")


def binomial_tail(k: str, n: str, p: float) -> Column:
    """An upper bound, tight to about one part in a million, of P(X <= k) for X ~ Binomial(n, p).

    ``k`` and ``n`` name long columns.  Terms are summed downwards from k; what is
    left after 4,000 of them is bounded by a geometric series.  At or above the
    mean the bound is 1.
    """
    top = (f"exp({_log_factorial(n)} - {_log_factorial(k)} - {_log_factorial(f'({n} - {k})')} "
           f"+ {k} * ln({p}D) + ({n} - {k}) * ln({1 - p}D))")
    odds = (1 - p) / p
    total = (f"aggregate(sequence(1L, greatest(1L, least({k}, 4000L))), named_struct('t', 1D, 's', 1D), (a, i) -> "
             f"named_struct('t', a.t * ({k} - i + 1) / ({n} - {k} + i) * {odds}D, "
             f"'s', a.s + a.t * ({k} - i + 1) / ({n} - {k} + i) * {odds}D), "
             f"a -> a.s + if({k} <= 4000, 0D, a.t) / greatest(1e-9D, 1D - {k} / ({n} - {k} + 1D) * {odds}D))")
    return F.expr(f"if({k} >= {n} * {p}D, 1D, least(1D, {top} * {total}))")


def fit_cutoffs(judged: DataFrame, stratum: str = "lang", max_false: float = 0.02,
                risk: float = 0.05) -> DataFrame:
    """(stratum, cutoffs) from labelled documents: columns ``stratum``, ``good``, ``__measures``.

    With probability 1 - ``risk`` the rules together reject no more than ``max_false`` of the
    good documents of any stratum.
    """
    rules = _rules(F.col("__measures"))
    grid = F.array(*[F.struct(F.lit(name).alias("rule"), value.cast("double").alias("value"),
                              F.array(*map(F.lit, cuts)).alias("cuts")) for name, (value, cuts) in rules.items()])
    marked = judged.where("good is not null").select(F.col(stratum).alias("stratum"), "good", grid.alias("rules"))
    tried = (marked.select("stratum", "good", F.explode("rules").alias("r"))
             .select("stratum", "good", "r.rule", "r.value", F.posexplode("r.cuts").alias("step", "cut"))
             .groupBy("stratum", "rule", "step", "cut").agg(
                 F.count_if(F.col("good") == (F.col("value") > F.col("cut"))).alias("wrong"),
                 F.count_if(~F.col("good")).alias("bad")))
    # A step sets every rule to its cut-off of that number, or to its last one.
    steps = F.sequence(F.lit(0), F.lit(max(len(cuts) for _, cuts in rules.values()) - 1))
    together = (marked.where("good").select("stratum", "rules", F.explode(steps).alias("step"))
                .groupBy("stratum", "step").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.expr(
                    "exists(rules, r -> r.value > r.cuts[least(step, size(r.cuts) - 1)])")).alias("k")))
    tests = together.select(F.count_distinct(F.struct("stratum")).alias("tests"))
    # Tests go from mild to strict and stop at the first failure, which needs no further correction.
    # Milder cut-offs of single rules reject only documents that the tested step rejects too.
    stop = (together.withColumn("tail", binomial_tail("k", "n", max_false)).crossJoin(F.broadcast(tests))
            .groupBy(F.col("stratum").alias("s"))
            .agg(F.min(F.when(F.col("tail") > F.lit(risk) / F.col("tests"), F.col("step"))).alias("stop")))
    allowed = (tried.join(stop, F.col("stratum").eqNullSafe(F.col("s")))
               .where("(stop is null or step < stop) and wrong < bad"))
    best = allowed.groupBy("stratum", "rule").agg(F.min_by("cut", F.struct("wrong", "step")).alias("cut"))
    return best.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cut"))).alias("cutoffs"))


def judged(measures: DataFrame, cutoffs: DataFrame, stratum: str = "lang") -> DataFrame:
    """``measures`` with ``__failed`` (base rules) and ``__kept``."""
    m = F.col("__measures")
    # One expression over both sides of the join: split up, its first half would be tested
    # before the join and work out all counts a second time.
    broken = F.lit(False)
    for name, (value, _) in _rules(m).items():
        broken = broken | F.coalesce(value > F.col("__cuts")[name], F.lit(False))
    cuts = cutoffs.select(F.col("stratum").alias("__stratum"), F.col("cutoffs").alias("__cuts"))
    return (measures.join(cuts, measures[stratum].eqNullSafe(F.col("__stratum")), "left")
            .withColumn("__failed", base_failed(m)).withColumn("__kept", F.when(F.col("__cuts").isNull(), ~base_failed(m)).otherwise(
                ~base_failed(m) & ~broken))
            .drop("__stratum", "__cuts"))


def _learned(measures: DataFrame, labels: DataFrame) -> DataFrame:
    """The cut-offs learned from the measured documents that have a label."""
    marks = labels.where("doc_id is not null and quality is not null") \
        .groupBy("doc_id").agg((F.min("quality") == 1).alias("good"))
    return stored(fit_cutoffs(measures.select("doc_id", "lang", "__measures").join(marks, "doc_id")), "cutoffs")


def quality_verdicts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document (doc_id, lang, text) with its counts, ``base_failed`` and ``kept``.

    ``labels`` has doc_id and quality (1: good); rows with nulls are not used, and an id
    labelled twice counts as good only if both say so.  Null and empty texts have no words
    and fail.  Repeated rows are judged alike.  Other columns are ignored.
    """
    counts = stored(measured(docs.select("doc_id", "lang", "text")).drop("text"), "measures")
    return judged(counts, _learned(counts, labels)).select(
        "doc_id", "__measures.*", F.col("__failed").alias("base_failed"), F.col("__kept").alias("kept"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns; see :func:`quality_verdicts`."""
    # Stored with their texts: measuring costs far more than writing and reading them.
    counts = stored(measured(docs), "measures")
    return judged(counts, _learned(counts, labels)).where("__kept").drop("__measures", "__failed", "__kept")
