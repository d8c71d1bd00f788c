"""Quality rules whose cutoffs are proven on labelled documents.

Every rule rejects documents in which one measure is above a cutoff.  The
cutoffs of all rules move together, in fixed steps from loose to strict.  For
each stratum, the steps are tested in this order on the labelled good documents:
an exact binomial test must show that a step rejects at most ``most_rejected``
of them.  The first step that fails ends the stratum, and the last one that held
is used.  As the order is fixed beforehand, the steps need no correction among
each other; only the error level is divided by the number of strata, so that all
certified cutoffs hold together.  A stratum with too few labelled documents
certifies none and loses no document to the rules.

Null and empty texts have no words and fail the base rule.  A null stratum
value is a stratum of its own.  Where labels of a document contradict each
other, it doesn't count as good.  Equal texts count once.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.mixing import WORD
from tessera.session import reliable_checkpoint
from tessera.sources.tables import read_table

SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
#: Per rule: the measure, its loosest and its strictest cutoff.
RULES = {
    "symbols_per_word": (2.0, 0.01),
    "repeated_words": (0.4, 0.02),
    "repeated_lines": (0.1, 0.002),
    "word_length": (15.0, 5.0),
}
#: Steps from the loosest to the strictest cutoffs, each by the same factor.
STEPS = 24
#: Most strata whose cutoffs are sent to every task; more are joined by a shuffle.
BROADCAST_STRATA = 100_000


def _with(value: Column, use) -> Column:
    """``use(value)`` with the value worked out once."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """Words that lie in a three-word window found twice or more, its first place included."""
    windows = F.sort_array(F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.struct(
        F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("hash"), i.alias("at"))))

    def covered(ordered: Column) -> Column:
        def twice(window: Column, i: Column) -> Column:
            beside = F.array(F.get(ordered, i - 1)["hash"], F.get(ordered, i + 1)["hash"])
            return F.exists(beside, lambda x: F.coalesce(x == window["hash"], F.lit(False)))

        found = F.filter(ordered, twice)["at"]
        return F.size(F.array_distinct(F.flatten(F.transform(found, lambda at: F.array(at, at + 1, at + 2)))))

    return F.when(F.size(words) >= 4, _with(windows, covered)).otherwise(0)


def measures(text: Column) -> Column:
    """Counts over a whole text, as a struct."""
    text = F.coalesce(text, F.lit(""))
    without = lambda chars: F.length(text) - F.length(F.translate(text, chars, ""))
    lines = F.filter(F.split(text, "\n", -1), lambda x: F.length(F.translate(x, SPACE, "")) > 0)
    return _with(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        (F.length(text) - without(SPACE)).cast("long").alias("word_chars"),
        without(SYMBOLS).cast("long").alias("n_symbols"),
        _with(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _repeated_words(words).cast("long").alias("n_repeat_words")))


def rule_values(base_failed: Column) -> Column:
    """The measure of every rule, as an array in the order of ``RULES``; NULL where the base rule decides."""
    share = lambda name: F.col(name) / F.greatest(F.col("n_words"), F.lit(1))
    values = {"symbols_per_word": share("n_symbols"), "repeated_words": share("n_repeat_words"),
              "repeated_lines": share("n_dup_lines"), "word_length": share("word_chars")}
    return F.when(~base_failed, F.array(*[values[name] for name in RULES]))


def _log_factorial(n: Column) -> Column:
    """Stirling's series, from a number large enough for double precision."""
    x = n + 8.0
    series = (x - 0.5) * F.log(x) - x + 0.5 * math.log(2 * math.pi) + 1 / (12 * x) - 1 / (360 * x ** 3) \
        + 1 / (1260 * x ** 5)
    for i in range(1, 8):
        series = series - F.log(n + float(i))
    return series


def most_failures(n: Column, rate: float, level: Column) -> Column:
    """The largest k with P(X <= k) <= level for X of ``n`` trials at ``rate``; -1 if there is none.

    The sum starts 12 deviations below the mean, where less than 1e-30 is left out.
    """
    mean, deviation = n * rate, F.sqrt(n * (rate * (1 - rate)))
    first = F.greatest(F.lit(0), F.floor(mean - 12 * deviation)).cast("long")
    start = F.exp(_log_factorial(n) - _log_factorial(first) - _log_factorial(n - first)
                  + first * math.log(rate) + (n - first) * math.log1p(-rate))
    step = lambda s, i: F.struct(
        (s["p"] * (n - i) / (i + 1) * (rate / (1 - rate))).alias("p"), (s["sum"] + s["p"]).alias("sum"),
        F.when(s["sum"] + s["p"] <= level, i).otherwise(s["k"]).alias("k"))
    zero = F.struct(start.alias("p"), F.lit(0.0).alias("sum"), F.lit(-1).cast("long").alias("k"))
    return F.aggregate(F.sequence(first, F.ceil(mean).cast("long")), zero, step, lambda s: s["k"])


def cutoffs_at(step: int) -> list[float]:
    """The cutoff of every rule at a step."""
    return [loose * (strict / loose) ** (step / (STEPS - 1)) for loose, strict in RULES.values()]


def certified_cutoffs(good: DataFrame, most_rejected: float, error: float) -> DataFrame:
    """``stratum`` and ``cutoffs``, those of the strictest certified step, or NULL.

    ``good`` has ``stratum`` and ``values``, one row per labelled good document.
    """
    rejected = [F.count_if(reduce(or_, [F.col("values")[r] > cut for r, cut in enumerate(cutoffs_at(step))]))
                .alias(f"step_{step}") for step in range(STEPS)]
    counts = reliable_checkpoint(good.groupBy("stratum").agg(F.count("*").alias("n"), *rejected))
    allowed = counts.withColumn("allowed", most_failures(F.col("n"), most_rejected, F.lit(error / max(1, counts.count()))))
    # A stricter step rejects all that a looser one does, so no step holds after one that failed.
    return allowed.select("stratum", F.coalesce(*[
        F.when(F.col(f"step_{step}") <= F.col("allowed"), F.array(*map(F.lit, cutoffs_at(step))))
        for step in reversed(range(STEPS))]).alias("cutoffs"))


def judge_quality(docs: DataFrame, labels: DataFrame, stratum: str = "lang",
                  most_rejected: float = 0.02, error: float = 0.05) -> DataFrame:
    """``doc_id``, the counts, ``base_failed``, ``kept`` and the certified ``cutoffs`` of every document."""
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    measured = reliable_checkpoint(docs.select("doc_id", F.col(stratum).alias("of"), F.xxhash64("text").alias("same"),
                                               measures(F.col("text")).alias("m"))
                                   .select("doc_id", "of", "same", "m.*").withColumn("base_failed", base_failed)
                                   .withColumn("values", rule_values(F.col("base_failed"))))
    right = labels.groupBy("doc_id").agg(F.min("quality").alias("quality")).where("quality = 1")
    good = measured.where("NOT base_failed").join(right, "doc_id", "left_semi").select(
        F.col("of").alias("stratum"), "same", "values").dropDuplicates(["stratum", "same"])
    cutoffs = reliable_checkpoint(certified_cutoffs(good, most_rejected, error))
    if cutoffs.count() <= BROADCAST_STRATA:
        cutoffs = F.broadcast(cutoffs)
    rejected = F.exists(F.zip_with("values", "cutoffs", lambda v, c: F.coalesce(v > c, F.lit(False))), lambda x: x)
    return (measured.join(cutoffs, F.col("of").eqNullSafe(F.col("stratum")), "left")
            .withColumn("kept", ~F.col("base_failed") & ~F.coalesce(rejected, F.lit(False)))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", "kept", "cutoffs"))


def certified_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document, by rules certified per language."""
    return judge_quality(read_table(spark, data_dir, "documents").select("doc_id", "lang", "text"),
                         read_table(spark, data_dir, "labels"))
