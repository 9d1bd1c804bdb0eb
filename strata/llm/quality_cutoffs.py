"""Quality rules whose cutoffs are certified on labelled documents.

Each rule rejects documents whose value of a measure is at or above a cutoff.
Rules are told nothing but the measure and a row of cutoffs from mild to strict.
For each stratum (language), a rule gets the strictest cutoff for which the
labelled good documents prove, by the exact binomial bound, that it rejects no
more than ``MAX_FALSE_REJECTION`` of them.  Cutoffs are tried in their fixed
order up to the first that fails, and the error level is divided by the number
of rules and strata, so all guarantees hold together with probability
``CONFIDENCE``.  Without enough labels a rule is off.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import materialize

MAX_FALSE_REJECTION = 0.01
CONFIDENCE = 0.95
MIN_WORDS = 50
SYMBOLS = "#*$%&|<>"
_SPACE = r"[\x20\x09-\x0D]+"

# Measure of a document: cutoffs from mild to strict.
CUTOFFS = {
    "symbols_per_word": (2.0, 1.0, 0.5, 0.2, 0.1),
    "repeated_line_share": (0.9, 0.7, 0.5),
    "chars_per_word": (20.0, 14.0, 10.0),
}


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _repeat_words(words: Column) -> Column:
    """How many words lie in a window of three that the text holds twice or more."""

    def covered(hashes: Column) -> Column:
        ranked = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def twice(rows: Column) -> Column:
            again = F.filter(rows, lambda r, i: (F.get(rows, i - 1)["h"] == r["h"]) | (F.get(rows, i + 1)["h"] == r["h"]))
            starts = F.array_sort(F.transform(again, lambda r: r["i"]))
            zero = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
            add = lambda a, i: F.struct((a["n"] + i + 3 - F.greatest(a["end"], i)).alias("n"), (i + 3).alias("end"))
            return F.aggregate(starts, zero, add, lambda a: a["n"])

        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(_bind(ranked, twice))

    windows = F.transform(F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))), lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))
    return _bind(windows, covered)


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang`` and counts of every row; a null text counts as empty."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))

    def counts(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("bigint").alias("n_words"),
            F.char_length(F.array_join(words, "")).cast("bigint").alias("word_chars"),
            _repeat_words(words).cast("bigint").alias("n_repeat_words"),
        )

    def lines(full: Column) -> Column:
        return F.struct(F.size(full).cast("bigint").alias("n_lines"), (F.size(full) - F.size(F.array_distinct(full))).cast("bigint").alias("n_dup_lines"))

    symbols = sum((F.octet_length(text) - F.octet_length(F.replace(text, F.lit(s))) for s in SYMBOLS), F.lit(0))
    full_lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\n\x0b\x0c\r")) != "")
    return docs.select(
        "doc_id",
        "lang",
        _bind(F.filter(F.split(text, _SPACE), lambda w: w != ""), counts).alias("w"),
        _bind(full_lines, lines).alias("l"),
        symbols.cast("bigint").alias("n_symbols"),
    ).select("doc_id", "lang", "w.*", "l.*", "n_symbols")


def _rule_values() -> Column:
    """One entry per rule: its name and the document's value."""
    values = {
        "symbols_per_word": F.col("n_symbols") / F.greatest("n_words", F.lit(1)),
        "repeated_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "chars_per_word": F.col("word_chars") / F.greatest("n_words", F.lit(1)),
    }
    return F.array(*[F.struct(F.lit(name).alias("rule"), value.alias("value")) for name, value in values.items()])


def at_most(rejected: Column, of: Column, rate: float) -> Column:
    """The chance of at most ``rejected`` rejections among ``of`` documents at a true ``rate``."""
    odds = rate / (1 - rate)
    first = of * F.log(F.lit(1 - rate))
    zero = F.struct(first.alias("term"), first.alias("total"))

    def add(a: Column, i: Column) -> Column:
        term = a["term"] + F.log((of - i + 1) / i * odds)
        high, low = F.greatest(a["total"], term), F.least(a["total"], term)
        return F.struct(term.alias("term"), (high + F.log1p(F.exp(low - high))).alias("total"))

    steps = F.when(rejected > 0, F.sequence(F.lit(1).cast("bigint"), rejected)).otherwise(F.array().cast("array<bigint>"))
    return F.aggregate(steps, zero, add, lambda a: F.exp(a["total"]))


def certify(measured: DataFrame, labels: DataFrame) -> DataFrame:
    """``lang``, ``rule`` and ``cutoff``: the strictest certified cutoffs.

    ``measured`` comes from :func:`measure`; ``labels`` has ``doc_id`` and
    ``quality`` (1: good).  Good documents that fail the base rule do not count.
    """
    good = measured.where(~base_failed()).join(labels.where("quality = 1").select("doc_id").distinct(), "doc_id", "left_semi")
    cutoffs = F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(i).alias("step"), F.lit(c).alias("cutoff")) for rule, row in CUTOFFS.items() for i, c in enumerate(row)])
    tried = good.select("lang", F.explode(_rule_values()).alias("v"), cutoffs.alias("c")).select("lang", "v.*", F.explode("c").alias("c")).where("rule = c.rule")
    counts = tried.groupBy("lang", "c").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("value") >= F.col("c.cutoff")).alias("rejected"))
    rate = MAX_FALSE_REJECTION / len(CUTOFFS)
    strata = F.size(F.collect_set(F.coalesce("lang", F.lit(""))).over(Window.partitionBy()))
    chance = F.when(F.col("rejected") >= F.col("n") * rate, 1.0).otherwise(at_most(F.col("rejected"), F.col("n"), rate))
    judged = counts.withColumn("fails", chance > (1 - CONFIDENCE) / len(CUTOFFS) / strata)
    upto = Window.partitionBy("lang", "c.rule").orderBy("c.step")
    passed = judged.withColumn("failed", F.max("fails").over(upto)).where("NOT failed")
    return passed.groupBy("lang", F.col("c.rule").alias("rule")).agg(F.min("c.cutoff").alias("cutoff"))


def base_failed() -> Column:
    """Too short, or over half of the words in repeated windows."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The counts of every row, ``base_failed``, and ``kept``: no base failure and below all certified cutoffs.

    Rows without a language form a stratum of their own.  Repeated rows are each
    judged.  Without labels no cutoff is certified and the base rule decides.
    """
    measured = materialize(measure(docs))
    # One row per language; languages are few, and the planner broadcasts them only if they are small.
    limits = certify(measured, labels).groupBy("lang").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs")).withColumnRenamed("lang", "_lang")
    rejected = F.exists(_rule_values(), lambda v: F.coalesce(v["value"] >= F.element_at(F.col("cutoffs"), v["rule"]), F.lit(False)))
    joined = measured.join(limits, F.col("lang").eqNullSafe(F.col("_lang")), "left")
    failed = base_failed()
    return joined.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"), (~failed & ~rejected).alias("kept"))
