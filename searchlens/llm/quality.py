"""Quality rules: a table of thresholds compiled into one projection.

``RULES`` states, per measure, the range a document must stay in. ``judge``
turns the table into column expressions, so a document is measured and judged
in the scan, without a shuffle or user function.

Defined cases: a null or blank text has no words and fails; repeated rows are
judged alike; columns of the input are kept, and a column of the same name as
a measure is replaced by the measure.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchlens.llm.words import SPACES, chars_removed, let, split_words

SYMBOLS = "#*$%&|<>"

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in a is that for it as was with be by on not this are or from at which have an "
    "der die das und in den von zu mit sich des auf für ist im dem nicht ein eine als "
    "le la les de des et en un une du que est pour qui dans par pas sur avec au "
    "el los las y que en por con para una su se no es al del como"
).split()


@dataclass(frozen=True)
class Rule:
    """A measure and the closed range that passes; None leaves a side open."""

    measure: str
    least: float | None = None
    most: float | None = None


#: Length, symbol, stop-word and line rules for running prose.
RULES = (
    Rule("mean_word_chars", least=2.0, most=20.0),
    Rule("symbols_per_word", most=0.25),
    Rule("stop_word_share", least=0.02),
    Rule("repeated_line_share", most=0.5),
)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


def _repeated_window_words(words: Column) -> Column:
    """Words that lie in a three-word window found at least twice in the text.

    Equal windows are found by sorting (hash, position) pairs; the positions
    are then swept once in order, so cost stays near-linear in the length.
    """

    def windows(hashes: Column) -> Column:
        n = F.size(hashes)
        pairs = F.zip_with(hashes, F.slice(hashes, F.lit(2), n), lambda a, b: F.xxhash64(a, b))
        return F.zip_with(
            F.slice(pairs, F.lit(1), n - 2), F.slice(hashes, F.lit(3), n), lambda a, b: F.xxhash64(a, b)
        )

    def sweep(found: Column) -> Column:
        placed = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeated(s: Column) -> Column:
            same = F.zip_with(
                F.slice(s, F.lit(1), F.size(s) - 1),
                F.slice(s, F.lit(2), F.size(s)),
                lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])),
            )
            return F.sort_array(F.array_distinct(F.flatten(F.filter(same, lambda x: x.isNotNull()))))

        start = F.struct(F.lit(0).alias("covered"), F.lit(0).alias("end"))
        return F.aggregate(
            let(placed, repeated),
            start,
            lambda s, i: F.struct(
                (s["covered"] + i + 3 - F.greatest(s["end"], i)).alias("covered"), (i + 3).alias("end")
            ),
            lambda s: s["covered"],
        )

    def count(found: Column) -> Column:
        return F.when(F.size(F.array_distinct(found)) == F.size(found), F.lit(0)).otherwise(sweep(found))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) > 3, let(hashes, lambda h: let(windows(h), count))).otherwise(F.lit(0)).cast("long")


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts and ratios that rules refer to."""
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: F.length(F.trim(line, F.lit(SPACES))) > 0)
    from_words = let(
        split_words(body),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            _repeated_window_words(w).alias("n_repeat_words"),
            F.size(F.filter(w, lambda x: F.lower(x).isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
        ),
    )
    from_lines = let(
        lines,
        lambda x: F.struct(
            F.size(x).cast("long").alias("n_lines"),
            (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        ),
    )
    counted = docs.withColumns({"_words": from_words, "_lines": from_lines})
    counts = {
        "n_words": F.col("_words.n_words"),
        "word_chars": F.length(body).cast("long") - chars_removed(body, SPACES),
        "n_symbols": chars_removed(body, SYMBOLS),
        "n_lines": F.col("_lines.n_lines"),
        "n_dup_lines": F.col("_lines.n_dup_lines"),
        "n_repeat_words": F.col("_words.n_repeat_words"),
        "n_stop_words": F.col("_words.n_stop_words"),
    }
    per_word = F.greatest(F.col("n_words"), F.lit(1))
    ratios = {
        "mean_word_chars": F.col("word_chars") / per_word,
        "symbols_per_word": F.col("n_symbols") / per_word,
        "stop_word_share": F.col("n_stop_words") / per_word,
        "repeated_line_share": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
    }
    return counted.withColumns(counts).withColumns(ratios).drop("_words", "_lines")


def compile_rules(rules: tuple[Rule, ...] = RULES) -> Column:
    """One boolean expression that is true where every rule holds."""
    passed = F.lit(True)
    for rule in rules:
        if rule.least is not None:
            passed = passed & (F.col(rule.measure) >= rule.least)
        if rule.most is not None:
            passed = passed & (F.col(rule.measure) <= rule.most)
    return passed


def judge(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Documents with their measures, ``base_failed`` and the verdict ``kept``.

    The base rule rejects texts under 50 words and texts of which over half
    the words lie in repeated three-word windows; ``rules`` judge the rest.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return (
        measure(docs, text)
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & compile_rules(rules))
    )
