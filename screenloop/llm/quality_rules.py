"""Rule-based quality filter: a threshold table compiled into one Spark projection.

Everything is measured per row with built-in functions, so the filter needs no shuffle and runs
at scan speed whatever the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# The commonest function words of English, German, French and Spanish.
STOP_WORDS = (
    "a", "and", "are", "as", "at", "be", "by", "for", "from", "in", "is", "it", "of", "on", "or",
    "that", "the", "this", "to", "was", "with",
    "auf", "das", "dem", "den", "der", "des", "die", "ein", "eine", "im", "ist", "mit", "nicht",
    "sich", "und", "von", "zu",
    "au", "avec", "dans", "de", "du", "est", "et", "la", "le", "les", "par", "pour", "que", "qui",
    "un", "une",
    "al", "con", "el", "en", "las", "lo", "los", "no", "para", "por", "se", "una", "y",
)

# Measure, smallest and largest accepted value (None: no limit).
RULES: tuple[tuple[str, float | None, float | None], ...] = (
    ("mean_word_length", 2.0, 15.0),
    ("symbol_ratio", None, 0.1),
    ("stop_word_ratio", 0.06, None),
    ("dup_line_ratio", None, 0.3),
    ("shouted_ratio", None, 0.5),
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it many times in ``body``."""
    return F.transform(F.array(value), body)[0]


def _repeat_words(words: Column) -> Column:
    """Words inside three-word windows that occur at least twice in the text.

    Windows are sorted by hash, so equal ones become neighbours; the words covered follow from
    the gaps between the repeated windows' positions. Cost is n log n in the text's words.
    """

    def covered(places: Column) -> Column:
        gaps = F.transform(
            places, lambda p, i: F.when(i + 1 < F.size(places), F.least(F.get(places, i + 1) - p, F.lit(3))).otherwise(3)
        )
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    def repeated(windows: Column) -> Column:
        again = F.filter(
            windows,
            lambda w, i: (F.get(windows, i - 1)["h"] == w["h"]).eqNullSafe(True)
            | (F.get(windows, i + 1)["h"] == w["h"]).eqNullSafe(True),
        )
        return _let(F.sort_array(F.transform(again, lambda w: w["at"])), covered)

    windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.struct(F.xxhash64(words[i], words[i + 1], words[i + 2]).alias("h"), i.alias("at")),
    )
    return F.when(F.size(words) > 3, _let(F.sort_array(windows), repeated)).otherwise(0)


def measures(text: Column) -> Column:
    """A struct of the counts that the rules and reports use, for one text (NULL: no words)."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.regexp_replace(line, SPACE, "")) > 0)
    stop = F.array(*map(F.lit, STOP_WORDS))

    def of(words: Column) -> Column:
        joined = F.array_join(words, "")
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(joined).cast("long").alias("word_chars"),
            (F.length(joined) - F.length(F.translate(joined, SYMBOLS, ""))).cast("long").alias("n_symbols"),
            _let(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("d"))).alias("lines"),
            _repeat_words(words).cast("long").alias("n_repeat_words"),
            F.size(F.filter(words, lambda w: F.array_contains(stop, F.lower(w)))).cast("long").alias("n_stop_words"),
            F.size(F.filter(words, lambda w: (F.upper(w) == w) & (F.lower(w) != w))).cast("long").alias("n_shouted"),
        )

    return _let(F.array_remove(F.split(text, SPACE), ""), of)


def verdict(rules: tuple[tuple[str, float | None, float | None], ...] = RULES) -> Column:
    """The threshold table as one boolean expression over the measure columns."""
    accepted = F.lit(True)
    for name, low, high in rules:
        if low is not None:
            accepted &= F.col(name) >= low
        if high is not None:
            accepted &= F.col(name) <= high
    return accepted


def apply_quality_rules(docs: DataFrame, rules=RULES) -> DataFrame:
    """Measure every document and decide whether to keep it.

    Returns one row per input row: doc_id, the counts, the ratios that the rules test,
    ``base_failed`` (under 50 words, or more than half of the words in repeated three-word
    windows) and ``kept``. NULL and empty texts have zero words, so they fail the base check.
    Other input columns are ignored, whatever their names.
    """
    measured = docs.select("doc_id", measures(F.col("text")).alias("m")).select(
        "doc_id",
        "m.n_words",
        "m.word_chars",
        "m.n_symbols",
        (F.col("m.lines.n") - F.col("m.lines.d")).cast("long").alias("n_dup_lines"),
        "m.n_repeat_words",
        F.col("m.lines.n").cast("long").alias("n_lines"),
        "m.n_stop_words",
        "m.n_shouted",
    )
    words = F.greatest(F.col("n_words"), F.lit(1))
    return (
        measured.withColumns(
            {
                "mean_word_length": F.col("word_chars") / words,
                "symbol_ratio": F.col("n_symbols") / words,
                "stop_word_ratio": F.col("n_stop_words") / words,
                "dup_line_ratio": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
                "shouted_ratio": F.col("n_shouted") / words,
                "base_failed": (F.col("n_words") < MIN_WORDS)
                | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")),
            }
        )
        .withColumn("kept", ~F.col("base_failed") & verdict(rules))
    )
