"""Small corpora that the tests build themselves. All texts are made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, n_words string"

WORDS = "the of river stone a tall in and small light moves on with under three birds then over cold".split()

ODD_TEXTS = [
    None,
    "",
    "   \n\t ",
    "one",
    "one two three four",
    "ÄÖ ü é   x",
    "a\x00b \x1c c\x85d",
    "\n\n\n",
    "!!! ??? ###",
    "😀 日本語 text",
]


def prose(rng: random.Random, n: int) -> str:
    """``n`` random words in lines of up to twelve."""
    words = [rng.choice(WORDS) + rng.choice(["", "", "s", "ed", "."]) for _ in range(n)]
    return "\n".join(" ".join(words[i : i + 12]) for i in range(0, n, 12))


def documents(spark: SparkSession, texts: list[str | None], sources: list[str | None] | None = None) -> DataFrame:
    """Documents 0, 1, ... with the given texts and extra columns whose names results also use."""
    sources = sources or [f"src{i % 5}" for i in range(len(texts))]
    rows = [(i, t, None, s, None if t is None else len(t), "x", "y") for i, (t, s) in enumerate(zip(texts, sources))]
    return spark.createDataFrame(rows, SCHEMA)
