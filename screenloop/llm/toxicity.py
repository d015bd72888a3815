"""Toxicity score of documents.

A lexicon is learned from labelled texts: words, and beginnings of words, that stand in toxic texts
far more often than in others. Boosted trees then weigh how densely a text uses it, whether that is
close to words that address the reader, and how it uses capitals, punctuation and disguised
spellings. Isotonic regression on texts kept apart turns the trees' votes into probabilities.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenloop.llm.boosted_trees import MAX_LABELLED, BoostedTrees, fit_trees, sample_labelled
from screenloop.llm.staging import text_blocks, written
from screenloop.llm.text_statistics import byte_classes

BLOCK_BYTES = 4 << 20
#: Entries of the lexicon at most.
MAX_LEXICON = 5000
#: Toxic texts that an entry of the lexicon must be in, and its least log odds.
MIN_TEXTS, MIN_ODDS = 4, 2.0
PREFIXES = (4, 5, 6, 8)
NEAR_WORDS = 5
CACHED_WORDS = 300_000

# Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta vous votre tú ti usted ustedes".split()
)
# Digits and signs that stand for letters in disguised words.
_PLAIN = str.maketrans("013457@$!", "oieastasi")
_DISGUISED = re.compile(r"[^\W\d_][013457@$!*]+[^\W\d_]")
_EDGES = ".,;:!?'\"()-*#$%&|<>"


def _words(text: str) -> list[str]:
    return text.lower().split()


def _entries(word: str) -> list[str]:
    """A word's own entry and those of its beginnings (marked by a star)."""
    plain = word.strip(_EDGES).translate(_PLAIN)
    return [plain, *(plain[:k] + "*" for k in PREFIXES if len(plain) >= k)] if plain else []


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and other texts hold each entry; partial sums, of bounded size in memory."""
    seen: dict[int, Counter] = {0: Counter(), 1: Counter()}

    def sums() -> pa.RecordBatch:
        rows = [(word, y * n, n - y * n) for y, counter in seen.items() for word, n in counter.items()]
        for counter in seen.values():
            counter.clear()
        kinds = {"entry": pa.string(), "toxic": pa.int64(), "other": pa.int64()}
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds.values())], list(kinds))

    for batch in batches:
        labels = batch.column("label").to_pylist()
        for first, texts in text_blocks(batch, "text", BLOCK_BYTES):
            for i, text in enumerate(texts, first):
                seen[labels[i]].update({e for w in set(_words(text.decode())) for e in _entries(w)})
                if len(seen[0]) + len(seen[1]) > CACHED_WORDS:
                    yield sums()
    yield sums()


@dataclass(frozen=True)
class Lexicon:
    """Number of toxic and other texts that hold each entry, and of all texts."""

    entries: dict[str, tuple[int, int]]
    toxic: int
    other: int

    def odds(self, toxic: int, other: int, label: int | None) -> float:
        """Smoothed log odds; with ``label``, as if one text of that label hadn't been counted."""
        t, o = label == 1, label == 0
        return math.log((toxic - t + 0.5) / (self.toxic - t + 1)) - math.log((other - o + 0.5) / (self.other - o + 1))


class _Weights(dict):
    """Weight of each word seen: that of its strongest entry, or 0."""

    def __init__(self, lexicon: Lexicon, label: int | None = None) -> None:
        super().__init__()
        self.lexicon, self.label = lexicon, label

    def __missing__(self, word: str) -> float:
        if len(self) >= CACHED_WORDS:
            self.clear()
        known = [c for e in _entries(word) if (c := self.lexicon.entries.get(e))]
        self[word] = weight = max((self.lexicon.odds(*c, self.label) for c in known), default=0.0)
        return weight


def toxicity_features(text: bytes, weights: _Weights) -> list[float]:
    """Lexicon density, closeness to the second person, capitals, punctuation and disguise."""
    decoded = text.decode()
    words = _words(decoded)
    n = len(words)
    if not n:
        return [0.0] * 11
    weight = np.fromiter(map(weights.__getitem__, words), float, n)
    strong = np.flatnonzero(weight > MIN_ODDS)
    near = 0
    if len(strong):
        people = np.flatnonzero(np.fromiter((w.strip(_EDGES) in SECOND_PERSON for w in words), bool, n))
        near = int((np.searchsorted(people, strong + NEAR_WORDS, "right") > np.searchsorted(people, strong - NEAR_WORDS)).sum())
    c = byte_classes(text)
    letters = max(1, c["upper"] + c["lower"] + c["foreign"])
    return [
        len(strong),
        len(strong) / n,
        float(weight.max()),
        float(np.clip(weight, 0, None).sum()) / n,
        near,
        near / n,
        c["upper"] / letters,
        c["mark"] / n,
        c["exclamation"] / n,
        len(_DISGUISED.findall(decoded)) / n,
        math.log1p(n),
    ]


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    trees: BoostedTrees
    #: Calibration curve: votes of the trees, and the probability that belongs to them.
    votes: np.ndarray
    probabilities: np.ndarray

    def score(self, features: np.ndarray) -> np.ndarray:
        return np.interp(self.trees.margin(features), self.votes, self.probabilities)


def _learn_lexicon(sample: DataFrame, max_entries: int) -> Lexicon:
    totals = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, other = totals.get(1, 0), totals.get(0, 0)
    counts = sample.select("text", "label").mapInArrow(_counts, "entry string, toxic long, other long")
    counts = counts.groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    odds = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("other") + 0.5) / (other + 1))
    best = counts.filter((F.col("toxic") >= MIN_TEXTS) & (odds >= MIN_ODDS)).orderBy(F.desc("toxic"), "entry").limit(max_entries)
    return Lexicon({r["entry"]: (r["toxic"], r["other"]) for r in best.collect()}, toxic, other)


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_LABELLED, max_lexicon: int = MAX_LEXICON
) -> ToxicityModel:
    """Fit on ``labels`` (doc_id, toxic: 1 or 0), at most ``max_rows`` of them.

    The lexicon keeps the ``max_lexicon`` entries that stand in most toxic texts.

    A fifth of the labelled texts only serves the calibration. NULL labels and labels without a
    document are passed over; without labels of both kinds every text gets the same score.
    """
    sample = written(sample_labelled(docs, labels, "toxic", max_rows), "labelled")
    lexicon = _learn_lexicon(sample, max_lexicon)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = {y: _Weights(lexicon, y) for y in (0, 1)}
        for batch in batches:
            labels = batch.column("label").to_pylist()
            rows = [
                toxicity_features(t, weights[labels[i]])
                for first, texts in text_blocks(batch, "text", BLOCK_BYTES)
                for i, t in enumerate(texts, first)
            ]
            columns = [pa.array(rows, pa.list_(pa.float64())), batch.column("label"), batch.column("part")]
            yield pa.RecordBatch.from_arrays(columns, ["features", "label", "part"])

    parts = sample.select("text", "label", F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(5)).cast("int").alias("part"))
    rows = written(parts.mapInArrow(measure, "features array<double>, label int, part int"), "features")
    trees = fit_trees(rows.filter("part <> 0"))
    apart = rows.filter("part = 0").select("features", "label").toPandas()  # a fifth of max_rows at most
    if apart["label"].nunique() < 2:
        grid = np.linspace(-3, 3, 61)
        return ToxicityModel(lexicon, trees, grid, 1 / (1 + np.exp(-2 * grid)))
    margins = trees.margin(np.array(apart["features"].tolist()))
    pairs = [(float(y), float(m)) for y, m in zip(apart["label"], margins)]
    curve = IsotonicRegression(labelCol="label", featuresCol="vote").fit(docs.sparkSession.createDataFrame(pairs, "label double, vote double"))
    return ToxicityModel(lexicon, trees, curve.boundaries.toArray(), curve.predictions.toArray())


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score whole texts: doc_id and score, from 0 (harmless) to 1 (toxic), one row per input row.

    NULL and blank texts are scored as texts without words; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = _Weights(shared.value.lexicon)
        for batch in batches:
            rows = [toxicity_features(t, weights) for _, texts in text_blocks(batch, "text", BLOCK_BYTES) for t in texts]
            scores = shared.value.score(np.array(rows)) if rows else np.empty(0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")
