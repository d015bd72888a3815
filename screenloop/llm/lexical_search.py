"""Ranked full-text search over signatures instead of an inverted index.

The index holds documents in groups of similar size. A group's signature is a table of bits with a
column for each document and rows chosen by hashing a term together with a level of its frequency;
a term is reported present if all of its rows have the document's bit set, which may be wrong for
absent terms but never for present ones. Weighted sums of these bits therefore give an upper bound
of each document's score. A search scores the documents with the highest bounds exactly, takes the
lowest score among the best of them as its limit, and then scores exactly all documents whose bound
reaches the limit. The result equals that of scoring every document.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from screenloop.llm.decontamination import normalised_words
from screenloop.llm.staging import row_key, text_blocks, written

BEST = 10
#: A term is entered once for each of these frequencies that it reaches in a document.
LEVELS = (1, 2, 3, 5, 9, 17)
#: Signature rows for each entry of a document, at least: a quarter of the bits is set then, or fewer.
ROWS_PER_ENTRY = 16
#: Documents of a group, and bits of its signature, at most.
GROUP_DOCS, GROUP_BITS = 1024, 1 << 24
MAX_ROWS = 1 << 21
BLOCK_BYTES = 1 << 20
#: Queries searched for together, so that what is broadcast and held by a task is bounded.
QUERY_BLOCK = 256
#: Documents scored exactly to set a query's limit, for each one asked for.
SEEDS = 5

INDEX = "keys array<bigint>, lengths array<bigint>, bits binary, terms array<struct<term:string,docs:int>>"

_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)
_LEVELS = np.arange(len(LEVELS), dtype=np.uint64) * np.uint64(0xA0761D6478BD642F)


def _rows(terms: np.ndarray, level: int, rows: int) -> np.ndarray:
    """Signature rows of terms (their CRC-32) at a level, for a signature of ``rows`` rows, a power of two."""
    mixed = (terms.astype(np.uint64)[:, None] + _LEVELS[level]) * _MIX
    mixed ^= mixed >> np.uint64(31)
    return ((mixed * _MIX) >> np.uint64(64 - rows.bit_length() + 1)).astype(np.int64)


class _Group:
    """Documents of similar size on their way to one row of the index."""

    def __init__(self, rows: int) -> None:
        self.rows = rows
        self.keys: list[int] = []
        self.lengths: list[int] = []
        self.entries: list[np.ndarray] = []
        self.terms: Counter[bytes] = Counter()

    def add(self, key: int, words: int, counts: Counter[bytes], times: np.ndarray) -> bool:
        """Add a document; whether the group is full."""
        terms = np.fromiter(map(crc32, counts), np.uint32, len(counts))
        self.entries.append(np.concatenate([_rows(terms[times >= n], i, self.rows).ravel() for i, n in enumerate(LEVELS)]))
        self.keys.append(key)
        self.lengths.append(words)
        self.terms.update(counts.keys())
        return len(self.keys) >= max(8, min(GROUP_DOCS, GROUP_BITS // self.rows))

    def batch(self) -> pa.RecordBatch:
        table = np.zeros((self.rows, -(-len(self.keys) // 8) * 8), bool)
        for column, entries in enumerate(self.entries):
            table[entries, column] = True
        names = pa.array(self.terms, pa.binary()).cast(pa.string())
        terms = pa.StructArray.from_arrays([names, pa.array(self.terms.values(), pa.int32())], ["term", "docs"])
        lists = [pa.array([self.keys], pa.list_(pa.int64())), pa.array([self.lengths], pa.list_(pa.int64()))]
        bits = pa.array([np.packbits(table).tobytes()], pa.binary())
        return pa.RecordBatch.from_arrays(
            [*lists, bits, pa.ListArray.from_arrays(pa.array([0, len(terms)], pa.int32()), terms)],
            ["keys", "lengths", "bits", "terms"],
        )


def build_index(docs: DataFrame) -> DataFrame:
    """Index every whole text: one row per group of documents, with the documents' keys and numbers of
    terms, the signature, and how many of its documents hold each term.

    Terms are runs of letters, digits and non-ASCII characters, A-Z lower-cased. Documents without
    terms are left out. A task holds one open group per size class.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: dict[int, _Group] = {}
        for batch in batches:
            for first, texts in text_blocks(batch, "text", BLOCK_BYTES):
                for i, text in enumerate(texts, first):
                    words = normalised_words(text)
                    if not words:
                        continue
                    counts = Counter(words)
                    times = np.fromiter(counts.values(), np.int64, len(counts))
                    entries = sum(int(np.count_nonzero(times >= n)) for n in LEVELS)
                    rows = min(MAX_ROWS, 1 << max(6, (ROWS_PER_ENTRY * entries - 1).bit_length()))
                    group = groups.setdefault(rows, _Group(rows))
                    if group.add(batch.column("key")[i].as_py(), len(words), counts, times):
                        yield groups.pop(rows).batch()
        for group in groups.values():
            yield group.batch()

    return docs.select(row_key().alias("key"), "text").mapInArrow(index, INDEX)


class _Queries:
    """A block of queries with the weights of their terms; sent to all tasks."""

    def __init__(self, queries: dict[str, list[bytes]], docs: int, words: int, found_in: dict[str, int]) -> None:
        self.docs, self.words = docs, words
        self.names = list(queries)
        self.terms = [Counter(terms) for terms in queries.values()]
        self.weight = {
            term: math.floor(1000 * math.log((2 * docs + 2) / (2 * found_in.get(term.decode(), 0) + 1)))
            for terms in self.terms for term in terms
        }
        place = {term: i for i, term in enumerate(self.weight)}
        self.hashes = np.fromiter(map(crc32, place), np.uint32, len(place))
        self.places = [np.array([place[term] for term in terms]) for terms in self.terms]
        self.weights = [np.array([float(n * self.weight[term]) for term, n in terms.items()]) for terms in self.terms]

    def score(self, query: int, words: int, counts: Counter[bytes]) -> int:
        """Exact score of a document with ``words`` terms for one query."""
        share = 25 + 75 * words * self.docs // self.words
        return sum(
            times * self.weight[term] * (10**9 * counts[term] // (1000 * counts[term] + 8 * share))
            for term, times in self.terms[query].items() if term in counts
        )

    def bounds(self, lengths: np.ndarray, bits: bytes) -> np.ndarray:
        """Upper bound of the score of each query (row) for each document (column) of a group."""
        table = np.frombuffer(bits, np.uint8).reshape(-1, -(-len(lengths) // 8))
        share = 24 + np.floor(75.0 * lengths * self.docs / self.words * (1 - 1e-12))
        parts, below = np.zeros((len(self.hashes), len(lengths))), np.zeros(len(lengths))
        present = None
        for level, _ in enumerate(LEVELS):
            hit = np.bitwise_and.reduce(table[_rows(self.hashes, level, len(table))], axis=1)
            present = hit if present is None else present & hit
            most = LEVELS[level + 1] - 1 if level + 1 < len(LEVELS) else np.inf
            here = np.full(len(lengths), 1e6) if most == np.inf else np.ceil(1e9 * most / (1000 * most + 8 * share))
            some = np.flatnonzero(present.any(axis=1))
            parts[some] += np.unpackbits(present[some], axis=1, count=len(lengths)) * (here - below)
            below = here
        return np.array([weights @ parts[places] for places, weights in zip(self.places, self.weights)])


def _highest(queries, size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per task, the ``size`` documents with the highest bounds of each query."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = queries.value.names
        bounds, keys = np.zeros((len(names), 0)), np.zeros((len(names), 0), np.int64)
        for own, lengths, bits in _groups(batches):
            bounds = np.hstack([bounds, queries.value.bounds(lengths, bits)])
            keys = np.hstack([keys, np.broadcast_to(own, (len(names), len(own)))])
            if bounds.shape[1] > size:
                best = np.argpartition(-bounds, size - 1, axis=1)[:, :size]
                bounds, keys = (np.take_along_axis(a, best, axis=1) for a in (bounds, keys))
        query, at = np.nonzero(bounds)
        yield pa.RecordBatch.from_arrays(
            [pa.array(query, pa.int32()), pa.array(keys[query, at]), pa.array(bounds[query, at])], ["query", "key", "bound"]
        )

    return search


def _reaching(queries, limits: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """All documents whose bound reaches the limit of a query."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for own, lengths, bits in _groups(batches):
            bounds = queries.value.bounds(lengths, bits)
            query, at = np.nonzero((bounds > 0) & (bounds >= limits[:, None]))
            yield pa.RecordBatch.from_arrays([pa.array(query, pa.int32()), pa.array(own[at])], ["query", "key"])

    return search


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, bytes]]:
    for batch in batches:
        for keys, lengths, bits in zip(*(batch.column(c) for c in ("keys", "lengths", "bits"))):
            yield keys.values.to_numpy(), lengths.values.to_numpy(), bits.as_py()


def _scored(docs: DataFrame, chosen: DataFrame, queries) -> DataFrame:
    """Exact scores above 0 of the chosen (query, key) pairs: query, doc_id, score."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_blocks(batch, "text", BLOCK_BYTES):
                places, numbers, scores = [], [], []
                for i, text in enumerate(texts, first):
                    words = normalised_words(text)
                    counts = Counter(words)
                    for query in batch.column("queries")[i].as_py():
                        if found := queries.value.score(query, len(words), counts):
                            places.append(i)
                            numbers.append(query)
                            scores.append(found)
                ids = batch.column("doc_id").take(pa.array(places, pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(numbers, pa.int32()), ids, pa.array(scores, pa.int64())], ["query", "doc_id", "score"]
                )

    # Written first, so that Spark knows its size and can split a key that many rows share.
    wanted = written(chosen.groupBy("key").agg(F.collect_set("query").alias("queries")), "chosen")
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select(row_key().alias("key"), "doc_id", "text").join(wanted, "key")
    return texts.select("doc_id", "text", "queries").mapInArrow(score, f"query int, doc_id {kind}, score bigint")


def _best(scores: DataFrame, size: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return scores.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= size)


def search(docs: DataFrame, index: DataFrame, queries: DataFrame, size: int = BEST) -> DataFrame:
    """The ``size`` documents that match each query best: item_id, rank (from 1), doc_id, score.

    ``index`` is :func:`build_index` of the same ``docs``, written to a table; ``queries`` has item_id
    and text. Scores weigh a term by its rarity and damp its frequency by the document's length.
    Equal scores rank by doc_id, those without one first; documents that hold none of the terms are
    left out, and queries without terms (or with NULL text) give no rows. Repeated documents are each
    ranked, and so are repeated queries. Queries are searched for in blocks of ``QUERY_BLOCK``.
    """
    spark = docs.sparkSession
    size_of_corpus = index.select(F.explode("lengths").alias("n")).agg(F.count("n"), F.sum("n")).first()
    numbered = written(queries.select("item_id", "text", F.monotonically_increasing_id().alias("query")), "queries")
    parts = []
    rows, last = numbered.orderBy("query").select("query", "text"), -1
    while block := rows.filter(F.col("query") > last).limit(QUERY_BLOCK).collect():
        last = block[-1]["query"]
        terms = {r["query"]: normalised_words((r["text"] or "").encode()) for r in block}
        terms = {query: words for query, words in terms.items() if words}
        if not terms or not size_of_corpus[0]:
            continue
        asked = spark.createDataFrame([(t.decode(),) for t in {t for words in terms.values() for t in words}], "term string")
        held = index.select(F.explode("terms").alias("t")).select("t.term", "t.docs").join(F.broadcast(asked), "term")
        found_in = {r["term"]: r["docs"] for r in held.groupBy("term").agg(F.sum("docs").alias("docs")).collect()}
        prepared = spark.sparkContext.broadcast(_Queries(terms, *size_of_corpus, found_in))
        parts.append(_search_block(docs, index, prepared, size))
    empty = spark.createDataFrame([], f"query bigint, rank int, doc_id {docs.schema['doc_id'].dataType.simpleString()}, score bigint")
    for part in parts:
        empty = empty.unionByName(part)
    return numbered.join(empty, "query").select("item_id", "rank", "doc_id", "score")


def _search_block(docs: DataFrame, index: DataFrame, queries, size: int) -> DataFrame:
    names = queries.value.names
    signatures = index.select("keys", "lengths", "bits")
    order = Window.partitionBy("query").orderBy(F.desc("bound"), "key")
    likely = signatures.mapInArrow(_highest(queries, SEEDS * size), "query int, key bigint, bound double")
    seeds = likely.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= SEEDS * size)
    limits = np.zeros(len(names))
    for row in _best(_scored(docs, seeds, queries), size).filter(F.col("rank") == size).collect():
        limits[row["query"]] = row["score"]
    chosen = signatures.mapInArrow(_reaching(queries, limits), "query int, key bigint")
    best = written(_best(_scored(docs, chosen, queries), size), "matches")
    numbers = docs.sparkSession.createDataFrame(list(enumerate(names)), "place int, number bigint")
    return best.join(F.broadcast(numbers), F.col("query") == F.col("place")).select(
        F.col("number").alias("query"), "rank", "doc_id", "score"
    )
