"""Benchmark decontamination: find test-set passages in training documents and cut them out.

The n-grams of the benchmark are broadcast as a hash set and every document's word windows are
scanned against it in numpy; hits are then verified word by word. A benchmark too large for one
broadcast is handled in blocks of bounded size: each block is one more pass of the scan over the
rows that already flow through, so nothing is shuffled either way.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenloop.llm.staging import text_blocks

WINDOW = 10
MAX_BROADCAST_BYTES = 32 << 20
BLOCK_BYTES = 1 << 20
FILTER_BITS = 20

# Lower-cases A-Z and turns every ASCII character that is neither a letter nor a digit into a
# space, byte by byte: lengths and offsets stay as they were.
_FOLD = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)

HITS = "array<struct<first:int,last:int>>"


def normalised_words(text: bytes) -> list[bytes]:
    """Words of a UTF-8 text: runs of letters, digits and non-ASCII characters, A-Z lower-cased."""
    return text.translate(_FOLD).split()


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)


def _window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Polynomial hash of every run of ``length`` words."""
    n = len(hashes) - length + 1
    out = hashes[:n].copy()
    for k in range(1, length):
        out *= _FACTOR
        out += hashes[k : k + n]
    return out


@dataclass
class _Windows:
    """Benchmark windows of one length: a bit filter, sorted hashes and the windows themselves."""

    items: dict[bytes, tuple[str, ...]]
    hashes: np.ndarray
    filter: np.ndarray


def _prepare(rows: list[tuple[str, tuple[str, ...]]]) -> dict[int, _Windows]:
    by_length: dict[int, dict[bytes, tuple[str, ...]]] = {}
    for window, items in rows:
        data = window.encode()
        by_length.setdefault(data.count(b" ") + 1, {})[data] = items
    prepared = {}
    for length, items in by_length.items():
        hashes = np.sort(np.array([_window_hashes(_hashes(w.split(b" ")), length)[0] for w in items], np.uint64))
        bits = np.zeros(1 << FILTER_BITS, bool)
        bits[hashes >> np.uint64(64 - FILTER_BITS)] = True
        prepared[length] = _Windows(items, hashes, bits)
    return prepared


def _scan(texts: list[bytes], table: dict[int, _Windows]) -> list[tuple[int, list[tuple[int, int]], set[str]]]:
    """Per text: number of words, runs of words inside benchmark windows, and the items found."""
    split = [normalised_words(t) for t in texts]
    words = [w for part in split for w in part]
    starts = np.concatenate([[0], np.cumsum([len(part) for part in split])])
    found: list[list[tuple[int, int]]] = [[] for _ in texts]
    items: list[set[str]] = [set() for _ in texts]
    hashes = _hashes(words)
    for length, windows in table.items():
        if len(words) < length:
            continue
        own = _window_hashes(hashes, length)
        near = np.flatnonzero(windows.filter[own >> np.uint64(64 - FILTER_BITS)])
        slot = np.minimum(np.searchsorted(windows.hashes, own[near]), len(windows.hashes) - 1)
        for at in near[windows.hashes[slot] == own[near]].tolist():
            hit = windows.items.get(b" ".join(words[at : at + length]))
            doc = int(np.searchsorted(starts, at, "right")) - 1
            if hit and at + length <= starts[doc + 1]:
                found[doc].append((at - int(starts[doc]), at - int(starts[doc]) + length - 1))
                items[doc].update(hit)
    return [(len(part), merge_runs(runs), names) for part, runs, names in zip(split, found, items)]


def merge_runs(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Join runs (first, last) that overlap or touch."""
    merged: list[tuple[int, int]] = []
    for first, last in sorted(runs):
        if merged and first <= merged[-1][1] + 1:
            merged[-1] = (merged[-1][0], max(last, merged[-1][1]))
        else:
            merged.append((first, last))
    return merged


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Distinct word windows of all items: window (words joined by a space), items.

    An item with fewer words than ``window`` is one window; an item without words has none.
    """

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: tuple[list, list] = ([], [])
            for first, texts in text_blocks(batch, "text", BLOCK_BYTES):
                for i, text in enumerate(texts, first):
                    words = normalised_words(text)
                    for at in range(max(1, len(words) - window + 1) if words else 0):
                        out[0].append(b" ".join(words[at : at + window]).decode())
                        out[1].append(batch.column("item_id")[i].as_py())
            yield pa.RecordBatch.from_arrays([pa.array(out[0], pa.string()), pa.array(out[1], pa.string())], ["window", "item"])

    rows = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text")
    return (
        rows.mapInArrow(windows, "window string, item string")
        .groupBy("window")
        .agg(F.sort_array(F.collect_set("item")).alias("items"))
    )


def find_benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Mark the words of every document that lie inside an occurrence of a benchmark window.

    Returns one row per input row: doc_id, text, n_words, ``hits`` (runs of hit words, as numbers
    of the first and last word), ``item_ids`` (benchmark items with a window in the document,
    sorted), ``rest`` (the text without its hits; NULL if it has none) and the ``carried`` columns.
    NULL and empty texts have no words and no hits; an empty benchmark hits nothing; other
    columns are ignored. A benchmark of more than ``max_broadcast_bytes`` is scanned for in blocks.
    """
    spark = docs.sparkSession
    windows = benchmark_windows(benchmark, window)
    # Beside its text, a window takes about 150 bytes as a dictionary entry.
    weight = F.length("window") + F.size("items") * 60 + 150
    total = windows.agg(F.sum(weight)).first()[0] or 0
    blocks = math.ceil(total / max_broadcast_bytes)
    out = docs.select(
        "doc_id",
        "text",
        F.lit(0).alias("n_words"),
        F.array().cast(HITS).alias("hits"),
        F.array().cast("array<string>").alias("item_ids"),
        F.lit(None).cast("string").alias("rest"),
        *carried,
    )
    for block in range(max(1, blocks)):
        part = windows.filter(F.pmod(F.xxhash64("window"), F.lit(max(1, blocks))) == block)
        rows = [(r["window"], tuple(r["items"])) for r in part.toLocalIterator()]
        out = out.mapInArrow(_scanner(spark.sparkContext.broadcast(rows)), out.schema)
    return out


def _scanner(rows) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _prepare(rows.value)
        for batch in batches:
            counts, hits, items, rests = [], [], [], []
            for first, texts in text_blocks(batch, "text", BLOCK_BYTES):
                for i, (n, runs, names) in enumerate(_scan(texts, table), first):
                    before = batch.column("hits")[i].as_py()
                    counts.append(n)
                    runs = merge_runs([*runs, *((x["first"], x["last"]) for x in before)]) if before else runs
                    hits.append([{"first": a, "last": b} for a, b in runs])
                    items.append(sorted(names.union(batch.column("item_ids")[i].as_py())))
                    rests.append(cut_words(texts[i - first].decode(), runs) if runs else None)
            found = {"n_words": counts, "hits": hits, "item_ids": items, "rest": rests}
            columns = {c: batch.column(c) for c in batch.schema.names}
            columns |= {c: pa.array(values, columns[c].type) for c, values in found.items()}
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return scan


def cut_words(text: str, runs: list[tuple[int, int]]) -> str:
    """``text`` without the runs of words given, nor what stands between the words of a run."""
    data = text.encode()
    spans = [m.span() for m in re.finditer(rb"[^ ]+", data.translate(_FOLD))]
    kept, at = [], 0
    for first, last in runs:
        kept.append(data[at : spans[first][0]])
        at = spans[last][1]
    return b"".join([*kept, data[at:]]).decode()


def remove_hits(found: DataFrame, max_hit_share: float = 0.5) -> DataFrame:
    """Decontaminated texts from the result of :func:`find_benchmark_hits`.

    Hit passages are cut out; a document of which more than ``max_hit_share`` of the words are hit
    is removed as a whole. Returns doc_id, text, n_hit and carried columns for the documents kept.
    The scan has cut the texts already: doing it here would take a second Python worker per core.
    """
    counted = found.withColumn("n_hit", n_hit())
    kept = counted.filter(F.col("n_hit") <= max_hit_share * F.col("n_words"))
    carried = [c for c in found.columns if c not in ("doc_id", "text", "n_words", "hits", "item_ids", "rest")]
    return kept.select("doc_id", F.coalesce("rest", "text").alias("text"), "n_hit", *carried)


def n_hit():
    """Number of hit words, from the runs in ``hits``."""
    return F.aggregate("hits", F.lit(0).cast("long"), lambda total, run: total + run["last"] - run["first"] + 1)
