"""Remove byte strings of a given length that occur more than once in the corpus.

This is suffix ranking by prefix doubling, stopped at the threshold. A string of 2L bytes is named
by the names of its two halves, so names of 1, 2, 4, ... bytes follow from each other inside one
text; Spark groups (name, position) pairs to see which names are unique. Most positions drop out
after the first grouping, so later lengths look at few of them:

1. Anchors. Of each run of positions that a repeated string must contain, only that with the
   smallest name is sent. Equal strings choose equal anchors. Anchors with a unique name drop out.
2. Surroundings. Around an anchor lies every repeated string through it. If the whole surroundings
   occur twice, all of it is repeated; long copies end here, whatever their number.
3. Edges. Where only a part of the surroundings may repeat, the different surroundings of an anchor's
   name meet in one task, which names each position in them at the full length. Names with very many surroundings send their positions' names to Spark instead,
   so that no group has to fit a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenloop.llm.staging import row_key, text_blocks, written

LENGTH = 200
BLOCK_BYTES = 1 << 20
#: Different surroundings of one anchor name that a single task compares.
MAX_GROUP = 1000
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Name of a string from the names of two parts of it."""
    x = (left ^ (left >> np.uint64(31))) * _ODD + right
    return (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def _extreme(values: np.ndarray, width: int, of: np.ufunc) -> np.ndarray:
    """Minimum or maximum of every ``width`` neighbouring values, in linear time."""
    n = len(values) - width + 1
    size = -(-len(values) // width) * width
    rows = np.concatenate([values, np.full(size - len(values), values[-1])]).reshape(-1, width)
    ahead = of.accumulate(rows, 1).ravel()
    behind = of.accumulate(rows[:, ::-1], 1)[:, ::-1].ravel()
    return of(behind[:n], ahead[width - 1 : width - 1 + n])


@dataclass
class _Named:
    """Names of the strings of a run of texts, laid end to end with gaps between them."""

    length: int
    texts: list[bytes]

    def __post_init__(self) -> None:
        t = self.length
        self.short = 1 << max(0, (t // 3).bit_length() - 1)
        self.long = 1 << (t.bit_length() - 1)
        self.reach = t - self.short  # an anchor lies this far from a string's start at most
        gap = bytes(t + self.reach)
        self.sizes = np.array([len(x) for x in self.texts])
        self.starts = np.cumsum([len(gap), *(self.sizes[:-1] + len(gap))])
        data = np.frombuffer(gap + gap.join(self.texts) + gap + gap, np.uint8)
        names, length = (data.astype(np.uint64) + np.uint64(1)) * _ODD, 1
        while length < self.long:
            if length == self.short:
                self.short_names = names
            names = _joined(names[:-length], names[length:])
            length *= 2
        if self.short == self.long:
            self.short_names = names
        self.long_names = names

    def of_length(self, at: np.ndarray, length: int) -> np.ndarray:
        """Names of the strings of ``length`` bytes at the positions ``at``."""
        part, known = (self.long, self.long_names) if length >= self.long else (self.short, self.short_names)
        names = known[at]
        for step in range(part, length, part):
            names = _joined(names, known[at + min(step, length - part)])
        return names

    def least(self) -> np.ndarray:
        """For each position, the smallest short name in a string that starts there; 0 at the gaps."""
        least = _extreme(self.short_names, self.reach + 1, np.minimum)
        whole = np.zeros(len(least), bool)
        for start, size in zip(self.starts, self.sizes):
            whole[start : start + max(0, size - self.length + 1)] = True
        return np.where(whole, least, np.uint64(0))

    def anchors(self) -> np.ndarray:
        """Positions whose short name is the smallest of some string around them."""
        least = np.concatenate([np.zeros(self.reach, np.uint64), self.least()])
        top = _extreme(least, self.reach + 1, np.maximum)
        return np.flatnonzero(top == self.short_names[: len(top)])

    def surroundings(self, anchors: np.ndarray, doc: np.ndarray) -> np.ndarray:
        """Names of what lies within reach of the anchors, with the distance to the text's ends."""
        place = anchors - self.starts[doc]
        before = np.minimum(place, self.reach).astype(np.uint64)
        after = np.minimum(self.sizes[doc] - place, self.length).astype(np.uint64)
        names = self.of_length(anchors - self.reach, self.reach + self.length)
        return _joined(names, before * np.uint64(1 << 20) + after)


def _anchors(docs: DataFrame, length: int) -> DataFrame:
    """Anchors of every text: doc_key, at (byte offset), name and around (name of surroundings)."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("doc_key").to_numpy()
            for first, texts in text_blocks(batch, "text", BLOCK_BYTES):
                named = _Named(length, texts)
                at = named.anchors()
                doc = np.searchsorted(named.starts, at, "right") - 1
                columns = {
                    "doc_key": keys[first + doc],
                    "at": at - named.starts[doc],
                    "name": named.short_names[at].view(np.int64),
                    "around": named.surroundings(at, doc).view(np.int64),
                }
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns.values()], list(columns))

    return docs.filter(F.octet_length("text") >= length).select("doc_key", "text").mapInArrow(
        find, "doc_key long, at long, name long, around long"
    )


def _edge_strings(texts: DataFrame, length: int) -> DataFrame:
    """Names at full length of the strings that chose the given anchors: doc_key, at, name."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("doc_key").to_numpy()
            for first, part in text_blocks(batch, "text", BLOCK_BYTES):
                named = _Named(length, part)
                least = named.least()
                wanted = np.zeros(len(least), bool)
                for i, start in enumerate(named.starts):
                    for anchor in batch.column("edges")[first + i].values.to_numpy() + start:
                        own = slice(anchor - named.reach, anchor + 1)
                        wanted[own] |= least[own] == named.short_names[anchor]
                at = np.flatnonzero(wanted)
                doc = np.searchsorted(named.starts, at, "right") - 1
                columns = keys[first + doc], at - named.starts[doc], named.of_length(at, length).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_key", "at", "name"])

    return texts.select("doc_key", "text", "edges").mapInArrow(name, "doc_key long, at long, name long")


def _edge_surroundings(texts: DataFrame, length: int) -> DataFrame:
    """The bytes in reach of the given anchors: name, doc_key, at (offset of the first byte), part."""
    schema = "name long, doc_key long, at long, part binary"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("doc_key").to_pylist()
            for first, block in text_blocks(batch, "text", BLOCK_BYTES):
                names, docs, places, parts = [], [], [], []
                named = _Named(length, block)
                least = named.least()
                for i, (text, start) in enumerate(zip(block, named.starts.tolist())):
                    for anchor in batch.column("edges")[first + i].values.to_pylist():
                        low = max(0, anchor - named.reach)
                        own = np.flatnonzero(least[start + low : start + anchor + 1] == named.short_names[start + anchor])
                        names.append(named.short_names[start + anchor].view(np.int64))
                        docs.append(keys[first + i])
                        places.append(low + int(own[0]))
                        parts.append(text[low + int(own[0]) : low + int(own[-1]) + length])
                columns = [pa.array(c, pa.int64()) for c in (names, docs, places)] + [pa.array(parts, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["name", "doc_key", "at", "part"])

    return texts.mapInArrow(cut, schema)


def _repeated_runs(parts: DataFrame, length: int) -> DataFrame:
    """Runs of positions where strings start that occur in two places: doc_key, first and last.

    Strings that are equal have equal anchors, so they meet in the partition of the anchor's name.
    """

    def runs(rows: list[dict]) -> pa.RecordBatch:
        named = _Named(length, [r["part"] for r in rows])
        at = np.flatnonzero(named.least())
        row = np.searchsorted(named.starts, at, "right") - 1
        doc = np.array([r["doc_key"] for r in rows])[row]
        place = np.array([r["at"] for r in rows])[row] + at - named.starts[row]
        name = named.of_length(at, length)
        order = np.lexsort((place, doc, name))
        name, doc, place = name[order], doc[order], place[order]
        follows = name[1:] == name[:-1]
        differs = follows & ((doc[1:] != doc[:-1]) | (place[1:] != place[:-1]))
        # Of each name's run in this order, all are repeated if any two places differ.
        group = np.concatenate([[0], np.cumsum(~follows)])
        repeated = np.bincount(group[1:], differs, minlength=group[-1] + 1)[group] > 0
        doc, place = doc[repeated], place[repeated]
        order = np.lexsort((place, doc))
        doc, place = doc[order], place[order]
        breaks = np.flatnonzero((doc[1:] != doc[:-1]) | (place[1:] > place[:-1] + 1)) + 1
        first = np.concatenate([[0], breaks]) if len(doc) else breaks
        last = np.concatenate([breaks, [len(doc)]])[: len(first)] - 1
        return pa.RecordBatch.from_arrays([pa.array(c) for c in (doc[first], place[first], place[last])], ["doc_key", "first", "last"])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[dict] = []
        for batch in batches:
            for row in batch.to_pylist():
                if len(rows) >= MAX_GROUP and row["name"] != rows[-1]["name"]:
                    yield runs(rows)
                    rows = []
                rows.append(row)
        if rows:
            yield runs(rows)

    return parts.repartition("name").sortWithinPartitions("name").mapInArrow(find, "doc_key long, first long, last long")


def _merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Cut every byte out that lies in a string of ``length`` bytes which starts anywhere else too.

    Returns one row per input row: doc_id, n_bytes, ``spans`` (removed runs, as start and end
    offsets in bytes) and ``kept`` (the other bytes, joined). Texts are judged as they came in, and
    no string crosses documents. NULL and empty texts have no bytes. A repeated row is a document of
    its own, so nothing is left of either. Other columns are ignored.
    """
    keyed = docs.select("doc_id", row_key().alias("doc_key"), "text")
    found = _anchors(keyed, length)
    again = found.groupBy("name").count().filter("count > 1").select("name")
    anchors = written(found.join(again, "name"), "anchors")

    # One anchor stands for all with equal surroundings.
    places = anchors.groupBy("name", "around").agg(F.count("*").alias("n"), F.min(F.struct("doc_key", "at")).alias("first"))
    places = written(places, "places")
    whole = anchors.join(places.filter("n > 1").select("name", "around"), ["name", "around"]).select("doc_key", "at")
    reach = length - (1 << max(0, (length // 3).bit_length() - 1))
    sizes = places.groupBy("name").count().filter("count > 1")
    edges = written(places.join(sizes, "name").select("first.*", "count"), "edges")

    def texts(of: DataFrame) -> DataFrame:
        lists = of.groupBy("doc_key").agg(F.array_sort(F.collect_set("at")).alias("edges"))
        # With the same columns as in the last join, Spark shuffles the texts once for both.
        return keyed.join(lists, "doc_key")

    runs = _repeated_runs(_edge_surroundings(texts(edges.filter(F.col("count") <= MAX_GROUP)), length), length)
    crowded = edges.filter(F.col("count") > MAX_GROUP)
    if not crowded.isEmpty():
        strings = written(_edge_strings(texts(crowded), length), "strings")
        place = F.struct("doc_key", "at")
        twice = strings.groupBy("name").agg(F.min(place).alias("low"), F.max(place).alias("high")).filter("low <> high")
        again = strings.join(twice.select("name"), "name")
        runs = runs.union(again.select("doc_key", F.col("at").alias("first"), F.col("at").alias("last")))
    runs = runs.select("doc_key", F.struct("first", (F.col("last") + length).alias("last")).alias("range"))
    ends = F.struct(F.greatest(F.col("at") - reach, F.lit(0)).alias("first"), (F.col("at") + length).alias("last"))
    ranges = runs.union(whole.select("doc_key", ends)).groupBy("doc_key").agg(F.collect_list("range").alias("ranges"))
    return _cut(keyed.join(ranges, "doc_key", "left"))


def _cut(docs: DataFrame) -> DataFrame:
    """Cut ``ranges`` of bytes out of the texts."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("ranges")
            for first, texts in text_blocks(batch, "text", BLOCK_BYTES):
                spans, kept = [], []
                for i, text in enumerate(texts, first):
                    ranges = _merged([(r["first"], min(len(text), r["last"])) for r in column[i].as_py() or ()])
                    ends = [0, *(x for r in ranges for x in r), len(text)]
                    kept.append(b"".join(text[a:b] for a, b in zip(ends[::2], ends[1::2])))
                    spans.append([{"start": a, "end": b} for a, b in ranges])
                kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(first, len(texts)),
                        pa.array(map(len, texts), pa.int64()),
                        pa.array(spans, kind),
                        pa.array(kept, pa.binary()),
                    ],
                    ["doc_id", "n_bytes", "spans", "kept"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", "ranges").mapInArrow(
        cut, f"doc_id {kind}, n_bytes long, spans array<struct<start:long,end:long>>, kept binary"
    )
