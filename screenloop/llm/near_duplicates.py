"""Near-duplicate documents: MinHash signatures, banding, verification and components.

1. Each text becomes a set of five-word shingles; texts with equal sets share one node.
2. Many universal-hash minima are cut into bands; nodes that share a band are candidates.
3. Two figures bound a pair's similarity from above: shingles that only one candidate has, and a
   parity bitmap per set. Bits that differ between two bitmaps stand for shingles that only one of
   the sets has, so most look-alikes that aren't near enough are ruled out without their sets.
4. In every band bucket, the most typical members serve as pivots and all others are compared with
   them, on their full shingle sets. A bucket that is still split between components gets new
   pivots, and only pairs across components are compared. No pair is given up, but few are needed.
5. Confirmed links are joined into components after every round.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from screenloop.llm.components import connected_components
from screenloop.llm.staging import row_key, text_blocks, written

SHINGLE = 5
SIMILARITY_PERCENT = 85
#: How often the bands may miss a pair that is just similar enough, and how many bands a set may have.
MISSED, MAX_BANDS = 1e-6, 35
#: Pivots of each bucket in the first round; every further round takes eight times as many.
PIVOTS = 4
#: Words of 64 bits in a set's parity bitmap.
PARITY_WORDS = 4
BLOCK_BYTES = 1 << 20
CHUNK = 1024

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_WEIGHTS = np.array([pow(0x9E3779B97F4A7C15, k + 1, 1 << 64) for k in range(8)], np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingle_set(text: bytes, size: int = SHINGLE) -> np.ndarray:
    """Sorted hashes of a text's distinct word shingles; a shorter text is one shingle.

    Spark gives all Python workers the same hash seed, so equal words hash alike everywhere.
    """
    words = text.translate(_LOWER).split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    size = min(size, len(words))
    n = len(words) - size + 1
    total = np.full(n, size, np.uint64)
    for k in range(size):
        total += hashes[k : k + n] * _WEIGHTS[k]
    return np.unique(_mixed(total))


def banding(percent: int) -> tuple[int, int]:
    """Number of bands and of minima in each, as selective as ``MISSED`` and ``MAX_BANDS`` allow.

    30 bands of 6 for a similarity of 85 %, 35 bands of 5 for 80 %.
    """
    for size in range(len(_WEIGHTS), 0, -1):
        bands = math.ceil(math.log(MISSED) / math.log1p(-(min(percent, 99) / 100) ** size))
        if bands <= MAX_BANDS:
            return bands, size
    raise ValueError(f"{MAX_BANDS} bands can't find pairs with a similarity of {percent} %")


class _MinHash:
    """Band keys of shingle sets, from minima of (a * x + b) mod 2^32 with odd a."""

    def __init__(self, bands: int, size: int) -> None:
        draw = np.random.default_rng(20).integers(0, 1 << 32, (2, bands * size), np.uint64).astype(np.uint32)
        self.factor, self.shift = draw[0] | np.uint32(1), draw[1]
        self.shape = bands, size

    def bands(self, shingles: np.ndarray) -> np.ndarray:
        x = (shingles >> np.uint64(32)).astype(np.uint32)[:, None]
        least = np.full(len(self.factor), 0xFFFFFFFF, np.uint32)
        for at in range(0, len(x), CHUNK):
            np.minimum(least, (x[at : at + CHUNK] * self.factor + self.shift).min(0), out=least)
        bands, size = self.shape
        rows = least.reshape(bands, size).astype(np.uint64) * _WEIGHTS[:size]
        return _mixed(rows.sum(1, dtype=np.uint64) + np.arange(1, bands + 1, dtype=np.uint64)).view(np.int64)


def signatures(docs: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Per row: doc_id, doc_key, n_shingles, set_id (a hash of the shingle set) and its bands."""
    shape = banding(percent)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashing = _MinHash(*shape)
        for batch in batches:
            sizes, sets, bands = [], [], []
            for _, texts in text_blocks(batch, "text", BLOCK_BYTES):
                for text in texts:
                    shingles = shingle_set(text)
                    sizes.append(len(shingles))
                    powers = _mixed(shingles) * (shingles | np.uint64(1))
                    sets.append(int(_mixed(powers.sum(dtype=np.uint64)[None]).view(np.int64)[0]) if len(shingles) else None)
                    bands.append(hashing.bands(shingles) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("doc_key"),
                    pa.array(sizes, pa.int64()),
                    pa.array(sets, pa.int64()),
                    pa.array(bands, pa.list_(pa.int64())),
                ],
                ["doc_id", "doc_key", "n_shingles", "set_id", "bands"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", row_key().alias("doc_key"), "text").mapInArrow(
        sign, f"doc_id {kind}, doc_key long, n_shingles long, set_id long, bands array<long>"
    )


def parity_bitmap(shingles: np.ndarray) -> np.ndarray:
    """One bit for every residue of the hashes: whether an odd number of shingles has it."""
    bits = 64 * PARITY_WORDS
    odd = np.bincount((shingles % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def _shingles(docs: DataFrame) -> DataFrame:
    """set_id, its full list of shingle hashes and their parity bitmap, for documents with a set_id."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_blocks(batch, "text", BLOCK_BYTES):
                sets = [shingle_set(t) for t in texts]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("set_id").slice(first, len(texts)),
                        pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64())),
                        pa.array([parity_bitmap(s) for s in sets], pa.list_(pa.int64())),
                    ],
                    ["set_id", "shingles", "parity"],
                )

    return docs.select("set_id", "text").mapInArrow(read, "set_id long, shingles array<long>, parity array<long>")


def _similar(shared: Column, size_a: Column, size_b: Column, percent: int) -> Column:
    return 100 * shared >= percent * (size_a + size_b - shared)


def _most_shared() -> Column:
    """Upper bound of the shingles that a member shares with a pivot (columns ending in _b)."""
    differing = sum(F.bit_count(F.col("parity")[i].bitwiseXOR(F.col("parity_b")[i])) for i in range(PARITY_WORDS))
    return F.least("common", "common_b", ((F.col("size") + F.col("size_b") - differing) / 2).cast("long"))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs whose full shingle sets are similar enough."""
    left = sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("of_b"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return (
        pairs.select("a", "b").join(left, "a").join(right, "b")
        .filter(_similar(shared, F.size("of_a"), F.size("of_b"), percent))
        .select("a", "b")
    )


def _linked(nodes: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Components of the nodes that have confirmed links: columns node and component."""
    buckets = nodes.select("set_id", "doc_key", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.min("set_id").alias("low"), F.max("set_id").alias("high")).filter("low <> high")
    members = written(buckets.join(shared.select("bucket"), "bucket"), "buckets")

    candidates = members.groupBy("set_id").agg(F.min("doc_key").alias("doc_key"))
    texts = docs.select(row_key().alias("doc_key"), "text").join(candidates, "doc_key")
    sets = written(_shingles(texts).dropDuplicates(["set_id"]), "shingles")

    own = (
        sets.select("set_id", F.explode("shingles").alias("shingle"))
        .groupBy("shingle").agg(F.count("*").alias("n"), F.min("set_id").alias("set_id"))
        .filter("n = 1").groupBy("set_id").agg(F.count("*").alias("own"))
    )
    sizes = (
        sets.select("set_id", "parity", F.size("shingles").alias("size")).join(own, "set_id", "left")
        .select("set_id", "parity", "size", (F.col("size") - F.coalesce("own", F.lit(0))).alias("common"))
        .filter(100 * F.col("common") >= percent * F.col("size"))
    )
    members = members.select("bucket", "set_id").join(sizes, "set_id").withColumn("component", F.col("set_id"))

    links, labels, done, width = None, None, 0, PIVOTS
    order = Window.partitionBy("bucket").orderBy((F.col("common") / F.col("size")).desc(), "set_id")
    while True:
        members = written(members, "members")
        # Spark applies a row_number limit before the shuffle as well, so a large bucket sends
        # only a few rows of each task to be ranked.
        pivots = (
            members.withColumn("place", F.row_number().over(order))
            .filter(F.col("place") <= done + width).filter(F.col("place") > done)
            .select("bucket", *(F.col(c).alias(f"{c}_b") for c in ("set_id", "parity", "size", "common", "component")))
        )
        pairs = (
            members.join(pivots, "bucket").filter(F.col("component") != F.col("component_b"))
            .filter(_similar(_most_shared(), F.col("size"), F.col("size_b"), percent))
            .select(F.least("set_id", "set_id_b").alias("a"), F.greatest("set_id", "set_id_b").alias("b")).distinct()
        )
        found = written(_confirmed(pairs, sets, percent), "confirmed")
        confirmed = not found.isEmpty()
        if confirmed or labels is None:
            links = found if links is None else links.union(found)
            labels = connected_components(links)
        done, width = done + width, 8 * width
        large = members.groupBy("bucket").count().filter(F.col("count") > done).select("bucket")
        if large.isEmpty():
            return labels
        members = members.join(large, "bucket")
        if not confirmed:  # components are as they were
            continue
        named = written(
            members.drop("component").join(labels.withColumnRenamed("node", "set_id"), "set_id", "left")
            .withColumn("component", F.coalesce("component", "set_id")),
            "named",
        )
        split = named.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
        members = named.join(split.filter("low <> high").select("bucket"), "bucket")
        if members.isEmpty():
            return labels


def near_duplicates(docs: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Group documents whose sets of five-word shingles have a Jaccard similarity of ``percent`` or more.

    Returns one row per input row: doc_id, n_shingles, component_id (smallest doc_id that can be
    reached over links, its own included) and kept (true for the document that bears this id).
    NULL and blank texts have no shingles and stay alone; rows with equal texts are linked; other
    columns are ignored. Rows without doc_id take part, but never name a group that has an id.
    """
    signed = written(signatures(docs, percent), "signatures")
    nodes = signed.filter("set_id IS NOT NULL").select("set_id", "doc_key", "bands").dropDuplicates(["set_id"])
    groups = _linked(nodes, docs, percent).withColumnRenamed("node", "set_id")
    rooted = signed.select("doc_id", "n_shingles", "set_id").join(groups, "set_id", "left")
    rooted = rooted.withColumn("root", F.coalesce("component", "set_id"))
    names = rooted.filter("root IS NOT NULL").groupBy("root").agg(F.min("doc_id").alias("least"))
    component = F.coalesce("least", "doc_id")
    return rooted.join(names, "root", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )
