"""Byte-balanced shards by extendible hashing.

A document's shard is a prefix of its hash. The directory maps hash prefixes to shards: where the
documents of a prefix exceed the byte limit, that prefix alone is split on one more bit. Sizes come
from one histogram over prefixes, so texts are only moved once, to the files of their shard.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from screenloop.llm.staging import written

SHARD_BYTES = 64 << 20
#: Bits that each further pass over the sizes can split by.
STEP = 6
BITS = 62


def _prefix(depth: Column | int) -> Column:
    """The first ``depth`` bits of the hash, as a number."""
    return F.call_function("shiftrightunsigned", "hash", (F.lit(BITS) - depth).cast("int"))


def _n_bytes(text: str) -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes")


def shard_directory(sized: DataFrame, max_bytes: int) -> DataFrame:
    """Directory of shards for rows of ``hash`` (of 62 bits) and ``n_bytes``.

    Columns: low and high (the hashes a shard spans), depth (bits of its prefix), shard (the prefix
    in binary), shard_bytes and shard_docs. All documents start in one shard, and only what exceeds
    the limit is split. Only a document above the limit makes a larger shard, of its own.
    """
    total = sized.agg(F.sum("n_bytes")).first()[0] or 0
    # The first pass reaches the depth at which evenly spread documents would fit.
    depth, step = 0, max(STEP, math.ceil(math.log2(max(1, total / max_bytes))) + 2)
    open_rows, directory = sized, None
    while True:
        deep = min(BITS, depth + step)
        fine = open_rows.groupBy(_prefix(deep).alias("fine")).agg(F.sum("n_bytes").alias("n_bytes"), F.count("*").alias("n"))
        levels = fine.withColumn("depth", F.explode(F.sequence(F.lit(depth), F.lit(deep))))
        levels = levels.withColumn("prefix", F.call_function("shiftrightunsigned", "fine", (F.lit(deep) - F.col("depth")).cast("int")))
        sizes = levels.groupBy("depth", "prefix").agg(F.sum("n_bytes").alias("shard_bytes"), F.sum("n").alias("shard_docs"))
        fits = (F.col("shard_bytes") <= max_bytes) | (F.col("shard_docs") == 1) | (F.col("depth") == BITS)
        # A prefix is a shard if it fits and the one above it doesn't (or was split before).
        above = sizes.filter(~fits).select((F.col("depth") + 1).alias("depth"), F.col("prefix").alias("up"))
        whole = sizes.filter(fits).withColumn("up", F.call_function("shiftright", "prefix", F.lit(1)))
        first = whole.filter(F.col("depth") == depth).drop("up")
        found = written(first.unionByName(whole.join(above, ["depth", "up"], "left_semi").drop("up")), "directory")
        directory = found if directory is None else directory.unionByName(found)
        full = written(sizes.filter(~fits & (F.col("depth") == deep)).select("prefix"), "full")
        if full.isEmpty():
            width = F.call_function("shiftleft", F.lit(1).cast("long"), (F.lit(BITS) - F.col("depth")).cast("int"))
            return directory.select(
                (F.col("prefix") * width).alias("low"),
                (F.col("prefix") * width + width - 1).alias("high"),
                "depth",
                F.when(F.col("depth") == 0, "").otherwise(F.lpad(F.bin("prefix"), F.col("depth"), F.lit("0"))).alias("shard"),
                "shard_bytes",
                "shard_docs",
            )
        open_rows = open_rows.withColumn("prefix", _prefix(deep)).join(full, "prefix", "left_semi").drop("prefix")
        depth, step = deep + 1, STEP


def assign_shards(docs: DataFrame, max_bytes: int = SHARD_BYTES, place: Column | None = None) -> DataFrame:
    """Assign every document to a shard of at most ``max_bytes`` of text.

    Returns one row per input row: doc_id, n_bytes (of the UTF-8 text; NULL counts as 0), shard,
    shard_bytes, shard_docs and document (all columns of ``docs``). A text above the limit gets a shard of its own. Half of the hash
    comes from the doc_id and half from the row's place, so repeated doc_ids (or missing ones)
    can be split as well. ``place`` has to tell rows apart and to stay the same when ``docs`` is read
    again; without it, the documents are written first to fix their places.
    """
    half = BITS // 2
    row = F.monotonically_increasing_id() if place is None else place
    placed = docs.select(F.struct(*docs.columns).alias("document"), row.alias("place"))
    if place is None:
        placed = written(placed, "placed")
    hashed = F.pmod(F.xxhash64("document.doc_id"), F.lit(1 << half)) * (1 << half) + F.pmod(F.xxhash64("place"), F.lit(1 << half))
    rows = placed.select("document", _n_bytes("document.text"), hashed.alias("hash"))
    sized = written(rows.select("n_bytes", "hash"), "sized")
    directory = written(shard_directory(sized, max_bytes), "directory")
    deepest = directory.agg(F.max("depth")).first()[0] or 0
    # Shards differ in depth. Listed at a common depth, they join by equality. Very deep shards are
    # few, and are told apart by their range.
    common = min(deepest, max(0, directory.count().bit_length() + STEP))
    slots = directory.withColumn(
        "slot", F.explode(F.sequence(*(F.call_function("shiftrightunsigned", x, F.lit(BITS - common)) for x in ("low", "high"))))
    )
    return (
        rows.withColumn("slot", _prefix(common)).join(slots, "slot")
        .filter(F.col("hash").between(F.col("low"), F.col("high")))
        .select("document.doc_id", "n_bytes", "shard", "shard_bytes", "shard_docs", "document")
    )


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write the documents of :func:`assign_shards` to one folder per shard under ``path``.

    There are as many tasks as shards, so that a task's share doesn't grow with the table.
    """
    tasks = max(1, assigned.select("shard").distinct().count())
    assigned.select("document.*", "shard").repartition(tasks, "shard").write.partitionBy("shard").parquet(path)


def read_shards(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Documents of ``schema`` from written shards, and the shard of each."""
    stored = spark.read.schema(StructType([*schema]).add("shard", "string")).parquet(path)
    return stored.withColumn("shard", F.coalesce("shard", F.lit("")))  # the name of an only shard is empty


def shard_contents(stored: DataFrame) -> DataFrame:
    """Per document of :func:`read_shards`: doc_id, n_bytes, shard, shard_bytes and shard_docs, as stored."""
    rows = stored.select("doc_id", _n_bytes("text"), "shard")
    sizes = written(rows.groupBy("shard").agg(F.sum("n_bytes").alias("shard_bytes"), F.count("*").alias("shard_docs")), "sizes")
    return rows.join(sizes, "shard").select("doc_id", "n_bytes", "shard", "shard_bytes", "shard_docs")
