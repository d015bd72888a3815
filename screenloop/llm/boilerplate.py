"""Remove boilerplate lines: lines that stand on many different sites.

A HyperLogLog sketch per line hash counts the sites. Sketches merge in the partial aggregate, so a
line that is on a third of all pages costs one small row per task. Estimates near the threshold are
replaced by exact counts. Everything is built from Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenloop.llm.staging import row_key, written

MIN_SITES = 10
#: 2^8 registers estimate within 6.5 %; estimates within 25 % of the threshold are counted exactly.
SKETCH_BITS = 8
NEAR = 0.25


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def _sighted(docs: DataFrame) -> DataFrame:
    """One row for each document and different non-blank line: doc_key, site, line (hash)."""
    lines = F.filter(F.split("text", "\n"), lambda line: F.trim(line) != "")
    return docs.select(
        row_key().alias("doc_key"),
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("site"),
        F.explode(F.array_distinct(F.transform(lines, _line_hash))).alias("line"),
    )


def spread_lines(sighted: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Hashes of the lines that stand on at least ``min_sites`` different sites."""
    spread = sighted.groupBy("line").agg(F.hll_sketch_agg("site", F.lit(SKETCH_BITS)).alias("sites"))
    estimate = F.hll_sketch_estimate("sites")
    likely = written(
        spread.select("line", estimate.alias("estimate")).filter(F.col("estimate") >= min_sites * (1 - NEAR)), "spread"
    )
    near = likely.filter(F.col("estimate") <= min_sites * (1 + NEAR)).select("line")
    exact = sighted.join(near, "line").select("line", "site").distinct().groupBy("line").count()
    clear = likely.filter(F.col("estimate") > min_sites * (1 + NEAR)).select("line")
    return clear.union(exact.filter(F.col("count") >= min_sites).select("line"))


def remove_boilerplate(docs: DataFrame, min_sites: int = MIN_SITES, carried: Sequence[str] = ()) -> DataFrame:
    """Cut the lines out that stand on at least ``min_sites`` different sources.

    Returns one row per input row: doc_id, text, n_lines, n_removed and the ``carried`` columns. Lines are compared without
    outer blanks; blank lines are never removed. A text without any line of its own is a copy of
    another document rather than a page with boilerplate: it stays as it is, for near-duplicate
    removal to judge. All others lose these lines, however much of the text they are. NULL texts
    stay NULL; rows without source count as one site; other columns are ignored.
    """
    sighted = written(_sighted(docs), "lines")
    boilerplate = written(spread_lines(sighted, min_sites), "boilerplate")
    found = sighted.join(boilerplate, "line").groupBy("doc_key").agg(F.collect_set("line").alias("found"))
    lines = F.split("text", "\n")
    left = F.filter(lines, lambda line: (F.trim(line) == "") | ~F.array_contains("found", _line_hash(line)))
    cut = (
        docs.select("doc_id", "text", *carried, row_key().alias("doc_key")).join(found, "doc_key", "left")
        .withColumn("left", F.when(F.col("found").isNotNull(), left))
        .withColumn("shorter", F.array_join("left", "\n"))
    )
    applies = F.coalesce(F.exists("left", lambda line: F.trim(line) != ""), F.lit(False))
    n_lines = F.coalesce(F.size(lines), F.lit(0))
    return cut.select(
        "doc_id",
        F.when(applies, F.col("shorter")).otherwise(F.col("text")).alias("text"),
        F.when(F.col("text").isNull(), 0).otherwise(n_lines).cast("long").alias("n_lines"),
        F.when(applies, n_lines - F.size("left")).otherwise(0).cast("long").alias("n_removed"),
        *carried,
    )
