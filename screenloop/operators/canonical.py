"""The canonical prediction log and newest-first ordering.

The stored log holds two dialects: rows with ``predicted_case`` and P(positive) in
``prediction_probability``, and rows with ``prediction`` and the chosen class's probability in
``confidence``. Every report reads the reconciled view built here, one row per prediction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from screenloop.schema import CANONICAL_COLUMNS

TS = "prediction_timestamp"
ID = "prediction_id"


def _maybe(df: DataFrame, name: str, dtype: str) -> Column:
    return F.col(name) if name in df.columns else F.lit(None).cast(dtype)


def canonicalize_log(raw: DataFrame, one_each: bool = True) -> DataFrame:
    """Reconcile both dialects and keep one row per ``prediction_id``.

    Class = ``predicted_case``, else ``prediction``. P(positive) = ``prediction_probability``,
    else ``confidence`` for class 1 and ``1 - confidence`` for class 0. ``confidence`` is the
    probability of the logged class and ``model_correct`` is recomputed from the class and the
    lab result. Rows sharing an id are copies, so any one of them stands for the prediction.
    The result is hash-partitioned on ``prediction_id``, so joins on the id that follow (lab
    results, lookups) reuse that partitioning instead of shuffling the log again. Row filters
    commute with the dedup (copies are identical), so callers may filter the raw log first.
    Without ``one_each`` all rows are kept, for callers that choose among them.
    """
    predicted_case = _maybe(raw, "predicted_case", "int")
    prediction = _maybe(raw, "prediction", "int")
    stored_prob = _maybe(raw, "prediction_probability", "double")
    stored_conf = _maybe(raw, "confidence", "double")

    cls = F.coalesce(predicted_case, prediction)
    prob = F.when(cls.isNull(), F.lit(None).cast("double")).otherwise(
        F.coalesce(
            stored_prob,
            F.when(prediction == 1, stored_conf).when(prediction == 0, 1.0 - stored_conf),
        )
    )
    out = raw.select(
        F.col(ID),
        F.col("patient_id"),
        F.col(TS),
        *[F.col(c) for c in CANONICAL_COLUMNS[3:13]],
        cls.cast("int").alias("predicted_case"),
        prob.cast("double").alias("prediction_probability"),
        F.col("model_version"),
        _maybe(raw, "actual_result", "int").cast("int").alias("actual_result"),
        _maybe(raw, "feedback_timestamp", "timestamp").alias("feedback_timestamp"),
    )
    if one_each:
        out = out.dropDuplicates([ID])
    return out.select(
        *CANONICAL_COLUMNS[:15],
        F.when(F.col("predicted_case") == 1, F.col("prediction_probability"))
        .when(F.col("predicted_case") == 0, 1.0 - F.col("prediction_probability"))
        .alias("confidence"),
        "model_version",
        "actual_result",
        "feedback_timestamp",
        (F.col("predicted_case") == F.col("actual_result")).alias("model_correct"),
    )


def newest_order() -> list[Column]:
    """Newest first: prediction time, then prediction id, both descending."""
    return [F.col(TS).desc(), F.col(ID).desc()]


def newest(log: DataFrame, n: int | None) -> DataFrame:
    """The first ``n`` rows newest first (all rows when ``n`` is None). Top-k, no full sort."""
    if n is None:
        return log
    return log.orderBy(*newest_order()).limit(n)


def with_rank(df: DataFrame, name: str = "rank") -> DataFrame:
    """Number an already limited frame 1, 2, ... newest first.

    Only call this on a frame bounded by a limit: the window has no partition key.
    """
    w = Window.orderBy(*newest_order())
    return df.withColumn(name, F.row_number().over(w).cast("int"))


def recent_slice(raw: DataFrame, n: int, ts: str = TS, key: str = ID) -> DataFrame:
    """Rows of ``raw`` recent enough to hold its ``n`` newest distinct keys.

    Finds the time of the n-th newest distinct (ts, key) with a top-k over the two key columns
    (per-partition heaps, no shuffle of the table), then returns ``raw`` filtered on
    ``ts >= that time`` as a literal, which reaches the Parquet scan. Copies of a row share
    (ts, key) and sit next to each other in that order, so a top-k of L raw rows holds the
    newest distinct keys in full; L grows until it holds ``n`` of them or the whole table.
    Downstream dedup and ordering then work on the slice instead of the whole log.
    """
    if n <= 0:
        return raw.limit(0)
    keys = raw.select(ts, key)
    size = n + n // 8 + 8
    while True:
        top = keys.orderBy(F.col(ts).desc(), F.col(key).desc()).limit(size)
        row = top.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(key).alias("distinct"),
            F.unix_micros(F.min(ts)).alias("oldest"),
        ).first()
        if row["rows"] < size:
            return raw
        if row["distinct"] >= n:
            break
        size *= 2
    return raw.filter(F.col(ts) >= F.timestamp_micros(F.lit(row["oldest"])))


def materialize_canonical_log(log: DataFrame, table: str, buckets: int | None = None) -> DataFrame:
    """Write the canonical log once as a catalog table bucketed and sorted by
    ``prediction_id``, and return the table.

    Reports then read one row per prediction without deduplicating the raw log again, and
    joins on ``prediction_id`` (lab results, lookups) find the table already partitioned by
    the key, so only the other side is shuffled. Spark reuses a bucketing only when it has at
    least as many buckets as the shuffle partitions of the join, so ``buckets`` defaults to
    ``spark.sql.shuffle.partitions``; size that setting so a bucket holds a few hundred
    megabytes."""
    if buckets is None:
        buckets = int(log.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        log.repartition(buckets, ID)
        .write.format("parquet")
        .bucketBy(buckets, ID)
        .sortBy(ID)
        .saveAsTable(table)
    )
    return log.sparkSession.table(table)
