"""The canonical prediction log as a maintained table, partitioned by prediction date.

Copies of a prediction share its time, so new rows only concern the dates they were predicted on:
an update reads and replaces those partitions and leaves the rest of the log alone. Reports read the
table as it is, one row per prediction, without deduplicating the raw log again, and a report on a
range of dates reads no other dates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenloop.operators.canonical import ID, TS, canonicalize_log
from screenloop.schema import CANONICAL_COLUMNS
from screenloop.sources.tables import apply_session_rules, written_aside

DATE = "prediction_date"


def update_daily_log(raw: DataFrame, table: str) -> list:
    """Merge predictions in either stored dialect into the daily log and return the dates rewritten.

    The table is created by the first update. Of a prediction that is there already, the row with the
    newest lab result stays, so the same call serves for new predictions, for late rows, for results
    that came in since, and for repeating an update that was interrupted. ``raw`` is read twice: once
    for its dates (at most one per calendar day come to the driver), once for its rows. Predictions
    without a time are kept in a partition of their own.
    """
    spark = raw.sparkSession
    apply_session_rules(spark)
    day = F.to_date(TS)
    dates = sorted((r[0] for r in raw.select(day).distinct().collect()), key=str)
    if not dates:
        return []
    rows = _latest(raw).withColumn(DATE, day)
    if spark.catalog.tableExists(table):
        kept = _on_dates(spark.table(table), dates)
        # A table can't be read while it is replaced, so the merged dates are written aside first.
        rows = written_aside(_newest_result(rows.unionByName(kept)), "daily-log")
    # Sized by Spark at run time: a busy date is split over tasks, quiet ones share a task.
    rows = rows.select(*CANONICAL_COLUMNS, DATE).hint("rebalance", DATE)
    if spark.catalog.tableExists(table):
        _replace_dates(rows, table)
    else:
        # Ids are random, so only Bloom filters tell a scan which row groups can hold one.
        rows.write.format("parquet").option(f"parquet.bloom.filter.enabled#{ID}", "true").partitionBy(DATE).saveAsTable(table)
    return dates


def _replace_dates(rows: DataFrame, table: str) -> None:
    """Replace the partitions that ``rows`` belong to. Only the session's setting has this effect on a
    catalog table; without it the whole table would be replaced."""
    conf, name = rows.sparkSession.conf, "spark.sql.sources.partitionOverwriteMode"
    before = conf.get(name)
    conf.set(name, "dynamic")
    try:
        rows.write.mode("overwrite").insertInto(table)
    finally:
        conf.set(name, before)


def _on_dates(log: DataFrame, dates: Sequence) -> DataFrame:
    """Partitions of the dates given; None stands for predictions without a time."""
    chosen = F.col(DATE).isin([d for d in dates if d is not None])
    return log.filter(chosen | F.col(DATE).isNull() if None in dates else chosen)


def _newest_result(rows: DataFrame) -> DataFrame:
    """One row per prediction: that with the newest lab result, and pending rows last."""
    whole = F.struct(*rows.columns)
    return rows.groupBy(ID).agg(F.max_by(whole, F.struct("feedback_timestamp", whole)).alias("row")).select("row.*")


def _latest(raw: DataFrame) -> DataFrame:
    """Canonical rows of ``raw``, of which one prediction can have several with different results."""
    return _newest_result(canonicalize_log(raw, one_each=False))


def daily_log(spark: SparkSession, table: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """The canonical log from the table, on demand only from ``start`` to ``end`` (dates, inclusive)."""
    log = spark.table(table)
    if start is not None:
        log = log.filter(F.col(DATE) >= F.lit(start).cast("date"))
    if end is not None:
        log = log.filter(F.col(DATE) <= F.lit(end).cast("date"))
    return log.select(*CANONICAL_COLUMNS)


def find_predictions(spark: SparkSession, table: str, ids: Sequence[str]) -> DataFrame:
    """The logged predictions with the ids given (a few; for many, join with ``lookup_prediction``).

    The ids reach the scan, which skips every part of the table whose Bloom filter rules them out."""
    return daily_log(spark, table).filter(F.col(ID).isin(list(ids)))
