"""Row filters over the canonical log. Each keeps the log's columns unchanged."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenloop.functions.exprs import timestamp_lit, within


def confirmed(log: DataFrame) -> DataFrame:
    """Rows whose lab result is known."""
    return log.filter(F.col("actual_result").isNotNull())


def filter_status(log: DataFrame, pending: bool = True, confirmed: bool = True) -> DataFrame:
    """Keep pending rows, confirmed rows, or both; with both flags off nothing is kept."""
    if pending and confirmed:
        return log
    if pending:
        return log.filter(F.col("actual_result").isNull())
    if confirmed:
        return log.filter(F.col("actual_result").isNotNull())
    return log.filter(F.lit(False))


def feedback_since(log: DataFrame, as_of: str, days: int) -> DataFrame:
    """Confirmed rows whose result came in ``[as_of - days, as_of]``, both ends inclusive."""
    end = timestamp_lit(as_of)
    start = end - F.make_dt_interval(F.lit(days))
    return log.filter(
        F.col("actual_result").isNotNull() & within(F.col("feedback_timestamp"), start, end)
    )


def _date(d: str | dt.date | None):
    return None if d is None else F.lit(str(d)).cast("date")


def filter_log(
    log: DataFrame,
    start: str | dt.date | None = None,
    end: str | dt.date | None = None,
    model_version: str | None = None,
    patient: str | None = None,
) -> DataFrame:
    """The dashboard's optional filters: prediction date range (inclusive), exact model
    version and a case-sensitive substring search on the patient id. None means no filter."""
    cond = F.lit(True)
    day = F.to_date("prediction_timestamp")
    if start is not None:
        cond = cond & (day >= _date(start))
    if end is not None:
        cond = cond & (day <= _date(end))
    if model_version is not None:
        cond = cond & (F.col("model_version") == F.lit(model_version))
    if patient is not None:
        cond = cond & F.coalesce(F.col("patient_id").contains(F.lit(patient)), F.lit(False))
    return log.filter(cond)


def lookup_prediction(log: DataFrame, ids: DataFrame | Iterable[str]) -> DataFrame:
    """Logged predictions for each requested id (exact match; unknown ids give no row).

    ``ids`` is a frame with a ``prediction_id`` column or a list of ids. A left-semi join keeps
    one row per log prediction whatever the number of requests naming it.
    """
    if not isinstance(ids, DataFrame):
        ids = log.sparkSession.createDataFrame([(i,) for i in ids], "prediction_id string")
    wanted = ids.select("prediction_id").where(F.col("prediction_id").isNotNull())
    return log.join(wanted, on="prediction_id", how="left_semi")
