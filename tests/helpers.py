"""Builders for small hand-made inputs used across the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from screenloop.schema import FLAGS

RAW_LOG_SCHEMA = (
    "prediction_id string, patient_id string, prediction_timestamp timestamp, "
    + ", ".join(f"{f} int" for f in FLAGS)
    + ", predicted_case int, prediction_probability double, model_version string, actual_result int, "
    "feedback_timestamp timestamp, model_correct boolean, prediction int, confidence double"
)

T0 = dt.datetime(2025, 7, 1, 8, 0, 0)


def at(hours: float) -> dt.datetime:
    return T0 + dt.timedelta(hours=hours)


def raw_log(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Raw prediction-log rows; unspecified fields are NULL and flags default to 0.

    Keys: id, patient, ts, flags (dict), cls, prob (dialect A) or pred, conf (dialect B),
    version, actual, fb_ts."""
    out = []
    for r in rows:
        flags = [int(r.get("flags", {}).get(f, 0)) for f in FLAGS]
        a = "pred" not in r
        out.append(
            (
                r["id"],
                r.get("patient", "PT-1"),
                r.get("ts", T0),
                *flags,
                r.get("cls") if a else None,
                r.get("prob") if a else None,
                r.get("version", "20250101_000000"),
                r.get("actual"),
                r.get("fb_ts"),
                None,
                None if a else r["pred"],
                None if a else r.get("conf"),
            )
        )
    return spark.createDataFrame(out, RAW_LOG_SCHEMA)


def six_row_log(spark: SparkSession) -> DataFrame:
    """The six-row worked example: p1..p6 oldest to newest on one day."""
    rows = [
        dict(id="p1", ts=at(1), cls=1, prob=0.875, actual=1, fb_ts=at(30)),
        dict(id="p2", ts=at(2), cls=1, prob=0.75, actual=0, fb_ts=at(30)),
        dict(id="p3", ts=at(3), cls=0, prob=0.25, actual=0, fb_ts=at(30)),
        dict(id="p4", ts=at(4), cls=0, prob=0.375, actual=1, fb_ts=at(30)),
        dict(id="p5", ts=at(5), cls=0, prob=0.125, actual=1, fb_ts=at(30)),
        dict(id="p6", ts=at(6), cls=1, prob=0.625),
    ]
    return raw_log(spark, rows)
