"""The log kept by date: what an update rewrites, and that reports need no dedup. All rows are made up."""

from __future__ import annotations

import datetime as dt
import os

from screenloop.operators import reports
from screenloop.operators.canonical import canonicalize_log
from screenloop.plans.daily_log import daily_log, find_predictions, update_daily_log
from screenloop.schema import FLAGS
from screenloop.sources.tables import Workspace, read_table
from tests.conftest import assert_same_rows

SCHEMA = (
    "prediction_id string, patient_id string, prediction_timestamp timestamp, "
    + ", ".join(f"{f} int" for f in FLAGS)
    + ", predicted_case int, prediction_probability double, model_version string, actual_result int, "
    "feedback_timestamp timestamp, model_correct boolean, prediction int, confidence double"
)


def prediction(name: str, day: int | None, result: int | None = None, result_day: int = 20) -> tuple:
    time = None if day is None else dt.datetime(2025, 3, day, 12)
    confirmed = None if result is None else dt.datetime(2025, 3, result_day)
    return (name, "p", time, *[0] * 10, 1, 0.9, "v", result, confirmed, None, None, None)


def files(spark, table: str) -> dict[str, set[str]]:
    """Data files by partition folder."""
    found: dict[str, set[str]] = {}
    for path in spark.table(table).inputFiles():
        folder, name = os.path.split(path)
        found.setdefault(os.path.basename(folder).split("=")[1], set()).add(name)
    return found


def test_an_update_rewrites_only_its_dates(spark):
    table = Workspace.create(spark, "dates").table("log")

    def add(*rows) -> list:
        return update_daily_log(spark.createDataFrame(list(rows), SCHEMA), table)

    add(prediction("a", 1), prediction("a", 1), prediction("b", 2), prediction("c", 2), prediction("n", None))
    before = files(spark, table)
    # A late row and a repeated one for day 2, a new day, and a result for b.
    changed = add(prediction("d", 2), prediction("c", 2), prediction("b", 2, 1), prediction("e", 3))
    after = files(spark, table)
    assert [str(d) for d in changed] == ["2025-03-02", "2025-03-03"]
    assert {day for day in after if after[day] != before.get(day)} == {"2025-03-02", "2025-03-03"}
    rows = {r["prediction_id"]: r for r in daily_log(spark, table).collect()}
    assert sorted(rows) == ["a", "b", "c", "d", "e", "n"] and daily_log(spark, table).count() == 6
    assert rows["b"]["actual_result"] == 1 and rows["b"]["model_correct"] is True
    # A pending copy doesn't undo a result, an older result doesn't replace a newer one.
    add(prediction("b", 2), prediction("b", 2, 0, result_day=10))
    assert daily_log(spark, table).filter("prediction_id = 'b'").first()["actual_result"] == 1
    assert daily_log(spark, table, "2025-03-02", "2025-03-02").count() == 3
    assert add() == []


def test_looking_up_an_id_skips_what_cannot_hold_it(spark, small):
    table = Workspace.create(spark, "lookup").table("log")
    raw = read_table(spark, small, "predictions")
    update_daily_log(raw, table)
    update_daily_log(raw.filter("prediction_timestamp >= '2025-06-01'"), table)  # replaced dates have filters, too
    total = daily_log(spark, table).count()
    wanted = daily_log(spark, table, "2025-06-10").first()
    found = find_predictions(spark, table, [wanted["prediction_id"], "unknown"])
    assert found.collect() == [wanted]
    scan = found._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < total / 10


def test_reports_equal_those_of_the_raw_log_without_a_shuffle_by_id(spark, small):
    table = Workspace.create(spark, "whole").table("log")
    raw = read_table(spark, small, "predictions")
    update_daily_log(raw.filter("prediction_timestamp < '2025-06-01'"), table)
    update_daily_log(raw.filter("prediction_timestamp >= '2025-05-01'"), table)
    log = daily_log(spark, table)
    assert_same_rows(log.collect(), canonicalize_log(raw).collect())
    summary = reports.prediction_summary(log)
    assert_same_rows(summary.collect(), reports.prediction_summary(canonicalize_log(raw)).collect())
    assert "hashpartitioning" not in summary._jdf.queryExecution().executedPlan().toString()
