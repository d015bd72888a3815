"""Reports on the six-row log, worked out by hand: three of five confirmed predictions were wrong."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from screenloop.operators import filters, model, present, prepare, reports
from screenloop.operators.canonical import canonicalize_log
from screenloop.plans import pipeline
from screenloop.schema import FLAGS
from screenloop.sources.tables import Workspace

from helpers import at, raw_log, six_row_log


@pytest.fixture(scope="module")
def log(spark):
    return canonicalize_log(six_row_log(spark)).cache()


def rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def test_counts_and_accuracy(spark, log):
    version = "20250101_000000"
    assert rows(reports.version_accuracy(log)) == [(version, 5, 2, 40.0)]
    assert rows(reports.feedback_status(log)) == [(6, 5, 1, 2, 5 / 6)]
    assert rows(reports.feedback_status(log.limit(0))) == [(0, 0, 0, 0, None)]
    assert rows(reports.accuracy_alerts(log)) == [(version, 5, 2, 0.4, "red", True, False)]
    # All results came at 14:00 on 2 July: inside a window that ends then, outside one a moment earlier.
    assert rows(reports.daily_feedback(log, "2025-07-02 14:00:00", 7)) == [(dt.date(2025, 7, 2), 5)]
    assert rows(reports.daily_feedback(log, "2025-07-02 13:59:59", 7)) == []
    assert rows(reports.daily_feedback(log, "2025-07-10 00:00:00", 7)) == []


def test_alert_bands_include_their_lower_bounds(spark):
    # Of ten confirmed predictions per version, 9, 8 and 7 are right.
    made = [
        dict(id=f"{right}-{i}", cls=1, prob=0.9, version=str(right), actual=int(i < right), fb_ts=at(1))
        for right in (9, 8, 7) for i in range(10)
    ]
    found = {r["model_version"]: (r["band"], r["low_accuracy"]) for r in reports.accuracy_alerts(canonicalize_log(raw_log(spark, made))).collect()}
    assert found == {"9": ("green", False), "8": ("yellow", False), "7": ("yellow", True)}


def test_presentation(spark):
    made = [
        dict(id="a", patient=None, ts=at(0.5), cls=1, prob=0.7, flags={"fever": 1, "chill_cold": 1}),
        dict(id="b", cls=0, prob=0.25),
        dict(id="c", pred=0, conf=0.7),
        dict(id="d"),
    ]
    log = canonicalize_log(raw_log(spark, made))
    assert sorted(rows(present.symptom_summary(log))) == [
        ("a", 2, "Chills/Cold, Fever"), *((i, 0, "No symptoms reported") for i in "bcd")
    ]
    risks = {r["prediction_id"]: r for r in present.risk_assessment(log).collect()}
    assert set(risks) == {"a", "b", "c"}
    assert tuple(risks["a"])[1:] == ("POSITIVE", 70.0, "HIGH RISK", "Perform confirmatory test (microscopy/RDT)", "high")
    assert tuple(risks["b"])[1:] == ("NEGATIVE", 75.0, "LOW RISK", "Consider alternative diagnoses", "low")
    assert risks["c"]["gauge_band"] == "medium"
    answers = {r["prediction_id"]: json.loads(r["response"]) for r in present.prediction_responses(log).collect()}
    assert set(answers) == {"a", "b", "c"}
    stamp = dt.datetime.fromisoformat(answers["a"].pop("timestamp"))
    assert stamp.replace(tzinfo=None) == dt.datetime(2025, 7, 1, 8, 30) and not stamp.utcoffset()
    assert answers["a"] == {
        "prediction_id": "a", "patient_id": None, "prediction": 1, "probability_positive": 0.7,
        "probability_negative": pytest.approx(0.3), "result": "Positive", "model_version": "20250101_000000",
    }
    assert (answers["b"]["prediction"], answers["b"]["result"]) == (0, "Negative")


def test_lookup_matches_ids_exactly(log):
    found = filters.lookup_prediction(log, ["p1", "p1", "P2", " p3", "p6", "none"])
    assert sorted(r["prediction_id"] for r in found.collect()) == ["p1", "p6"]


def test_class_balance_counts_odd_labels_in_the_total_only(spark):
    labels = spark.createDataFrame([(1,), (1,), (0,), (None,), (2,)], "Cases int")
    assert rows(prepare.class_balance(labels)) == [(5, 2, 1, 40.0)]
    assert rows(prepare.class_balance(labels.limit(0))) == [(0, 0, 0, None)]


def test_history_rows_are_appended_once_per_version_and_time(spark, log):
    ws = Workspace.create(spark, "history")
    for as_of in ("2025-07-03 00:00:00", "2025-07-03 00:00:00", "2025-07-04 00:00:00"):
        pipeline.log_performance(log, ws, as_of)
    stored = sorted(rows(spark.table(ws.table("model_performance"))))
    assert [r[0].day for r in stored] == [3, 4]
    # One of two predicted cases was right, and one of three real cases was found.
    assert stored[0][1:] == ("20250101_000000", 0.4, 0.5, pytest.approx(1 / 3), pytest.approx(0.4), 5, 2, -1.0, -0.2)


def test_refit_uses_confirmed_rows_and_keeps_the_model_without_any(spark, log):
    fitted, summary = model.refit_on_feedback(log)
    assert rows(summary) == [(True, 5, pytest.approx(-0.2))]
    assert set(fitted.stages[0].getInputCols()) == set(FLAGS)
    none, summary = model.refit_on_feedback(log.filter("actual_result IS NULL"))
    assert none is None and rows(summary) == [(False, 0, None)]
