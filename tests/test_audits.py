"""Audits, paged histories, model comparisons and the dashboard refresh, on cases worked by hand."""

from __future__ import annotations

import json

import pytest
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.sql import functions as F

from helpers import at, raw_log
from screenloop.operators import audits, feedback, prepare
from screenloop.operators.canonical import canonicalize_log
from screenloop.plans import jobs, pipeline
from screenloop.schema import ENCOUNTER_SCHEMA, FLAGS
from screenloop.sources.tables import Workspace, read_table

AS_OF = "2025-07-07 00:00:00"


def _messages(spark, rows):
    return spark.createDataFrame(
        [(i, at(hours), body if isinstance(body, str) else json.dumps(body)) for i, hours, body in rows],
        "message_id long, received_at timestamp, body string",
    )


def _encounter(lab_no, film, label, fever=0):
    return (lab_no, "F", 30, 37.0, film, label, 0, 0, fever, *[0] * 7)


def test_encounter_audit(spark):
    rows = [
        _encounter("A", "Positive", 1),
        _encounter("A", "Positive", 1),  # repeats the first
        _encounter("B", " \tPOS +", None),
        _encounter("B", "negative", 0),  # same number, other row
        _encounter("C", "neg", 1, fever=None),
        _encounter("D", None, 0),
    ]
    got = {r["issue"]: (r["affected"], r["share"]) for r in audits.audit_encounters(spark.createDataFrame(rows, ENCOUNTER_SCHEMA)).collect()}
    counts = dict(
        repeated_row=1, reused_lab_no=2, missing_flag=1, missing_label=1, missing_label_positive_film=1, label_contradicts_film=1
    )
    assert got == {k: (n, pytest.approx(n / 6)) for k, n in counts.items()}
    empty = audits.audit_encounters(spark.createDataFrame([], ENCOUNTER_SCHEMA)).collect()
    assert len(empty) == 6 and all(r["affected"] == 0 and r["share"] is None for r in empty)


def test_audit_trail_marks_repeats_and_corrections(spark):
    log = canonicalize_log(raw_log(spark, [dict(id="p1", ts=at(5), cls=1, prob=0.8), dict(id="p2", ts=at(5), cls=0, prob=0.1)]))
    result = {"prediction_id": "p1", "actual_result": 1}
    messages = _messages(
        spark, [(1, 6, result), (1, 6, result), (2, 4, result), (3, 8, result | {"actual_result": 0}), (4, 7, {"prediction_id": "p9", "actual_result": 1})]
    )
    forms = spark.createDataFrame(
        [(9, at(6), "web", " p1 ", "0 - Negative")],
        "form_id long, submitted_at timestamp, source string, prediction_id string, result string",
    )
    rows = audits.prediction_audit_trail(log, messages, forms).orderBy("prediction_id", "entry").collect()
    got = [(r["prediction_id"], r["entry"], r["event"], r["source"], r["source_id"], r["value"], r["model_correct"]) for r in rows]
    assert got == [
        ("p1", 1, "predicted", "log", None, 1, None),
        ("p1", 2, "result", "api", 2, 1, True),
        ("p1", 3, "correction", "web", 9, 0, False),  # forms come before messages of the same time
        ("p1", 4, "correction", "api", 1, 1, True),
        ("p1", 5, "correction", "api", 3, 0, False),
        ("p2", 1, "predicted", "log", None, 0, None),
    ]


def test_feedback_answers_without_an_id(spark):
    log = canonicalize_log(raw_log(spark, [dict(id="p1", cls=1, prob=0.8), dict(id="message 3", cls=1, prob=0.8)]))
    messages = _messages(
        spark,
        [(1, 1, {"prediction_id": "p1", "actual_result": 0}), (2, 1, {"prediction_id": "p7", "actual_result": 0}),
         (3, 1, {"actual_result": 0}), (4, 1, {"prediction_id": "p1"}), (4, 1, {"prediction_id": "p1"})],
    )
    got = {r["message_id"]: tuple(r)[1:] for r in feedback.feedback_api_responses(log, messages).collect()}
    assert got == {
        1: (True, "Feedback recorded successfully", "p1", False, -1.0),
        2: (False, "Prediction ID not found", "p7", None, None),
        3: (False, "prediction_id is required", None, None, None),
        4: (False, "actual_result is required", "p1", None, None),
    }


@pytest.fixture(scope="module")
def training(spark, small):
    return prepare.clean_encounters(read_table(spark, small, "encounters")).cache()


def test_classifiers_are_ranked_and_the_best_is_saved(spark, training):
    ws = Workspace.create(spark, "test_compare")
    candidates = {"forest": RandomForestClassifier(numTrees=5, seed=1), "regression": LogisticRegression(maxIter=5)}
    rows = pipeline.compare_classifiers(training, ws, candidates).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == [1, 2] and {r["model_type"] for r in rows} == set(candidates)
    assert rows[0]["accuracy"] >= rows[1]["accuracy"] > 0.5
    assert {r["training_rows"] + r["test_rows"] for r in rows} == {training.count()}
    saved = type(pipeline.PipelineModel.load(ws.path("models", "best")).stages[-1]).__name__
    assert ("Forest" in saved) == (rows[0]["model_type"] == "forest")


def test_challenger_is_judged_on_new_results(spark, small, training):
    log = canonicalize_log(read_table(spark, small, "predictions")).cache()
    r = pipeline.champion_challenger_test(training, log, AS_OF, params={"maxIter": 5}).first()
    recent = log.filter(
        "predicted_case IS NOT NULL AND actual_result IS NOT NULL"
        " AND feedback_timestamp > '2025-06-07' AND feedback_timestamp <= '2025-07-07'"
    )
    assert r["held_out"] == recent.count() > 0
    assert r["serving_accuracy"] == pytest.approx(recent.filter("predicted_case = actual_result").count() / r["held_out"])
    gain = (r["challenger_only"] - r["serving_only"]) / r["held_out"]
    assert r["challenger_accuracy"] - r["serving_accuracy"] == pytest.approx(gain)
    none = pipeline.champion_challenger_test(training, log.limit(0), AS_OF, params={"maxIter": 1}).first()
    assert tuple(none) == (0, None, None, 0, 0, None)


def test_dashboard_refresh_replaces_its_tables(spark, small):
    ws = Workspace.create(spark, "test_dashboard")
    log = canonicalize_log(read_table(spark, small, "predictions"))
    history = read_table(spark, small, "model_performance")
    first = {r["panel"]: r["row_count"] for r in pipeline.refresh_dashboard(log, history, ws).collect()}
    assert {r["panel"]: r["row_count"] for r in pipeline.refresh_dashboard(log, history, ws).collect()} == first
    assert len(first) == 10 and first["symptom_frequency"] == 10 and first["prediction_summary"] == 1
    total = spark.table(ws.table("prediction_summary")).first()["total_predictions"]
    hourly = spark.table(ws.table("hourly_volume"))
    assert total == hourly.agg(F.sum(hourly.columns[-1])).first()[0] == log.count()


def test_preview_shows_rows_of_the_table(spark, small):
    table = read_table(spark, small, "encounters")
    rows = jobs.table_preview(spark, small)
    assert rows.count() == 10 and rows.columns == table.columns and rows.exceptAll(table).isEmpty()


def test_feature_table_keeps_flag_order(spark):
    rows = prepare.clean_encounters(spark.createDataFrame([_encounter("A", None, None, fever=1)], ENCOUNTER_SCHEMA))
    r = prepare.feature_table(rows).first()
    assert r["features"] == [float(f == "fever") for f in FLAGS] and r["Cases"] == 0
