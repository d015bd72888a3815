"""Acceptance rules of the prediction and feedback services, case by case.

The request and message bodies below are made up for the tests."""

from __future__ import annotations

import json

import pytest

from screenloop.operators import intake
from screenloop.schema import FLAGS


def _requests(spark, bodies):
    import datetime as dt

    rows = [(i, dt.datetime(2025, 3, 14, 10, 15, 2), b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "request_id bigint, received_at timestamp, body string")


def _body(symptoms=None, patient="PT-1", drop=None, **override):
    s = {f: 0 for f in FLAGS}
    if symptoms:
        s.update(symptoms)
    for k in drop or []:
        s.pop(k)
    d = {"patient_id": patient, "symptoms": s}
    d.update(override)
    return json.dumps(d)


@pytest.mark.parametrize("value", ["0", "1", "true", "false", "1.0", "0.0", "1e0"])
def test_accepted_symptom_values(spark, value):
    body = _body().replace('"fever": 0', f'"fever": {value}')
    r = intake.validate_requests(_requests(spark, [body])).first()
    assert r["valid"] and r["errors"] == []
    parsed = intake.parse_requests(_requests(spark, [body])).first()
    assert parsed["fever"] == (1 if value in ("1", "true", "1.0", "1e0") else 0)


@pytest.mark.parametrize("value", ['2', '"1"', "null", "0.5", "[1]", "{}"])
def test_rejected_symptom_values(spark, value):
    body = _body().replace('"fever": 0', f'"fever": {value}')
    r = intake.validate_requests(_requests(spark, [body])).first()
    assert not r["valid"]
    assert r["errors"] == ["Invalid value for fever: must be 0 or 1"]


def test_missing_and_invalid_symptoms_listed_in_model_order(spark):
    body = _body(drop=["headache", "diarrhea"]).replace('"nausea": 0', '"nausea": 2')
    r = intake.validate_requests(_requests(spark, [body])).first()
    assert r["errors"] == [
        "Missing symptom: headache",
        "Invalid value for nausea: must be 0 or 1",
        "Missing symptom: diarrhea",
    ]


@pytest.mark.parametrize(
    "body, error",
    [
        ("{}", "No JSON data provided"),
        ("", "No JSON data provided"),
        ('{"patient_id": "PT-1", "symptoms": {', "No JSON data provided"),
        ("patient_id=PT-1", "No JSON data provided"),
        ('{"symptoms": {}}', "patient_id is required"),
        ('{"patient_id": "PT-1"}', "symptoms are required"),
    ],
)
def test_envelope_errors_come_first(spark, body, error):
    r = intake.validate_requests(_requests(spark, [body])).first()
    assert r["errors"] == [error]


def test_null_patient_id_is_present_but_null(spark):
    body = _body(patient=None, extra_key="ignored")
    parsed = intake.parse_requests(_requests(spark, [body])).first()
    assert parsed["patient_id"] is None
    d = intake.default_patient_ids(intake.parse_requests(_requests(spark, [body]))).first()
    assert d["patient_id"] == "PT-20250314-101502-0" and d["defaulted"]
    n = intake.default_patient_ids(intake.parse_requests(_requests(spark, [body])), "notebook").first()
    assert n["patient_id"] == "PATIENT_20250314101502_0"


def test_padded_patient_ids_are_kept(spark):
    body = _body(patient="  pt-7 ")
    d = intake.default_patient_ids(intake.parse_requests(_requests(spark, [body]))).first()
    assert d["patient_id"] == "  pt-7 " and not d["defaulted"]


def test_require_symptoms(spark):
    bodies = [_body(), _body({"fever": 1, "nausea": 1})]
    rows = intake.require_symptoms(intake.parse_requests(_requests(spark, bodies))).orderBy("request_id").collect()
    assert [(r["symptom_count"], r["accepted"]) for r in rows] == [(0, False), (2, True)]


def _messages(spark, bodies):
    import datetime as dt

    rows = [(i, dt.datetime(2025, 3, 14), b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "message_id bigint, received_at timestamp, body string")


@pytest.mark.parametrize(
    "body, error, result",
    [
        ('{"prediction_id": "a", "actual_result": 1}', None, 1),
        ('{"prediction_id": "a", "actual_result": false}', None, 0),
        ('{"prediction_id": "a", "actual_result": 0.0}', None, 0),
        ('{"prediction_id": "a", "actual_result": 2}', "actual_result must be 0 or 1", None),
        ('{"prediction_id": "a", "actual_result": "1"}', "actual_result must be 0 or 1", None),
        ('{"prediction_id": "a", "actual_result": null}', "actual_result must be 0 or 1", None),
        ('{"prediction_id": "a"}', "actual_result is required", None),
        ('{"actual_result": 1}', "prediction_id is required", None),
        ("{}", "No JSON data provided", None),
        ("", "No JSON data provided", None),
        ("prediction_id=a&actual_result=1", "No JSON data provided", None),
    ],
)
def test_feedback_validation(spark, body, error, result):
    r = intake.validate_feedback(_messages(spark, [body])).first()
    assert r["error"] == error
    assert r["actual_result"] == result


def test_feedback_keeps_id_as_given(spark):
    r = intake.validate_feedback(_messages(spark, ['{"prediction_id": " A1 ", "actual_result": 1}'])).first()
    assert r["prediction_id"] == " A1 "


def test_result_forms(spark):
    import datetime as dt

    rows = [
        (1, dt.datetime(2025, 1, 1), "widget", " p1 ", "1 - Positive"),
        (2, dt.datetime(2025, 1, 1), "web", "p2", "Negative (0)"),
        (3, dt.datetime(2025, 1, 1), "widget", "Select", "0 - Negative"),
        (4, dt.datetime(2025, 1, 1), "web", "   ", "Positive (1)"),
        (5, dt.datetime(2025, 1, 1), "web", "p5", ""),
        (6, dt.datetime(2025, 1, 1), "widget", "p6", "Select"),
    ]
    forms = spark.createDataFrame(rows, "form_id bigint, submitted_at timestamp, source string, prediction_id string, result string")
    got = {r["form_id"]: (r["prediction_id"], r["actual_result"], r["status"]) for r in intake.parse_result_forms(forms).collect()}
    assert got == {
        1: ("p1", 1, "accepted"),
        2: ("p2", 0, "accepted"),
        3: ("Select", 0, "missing_id"),
        4: ("", 1, "missing_id"),
        5: ("p5", None, "missing_result"),
        6: ("p6", None, "missing_result"),
    }
