"""Matching lab results to predictions: latest wins, ties, replays and unknown ids.

The message bodies below are made up for the tests."""

from __future__ import annotations

from screenloop.operators import feedback
from screenloop.operators.canonical import canonicalize_log

from helpers import at, raw_log


def _msgs(spark, rows):
    return spark.createDataFrame(rows, "message_id bigint, received_at timestamp, body string")


def _forms(spark, rows):
    return spark.createDataFrame(
        rows, "form_id bigint, submitted_at timestamp, source string, prediction_id string, result string"
    )


def _body(pid, result):
    return f'{{"prediction_id": "{pid}", "actual_result": {result}}}'


def test_latest_result_wins_and_ties_follow_source_order(spark):
    log = canonicalize_log(
        raw_log(
            spark,
            [
                dict(id="a", ts=at(0), cls=1, prob=0.9),
                dict(id="b", ts=at(0), cls=0, prob=0.1, actual=1, fb_ts=at(10)),
                dict(id="c", ts=at(0), cls=1, prob=0.8),
                dict(id="d", ts=at(0), cls=0, prob=0.2),
                dict(id="e", ts=at(0), cls=1, prob=0.7, actual=1, fb_ts=at(5)),
            ],
        )
    )
    messages = _msgs(
        spark,
        [
            (1, at(1), _body("a", 1)),
            (2, at(3), _body("a", 0)),  # correction, later: wins
            (3, at(10), _body("b", 0)),  # same time as the stored result: stored wins
            (4, at(2), _body("c", 1)),
            (5, at(2), _body("d", 1)),
            (6, at(2), _body("d", 0)),  # same time, greater id wins
            (7, at(1), _body("A", 1)),  # case differs: unknown
            (8, at(4), _body("e", 0)),  # earlier than the stored result: stored wins
        ],
    )
    forms = _forms(spark, [(1, at(2), "web", " c ", "Negative (0)")])  # same time as message 4: message wins
    out = {r["prediction_id"]: r for r in feedback.apply_lab_results(log, messages, forms).collect()}
    assert (out["a"]["actual_result"], out["a"]["feedback_timestamp"], out["a"]["model_correct"]) == (0, at(3), False)
    assert (out["b"]["actual_result"], out["b"]["model_correct"]) == (1, False)
    assert out["c"]["actual_result"] == 1
    assert out["d"]["actual_result"] == 0
    assert out["e"]["actual_result"] == 1 and out["e"]["feedback_timestamp"] == at(5)
    unknown = feedback.unknown_feedback(log, messages).collect()
    assert [(r["message_id"], r["error"]) for r in unknown] == [(7, "Prediction ID not found")]


def test_replaying_results_changes_nothing(spark):
    log = canonicalize_log(raw_log(spark, [dict(id="a", ts=at(0), cls=1, prob=0.9)]))
    messages = _msgs(spark, [(1, at(1), _body("a", 1)), (1, at(1), _body("a", 1))])
    once = feedback.apply_lab_results(log, messages)
    twice = feedback.apply_lab_results(once, messages)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_receipts_and_api_responses(spark):
    log = canonicalize_log(raw_log(spark, [dict(id="a", ts=at(0), cls=1, prob=0.9), dict(id="b", ts=at(0), cls=0, prob=0.1)]))
    messages = _msgs(
        spark,
        [(1, at(1), _body("a", 1)), (2, at(1), _body("b", 1)), (3, at(1), _body("zz", 0)), (4, at(1), "{}"),
         (4, at(1), "{}")],
    )
    receipts = {r["message_id"]: (r["model_correct"], r["reward"]) for r in feedback.feedback_receipts(log, messages).collect()}
    assert receipts == {1: (True, 1.0), 2: (False, -1.0)}
    api = {r["message_id"]: (r["success"], r["message"], r["reward"]) for r in feedback.feedback_api_responses(log, messages).collect()}
    assert api == {
        1: (True, "Feedback recorded successfully", 1.0),
        2: (True, "Feedback recorded successfully", -1.0),
        3: (False, "Prediction ID not found", None),
        4: (False, "No JSON data provided", None),
    }


def test_copies_in_the_log_collapse(spark):
    rows = [dict(id="a", ts=at(0), cls=1, prob=0.9)] * 3 + [dict(id="b", ts=at(1), pred=0, conf=0.8)]
    log = canonicalize_log(raw_log(spark, rows))
    got = {r["prediction_id"]: r for r in log.collect()}
    assert len(got) == 2
    assert got["b"]["predicted_case"] == 0
    assert abs(got["b"]["prediction_probability"] - 0.2) < 1e-12
    assert abs(got["b"]["confidence"] - 0.8) < 1e-12
    assert got["a"]["confidence"] == 0.9


def test_dialect_b_positive_and_missing_class(spark):
    rows = [
        dict(id="p", ts=at(0), pred=1, conf=0.7, actual=1, fb_ts=at(2)),
        dict(id="n", ts=at(0), cls=None, prob=None),
    ]
    got = {r["prediction_id"]: r for r in canonicalize_log(raw_log(spark, rows)).collect()}
    assert got["p"]["prediction_probability"] == 0.7 and got["p"]["model_correct"] is True
    assert got["n"]["predicted_case"] is None and got["n"]["confidence"] is None and got["n"]["model_correct"] is None
