"""Hand-worked cases: a six-row log whose every figure is known in advance."""

from __future__ import annotations

import pytest

from screenloop.operators import  reports
from screenloop.operators.canonical import canonicalize_log

from helpers import six_row_log


@pytest.fixture(scope="module")
def log(spark):
    return canonicalize_log(six_row_log(spark)).cache()


def test_prediction_summary_of_six_rows(log):
    r = reports.prediction_summary(log).first().asDict()
    assert r == dict(
        total_predictions=6, positive_predictions=3, negative_predictions=3, with_feedback=5, correct_predictions=2
    )


def test_service_stats_and_live_performance(log):
    s = reports.service_stats(log).first()
    assert s["positive_rate"] == pytest.approx(0.4)
    assert s["accuracy"] == pytest.approx(0.4)
    assert s["pending_feedback"] == 1
    live = reports.live_performance(log).first()
    assert live["mean_probability_pct"] == pytest.approx(47.5)
    assert live["accuracy_pct"] == pytest.approx(40.0)


def test_feedback_progress_of_six_rows(log):
    r = reports.feedback_progress(log).first()
    assert r["progress_pct"] == 10.0
    assert r["samples_until_retrain"] == 45
    assert r["progress_fraction"] == pytest.approx(0.1)


def test_limit_comes_before_status_filter(log):
    r = reports.history_kpis(log, cap=2).first()
    # The two newest rows are p6 (pending) and p5 (confirmed, wrong).
    assert (r["total"], r["pending"], r["accuracy_pct"], r["predicted_positive"]) == (2, 1, 0.0, 1)
    only_confirmed = reports.history_kpis(log, cap=2, pending=False).first()
    assert only_confirmed["total"] == 1


def test_confusion_views_agree(log):
    c = reports.confusion_counts(log).first()
    assert (c["true_positive"], c["true_negative"], c["false_positive"], c["false_negative"]) == (1, 1, 1, 2)
    x = {r["predicted"]: (r["actual_0"], r["actual_1"]) for r in reports.confusion_crosstab(log).collect()}
    assert x == {0: (1, 2), 1: (1, 1)}
    dist = {(r["kind"], r["value"]): (r["count"], r["share"]) for r in reports.outcome_distribution(log).collect()}
    assert dist[("predicted", 0)] == (3, pytest.approx(0.6))
    assert dist[("actual", 1)] == (3, pytest.approx(0.6))


def test_sixty_confirmed_rows_pass_the_target(spark):
    from helpers import raw_log, at

    rows = [dict(id=f"q{i}", ts=at(i), cls=1, prob=0.9, actual=1, fb_ts=at(i + 1)) for i in range(60)]
    r = reports.feedback_progress(canonicalize_log(raw_log(spark, rows))).first()
    assert (r["progress_pct"], r["progress_fraction"], r["samples_until_retrain"]) == (120.0, 1.0, -10)
