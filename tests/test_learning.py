"""The learning cycle end to end on the smallest tables: skip, fair comparison, promotion."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from screenloop.operators import model, prepare
from screenloop.operators.canonical import canonicalize_log
from screenloop.plans import pipeline
from screenloop.sources.tables import Workspace, read_table

AS_OF = "2025-07-07 00:00:00"


@pytest.fixture(scope="module")
def inputs(spark, small):
    training = prepare.clean_encounters(read_table(spark, small, "encounters")).cache()
    log = canonicalize_log(read_table(spark, small, "predictions")).cache()
    perf = read_table(spark, small, "model_performance")
    return training, log, perf


def test_cycle_skips_with_the_counts_in_the_reason(spark, inputs):
    training, log, perf = inputs
    r = pipeline.learning_cycle(training, log, perf, None, AS_OF, daily=10**6, total=10**6).first()
    assert r["status"] == "skipped"
    assert all(r[c] is None for c in r.asDict() if c not in ("status", "reason"))
    assert r["reason"].startswith("Insufficient feedback - Daily: ") and r["reason"].endswith("/1000000")


def test_fair_comparison_scores_both_models_on_the_same_rows(spark, inputs):
    training, log, _ = inputs
    champion = model.fit_classifier(training, params={"maxIter": 10})
    rows, challenger = pipeline.holdout_comparison(training, log, champion, AS_OF)
    got = {r["model"]: r for r in rows.collect()}
    assert set(got) == {"champion", "challenger"}
    assert got["champion"]["rows"] == got["challenger"]["rows"] > 0
    recent = log.filter(F.col("actual_result").isNotNull())
    assert got["champion"]["rows"] < recent.count()


def test_promotion_writes_model_and_history_only_when_updated(spark, inputs):
    training, log, perf = inputs
    ws = Workspace.create(spark, "test_cycle")
    low = perf.withColumn("accuracy", F.lit(0.0))
    r = pipeline.learning_cycle(training, log, low, ws, AS_OF).first()
    assert r["status"] == "updated" and r["model_version"] == "20250707_000000"
    assert spark.table(ws.table("model_performance")).count() == 1
    high = perf.withColumn("accuracy", F.lit(1.0))
    ws2 = Workspace.create(spark, "test_cycle")
    r2 = pipeline.learning_cycle(training, log, high, ws2, AS_OF).first()
    assert r2["status"] == "not_updated" and r2["reason"] == "insufficient_improvement"
    assert r2["accuracy_improvement"] == r2["new_accuracy"] - 1.0
    assert not spark.catalog.tableExists(ws2.table("model_performance"))


def test_recent_feedback_is_copied_without_sorting_the_log(spark, small, inputs, monkeypatch):
    """Copies of a prediction are dropped by hashing, which texts that the cycle doesn't need would prevent."""
    training, _, perf = inputs

    class Copied(Exception):
        pass

    def copy(rows, name):
        raise Copied(rows._jdf.queryExecution().executedPlan().toString())

    monkeypatch.setattr(pipeline, "written_aside", copy)
    log = canonicalize_log(read_table(spark, small, "predictions").filter("actual_result IS NOT NULL"))  # not cached
    with pytest.raises(Copied) as plan:
        pipeline.learning_cycle(training, log, perf, None, AS_OF)
    assert "HashAggregate" in str(plan.value) and "SortAggregate" not in str(plan.value)
