"""Replay of the learning cycle, and its pattern trees against MLlib's."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from screenloop.operators.model import fit_classifier, score
from screenloop.operators.pattern_trees import boosted_margins, pattern_number
from screenloop.plans.backtest import backtest_learning_cycles
from screenloop.schema import FLAGS, LABEL

FLAG_COLUMNS = ", ".join(f"{f} int" for f in FLAGS)


def flags(number: int) -> tuple[int, ...]:
    return tuple(number >> i & 1 for i in range(len(FLAGS)))


@pytest.mark.parametrize("params", [{"maxIter": 1, "maxDepth": 3}, {"maxIter": 12, "maxDepth": 5}])
def test_same_probabilities_as_mllib(spark, params):
    rng = np.random.default_rng(3)
    numbers = rng.integers(0, 1 << len(FLAGS), 3000)
    chance = 1 / (1 + np.exp(2 - np.array([flags(n) for n in numbers]) @ np.linspace(0.1, 1.3, len(FLAGS))))
    classes = (rng.random(3000) < chance).astype(int)
    counts = np.zeros((2, 1 << len(FLAGS)))
    np.add.at(counts, (classes, numbers), 1)
    own = 1 / (1 + np.exp(-2 * boosted_margins(counts, params)))
    rows = spark.createDataFrame([(*flags(int(n)), int(y)) for n, y in zip(numbers, classes)], f"{FLAG_COLUMNS}, {LABEL} int")
    scored = score(fit_classifier(rows, params=params), rows.select(*FLAGS, pattern_number().alias("n")), keep=["n"])
    for r in scored.distinct().collect():
        assert r["probability_positive"] == pytest.approx(own[r["n"]], abs=1e-9)


def test_no_rows_and_one_class():
    none = np.zeros((2, 8))
    assert (boosted_margins(none) == 0).all()
    none[1, 3] = 5
    assert (boosted_margins(none) > 0).all()


def confirmed(spark, days: list[tuple[str, int, int]]):
    """Results by day: (day, number of rows, 1 if the first flag means class 1 and 0 if it means class 0)."""
    rows = [
        (f"{day}-{i}", *flags(i % 2), i % 2 if same else 1 - i % 2, dt.datetime.fromisoformat(f"{day} 12:00:00"))
        for day, n, same in days
        for i in range(n)
    ]
    rows.append(("pending", *flags(1), None, None))
    return spark.createDataFrame(rows, f"prediction_id string, {FLAG_COLUMNS}, actual_result int, feedback_timestamp timestamp")


def test_promotes_carries_the_model_and_skips(spark):
    log = confirmed(spark, [("2025-01-01", 10, 1), ("2025-01-02", 30, 1), ("2025-01-04", 40, 0)])
    training = spark.createDataFrame([(*flags(0), 0), (*flags(1), 1)], f"{FLAG_COLUMNS}, {LABEL} int")
    history = [("2024-12-01 00:00:00", "old", 0.5), ("2025-01-03 00:00:00", "later", 1.0)]
    perf = spark.createDataFrame(history, "metric_timestamp string, model_version string, accuracy double")
    perf = perf.withColumn("metric_timestamp", F.col("metric_timestamp").cast("timestamp"))
    rows = backtest_learning_cycles(training, log, perf, daily=25, total=50, params={"maxIter": 3}).orderBy("day").collect()
    assert [str(r["day"]) for r in rows] == ["2025-01-01", "2025-01-02", "2025-01-03", "2025-01-04"]
    assert [r["results"] for r in rows] == [10, 30, 0, 40]
    assert [r["trigger"] for r in rows] == ["skipped", "fast_track", "skipped", "fast_track"]
    assert [r["status"] for r in rows] == ["skipped", "updated", "skipped", "not_updated"]
    assert [r["new_accuracy"] for r in rows][:3] == [None, 1.0, None]
    assert [r["current_accuracy"] for r in rows] == [None, 0.5, None, 1.0]
    assert [r["model_version"] for r in rows] == [None, "20250103_000000", None, None]
    assert [r["feedback_rows"] for r in rows] == [None, 40, None, 80]
    # The model promoted on the second day is in service afterwards; on the last day all it learned is wrong.
    assert [r["serving_version"] for r in rows] == [None, None, "20250103_000000", "20250103_000000"]
    assert [r["serving_accuracy"] for r in rows] == [None, None, None, 0.0]


def test_results_leave_the_window(spark):
    log = confirmed(spark, [("2025-01-01", 60, 1), ("2025-01-05", 1, 1)])
    training = confirmed(spark, []).filter("actual_result = 1").withColumn(LABEL, F.lit(1))
    perf = spark.createDataFrame([], "metric_timestamp timestamp, model_version string, accuracy double, f1_score double")
    rows = backtest_learning_cycles(training, log, perf, days=2, params={"maxIter": 2}).orderBy("day").collect()
    assert [r["trigger"] for r in rows] == ["fast_track", "standard", "skipped", "skipped", "standard"]
    assert [r["feedback_rows"] for r in rows] == [60, 60, None, None, 1]


def test_log_without_results(spark):
    log = confirmed(spark, [])
    training = spark.createDataFrame([(*flags(0), 0)], f"{FLAG_COLUMNS}, {LABEL} int")
    perf = spark.createDataFrame([], "metric_timestamp timestamp, model_version string, accuracy double")
    assert backtest_learning_cycles(training, log, perf).count() == 0
