"""Replay of the daily learning cycle over every day of the log.

Shows what the cycle's thresholds would have done: when it would have retrained, which models it would
have promoted, and how well those would have answered the cases that came after them.

The log is read once, into counts per result day, symptom pattern and class. Any day's training set is
a sum of such counts, so the replay costs the same however many predictions a day has.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from screenloop.functions.exprs import unit_draw, version_from_ts
from screenloop.operators.metrics import latest_performance
from screenloop.operators.pattern_trees import boosted_margins, pattern_number
from screenloop.schema import (
    DAILY_THRESHOLD,
    FLAGS,
    LABEL,
    MIN_ACCURACY_GAIN,
    RETRAIN_WINDOW_DAYS,
    SPLIT_SEED,
    TEST_SIZE,
    TOTAL_THRESHOLD,
)
from screenloop.sources.tables import written_aside


def pattern_counts(rows: DataFrame, label: str, key: Column, by: tuple[str, ...] = ()) -> DataFrame:
    """Rows per pattern and class (0 or 1), and how many of them a model is fitted on.

    A seeded draw by ``key`` leaves the validation share out of the fit, as well as rows with a
    missing flag."""
    whole = reduce(and_, (F.col(flag).isNotNull() for flag in FLAGS))
    fitted = whole & (unit_draw(key, SPLIT_SEED, "validation") >= TEST_SIZE)
    return (
        rows.filter(F.col(label).isin(0, 1))
        .groupBy(*by, pattern_number().alias("pattern"), F.col(label).cast("int").alias("class"))
        .agg(F.count("*").alias("rows"), F.count_if(fitted).alias("fitted"))
    )


def _grid(counts: pd.DataFrame, column: str) -> np.ndarray:
    """Counts as an array by class and pattern."""
    grid = np.zeros((2, 1 << len(FLAGS)))
    grid[counts["class"], counts["pattern"]] = counts[column]
    return grid


def _triggers(counts: DataFrame, daily: int, total: int, days: int) -> DataFrame:
    """Every day from the first result to the last, with the retraining decision at its end."""
    per_day = counts.groupBy("day").agg(F.sum("rows").alias("results"))
    calendar = per_day.agg(F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day"))
    so_far = Window.partitionBy(F.lit(0)).orderBy("day")  # one row per day
    results = calendar.join(per_day, "day", "left").withColumn("results", F.coalesce("results", F.lit(0)))
    decision = (
        F.when(F.sum("results").over(so_far.rowsBetween(1 - days, 0)) == 0, "skipped")
        .when(F.col("results") >= daily, "fast_track")
        .when(F.sum("results").over(so_far) >= total, "standard")
        .otherwise("skipped")
    )
    return results.withColumn("trigger", decision)


def _challengers(counts: DataFrame, triggers: DataFrame, training: DataFrame, days: int, params: dict | None) -> DataFrame:
    """One model per day that retrains: its answer to every pattern, and its metrics on recent results."""
    original = _grid(training.toPandas(), "fitted")  # at most one row per pattern and class

    def fit(key: tuple, recent: pd.DataFrame) -> pd.DataFrame:
        fitted = original + _grid(recent, "fitted")
        answers = boosted_margins(fitted, params) > 0
        (true_no, false_yes), (false_no, true_yes) = ((c[~answers].sum(), c[answers].sum()) for c in _grid(recent, "rows"))
        n, wrong = recent["rows"].sum(), false_yes + false_no
        f1 = 2 * true_yes / (2 * true_yes + wrong) if true_yes else 0.0
        row = (key[0], int(fitted.sum()), int(n), (true_no + true_yes) / n, f1, answers.astype(int).tolist())
        return pd.DataFrame([row], columns=["day", "training_rows", "feedback_rows", "new_accuracy", "new_f1", "answers"])

    runs = triggers.filter("trigger <> 'skipped'").select("day")
    counted_on = F.explode(F.sequence("day", F.date_add("day", days - 1)))
    windows = counts.select(counted_on.alias("day"), "pattern", "class", "rows", "fitted").join(runs, "day")
    # The counts are few but each day's fit takes a while: a fixed number of tasks keeps them from being merged.
    tasks = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    windows = windows.repartition(tasks, "day").groupBy("day", "pattern", "class").agg(F.sum("rows").alias("rows"), F.sum("fitted").alias("fitted"))
    return windows.groupBy("day").applyInPandas(
        fit, "day date, training_rows long, feedback_rows long, new_accuracy double, new_f1 double, answers array<int>"
    )


def backtest_learning_cycles(
    training: DataFrame,
    log: DataFrame,
    perf: DataFrame,
    daily: int = DAILY_THRESHOLD,
    total: int = TOTAL_THRESHOLD,
    days: int = RETRAIN_WINDOW_DAYS,
    min_gain: float = MIN_ACCURACY_GAIN,
    params: dict | None = None,
) -> DataFrame:
    """Run the learning cycle at the end of every day from the first lab result to the last.

    Each run sees the results of the last ``days`` whole days and decides as ``learning_cycle`` does.
    The replay starts from the newest row of ``perf`` before the first run (accuracy 0 if there is none); from
    then on a challenger is compared with the model that the replay promoted last.

    One row per day: ``day``, its ``results``, ``trigger``, ``status``, the challenger's size and metrics (NULL
    if skipped), ``current_accuracy``, ``accuracy_improvement`` and ``model_version`` if promoted. Then the
    model in service during the day: ``serving_version`` and ``serving_accuracy``, the share of
    the day's results that it would have predicted. Both are NULL before the first promotion."""
    spark = log.sparkSession
    confirmed = log.filter(F.col("actual_result").isNotNull() & F.col("feedback_timestamp").isNotNull())
    by_day = confirmed.withColumn("day", F.to_date("feedback_timestamp"))
    counts = written_aside(pattern_counts(by_day, "actual_result", F.col("prediction_id"), ("day",)), "daily-patterns")
    triggers = written_aside(_triggers(counts, daily, total, days), "triggers")
    encounter = F.xxhash64(*(F.col(f"`{c}`") for c in training.columns))
    models = written_aside(
        _challengers(counts, triggers, pattern_counts(training, LABEL, encounter), days, params), "challengers"
    )

    runs = triggers.join(models.drop("answers"), "day", "left").select("day", "new_accuracy").orderBy("day").collect()
    decided = spark.createDataFrame(
        _promotions(runs, perf, min_gain), "day date, current_accuracy double, promoted boolean, serving_day date"
    )
    serving = decided.select("day", "serving_day").join(models.select(F.col("day").alias("serving_day"), "answers"), "serving_day")
    right = F.get("answers", F.col("pattern")) == F.col("class")
    served = counts.join(serving, "day").groupBy("day").agg(
        (F.sum(F.when(right, F.col("rows")).otherwise(0)) / F.sum("rows")).alias("serving_accuracy")
    )

    def version(day: str) -> Column:
        return version_from_ts(F.date_add(day, 1).cast("timestamp"))

    rows = triggers.join(models.drop("answers"), "day", "left").join(decided, "day").join(served, "day", "left")
    return rows.select(
        "day",
        "results",
        "trigger",
        F.when(F.col("trigger") == "skipped", "skipped").when(F.col("promoted"), "updated").otherwise("not_updated").alias("status"),
        "training_rows",
        "feedback_rows",
        "new_accuracy",
        "new_f1",
        "current_accuracy",
        (F.col("new_accuracy") - F.col("current_accuracy")).alias("accuracy_improvement"),
        F.when(F.col("promoted"), version("day")).alias("model_version"),
        version("serving_day").alias("serving_version"),
        "serving_accuracy",
    )


def _promotions(runs: list, perf: DataFrame, min_gain: float) -> list[tuple]:
    """Carry the promoted model from day to day; each decision depends on the one before.

    ``runs`` has one row per day, whatever the size of the log."""
    if not runs:
        return []
    first_run = dt.datetime.combine(runs[0]["day"] + dt.timedelta(days=1), dt.time())
    known = latest_performance(perf.filter(F.col("metric_timestamp") < F.lit(first_run.isoformat(sep=" ")).cast("timestamp"))).first()
    current, serving, decided = float(known["accuracy"] or 0) if known else 0.0, None, []
    for run in runs:
        new = run["new_accuracy"]
        promoted = new is not None and new - current >= min_gain
        decided.append((run["day"], None if new is None else current, promoted, serving))
        if promoted:
            current, serving = new, run["day"]
    return decided
