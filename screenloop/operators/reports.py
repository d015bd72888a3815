"""Dashboard and service reports over the canonical log.

Each report is one aggregate plan: conditional counts in a single pass (no repeated actions,
no per-symptom scans), partial aggregation before the shuffle, and only the small grouped
result is ever ordered or numbered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from screenloop.functions.exprs import count_if, gauge_band, pct2, ratio, timestamp_lit, within
from screenloop.operators.canonical import newest
from screenloop.operators.filters import filter_status
from screenloop.schema import DISPLAY_LABELS, FLAGS, SQL_LABELS



def _confirmed():
    return F.col("actual_result").isNotNull()


def _class():
    return F.col("predicted_case")


def _actual():
    return F.col("actual_result")


def _correct():
    return F.col("model_correct")


def prediction_summary(log: DataFrame) -> DataFrame:
    """Totals over the whole log: predictions, predicted positives and negatives, confirmed
    results and correct predictions. An empty log gives one row of zeros."""
    return log.agg(
        F.count(F.lit(1)).alias("total_predictions"),
        count_if(_class() == 1).alias("positive_predictions"),
        count_if(_class() == 0).alias("negative_predictions"),
        count_if(_confirmed()).alias("with_feedback"),
        count_if(_correct()).alias("correct_predictions"),
    )


def daily_accuracy(log: DataFrame, days: int = 30) -> DataFrame:
    """Accuracy of confirmed rows per prediction date, for the latest ``days`` dates that
    have any. Percentages are rounded half away from zero to two places."""
    per_day = (
        log.filter(_confirmed())
        .groupBy(F.to_date("prediction_timestamp").alias("date"))
        .agg(F.count(F.lit(1)).alias("total"), count_if(_correct()).alias("correct"))
    )
    return (
        per_day.orderBy(F.col("date").desc())
        .limit(days)
        .select("date", "total", "correct", pct2(F.col("correct"), F.col("total")).alias("accuracy_pct"))
    )


def feedback_progress(log: DataFrame, target: int = 50) -> DataFrame:
    """Progress of confirmed results toward the retraining target."""
    n = log.agg(count_if(_confirmed()).alias("feedback_count"))
    t = F.lit(target)
    return n.select(
        "feedback_count",
        t.cast("int").alias("target"),
        pct2(F.col("feedback_count"), t).alias("progress_pct"),
        F.least(F.lit(1.0), F.col("feedback_count") / float(target)).alias("progress_fraction"),
        (t.cast("long") - F.col("feedback_count")).alias("samples_until_retrain"),
    )


def _unpivot_flags(agg_row: DataFrame, labels: dict[str, str], value: str) -> DataFrame:
    """Turn one row with a column per flag into one row per flag (label, value)."""
    pairs = ", ".join(f"'{labels[f]}', `{f}`" for f in FLAGS)
    return agg_row.selectExpr(f"stack({len(FLAGS)}, {pairs}) as (symptom, {value})")


def symptom_frequency(log: DataFrame) -> DataFrame:
    """How often each symptom was reported over the whole log, most frequent first.

    One scan with ten conditional counts, then an unpivot of that single row."""
    counts = log.agg(*[count_if(F.col(f) == 1).alias(f) for f in FLAGS])
    rows = _unpivot_flags(counts, SQL_LABELS, "count")
    w = Window.orderBy(F.col("count").desc(), F.col("symptom").asc())
    return rows.select(F.row_number().over(w).cast("int").alias("rank"), "symptom", "count")


def hourly_volume(log: DataFrame) -> DataFrame:
    """Predictions per hour of day (UTC); empty hours are absent."""
    return (
        log.groupBy(F.hour("prediction_timestamp").cast("int").alias("hour"))
        .agg(F.count(F.lit(1)).alias("prediction_count"))
    )


def version_accuracy(log: DataFrame) -> DataFrame:
    """Accuracy of confirmed rows per model version, as a percentage to two places."""
    g = log.filter(_confirmed()).groupBy("model_version").agg(
        F.count(F.lit(1)).alias("predictions"), count_if(_correct()).alias("correct")
    )
    return g.select(
        "model_version", "predictions", "correct", pct2(F.col("correct"), F.col("predictions")).alias("accuracy")
    )


def confusion_counts(log: DataFrame) -> DataFrame:
    """The four confusion cells over all confirmed rows, class 1 positive."""
    c = log.filter(_confirmed())
    return c.agg(
        count_if((_class() == 1) & (_actual() == 1)).alias("true_positive"),
        count_if((_class() == 0) & (_actual() == 0)).alias("true_negative"),
        count_if((_class() == 1) & (_actual() == 0)).alias("false_positive"),
        count_if((_class() == 0) & (_actual() == 1)).alias("false_negative"),
    )


def _kept(log: DataFrame, cap: int | None) -> DataFrame:
    return newest(log, cap).filter(_confirmed())


def confusion_crosstab(log: DataFrame, cap: int | None = 1000) -> DataFrame:
    """Predicted-by-actual counts over the confirmed rows among the newest ``cap``.

    Always two rows (predicted 0 and 1), empty cells 0."""
    cells = _kept(log, cap).agg(
        count_if((_class() == 0) & (_actual() == 0)).alias("c00"),
        count_if((_class() == 0) & (_actual() == 1)).alias("c01"),
        count_if((_class() == 1) & (_actual() == 0)).alias("c10"),
        count_if((_class() == 1) & (_actual() == 1)).alias("c11"),
    )
    return cells.selectExpr(
        "stack(2, 0, c00, c01, 1, c10, c11) as (predicted, actual_0, actual_1)"
    ).select(F.col("predicted").cast("int"), "actual_0", "actual_1")


def outcome_distribution(log: DataFrame, cap: int | None = 1000) -> DataFrame:
    """Count and share of each predicted class and each lab result among the kept rows of
    ``confusion_crosstab``. Rows are labelled by class value, never by frequency order."""
    kept = _kept(log, cap)
    total = kept.agg(F.count(F.lit(1)).alias("kept"))
    long = kept.select(
        F.explode(
            F.array(
                F.struct(F.lit("predicted").alias("kind"), _class().alias("value")),
                F.struct(F.lit("actual").alias("kind"), _actual().alias("value")),
            )
        ).alias("o")
    ).select("o.kind", "o.value")
    counts = long.filter(F.col("value").isNotNull()).groupBy("kind", "value").agg(
        F.count(F.lit(1)).alias("count")
    )
    # ``total`` is a single row, so broadcasting it is bounded by construction.
    return counts.crossJoin(F.broadcast(total)).select(
        "kind",
        F.col("value").cast("int"),
        "count",
        ratio(F.col("count"), F.col("kept")).alias("share"),
    )


def symptom_prevalence(log: DataFrame, cap: int | None = 1000) -> DataFrame:
    """Percentage of lab-positive rows showing each symptom among the newest ``cap``,
    least common first. No lab-positive rows gives no rows."""
    pos = newest(log, cap).filter(_actual() == 1)
    agg = pos.agg(
        F.count(F.lit(1)).alias("_n"), *[count_if(F.col(f) == 1).alias(f) for f in FLAGS]
    ).filter(F.col("_n") > 0)
    pairs = ", ".join(f"'{DISPLAY_LABELS[f]}', 100.0D * `{f}` / _n" for f in FLAGS)
    rows = agg.selectExpr(f"stack({len(FLAGS)}, {pairs}) as (symptom, percentage)")
    w = Window.orderBy(F.col("percentage").asc(), F.col("symptom").asc())
    return rows.select(
        F.row_number().over(w).cast("int").alias("rank"), "symptom", F.col("percentage").cast("double")
    )


def history_kpis(
    log: DataFrame, cap: int | None = 50, pending: bool = True, confirmed: bool = True
) -> DataFrame:
    """Headline figures of the newest ``cap`` rows after the status filter (limit first)."""
    kept = filter_status(newest(log, cap), pending, confirmed)
    return kept.agg(
        F.count(F.lit(1)).alias("total"),
        count_if(_actual().isNull()).alias("pending"),
        (100.0 * ratio(count_if(_correct()), F.count(_correct()))).alias("accuracy_pct"),
        count_if(_class() == 1).alias("predicted_positive"),
    )


def live_performance(log: DataFrame, cap: int | None = 1000) -> DataFrame:
    """Live accuracy, feedback counts and mean P(positive) over the confirmed newest rows."""
    kept = _kept(log, cap)
    return kept.agg(
        F.count(F.lit(1)).alias("feedback_count"),
        count_if(_correct()).alias("correct_count"),
        (100.0 * ratio(count_if(_correct()), F.count(F.lit(1)))).alias("accuracy_pct"),
        (100.0 * F.avg("prediction_probability")).alias("mean_probability_pct"),
    )


def service_stats(log: DataFrame) -> DataFrame:
    """Service totals; accuracy and positive rate (predicted class) over confirmed rows."""
    a = log.agg(
        F.count(F.lit(1)).alias("total_predictions"),
        count_if(_actual().isNull()).alias("pending_feedback"),
        count_if(_confirmed()).alias("confirmed_predictions"),
        count_if(_confirmed() & _correct()).alias("_correct"),
        count_if(_confirmed() & (_class() == 1)).alias("_positive"),
    )
    return a.select(
        "total_predictions",
        "pending_feedback",
        "confirmed_predictions",
        ratio(F.col("_correct"), F.col("confirmed_predictions")).alias("accuracy"),
        ratio(F.col("_positive"), F.col("confirmed_predictions")).alias("positive_rate"),
    )


def feedback_status(log: DataFrame, cap: int | None = None) -> DataFrame:
    """Totals of confirmed, pending and correct rows and the feedback rate."""
    a = newest(log, cap).agg(
        F.count(F.lit(1)).alias("total"),
        count_if(_confirmed()).alias("confirmed"),
        count_if(_actual().isNull()).alias("pending"),
        count_if(_correct()).alias("correct"),
    )
    return a.withColumn("feedback_rate", ratio(F.col("confirmed"), F.col("total")))


def daily_feedback(log: DataFrame, as_of: str, days: int = 7) -> DataFrame:
    """Results received per day, from midnight ``days`` days before ``as_of``'s date up to
    ``as_of`` inclusive."""
    end = timestamp_lit(as_of)
    start = F.date_sub(F.to_date(end), days).cast("timestamp")
    fb = F.col("feedback_timestamp")
    return (
        log.filter(_confirmed() & within(fb, start, end))
        .groupBy(F.to_date(fb).alias("date"))
        .agg(F.count(F.lit(1)).alias("feedback_count"))
    )


def accuracy_alerts(log: DataFrame, by: str = "model_version") -> DataFrame:
    """Accuracy band and alert flags per group: green above 85%, yellow 70-85%, red below
    70%; low accuracy below 80%; feedback ready at 50 confirmed rows."""
    g = log.filter(_confirmed()).groupBy(by).agg(
        F.count(F.lit(1)).alias("confirmed"), count_if(_correct()).alias("correct")
    )
    acc = ratio(F.col("correct"), F.col("confirmed"))
    return g.select(
        by,
        "confirmed",
        "correct",
        acc.alias("accuracy"),
        F.when(acc > 0.85, "green").when(acc >= 0.70, "yellow").otherwise("red").alias("band"),
        (acc < 0.80).alias("low_accuracy"),
        (F.col("confirmed") >= 50).alias("feedback_ready"),
    )


def risk_band_calibration(log: DataFrame) -> DataFrame:
    """Per probability gauge band: predictions, confirmed rows, observed positive rate among
    them and mean P(positive) over the band."""
    p = F.col("prediction_probability")
    g = (
        log.filter(p.isNotNull())
        .groupBy(gauge_band(p).alias("band"))
        .agg(
            F.count(F.lit(1)).alias("predictions"),
            count_if(_confirmed()).alias("confirmed"),
            count_if(_actual() == 1).alias("_positive"),
            F.avg(p).alias("mean_probability"),
        )
    )
    return g.select(
        "band",
        "predictions",
        "confirmed",
        ratio(F.col("_positive"), F.col("confirmed")).alias("observed_positive_rate"),
        "mean_probability",
    )


def pending_backlog_aging(log: DataFrame, as_of: str) -> DataFrame:
    """Pending predictions per model version and waiting-time bucket, with the oldest time."""
    end = timestamp_lit(as_of)
    ts = F.col("prediction_timestamp")
    hours = (F.unix_micros(end) - F.unix_micros(ts)) / 3.6e9
    bucket = (
        F.when(hours < 24, "0-1d").when(hours < 72, "1-3d").when(hours < 168, "3-7d").otherwise("7d+")
    )
    return (
        log.filter(_actual().isNull() & (ts <= end))
        .groupBy("model_version", bucket.alias("bucket"))
        .agg(F.count(F.lit(1)).alias("pending"), F.min(ts).alias("oldest"))
    )


def feedback_latency_quantiles(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of hours from prediction to lab result per model version.

    Uses the mergeable percentile sketch, so each version's quantiles are built from partial
    sketches without gathering its rows; results earlier than the prediction are left out."""
    ts, fb = F.col("prediction_timestamp"), F.col("feedback_timestamp")
    latency = (F.unix_micros(fb) - F.unix_micros(ts)) / 3.6e9
    g = (
        log.filter(_confirmed() & (fb >= ts))
        .groupBy("model_version")
        .agg(
            F.count(F.lit(1)).alias("confirmed"),
            F.percentile_approx(latency, [0.5, 0.9, 0.99], accuracy).alias("q"),
        )
    )
    return g.select(
        "model_version",
        "confirmed",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def pattern_calibration(log: DataFrame) -> DataFrame:
    """Per symptom pattern (the ten flags): predictions, mean P(positive), confirmed rows and
    the observed share of lab-positive results among them. ``calibration_gap`` compares both on
    the confirmed rows only.

    The classifier scores patterns, so this shows where its probabilities drift from the lab
    results. At most 2^10 groups, so the partial aggregate leaves almost nothing to shuffle."""
    p = F.col("prediction_probability")
    g = log.groupBy(*FLAGS).agg(
        F.count(F.lit(1)).alias("predictions"),
        F.avg(p).alias("mean_probability"),
        count_if(_confirmed()).alias("confirmed"),
        count_if(_actual() == 1).alias("_positive"),
        F.avg(F.when(_confirmed(), p)).alias("_confirmed_mean"),
    )
    return g.select(
        *FLAGS,
        "predictions",
        "mean_probability",
        "confirmed",
        ratio(F.col("_positive"), F.col("confirmed")).alias("observed_positive_rate"),
        (F.col("_confirmed_mean") - ratio(F.col("_positive"), F.col("confirmed"))).alias("calibration_gap"),
    )


def version_rollout(log: DataFrame) -> DataFrame:
    """Predictions per prediction date and model version with the version's share of that
    date, to see when a new model took over and which rows still came from an older one."""
    per = log.groupBy(F.to_date("prediction_timestamp").alias("date"), "model_version").agg(
        F.count(F.lit(1)).alias("predictions")
    )
    day_total = F.sum("predictions").over(Window.partitionBy("date"))
    return per.select("date", "model_version", "predictions", ratio(F.col("predictions"), day_total).alias("share"))
