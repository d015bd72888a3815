"""Checks of the data behind the loop: the encounter export, the history of each prediction,
and the drift of live data away from the training data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from screenloop.functions.exprs import count_if, ratio
from screenloop.operators.feedback import accepted_messages
from screenloop.operators.intake import parse_result_forms, trimmed
from screenloop.schema import FLAGS, LABEL


def audit_encounters(raw: DataFrame) -> DataFrame:
    """Rows of the uncleaned encounter export that need a look, counted per issue.

    Always six rows: repeated rows, lab numbers on rows that differ, missing flags, missing
    labels, missing labels whose film reads positive (cleaning makes them negatives) and labels
    that contradict the film. ``share`` is NULL for an empty export. Equal rows are collapsed
    first, so a row that is repeated very often costs one row per task."""
    film = F.lower(trimmed(F.col("Thick_Film")))
    positive, negative = (F.coalesce(film.startswith(s), F.lit(False)) for s in ("pos", "neg"))
    label = F.col(LABEL)
    missing_flag = F.lit(False)
    for f in FLAGS:
        missing_flag = missing_flag | F.col(f).isNull()
    issues = {
        "missing_flag": missing_flag,
        "missing_label": label.isNull(),
        "missing_label_positive_film": label.isNull() & positive,
        "label_contradicts_film": ((label == 1) & negative) | ((label == 0) & positive),
    }
    distinct = raw.groupBy(*[F.col(f"`{c}`") for c in raw.columns]).agg(F.count(F.lit(1)).alias("_n"))
    per_number = distinct.groupBy("lab_no").agg(
        F.count(F.lit(1)).alias("_variants"),
        F.sum("_n").alias("_rows"),
        *[F.sum(F.when(cond, F.col("_n")).otherwise(0)).alias(name) for name, cond in issues.items()],
    )
    reused = (F.col("_variants") > 1) & F.col("lab_no").isNotNull()
    totals = per_number.agg(
        F.sum("_rows").alias("_all"),
        F.sum(F.col("_rows") - F.col("_variants")).alias("repeated_row"),
        F.sum(F.when(reused, F.col("_rows")).otherwise(0)).alias("reused_lab_no"),
        *[F.sum(name).alias(name) for name in issues],
    )
    rows = [
        F.struct(F.lit(name).alias("issue"), F.coalesce(name, F.lit(0)).cast("long").alias("affected"), "_all")
        for name in ("repeated_row", "reused_lab_no", *issues)
    ]
    return totals.select(F.inline(F.array(*rows))).select(
        "issue", "affected", ratio(F.col("affected"), F.col("_all")).alias("share")
    )


def prediction_audit_trail(log: DataFrame, lab_results: DataFrame, result_forms: DataFrame) -> DataFrame:
    """Every prediction and the accepted results recorded for it, in order.

    Entry 1 is the prediction; its results follow by time (forms before messages at equal times,
    then by id) and are marked as the first result, a repeat of the one before, or a correction.
    Results without a logged prediction are left out."""
    messages = accepted_messages(lab_results).select(
        "prediction_id",
        F.col("received_at").alias("event_time"),
        F.lit("api").alias("source"),
        F.col("message_id").alias("source_id"),
        F.col("actual_result").alias("value"),
        F.lit(1).alias("_channel"),
    )
    forms = parse_result_forms(result_forms).filter(F.col("status") == "accepted").select(
        "prediction_id",
        F.col("submitted_at").alias("event_time"),
        "source",
        F.col("form_id").alias("source_id"),
        F.col("actual_result").alias("value"),
        F.lit(0).alias("_channel"),
    )
    known = log.select("prediction_id", "predicted_case")
    order = Window.partitionBy("prediction_id").orderBy("event_time", "_channel", "source_id")
    before = F.lag("value").over(order)
    results = messages.unionByName(forms).join(known, "prediction_id").select(
        "prediction_id",
        (F.row_number().over(order) + 1).alias("entry"),
        F.when(before.isNull(), "result").when(before == F.col("value"), "repeat").otherwise("correction").alias("event"),
        "event_time",
        "source",
        "source_id",
        "value",
        (F.col("value") == F.col("predicted_case")).alias("model_correct"),
    )
    predictions = log.select(
        "prediction_id",
        F.lit(1).alias("entry"),
        F.lit("predicted").alias("event"),
        F.col("prediction_timestamp").alias("event_time"),
        F.lit("log").alias("source"),
        F.lit(None).cast("long").alias("source_id"),
        F.col("predicted_case").alias("value"),
        F.lit(None).cast("boolean").alias("model_correct"),
    )
    return predictions.unionByName(results)


def weekly_drift(log: DataFrame, training: DataFrame) -> DataFrame:
    """Share of positives per week (from Monday) and measure, against the training data.

    The measures are the ten flags, the predicted class and the lab result; the latter two are
    held against the training label. A week without values of a measure has no row for it.
    One aggregate row per week is unpivoted, so the shuffle carries weeks, not predictions."""
    measures = {f: (f, f) for f in FLAGS} | {
        "predicted_positive": ("predicted_case", LABEL),
        "lab_positive": ("actual_result", LABEL),
    }

    def positives(column: str) -> Column:
        return count_if(F.col(column) == 1)

    baseline = training.agg(
        *[ratio(positives(there), F.count(F.lit(1))).alias(f"_training_{name}") for name, (_, there) in measures.items()]
    )
    week = F.date_trunc("week", "prediction_timestamp").cast("date").alias("week_start")
    weekly = log.groupBy(week).agg(
        *[F.count(here).alias(f"_rows_{name}") for name, (here, _) in measures.items()],
        *[positives(here).alias(f"_ones_{name}") for name, (here, _) in measures.items()],
    )
    rows = [
        F.struct(
            F.lit(name).alias("measure"),
            F.col(f"_rows_{name}").alias("rows"),
            ratio(F.col(f"_ones_{name}"), F.col(f"_rows_{name}")).alias("share"),
            F.col(f"_training_{name}").alias("training_share"),
        )
        for name in measures
    ]
    # The baseline is a single row.
    return weekly.crossJoin(baseline).select("week_start", F.inline(F.array(*rows))).filter(F.col("rows") > 0).withColumn(
        "shift", F.col("share") - F.col("training_share")
    )
