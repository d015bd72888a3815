"""Matching late lab results to logged predictions.

Results arrive as API messages and as typed forms. Instead of updating the log row by row,
accepted results are reduced to one winner per prediction (a partial-aggregated ``max_by``)
and joined to the log on ``prediction_id`` -- the key the canonical log is already
partitioned by -- so the update is one shuffle-light join however many results arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenloop.operators.intake import parse_result_forms, validate_feedback
from screenloop.schema import CANONICAL_COLUMNS

# Tie order when two results carry the same time: the stored result, then API messages,
# then forms; within a source the greater id wins.
STORED, MESSAGE, FORM = 0, 1, 2


def accepted_messages(lab_results: DataFrame, copies: bool = False) -> DataFrame:
    """Accepted lab result messages, one row per message id (repeated rows are copies).

    Copies are dropped after parsing, so bodies are never shuffled. With ``copies`` they stay,
    for callers whose result doesn't depend on them."""
    v = validate_feedback(lab_results).filter(F.col("error").isNull()).drop("error")
    return v if copies else v.dropDuplicates(["message_id"])


def accepted_results(lab_results: DataFrame, result_forms: DataFrame | None = None) -> DataFrame:
    """Accepted results from both channels as (prediction_id, actual_result, result_time,
    source, source_id). Repeated messages stay: choosing the latest result ignores copies."""
    m = accepted_messages(lab_results, copies=True).select(
        "prediction_id",
        "actual_result",
        F.col("received_at").alias("result_time"),
        F.lit(MESSAGE).alias("source"),
        F.col("message_id").alias("source_id"),
    )
    if result_forms is None:
        return m
    f = (
        parse_result_forms(result_forms)
        .filter(F.col("status") == "accepted")
        .select(
            "prediction_id",
            "actual_result",
            F.col("submitted_at").alias("result_time"),
            F.lit(FORM).alias("source"),
            F.col("form_id").alias("source_id"),
        )
    )
    return m.unionByName(f)


def latest_results(results: DataFrame) -> DataFrame:
    """One winning result per prediction id: latest time, then source order, then greater id.

    ``max_by`` is a partial aggregate, so repeats and corrections collapse before the
    shuffle and no prediction's results are ever gathered into a list."""
    order = F.struct(
        F.col("result_time"), (-F.col("source")).alias("s"), F.col("source_id")
    )
    won = F.max_by(F.struct("actual_result", "result_time", "source", "source_id"), order)
    return (
        results.filter(F.col("prediction_id").isNotNull())
        .groupBy("prediction_id")
        .agg(won.alias("w"))
        .select("prediction_id", "w.*")
    )


def apply_feedback(log: DataFrame, results: DataFrame) -> DataFrame:
    """The canonical log with each prediction's latest result applied.

    ``results`` has prediction_id, actual_result, result_time, source and source_id. Ids are
    matched exactly. A new result replaces the stored one only when it is strictly later
    (the stored result wins ties); ``model_correct`` is recomputed. Other rows are unchanged,
    and applying the same results again changes nothing."""
    best = latest_results(results).select(
        "prediction_id",
        F.col("actual_result").alias("_new_result"),
        F.col("result_time").alias("_new_time"),
    )
    j = log.join(best, on="prediction_id", how="left")
    take = F.col("_new_time").isNotNull() & (
        F.col("feedback_timestamp").isNull() | (F.col("_new_time") > F.col("feedback_timestamp"))
    )
    updated = j.withColumns(
        {
            "actual_result": F.when(take, F.col("_new_result")).otherwise(F.col("actual_result")).cast("int"),
            "feedback_timestamp": F.when(take, F.col("_new_time")).otherwise(F.col("feedback_timestamp")),
        }
    )
    updated = updated.withColumn("model_correct", F.col("predicted_case") == F.col("actual_result"))
    return updated.select(*CANONICAL_COLUMNS)


def feedback_receipts(log: DataFrame, lab_results: DataFrame) -> DataFrame:
    """Per accepted message whose id is in the log: the result, whether the logged class was
    right and the +1/-1 reward. Judged against the log as it was before the messages."""
    m = accepted_messages(lab_results)
    j = m.join(log.select("prediction_id", "predicted_case"), on="prediction_id", how="inner")
    correct = F.col("predicted_case") == F.col("actual_result")
    return j.select(
        "message_id",
        "prediction_id",
        "actual_result",
        correct.alias("model_correct"),
        F.when(correct, 1.0).otherwise(-1.0).alias("reward"),
    )


def unknown_feedback(log: DataFrame, lab_results: DataFrame) -> DataFrame:
    """Accepted messages naming an id the log does not hold (exact match; case and padding
    count), reported as the feedback API does."""
    m = accepted_messages(lab_results)
    unknown = m.join(log.select("prediction_id"), on="prediction_id", how="left_anti")
    return unknown.select(
        "message_id", "received_at", "prediction_id", F.lit("Prediction ID not found").alias("error")
    )


def feedback_api_responses(log: DataFrame, lab_results: DataFrame) -> DataFrame:
    """The feedback API's answer to every message: the validation error, 'Prediction ID not
    found', or success with correctness and reward.

    Rejected messages have nothing to look up. They get a key of their own, which spreads them
    over the join's tasks; many of them lack a prediction id and would all meet in one."""
    v = validate_feedback(lab_results).dropDuplicates(["message_id"])
    asks = F.col("error").isNull() & F.col("prediction_id").isNotNull()
    v = v.withColumn("_asks", asks).withColumn(
        "_key", F.when(asks, F.col("prediction_id")).otherwise(F.concat(F.lit("message "), F.col("message_id")))
    )
    known = log.select(
        F.col("prediction_id").alias("_id"), F.col("predicted_case").alias("_logged"), F.lit(True).alias("_known")
    )
    j = v.join(known, (F.col("_key") == F.col("_id")) & F.col("_asks"), "left")
    ok = F.col("error").isNull() & F.coalesce(F.col("_known"), F.lit(False))
    correct = F.col("_logged") == F.col("actual_result")
    message = (
        F.when(F.col("error").isNotNull(), F.col("error"))
        .when(~ok, "Prediction ID not found")
        .otherwise("Feedback recorded successfully")
    )
    return j.select(
        "message_id",
        ok.alias("success"),
        message.alias("message"),
        "prediction_id",
        F.when(ok, correct).alias("model_correct"),
        F.when(ok, F.when(correct, 1.0).otherwise(-1.0)).alias("reward"),
    )


def apply_lab_results(
    log: DataFrame, lab_results: DataFrame, result_forms: DataFrame | None = None
) -> DataFrame:
    """The updated canonical log after merging accepted messages and forms."""
    return apply_feedback(log, accepted_results(lab_results, result_forms))
