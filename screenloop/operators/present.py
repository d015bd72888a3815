"""Readable views of predictions: symptom lists, risk advice and API response documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenloop.functions.exprs import flag_sum, gauge_band, iso_micros
from screenloop.schema import DISPLAY_LABELS, FLAGS


def symptom_summary(log: DataFrame, labels: dict[str, str] | None = None) -> DataFrame:
    """Comma-separated labels of the flags set to 1, in model order, or ``No symptoms
    reported``. Without a label map, flag names are title-cased."""
    if labels is None:
        labels = DISPLAY_LABELS
    names = [labels.get(f, f.replace("_", " ").title()) for f in FLAGS]
    parts = [F.when(F.col(f) == 1, F.lit(n)) for f, n in zip(FLAGS, names)]
    joined = F.concat_ws(", ", *parts)
    return log.select(
        "prediction_id",
        flag_sum().alias("symptom_count"),
        F.when(joined == "", "No symptoms reported").otherwise(joined).alias("summary"),
    )


def risk_assessment(log: DataFrame) -> DataFrame:
    """Result text, confidence in the chosen class, risk advice and gauge band per row."""
    positive = F.col("predicted_case") == 1
    return log.filter(F.col("predicted_case").isNotNull()).select(
        "prediction_id",
        F.when(positive, "POSITIVE").otherwise("NEGATIVE").alias("result"),
        (100.0 * F.col("confidence")).alias("confidence_pct"),
        F.when(positive, "HIGH RISK").otherwise("LOW RISK").alias("risk"),
        F.when(positive, "Perform confirmatory test (microscopy/RDT)")
        .otherwise("Consider alternative diagnoses")
        .alias("advice"),
        gauge_band(F.col("prediction_probability")).alias("gauge_band"),
    )


def prediction_responses(log: DataFrame) -> DataFrame:
    """One JSON response document per prediction with a class, as the prediction API
    answers: ids, class, both probabilities, result text, version and ISO time."""
    p = F.col("prediction_probability")
    doc = F.struct(
        F.col("prediction_id"),
        F.col("patient_id"),
        F.col("predicted_case").alias("prediction"),
        p.alias("probability_positive"),
        (1.0 - p).alias("probability_negative"),
        F.when(F.col("predicted_case") == 1, "Positive").otherwise("Negative").alias("result"),
        F.col("model_version"),
        iso_micros(F.col("prediction_timestamp")).alias("timestamp"),
    )
    return log.filter(F.col("predicted_case").isNotNull()).select(
        "prediction_id", F.to_json(doc, {"ignoreNullFields": "false"}).alias("response")
    )
