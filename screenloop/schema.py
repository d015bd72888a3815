"""Names, labels and table layouts shared by every part of the screening loop."""

from __future__ import annotations

from pyspark.sql import types as T

# The ten symptom flags in the order the classifier consumes them.
FLAGS: tuple[str, ...] = (
    "chill_cold",
    "headache",
    "fever",
    "generalized_body_pain",
    "abdominal_pain",
    "Loss_of_appetite",
    "joint_pain",
    "vomiting",
    "nausea",
    "diarrhea",
)

LABEL = "Cases"

# Short symptom labels used by the dashboard's SQL charts, in flag order.
SQL_LABELS: dict[str, str] = {
    "chill_cold": "Chills",
    "headache": "Headache",
    "fever": "Fever",
    "generalized_body_pain": "Body Pain",
    "abdominal_pain": "Abdominal Pain",
    "Loss_of_appetite": "Loss of Appetite",
    "joint_pain": "Joint Pain",
    "vomiting": "Vomiting",
    "nausea": "Nausea",
    "diarrhea": "Diarrhea",
}

# Long symptom labels used by the clinical notebook and the symptom summary, in flag order.
DISPLAY_LABELS: dict[str, str] = {
    "chill_cold": "Chills/Cold",
    "headache": "Headache",
    "fever": "Fever",
    "generalized_body_pain": "Generalized Body Pain",
    "abdominal_pain": "Abdominal Pain",
    "Loss_of_appetite": "Loss of Appetite",
    "joint_pain": "Joint Pain",
    "vomiting": "Vomiting",
    "nausea": "Nausea",
    "diarrhea": "Diarrhea",
}

# Encounter export columns in file order; the flags follow the label.
ENCOUNTER_COLUMNS: tuple[str, ...] = (
    "lab_no",
    "sex",
    "age",
    "temperature",
    "Thick_Film",
    LABEL,
    *FLAGS,
)

# Header of the encounter CSV export: five names are written with spaces.
EXPORT_HEADER: tuple[str, ...] = (
    "lab_no",
    "sex",
    "age",
    "temperature",
    "Thick Film",
    "Cases",
    "chill_cold",
    "headache",
    "fever",
    "generalized body pain",
    "abdominal pain",
    "Loss of appetite",
    "joint pain",
    "vomiting",
    "nausea",
    "diarrhea",
)

ENCOUNTER_SCHEMA = T.StructType(
    [
        T.StructField("lab_no", T.StringType()),
        T.StructField("sex", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("Thick_Film", T.StringType()),
        T.StructField(LABEL, T.IntegerType()),
        *[T.StructField(f, T.IntegerType()) for f in FLAGS],
    ]
)

# The export's declared types under its own (spaced) header names.
EXPORT_SCHEMA = T.StructType(
    [T.StructField(name, field.dataType) for name, field in zip(EXPORT_HEADER, ENCOUNTER_SCHEMA.fields)]
)

# Column order of the canonical prediction log that every report reads.
CANONICAL_COLUMNS: tuple[str, ...] = (
    "prediction_id",
    "patient_id",
    "prediction_timestamp",
    *FLAGS,
    "predicted_case",
    "prediction_probability",
    "confidence",
    "model_version",
    "actual_result",
    "feedback_timestamp",
    "model_correct",
)

# Stored prediction log: the table layout written by initialisation (first dialect).
PREDICTION_LOG_SCHEMA = T.StructType(
    [
        T.StructField("prediction_id", T.StringType()),
        T.StructField("patient_id", T.StringType()),
        T.StructField("prediction_timestamp", T.TimestampType()),
        *[T.StructField(f, T.IntegerType()) for f in FLAGS],
        T.StructField("predicted_case", T.IntegerType()),
        T.StructField("prediction_probability", T.DoubleType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("actual_result", T.IntegerType()),
        T.StructField("feedback_timestamp", T.TimestampType()),
        T.StructField("model_correct", T.BooleanType()),
    ]
)

PERFORMANCE_SCHEMA = T.StructType(
    [
        T.StructField("metric_timestamp", T.TimestampType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("accuracy", T.DoubleType()),
        T.StructField("precision_score", T.DoubleType()),
        T.StructField("recall", T.DoubleType()),
        T.StructField("f1_score", T.DoubleType()),
        T.StructField("total_predictions", T.IntegerType()),
        T.StructField("correct_predictions", T.IntegerType()),
        T.StructField("reward_sum", T.DoubleType()),
        T.StructField("avg_reward", T.DoubleType()),
    ]
)

METADATA_SCHEMA = T.StructType(
    [
        T.StructField("model_version", T.StringType()),
        T.StructField("training_date", T.TimestampType()),
        T.StructField("model_type", T.StringType()),
        T.StructField("feature_columns", T.ArrayType(T.StringType())),
        T.StructField("target_column", T.StringType()),
        T.StructField(
            "metrics",
            T.StructType(
                [
                    T.StructField("accuracy", T.DoubleType()),
                    T.StructField("precision", T.DoubleType()),
                    T.StructField("recall", T.DoubleType()),
                    T.StructField("f1_score", T.DoubleType()),
                ]
            ),
        ),
        T.StructField("training_samples", T.IntegerType()),
        T.StructField("test_samples", T.IntegerType()),
        T.StructField("epsilon", T.DoubleType()),
        T.StructField("model_path", T.StringType()),
    ]
)

# Model artefacts are named <prefix><yyyyMMdd_HHmmss><suffix> in the model folder.
MODEL_PREFIX = "screening_model_"
MODEL_SUFFIX = ".pkl"
VERSION_FORMAT = "yyyyMMdd_HHmmss"

# Default point in time for the time-windowed jobs: just after the log's last day.
DEFAULT_AS_OF = "2025-07-07 00:00:00"

# Classifier settings: 100 trees of depth 5, learning rate 0.1, seed 42.
GBT_PARAMS = {"maxIter": 100, "maxDepth": 5, "stepSize": 0.1, "seed": 42}
EPSILON = 0.1
SPLIT_SEED = 42
TEST_SIZE = 0.2

# Retraining thresholds: confirmations in the last day, and in total.
DAILY_THRESHOLD = 25
TOTAL_THRESHOLD = 50
RETRAIN_WINDOW_DAYS = 30
MIN_ACCURACY_GAIN = 0.01
