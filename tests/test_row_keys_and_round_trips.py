"""Splits of rows that look alike, exact CSV round trips, other classifiers and report styles."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, MultilayerPerceptronClassifier
from pyspark.sql import functions as F

from screenloop.operators.canonical import canonicalize_log
from screenloop.operators.intake import parse_result_forms
from screenloop.operators.model import fit_classifier, score
from screenloop.operators.prepare import retraining_set, stratified_split
from screenloop.plans.pipeline import export_predictions_csv, read_encounter_export, read_export
from screenloop.schema import EXPORT_SCHEMA, FLAGS, LABEL
from screenloop.sources.tables import CSV_WRITE

from helpers import at, raw_log


def encounters(spark, n: int):
    """``n`` encounters that differ in their lab number only."""
    return spark.range(n).select(
        F.concat(F.lit("L"), "id").alias("lab_no"), *[F.lit(1).alias(f) for f in FLAGS], F.lit(1).alias(LABEL)
    )


def test_equal_rows_are_split_row_by_row(spark):
    log = canonicalize_log(raw_log(spark, [dict(id="p", ts=at(1), cls=1, prob=0.9, actual=1, fb_ts=at(2))]))
    rows = retraining_set(encounters(spark, 1000), log, "2025-07-02 12:00:00", keyed=True)
    parts = [
        {r["row_key"] for r in stratified_split(rows.repartition(n)).filter("split = 'test'").collect()} for n in (2, 7)
    ]
    assert len(parts[0]) == 201  # a fifth of 1001 rows, rounded up
    assert parts[0] == parts[1]


def test_export_keeps_ids_as_they_are(spark, tmp_path):
    ids = ["  padded ", "", None, 'quote " and, comma', "\ttab", "two\nlines", "two\r\nlines\n", "end\\", 'end\\"', "\r", '"']
    log = canonicalize_log(raw_log(spark, [dict(id=f"p{i}", patient=p, ts=at(i), cls=1, prob=0.9) for i, p in enumerate(ids)]))
    export_predictions_csv(log, f"{tmp_path}/export")
    back = {r["prediction_id"]: r["patient_id"] for r in read_export(spark, f"{tmp_path}/export").collect()}
    assert back == {r["prediction_id"]: r["patient_id"] for r in log.collect()}
    assert back["p1"] == "" and back["p2"] is None


def test_encounter_export_keeps_texts_that_span_lines(spark, tmp_path):
    films = ["Neg", 'Pos "++"\nsecond line', "a\\", "", None, "x,\n\ny", ' " ']
    rows = [(f"L{i}", "F", 30, 37.0, film, 1, *[0] * 10) for i, film in enumerate(films)]
    encounters = spark.createDataFrame(rows, EXPORT_SCHEMA)
    encounters.write.options(**CSV_WRITE).csv(f"{tmp_path}/export")
    assert sorted(read_encounter_export(spark, f"{tmp_path}/export").collect()) == sorted(encounters.collect())


def test_form_ids_lose_white_space_of_any_kind(spark):
    forms = spark.createDataFrame(
        [(1, None, "web", "\t p1 \n", "Positive (1)"), (2, None, "web", "\t\n", "Positive (1)")],
        "form_id long, submitted_at timestamp, source string, prediction_id string, result string",
    )
    rows = {r["form_id"]: (r["prediction_id"], r["status"]) for r in parse_result_forms(forms).collect()}
    assert rows == {1: ("p1", "accepted"), 2: ("", "missing_id")}


def test_another_classifier_takes_the_trees_place(spark):
    rows = [tuple([i % 2] + [0] * 9 + [i % 2]) for i in range(40)]
    train = spark.createDataFrame(rows, ", ".join(f"{f} int" for f in (*FLAGS, LABEL)))
    model = fit_classifier(train, classifier=LogisticRegression())
    assert all(r["prediction"] == r[LABEL] for r in score(model, train, keep=[LABEL]).collect())


def test_a_classifier_without_weights_learns_from_the_rows(spark):
    rows = [tuple([i % 2] + [0] * 9 + [i % 2]) for i in range(40)]
    train = spark.createDataFrame(rows, ", ".join(f"{f} int" for f in (*FLAGS, LABEL)))
    model = fit_classifier(train, classifier=MultilayerPerceptronClassifier(layers=[10, 3, 2], seed=1))
    assert all(r["prediction"] == r[LABEL] for r in score(model, train, keep=[LABEL]).collect())
