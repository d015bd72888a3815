"""Laws of the stratified split, the classifier and the exploration policy."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from screenloop.operators import model, prepare
from screenloop.operators.canonical import canonicalize_log
from screenloop.schema import FLAGS
from screenloop.sources.tables import read_table


@pytest.fixture(scope="module")
def training(spark, sf001):
    return prepare.clean_encounters(read_table(spark, sf001, "encounters")).cache()


@pytest.fixture(scope="module")
def split(training):
    return prepare.stratified_split(training).cache()


@pytest.fixture(scope="module")
def fitted(split):
    return model.fit_classifier(split.filter(F.col("split") == "train"))


def test_split_sizes(training, split):
    n = training.count()
    assert split.count() == n
    test = split.filter(F.col("split") == "test")
    assert test.count() == math.ceil(0.2 * n)
    for c, count in training.groupBy("Cases").count().collect():
        t = test.filter(F.col("Cases") == c).count()
        assert t in (math.floor(0.2 * count), math.ceil(0.2 * count))


def test_split_ignores_partitioning(training, split):
    other = prepare.stratified_split(training.repartition(13, "lab_no"))
    cols = [*training.columns, "split"]
    a = sorted(map(tuple, split.select(*cols).collect()), key=repr)
    b = sorted(map(tuple, other.select(*cols).collect()), key=repr)
    assert a == b


def test_split_of_one_class_and_tiny_input(spark):
    df = spark.createDataFrame([(f"L{i}", 1) for i in range(7)], "lab_no string, Cases int")
    s = prepare.stratified_split(df)
    assert s.filter(F.col("split") == "test").count() == 2


def test_weighted_patterns_sum_to_rows(training):
    p = prepare.weighted_patterns(training)
    assert p.agg(F.sum("weight")).first()[0] == training.count()
    assert p.count() <= 2 ** 11


def _yardstick(train, test):
    """Accuracy of predicting each pattern's majority label from the training split."""
    maj = (
        train.groupBy(*FLAGS)
        .agg(F.sum(F.when(F.col("Cases") == 1, 1).otherwise(0)).alias("pos"), F.count("*").alias("n"))
        .select(*FLAGS, (F.col("pos") * 2 >= F.col("n")).cast("int").alias("guess"))
    )
    j = test.join(maj, list(FLAGS), "left").withColumn("guess", F.coalesce("guess", F.lit(1)))
    return j.agg(F.avg((F.col("guess") == F.col("Cases")).cast("double"))).first()[0]


def test_classifier_laws_and_quality(split, fitted):
    test = split.filter(F.col("split") == "test")
    scored = model.score(fitted, test)
    rows = scored.select("prediction", "probability_negative", "probability_positive", *FLAGS).collect()
    by_pattern = {}
    for r in rows:
        assert abs(r["probability_negative"] + r["probability_positive"] - 1) < 1e-9
        if r["probability_positive"] > 0.5:
            assert r["prediction"] == 1
        if r["probability_positive"] < 0.5:
            assert r["prediction"] == 0
        key = tuple(r[f] for f in FLAGS)
        by_pattern.setdefault(key, set()).add(r["probability_positive"])
    assert all(len(v) == 1 for v in by_pattern.values())
    acc = scored.agg(F.avg((F.col("prediction") == F.col("Cases")).cast("double"))).first()[0]
    assert acc >= _yardstick(split.filter(F.col("split") == "train"), test) - 0.01


def test_feature_importances(spark, fitted):
    imp = model.feature_importance(spark, fitted).collect()
    assert len(imp) == 10
    assert abs(sum(r["importance"] for r in imp) - 1) < 1e-9
    assert all(r["importance"] >= 0 for r in imp)
    assert sorted(r["rank"] for r in imp) == list(range(1, 11))


def test_reloaded_model_scores_identically(spark, split, fitted, tmp_path):
    from pyspark.ml import PipelineModel

    path = str(tmp_path / "m")
    fitted.save(path)
    again = PipelineModel.load(path)
    test = split.filter(F.col("split") == "test")
    a = sorted(map(tuple, model.score(fitted, test).select("lab_no", "probability_positive").collect()))
    b = sorted(map(tuple, model.score(again, test).select("lab_no", "probability_positive").collect()))
    assert a == b


def test_epsilon_greedy_laws(spark, sf001):
    log = canonicalize_log(read_table(spark, sf001, "predictions"))
    g = model.epsilon_greedy(log, epsilon=0.1).cache()
    n = g.count()
    explored = g.filter("explored").count()
    se = math.sqrt(0.1 * 0.9 / n)
    assert abs(explored / n - 0.1) <= 4 * se
    ones = g.filter("explored AND action = 1").count()
    assert abs(ones / explored - 0.5) <= 4 * math.sqrt(0.25 / explored)
    assert g.filter("NOT explored AND action <> greedy_case").count() == 0
    again = model.epsilon_greedy(log.repartition(5), epsilon=0.1)
    assert sorted(map(tuple, g.collect())) == sorted(map(tuple, again.collect()))


def test_model_store_reuses_complete_entries_only(spark, small):
    from screenloop.plans import pipeline

    train = prepare.clean_encounters(read_table(spark, small, "encounters")).cache()
    params = {"maxIter": 3}
    entry = pipeline._store_entry(train, "Cases", params)
    # A model folder without its marker (a save that never finished) is ignored.
    model.fit_classifier(train, params=params).save(f"{entry}/model-unfinished")
    assert pipeline._load_stored(spark, entry) is None
    first = pipeline.fit_or_load(train, params=params)
    again = pipeline.fit_or_load(train, params=params)
    a = sorted(map(tuple, model.score(first, train).select("lab_no", "probability_positive").collect()))
    b = sorted(map(tuple, model.score(again, train).select("lab_no", "probability_positive").collect()))
    assert a == b
    assert pipeline._load_stored(spark, entry) is not None


def test_serving_explores_only_when_asked(spark, small):
    from screenloop.plans import pipeline

    requests = read_table(spark, small, "prediction_requests")
    fitted = model.fit_classifier(prepare.clean_encounters(read_table(spark, small, "encounters")), params={"maxIter": 3})
    greedy = {r["request_id"]: r for r in pipeline.serve_prediction_requests(requests, fitted, "v").collect()}
    explored = {r["request_id"]: r for r in pipeline.serve_prediction_requests(requests, fitted, "v", epsilon=1.0).collect()}
    assert greedy.keys() == explored.keys()
    changed = [k for k, r in greedy.items() if r["status"] == "accepted" and r["prediction"] != explored[k]["prediction"]]
    accepted = [k for k, r in greedy.items() if r["status"] == "accepted"]
    assert 0.3 < len(changed) / len(accepted) < 0.7
    assert all(greedy[k]["probability_positive"] == explored[k]["probability_positive"] for k in accepted)
    none = {r["request_id"]: r["prediction"] for r in pipeline.serve_prediction_requests(requests, fitted, "v", epsilon=0.0).collect()}
    assert none == {k: r["prediction"] for k, r in greedy.items()}


def test_pattern_scoring_equals_row_scoring(spark, fitted):
    rows = [(f"r{i}", *[(i >> k) & 1 for k in range(10)]) for i in range(40)]
    rows.append(("nulls", *([None] * 10)))  # made-up row with every flag missing
    rows.append(("r0-copy", *([0] * 10)))
    rows.append(("odd", *([2, -1] * 5)))  # made-up out-of-range flag values
    df = spark.createDataFrame(rows, "id string, " + ", ".join(f"{f} int" for f in FLAGS))
    by_row = sorted(map(tuple, model.score_rows(fitted, df, keep=["id"]).collect()))
    by_pattern = sorted(map(tuple, model.score(fitted, df, keep=["id"]).collect()))
    as_double = df.withColumns({f: df[f].cast("double") for f in FLAGS})
    fallback = sorted(map(tuple, model.score(fitted, as_double, keep=["id"]).collect()))
    assert by_row == by_pattern == fallback
    assert model._binary_thresholds_only(fitted)


def test_weighted_patterns_fit_like_rows(spark, small):
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.feature import VectorAssembler

    train = prepare.clean_encounters(read_table(spark, small, "encounters")).filter(F.col("Cases").isin(0, 1))
    by_pattern = model.fit_classifier(train, params={"maxIter": 5})
    rows = train.withColumn("Cases", F.col("Cases").cast("double")).withColumn("weight", F.lit(1.0))
    by_row = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FLAGS), outputCol="features"),
            GBTClassifier(labelCol="Cases", weightCol="weight", maxIter=5, maxDepth=5, stepSize=0.1, seed=42),
        ]
    ).fit(rows)
    pats = prepare.weighted_patterns(train)
    a = {tuple(r[f] for f in FLAGS): r["probability_positive"] for r in model.score_rows(by_pattern, pats).collect()}
    b = {tuple(r[f] for f in FLAGS): r["probability_positive"] for r in model.score_rows(by_row, pats).collect()}
    assert a.keys() == b.keys()
    assert max(abs(a[k] - b[k]) for k in a) < 1e-9
