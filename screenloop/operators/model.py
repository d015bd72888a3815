"""Fitting, scoring and exploring with the gradient-boosted tree classifier.

Training rows are first collapsed into weighted symptom patterns (at most 2^11 rows for ten
0/1 flags and a 0/1 label), so fitting cost does not grow with the data: the aggregate that
builds the patterns is a distributed, partial-aggregated job, and MLlib's
``GBTClassifier`` then fits on the patterns with their counts as instance weights, which is
the same fit as on the rows themselves.
"""

from __future__ import annotations

import re

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, ProbabilisticClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from screenloop.functions.exprs import unit_draw
from screenloop.operators.metrics import binary_metrics
from screenloop.operators.prepare import weighted_patterns
from screenloop.schema import EPSILON, FLAGS, GBT_PARAMS, LABEL


def fit_classifier(
    train: DataFrame,
    label: str = LABEL,
    features: tuple[str, ...] = FLAGS,
    params: dict | None = None,
    classifier: ProbabilisticClassifier | None = None,
) -> PipelineModel:
    """Fit gradient-boosted trees (100 trees, depth 5, learning rate 0.1, seed 42 by default)
    on the flags in model order to predict ``label``. Rows with a label other than 0 or 1
    cannot train a binary classifier and are left out. Any other probabilistic ``classifier``
    can take the trees' place; one that knows no instance weights is fitted on the rows themselves."""
    params = {**GBT_PARAMS, **(params or {})}
    rows = train.filter(F.col(label).isin(0, 1))
    if classifier is not None and not classifier.hasParam("weightCol"):
        return _fit_unweighted(rows, label, features, classifier)
    if tuple(features) == FLAGS:
        patterns = weighted_patterns(rows, label)
    else:
        patterns = rows.groupBy(*features, label).agg(F.count(F.lit(1)).alias("weight"))
    patterns = patterns.withColumns(
        {label: F.col(label).cast("double"), "weight": F.col("weight").cast("double")}
    )
    # The patterns are a few thousand rows at most; one partition keeps each boosting
    # iteration to a single task instead of many near-empty ones. The aggregate above still
    # runs in parallel: only its result is moved.
    patterns = patterns.repartition(1).cache()
    try:
        assembler = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="skip")
        if classifier is None:
            classifier = GBTClassifier(
                maxIter=params["maxIter"],
                maxDepth=params["maxDepth"],
                stepSize=params["stepSize"],
                seed=params["seed"],
            )
        columns = {classifier.featuresCol: "features", classifier.labelCol: label, classifier.weightCol: "weight"}
        return Pipeline(stages=[assembler, classifier.copy(columns)]).fit(patterns)
    finally:
        patterns.unpersist()


def _fit_unweighted(
    rows: DataFrame, label: str, features: tuple[str, ...], classifier: ProbabilisticClassifier
) -> PipelineModel:
    """Fit on every row, spread over the cluster; such classifiers can't take counts of equal rows."""
    rows = rows.select(*features, F.col(label).cast("double").alias(label)).persist()
    try:
        assembler = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="skip")
        columns = {classifier.featuresCol: "features", classifier.labelCol: label}
        return Pipeline(stages=[assembler, classifier.copy(columns)]).fit(rows)
    finally:
        rows.unpersist()


def score_rows(model: PipelineModel, df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Evaluate the ensemble on every row of ``df``: ``prediction`` (int),
    ``probability_negative`` and ``probability_positive``. Runs inside the JVM."""
    features = model.stages[0].getInputCols()
    inputs = df.withColumns({f"_in_{f}": F.col(f).cast("double") for f in features})
    staged = PipelineModel(
        stages=[
            VectorAssembler(
                inputCols=[f"_in_{f}" for f in features], outputCol="_features", handleInvalid="keep"
            ),
            model.stages[-1].copy().setFeaturesCol("_features")
            .setPredictionCol("_prediction")
            .setProbabilityCol("_probability")
            .setRawPredictionCol("_raw"),
        ]
    )
    out = staged.transform(inputs)
    prob = vector_to_array("_probability")
    cols = keep if keep is not None else df.columns
    return out.select(
        *cols,
        F.col("_prediction").cast("int").alias("prediction"),
        prob[0].alias("probability_negative"),
        prob[1].alias("probability_positive"),
    )


def _binary_thresholds_only(model: PipelineModel) -> bool:
    """True when every split of the ensemble is ``feature <= t`` with 0 <= t < 1.

    Then an integer feature value decides every split exactly as 0 does when it is <= 0, and
    exactly as 1 does when it is >= 1 or missing (a missing value compares false and goes
    right, like 1)."""
    text = getattr(model.stages[-1], "toDebugString", "")
    if " in {" in text or "not in" in text:
        return False
    thresholds = [float(t) for t in re.findall(r"feature \d+ <= ([-+0-9.eE]+)", text)]
    return bool(thresholds) and all(0.0 <= t < 1.0 for t in thresholds)


def score(model: PipelineModel, df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Greedy class and both class probabilities for each row of ``df``.

    With integer flags and splits between 0 and 1, the ensemble can only tell 2^k flag
    patterns apart. Those patterns are generated (no pass over the data), scored once and
    broadcast -- 2^k rows, at most 1,024 for ten flags -- and each row is matched to its
    pattern by a hash probe: one pass over ``df``, no per-row tree evaluation. Otherwise each
    row is scored directly. Both ways give the same scores."""
    features = model.stages[0].getInputCols()
    cols = keep if keep is not None else df.columns
    integral = all(
        isinstance(df.schema[f].dataType, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)) for f in features
    )
    if len(features) > 16 or not integral or not _binary_thresholds_only(model):
        return score_rows(model, df, keep=cols)
    spark = df.sparkSession
    bits = spark.range(1 << len(features)).select(
        *[F.shiftright(F.col("id"), i).bitwiseAND(1).cast("int").alias(f) for i, f in enumerate(features)]
    )
    table = score_rows(model, bits).select(
        *[F.col(f).alias(f"_pattern_{f}") for f in features],
        "prediction",
        "probability_negative",
        "probability_positive",
    )
    keyed = df.withColumns(
        {f"_bit_{f}": F.when(F.col(f) <= 0, 0).otherwise(1) for f in features}
    )
    match = F.lit(True)
    for f in features:
        match = match & (keyed[f"_bit_{f}"] == table[f"_pattern_{f}"])
    # The pattern table has exactly 2^k rows (k <= 16), so its broadcast is bounded.
    joined = keyed.join(F.broadcast(table), match, "inner")
    return joined.select(
        *[keyed[c] for c in cols], "prediction", "probability_negative", "probability_positive"
    )


def epsilon_greedy(
    scored: DataFrame,
    key: str = "prediction_id",
    greedy: str = "predicted_case",
    epsilon: float = EPSILON,
    seed: int = 42,
) -> DataFrame:
    """Exploration: with probability ``epsilon`` a row's action is a fair random class.

    Each row draws its own coin from a seeded hash of its key, so draws are independent per
    row and identical on every replay or repartitioning. The random class may equal the
    greedy one. Probabilities are not changed."""
    k = F.col(key)
    explored = unit_draw(k, seed, "explore") < F.lit(epsilon)
    random_class = (unit_draw(k, seed, "action") < 0.5).cast("int")
    return scored.filter(F.col(greedy).isNotNull()).select(
        key,
        F.col(greedy).cast("int").alias("greedy_case"),
        explored.alias("explored"),
        F.when(explored, random_class).otherwise(F.col(greedy)).cast("int").alias("action"),
    )


def feature_importance(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Importance of each input flag in the fitted ensemble, largest first (rank 1).

    The values come from the fitted model's importance vector (one number per feature, so
    its size is fixed by the feature list, not by the data)."""
    names = model.stages[0].getInputCols()
    values = model.stages[-1].featureImportances.toArray().tolist()
    df = spark.createDataFrame(list(zip(names, [float(v) for v in values])), "feature string, importance double")
    order = F.row_number().over(Window.orderBy(F.col("importance").desc(), F.col("feature").asc()))
    return df.select("feature", "importance", order.cast("int").alias("rank"))


def refit_on_feedback(
    log: DataFrame, current: PipelineModel | None = None, params: dict | None = None
) -> tuple[PipelineModel | None, DataFrame]:
    """Fit a fresh classifier on confirmed feedback only (label = lab result).

    Returns the model to use -- the refitted one, or ``current`` when there is no feedback --
    and a one-row summary: refitted, training_rows and the feedback's mean reward. Rewards do
    not weight the fit."""
    rows = log.filter(F.col("actual_result").isNotNull()).select(
        *FLAGS, "predicted_case", F.col("actual_result").cast("int").alias(LABEL)
    )
    summary = rows.agg(
        F.count(F.lit(1)).alias("training_rows"),
        F.avg(F.when(F.col("predicted_case") == F.col(LABEL), 1.0).otherwise(-1.0)).alias("avg_reward"),
    )
    n = summary.first()["training_rows"]
    model = fit_classifier(rows, params=params) if n > 0 else current
    out = summary.select(
        (F.col("training_rows") > 0).alias("refitted"), "training_rows", "avg_reward"
    )
    return model, out


def evaluate_challenger(
    model: PipelineModel, validation: DataFrame, feedback: DataFrame, label: str = LABEL
) -> DataFrame:
    """Metrics of a challenger on its validation split and on recent feedback, two rows.

    Both sets are scored in one pass: they are tagged, unioned and grouped by the tag."""
    v = validation.select(F.lit("validation").alias("dataset"), *FLAGS, F.col(label).cast("int").alias("_y"))
    f = feedback.select(
        F.lit("feedback").alias("dataset"), *FLAGS, F.col("actual_result").cast("int").alias("_y")
    )
    scored = score(model, v.unionByName(f), keep=["dataset", "_y"])
    m = binary_metrics(scored, by=["dataset"], predicted="prediction", actual="_y")
    return m.select(
        "dataset", F.col("support").alias("rows"), "accuracy", "precision", "recall", "f1"
    )
