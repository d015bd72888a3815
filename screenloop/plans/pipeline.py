"""Multi-step jobs of the screening loop: prepare, initialise, train, serve, retrain, export.

Each job composes the operators into Spark plans and writes its outputs as tables in a
catalog database, models under a folder, and CSV exports. Only one-row decisions (a trigger,
a count, a gate) come back to the driver to choose the next step.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier, ProbabilisticClassifier, RandomForestClassifier
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from screenloop.functions.exprs import count_if, ratio, timestamp_lit, unit_draw, version_from_ts
from screenloop.operators import model as mdl
from screenloop.operators import ranking, reports
from screenloop.operators.canonical import newest
from screenloop.operators.filters import feedback_since, filter_log, filter_status
from screenloop.operators.intake import request_checks
from screenloop.operators.metrics import binary_metrics, latest_performance, retrain_trigger
from screenloop.operators.prepare import (
    class_balance,
    clean_encounters,
    feature_table,
    null_profile,
    retraining_set,
    stratified_split,
    weighted_patterns,
)
from screenloop.schema import (
    DAILY_THRESHOLD,
    EPSILON,
    EXPORT_SCHEMA,
    FLAGS,
    GBT_PARAMS,
    LABEL,
    METADATA_SCHEMA,
    MIN_ACCURACY_GAIN,
    PERFORMANCE_SCHEMA,
    PREDICTION_LOG_SCHEMA,
    RETRAIN_WINDOW_DAYS,
    SPLIT_SEED,
    TEST_SIZE,
    TOTAL_THRESHOLD,
)
from screenloop.sources.tables import CSV_READ, CSV_WRITE, Workspace, checkpoint_root, csv_ingest, table_overwrite, written_aside


def _ddl(schema) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


# ---------------------------------------------------------------------------------------
# Data preparation and table initialisation


def read_encounter_export(spark: SparkSession, path: str, infer: bool = False) -> DataFrame:
    """Read the encounter CSV export with its header row.

    By default the export's declared types are applied to its columns in file order; with
    ``infer`` Spark infers them instead. Header names keep their spaces until cleaning."""
    return csv_ingest(spark, path, None if infer else EXPORT_SCHEMA)


def prepare_training_data(raw_encounters: DataFrame, ws: Workspace) -> dict[str, DataFrame]:
    """Profile the export, clean it, and replace the training and feature tables.

    The preparation report -- NULL counts per column of the export before cleaning and the
    class balance of the training table -- is written as two tables beside them. Returns the
    report tables and the training table as written."""
    spark = raw_encounters.sparkSession
    table_overwrite(null_profile(raw_encounters), ws.table("export_null_profile"))
    training = clean_encounters(raw_encounters)
    table_overwrite(training, ws.table("training_data"))
    stored = spark.table(ws.table("training_data"))
    table_overwrite(class_balance(stored), ws.table("training_class_balance"))
    table_overwrite(feature_table(stored), ws.table("features"))
    return {
        "null_profile": spark.table(ws.table("export_null_profile")),
        "class_balance": spark.table(ws.table("training_class_balance")),
        "training": stored,
    }


def init_tables(spark: SparkSession, database: str, reset_performance: bool = False) -> DataFrame:
    """Create the prediction log and performance history when absent, keeping their rows.

    ``reset_performance`` empties only the history. Returns the two tables' columns, in
    order, as (table_name, position, column_name, data_type)."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {database}.predictions ({_ddl(PREDICTION_LOG_SCHEMA)}) USING parquet"
    )
    if reset_performance:
        spark.sql(f"DROP TABLE IF EXISTS {database}.model_performance")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {database}.model_performance ({_ddl(PERFORMANCE_SCHEMA)}) USING parquet"
    )
    rows = []
    for table in ("predictions", "model_performance"):
        for i, f in enumerate(spark.table(f"{database}.{table}").schema.fields):
            rows.append((table, i + 1, f.name, f.dataType.simpleString()))
    return spark.createDataFrame(rows, "table_name string, position int, column_name string, data_type string")


# ---------------------------------------------------------------------------------------
# Models


def model_store(spark: SparkSession) -> str:
    """Folder of fitted models shared by jobs, keyed by the fingerprint of their input."""
    return f"{checkpoint_root(spark)}/screenloop-model-store"


def training_fingerprint(train: DataFrame, label: str = LABEL, params: dict | None = None) -> str:
    """A fingerprint of the weighted patterns a fit would see, computed as one aggregate."""
    p = weighted_patterns(train.filter(F.col(label).isin(0, 1)), label)
    h = p.agg(
        F.sum(F.xxhash64(*[F.col(c) for c in (*FLAGS, label, "weight")]).cast("decimal(38,0)")).alias("h"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    params = {**GBT_PARAMS, **(params or {})}
    tag = "-".join(f"{k}{params[k]}" for k in sorted(params))
    return f"{h['h']}-{h['n']}-{tag}".replace(".", "p")


def _store_entry(train: DataFrame, label: str, params: dict | None) -> str:
    return f"{model_store(train.sparkSession)}/gbt-{training_fingerprint(train, label, params)}"


def _load_stored(spark: SparkSession, entry: str) -> PipelineModel | None:
    """The model of a store entry, if one was completely written (its marker exists)."""
    try:
        marker = spark.read.text(f"{entry}/ready-*").first()
    except Exception:
        return None
    return PipelineModel.load(f"{entry}/model-{marker['value']}") if marker else None


def remember(model: PipelineModel, train: DataFrame, label: str = LABEL, params: dict | None = None) -> None:
    """Record a fitted model in the model store under its input's fingerprint, so that
    scoring jobs on the same training input load it instead of fitting again.

    The model is written under a fresh name and published by a marker written after it, so
    a job lost half-way through saving leaves no entry that later jobs would try to load;
    two jobs storing the same fit both leave valid, identical copies."""
    entry = _store_entry(train, label, params)
    if _load_stored(train.sparkSession, entry) is not None:
        return
    token = uuid.uuid4().hex
    model.save(f"{entry}/model-{token}")
    train.sparkSession.createDataFrame([(token,)], "value string").coalesce(1).write.text(f"{entry}/ready-{token}")


def fit_or_load(train: DataFrame, label: str = LABEL, params: dict | None = None) -> PipelineModel:
    """The classifier for this training input: loaded from the model store when the same
    patterns were fitted before, else fitted and recorded there. A fit is deterministic in
    its weighted patterns and parameters, so reuse returns the same model."""
    stored = _load_stored(train.sparkSession, _store_entry(train, label, params))
    if stored is not None:
        return stored
    model = mdl.fit_classifier(train, label=label, params=params)
    remember(model, train, label, params)
    return model


def split_and_fit(training: DataFrame) -> tuple[DataFrame, PipelineModel]:
    """Stratified 80/20 split (label Cases, seed 42) and a classifier fitted on the train
    part. The split is persisted, with the lab number, flags and label of every row, so that both
    parts come from one evaluation of it; the fit is recorded in the model store."""
    split = stratified_split(training, LABEL, TEST_SIZE, SPLIT_SEED).select("lab_no", *FLAGS, LABEL, "split").persist()
    train = split.filter(F.col("split") == "train")
    model = mdl.fit_classifier(train)
    remember(model, train)
    return split, model


def initial_training(
    training: DataFrame, ws: Workspace, as_of: str
) -> tuple[DataFrame, PipelineModel]:
    """Split, fit, evaluate and save the first model, then record its metrics and metadata.

    Appends one performance history row and one metadata record. Returns the summary row
    and the fitted model."""
    spark = training.sparkSession
    split, model = split_and_fit(training)
    try:
        version = spark.range(1).select(version_from_ts(timestamp_lit(as_of))).first()[0]
        model_path = ws.path("models", f"screening_model_{version}")
        model.save(model_path)
        test = split.filter(F.col("split") == "test")
        scored = mdl.score(model, test.select(*FLAGS, LABEL), keep=[LABEL])
        summary = binary_metrics(
            scored.withColumn("_v", F.lit(version)), by=["_v"], predicted="prediction", actual=LABEL
        )
        counts = split.groupBy().agg(
            F.count_if(F.col("split") == "train").cast("long").alias("training_samples"),
            F.count_if(F.col("split") == "test").cast("long").alias("test_samples"),
        )
        correct = (F.col("accuracy") * F.col("support")).cast("double")
        row = summary.crossJoin(counts).select(
            F.col("_v").alias("model_version"),
            "training_samples",
            "test_samples",
            "accuracy",
            "precision",
            "recall",
            "f1",
            F.round(correct).cast("long").alias("correct"),
            (2 * F.round(correct) - F.col("support")).cast("double").alias("reward_sum"),
            ((2 * F.round(correct) - F.col("support")) / F.col("support")).alias("avg_reward"),
            F.lit(EPSILON).alias("epsilon"),
            F.col("support").alias("_total"),
        ).persist()
        perf = row.select(
            timestamp_lit(as_of).alias("metric_timestamp"),
            "model_version",
            "accuracy",
            F.col("precision").alias("precision_score"),
            "recall",
            F.col("f1").alias("f1_score"),
            F.col("_total").cast("int").alias("total_predictions"),
            F.col("correct").cast("int").alias("correct_predictions"),
            "reward_sum",
            "avg_reward",
        )
        init_tables(spark, ws.database)
        record_performance(perf, ws)
        meta = row.select(
            "model_version",
            timestamp_lit(as_of).alias("training_date"),
            F.lit("gradient_boosted_trees+epsilon_greedy").alias("model_type"),
            F.array(*[F.lit(f) for f in FLAGS]).alias("feature_columns"),
            F.lit(LABEL).alias("target_column"),
            F.struct(
                "accuracy", "precision", "recall", F.col("f1").alias("f1_score")
            ).alias("metrics"),
            F.col("training_samples").cast("int").alias("training_samples"),
            F.col("test_samples").cast("int").alias("test_samples"),
            "epsilon",
            F.lit(model_path).alias("model_path"),
        )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {ws.table('model_metadata')} ({_ddl(METADATA_SCHEMA)}) USING parquet"
        )
        meta.write.insertInto(ws.table("model_metadata"))
        out = row.drop("_total")
        out = spark.createDataFrame(out.collect(), out.schema)
        row.unpersist()
        return out, model
    finally:
        split.unpersist()


# ---------------------------------------------------------------------------------------
# Continuous learning


def evaluate_challenger_run(
    training: DataFrame, log: DataFrame, as_of: str, days: int = RETRAIN_WINDOW_DAYS
) -> tuple[DataFrame, PipelineModel]:
    """Train a challenger on training rows plus recent feedback and measure it on its
    validation split and on the recent feedback (which overlaps its training rows, as the
    retraining job does; see ``learning_cycle``)."""
    rset = retraining_set(training, log, as_of, days, keyed=True)
    split = stratified_split(rset, LABEL, TEST_SIZE, SPLIT_SEED).select(*FLAGS, LABEL, "split").persist()
    try:
        model = mdl.fit_classifier(split.filter(F.col("split") == "train"))
        recent = feedback_since(log, as_of, days)
        metrics = mdl.evaluate_challenger(model, split.filter(F.col("split") == "test"), recent)
        metrics = metrics.sparkSession.createDataFrame(metrics.collect(), metrics.schema)
        return metrics, model
    finally:
        split.unpersist()


def holdout_comparison(
    training: DataFrame,
    log: DataFrame,
    champion: PipelineModel,
    as_of: str,
    days: int = RETRAIN_WINDOW_DAYS,
    holdout_fraction: float = 0.2,
    seed: int = SPLIT_SEED,
) -> tuple[DataFrame, PipelineModel]:
    """Score the deployed model and a challenger on the same held-out recent feedback.

    Recent confirmed predictions are split by a seeded hash of their id: the held-out part is
    never trained on; the challenger trains on the training rows plus the rest. Returns two
    rows (model 'champion' and 'challenger': rows, accuracy, precision, recall, f1) and the
    challenger. This removes the bias of judging a challenger on its own training feedback."""
    recent = feedback_since(log, as_of, days)
    held = unit_draw(F.col("prediction_id"), seed, "holdout") < F.lit(holdout_fraction)
    held_out = recent.filter(held)
    rest = log.join(held_out.select("prediction_id"), "prediction_id", "left_anti")
    rset = retraining_set(training, rest, as_of, days)
    challenger = mdl.fit_classifier(rset)
    rows = held_out.select(*FLAGS, F.col("actual_result").cast("int").alias("_y"))
    scored = mdl.score(champion, rows, keep=["_y"]).withColumn("model", F.lit("champion")).unionByName(
        mdl.score(challenger, rows, keep=["_y"]).withColumn("model", F.lit("challenger"))
    )
    m = binary_metrics(scored, by=["model"], predicted="prediction", actual="_y").select(
        "model", F.col("support").alias("rows"), "accuracy", "precision", "recall", "f1"
    )
    return m.sparkSession.createDataFrame(m.collect(), m.schema), challenger


def champion_challenger_test(
    training: DataFrame, log: DataFrame, as_of: str, days: int = RETRAIN_WINDOW_DAYS, params: dict | None = None
) -> DataFrame:
    """Compare the logged answers with a retrained challenger's on results new to both.

    The results of the last ``days`` days are held out. The challenger is fitted on the retraining
    set as it was before them; the serving side is judged by the class it logged. One row: how
    often each is right, how many rows only one of them gets right, and whether the challenger's
    gain is worth a promotion (NULL without held-out rows)."""
    cutoff = (dt.datetime.fromisoformat(as_of) - dt.timedelta(days=days)).isoformat(sep=" ")
    held_out = feedback_since(log, as_of, days).filter(
        F.col("predicted_case").isNotNull() & (F.col("feedback_timestamp") > timestamp_lit(cutoff))
    )
    challenger = mdl.fit_classifier(retraining_set(training, log, cutoff, days), params=params)
    scored = mdl.score(challenger, held_out, keep=["predicted_case", "actual_result"])
    serving = F.col("predicted_case") == F.col("actual_result")
    new = F.col("prediction") == F.col("actual_result")
    counts = scored.agg(
        count_if(F.lit(True)).alias("held_out"),
        count_if(serving).alias("_serving"),
        count_if(new).alias("_challenger"),
        count_if(serving & ~new).alias("serving_only"),
        count_if(new & ~serving).alias("challenger_only"),
    )
    accuracies = counts.withColumns(
        {f"{side}_accuracy": ratio(F.col(f"_{side}"), F.col("held_out")) for side in ("serving", "challenger")}
    )
    gain = F.col("challenger_accuracy") - F.col("serving_accuracy")
    return accuracies.select(
        "held_out",
        "serving_accuracy",
        "challenger_accuracy",
        "serving_only",
        "challenger_only",
        (gain >= MIN_ACCURACY_GAIN).alias("promote"),
    )


def default_candidates() -> dict[str, ProbabilisticClassifier]:
    """The base classifiers that are compared unless others are given."""
    boosting = GBTClassifier(
        maxIter=GBT_PARAMS["maxIter"], maxDepth=GBT_PARAMS["maxDepth"], stepSize=GBT_PARAMS["stepSize"], seed=GBT_PARAMS["seed"]
    )
    return {
        "gradient_boosting": boosting,
        "random_forest": RandomForestClassifier(numTrees=100, maxDepth=8, seed=GBT_PARAMS["seed"]),
    }


def compare_classifiers(
    training: DataFrame, ws: Workspace, candidates: dict[str, ProbabilisticClassifier] | None = None
) -> DataFrame:
    """Fit every candidate on the same training split and rank them on the same test split.

    ``candidates`` maps a name to any MLlib classifier with probabilities.
    The first-ranked model is saved under ``models/best`` in the workspace. One row per candidate
    with the sizes of both splits and the metrics of class 1."""
    spark = training.sparkSession
    split = stratified_split(training, LABEL, TEST_SIZE, SPLIT_SEED).select(*FLAGS, LABEL, "split").persist()
    try:
        train, test = (split.filter(F.col("split") == part) for part in ("train", "test"))
        models = {
            name: mdl.fit_classifier(train, classifier=classifier)
            for name, classifier in (candidates or default_candidates()).items()
        }
        scored = [mdl.score(m, test, keep=[LABEL]).withColumn("model_type", F.lit(name)) for name, m in models.items()]
        judged = binary_metrics(reduce(DataFrame.unionByName, scored), ["model_type"], "prediction", LABEL)
        best_first = Window.orderBy(F.desc("accuracy"), F.desc("f1"), "model_type")  # one row per candidate
        ranked = judged.select(
            "model_type",
            F.lit(train.count()).cast("long").alias("training_rows"),
            F.lit(test.count()).cast("long").alias("test_rows"),
            "accuracy",
            "precision",
            "recall",
            "f1",
            F.row_number().over(best_first).alias("rank"),
        )
        ranked.write.format("parquet").saveAsTable(ws.table("classifier_comparison"))
    finally:
        split.unpersist()
    result = spark.table(ws.table("classifier_comparison"))
    best = result.filter(F.col("rank") == 1).first()
    if best is not None:
        models[best["model_type"]].save(ws.path("models", "best"))
    return result


def learning_cycle(
    training: DataFrame,
    log: DataFrame,
    perf: DataFrame,
    ws: Workspace | None,
    as_of: str,
    daily: int = DAILY_THRESHOLD,
    total: int = TOTAL_THRESHOLD,
    days: int = RETRAIN_WINDOW_DAYS,
    min_gain: float = MIN_ACCURACY_GAIN,
    champion: PipelineModel | None = None,
    recent: DataFrame | None = None,
) -> DataFrame:
    """One continuous-learning run, returning one status row.

    Checks the trigger; if it fires, trains a challenger on training rows plus the last
    ``days`` days of feedback, scores it on that feedback and compares its accuracy with the
    newest history row. Only on a gain of at least ``min_gain`` is the model saved and its
    feedback metrics appended to the history (when a workspace is given).

    The challenger is judged on feedback that is mostly in its own training set, against a
    score stored from different data; that bias is kept deliberately so that decisions
    match the scheduled job's. Passing the deployed ``champion`` switches to the fair mode:
    both models are scored on the same held-out feedback (``holdout_comparison``) and the
    gain is measured between them.

    The whole log only serves to count results for the trigger. All later steps share one copy of
    the last ``days`` days of feedback; a caller that can read those without the rest of the log
    passes them as ``recent``."""
    spark = log.sparkSession
    schema = (
        "status string, reason string, trigger string, model_version string, new_accuracy double, "
        "new_f1 double, current_accuracy double, accuracy_improvement double, f1_improvement double"
    )
    trig = retrain_trigger(log, as_of, daily, total, days).first()
    if trig["decision"] == "skipped":
        reason = f"Insufficient feedback - Daily: {trig['daily_count']}/{daily}, Total: {trig['total_count']}/{total}"
        return spark.createDataFrame([("skipped", reason, None, None, None, None, None, None, None)], schema)
    # Without the log's other texts, copies are dropped by hashing instead of sorting.
    needed = ("prediction_id", *FLAGS, "actual_result", "feedback_timestamp")
    log = written_aside(feedback_since(log if recent is None else recent, as_of, days).select(*needed), "recent-feedback")
    if champion is not None:
        compared, model = holdout_comparison(training, log, champion, as_of, days)
        fb = compared.filter(F.col("model") == "challenger").first()
        base_row = compared.filter(F.col("model") == "champion").first()
        base = {"accuracy": base_row["accuracy"], "f1_score": base_row["f1"]} if base_row else None
    else:
        metrics, model = evaluate_challenger_run(training, log, as_of, days)
        fb = metrics.filter(F.col("dataset") == "feedback").first()
        base = latest_performance(perf).first()
    version = spark.range(1).select(version_from_ts(timestamp_lit(as_of))).first()[0]
    new_acc = float(fb["accuracy"]) if fb else 0.0
    new_f1 = float(fb["f1"]) if fb else 0.0
    cur_acc = float(base["accuracy"]) if base else 0.0
    cur_f1 = float(base["f1_score"]) if base else 0.0
    gain = new_acc - cur_acc
    updated = gain >= min_gain
    if updated and ws is not None:
        model.save(ws.path("models", "promoted", f"screening_model_{version}"))
        init_tables(spark, ws.database)
        n = int(fb["rows"])
        correct = int(round(new_acc * n))
        perf_row = spark.range(1).select(
            timestamp_lit(as_of).alias("metric_timestamp"),
            F.lit(version).alias("model_version"),
            F.lit(new_acc).alias("accuracy"),
            F.lit(float(fb["precision"])).alias("precision_score"),
            F.lit(float(fb["recall"])).alias("recall"),
            F.lit(new_f1).alias("f1_score"),
            F.lit(n).cast("int").alias("total_predictions"),
            F.lit(correct).cast("int").alias("correct_predictions"),
            F.lit(float(2 * correct - n)).alias("reward_sum"),
            F.lit((2 * correct - n) / n if n else 0.0).alias("avg_reward"),
        )
        record_performance(perf_row, ws)
    return spark.createDataFrame(
        [(
            "updated" if updated else "not_updated",
            None if updated else "insufficient_improvement",
            trig["decision"],
            version if updated else None,
            new_acc,
            new_f1,
            cur_acc,
            gain,
            new_f1 - cur_f1,
        )],
        schema,
    )


# ---------------------------------------------------------------------------------------
# Serving


def serve_prediction_requests(
    requests: DataFrame,
    model: PipelineModel,
    model_version: str | None,
    ws: Workspace | None = None,
    with_flags: bool = False,
    epsilon: float | None = None,
    seed: int = SPLIT_SEED,
) -> DataFrame:
    """Validate requests, score the accepted ones, log them as pending and answer each.

    One response row per distinct request id. Accepted rows get a prediction id derived from
    the request id (so a replayed request gets the same id and is logged once), the greedy
    class, both probabilities, the result text, the model version and their receipt time.
    With a workspace, accepted predictions are appended to the log table, rejected requests
    to a quarantine folder with their errors, and the responses are written to a table that
    is returned. ``with_flags`` keeps the parsed flags
    in the responses (NULL for rejected requests). With ``epsilon`` the answered class follows
    the epsilon-greedy policy (a seeded per-request coin; probabilities unchanged); by default
    serving answers the greedy class."""
    spark = requests.sparkSession
    # Parse first (row by row, no shuffle), then drop repeated request rows on the parsed
    # columns: copies are identical, and the shuffle then moves flags instead of bodies.
    parsed = request_checks(requests).select(
        "request_id",
        "received_at",
        "body",
        "errors",
        "valid",
        F.col("_patient_id").alias("patient_id"),
        *[F.col(f"_{f}").alias(f) for f in FLAGS],
    )
    if ws is not None:
        # The log, the quarantine and the responses all read the parsed rows: parse once.
        parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
    # Accepted and rejected requests take one pass: a rejected one is matched to scores as well, which
    # its answer then leaves out.
    scored = mdl.score(model, parsed.drop("body").dropDuplicates(["request_id", "valid"]))
    pid = F.concat_ws(
        "-",
        *[F.substring(F.sha2(F.concat(F.lit("request:"), F.col("request_id").cast("string")), 256), s, n)
          for s, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))],
    )
    if epsilon is not None:
        scored = scored.withColumn("prediction_id", pid)
        policy = mdl.epsilon_greedy(
            scored.filter("valid").withColumnRenamed("prediction", "_greedy"), "prediction_id", "_greedy", epsilon, seed
        ).select("prediction_id", F.col("action").alias("prediction"))
        scored = scored.drop("prediction").join(policy, "prediction_id", "left").drop("prediction_id")
    valid = F.col("valid")
    out = scored.select(
        "request_id",
        F.when(valid, "accepted").otherwise("rejected").alias("status"),
        "errors",
        "patient_id",
        F.when(valid, pid).alias("prediction_id"),
        *[F.when(valid, F.col(c)).alias(c) for c in ("prediction", "probability_positive", "probability_negative")],
        F.when(valid, F.when(F.col("prediction") == 1, "Positive").otherwise("Negative")).alias("result"),
        F.when(valid, F.lit(model_version)).cast("string").alias("model_version"),
        F.when(valid, F.col("received_at")).alias("timestamp"),
        *[F.col(f) if with_flags else F.when(valid, F.col(f)).alias(f) for f in FLAGS],
    )
    if ws is not None:
        # Requests are scored once, for this table; the log is filled from it.
        out.write.format("parquet").saveAsTable(ws.table("responses"))
        answered = spark.table(ws.table("responses"))
        init_tables(spark, ws.database)
        answered.filter(F.col("status") == "accepted").select(
            "prediction_id", "patient_id", F.col("timestamp").alias("prediction_timestamp"), *FLAGS,
            F.col("prediction").alias("predicted_case"),
            F.col("probability_positive").alias("prediction_probability"),
            "model_version",
            F.lit(None).cast("int").alias("actual_result"),
            F.lit(None).cast("timestamp").alias("feedback_timestamp"),
            F.lit(None).cast("boolean").alias("model_correct"),
        ).write.insertInto(ws.table("predictions"))
        parsed.filter(~F.col("valid")).select("request_id", "received_at", "body", "errors").dropDuplicates(
            ["request_id"]
        ).write.mode("append").parquet(ws.path("quarantine", "prediction_requests"))
        parsed.unpersist()
        out = answered
    return out if with_flags else out.drop(*FLAGS)


# ---------------------------------------------------------------------------------------
# Exports and history


#: Times in exports: ISO 8601 with microseconds and offset.
EXPORT_TIME = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def export_predictions_csv(
    log: DataFrame,
    path: str,
    cap: int | None = 10000,
    start: str | None = None,
    end: str | None = None,
    status: str = "all",
    include_symptoms: bool = True,
) -> DataFrame:
    """Write the newest ``cap`` predictions, filtered by prediction date range and status, to
    one CSV file set with a header row. Returns the exported rows."""
    rows = filter_log(newest(log, cap), start=start, end=end)
    if status not in ("all", "confirmed", "pending"):
        raise ValueError(f"unknown status {status!r}")
    rows = filter_status(rows, pending=status in ("all", "pending"), confirmed=status in ("all", "confirmed"))
    cols = [
        "prediction_id", "patient_id", "prediction_timestamp", "predicted_case", "prediction_probability",
        "model_version", "actual_result", "feedback_timestamp", "model_correct",
    ]
    if include_symptoms:
        cols += list(FLAGS)
    out = rows.select(*cols)
    # A capped export is at most ``cap`` rows, so it is written as a single part file; an
    # uncapped one keeps its partitions and is written in parallel.
    sink = out.coalesce(1) if cap is not None else out
    # Ids are written as they are, with their outer blanks.
    sink.write.options(**CSV_WRITE, timestampFormat=EXPORT_TIME).csv(path)
    return out


def read_export(spark: SparkSession, path: str, include_symptoms: bool = True) -> DataFrame:
    """Read an export written by ``export_predictions_csv`` with its declared types."""
    schema = (
        "prediction_id string, patient_id string, prediction_timestamp timestamp, predicted_case int, "
        "prediction_probability double, model_version string, actual_result int, "
        "feedback_timestamp timestamp, model_correct boolean"
    )
    if include_symptoms:
        schema += ", " + ", ".join(f"{f} int" for f in FLAGS)
    # With the line end named, those inside a text are left as they are.
    return spark.read.options(**CSV_READ, lineSep="\n", timestampFormat=EXPORT_TIME).schema(schema).csv(path)


def refresh_dashboard(log: DataFrame, history: DataFrame, ws: Workspace) -> DataFrame:
    """Compute the dashboard's ten panels and publish each as a table of its name.

    The canonical log is written once and every panel reads that copy, so the panels agree with
    each other and the log is deduplicated once. Returns the number of rows of each panel."""
    spark = log.sparkSession
    table_overwrite(log, ws.table("dashboard_log"))
    state = spark.table(ws.table("dashboard_log"))
    panels = {
        "performance_history": ranking.performance_history(history),
        "latest_metrics": ranking.latest_metrics(history),
        "prediction_summary": reports.prediction_summary(state),
        "daily_accuracy": reports.daily_accuracy(state),
        "recent_report": ranking.recent_report(state),
        "feedback_progress": reports.feedback_progress(state),
        "symptom_frequency": reports.symptom_frequency(state),
        "hourly_volume": reports.hourly_volume(state),
        "version_accuracy": reports.version_accuracy(state),
        "confusion_counts": reports.confusion_counts(state),
    }
    for name, panel in panels.items():
        table_overwrite(panel, ws.table(name))
    counts = [
        spark.table(ws.table(name)).agg(F.lit(name).alias("panel"), F.count(F.lit(1)).alias("row_count")) for name in panels
    ]
    return reduce(DataFrame.unionByName, counts)


def performance_rows(log: DataFrame, as_of: str, model_version: str | None = None) -> DataFrame:
    """Performance history rows per model version from its confirmed predictions."""
    rows = log if model_version is None else log.filter(F.col("model_version") == model_version)
    m = binary_metrics(rows)
    correct = F.round(F.col("accuracy") * F.col("support"))
    return m.select(
        timestamp_lit(as_of).alias("metric_timestamp"),
        "model_version",
        "accuracy",
        F.col("precision").alias("precision_score"),
        "recall",
        F.col("f1").alias("f1_score"),
        F.col("support").cast("int").alias("total_predictions"),
        correct.cast("int").alias("correct_predictions"),
        (2 * correct - F.col("support")).cast("double").alias("reward_sum"),
        ((2 * correct - F.col("support")) / F.col("support")).alias("avg_reward"),
    )


def record_performance(rows: DataFrame, ws: Workspace) -> None:
    """Append rows to the performance history unless it holds their version and time already, so that a
    retried job doesn't count twice."""
    history = rows.sparkSession.table(ws.table("model_performance"))
    there = history.select("model_version", "metric_timestamp")
    rows.join(there, ["model_version", "metric_timestamp"], "left_anti").select(*rows.columns).write.insertInto(
        ws.table("model_performance")
    )


def log_performance(log: DataFrame, ws: Workspace, as_of: str, model_version: str | None = None) -> DataFrame:
    """Compute performance rows and append them to the history table; returns the rows."""
    spark = log.sparkSession
    init_tables(spark, ws.database)
    rows = performance_rows(log, as_of, model_version)
    record_performance(rows, ws)
    return rows

def daily_training_run(
    raw_encounters: DataFrame,
    log: DataFrame,
    history: DataFrame,
    ws: Workspace,
    as_of: str,
    recent: DataFrame | None = None,
) -> DataFrame:
    """The scheduled daily run: prepare the training data, train an initial model, then run
    the learning cycle (which takes ``recent``), in that order. The workspace's history starts from ``history`` and
    keeps every row (initialisation never resets it). Returns one row per step."""
    spark = log.sparkSession
    init_tables(spark, ws.database)
    history.select(*PERFORMANCE_SCHEMA.fieldNames()).write.insertInto(ws.table("model_performance"))
    prepared = prepare_training_data(raw_encounters, ws)
    training = prepared["training"]
    n_rows = training.count()
    # A version is the time of its training: the initial model's lies a second before the cycle's.
    earlier = (dt.datetime.fromisoformat(as_of) - dt.timedelta(seconds=1)).isoformat(sep=" ")
    summary, _ = initial_training(training, ws, earlier)
    first = summary.first()
    cycle = learning_cycle(training, log, spark.table(ws.table("model_performance")), ws, as_of, recent=recent).first()
    schema = "step int, name string, status string, model_version string, detail string"
    return spark.createDataFrame(
        [
            (1, "prepare_training_data", "done", None, f"{n_rows} training rows"),
            (2, "initial_training", "done", first["model_version"], f"test accuracy {first['accuracy']:.4f}"),
            (3, "learning_cycle", cycle["status"], cycle["model_version"], cycle["reason"] or cycle["trigger"]),
        ],
        schema,
    )
