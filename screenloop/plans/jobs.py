"""Ready-to-run jobs over a folder of the loop's Parquet tables.

Each function takes a ``SparkSession`` and the folder holding ``<table>.parquet`` files, runs
one report or step with its default parameters over the whole tables, and returns a
DataFrame. Jobs that write (tables, models, exports) do so in a fresh workspace under the
session's ``spark.checkpoint.dir``.

Reports of the newest N predictions read only the recent slice of the raw log that can hold
them (see ``recent_slice``), so their dedup and ordering touch a small part of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenloop.operators import feedback as fb
from screenloop.operators import audits, filters, intake, metrics, model, prepare, present, ranking, reports
from screenloop.operators.canonical import canonicalize_log, recent_slice
from screenloop.plans import backtest, pipeline
from screenloop.functions.exprs import timestamp_lit
from screenloop.schema import DEFAULT_AS_OF, FLAGS, LABEL
from screenloop.sources.tables import Workspace, read_table


def _raw(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "predictions")


def _log(spark: SparkSession, base: str) -> DataFrame:
    return canonicalize_log(_raw(spark, base))


def _confirmed_log(spark: SparkSession, base: str) -> DataFrame:
    """The canonical log of confirmed predictions only, filtered before the dedup (copies are
    identical), so pending rows never enter its shuffle."""
    return canonicalize_log(_raw(spark, base).filter(F.col("actual_result").isNotNull()))


def _feedback_window_log(spark: SparkSession, base: str, start, end) -> DataFrame:
    """The canonical log restricted to results received in [start, end].

    The window is a predicate on stored columns, so it is applied to the raw log (copies are
    identical, so filtering commutes with the dedup) where it reaches the Parquet scan."""
    fb_ts = F.col("feedback_timestamp")
    raw = _raw(spark, base).filter(F.col("actual_result").isNotNull() & (fb_ts >= start) & (fb_ts <= end))
    return canonicalize_log(raw)


def _recent_feedback(spark: SparkSession, base: str, days: int = 30) -> DataFrame:
    end = timestamp_lit(DEFAULT_AS_OF)
    return _feedback_window_log(spark, base, end - F.make_dt_interval(F.lit(days)), end)


def _recent_log(spark: SparkSession, base: str, n: int, pending_only: bool = False) -> DataFrame:
    raw = _raw(spark, base)
    if pending_only:
        raw = raw.filter(F.col("actual_result").isNull())
    return canonicalize_log(recent_slice(raw, n))


def _training(spark: SparkSession, base: str) -> DataFrame:
    return prepare.clean_encounters(read_table(spark, base, "encounters"))


def _fitted_model(spark: SparkSession, base: str):
    """The classifier trained as ``train_classifier`` does, from the model store if present."""
    split = prepare.stratified_split(_training(spark, base))
    return pipeline.fit_or_load(split.filter(F.col("split") == "train"))


# ----------------------------------------------------------------------------- reports


def performance_history(spark: SparkSession, base: str) -> DataFrame:
    return ranking.performance_history(read_table(spark, base, "model_performance"))


def latest_metrics(spark: SparkSession, base: str) -> DataFrame:
    return ranking.latest_metrics(read_table(spark, base, "model_performance"))


def prediction_summary(spark: SparkSession, base: str) -> DataFrame:
    return reports.prediction_summary(_log(spark, base))


def daily_accuracy(spark: SparkSession, base: str) -> DataFrame:
    return reports.daily_accuracy(_confirmed_log(spark, base))


def recent_report(spark: SparkSession, base: str) -> DataFrame:
    return ranking.recent_report(_recent_log(spark, base, 50), 50)


def feedback_progress(spark: SparkSession, base: str) -> DataFrame:
    return reports.feedback_progress(_log(spark, base))


def symptom_frequency(spark: SparkSession, base: str) -> DataFrame:
    return reports.symptom_frequency(_log(spark, base))


def hourly_volume(spark: SparkSession, base: str) -> DataFrame:
    return reports.hourly_volume(_log(spark, base))


def version_accuracy(spark: SparkSession, base: str) -> DataFrame:
    return reports.version_accuracy(_confirmed_log(spark, base))


def confusion_counts(spark: SparkSession, base: str) -> DataFrame:
    return reports.confusion_counts(_confirmed_log(spark, base))


def canonical_log(spark: SparkSession, base: str) -> DataFrame:
    return _log(spark, base)


def confusion_crosstab(spark: SparkSession, base: str) -> DataFrame:
    return reports.confusion_crosstab(_recent_log(spark, base, 1000), 1000)


def outcome_distribution(spark: SparkSession, base: str) -> DataFrame:
    return reports.outcome_distribution(_recent_log(spark, base, 1000), 1000)


def symptom_prevalence(spark: SparkSession, base: str) -> DataFrame:
    return reports.symptom_prevalence(_recent_log(spark, base, 1000), 1000)


def history_kpis(spark: SparkSession, base: str) -> DataFrame:
    return reports.history_kpis(_recent_log(spark, base, 50), 50)


def live_performance(spark: SparkSession, base: str) -> DataFrame:
    return reports.live_performance(_recent_log(spark, base, 1000), 1000)


def service_stats(spark: SparkSession, base: str) -> DataFrame:
    return reports.service_stats(_log(spark, base))


def feedback_status(spark: SparkSession, base: str) -> DataFrame:
    return reports.feedback_status(_log(spark, base))


def daily_feedback(spark: SparkSession, base: str) -> DataFrame:
    end = timestamp_lit(DEFAULT_AS_OF)
    start = F.date_sub(F.to_date(end), 7).cast("timestamp")
    return reports.daily_feedback(_feedback_window_log(spark, base, start, end), DEFAULT_AS_OF, 7)


def accuracy_alerts(spark: SparkSession, base: str) -> DataFrame:
    return reports.accuracy_alerts(_confirmed_log(spark, base))


def risk_band_calibration(spark: SparkSession, base: str) -> DataFrame:
    return reports.risk_band_calibration(_log(spark, base))


def pending_backlog_aging(spark: SparkSession, base: str) -> DataFrame:
    # Pending rows up to as_of is a predicate on stored columns: filter before the dedup.
    pending = _raw(spark, base).filter(
        F.col("actual_result").isNull() & (F.col("prediction_timestamp") <= timestamp_lit(DEFAULT_AS_OF))
    )
    return reports.pending_backlog_aging(canonicalize_log(pending), DEFAULT_AS_OF)


def feedback_latency_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return reports.feedback_latency_quantiles(_confirmed_log(spark, base))


def recent_predictions(spark: SparkSession, base: str) -> DataFrame:
    return ranking.recent_predictions(_recent_log(spark, base, 50), 50)


def pending_worklist(spark: SparkSession, base: str) -> DataFrame:
    return ranking.pending_worklist(_recent_log(spark, base, 10, pending_only=True), 10)


def cumulative_accuracy(spark: SparkSession, base: str) -> DataFrame:
    return ranking.cumulative_accuracy(_recent_log(spark, base, 50), 50)


def patient_history(spark: SparkSession, base: str) -> DataFrame:
    return ranking.patient_history(_log(spark, base))


def latest_model(spark: SparkSession, base: str) -> DataFrame:
    return ranking.latest_model(read_table(spark, base, "model_files"))


def model_inventory(spark: SparkSession, base: str) -> DataFrame:
    return ranking.model_inventory(
        read_table(spark, base, "model_files"),
        read_table(spark, base, "model_metadata"),
        read_table(spark, base, "model_performance"),
    )


# ----------------------------------------------------------------------------- filters


def filter_by_status(spark: SparkSession, base: str) -> DataFrame:
    return filters.filter_status(_log(spark, base), pending=True, confirmed=True)


def feedback_since(spark: SparkSession, base: str) -> DataFrame:
    end = timestamp_lit(DEFAULT_AS_OF)
    window = _feedback_window_log(spark, base, end - F.make_dt_interval(F.lit(30)), end)
    return filters.feedback_since(window, DEFAULT_AS_OF, 30)


def filter_log(spark: SparkSession, base: str) -> DataFrame:
    return filters.filter_log(_log(spark, base))


def lookup_prediction(spark: SparkSession, base: str) -> DataFrame:
    ids = fb.accepted_messages(read_table(spark, base, "lab_results"), copies=True)
    return filters.lookup_prediction(_log(spark, base), ids)


# ----------------------------------------------------------------------------- intake


def validate_requests(spark: SparkSession, base: str) -> DataFrame:
    """Check every request and write the checked requests once, with accepted and rejected ones
    (and their errors) in partitions of their own; returns each request's verdict.

    ``intake.split_checked`` reads either part of that table."""
    ws = Workspace.create(spark, "intake")
    checked = intake.request_checks(read_table(spark, base, "prediction_requests"))
    checked.write.format("parquet").partitionBy("valid").saveAsTable(ws.table("checked_requests"))
    return spark.table(ws.table("checked_requests")).select("request_id", "received_at", "valid", "errors")


def parse_requests(spark: SparkSession, base: str) -> DataFrame:
    return intake.parse_requests(read_table(spark, base, "prediction_requests"))


def validate_feedback(spark: SparkSession, base: str) -> DataFrame:
    return intake.validate_feedback(read_table(spark, base, "lab_results"))


def parse_result_forms(spark: SparkSession, base: str) -> DataFrame:
    return intake.parse_result_forms(read_table(spark, base, "result_forms"))


def require_symptoms(spark: SparkSession, base: str) -> DataFrame:
    return intake.require_symptoms(parse_requests(spark, base))


def default_patient_ids(spark: SparkSession, base: str) -> DataFrame:
    return intake.default_patient_ids(parse_requests(spark, base), "web")


# ----------------------------------------------------------------------------- feedback


def feedback_receipts(spark: SparkSession, base: str) -> DataFrame:
    return fb.feedback_receipts(_log(spark, base), read_table(spark, base, "lab_results"))


def unknown_feedback(spark: SparkSession, base: str) -> DataFrame:
    return fb.unknown_feedback(_log(spark, base), read_table(spark, base, "lab_results"))


def feedback_api_responses(spark: SparkSession, base: str) -> DataFrame:
    return fb.feedback_api_responses(_log(spark, base), read_table(spark, base, "lab_results"))


def apply_lab_results(spark: SparkSession, base: str) -> DataFrame:
    """Merge results into the log, write the updated log and return it as written."""
    ws = Workspace.create(spark, "feedback")
    messages = read_table(spark, base, "lab_results")
    updated = fb.apply_lab_results(_log(spark, base), messages, read_table(spark, base, "result_forms"))
    updated.write.format("parquet").saveAsTable(ws.table("prediction_log"))
    written = spark.table(ws.table("prediction_log"))
    # The written log has one row per prediction already, so the unknown-id report reads its
    # ids instead of deduplicating the raw log a second time.
    fb.unknown_feedback(written, messages).write.format("parquet").saveAsTable(ws.table("unknown_feedback"))
    return written


# ----------------------------------------------------------------------------- presentation


def symptom_summary(spark: SparkSession, base: str) -> DataFrame:
    return present.symptom_summary(_log(spark, base))


def risk_assessment(spark: SparkSession, base: str) -> DataFrame:
    return present.risk_assessment(_log(spark, base))


def prediction_responses(spark: SparkSession, base: str) -> DataFrame:
    return present.prediction_responses(_log(spark, base))


# ----------------------------------------------------------------------------- metrics and policy


def reward(spark: SparkSession, base: str) -> DataFrame:
    return metrics.reward(_log(spark, base))


def reward_totals(spark: SparkSession, base: str) -> DataFrame:
    return metrics.reward_totals(_confirmed_log(spark, base))


def binary_metrics(spark: SparkSession, base: str) -> DataFrame:
    return metrics.binary_metrics(_confirmed_log(spark, base))


def version_daily_metrics(spark: SparkSession, base: str) -> DataFrame:
    return metrics.version_daily_metrics(_confirmed_log(spark, base))


def classification_report(spark: SparkSession, base: str) -> DataFrame:
    return metrics.classification_report(_confirmed_log(spark, base))


def retrain_trigger(spark: SparkSession, base: str) -> DataFrame:
    return metrics.retrain_trigger(_confirmed_log(spark, base), DEFAULT_AS_OF)


def promotion_gate(spark: SparkSession, base: str) -> DataFrame:
    candidates = metrics.binary_metrics(_confirmed_log(spark, base))
    return metrics.promotion_gate(candidates, read_table(spark, base, "model_performance"))


def epsilon_greedy(spark: SparkSession, base: str) -> DataFrame:
    return model.epsilon_greedy(_log(spark, base))


# ----------------------------------------------------------------------------- training data


def null_profile(spark: SparkSession, base: str) -> DataFrame:
    return prepare.null_profile(read_table(spark, base, "encounters"))


def class_balance(spark: SparkSession, base: str) -> DataFrame:
    return prepare.class_balance(read_table(spark, base, "encounters"))


def feature_table(spark: SparkSession, base: str) -> DataFrame:
    ws = Workspace.create(spark, "features")
    pipeline.prepare_training_data(read_table(spark, base, "encounters"), ws)
    return spark.table(ws.table("features"))


def weighted_patterns(spark: SparkSession, base: str) -> DataFrame:
    return prepare.weighted_patterns(_training(spark, base))


def stratified_split(spark: SparkSession, base: str) -> DataFrame:
    return prepare.stratified_split(_training(spark, base)).select("lab_no", LABEL, "split")


def retraining_set(spark: SparkSession, base: str) -> DataFrame:
    end = timestamp_lit(DEFAULT_AS_OF)
    window = _feedback_window_log(spark, base, end - F.make_dt_interval(F.lit(30)), end)
    return prepare.retraining_set(_training(spark, base), window, DEFAULT_AS_OF, 30)


# ----------------------------------------------------------------------------- models


def train_classifier(spark: SparkSession, base: str) -> DataFrame:
    """Fit on the train split, save the model, and score the held-out split."""
    ws = Workspace.create(spark, "train")
    split, fitted = pipeline.split_and_fit(_training(spark, base))
    fitted.save(ws.path("models", "classifier"))
    test = split.filter(F.col("split") == "test").select("lab_no", LABEL, *FLAGS)
    scored = model.score(fitted, test, keep=["lab_no", LABEL])
    scored.select(
        "lab_no", LABEL, F.col("prediction").alias("predicted"), "probability_positive"
    ).write.format("parquet").saveAsTable(ws.table("scored_test_rows"))
    split.unpersist()
    return spark.table(ws.table("scored_test_rows"))


def batch_score(spark: SparkSession, base: str) -> DataFrame:
    fitted = _fitted_model(spark, base)
    return model.score(fitted, _log(spark, base).select("prediction_id", *FLAGS), keep=["prediction_id"])


def feature_importance(spark: SparkSession, base: str) -> DataFrame:
    return model.feature_importance(spark, _fitted_model(spark, base))


def refit_on_feedback(spark: SparkSession, base: str) -> DataFrame:
    ws = Workspace.create(spark, "refit")
    refitted, summary = model.refit_on_feedback(_log(spark, base))
    if refitted is not None:
        refitted.save(ws.path("models", "refitted"))
    return summary


def evaluate_challenger(spark: SparkSession, base: str) -> DataFrame:
    recent = _recent_feedback(spark, base)
    metrics_df, _ = pipeline.evaluate_challenger_run(_training(spark, base), recent, DEFAULT_AS_OF)
    return metrics_df


def initial_training(spark: SparkSession, base: str) -> DataFrame:
    ws = Workspace.create(spark, "initial")
    row, _ = pipeline.initial_training(_training(spark, base), ws, DEFAULT_AS_OF)
    return row


def learning_cycle(spark: SparkSession, base: str) -> DataFrame:
    ws = Workspace.create(spark, "cycle")
    return pipeline.learning_cycle(
        _training(spark, base),
        _confirmed_log(spark, base),
        read_table(spark, base, "model_performance"),
        ws,
        DEFAULT_AS_OF,
        recent=_recent_feedback(spark, base),
    )


def backtest_learning_cycles(spark: SparkSession, base: str) -> DataFrame:
    """The learning cycle replayed at the end of every day of the log."""
    return backtest.backtest_learning_cycles(
        _training(spark, base), _confirmed_log(spark, base), read_table(spark, base, "model_performance")
    )


def serve_prediction_requests(spark: SparkSession, base: str) -> DataFrame:
    ws = Workspace.create(spark, "serve")
    fitted = _fitted_model(spark, base)
    version = ranking.latest_model(read_table(spark, base, "model_files")).first()
    return pipeline.serve_prediction_requests(
        read_table(spark, base, "prediction_requests"), fitted, version["model_version"] if version else None, ws
    )


# ----------------------------------------------------------------------------- tables and exports


def init_tables(spark: SparkSession, base: str) -> DataFrame:
    """Create the tables, load the given log and history into them, and create them again:
    the second call must keep every row. Returns the column listing."""
    ws = Workspace.create(spark, "init")
    pipeline.init_tables(spark, ws.database)
    raw = _raw(spark, base)
    log_cols = [f.name for f in spark.table(ws.table("predictions")).schema.fields]
    canonicalize = canonicalize_log(raw)
    canonicalize.select(*log_cols).write.insertInto(ws.table("predictions"))
    read_table(spark, base, "model_performance").write.insertInto(ws.table("model_performance"))
    return pipeline.init_tables(spark, ws.database, reset_performance=False)


def log_performance(spark: SparkSession, base: str) -> DataFrame:
    ws = Workspace.create(spark, "perf")
    rows = pipeline.log_performance(_log(spark, base), ws, DEFAULT_AS_OF)
    return rows


def export_predictions_csv(spark: SparkSession, base: str) -> DataFrame:
    ws = Workspace.create(spark, "export")
    path = ws.path("exports", "predictions")
    pipeline.export_predictions_csv(_recent_log(spark, base, 10000), path, cap=10000)
    return pipeline.read_export(spark, path)


def prepare_training_data(spark: SparkSession, export_path: str) -> DataFrame:
    """Read the encounter CSV export at ``export_path``, profile and clean it, and replace
    the training and feature tables; returns the training table as written."""
    ws = Workspace.create(spark, "prepare")
    raw = pipeline.read_encounter_export(spark, export_path)
    return pipeline.prepare_training_data(raw, ws)["training"]


def daily_training_run(spark: SparkSession, base: str) -> DataFrame:
    ws = Workspace.create(spark, "daily")
    return pipeline.daily_training_run(
        read_table(spark, base, "encounters"),
        _confirmed_log(spark, base),
        read_table(spark, base, "model_performance"),
        ws,
        DEFAULT_AS_OF,
        recent=_recent_feedback(spark, base),
    )


def canonical_log_table(spark: SparkSession, base: str) -> DataFrame:
    """Write the canonical log as a table bucketed by prediction id and return it."""
    from screenloop.operators.canonical import materialize_canonical_log

    ws = Workspace.create(spark, "canonical")
    return materialize_canonical_log(_log(spark, base), ws.table("prediction_log"))


def pattern_calibration(spark: SparkSession, base: str) -> DataFrame:
    return reports.pattern_calibration(_log(spark, base))


def version_rollout(spark: SparkSession, base: str) -> DataFrame:
    return reports.version_rollout(_log(spark, base))


def patient_history_pages(spark: SparkSession, base: str) -> DataFrame:
    return ranking.patient_history_pages(_log(spark, base))


# ----------------------------------------------------------------------------- audits and comparisons


def table_preview(spark: SparkSession, base: str, table: str = "encounters", n: int = 10) -> DataFrame:
    """A few rows of a table as loaded."""
    return read_table(spark, base, table).limit(n)


def audit_training_data(spark: SparkSession, base: str) -> DataFrame:
    return audits.audit_encounters(read_table(spark, base, "encounters"))


def prediction_audit_trail(spark: SparkSession, base: str) -> DataFrame:
    return audits.prediction_audit_trail(
        _log(spark, base), read_table(spark, base, "lab_results"), read_table(spark, base, "result_forms")
    )


def weekly_drift(spark: SparkSession, base: str) -> DataFrame:
    return audits.weekly_drift(_log(spark, base), _training(spark, base))


def compare_classifiers(spark: SparkSession, base: str) -> DataFrame:
    return pipeline.compare_classifiers(_training(spark, base), Workspace.create(spark, "compare"))


def champion_challenger_test(spark: SparkSession, base: str) -> DataFrame:
    # The challenger learns from the 30 days before the held-out 30 days.
    end = timestamp_lit(DEFAULT_AS_OF)
    window = _feedback_window_log(spark, base, end - F.make_dt_interval(F.lit(60)), end)
    return pipeline.champion_challenger_test(_training(spark, base), window, DEFAULT_AS_OF, 30)


def refresh_dashboard(spark: SparkSession, base: str) -> DataFrame:
    ws = Workspace.create(spark, "dashboard")
    return pipeline.refresh_dashboard(_log(spark, base), read_table(spark, base, "model_performance"), ws)
