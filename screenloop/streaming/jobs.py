"""Continuous versions of scoring, result matching and the retrain signal.

Each stream is checkpointed, so a stopped query resumes where it left off. Writes inside
``foreachBatch`` are appends whose replays are harmless by construction:

- Scoring writes each micro-batch to a folder of its own. A replayed batch looks there for what
  it wrote before it was interrupted and appends only the rest.
- Results go to an append-only result store; the updated log is a view that applies the
  latest result per prediction (``max_by``), which ignores repeats and does not depend on
  arrival order -- so no watermark ever drops a late result. Compacting the store now and then
  keeps the view's cost at the number of predictions with results, not of results ever sent.
- The retrain signal stores (window, prediction id) pairs and counts distinct ids per window
  on read, so replays and late messages never double count.
- No micro-batch reads the prediction log: matching results to logged ids happens when the
  views are read, so a batch's cost depends on its own size, not on the log's.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from screenloop.operators.canonical import canonicalize_log
from screenloop.operators.feedback import FORM, MESSAGE, apply_feedback, latest_results
from screenloop.operators.intake import parse_result_forms, validate_feedback
from screenloop.plans.pipeline import serve_prediction_requests
from screenloop.schema import DAILY_THRESHOLD, FLAGS


@dataclass(frozen=True)
class StreamFolders:
    """Where a stream keeps its checkpoint and its outputs."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def output(self, name: str) -> str:
        return f"{self.root}/{name}"


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _run(writer, trigger_once: bool) -> StreamingQuery:
    return (writer.trigger(availableNow=True) if trigger_once else writer).start()


def _run_on_disk(spark: SparkSession, writer, trigger_once: bool) -> StreamingQuery:
    """Start a stream whose state lies on the executors' disks and in the checkpoint instead of in
    memory. A query takes the setting over when it starts, and keeps it when it resumes."""
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        return _run(writer, trigger_once)
    finally:
        if before is None:
            spark.conf.unset(STATE_STORE)
        else:
            spark.conf.set(STATE_STORE, before)


# ----------------------------------------------------------------------------- scoring


def _append_rest(rows: DataFrame, folder: str, *key: str) -> None:
    """Append the rows whose key isn't in ``folder`` yet. It holds one micro-batch, so the check
    costs no more than the batch."""
    try:
        there = rows.sparkSession.read.schema(rows.schema).parquet(folder).select(*key)
        rows = rows.join(there, [*key], "left_anti")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    rows.write.mode("append").parquet(folder)


def start_scoring(
    requests: DataFrame,
    model: PipelineModel,
    model_version: str | None,
    folders: StreamFolders,
    available_now: bool = True,
) -> StreamingQuery:
    """Validate, score and log a stream of prediction requests, each request once.

    Request ids seen are kept in the stream's state, so a copy that arrives in a later batch is
    dropped as well. That state grows with the requests, so it is kept on disk. Each micro-batch writes its responses, its accepted predictions (log folder) and
    its rejected requests with their errors (quarantine folder), all partitioned by ``batch``."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        # Every use of an unsaved batch would read its files and go through the state again.
        batch = batch.persist()
        responses = serve_prediction_requests(batch, model, model_version, ws=None, with_flags=True).persist()

        def write(rows: DataFrame, name: str, key: str = "request_id") -> None:
            _append_rest(rows, f"{folders.output(name)}/batch={batch_id}", key)

        try:
            write(responses.drop(*FLAGS), "responses")
            accepted = responses.filter(F.col("status") == "accepted")
            predictions = accepted.select(
                "prediction_id",
                "patient_id",
                F.col("timestamp").alias("prediction_timestamp"),
                *FLAGS,
                F.col("prediction").alias("predicted_case"),
                F.col("probability_positive").alias("prediction_probability"),
                "model_version",
                F.lit(None).cast("int").alias("actual_result"),
                F.lit(None).cast("timestamp").alias("feedback_timestamp"),
                F.lit(None).cast("boolean").alias("model_correct"),
            )
            write(predictions, "predictions", "prediction_id")
            rejected = responses.filter(F.col("status") == "rejected").select("request_id", "errors")
            write(batch.join(rejected, "request_id"), "quarantine")
        finally:
            responses.unpersist()
            batch.unpersist()

    once = requests.dropDuplicates(["request_id"])
    writer = once.writeStream.foreachBatch(each_batch).option("checkpointLocation", folders.checkpoint)
    return _run_on_disk(requests.sparkSession, writer, available_now)


def scored_responses(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """All responses written so far, one per request id."""
    return spark.read.parquet(folders.output("responses")).drop("batch")


# ----------------------------------------------------------------------------- results


def _result_rows(messages: DataFrame | None, forms: DataFrame | None) -> DataFrame:
    parts = []
    if messages is not None:
        v = validate_feedback(messages)
        parts.append(
            v.select(
                "prediction_id",
                "actual_result",
                F.col("received_at").alias("result_time"),
                F.lit(MESSAGE).alias("source"),
                F.col("message_id").alias("source_id"),
                F.col("error"),
            )
        )
    if forms is not None:
        f = parse_result_forms(forms)
        parts.append(
            f.select(
                "prediction_id",
                "actual_result",
                F.col("submitted_at").alias("result_time"),
                F.lit(FORM).alias("source"),
                F.col("form_id").alias("source_id"),
                F.when(F.col("status") != "accepted", F.col("status")).alias("error"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def start_result_stream(
    messages: DataFrame | None,
    forms: DataFrame | None,
    folders: StreamFolders,
    available_now: bool = True,
) -> StreamingQuery:
    """Store accepted lab results from messages and forms as they arrive, whatever their age.

    Each micro-batch writes its accepted results to the result store and its rejected ones
    (with the reason) to a rejects folder, both partitioned by ``batch``; a replay adds only what is
    missing. Nothing in a batch reads the prediction log, so a
    batch costs the same however large the log grows; matching to predictions, and reporting
    ids the log does not hold, happen when the log view is read."""
    rows = _result_rows(messages, forms)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        checked = batch.persist()
        try:
            accepted = checked.filter(F.col("error").isNull()).drop("error")
            for part, name in ((accepted, "results"), (checked.filter(F.col("error").isNotNull()), "rejects")):
                _append_rest(part, f"{folders.output(name)}/batch={batch_id}", "source", "source_id")
        finally:
            checked.unpersist()

    writer = rows.writeStream.foreachBatch(each_batch).option("checkpointLocation", folders.checkpoint)
    return _run(writer, available_now)


def _existing(spark: SparkSession, folder: str) -> DataFrame | None:
    """The table in a folder, or None before anything was written there. A damaged one raises."""
    try:
        return spark.read.parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _newest_snapshot(spark: SparkSession, folders: StreamFolders) -> tuple[int, DataFrame | None]:
    """The last batch that was compacted (-1 if none was), and the latest results up to it."""
    finished = _existing(spark, folders.output("snapshots"))
    last = finished.orderBy(F.desc("upto")).first() if finished is not None else None
    return (last["upto"], spark.read.parquet(last["path"])) if last else (-1, None)


def _stored_results(spark: SparkSession, folders: StreamFolders) -> DataFrame | None:
    """The newest snapshot and the results that came after it."""
    results = _existing(spark, folders.output("results"))
    upto, snapshot = _newest_snapshot(spark, folders)
    if results is None or snapshot is None:
        return results if results is None else results.drop("batch")
    return snapshot.unionByName(results.filter(F.col("batch") > upto).drop("batch"))


def compact_results(spark: SparkSession, folders: StreamFolders) -> int | None:
    """Reduce the stored results to the latest one per prediction, and return the last batch covered.

    It can run while the stream does: the newest batch may still be being written and is left for
    the next time. Only what came since the last snapshot is read beside it. Views read a snapshot
    once it is complete and listed; the batches themselves stay, as the record of all messages."""
    results = _existing(spark, folders.output("results"))
    newest = results.agg(F.max("batch")).first()[0] if results is not None else None
    upto, snapshot = _newest_snapshot(spark, folders)
    if newest is None or newest - 1 <= upto:
        return None
    rows = results.filter((F.col("batch") > upto) & (F.col("batch") < newest)).drop("batch")
    latest = latest_results(rows if snapshot is None else snapshot.unionByName(rows))
    path = f"{folders.output('latest')}/{uuid.uuid4().hex}"
    latest.select(*rows.columns).write.parquet(path)
    listed = spark.createDataFrame([(newest - 1, path)], "upto int, path string")
    listed.coalesce(1).write.mode("append").parquet(folders.output("snapshots"))
    return newest - 1


def current_log(spark: SparkSession, predictions_path: str, folders: StreamFolders) -> DataFrame:
    """The prediction log with every stored result applied, latest winning: the view the
    reports read while results keep streaming in. Before the first result there is no store yet;
    a store that can't be read raises."""
    log = canonicalize_log(spark.read.parquet(predictions_path))
    results = _stored_results(spark, folders)
    return log if results is None else apply_feedback(log, results)


def unknown_results(spark: SparkSession, predictions_path: str, folders: StreamFolders) -> DataFrame:
    """Stored result messages naming a prediction id that the log does not hold, one row per
    message, reported as the feedback API does."""
    ids = spark.read.parquet(predictions_path).select("prediction_id")
    messages = (
        spark.read.parquet(folders.output("results"))
        .filter(F.col("source") == MESSAGE)
        .dropDuplicates(["source_id"])
    )
    return messages.join(ids, "prediction_id", "left_anti").select(
        F.col("source_id").alias("message_id"),
        F.col("result_time").alias("received_at"),
        "prediction_id",
        F.lit("Prediction ID not found").alias("error"),
    )


# ----------------------------------------------------------------------------- retrain signal


def start_retrain_signal(
    messages: DataFrame,
    folders: StreamFolders,
    slide: str = "24 hours",
    available_now: bool = True,
) -> StreamingQuery:
    """Assign each accepted message to its 24-hour windows (UTC, starting at midnight,
    sliding by ``slide``) and store the (window, prediction id) pairs. A batch touches only
    its own messages; the check that an id is in the log happens when the signal is read."""
    v = validate_feedback(messages).filter(F.col("error").isNull() & F.col("prediction_id").isNotNull())
    pairs = v.select(F.window("received_at", "24 hours", slide).alias("w"), "prediction_id").select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "prediction_id"
    )

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch.dropDuplicates().write.mode("append").parquet(folders.output("pairs"))

    writer = pairs.writeStream.foreachBatch(each_batch).option("checkpointLocation", folders.checkpoint)
    return _run(writer, available_now)


def retrain_signal(
    spark: SparkSession, folders: StreamFolders, log: DataFrame, threshold: int = DAILY_THRESHOLD
) -> DataFrame:
    """Confirmations (distinct logged prediction ids) per window and whether the window is
    busy enough to fast-track retraining."""
    pairs = spark.read.parquet(folders.output("pairs")).join(
        log.select("prediction_id"), "prediction_id", "left_semi"
    )
    g = pairs.groupBy("window_start", "window_end").agg(
        F.count_distinct("prediction_id").alias("confirmations")
    )
    return g.select(
        "window_start", "window_end", "confirmations", (F.col("confirmations") >= threshold).alias("fast_track")
    )
