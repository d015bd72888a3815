"""Streams give the batch result after arriving in waves and restarting from a checkpoint."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from screenloop.operators import feedback, intake, model, prepare
from screenloop.operators.canonical import canonicalize_log
from screenloop.plans.pipeline import serve_prediction_requests
from screenloop.sources.tables import read_table
from screenloop.streaming import jobs as streams


def _waves(df, folder, waves=2):
    """Write ``df`` as ``waves`` appends of a few files each, returning after each wave."""
    rows = df.withColumn("_row", F.monotonically_increasing_id()).cache()
    n = rows.count()
    order = rows.orderBy("_row")
    for w in range(waves):
        lo, hi = n * w // waves, n * (w + 1) // waves
        part = order.limit(hi).offset(lo)
        part.repartitionByRange(3, "_row").drop("_row").write.mode("append").parquet(folder)
        yield w


def _stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


def _rows(df):
    return sorted(map(repr, map(tuple, df.collect())))


@pytest.fixture(scope="module")
def quick_model(spark, small):
    training = prepare.clean_encounters(read_table(spark, small, "encounters"))
    return model.fit_classifier(training, params={"maxIter": 10})


def test_scoring_stream_equals_batch(spark, small, tmp_path, quick_model):
    requests = read_table(spark, small, "prediction_requests")
    landing, folders = str(tmp_path / "in"), streams.StreamFolders(str(tmp_path / "out"))
    for _ in _waves(requests, landing):
        streams.start_scoring(_stream(spark, landing, requests.schema), quick_model, "v1", folders).awaitTermination()
    got = streams.scored_responses(spark, folders)
    want = serve_prediction_requests(requests, quick_model, "v1")
    assert _rows(got) == _rows(want)
    logged = spark.read.parquet(folders.output("predictions"))
    accepted = want.filter("status = 'accepted'").count()
    assert logged.count() == accepted  # each request once, also if copies came in different batches
    assert spark.read.parquet(folders.output("quarantine")).count() == want.filter("status = 'rejected'").count()
    assert canonicalize_log(logged).count() == accepted
    # The request ids seen are kept on disk: RocksDB stores its snapshots and logs as archives.
    state = tmp_path / "out" / "checkpoint" / "state"
    assert list(state.rglob("*.zip")) or list(state.rglob("*.changelog"))


def test_each_batch_is_read_once(spark, small, tmp_path, quick_model):
    requests = read_table(spark, small, "prediction_requests").limit(60)
    landing, folders = str(tmp_path / "in"), streams.StreamFolders(str(tmp_path / "out"))
    requests.coalesce(1).write.parquet(landing)
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(body):
        read.add(1)
        return body

    arriving = _stream(spark, landing, requests.schema).withColumn("body", counted("body"))
    streams.start_scoring(arriving, quick_model, "v1", folders).awaitTermination()
    assert read.value == spark.read.parquet(landing).count()


def test_replayed_batch_adds_nothing(spark, small, tmp_path, quick_model):
    requests = read_table(spark, small, "prediction_requests").limit(60)
    landing, folders = str(tmp_path / "in"), streams.StreamFolders(str(tmp_path / "out"))
    requests.coalesce(1).write.parquet(landing)

    def run():
        streams.start_scoring(_stream(spark, landing, requests.schema), quick_model, "v1", folders).awaitTermination()
        return {n: spark.read.parquet(folders.output(n)).count() for n in ("responses", "predictions", "quarantine")}

    first = run()
    assert first["responses"] == requests.select("request_id").distinct().count()
    # Without its commit mark, the batch counts as interrupted and runs again.
    for mark in (tmp_path / "out" / "checkpoint" / "commits").iterdir():
        mark.unlink()
    assert run() == first


def test_result_stream_equals_batch(spark, small, tmp_path):
    predictions = read_table(spark, small, "predictions")
    messages = read_table(spark, small, "lab_results")
    forms = read_table(spark, small, "result_forms")
    log_path = str(tmp_path / "log")
    folders = streams.StreamFolders(str(tmp_path / "results"))
    staged = zip(
        _waves(predictions, log_path),
        _waves(messages, str(tmp_path / "m")),
        _waves(forms, str(tmp_path / "f")),
    )
    for _ in staged:
        streams.start_result_stream(
            _stream(spark, str(tmp_path / "m"), messages.schema),
            _stream(spark, str(tmp_path / "f"), forms.schema),
            folders,
        ).awaitTermination()
    got = streams.current_log(spark, log_path, folders)
    want = feedback.apply_lab_results(canonicalize_log(predictions), messages, forms)
    assert _rows(got) == _rows(want)
    unknown = streams.unknown_results(spark, log_path, folders)
    want_unknown = feedback.unknown_feedback(canonicalize_log(predictions), messages)
    assert _rows(unknown) == _rows(want_unknown)


def test_compacted_results_give_the_same_log(spark, small, tmp_path):
    messages = read_table(spark, small, "lab_results")
    landing, folders = str(tmp_path / "in"), streams.StreamFolders(str(tmp_path / "out"))
    log = f"{small}/predictions.parquet"
    assert streams.compact_results(spark, folders) is None  # nothing stored yet
    covered = []
    for _ in _waves(messages, landing):
        streams.start_result_stream(_stream(spark, landing, messages.schema), None, folders).awaitTermination()
        before, unknown = (_rows(view(spark, log, folders)) for view in (streams.current_log, streams.unknown_results))
        covered.append(streams.compact_results(spark, folders))
        assert _rows(streams.current_log(spark, log, folders)) == before
        assert _rows(streams.unknown_results(spark, log, folders)) == unknown
    assert covered == [1, 4]  # of three batches a wave, the newest waits
    assert streams.compact_results(spark, folders) is None
    assert before == _rows(feedback.apply_lab_results(canonicalize_log(spark.read.parquet(log)), messages))
    # The last batch counts as interrupted and runs again.
    stored = spark.read.parquet(folders.output("results")).count()
    for mark in (tmp_path / "out" / "checkpoint" / "commits").glob("*5*"):
        mark.unlink()
    streams.start_result_stream(_stream(spark, landing, messages.schema), None, folders).awaitTermination()
    assert spark.read.parquet(folders.output("results")).count() == stored
    assert _rows(streams.current_log(spark, log, folders)) == before


def test_retrain_signal_equals_brute_force(spark, small, tmp_path):
    messages = read_table(spark, small, "lab_results")
    log = canonicalize_log(read_table(spark, small, "predictions"))
    landing = str(tmp_path / "in")
    for slide, hours in (("24 hours", 24), ("6 hours", 6)):
        folders = streams.StreamFolders(str(tmp_path / f"signal-{hours}"))
        for _ in _waves(messages, landing + str(hours)):
            streams.start_retrain_signal(
                _stream(spark, landing + str(hours), messages.schema), folders, slide=slide
            ).awaitTermination()
        got = {r["window_start"]: r["confirmations"] for r in streams.retrain_signal(spark, folders, log).collect()}
        ids = {r["prediction_id"] for r in log.select("prediction_id").collect()}
        accepted = intake.validate_feedback(messages).filter("error IS NULL").collect()
        want: dict = {}
        for r in accepted:
            if r["prediction_id"] not in ids:
                continue
            t = r["received_at"]
            base = dt.datetime(t.year, t.month, t.day, (t.hour // hours) * hours)
            start = base
            while start > t - dt.timedelta(hours=24):
                want.setdefault(start, set()).add(r["prediction_id"])
                start -= dt.timedelta(hours=hours)
        assert got == {k: len(v) for k, v in want.items()}


def test_unreadable_result_store_raises(spark, small, tmp_path):
    folders = streams.StreamFolders(str(tmp_path))
    log = f"{small}/predictions.parquet"
    assert streams.current_log(spark, log, folders).count() > 0  # no results yet
    (tmp_path / "results").mkdir()
    (tmp_path / "results" / "part-0.parquet").write_bytes(b"damaged file, made up for this test")
    with pytest.raises(Exception, match="(?i)parquet|footer"):
        streams.current_log(spark, log, folders).count()
