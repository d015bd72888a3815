"""Newest-first views, patient histories, model listings and the shape of the plans."""

from __future__ import annotations

from screenloop.operators import reports
from screenloop.operators.canonical import canonicalize_log
from screenloop.plans import jobs
from screenloop.sources.tables import read_table

from helpers import at


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_reports_run_without_python_and_scan_once(spark, sf001):
    for name in ("prediction_summary", "symptom_frequency", "daily_accuracy", "validate_requests",
                 "apply_lab_results", "patient_history", "binary_metrics"):
        df = getattr(jobs, name)(spark, sf001)
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan, name
    plan = _optimized(reports.symptom_frequency(canonicalize_log(read_table(spark, sf001, "predictions"))))
    assert plan.count("Relation ") == 1


def test_scans_read_only_needed_columns(spark, sf001):
    df = reports.hourly_volume(canonicalize_log(read_table(spark, sf001, "predictions")))
    scans = [line for line in _plan(df).splitlines() if "FileScan" in line]
    assert scans
    for scan in scans:
        read = scan.split("ReadSchema:")[1]
        assert "prediction_timestamp" in read and "diarrhea" not in read and "confidence" not in read


def test_bucketed_log_joins_results_without_shuffling_the_log(spark, sf001):
    from screenloop.operators import feedback
    from screenloop.operators.canonical import materialize_canonical_log
    from screenloop.sources.tables import Workspace

    ws = Workspace.create(spark, "test_bucketed")
    log = canonicalize_log(read_table(spark, sf001, "predictions"))
    table = materialize_canonical_log(log, ws.table("prediction_log"))
    assert sorted(map(tuple, table.collect())) == sorted(map(tuple, log.collect()))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = feedback.apply_lab_results(table, read_table(spark, sf001, "lab_results"))
        lines = _plan(joined).splitlines()
        scan = next(i for i, line in enumerate(lines) if "prediction_log" in line and "FileScan" in line)
        assert "Exchange" not in lines[scan - 1]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_latency_quantiles_within_rank_tolerance(spark, sf001):
    log = canonicalize_log(read_table(spark, sf001, "predictions"))
    got = {r["model_version"]: r for r in reports.feedback_latency_quantiles(log).collect()}
    rows = log.filter("actual_result IS NOT NULL AND feedback_timestamp >= prediction_timestamp").select(
        "model_version", "prediction_timestamp", "feedback_timestamp"
    ).collect()
    by_version: dict[str, list[float]] = {}
    for r in rows:
        hours = (r["feedback_timestamp"] - r["prediction_timestamp"]).total_seconds() / 3600
        by_version.setdefault(r["model_version"], []).append(hours)
    assert set(got) == set(by_version)
    for version, values in by_version.items():
        values.sort()
        n = len(values)
        assert got[version]["confirmed"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[version][col]
            lo = sum(1 for x in values if x < v - 1e-9)
            hi = sum(1 for x in values if x <= v + 1e-9)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (version, col)
