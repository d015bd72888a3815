"""Sources and sinks: the CSV export, schema-merging appends and catalog tables.

The rows below are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from screenloop.plans import pipeline
from screenloop.schema import EXPORT_HEADER, FLAGS
from screenloop.operators.prepare import clean_encounters, null_profile
from screenloop.sources.tables import Workspace, append_evolving, read_evolving

HEADER = ",".join(EXPORT_HEADER)


def test_export_with_spaced_header_and_odd_rows(spark, tmp_path):
    lines = [
        HEADER,
        "L1,F,34,38.5,Positive,1," + ",".join(["1"] * 10),
        'L2," F ",,101.3,"Positive (++)",,' + ",".join([""] * 10),
        "L2,m,999,,neg,0," + ",".join(["0"] * 10),
        'L3,"",5,36.6,,1,1,,0,1,0,1,0,1,0,1',
    ]
    path = tmp_path / "export.csv"
    path.write_text("\n".join(lines) + "\n")
    raw = pipeline.read_encounter_export(spark, str(path))
    assert raw.columns == list(EXPORT_HEADER)
    profile = {r["column_name"]: r["null_count"] for r in null_profile(raw).collect()}
    # A quoted empty field is empty text, an unquoted one is missing.
    assert profile["Thick Film"] == 1 and profile["Cases"] == 1 and profile["age"] == 1 and profile["sex"] == 0
    clean = {r["lab_no"] + str(r["age"]): r for r in clean_encounters(raw).collect()}
    assert len(clean) == 4
    odd = clean["L2None"]
    assert odd["sex"] == " F " and odd["Thick_Film"] == "Positive (++)" and odd["temperature"] == 101.3
    assert odd["Cases"] == 0 and all(odd[f] == 0 for f in FLAGS)
    assert clean["L2999"]["sex"] == "m"
    assert clean["L35"]["sex"] == "" and clean["L35"]["headache"] == 0
    inferred = pipeline.read_encounter_export(spark, str(path), infer=True)
    assert dict(inferred.dtypes)["age"] == "int" and dict(inferred.dtypes)["temperature"] == "double"


def test_schema_merging_append(spark, tmp_path):
    path = str(tmp_path / "log")
    a = spark.createDataFrame([("p1", 1, 0.9)], "prediction_id string, predicted_case int, prediction_probability double")
    b = spark.createDataFrame([("p2", 0, 0.8), ("p2", 0, 0.8)], "prediction_id string, prediction int, confidence double")
    append_evolving(a, path)
    append_evolving(b, path)
    got = read_evolving(spark, path)
    assert set(got.columns) == {"prediction_id", "predicted_case", "prediction_probability", "prediction", "confidence"}
    rows = sorted(map(tuple, got.select("prediction_id", "predicted_case", "prediction").collect()))
    assert rows == [("p1", 1, None), ("p2", None, 0), ("p2", None, 0)]


def test_init_tables_keeps_rows_and_resets_only_history(spark):
    ws = Workspace.create(spark, "test_init")
    listing = pipeline.init_tables(spark, ws.database).collect()
    assert [r["column_name"] for r in listing if r["table_name"] == "predictions"][:3] == [
        "prediction_id", "patient_id", "prediction_timestamp"
    ]
    spark.sql(f"INSERT INTO {ws.table('model_performance')} SELECT current_timestamp(), 'v', 1, 1, 1, 1, 1, 1, 1, 1")
    spark.sql(
        f"INSERT INTO {ws.table('predictions')} (prediction_id, prediction_timestamp) VALUES ('p', current_timestamp())"
    )
    pipeline.init_tables(spark, ws.database)
    assert spark.table(ws.table("model_performance")).count() == 1
    pipeline.init_tables(spark, ws.database, reset_performance=True)
    assert spark.table(ws.table("model_performance")).count() == 0
    assert spark.table(ws.table("predictions")).count() == 1


def test_export_csv_round_trip(spark, tmp_path):
    from screenloop.operators.canonical import canonicalize_log

    from helpers import at, raw_log

    rows = [dict(id=f"p{i}", ts=at(i * 30), cls=i % 2, prob=0.25 + 0.5 * (i % 2), actual=(1 if i % 3 == 0 else None),
                 fb_ts=(at(i * 30 + 1) if i % 3 == 0 else None)) for i in range(6)]
    log = canonicalize_log(raw_log(spark, rows))
    path = str(tmp_path / "export")
    written = pipeline.export_predictions_csv(log, path, cap=5, start="2025-07-01", end="2025-07-05", status="confirmed")
    back = pipeline.read_export(spark, path)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, written.collect()))
    assert sorted(r["prediction_id"] for r in back.collect()) == ["p3"]
    assert back.filter(F.col("model_correct").isNull()).count() == 0


def test_table_scan_projects_and_previews(spark):
    from screenloop.sources.tables import table_overwrite, table_scan

    ws = Workspace.create(spark, "test_scan")
    df = spark.createDataFrame([(i, f"v{i}") for i in range(10)], "k int, v string")
    table_overwrite(df, ws.table("t"))
    assert table_scan(spark, ws.table("t"), ["v"], limit=3).columns == ["v"]
    assert table_scan(spark, ws.table("t"), limit=3).count() == 3
    table_overwrite(df.select("k"), ws.table("t"))
    assert spark.table(ws.table("t")).columns == ["k"]


def test_validate_requests_job_quarantines_rejected(spark, small):
    from screenloop.operators import intake
    from screenloop.plans import jobs
    from screenloop.sources.tables import read_table

    got = sorted(map(tuple, jobs.validate_requests(spark, small).collect()))
    want = sorted(map(tuple, intake.validate_requests(read_table(spark, small, "prediction_requests")).collect()))
    assert got == want
