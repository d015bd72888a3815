"""Every report with a SQL statement returns the same rows as that statement in DuckDB."""

from __future__ import annotations

import pytest

from screenloop.operators.statements import STATEMENTS
from screenloop.plans import jobs

from conftest import assert_same_rows, data_dir, duck


def _prepare_from_export(spark, folder):
    """Write the encounters out as the CSV export (spaced header) and prepare from it."""
    import tempfile

    from screenloop.schema import EXPORT_HEADER
    from screenloop.sources.tables import CSV_WRITE, read_table

    path = tempfile.mkdtemp(prefix="export-", dir="/tmp") + "/encounters.csv"
    read_table(spark, folder, "encounters").toDF(*EXPORT_HEADER).write.options(**CSV_WRITE).csv(path)
    return jobs.prepare_training_data(spark, path)


WITH_INPUT = {"prepare_training_data": _prepare_from_export}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_report_matches_statement(spark, folder, name):
    con = duck(folder)
    job = getattr(jobs, name)
    df = job(spark, folder) if name not in WITH_INPUT else WITH_INPUT[name](spark, folder)
    expected = con.execute(STATEMENTS[name]).fetchall()
    cols = [d[0] for d in con.description]
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    assert_same_rows(df.collect(), expected)
