"""Check that every job with a SQL spec matches its output on sample and edge-case data."""

from importlib import import_module
from importlib.resources import files

import pytest

from clickloom.specs import load_spec_sql
from tests.comparing import assert_same_table, run_sql

SPECIFIED_JOBS = sorted(
    (package, sql_file.name.removesuffix(".sql"))
    for package in ("clickloom.plans", "clickloom.streaming", "clickloom.analytics")
    for sql_file in (files(package) / "sql").iterdir()
)


@pytest.mark.parametrize(
    ("package", "name"), SPECIFIED_JOBS, ids=[name for _, name in SPECIFIED_JOBS]
)
def test_job_output_matches_sql_spec(spark, data_dir, package, name):
    job = getattr(import_module(f"{package}.jobs"), name)
    assert_same_table(
        job(spark, data_dir), run_sql(load_spec_sql(package, name), data_dir)
    )
