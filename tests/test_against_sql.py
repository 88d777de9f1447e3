"""Test every job that can be expressed in SQL against its reference query in DuckDB."""

import importlib
import pkgutil

import pytest

from reportflow import plans, streaming
from reportflow.cli import JOBS
from reportflow.plans.staff_sql import DEPARTMENT_TOP_SALARIES
from reportflow.sources.tables import register_views
from tests.support import assert_matches_sql

# Each reference query is a constant in a *_sql module, named after its job in uppercase.
SQL_BY_JOB = {
    name.lower(): sql
    for package in (plans, streaming)
    for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    if module.name.endswith("_sql")
    for name, sql in vars(importlib.import_module(module.name)).items()
    if name.lower() in JOBS
}

# Jobs that compute approximations, train models, emit JSON or parse workbooks. Other test modules cover them.
JOBS_WITHOUT_SQL = {
    "approx_cancelling_clients",
    "approx_column_profile",
    "approx_distinct_products",
    "approx_return_percentiles",
    "cancellation_risk_model",
    "ingest_folder",
    "metadata_code_audit",
    "metadata_patch_bodies",
    "scheduled_workbook_etl",
    "stream_header_alerts",
    "stream_workbook_ingest",
    "symbol_return_clusters",
    "workbook_header_log",
    "workbook_ingest",
    "workbook_sheet_rows",
    "workbook_titles",
    "workbook_validation",
    "workbook_version_changes",
}


def test_every_job_has_reference_sql_unless_exempt():
    assert set(JOBS) - set(SQL_BY_JOB) == JOBS_WITHOUT_SQL


@pytest.mark.parametrize("name", SQL_BY_JOB)
def test_job_matches_sql(spark, data_dir, name):
    assert_matches_sql(JOBS[name](spark, data_dir), data_dir, SQL_BY_JOB[name])


def test_registered_views_can_be_queried_with_spark_sql(spark, awkward_dir):
    assert "employees" in register_views(spark, awkward_dir)
    assert_matches_sql(
        spark.sql(DEPARTMENT_TOP_SALARIES), awkward_dir, DEPARTMENT_TOP_SALARIES
    )
