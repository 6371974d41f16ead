"""Tests that every job with a reference SQL statement exactly matches DuckDB's result for it."""

import pytest

from blotter.jobs import discover_jobs
from blotter.operators.skew import find_hot_keys
from blotter.sources.tables import read_table
from blotter.statements import load_job_statements
from tests.support import assert_matches_sql

JOBS = discover_jobs()
STATEMENTS = load_job_statements()


def test_every_statement_belongs_to_a_job():
    assert set(STATEMENTS) <= set(JOBS)


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_sql_on_sample_data(spark, data_dir, name):
    assert_matches_sql(JOBS[name](spark, data_dir), STATEMENTS[name], data_dir)


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_sql_on_edge_cases_without_broadcast(
    spark, awkward_dir, no_broadcast, name
):
    assert_matches_sql(JOBS[name](spark, awkward_dir), STATEMENTS[name], awkward_dir)


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_tables(spark, empty_dir, name):
    expected_row_counts = {
        "cleaning_audit": 8,
        "run_analyses": 6,
        "data_dictionary_profile": 14,
    }
    assert len(JOBS[name](spark, empty_dir).collect()) == expected_row_counts.get(
        name, 0
    )


def test_edge_case_tables_trigger_hot_key_detection(spark, awkward_dir):
    for name in ("crime_incidents", "incident_export", "severity_reviews"):
        assert "999999999" in find_hot_keys(
            read_table(spark, awkward_dir, name), "incident_id"
        )
