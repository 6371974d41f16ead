"""Tests for analyses that share a single scan of the incidents table."""

import pytest

from blotter.plans import analysis_batch
from blotter.plans.analysis_batch import ANALYSES, run_analysis_batch
from blotter.reports import tallies
from blotter.sources.catalog import attach_tables, scan_table, snapshot
from blotter.statements import load_statement
from blotter.warehouse.versions import VersionPublisher
from tests.support import (
    assert_matches_sql,
    at,
    with_read_counter,
    make_incidents,
    collect_sorted,
)

# Synthetic rows with missing values, invalid coordinates and a timestamp in a daylight-saving gap.
EDGE_CASE_ROWS = [
    {},
    {"city": None, "crime_name1": "Murder", "start_ts": at("2021-03-14 02:30")},
    {"city": "", "crime_name1": "", "latitude": 39.0},
    {"latitude": float("nan"), "longitude": float("inf")},
    {"latitude": 91.0, "longitude": 0.0, "start_ts": at("1969-12-31 23:59")},
    {"latitude": -0.001, "longitude": 180.0, "crime_name1": "Arson"},
]


def test_batch_scans_incidents_at_most_twice_for_all_analyses_and_total(
    spark, database, awkward_dir, monkeypatch
):
    attach_tables(
        spark, awkward_dir, database, "crime_incidents", "cities", "shifts", "targets"
    )
    rows_read = spark.sparkContext.accumulator(0)

    def snapshot_with_read_counter(spark, database, table):
        df = snapshot(spark, database, table)
        return with_read_counter(df, rows_read) if table == "crime_incidents" else df

    monkeypatch.setattr(analysis_batch, "snapshot", snapshot_with_read_counter)
    run_analysis_batch(spark, database, publish=True)

    total_rows = scan_table(spark, database, "crime_incidents").count()
    assert total_rows <= rows_read.value <= 2 * total_rows
    assert collect_sorted(
        VersionPublisher(spark, database).versions(), "input_rows"
    ) == [(total_rows,)]
    for name in ANALYSES:
        assert_matches_sql(
            scan_table(spark, database, name), load_statement(name), awkward_dir
        )


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS * 2])
def test_shared_counts_match_individual_aggregations(spark, rows):
    incidents_df = make_incidents(spark, *rows)
    aggregations = [
        tallies.by_severity(),
        tallies.by_month(),
        tallies.by_hour(),
        tallies.by_cell(),
    ]
    shared_counts = tallies.SharedCounts(incidents_df, aggregations)
    assert shared_counts.total() == len(rows)
    for aggregation in (*aggregations, tallies.by_city()):
        assert (
            aggregation.of(shared_counts).dtypes == aggregation.of(incidents_df).dtypes
        )
        assert collect_sorted(aggregation.of(shared_counts)) == collect_sorted(
            aggregation.of(incidents_df)
        )
