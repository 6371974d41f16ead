"""Tests for the physical plan properties that jobs rely on at scale."""

import io
import re
from contextlib import redirect_stdout

import pytest

from blotter.cleaning.incidents import clean_incidents, clean_values
from blotter.jobs import discover_jobs
from blotter.operators.joins import filter_new_rows
from blotter.session import temporary_settings
from blotter.sources.tables import read_table, read_tables
from tests.support import get_physical_plan

JOBS = discover_jobs()


def test_cleaning_partially_deduplicates_before_single_shuffle(spark, data_dir):
    plan = get_physical_plan(
        clean_incidents(read_table(spark, data_dir, "incident_export"))
    )
    _, before_shuffle = plan.split("Exchange")
    assert re.search(r"WindowGroupLimit .*Partial", before_shuffle)
    assert "Python" not in plan


def test_hot_keys_are_deduplicated_before_anti_join(spark, data_dir, no_broadcast):
    raw_df, existing_df = read_tables(
        spark, data_dir, "incident_export", "crime_incidents"
    )
    plan = get_physical_plan(
        filter_new_rows(clean_incidents(raw_df), existing_df, "incident_id")
    )
    assert plan.index("LeftAnti") < plan.index("WindowGroupLimit")


def test_cleaning_codegen_stays_under_jit_method_size_limit(spark, data_dir):
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        with redirect_stdout(io.StringIO()) as output:
            clean_values(read_table(spark, data_dir, "incident_export")).explain(
                "codegen"
            )
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", output.getvalue()))) < 8_000
    )


@pytest.mark.parametrize(
    "name, columns",
    [
        ("severity_by_city", {"row_no", "incident_id", "crime_name1", "city"}),
        ("severity_sql_function", {"start_ts", "crime_name1"}),
        ("severity_by_district", {"crime_name1", "city", "district"}),
        ("shift_profile", {"start_ts", "crime_name1", "shift", "from_hour", "to_hour"}),
        ("high_rate_cities", {"city", "population"}),
        ("city_name_repair", {"city"}),
        ("density_heatmap", {"latitude", "longitude"}),
        ("repeat_addresses", {"start_ts", "city", "block_address"}),
        ("review_sample", {"record_no", "crime_name1", "city", "district"}),
    ],
)
def test_reports_prune_columns_and_use_equi_joins(
    spark, data_dir, no_broadcast, name, columns
):
    plan = get_physical_plan(JOBS[name](spark, data_dir))
    schemas = " ".join(re.findall(r"ReadSchema: struct<(.*)>", plan))
    assert set(re.findall(r"(\w+):", schemas)) == columns
    assert not re.search("Cartesian|Broadcast|Python", plan)


def test_filters_are_pushed_down_to_scan(spark, data_dir):
    assert "GreaterThanOrEqual(latitude,-90.0)" in get_physical_plan(
        JOBS["geo_hotspots"](spark, data_dir)
    )
