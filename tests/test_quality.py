"""Tests for data quality checks: written output and behaviour the reference SQL does not cover."""

import random

import pytest

from blotter.quality import queries
from blotter.quality.deliveries import (
    duplicate_conflicts,
    route_batches_by_quality,
    validate_batches,
)
from blotter.quality.places import misplaced_incidents, repair_city_names
from blotter.sources.tables import read_table, read_tables
from blotter.statements import load_statement
from blotter.warehouse.dictionary import COLUMN_DESCRIPTIONS
from tests.support import (
    assert_matches_sql,
    connect_duckdb,
    get_physical_plan,
    raw,
    make_incidents,
    table,
    collect_sorted,
)


def test_batches_are_routed_intact_to_passed_or_quarantine(spark, tmp_path):
    valid = {
        "incident_id": "1",
        "start_date_time": "1/1/2022",
        "latitude": "1",
        "longitude": "0",
    }
    no_id = valid | {"incident_id": "N/A"}
    no_position = valid | {"latitude": "0"}
    batches = {1: [valid, valid, no_id, no_position], 2: [valid, valid, no_position]}
    raw_df = raw(
        spark,
        *(
            row | {"batch_no": batch_no}
            for batch_no, batch in batches.items()
            for row in batch
        ),
    )
    assert collect_sorted(route_batches_by_quality(raw_df, str(tmp_path))) == [
        (1, 4, 1, 0, 1, True),
        (2, 3, 0, 0, 1, False),
    ]
    for folder, batch_no in (("passed", 1), ("quarantine", 2)):
        written_df = spark.read.parquet(f"{tmp_path}/{folder}")
        assert collect_sorted(written_df) == collect_sorted(
            raw_df.filter(f"batch_no = {batch_no}")
        )
    assert collect_sorted(validate_batches(raw_df, max_bad_share=1 / 3), "passed") == [
        (True,),
        (True,),
    ]


def test_duplicate_conflicts_uses_one_shuffle_and_no_broadcast(spark, data_dir):
    assert (
        get_physical_plan(queries.duplicate_conflicts(spark, data_dir)).count(
            "Exchange"
        )
        == 1
    )


@pytest.mark.parametrize("copies, shuffles", [(1, 1), (400, 3)])
def test_duplicate_conflicts_handles_edge_cases_with_and_without_skew(
    spark, copies, shuffles
):
    # Synthetic rows: missing IDs and values, and variants that normalize to the same record.
    missing_id_rows = [
        {},
        {"incident_id": "", "city": "unknown", "start_date_time": "soon"},
        {
            "incident_id": "N/A",
            "crime_name1": "Murder",
            "latitude": "0.0",
            "longitude": "1",
        },
        {"crime_name1": "Murder", "latitude": "-0.0", "longitude": "1.0"},
    ]
    duplicate_rows = [{"row_no": 0, "incident_id": "1", "crime_name1": "Arson"}] * 2
    conflicts_df = duplicate_conflicts(
        raw(spark, *missing_id_rows * copies, *duplicate_rows, {"incident_id": "2"})
    )
    assert get_physical_plan(conflicts_df).count("Exchange") == shuffles
    assert collect_sorted(conflicts_df) == [
        (None, 4 * copies, 1, 2, "UNKNOWN", "SEVERE"),
        ("1", 2, 0, 1, "MODERATE", "MODERATE"),
    ]


def test_profile_computes_exact_statistics_for_every_column(spark, awkward_dir):
    connection = connect_duckdb(awkward_dir)
    expected = []
    columns = read_table(spark, awkward_dir, "crime_incidents").dtypes
    for position, (name, dtype) in enumerate(columns, start=1):
        max_length_sql = "max(length(value))" if dtype == "string" else "NULL"
        (stats,) = connection.sql(f"""
            SELECT coalesce(sum(n) FILTER (value IS NULL), 0), count(value),
                   coalesce(max(n) FILTER (value IS NOT NULL), 0), {max_length_sql}
            FROM (SELECT {name} AS value, count(*) AS n FROM crime_incidents GROUP BY 1)
        """).fetchall()
        expected.append((name, position, dtype, *stats, COLUMN_DESCRIPTIONS[name]))
    assert collect_sorted(
        queries.data_dictionary_profile(spark, awkward_dir)
    ) == sorted(expected)


def test_fuzzy_city_matching_equals_brute_force_on_short_similar_names(spark):
    rng = random.Random(5)
    names = sorted(
        {"".join(rng.choices("abcÉ ", k=rng.randrange(1, 9))) for _ in range(600)}
    )
    reference_names = ["", *rng.sample(names, 30)]
    cities_df = table(spark, "cities", [{"city": name} for name in reference_names])
    incidents_df = make_incidents(
        spark, *({"city": name} for name in names if name not in reference_names)
    )
    expected_df = spark.sql(
        """SELECT city, min_by(listed, (edits, listed)) FILTER (WHERE edits <= 2) FROM (
            SELECT i.city, c.city AS listed, levenshtein(lower(i.city), lower(c.city)) AS edits
            FROM {incidents} AS i, {cities} AS c) GROUP BY city""",
        incidents=incidents_df,
        cities=cities_df,
    )
    repairs_df = repair_city_names(incidents_df, cities_df)
    assert collect_sorted(repairs_df, "city", "suggested_city") == collect_sorted(
        expected_df
    )


def test_nearest_city_is_found_across_pages(spark, data_dir):
    misplaced_df = misplaced_incidents(
        *read_tables(spark, data_dir, "crime_incidents", "cities"), page_size=20
    )
    assert_matches_sql(misplaced_df, load_statement("misplaced_incidents"), data_dir)
