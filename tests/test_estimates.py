"""Tests that estimates and samples stay within their stated error bounds."""

import math
from bisect import bisect_left, bisect_right
from statistics import mean

import pytest

from blotter.estimates import addresses, queries
from blotter.estimates.id_filter import build_id_filter
from blotter.estimates.sampling import review_sample
from blotter.sources.tables import read_table, read_tables
from blotter.statements import load_statement
from tests.support import connect_duckdb, collect_sorted


@pytest.fixture(params=["awkward_dir", "large_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def query_by_group(data_dir: str, sql: str) -> dict[tuple, tuple]:
    return {row[:2]: row[2:] for row in connect_duckdb(data_dir).sql(sql).fetchall()}


def test_approx_distinct_addresses_are_within_five_percent(spark, folder):
    exact = query_by_group(
        folder,
        f"""
        SELECT district, year(start_ts), count(*), count(DISTINCT (city, block_address))
        FROM ({load_statement("labelled")})
        WHERE start_ts IS NOT NULL AND block_address IS NOT NULL
        GROUP BY ROLLUP (district, year(start_ts))""",
    )
    estimates = collect_sorted(queries.approx_distinct_addresses(spark, folder))
    assert len(estimates) == len(exact)
    for district, year, incident_count, estimate in estimates:
        row_count, distinct_count = exact[district, year]
        assert incident_count == row_count and abs(estimate - distinct_count) <= max(
            2, 0.05 * distinct_count
        )


def test_address_estimates_ignore_duplicates_and_partitioning(spark, large_dir):
    incidents_df, cities_df = read_tables(spark, large_dir, "crime_incidents", "cities")

    def collect_estimates(df):
        estimates_df = addresses.estimate_distinct_addresses(
            addresses.address_sketches(df, cities_df)
        )
        return collect_sorted(estimates_df.drop("incidents"))

    baseline = collect_estimates(incidents_df)
    assert (
        baseline
        == collect_estimates(incidents_df.union(incidents_df))
        == collect_estimates(incidents_df.repartition(7))
    )


def test_address_estimates_are_accurate_at_high_cardinality(spark, small_dir):
    incidents_df = spark.range(1_000_000).selectExpr(
        "'Kelm' AS city",
        "string(id) AS block_address",
        "make_timestamp_ntz(IF(id < 190000, 2018, IF(id < 400000, 2019, 2020)), 1, 1, 0, 0, 0)"
        " AS start_ts",
    )
    sketches_df = addresses.address_sketches(
        incidents_df, read_table(spark, small_dir, "cities")
    )
    for *_, row_count, estimate in collect_sorted(
        addresses.estimate_distinct_addresses(sketches_df)
    ):
        assert estimate == pytest.approx(row_count, rel=0.03)


def test_approx_quantiles_are_observed_delays_within_rank_tolerance(spark, folder):
    exact = query_by_group(
        folder,
        f"""
        SELECT district, severity, list(delay_seconds ORDER BY delay_seconds)
        FROM ({load_statement("delays")}) GROUP BY ALL""",
    )
    estimates = collect_sorted(queries.approx_delay_quantiles(spark, folder))
    assert len(estimates) == len(exact)
    for district, severity, n, *quantiles in estimates:
        (delays,) = exact[district, severity]
        assert n == len(delays) and quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(delays, value) + 1
            max_rank = bisect_right(delays, value)
            tolerance = 0.002 * n + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * n <= max_rank + tolerance
            )


def test_stratified_sample_is_complete_weighted_and_unbiased(spark, folder):
    strata = query_by_group(
        folder,
        f"""
        SELECT district, severity, list(record_no ORDER BY record_no)
        FROM ({load_statement("labelled")}) GROUP BY ALL""",
    )
    sample = collect_sorted(queries.review_sample(spark, folder))
    relative_ranks = []
    for stratum, (population,) in strata.items():
        stratum_size, sample_size = len(population), min(20, len(population))
        draws = [row[2:] for row in sample if row[:2] == stratum]
        assert [(draw_no, *rest) for draw_no, _, *rest in draws] == [
            (draw_no, stratum_size, stratum_size / sample_size)
            for draw_no in range(1, sample_size + 1)
        ]
        relative_ranks += [
            (population.index(record_no) + 0.5) / stratum_size
            for _, record_no, *_ in draws
        ]
    assert len({row[3] for row in sample}) == len(relative_ranks)
    assert abs(mean(relative_ranks) - 0.5) <= 1.5 / math.sqrt(len(relative_ranks))


def test_sample_depends_on_seed_but_not_row_order(spark, data_dir):
    incidents_df, cities_df = read_tables(spark, data_dir, "crime_incidents", "cities")
    sample = collect_sorted(review_sample(incidents_df, cities_df))
    assert (
        collect_sorted(review_sample(incidents_df.repartition(7), cities_df)) == sample
    )
    assert collect_sorted(review_sample(incidents_df, cities_df, seed=1)) != sample


def test_id_filter_has_no_false_negatives_and_few_false_positives(spark, folder):
    exact = query_by_group(
        folder,
        f"""
        SELECT incident_id, count(*),
               (incident_id IN (SELECT incident_id FROM crime_incidents)) IS TRUE
        FROM ({load_statement("export_text")}) WHERE incident_id IS NOT NULL GROUP BY incident_id""",
    )
    filter_results = {
        row[:2]: row[2] for row in collect_sorted(queries.seen_id_filter(spark, folder))
    }
    assert filter_results.keys() == exact.keys()
    assert all(filter_results[key] for key, (is_stored,) in exact.items() if is_stored)
    new_id_results = [
        filter_results[key] for key, (is_stored,) in exact.items() if not is_stored
    ]
    assert sum(new_id_results) <= 0.01 * len(new_id_results) + 10


def test_saved_id_filter_stays_within_size_limit(spark, folder, tmp_path):
    incidents_df = read_table(spark, folder, "crime_incidents")
    build_id_filter(incidents_df).write.parquet(f"{tmp_path}/filter")
    size_bytes = sum(file.stat().st_size for file in (tmp_path / "filter").iterdir())
    assert size_bytes <= 3 * incidents_df.count() + 4_096
