"""Tests for row key invariants, file sort order and file pruning in the key store."""

from collections import Counter
from itertools import groupby, pairwise, product

import pyarrow.parquet as pq
import pytest

from blotter.keystore import queries, store
from blotter.keystore.balance import estimate_split_points
from blotter.keystore.keys import KEY_FIELDS, with_row_key
from blotter.keystore.ranges import build_range_report
from blotter.session import temporary_settings
from blotter.sources.scratch import materialize
from blotter.sources.tables import read_table
from blotter.statements import load_statement
from tests.support import assert_matches_sql, at, make_incidents, table, collect_sorted


def test_row_keys_are_unique_and_sort_by_city_and_time_for_edge_cases(spark):
    strings = ["", "a", "a#", "a%23", "a ", "a!", "a#-#", "=", "none", "\x00", "🚓"]
    timestamps = [
        "0001-01-01",
        "1969-12-31 23:59:59.999999",
        "1970-01-01",
        "9999-12-31",
    ]
    key_tuples = list(product(strings, [None, *map(at, timestamps)], [None, *strings]))
    keyed_df = with_row_key(
        make_incidents(spark, *(dict(zip(KEY_FIELDS, row)) for row in key_tuples))
    )
    rows = collect_sorted(keyed_df, "row_key", "bucket", "city", "start_ts")

    assert len({key for key, *_ in rows}) == len(key_tuples)
    assert all(int(key[0], 16) == bucket for key, bucket, *_ in rows)
    timestamp_groups = [
        [row[3] for row in group if row[3]]
        for _, group in groupby(rows, lambda row: row[1:3])
    ]
    assert len(timestamp_groups) == len({row[1:3] for row in rows})
    assert all(start_times == sorted(start_times) for start_times in timestamp_groups)


def test_each_city_and_day_is_distributed_across_buckets(spark, awkward_dir):
    keyed_df = queries.rowkey_table(spark, awkward_dir)
    source_df = read_table(spark, awkward_dir, "crime_incidents")
    assert collect_sorted(keyed_df, "record_no", *KEY_FIELDS) == collect_sorted(
        source_df, "record_no", *KEY_FIELDS
    )
    for group_expr in ("city", "date(start_ts)"):
        keys = set(
            collect_sorted(
                keyed_df.selectExpr(f"{group_expr} AS part", "bucket", "row_key")
            )
        )
        group_counts = Counter(group for group, _, _ in keys)
        bucket_counts = Counter((group, bucket) for group, bucket, _ in keys)
        assert all(
            count <= group_counts[group] / 12 + 30
            for (group, _), count in bucket_counts.items()
        )


def read_keys_by_file(df, *columns: str) -> list[list[tuple]]:
    arrow_tables = (
        pq.read_table(path, columns=list(columns)) for path in df.inputFiles()
    )
    return sorted(
        list(zip(*arrow_table.to_pydict().values())) for arrow_table in arrow_tables
    )


def test_store_is_written_in_key_order(spark, small_dir, many_tasks):
    keys_by_file = read_keys_by_file(queries.rowkey_table(spark, small_dir), "row_key")
    keys = [key for file_keys in keys_by_file for key in file_keys]
    assert len(keys_by_file) > 16 and keys == sorted(keys)


def test_cells_store_latest_values_in_files_with_disjoint_key_ranges(
    spark, awkward_dir, many_tasks
):
    cells_df = queries.rowkey_cells(spark, awkward_dir)
    assert_matches_sql(
        cells_df.drop("row_key"), load_statement("newest_cells"), awkward_dir
    )
    assert (
        with_row_key(cells_df.withColumn("kept", cells_df.row_key))
        .filter("kept <> row_key")
        .isEmpty()
    )
    keys_by_file = read_keys_by_file(cells_df, "row_key", "qualifier")
    assert len(keys_by_file) > 1 and all(
        file_keys == sorted(file_keys) for file_keys in keys_by_file
    )
    assert all(
        prev_keys[-1][0] < next_keys[0][0]
        for prev_keys, next_keys in pairwise(keys_by_file)
    )


def test_lookups_and_range_scans_respect_exact_city_and_bounds(spark, database):
    noon = at("2020-01-01 12:00")
    rows = [
        {"city": "O'K", "start_ts": noon},
        {"city": "O'K"},
        {"city": "O'Kay", "start_ts": noon},
    ]
    key_store = store.write_store(make_incidents(spark, *rows), database)

    fetched_df = key_store.fetch(
        table(spark, "lookup_requests", [rows[1], {}]), ["record_no"]
    )
    assert collect_sorted(fetched_df) == [(1, 2)]

    requests = [
        {"city": "O'K"},
        {"city": "O'K", "from_ts": noon},
        {"city": "O'K", "to_ts": noon},
    ]
    report_df = build_range_report(key_store, table(spark, "range_requests", requests))
    assert collect_sorted(report_df, "range_id", "incidents") == [(1, 1), (2, 1)]


def test_lookups_and_range_scans_prune_files(spark, database, data_dir, many_tasks):
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": 100}):
        key_store = store.write_store(
            read_table(spark, data_dir, "crime_incidents"), database
        )
    stored_df = key_store.rows.select("*", "_metadata.file_name")
    expected_df = stored_df.filter(
        "city BETWEEN 'D' AND 'H' AND year(start_ts) IN (2018, 2020)"
    )

    def get_scanned_files(df):
        return {
            path.split("bucket=")[1] for path in df.inputFiles() if "bucket=" in path
        }

    expected_files = {
        f"{bucket}/{name}"
        for bucket, name in collect_sorted(expected_df, "bucket", "file_name")
    }
    assert (
        expected_df.count() > 128 and expected_df.select("city").distinct().count() > 8
    )
    lookups_df = materialize(
        expected_df.selectExpr("record_no AS lookup_id", *KEY_FIELDS)
    )
    fetched_df = key_store.fetch(lookups_df, ["record_no"])
    assert fetched_df.filter("lookup_id = record_no").count() == expected_df.count()
    assert (
        get_scanned_files(fetched_df) == expected_files
        and len(expected_files) < len(key_store.rows.inputFiles()) / 2
    )

    periods_df = materialize(
        expected_df.selectExpr(
            "city",
            "make_timestamp_ntz(year(start_ts), 1, 1, 0, 0, 0) AS from_ts",
            "from_ts + INTERVAL '1' YEAR AS to_ts",
        )
    )
    scanned_df = key_store.scan_periods(periods_df, ["record_no"])
    assert collect_sorted(scanned_df) == collect_sorted(expected_df, "record_no")
    # A file whose key range spans a period cannot be pruned, even if none of its rows match.
    assert len(get_scanned_files(scanned_df) - expected_files) <= 2


@pytest.mark.parametrize(
    "folder, rows", [("small_dir", 1), ("small_dir", 40), ("large_dir", 80_000)]
)
def test_split_points_are_within_rank_tolerance(spark, request, folder, rows):
    source_df = read_table(spark, request.getfixturevalue(folder), "crime_incidents")
    incidents_df = materialize(source_df.limit(rows).repartition(5))
    sort_columns = ["city", "start_ts", "record_no"]
    rank_by_row = {
        row: rank
        for rank, row in enumerate(collect_sorted(incidents_df, *sort_columns), start=1)
    }
    split_ranks = [
        rank_by_row[row[1:]]
        for row in collect_sorted(
            estimate_split_points(incidents_df), "split_no", *sort_columns
        )
    ]
    assert len(split_ranks) == 31 and split_ranks == sorted(split_ranks)
    row_count = len(rank_by_row)
    assert all(
        abs(rank - i * row_count / 32) <= 0.002 * row_count + 1
        for i, rank in enumerate(split_ranks, start=1)
    )
