"""Tests for warehouse table layouts, failure recovery and idempotent reruns."""

import pytest

from blotter.cleaning.incidents import clean_incidents
from blotter.errors import InputError, VerificationError
from blotter.sources.catalog import replace_table, scan_table, describe_table
from blotter.sources.tables import read_table
from blotter.statements import load_statement
from blotter.warehouse import buckets, compaction, partitions, queries, versions
from blotter.warehouse.corrections import CorrectedIncidents
from blotter.warehouse.delay_medians import DelayMedians
from blotter.warehouse.load import load_warehouse
from blotter.warehouse.refresh import CountedIncidents, VersionedRefresh
from blotter.warehouse.years import with_start_year
from tests.support import (
    assert_matches_sql,
    at,
    with_failing_column,
    get_physical_plan,
    raw,
    make_incidents,
    collect_sorted,
)


def test_loaded_table_is_documented_partitioned_and_bucketed(spark, database):
    initial_df = clean_incidents(
        raw(spark, {"incident_id": "0", "start_date_time": "1/1/1999"})
    )
    cleaned_df = clean_incidents(
        raw(spark, {"city": " "}, {"incident_id": "1", "start_date_time": "1/1/2020"})
    )
    load_warehouse(initial_df, database, buckets=4)
    load_warehouse(cleaned_df, database)
    loaded_df = load_warehouse(cleaned_df, database)

    assert collect_sorted(loaded_df, "start_year", "incident_id", "city") == [
        (None, None, ""),
        (2020, "1", "Unknown"),
    ]
    columns = spark.catalog.listColumns(f"{database}.crime_incidents")
    assert all(column.description for column in columns)
    assert [column.name for column in columns if column.isPartition] == ["start_year"]
    assert [column.name for column in columns if column.isBucket] == ["incident_id"]
    assert describe_table(spark, database, "crime_incidents")["Num Buckets"] == "4"


def test_load_rejects_schema_mismatch(spark, database):
    cleaned_df = clean_incidents(raw(spark, {}))
    with pytest.raises(InputError, match="latitude is string, not double"):
        load_warehouse(cleaned_df.withColumn("latitude", cleaned_df.city), database)
    with pytest.raises(InputError, match="date_valid"):
        load_warehouse(cleaned_df.drop("date_valid"), database)
    assert spark.catalog.listTables(database) == []


def test_load_does_not_overwrite_table_with_different_layout(spark, database):
    existing_df = replace_table(
        make_incidents(spark, {}, {}), database, "crime_incidents"
    )
    with pytest.raises(InputError, match="another layout"):
        load_warehouse(clean_incidents(raw(spark, {})), database)
    assert existing_df.count() == 2


def test_partition_overwrite_preserves_files_of_other_years(spark, database):
    incidents_df = make_incidents(
        spark,
        {},
        {"incident_id": "1", "start_ts": at("2020-05-05")},
        {"start_ts": at("2021-05-05")},
    )
    late_reports_df = raw(
        spark,
        *(
            {"incident_id": key, "start_date_time": "6/6/2021"}
            for key in (None, "1", "2")
        ),
        {"incident_id": "3", "start_date_time": "6/6/2020"},
    )
    partitions.append_by_year(incidents_df, database, "t")
    other_files = {
        file
        for file in scan_table(spark, database, "t").inputFiles()
        if "=2021/" not in file
    }
    partitions.add_late_reports(late_reports_df, database, "t", 2021)
    partitions.add_late_reports(late_reports_df, database, "t", 2021)

    assert len(other_files) == 2 and other_files < set(
        scan_table(spark, database, "t").inputFiles()
    )
    year_df = partitions.read_year(spark, database, "t", 2021)
    assert collect_sorted(year_df, "incident_id") == [(None,), ("2",)]
    assert "PartitionFilters: [isnotnull(start_year" in get_physical_plan(year_df)


def test_partition_overwrite_is_rejected_if_it_would_drop_other_years(spark, database):
    incidents_df = with_start_year(make_incidents(spark, {}))
    incidents_df.write.saveAsTable(
        f"{database}.crime_incidents", partitionBy="start_year"
    )
    with pytest.raises(InputError, match="single years"):
        partitions.add_late_reports(raw(spark), database, "crime_incidents", 2021)


def test_bucketed_tables_join_without_a_shuffle(
    spark, database, small_dir, no_broadcast
):
    bucketed_dfs = [
        buckets.store_bucketed(read_table(spark, small_dir, name), database, name, 3)
        for name in ("crime_incidents", "severity_reviews")
    ]
    joined_df = buckets.join_review_summaries(*bucketed_dfs)
    assert [len(df.inputFiles()) for df in bucketed_dfs] == [3, 3]
    assert "Exchange" not in get_physical_plan(joined_df)
    assert_matches_sql(joined_df, load_statement("bucketed_table"), small_dir)


@pytest.fixture
def fragmented(spark, database):
    """Create a table with two partitions of three files each and return a function to read it."""
    for batch_no in range(3):
        batch_df = make_incidents(
            spark,
            {"record_no": batch_no},
            {"record_no": -batch_no, "start_ts": at("2020-01-01")},
        )
        partitions.append_by_year(batch_df, database, "t")
    return lambda: scan_table(spark, database, "t")


def test_compaction_merges_files_and_keeps_the_table_usable(
    spark, database, fragmented
):
    def compact(**options):
        report_df = compaction.compact(spark, database, "t", **options)
        return collect_sorted(report_df, "start_year", "files_before", "files_after")

    original_rows = collect_sorted(fragmented())
    assert compact(target_bytes=1) == [(None, 3, 3), (2020, 3, 3)]
    assert compact() == [(None, 3, 1), (2020, 3, 1)]
    assert (
        collect_sorted(fragmented()) == original_rows
        and len(fragmented().inputFiles()) == 2
    )

    partitions.append_by_year(make_incidents(spark, {}), database, "t")
    assert compact() == [(None, 2, 1), (2020, 1, 1)]
    assert fragmented().count() == len(original_rows) + 1


def test_interrupted_compaction_preserves_rows(
    spark, database, fragmented, monkeypatch
):
    original_rows = collect_sorted(fragmented())
    original_switch_year = compaction.switch_year

    def switch_year_then_fail(*args):
        original_switch_year(*args)
        raise RuntimeError("stopped")

    monkeypatch.setattr(compaction, "switch_year", switch_year_then_fail)
    with pytest.raises(RuntimeError):
        compaction.compact(spark, database, "t")
    assert (
        collect_sorted(fragmented()) == original_rows
        and len(fragmented().inputFiles()) == 4
    )


def test_compaction_keeps_original_files_when_verification_fails(
    spark, database, fragmented, monkeypatch
):
    original_rewrite = compaction._rewrite
    monkeypatch.setattr(
        compaction,
        "_rewrite",
        lambda df, *args: original_rewrite(df.filter("record_no <> 2"), *args),
    )
    with pytest.raises(VerificationError):
        compaction.compact(spark, database, "t")
    assert len(fragmented().inputFiles()) == 6


def test_compaction_job_returns_every_row_once(spark, awkward_dir):
    result_df = queries.compact_incident_table(spark, awkward_dir)
    columns = ["record_no", "incident_id", "start_ts", "city", "loaded_at"]
    assert collect_sorted(result_df, *columns) == collect_sorted(
        read_table(spark, awkward_dir, "crime_incidents"), *columns
    )
    assert collect_sorted(
        result_df.selectExpr("max(files_before) > 1", "max(files_after)")
    ) == [(True, 1)]


def test_failed_publish_is_not_visible_and_does_not_leak_into_next_version(
    spark, database
):
    publisher = versions.VersionPublisher(spark, database)
    assert (
        publisher.publish({"a": spark.range(1), "b": spark.range(1)}, input_rows=7) == 1
    )
    with pytest.raises(Exception, match="stopped"):
        results = {
            "a": spark.range(5),
            "b": spark.range(5),
            "c": with_failing_column(spark.range(5), "id"),
        }
        publisher.publish(results, input_rows=5)
    assert collect_sorted(publisher.read("a")) == [(1, 0, 7)]

    assert publisher.publish({"a": spark.range(0)}, input_rows=0) == 2
    assert (
        collect_sorted(publisher.read("a"))
        == collect_sorted(publisher.read("b"))
        == [(1, 0, 7)]
    )
    latest_versions_df = versions.latest_versions(publisher.versions())
    assert collect_sorted(latest_versions_df, "list_pos", "version_id") == [
        (1, 2),
        (2, 1),
    ]


def test_publish_succeeds_when_version_listing_fails(
    spark, database, monkeypatch, caplog
):
    monkeypatch.setattr(versions, "latest_versions", lambda versions_df: 1 / 0)
    assert (
        versions.VersionPublisher(spark, database).publish(
            {"a": spark.range(1)}, input_rows=1
        )
        == 1
    )
    assert "listing the versions failed" in caplog.text


def test_counts_recover_after_failure_and_replays_are_idempotent(
    spark, database, monkeypatch
):
    warehouse = CountedIncidents(spark, database)
    warehouse.start_from(
        make_incidents(spark, {"incident_id": "1"}, {"incident_id": "1"})
    )
    batch_df = raw(
        spark, *({"incident_id": key, "city": "kelm"} for key in ("1", "2", None))
    )
    monkeypatch.setattr(warehouse, "_store_counts", lambda counts_df: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        warehouse.refresh(batch_df)

    restarted = CountedIncidents(spark, database)
    assert collect_sorted(restarted.counts()) == [("Kelm", "UNKNOWN", 2, 0)]
    for _ in range(2):
        restarted.refresh(batch_df)
        assert collect_sorted(restarted.counts()) == [("Kelm", "UNKNOWN", 4, 2)]
        assert restarted.incidents.read().count() == 4


@pytest.mark.parametrize(
    "job", [queries.incremental_refresh, queries.upsert_corrections]
)
def test_results_are_independent_of_batch_boundaries(spark, small_dir, job):
    assert_matches_sql(
        job(spark, small_dir, batches=3), load_statement(job.__name__), small_dir
    )


def test_previous_version_stays_readable_after_interrupted_run(spark, database):
    batches = [raw(spark, {"incident_id": "1"}), raw(spark, {"incident_id": "1"}, {})]
    interrupted = VersionedRefresh(spark, database)
    interrupted.run(1, batches[0])
    interrupted.append(2, batches[1])
    assert collect_sorted(interrupted.counts()) == [(1, "UNKNOWN", 1, 1)]

    for run_no in (2, 2, 1):
        restarted = VersionedRefresh(spark, database)
        restarted.run(run_no, batches[run_no - 1])
        assert collect_sorted(restarted.counts()) == [
            (1, "UNKNOWN", 1, 1),
            (2, "UNKNOWN", 2, 1),
        ]


def test_merges_are_atomic_idempotent_and_order_independent(spark, tmp_path):
    table = CorrectedIncidents(spark, f"{tmp_path}/a")
    table.start_from(
        make_incidents(
            spark, *({"incident_id": key, "place": "Shop"} for key in ("1", "1", None))
        )
    )
    older_df = raw(
        spark,
        {"incident_id": "1", "place": "Park"},
        {"incident_id": "2"},
        {"incident_id": "NA"},
    )
    newer_df = raw(spark, {"row_no": 9, "incident_id": "1"})
    original_rows = collect_sorted(table.read())
    with pytest.raises(Exception, match="stopped"):
        table.merge(1, with_failing_column(newer_df, "place"))
    assert collect_sorted(table.read()) == original_rows

    for batch_id, batch_df in enumerate([newer_df, older_df, older_df], start=1):
        table.merge(batch_id, batch_df)
    assert collect_sorted(table.read(), "record_no", "row_no", "outcome", "place") == [
        (None, 2, "inserted", None),
        (1, 9, "updated", None),
        (2, 9, "updated", None),
        (3, None, "kept", "Shop"),
    ]
    assert "Exchange" not in get_physical_plan(table.read())
    assert collect_sorted(table.quarantined(), "row_no", "incident_id") == [(3, "NA")]

    compacted_table = CorrectedIncidents(spark, f"{tmp_path}/b")
    compacted_table.start_from(table.read())
    assert collect_sorted(compacted_table.read()) == collect_sorted(table.read())
    assert "Exchange" not in get_physical_plan(compacted_table.read())


def test_refresh_rewrites_only_affected_medians(spark, tmp_path):
    def make_row_with_delay(city, seconds):
        return {
            "city": city,
            "start_ts": at("2020-01-01"),
            "dispatch_ts": at(f"2020-01-01 00:00:{seconds}"),
        }

    incidents_df = make_incidents(
        spark,
        make_row_with_delay("A", 10),
        make_row_with_delay("B", 20),
        make_row_with_delay("B", 25),
    )
    medians = DelayMedians(spark, str(tmp_path))
    medians.build(incidents_df.filter("record_no < 3"))
    for batch_id in (1, 1, 2):
        medians.refresh(batch_id, incidents_df, incidents_df.filter("record_no = 3"))
        actual = collect_sorted(
            medians.read(), "city", "incidents", "median_seconds", "refreshed"
        )
        assert actual == [("A", 1, 10.0, False), ("B", 2, 22.5, True)]
    assert collect_sorted(
        spark.read.parquet(f"{tmp_path}/delay_medians/batch_id=1"), "city"
    ) == [("B",)]
