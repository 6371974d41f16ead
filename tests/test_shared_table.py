"""Tests for loads, refreshes, streams and repairs that share one incident table."""

import re

import pytest

from blotter.cleaning.incidents import Rules, clean_incidents
from blotter.cli import main
from blotter.errors import StageFailed
from blotter.keystore.store import write_store
from blotter.operators.joins import source_bytes
from blotter.plans.held_batches import QualityGatedLoader
from blotter.plans.recurring_run import create_inbox_loader, run_and_publish
from blotter.session import temporary_settings
from blotter.sources import bucketed
from blotter.sources.catalog import attach_tables, scan_table, snapshot, describe_table
from blotter.sources.scratch import materialize
from blotter.sources.tables import read_table, table_path
from blotter.warehouse import partitions, years
from blotter.warehouse.compaction import compact
from blotter.warehouse.load import IncidentTable, load_warehouse
from blotter.warehouse.refresh import CountedIncidents
from tests.support import (
    HEADER,
    at,
    is_shuffled,
    with_read_counter,
    get_physical_plan,
    raw,
    make_incidents,
    collect_sorted,
)


@pytest.fixture
def before_insert(monkeypatch):
    """Register a callback run on each DataFrame before insert, under that write's Spark config."""

    def register_hook(callback):
        original_insert = IncidentTable._insert

        def insert_with_hook(self, df, overwrite=False):
            callback(df)
            original_insert(self, df, overwrite)

        monkeypatch.setattr(IncidentTable, "_insert", insert_with_hook)

    return register_hook


def test_cli_commands_share_incident_table_and_time_formats(
    spark, database, small_dir, tmp_path, capsys
):
    for name, ids in (("first", "12"), ("inbox", "34")):
        (tmp_path / name).mkdir()
        records = "".join(f"{key},,25.03.2021 08:30,,Theft\n" for key in ids)
        (tmp_path / name / "1.csv").write_text(f"{HEADER}\n{records}")
    export_rows = [
        {"incident_id": key, "start_date_time": "25.03.2021 08:30"} for key in "23"
    ]
    raw(spark, *export_rows).write.parquet(f"{tmp_path}/export")

    format_args = ["--time-format", "dd.MM.yyyy HH:mm"]
    assert main(["audit", f"{tmp_path}/first", *format_args], spark) == 0
    assert re.search(r"bad_timestamp\| +0\|", capsys.readouterr().out)
    for command in (
        ["report", f"{tmp_path}/first", table_path(small_dir, "cities"), *format_args],
        ["refresh", f"{tmp_path}/export", "1", *format_args],
        ["watch", f"{tmp_path}/inbox", *format_args],
        ["analyse", "--data-dir", small_dir, "--only", "severity_by_district"],
    ):
        assert main([*command, "--database", database], spark) == 0

    incidents_df = scan_table(spark, database, "crime_incidents")
    assert collect_sorted(incidents_df, "incident_id", "start_ts") == [
        (k, at("2021-03-25 08:30")) for k in "1234"
    ]
    assert (
        len(
            set(
                collect_sorted(
                    incidents_df.dropna(subset=["record_no", "loaded_at"]), "record_no"
                )
            )
        )
        == 4
    )
    severity_df = scan_table(spark, database, "severity_by_district")
    assert collect_sorted(severity_df, "severity", "incidents") == [
        ("MODERATE", 3),
        ("UNKNOWN", 1),
    ]


def test_maintenance_and_keystore_jobs_support_shared_table(spark, database):
    def make_batch(first_id: int):
        rows = [
            {"incident_id": str(i), "start_date_time": "1/1/2021"}
            for i in range(first_id, 99, 3)
        ]
        return raw(spark, {}, *rows)

    load_warehouse(clean_incidents(make_batch(0)), database, with_origins=False)
    table = IncidentTable(spark, database)
    table.append_unseen(clean_incidents(make_batch(1)), "test")
    report_df = compact(spark, database, table.table)
    assert collect_sorted(report_df, "start_year", "files_after") == [
        (None, 1),
        (2021, 8),
    ]
    partitions.add_late_reports(make_batch(2), database, table.table, 2021)
    snapshot_df = snapshot(spark, database, table.table)
    assert set(snapshot_df.inputFiles()) == set(table.read().inputFiles())
    table.rebucket(3)
    table.append_unseen(clean_incidents(make_batch(2)), "test")

    assert describe_table(spark, database, table.table)["Num Buckets"] == "3"
    ids = collect_sorted(write_store(table.read(), database).rows, "incident_id")
    assert ids == [(None,), *sorted((str(i),) for i in range(99))]


def test_refresh_shuffles_only_incoming_batch(
    spark, database, small_dir, no_broadcast, before_insert
):
    table = IncidentTable(spark, database)
    captured = []
    table.start_from(read_table(spark, small_dir, "crime_incidents"))
    before_insert(
        lambda df: captured.append(
            (get_physical_plan(df), is_shuffled(df, table.table))
        )
    )
    batch_df = clean_incidents(read_table(spark, small_dir, "incident_export"))
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": 200}):
        table.append_unseen(batch_df, "test")
    [(plan, is_target_shuffled)] = captured
    _, before_shuffle = plan.split("Exchange")
    assert not is_target_shuffled and re.search(
        "WindowGroupLimit .*Partial", before_shuffle
    )


def test_large_reload_uses_more_tasks_than_buckets_and_one_shuffle(
    spark, database, data_dir, many_tasks, before_insert
):
    load_warehouse(clean_incidents(raw(spark, {})), database)
    plans = []
    before_insert(lambda df: plans.append(get_physical_plan(df)))
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": 25_000}):
        cleaned_df = clean_incidents(read_table(spark, data_dir, "incident_export"))
        loaded_df = load_warehouse(cleaned_df, database)
    task_buckets = {
        re.search(r"part-(\d+).*_(\d+)\.", file).groups()
        for file in loaded_df.inputFiles()
    }
    assert (
        len({task for task, _ in task_buckets})
        == len(task_buckets)
        > len({bucket for _, bucket in task_buckets})
        == 8
    )
    assert plans[0].count("Exchange") == 1


def override_split_size(df, num_splits: int):
    """Temporarily set the split size so ``df`` is read in roughly ``num_splits`` input splits."""
    settings = {"spark.sql.files.maxPartitionBytes": source_bytes(df) // num_splits + 1}
    return temporary_settings(df.sparkSession, settings)


def largest_writer_share(df) -> float:
    """Return the largest fraction of a table's rows written by a single task."""
    tasks_df = df.selectExpr(
        r"regexp_extract(input_file_name(), r'/part-(\d+)', 1) AS task"
    )
    counts = [count for _, count in collect_sorted(tasks_df.groupBy("task").count())]
    return max(counts) / sum(counts)


@pytest.mark.parametrize(
    "is_stored", [False, True], ids=["raw export", "cleaned beforehand"]
)
def test_large_append_splits_each_bucket_across_tasks(
    spark, database, data_dir, no_broadcast, is_stored
):
    table = IncidentTable(spark, database)
    cleaned_df = clean_incidents(read_table(spark, data_dir, "incident_export"))
    cleaned_df = materialize(cleaned_df) if is_stored else cleaned_df
    table.append_unseen(cleaned_df.filter("batch_no % 10 = 0"), "first")
    with override_split_size(cleaned_df, 4):
        table.append_unseen(cleaned_df, "second")
    assert largest_writer_share(table.read().filter("load_id = 'second'")) < 1 / 20
    assert collect_sorted(table.read(), "incident_id", "row_no") == collect_sorted(
        cleaned_df, "incident_id", "row_no"
    )


def test_initial_load_splits_each_bucket_across_tasks(spark, database, data_dir):
    cleaned_df = clean_incidents(read_table(spark, data_dir, "incident_export"))
    with override_split_size(cleaned_df, 4):
        loaded_df = load_warehouse(cleaned_df, database, with_origins=False)
    assert describe_table(spark, database, "crime_incidents")["Num Buckets"] == "8"
    assert largest_writer_share(loaded_df) < 1 / 20
    columns = loaded_df.drop("start_year").columns
    assert collect_sorted(loaded_df, *columns) == collect_sorted(cleaned_df, *columns)


def test_bucket_count_scales_with_input_size(spark, monkeypatch):
    monkeypatch.setattr(bucketed, "source_bytes", lambda df: 2**40)
    assert bucketed.estimate_bucket_count(spark.range(1)) == 8_192


def test_run_publishes_once_and_only_if_every_stage_succeeds(
    spark, database, small_dir
):
    export_df = raw(spark, {"incident_id": "1"})
    with pytest.raises(StageFailed, match="cities"):
        run_and_publish(spark, database, 1, export_df)
    assert scan_table(spark, database, "analysis_version").isEmpty()
    attach_tables(spark, small_dir, database, "cities", "shifts", "targets")
    run_and_publish(spark, database, 1, export_df)
    run_and_publish(spark, database, 1, raw(spark, {"incident_id": "2"}))
    versions_df = scan_table(spark, database, "analysis_version")
    assert collect_sorted(versions_df, "run_no", "input_rows") == [(1, 1)]
    assert IncidentTable(spark, database).read().count() == 1


def test_withdraw_restores_dropped_duplicates_and_is_safe_to_retry(
    spark, database, monkeypatch
):
    rows = [
        (1, "1", "A", 2020),
        (1, None, "A", 2020),
        (2, "1", "B", 2021),
        (3, "1", "C", 2022),
    ]
    history_df = raw(
        spark,
        *(
            {
                "batch_no": batch,
                "incident_id": key,
                "city": city,
                "start_date_time": f"1/1/{year}",
            }
            for batch, key, city, year in [*rows, (1, "0", "A", 2020)]
        ),
    )
    warehouse = CountedIncidents(spark, database)
    warehouse.start_from(make_incidents(spark, {"incident_id": "0"}))
    warehouse.refresh(history_df)
    rows_before = collect_sorted(warehouse.incidents.read())
    original_switch = years.switch_year
    calls = []

    def fail_on_second_switch(*args):
        calls.append(args)
        return 1 / 0 if len(calls) == 2 else original_switch(*args)

    monkeypatch.setattr(years, "switch_year", fail_on_second_switch)
    with pytest.raises(ZeroDivisionError):
        warehouse.withdraw([1], history_df)
    assert collect_sorted(warehouse.incidents.read()) == rows_before

    for batch_nos, city in (([1, 99], "B"), ([2], "C"), ([2, 1], "C")):
        warehouse.withdraw(batch_nos, history_df)
        assert collect_sorted(warehouse.incidents.read(), "incident_id", "city") == [
            ("0", "Kelm"),
            ("1", city),
        ]
    warehouse.refresh(history_df)
    assert collect_sorted(warehouse.counts()) == [
        ("C", "UNKNOWN", 1, 1),
        ("Kelm", "UNKNOWN", 1, 0),
    ]


def test_refresh_and_withdraw_scan_unaffected_rows_only_to_join_and_count(
    spark, database, monkeypatch
):
    old_rows = [
        {"incident_id": f"old {n}", "start_ts": at("2010-01-01")} for n in range(100)
    ]
    history_df = raw(
        spark, *({"batch_no": batch, "incident_id": "1"} for batch in (1, 2))
    )
    warehouse = CountedIncidents(spark, database)
    warehouse.start_from(make_incidents(spark, *old_rows))
    read_counter = spark.sparkContext.accumulator(0)
    original_read = warehouse.incidents.read
    monkeypatch.setattr(
        warehouse.incidents,
        "read",
        lambda: with_read_counter(original_read(), read_counter),
    )

    warehouse.refresh(history_df)
    scan_counts, read_counter.value = [read_counter.value // len(old_rows)], 0
    warehouse.withdraw([1], history_df)
    assert [*scan_counts, read_counter.value // len(old_rows)] == [1, 2]
    assert collect_sorted(warehouse.counts()) == [
        ("Kelm", "UNKNOWN", 100, 0),
        ("Unknown", "UNKNOWN", 1, 1),
    ]


def test_stale_counts_from_failed_withdraw_do_not_affect_later_steps(spark, database):
    def make_batch(batch_no, *ids):
        return raw(
            spark,
            *(
                {"row_no": 10 * batch_no + n, "batch_no": batch_no, "incident_id": key}
                for n, key in enumerate(ids)
            ),
        )

    history_df = make_batch(1, "1", "1", None)
    next_batch_df = make_batch(2, "", "0", "2")
    warehouse = CountedIncidents(spark, database)
    failing_warehouse = CountedIncidents(spark, database)
    warehouse.start_from(
        make_incidents(spark, {}, {}, {"incident_id": "0"}, {"incident_id": "0"})
    )
    warehouse.refresh(history_df)
    failing_warehouse._store_counts = lambda counts: 1 / 0
    with pytest.raises(ZeroDivisionError):
        failing_warehouse.withdraw([1], history_df)

    warehouse.refresh(next_batch_df)
    rows = collect_sorted(warehouse.incidents.read(), "record_no", "incident_id")
    assert [key for _, key in rows] == [None, None, "0", "0", "2"]
    # The upper bits of record_no identify the task that wrote the row.
    assert rows[-1][0] % 2**33 > 4
    warehouse.withdraw([1], history_df.union(next_batch_df))
    assert collect_sorted(warehouse.counts()) == [
        ("Kelm", "UNKNOWN", 4, 0),
        ("Unknown", "UNKNOWN", 1, 1),
    ]


def test_release_replaces_later_duplicates_and_keeps_invalid_batches_quarantined(
    spark, database
):
    rows = [
        (1, "1", "1/1/2020"),
        (2, "1", "2.1.2020"),
        (2, "2", "2.1.2020"),
        (3, "2", "3/1/2021"),
    ]
    export_df = raw(
        spark,
        *(
            {"batch_no": batch, "incident_id": key, "start_date_time": start}
            | {"latitude": "1", "longitude": "1"}
            for batch, key, start in [*rows, (4, "3", "soon")]
        ),
    )
    loader = QualityGatedLoader(spark, database)
    loader.load(export_df)
    assert collect_sorted(loader.held()) == collect_sorted(
        export_df.filter("batch_no IN (2, 4)")
    )
    for _ in range(2):
        assert collect_sorted(
            loader.release(Rules(fallback_time_formats=["M.d.yyyy"])), "batch_no"
        ) == [(4,)]
        assert collect_sorted(loader.incidents.read(), "incident_id", "batch_no") == [
            ("1", 1),
            ("2", 2),
        ]
        audit = dict(collect_sorted(scan_table(spark, database, "release_audit")))
        assert (audit["input"], audit["bad_timestamp"]) == (2, 0)


def test_schema_evolution_adds_columns_without_rewriting_files(
    spark, database, tmp_path
):
    job = create_inbox_loader(spark, database, str(tmp_path), new_columns=True)
    job.incidents.start_from(make_incidents(spark, {"incident_id": "0"}))
    old_files = set(job.incidents.read().inputFiles())
    (tmp_path / "1.csv").write_text(f"Unit,{HEADER}\nK9,1\nN/A,2\n")
    job.catch_up(job.watch(str(tmp_path)))
    (tmp_path / "2.csv").write_text(f"UNIT,Unit,{HEADER}\n x,K9,3\nlate,K7,1\n")
    job.catch_up(job.watch(str(tmp_path)))

    assert collect_sorted(job.columns.value_counts()) == [
        ("UNIT", None, 2, 3),
        ("UNIT", " x", 2, 1),
        ("Unit", None, 1, 2),
        ("Unit", "K9", 1, 2),
    ]
    assert old_files < set(job.incidents.read().inputFiles())
    assert all(
        c.description for c in spark.catalog.listColumns(f"{database}.crime_incidents")
    )
