"""Tests for scratch space, batch tables, the catalog and JDBC."""

from types import SimpleNamespace

import pytest

from blotter.errors import InputError
from blotter.session import temporary_settings
from blotter.sources import catalog, keyed_table
from blotter.sources.batch_table import BatchTable
from blotter.sources.filesystem import matching
from blotter.sources.keyed_table import UpsertTable
from blotter.sources.scratch import (
    materialize,
    create_scratch_folder,
    shared_folder,
    short_lived_scratch,
)
from blotter.sources.tables import create_literal_df
from blotter.warehouse.partitions import append_by_year
from tests.support import (
    at,
    with_failing_column,
    is_shuffled,
    get_physical_plan,
    make_incidents,
    collect_sorted,
)


def make_fake_session(master: str, settings: dict):
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_shared_folder_uses_configured_checkpoint_dir():
    assert (
        shared_folder(make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:/x"}))
        == "hdfs:/x"
    )


def test_shared_folder_falls_back_to_temp_dir_only_in_local_mode():
    local_session = make_fake_session("local[2]", {})
    assert shared_folder(local_session) == shared_folder(local_session)
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        shared_folder(make_fake_session("yarn", {}))


def test_materialized_rows_are_read_from_shared_folder(spark):
    df = materialize(spark.range(5).selectExpr("id", "rand() AS lot"))
    assert all(
        shared_folder(spark).removeprefix("file:") in file for file in df.inputFiles()
    )
    assert df.count() == 5


def test_short_lived_scratch_deletes_only_folders_created_in_scope(spark):
    before = create_scratch_folder(spark, "test")
    with short_lived_scratch():
        inside = create_scratch_folder(spark, "test")
    after = create_scratch_folder(spark, "test")
    assert (
        matching(spark, before)
        and matching(spark, after)
        and not matching(spark, inside)
    )


def test_batch_append_is_atomic_and_idempotent(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path / "a [1]"), "id BIGINT")
    table.append(1, spark.range(2))
    with pytest.raises(Exception, match="stopped"):
        table.append(2, with_failing_column(spark.range(2, 4), "id"))
    # Simulate a writer that moved its files into place but crashed before writing _SUCCESS.
    uncommitted_writer = spark.range(9).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    uncommitted_writer.parquet(f"{table.path}/batch_id=2/attempt=lost")
    assert collect_sorted(table.read()) == [(0, 1), (1, 1)]

    table.append(2, spark.range(2, 4))
    table.append(2, spark.range(100))
    assert collect_sorted(table.read()) == [(0, 1), (1, 1), (2, 2), (3, 2)]
    assert (
        collect_sorted(table.read_last(before=2))
        == collect_sorted(table.read_batch(1))
        == [(0,), (1,)]
    )
    with pytest.raises(InputError, match="too late"):
        table.append(0, spark.range(1))


def test_later_batches_upsert_rows_by_key(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), "key STRING, value INT", ["key"])
    table.append(0, create_literal_df(spark, [("a", 1), (None, 2)], table.schema))
    table.append(1, create_literal_df(spark, [(None, 3), ("b", 4)], table.schema))
    assert collect_sorted(table.current()) == [(None, 3), ("a", 1), ("b", 4)]
    assert collect_sorted(table.current(before=1)) == [(None, 2), ("a", 1)]


def test_upsert_table_is_compacted_and_read_without_shuffle(
    spark, tmp_path, no_broadcast, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MAX_LAYERS", 3)
    for batch_id in range(5):
        table = UpsertTable(
            spark, str(tmp_path / "a b"), "key BIGINT, value INT", ["key"]
        )
        rows = [(batch_id, batch_id), (batch_id + 1, batch_id)]
        table.append(batch_id, create_literal_df(spark, rows, table.schema))
    assert collect_sorted(table.current()) == [(key, min(key, 4)) for key in range(6)]
    assert "Exchange" not in get_physical_plan(table.current())
    layers = {
        file.split("/attempt")[0].split("a%20b/")[1]
        for file in table.current().inputFiles()
    }
    assert layers == {"folded/batch_id=2", "batch_id=3", "batch_id=4"}

    with temporary_settings(spark, {"spark.sql.shuffle.partitions": 50}):
        matched_df = table.current_for(spark.range(3, 9).toDF("key"), before=4)
        assert collect_sorted(matched_df) == [(3, 3), (4, 3)] and not is_shuffled(
            matched_df, "layers"
        )


@pytest.mark.parametrize("partitioned", [False, True])
def test_snapshot_is_isolated_from_later_appends(spark, database, partitioned):
    def append():
        if partitioned:
            append_by_year(make_incidents(spark, {}), database, "t")
        else:
            make_incidents(spark, {}).write.saveAsTable(
                f"{database}.t", "parquet", "append"
            )

    append()
    snapshot_df = catalog.snapshot(spark, database, "t")
    append()
    assert (snapshot_df.count(), catalog.scan_table(spark, database, "t").count()) == (
        1,
        2,
    )
    assert set(snapshot_df.inputFiles()) < set(
        catalog.scan_table(spark, database, "t").inputFiles()
    )


def test_missing_table_error_includes_table_name(spark, database, tmp_path):
    with pytest.raises(InputError, match="cities"):
        catalog.scan_table(spark, database, "cities")
    with pytest.raises(InputError, match="cities"):
        catalog.attach_tables(spark, str(tmp_path), database, "cities")


@pytest.fixture
def figures(spark):
    rows = [
        ("Peñavesk 🚓", at("2020-03-08 02:30:00.000001"), 1),
        ("", None, 2),
        ("", None, 2),
        (None, at("1969-12-31 23:59:59"), 2**40),
        ("x " * 500, at("2020-11-01 01:30:00"), 4),
    ]
    return create_literal_df(
        spark, rows, "city STRING, last_start TIMESTAMP_NTZ, incidents BIGINT"
    )
