"""Tests that materialized steps delete intermediate data once it is no longer needed."""

import pytest

from blotter.errors import InputError
from blotter.sources import scratch
from blotter.sources.scratch import materialize, materialize_steps, short_lived_scratch
from tests.support import collect_sorted


@pytest.fixture
def shared(tmp_path, monkeypatch):
    monkeypatch.setattr(scratch, "shared_folder", lambda spark: str(tmp_path))
    return tmp_path


def test_steps_clean_up_intermediate_inputs_and_scratch_tables(spark, shared):
    source_df = materialize(spark.range(3))
    folder_counts = []
    initial_folders = set(shared.iterdir())

    def double_ids(df):
        folder_counts.append(len(set(shared.iterdir()) - initial_folders))
        return materialize(df).selectExpr("2 * id AS id")

    with short_lived_scratch():
        assert collect_sorted(materialize_steps(source_df, [double_ids] * 3)) == [
            (0,),
            (8,),
            (16,),
        ]
        assert folder_counts == [1, 2, 2]
        assert len(set(shared.iterdir()) - initial_folders) == 1
    assert set(shared.iterdir()) == initial_folders
    assert source_df.count() == 3


def test_failed_step_cleans_up_scratch_tables(spark, shared):
    def materialize_then_fail(df):
        materialize(df)
        raise InputError("refused")

    with pytest.raises(InputError):
        materialize_steps(spark.range(3), [materialize_then_fail])
    assert not list(shared.rglob("*.parquet"))
