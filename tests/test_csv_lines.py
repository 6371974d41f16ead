"""Tests that reading files in input splits yields the same records as reading them whole."""

import random

import pytest

from blotter.session import temporary_settings
from blotter.sources.csv_lines import number_lines
from blotter.sources.csv_records import scan_files, read_records
from tests.support import get_physical_plan, collect_sorted

# Synthetic fields covering line breaks, escaped quotes, stray quotes and an invalid UTF-8 byte.
FIELDS = [
    b"a",
    b"",
    b'"x\ny"',
    b'"x\n\n""\n,y"',
    b'5" nail',
    b'"a,""b"""',
    b"caf\xe9 bar",
]


@pytest.mark.parametrize("split_bytes, batch_rows", [(700, 7), (1 << 20, 10_000)])
def test_parser_state_persists_across_batches_but_not_splits(
    spark, tmp_path, split_bytes, batch_rows
):
    rng = random.Random(0)
    for name in "abc":
        records = (b",".join(rng.choices(FIELDS, k=3)) for _ in range(80))
        lines = (record + rng.choice([b"\n", b"\n\n"]) for record in records)
        (tmp_path / f"{name}.csv").write_bytes(b"".join(lines))

    def collect_records(whole_file_bytes):
        files = scan_files(spark.read, str(tmp_path), whole_file_bytes)
        records_df = read_records(files, lambda metadata_df: metadata_df.drop("header"))
        return collect_sorted(
            records_df.selectExpr("file", "record_pos", "hex(record) AS record")
        )

    settings = {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.files.maxPartitionNum": 2,
        "spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows,
    }
    whole_file_records = collect_records(1 << 20)
    with temporary_settings(spark, settings):
        assert collect_records(0) == whole_file_records
    assert len(whole_file_records) == 3 * 80


def test_lines_are_numbered_without_a_shuffle(spark, tmp_path):
    (tmp_path / "a.csv").write_text('a\n"b\nc"\n')
    numbered_df = number_lines(spark.read.text(str(tmp_path)))
    assert "Exchange" not in get_physical_plan(numbered_df)
    assert [line.ended_before[0] for line in numbered_df.collect()] == [0, 1, 1]
