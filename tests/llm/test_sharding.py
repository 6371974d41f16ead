"""Test the shuffle against a reference Fisher-Yates loop and check shard invariants."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from blotter.llm import queries
from blotter.llm.sharding import (
    fisher_yates_positions,
    shuffle_into_shards,
    write_shards,
)
from blotter.llm.tables import read_corpus_table
from blotter.sources.tables import create_literal_df
from tests.llm.support import corpus, make_documents
from tests.support import get_physical_plan, collect_sorted


def assert_balanced_and_contiguous(sharded, num_shards):
    slots = collect_sorted(sharded, "shard", "slot")
    counts = Counter(shard for shard, _ in slots)
    assert slots == [
        (shard, slot) for shard in range(num_shards) for slot in range(counts[shard])
    ]
    assert max(counts.values()) - min(counts[shard] for shard in range(num_shards)) <= 1


def test_positions_match_reference_fisher_yates(spark):
    rng = random.Random(0)
    cases = [[rng.randint(0, i) for i in range(n)] for n in [*range(1, 40), 3_000]]
    cases += [[0] * 70, list(range(70)), [0, *range(69)]]
    draws_df = create_literal_df(spark, [[case] for case in cases], "draws ARRAY<INT>")
    positions_col = fisher_yates_positions(
        F.size("draws"), lambda step: F.col("draws")[step]
    )
    for case, positions in draws_df.select("draws", positions_col).collect():
        records = list(range(len(case)))
        for i, j in enumerate(case):
            records[i], records[j] = records[j], records[i]
        assert [records[position] for position in positions] == list(range(len(case)))


def test_order_depends_on_seed_but_not_partitioning(spark):
    documents = corpus(spark, ["same text"] * 1_003)

    def get_assignments(df, seed):
        return collect_sorted(
            shuffle_into_shards(df, 4, seed, 10_000), "doc_id", "shard", "slot"
        )

    baseline = get_assignments(documents, 1)
    assert (
        baseline
        == get_assignments(documents.repartition(7), 1)
        != get_assignments(documents, 2)
    )
    # Each input quarter should spread evenly; chi-squared (9 degrees of freedom) rarely reaches 28.
    cell_counts = Counter((doc_id * 4 // 1_003, shard) for doc_id, shard, _ in baseline)
    assert (
        sum((count - 1_003 / 16) ** 2 / (1_003 / 16) for count in cell_counts.values())
        < 28
    )


def test_duplicates_and_nulls_are_preserved_without_skew(spark, no_broadcast):
    rows = [(7, "copy")] * 12_000 + [
        (None, None),
        (None, ""),
        (7, "other"),
        (8, "x" * 300_000),
    ]
    documents = make_documents(spark, rows).withColumn("shard", F.lit("old"))
    sharded = shuffle_into_shards(documents, 5, bucket_bytes=100_000).toArrow()
    assert_balanced_and_contiguous(sharded, 5)
    assert Counter(collect_sorted(sharded, "doc_id", "text")) == Counter(rows)
    assert max(Counter(sharded["bucket"].to_pylist()).values()) < 1_000
    assert sharded.column_names == [*documents.columns[:-1], "slot", "shard", "bucket"]


def test_shard_files_are_written_in_slot_order(spark, tmp_path):
    documents = corpus(spark, map(str, range(500)))
    write_shards(documents, str(tmp_path / "shards"), 2, bucket_bytes=6_000)
    bucket_dirs = sorted(
        (tmp_path / "shards/shard=1").iterdir(), key=lambda p: int(p.name[7:])
    )
    assert len(bucket_dirs) > 3
    assert [
        s for path in bucket_dirs for s in pq.read_table(path)["slot"].to_pylist()
    ] == [*range(250)]
    with pytest.raises(AnalysisException):
        write_shards(documents, str(tmp_path / "shards"), 2)


def test_fewer_rows_than_shards(spark, tmp_path):
    assert_balanced_and_contiguous(shuffle_into_shards(corpus(spark, "abc"), 16), 16)
    assert write_shards(corpus(spark, []), str(tmp_path / "shards"), 16).isEmpty()


def test_shards_sample_corpus(spark, data_dir):
    documents = read_corpus_table(spark, data_dir, "documents")
    sharded_df = queries.shuffled_shards(spark, data_dir)
    assert_balanced_and_contiguous(sharded_df, 16)
    expected_df = documents.selectExpr(
        "doc_id", "octet_length(text) + 1", "crc32(text)"
    )
    assert collect_sorted(sharded_df, "doc_id", "size", "text_crc32") == collect_sorted(
        expected_df
    )
    assert "Python" not in get_physical_plan(shuffle_into_shards(documents, 16))
