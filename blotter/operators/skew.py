"""Skew detection: find hot keys that have too many rows for one task.

Detection only affects how rows are partitioned, never the query results.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.counts import global_aggregate

_SAMPLE_FRACTION = 0.02
# Sample counts this low are too noisy to estimate a key's frequency.
_MIN_SAMPLE_COUNT = 8


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def find_hot_keys(df: DataFrame, key_sql: str) -> dict[object, int]:
    """Map each key larger than half an average shuffle partition to its number of salt buckets.

    With ``p`` partitions there are fewer than ``2p`` such keys, regardless of input size.
    """
    num_buckets = 2 * get_shuffle_partitions(df.sparkSession)
    sample = df.selectExpr(f"{key_sql} AS value").sample(_SAMPLE_FRACTION, seed=0)
    counts = sample.groupBy("value").agg(F.expr("count(*) AS sightings"))
    hot_keys = (
        counts.withColumn(
            "per_slot", global_aggregate(counts, f"sum(sightings) / {num_buckets}")
        )
        .filter(f"sightings > greatest(per_slot, {_MIN_SAMPLE_COUNT})")
        .selectExpr("value", "sightings / per_slot")
    )
    return {
        key: 2 ** math.ceil(math.log2(skew_ratio))
        for key, skew_ratio in hot_keys.collect()
    }


@dataclass(frozen=True)
class HotKeys:
    """The hot values of a single-column or composite key, identified by their hash."""

    key_hash: str
    pieces: dict[int, int]
    other_pieces: int = 1

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Sample ``df``, which should be cheap to rescan, for hot values of ``keys``."""
        # Hashes depend on the data type, which may differ on the other side of a join.
        dtypes = dict(df.dtypes)
        key_hash = f"xxhash64({', '.join(f'try_cast({key} AS {dtypes[key]})' for key in keys)})"
        if df.isStreaming:
            # A stream cannot be sampled up front, so treat every key as hot.
            return cls(
                key_hash, {}, other_pieces=get_shuffle_partitions(df.sparkSession)
            )
        return cls(key_hash, find_hot_keys(df, key_hash))

    def __bool__(self) -> bool:
        return bool(self.pieces) or self.other_pieces > 1

    def pieces_sql(self) -> str:
        """Return SQL for the number of salt buckets for a row's key: 1 unless it is hot."""
        hashes_by_num_salts = defaultdict(list)
        for key_hash, num_salts in self.pieces.items():
            hashes_by_num_salts[num_salts].append(f"{key_hash}L")
        branches = " ".join(
            f"WHEN {self.key_hash} IN ({', '.join(hashes)}) THEN {num_salts}"
            for num_salts, hashes in hashes_by_num_salts.items()
        )
        otherwise = str(self.other_pieces)
        return f"(CASE {branches} ELSE {otherwise} END)" if branches else otherwise
