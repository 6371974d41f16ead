"""A batch table that supports upserts."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.text import literal_sql
from blotter.operators.ranking import keep_first
from blotter.sources.batch_table import BatchTable, writer_with_success_marker
from blotter.sources.bucketed import (
    estimate_bucket_count,
    materialize_for_sizing,
    estimate_sort_tasks,
    write_bucket_files,
)
from blotter.sources.catalog import create_scratch_database, table_name
from blotter.sources.scratch import short_lived_scratch

# Compact a table once it has this many layers, or outgrows its bucket count by this factor.
MAX_LAYERS, _MAX_GROWTH = 32, 4


class UpsertTable(BatchTable):
    """A merge-on-read table in which a row replaces any earlier row with the same ``keys``.

    An upsert writes only the changed rows; a batch contains at most one row per key. All batches
    are bucketed identically by ``lookup_keys`` (all keys by default), so neither full reads nor
    key lookups shuffle the stored data. Batches are periodically compacted into a single layer,
    with a bucket count based on their size. The original batch folders remain on disk.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        lookup_keys: Sequence[str] | None = None,
    ):
        super().__init__(spark, path, schema)
        self.keys = keys
        self.lookup_keys = list(lookup_keys or keys)
        self._folds = BatchTable(spark, f"{path}/folded", schema)
        self._database = create_scratch_database(spark, "keyed")
        self._declared = {}

    def append(self, batch_id: int, rows: DataFrame) -> None:
        layers = self._layers()
        if len(layers) > 1 and batch_id > max(layers):
            target_buckets = estimate_bucket_count(self._scan_files(layers.values()))
            if len(
                layers
            ) >= MAX_LAYERS or target_buckets >= _MAX_GROWTH * _get_bucket_count(
                layers
            ):
                self._write_layer(
                    self.current(), self._folds.new_attempt(max(layers)), target_buckets
                )
        super().append(batch_id, rows)

    def current(self, before: int | None = None) -> DataFrame:
        """Return the latest snapshot, or the snapshot preceding batch ``before``."""
        layers = self._layers(before)
        if len(layers) <= 1:
            return self._scan_files(layers.values())
        return self._newest(self._bucketed(layers))

    def current_for(self, lookup_df: DataFrame, before: int) -> DataFrame:
        """Return the snapshot preceding batch ``before`` for the lookup keys in ``lookup_df``."""
        layers = self._layers(before)
        if not layers:
            return self._scan_files([])
        # Match the partition count to the bucket count, or Spark might shuffle the stored side.
        keys_df = lookup_df.select(*self.lookup_keys).distinct()
        keys_df = keys_df.repartition(_get_bucket_count(layers), *self.lookup_keys)
        return self._newest(
            self._bucketed(layers).join(keys_df, self.lookup_keys, "left_semi")
        )

    @short_lived_scratch()
    def _write(self, rows: DataFrame, folder: str) -> None:
        layers = self._layers()
        rows = materialize_for_sizing(rows)
        self._write_layer(
            rows,
            folder,
            _get_bucket_count(layers) if layers else estimate_bucket_count(rows),
        )

    def _write_layer(self, rows: DataFrame, folder: str, buckets: int) -> None:
        writer = writer_with_success_marker(
            rows.repartition(estimate_sort_tasks(rows, buckets), *self.lookup_keys)
        )
        write_bucket_files(
            writer, f"{folder}_{buckets}", self.lookup_keys, buckets, self._database
        )

    def _layers(self, before: int | None = None) -> dict[int, str]:
        """Return the folders of the latest compaction and later batches, keyed by last batch ID."""
        layers, compactions = self.folders_before(before), self._folds.folders_before(
            before
        )
        if compactions:
            last_id = max(compactions)
            layers = {last_id: compactions[last_id]} | {
                n: folder for n, folder in layers.items() if n > last_id
            }
        return layers

    def _bucketed(self, layers: dict[int, str]) -> DataFrame:
        """Read the layers as table partitions, since only catalog tables can declare bucketing."""
        base_folder = layers[min(layers)]
        if base_folder not in self._declared:
            self._declared[base_folder] = table_name(
                self._database, f"layers_{uuid.uuid4().hex}"
            )
            self.spark.sql(f"""
                CREATE TABLE {self._declared[base_folder]} ({self.schema}, batch_id BIGINT) USING parquet
                PARTITIONED BY (batch_id)
                CLUSTERED BY ({", ".join(self.lookup_keys)}) INTO {_get_bucket_count(layers)} BUCKETS
                LOCATION {literal_sql(self.path)}""")
        name = self._declared[base_folder]
        partitions = " ".join(
            f"PARTITION (batch_id = {batch_id}) LOCATION {literal_sql(folder)}"
            for batch_id, folder in layers.items()
        )
        self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {partitions}")
        return self.spark.table(name).filter(F.col("batch_id").isin(list(layers)))

    def _newest(self, versions: DataFrame) -> DataFrame:
        return keep_first(versions, self.keys, "batch_id DESC").drop("batch_id")


def _get_bucket_count(layers: dict[int, str]) -> int:
    """Return the bucket count, which is stored as the suffix of each layer's folder name."""
    return int(layers[min(layers)].rsplit("_", 1)[1])
