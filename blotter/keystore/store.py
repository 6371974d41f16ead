"""Write the keyed store and query it with point lookups and range scans.

Each file holds a contiguous key range, recorded in a small min/max index table. Requests are joined
to the index first to prune files, so only files that may contain a match are read.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.keystore.keys import (
    key_page_prefix,
    key_prefix,
    build_key_ranges,
    with_row_key,
)
from blotter.operators.joins import join_lookup, join_many_to_many
from blotter.sources import filesystem
from blotter.sources.catalog import replace_table, scan_table, table_name
from blotter.sources.scratch import materialize

STORE_TABLE = "keyed_incidents"


def write_store(
    incidents: DataFrame, database: str, table: str = STORE_TABLE
) -> "KeyedStore":
    """Write all rows to similarly sized files, partitioned by bucket and sorted by row key.

    A tiebreaker column lets even the rows of a single hot key be spread across several tasks.
    """
    spark = incidents.sparkSession
    sort_cols = ["bucket", "row_key", "_tie"]
    tiebreaker = "record_no" if "record_no" in incidents.columns else "xxhash64(*)"
    (
        with_row_key(incidents.withColumn("_tie", F.expr(tiebreaker)))
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .drop("_tie")
        .write.saveAsTable(
            table_name(database, table), "parquet", "overwrite", "bucket"
        )
    )
    by_file = scan_table(spark, database, table).groupBy(
        "_metadata.file_path", key_page_prefix()
    )
    bounds = by_file.agg(
        F.expr("min(row_key) AS first_key"), F.expr("max(row_key) AS last_key")
    )
    replace_table(bounds, database, f"{table}_files")
    return KeyedStore(spark, database, table)


class KeyedStore:
    """Reader for a store created by ``write_store``. ``rows`` exposes the full table."""

    def __init__(self, spark: SparkSession, database: str, table: str = STORE_TABLE):
        self.rows = scan_table(spark, database, table)
        self._bounds = scan_table(spark, database, f"{table}_files")

    def fetch(self, requests: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Return ``lookup_id`` and ``columns`` for all rows matching each request's row key.

        Retried requests are deduplicated, and unmatched requests produce no rows.
        """
        keys = with_row_key(requests.dropna(subset="city")).select(
            "lookup_id", "row_key"
        )
        pages = join_many_to_many(
            keys.select(key_page_prefix(), "row_key"), self._bounds, ["page"]
        )
        rows = self._read(pages.filter("row_key BETWEEN first_key AND last_key"))
        matched = join_many_to_many(
            rows.select("row_key", *columns), keys.distinct(), ["row_key"]
        )
        return matched.select("lookup_id", *columns)

    def scan_periods(self, periods: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Return ``columns`` for the rows in the key ranges covering each city's ``periods``."""
        ranges = materialize(build_key_ranges(periods))
        pages = join_lookup(
            self._bounds.select("*", key_prefix("page")), ranges, ["prefix"]
        )
        rows = self._read(pages.filter("low_key <= last_key AND first_key < high_key"))
        joined = join_lookup(
            rows.select(key_prefix(), "row_key", *columns), ranges, ["prefix"]
        )
        return joined.filter("row_key >= low_key AND row_key < high_key").select(
            *columns
        )

    def _read(self, matched_files: DataFrame) -> DataFrame:
        reader = self.rows.sparkSession.read.schema(self.rows.drop("bucket").schema)
        return filesystem.load_files(
            reader.format("parquet"), matched_files.select("file_path")
        )
