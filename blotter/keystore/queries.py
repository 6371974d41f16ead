"""Row key jobs over the tables in a data directory. The store is built in scratch space."""

from pyspark.sql import DataFrame, SparkSession

from blotter.keystore import balance, cells, ranges, store
from blotter.sources.catalog import create_scratch_database
from blotter.sources.scratch import create_scratch_folder
from blotter.sources.tables import read_table


def rowkey_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the incidents to the keyed store and read back their row keys."""
    stored = _store(spark, data_dir).rows
    return stored.select(
        "record_no", "row_key", "bucket", "incident_id", "city", "start_ts"
    )


def rowkey_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the requested incidents from the store by point lookup."""
    columns = [
        "record_no",
        "incident_id",
        "city",
        "start_ts",
        "crime_name1",
        "block_address",
    ]
    requests = read_table(spark, data_dir, "lookup_requests")
    return _store(spark, data_dir).fetch(requests, columns)


def rowkey_range_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents per day for the requested cities and periods using key range scans."""
    requests = read_table(spark, data_dir, "range_requests")
    return ranges.build_range_report(_store(spark, data_dir), requests)


def rowkey_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the incidents as bulk-load files for a wide-column store."""
    incidents = read_table(spark, data_dir, "crime_incidents")
    return cells.write_cells(
        incidents, f"{create_scratch_folder(spark, 'bulk_load')}/cells"
    )


def rowkey_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare data skew when incidents are keyed by city, by month and by salt."""
    return balance.measure_key_skew(read_table(spark, data_dir, "crime_incidents"))


def rowkey_split_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate split points for 32 equal-sized ranges of incidents ordered by city and time."""
    return balance.estimate_split_points(read_table(spark, data_dir, "crime_incidents"))


def _store(spark: SparkSession, data_dir: str) -> store.KeyedStore:
    incidents = read_table(spark, data_dir, "crime_incidents")
    return store.write_store(incidents, create_scratch_database(spark, "keystore"))
