"""The typed, documented incident table shared by loads, refreshes, streams and analyses."""

import logging
import uuid
from collections.abc import Mapping
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blotter.cleaning.incidents import VALUE_SCHEMA
from blotter.cleaning.steps import flag_valid_interval
from blotter.errors import InputError, VerificationError, require_columns
from blotter.functions.text import literal_sql
from blotter.operators.joins import join_lookup
from blotter.session import temporary_settings
from blotter.sources import bucketed, filesystem
from blotter.sources.catalog import (
    create_database,
    scan_table,
    describe_table,
    table_name,
)
from blotter.sources.scratch import materialize
from blotter.sources.tables import create_literal_df
from blotter.warehouse import years
from blotter.warehouse.dictionary import COLUMN_DESCRIPTIONS

INCIDENT_TABLE = "crime_incidents"
LOADED_SCHEMA = f"incident_id STRING, {VALUE_SCHEMA}, date_valid BOOLEAN"

_SCHEMA_WITH_LINEAGE = f"""{LOADED_SCHEMA}, record_no BIGINT, loaded_at TIMESTAMP_NTZ, load_id STRING,
    batch_no BIGINT, row_no BIGINT, file STRING, file_no BIGINT"""

log = logging.getLogger(__name__)


def load_warehouse(
    cleaned_df: DataFrame,
    database: str,
    table: str = INCIDENT_TABLE,
    buckets: int | None = None,
    with_origins: bool = True,
) -> DataFrame:
    """Overwrite an incident table with ``cleaned_df`` and read it back from the catalog."""
    incident_table = IncidentTable(cleaned_df.sparkSession, database, table)
    incident_table.replace(cleaned_df, buckets, with_origins)
    return incident_table.read()


class IncidentTable:
    """Cleaned incidents in a catalog table, partitioned by start year and bucketed by incident id.

    The first write creates the database and table, with column comments from the data dictionary
    and a bucket count based on the input size. Input with missing or mistyped columns is rejected
    before anything is written. Columns outside the table schema are dropped. Write parallelism
    scales with the size of each write. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, database: str, table: str = INCIDENT_TABLE):
        self.spark = spark
        self.database = database
        self.table = table
        self._name = table_name(database, table)

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame if the table does not exist yet."""
        if not self.spark.catalog.tableExists(self._name):
            return create_literal_df(
                self.spark, [], f"{_SCHEMA_WITH_LINEAGE}, start_year INT"
            )
        return scan_table(self.spark, self.database, self.table)

    def replace(
        self,
        cleaned_df: DataFrame,
        buckets: int | None = None,
        with_origins: bool = True,
    ) -> None:
        """Overwrite the table with ``cleaned_df``, which must have one row per id.

        If ``with_origins`` is false, a new table is created without lineage columns.
        """
        num_tasks = bucketed.estimate_sort_tasks(
            cleaned_df, self._prepare(cleaned_df, buckets, with_origins)
        )
        df = _with_load_metadata(
            cleaned_df.repartition(num_tasks, "incident_id"), 0, "full load"
        )
        # The write reuses the cleaning step's shuffle, so stop AQE from coalescing its partitions.
        no_coalesce = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
        with bucketed.override_shuffle_partitions(df, num_tasks), temporary_settings(
            df.sparkSession, no_coalesce
        ):
            self._insert(df, overwrite=True)

    def start_from(self, existing_df: DataFrame) -> None:
        """Bootstrap an empty table from an existing one, which may contain duplicate ids."""
        require_columns(existing_df, ["record_no", "loaded_at"], "the stored incidents")
        if not self.read().isEmpty():
            raise InputError(
                f"{self.database}.{self.table} has rows; it is left as it is."
            )
        existing_df = flag_valid_interval(existing_df)
        self._insert(
            bucketed.repartition_by_bucket(
                existing_df, "incident_id", self._prepare(existing_df)
            )
        )

    def append_unseen(
        self, cleaned_df: DataFrame, load_id: str, high_water_mark: int | None = None
    ) -> None:
        """Append rows whose id is not already in the table, using null-safe equality.

        ``cleaned_df`` must have one row per id. New record numbers are higher than all existing
        ones. The append is idempotent: a retry adds only the missing rows. The input is shuffled
        once. Existing ids are shuffled only if the input needs multiple tasks per bucket.

        ``high_water_mark`` is a record number the table is known to have reached. It allows
        skipping older files when looking up the current maximum.
        """
        buckets = self._prepare(cleaned_df)
        num_tasks = bucketed.estimate_sort_tasks(cleaned_df, buckets)
        existing_df = self.read()
        max_record_no, has_null_id = _get_max_record_no_and_null_flag(
            existing_df, high_water_mark
        )
        existing_ids = (
            existing_df.select("incident_id")
            .distinct()
            .withColumn("_seen", F.lit(True))
        )
        if num_tasks > buckets:
            # Otherwise Spark may reuse the table's bucketing and run only one task per bucket.
            existing_ids = existing_ids.repartition(num_tasks, "incident_id")
        # Use a left join because Spark would push an anti join below the hot-id deduplication.
        joined_df = cleaned_df.repartition(num_tasks, "incident_id").join(
            existing_ids, "incident_id", "left"
        )
        new_df = joined_df.filter("_seen IS NULL")
        df = _with_load_metadata(
            new_df.dropna(subset="incident_id") if has_null_id else new_df,
            max_record_no,
            load_id,
        )
        with bucketed.override_shuffle_partitions(df, num_tasks):
            self._insert(df)

    def revise(
        self,
        deletes_df: DataFrame,
        inserts_df: DataFrame,
        load_id: str,
        delete_condition: Column | None = None,
        max_record_no: int | None = None,
    ) -> DataFrame:
        """Delete the rows in ``deletes_df`` and insert the cleaned rows in ``inserts_df``.

        Affected partitions are rewritten to a new folder, and their locations are updated only
        after all writes complete. On failure the table is rolled back. Returns the inserted rows.

        A caller that has already scanned the table can pass ``max_record_no`` and a never-null
        ``delete_condition``. With that condition, ``deletes_df`` only needs the affected
        ``start_year`` values.
        """
        buckets = self._prepare(inserts_df)
        existing_df = self.read()
        if max_record_no is None:
            max_record_no = existing_df.selectExpr("max(record_no)").first()[0]
        inserts_df = materialize(
            self._fitted(_with_load_metadata(inserts_df, max_record_no, load_id))
        )
        if delete_condition is None:
            deletes_df = materialize(
                self._fitted(deletes_df).select("record_no", "start_year")
            )
        affected_years = (
            deletes_df.select("start_year")
            .union(inserts_df.select("start_year"))
            .distinct()
        )
        affected_years = [year for (year,) in affected_years.collect()]
        if not affected_years:
            return inserts_df
        affected_df = existing_df.filter(
            " OR ".join(map(years.is_year_sql, affected_years))
        )
        if delete_condition is None:
            retained_df = join_lookup(
                affected_df, deletes_df.drop("start_year"), ["record_no"], "left_anti"
            )
        else:
            retained_df = affected_df.filter(~delete_condition)
        df = bucketed.repartition_by_bucket(
            inserts_df.unionByName(retained_df), "incident_id", buckets
        )
        output_dir = years.new_rewrite_folder(self.spark, self.database, self.table)
        writer = df.write.partitionBy("start_year")
        bucketed.write_bucket_files(
            writer, output_dir, ["incident_id"], buckets, self.database
        )
        with ExitStack() as rollback:
            for year in affected_years:
                filesystem.make_folder(
                    self.spark, location := years.year_partition_path(output_dir, year)
                )
                previous_location = years.switch_year(
                    self.spark, self._name, year, location
                )
                rollback.callback(
                    years.switch_year, self.spark, self._name, year, previous_location
                )
            rollback.pop_all()
        return inserts_df

    def add_text_columns(
        self, descriptions: Mapping[str, str], like: DataFrame
    ) -> None:
        """Add any missing columns as strings. Existing rows are not rewritten and get null values.

        If the table does not exist yet, it is created and sized for the cleaned rows in ``like``.
        """
        self._prepare(like)
        self._add_columns(
            {
                name: f"{name} STRING COMMENT {literal_sql(description)}"
                for name, description in descriptions.items()
            }
        )

    def rebucket(self, buckets: int) -> str:
        """Rebuild the table with a new bucket count and return the old table's backup name."""
        df = self.read()
        staging = IncidentTable(
            self.spark, self.database, f"{self.table}_{uuid.uuid4().hex[:8]}"
        )
        staging._create(df.schema.toDDL(), buckets)
        staging._insert(bucketed.repartition_by_bucket(df, "incident_id", buckets))
        if staging.read().count() != df.count():
            raise VerificationError(
                f"{staging.table} has other rows than {self.table}."
            )
        backup_name = f"{staging.table}_retired"
        self.spark.sql(
            f"ALTER TABLE {self._name} RENAME TO {table_name(self.database, backup_name)}"
        )
        self.spark.sql(f"ALTER TABLE {staging._name} RENAME TO {self._name}")
        log.info(
            "%s has %d buckets now; %s can be dropped", self.table, buckets, backup_name
        )
        return backup_name

    def _prepare(
        self,
        cleaned_df: DataFrame,
        buckets: int | None = None,
        with_origins: bool = True,
    ) -> int:
        """Validate the input schema, create or evolve the table, and return its bucket count."""
        _require_schema(cleaned_df, "the cleaned incidents")
        column_ddl = _build_column_ddl(
            _SCHEMA_WITH_LINEAGE if with_origins else LOADED_SCHEMA
        )
        if not self.spark.catalog.tableExists(self._name):
            definitions = [
                *column_ddl.values(),
                *_build_column_ddl("start_year INT").values(),
            ]
            self._create(
                ", ".join(definitions),
                buckets or bucketed.estimate_bucket_count(cleaned_df),
            )
        metadata = describe_table(self.spark, self.database, self.table)
        if (
            metadata.get("Bucket Columns") != "[`incident_id`]"
            or "start_year" not in metadata
        ):
            raise InputError(
                f"{self.database}.{self.table} exists with another layout; it is left as it is."
            )
        self._add_columns(column_ddl)
        return int(metadata["Num Buckets"])

    def _create(self, schema_ddl: str, buckets: int) -> None:
        create_database(self.spark, self.database)
        self.spark.sql(f"""
            CREATE TABLE {self._name} ({schema_ddl})
            USING parquet OPTIONS (partitionOverwriteMode 'static')
            PARTITIONED BY (start_year)
            CLUSTERED BY (incident_id) SORTED BY (incident_id) INTO {buckets} BUCKETS
            COMMENT 'Cleaned police incidents.'""")

    def _add_columns(self, column_ddl: Mapping[str, str]) -> None:
        table = self.spark.table(self._name)
        _require_schema(table, f"the table {self.database}.{self.table}")
        existing_columns = table.columns
        if missing := [
            ddl for name, ddl in column_ddl.items() if name not in existing_columns
        ]:
            self.spark.sql(
                f"ALTER TABLE {self._name} ADD COLUMNS ({', '.join(missing)})"
            )

    def _fitted(self, df: DataFrame) -> DataFrame:
        """Conform ``df`` to the table schema."""
        return years.with_start_year(df).to(self.spark.table(self._name).schema)

    def _insert(self, df: DataFrame, overwrite: bool = False) -> None:
        # Streaming micro-batches use their own session, whose cached schema may lack new columns.
        df.sparkSession.catalog.refreshTable(self._name)
        self._fitted(df).write.insertInto(self._name, overwrite)


def _get_max_record_no_and_null_flag(
    df: DataFrame, high_water_mark: int | None
) -> tuple[int | None, bool | None]:
    """Return the maximum record number and whether any id is null.

    ``high_water_mark`` is only an optimization hint and does not affect the result.
    """
    agg_exprs = ("max(record_no)", "any(incident_id IS NULL)")
    if high_water_mark is not None:
        # Parquet statistics let the scan skip row groups that match neither predicate.
        candidates_df = df.filter(
            f"record_no >= {high_water_mark:d} OR incident_id IS NULL"
        )
        max_record_no, has_null_id = candidates_df.selectExpr(*agg_exprs).first()
        if max_record_no is not None and max_record_no >= high_water_mark:
            return max_record_no, has_null_id
    return tuple(df.selectExpr(*agg_exprs).first())


def _with_load_metadata(
    df: DataFrame, max_record_no: int | None, load_id: str
) -> DataFrame:
    now = F.localtimestamp()
    return df.withColumns(
        {
            "record_no": F.monotonically_increasing_id() + (max_record_no or 0) + 1,
            "loaded_at": (
                F.coalesce("received_at", now) if "received_at" in df.columns else now
            ),
            "load_id": F.lit(load_id),
        }
    )


def _build_column_ddl(schema: str) -> dict[str, str]:
    columns = (column.split() for column in schema.split(","))
    return {
        name: f"{name} {dtype} COMMENT {literal_sql(COLUMN_DESCRIPTIONS[name])}"
        for name, dtype in columns
    }


def _require_schema(df: DataFrame, label: str) -> None:
    expected_schema = StructType.fromDDL(LOADED_SCHEMA)
    require_columns(df, expected_schema.names, label)
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} is {actual_types[field.name]}, not {field.dataType.simpleString()}"
        for field in expected_schema
        if actual_types[field.name] != field.dataType.simpleString()
    ]
    if mismatches:
        raise InputError(
            f"The declared types are not those of {label}: {'; '.join(mismatches)}."
        )
