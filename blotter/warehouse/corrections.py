"""Upsert redelivered incidents as corrections and build their revision history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.cleaning.incidents import (
    HAS_ID,
    VALUE_COLUMNS,
    VALUE_SCHEMA,
    Rules,
    clean_values,
    get_latest_records,
)
from blotter.operators.skew import HotKeys, find_hot_keys
from blotter.operators.sliced_window import (
    HotKeyWindow,
    following,
    group_sum,
    previous,
    running_sum,
)
from blotter.sources.batch_table import BatchTable
from blotter.sources.keyed_table import UpsertTable
from blotter.sources.tables import SCHEMAS, create_literal_df

# A change in one of these starts a new revision of an incident.
TRACKED_COLUMNS = ("start_ts", "end_ts", "crime_name1", "city")

_ID_HASH_SQL = "xxhash64(incident_id)"


class CorrectedIncidents:
    """A path-based incident table that keeps the latest values for each id, ordered by ``row_no``.

    A merge writes only updated and inserted rows, and commits them atomically. The result does not
    depend on batch boundaries or order, and replaying an old batch is a no-op.
    Rows are bucketed by id and ``piece``, the salt for hot ids, so neither merges nor reads
    shuffle the stored data.
    """

    def __init__(self, spark: SparkSession, folder: str, rules: Rules = Rules()):
        schema = f"record_no BIGINT, incident_id STRING, piece INT, row_no BIGINT, {VALUE_SCHEMA}"
        lookup_keys = ["incident_id", "piece"]
        self._rules = rules
        self._table = UpsertTable(
            spark,
            f"{folder}/incidents",
            schema,
            [*lookup_keys, "record_no"],
            lookup_keys,
        )
        self._hot_ids = BatchTable(
            spark, f"{folder}/hot_ids", "id_hash BIGINT, pieces INT"
        )
        self._quarantine = BatchTable(
            spark, f"{folder}/quarantine", SCHEMAS["incident_export"]
        )

    def start_from(self, existing_df: DataFrame) -> None:
        """Bootstrap the table with a full copy of an existing incident table as batch 0."""
        hot_keys = list(find_hot_keys(existing_df, _ID_HASH_SQL).items())
        self._hot_ids.append(
            0,
            create_literal_df(existing_df.sparkSession, hot_keys, self._hot_ids.schema),
        )
        salt_sql = f"int(pmod(xxhash64(record_no), {self._pieces_sql()}))"
        self._table.append(0, existing_df.withColumn("piece", F.expr(salt_sql)))

    def merge(self, batch_id: int, raw_df: DataFrame) -> None:
        """Upsert a batch, updating all existing rows of each matched id and inserting new ids.

        ``batch_id`` is the merge's sequence number. Rows without an id are quarantined.
        """
        self._quarantine.append(batch_id, raw_df.filter(f"NOT ({HAS_ID})"))
        salt_count_sql = self._pieces_sql()
        exploded_salts = F.expr(f"explode(sequence(0, {salt_count_sql} - 1))")
        keys_df = (
            raw_df.select("incident_id").distinct().withColumn("piece", exploded_salts)
        )
        existing_df = self._table.current_for(keys_df, before=batch_id)
        joined_df = (
            get_latest_records(raw_df, self._rules)
            .withColumn("piece", exploded_salts)
            .join(
                existing_df.selectExpr(
                    *self._table.keys, "row_no AS stored_no", "true AS is_stored"
                ),
                self._table.lookup_keys,
                "left",
            )
        )
        # Hot ids already exist in the table, so an unmatched salt must not trigger an insert.
        upsert_condition = f"IF(is_stored, stored_no IS NULL OR row_no > stored_no, {salt_count_sql} = 1)"
        self._table.append(batch_id, joined_df.filter(upsert_condition))

    def read(self) -> DataFrame:
        """Return the current rows with their ``outcome``: ``kept``, ``updated`` or ``inserted``."""
        outcome_sql = """CASE WHEN row_no IS NULL THEN 'kept' WHEN record_no IS NULL THEN 'inserted'
            ELSE 'updated' END AS outcome"""
        return self._table.current().selectExpr(
            "record_no", "incident_id", "row_no", outcome_sql, *VALUE_COLUMNS
        )

    def quarantined(self) -> DataFrame:
        """Return the raw rows that had no id, deduplicated across batches."""
        return self._quarantine.read().drop("batch_id").distinct()

    def _pieces_sql(self) -> str:
        return HotKeys(
            _ID_HASH_SQL, dict(self._hot_ids.read_last().collect())
        ).pieces_sql()


def incident_history(raw_df: DataFrame) -> DataFrame:
    """Return each incident's revisions with their validity periods (SCD Type 2).

    A revision starts at an id's first row and whenever a tracked column differs from the previous
    row. ``deliveries`` is the revision's row count. ``valid_to`` is null for the latest revision.
    """
    valid_df = raw_df.filter(HAS_ID)
    incident_window = HotKeyWindow.fit(valid_df, ["incident_id"], "row_no")
    tracked_df = clean_values(valid_df).select(
        "incident_id",
        "row_no",
        "received_at",
        F.struct(*TRACKED_COLUMNS).alias("tracked"),
    )
    changes_df = incident_window.apply(
        tracked_df,
        earlier=previous("tracked"),
        position=running_sum("1"),
        total=group_sum("1"),
    ).filter("NOT tracked <=> earlier")
    revisions_df = incident_window.apply(
        changes_df,
        revision=running_sum("1"),
        later=following("struct(position, received_at)"),
    )
    return revisions_df.selectExpr(
        "incident_id",
        "revision",
        "row_no",
        "received_at AS valid_from",
        "later.received_at AS valid_to",
        "tracked.*",
        "coalesce(later.position, total + 1) - position AS deliveries",
    )
