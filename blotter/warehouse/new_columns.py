"""Schema evolution for the incident table when later deliveries add columns."""

import hashlib
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.counts import count_incidents
from blotter.operators.joins import join_lookup
from blotter.sources.catalog import create_database, table_name
from blotter.sources.incident_csv import Delivery
from blotter.sources.layout import HEADERS
from blotter.sources.tables import create_literal_df
from blotter.warehouse.load import IncidentTable

DICTIONARY_TABLE = "delivered_columns"

_SCHEMA = "column_name STRING, header STRING, first_file_no BIGINT"


class DeliveredColumns:
    """Data dictionary entries for columns created from unrecognized headers."""

    def __init__(self, incidents: IncidentTable):
        self._incidents = incidents
        self._spark = incidents.spark
        self._name = table_name(incidents.database, DICTIONARY_TABLE)
        create_database(self._spark, incidents.database)
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._name} ({_SCHEMA}) USING parquet"
        )

    def read(self) -> DataFrame:
        """Return each ``column_name``, its source ``header`` and the file it first appeared in."""
        return self._spark.table(self._name)

    def admit(self, delivery: Delivery, cleaned_df: DataFrame) -> DataFrame:
        """Add a string column per unrecognized header and return ``cleaned_df`` with those columns.

        If a file has duplicate headers, the first occurrence is used.
        """
        entries = [
            (_to_column_name(header), header, file_no)
            for key, header, file_no in delivery.columns()
            if key == header and header not in HEADERS.values()
        ]
        descriptions = {
            name: f"Text delivered under the header {h}." for name, h, _ in entries
        }
        self._incidents.add_text_columns(descriptions, like=cleaned_df)
        entries_df = create_literal_df(self._spark, entries, _SCHEMA)
        entries_df.join(self.read(), "column_name", "left_anti").write.insertInto(
            self._name
        )
        return cleaned_df.withColumns(
            {name: F.col("other_columns")[h] for name, h, _ in entries}
        )

    def value_counts(self) -> DataFrame:
        """Count incidents by value for each added column across the table, including nulls."""
        names = [row.column_name for row in self.read().collect()]
        value_map = F.create_map(
            *(expr for name in names for expr in (F.lit(name), F.col(name)))
        )
        unpivoted_df = self._incidents.read().select(
            F.explode(value_map.cast("MAP<STRING, STRING>")).alias(
                "column_name", "value"
            )
        )
        counts_df = count_incidents(unpivoted_df, "column_name", "value")
        return join_lookup(counts_df, self.read(), ["column_name"]).select(
            "header", "value", "first_file_no", "incidents"
        )


def _to_column_name(header: str) -> str:
    """Build a catalog-safe column name, distinct even for headers that differ only in case."""
    slug = "_".join(re.findall("[a-z0-9]+", header.lower()))[:60]
    return f"extra_{slug}_{hashlib.sha256(header.encode()).hexdigest()[:10]}"
