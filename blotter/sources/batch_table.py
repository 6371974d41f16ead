"""Append-only Parquet tables partitioned by batch ID, used as sinks for refreshes and streams."""

import re
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from blotter.errors import InputError
from blotter.sources.filesystem import matching, qualify_path, escape_glob
from blotter.sources.tables import create_literal_df

_SUCCESS_PATH_PATTERN = re.compile(
    r"(?P<folder>.*/batch_id=(?P<batch_id>-?\d+)/attempt=\w+)/_SUCCESS"
)


def writer_with_success_marker(df: DataFrame) -> DataFrameWriter:
    """Return a writer that creates a ``_SUCCESS`` marker even if the cluster disables them."""
    return df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)


class BatchTable:
    """A table with exactly-once batch writes across retries and restarts.

    Each attempt is a regular Spark write to its own directory, ``batch_id=<n>/attempt=<random>``,
    and is committed only when Spark writes the ``_SUCCESS`` marker. Partial batches are therefore
    invisible, committed batches are never rewritten, and no data is overwritten. Concurrent
    writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = qualify_path(spark, path)
        self.schema = schema

    def batch_ids(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return sorted(self._folders())

    def has(self, batch_id: int) -> bool:
        """Return whether the batch is committed."""
        return bool(self._folders(batch_id))

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Append ``df`` as batch ``batch_id``, or do nothing if that batch is already committed.

        Columns not in the table schema are dropped, and missing columns are filled with nulls.
        """
        committed = self.batch_ids()
        if batch_id in committed:
            return
        if committed and batch_id < committed[-1]:
            raise InputError(
                f"Batch {batch_id} is too late: {self.path} has batch {committed[-1]}."
            )
        self._write(df.to(StructType.fromDDL(self.schema)), self.new_attempt(batch_id))

    def append_next(self, df: DataFrame) -> None:
        """Append ``df`` using the next batch ID."""
        self.append(max(self.batch_ids(), default=-1) + 1, df)

    def read(self, before: int | None = None) -> DataFrame:
        """Read committed batches with their ``batch_id``, optionally only IDs below ``before``."""
        return self._scan(self.folders_before(before).values())

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read a single batch."""
        return self._scan_files(self._folders(batch_id).values())

    def read_last(self, before: int | None = None) -> DataFrame:
        """Read the latest batch, for small tables that store a full snapshot in each batch."""
        folders = self.folders_before(before)
        return self._scan_files([folders[max(folders)]] if folders else [])

    def new_attempt(self, batch_id: int) -> str:
        """Return a unique directory path for a new attempt to write the batch."""
        return f"{self.path}/batch_id={batch_id}/attempt={uuid.uuid4().hex}"

    def folders_before(self, before: int | None) -> dict[int, str]:
        """Map committed batch IDs to their directories, optionally only IDs below ``before``."""
        return {
            n: path
            for n, path in self._folders().items()
            if before is None or n < before
        }

    def _write(self, df: DataFrame, folder: str) -> None:
        writer_with_success_marker(df).parquet(folder)

    def _folders(self, batch_id: int | str = "*") -> dict[int, str]:
        markers = matching(
            self.spark, f"{escape_glob(self.path)}/batch_id={batch_id}/*/_SUCCESS"
        )
        matches = filter(None, map(_SUCCESS_PATH_PATTERN.fullmatch, markers))
        return {int(match["batch_id"]): match["folder"] for match in matches}

    def _scan_files(self, folders: Iterable[str]) -> DataFrame:
        folders = [escape_glob(folder) for folder in folders]
        if not folders:
            return create_literal_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def _scan(self, folders: Iterable[str]) -> DataFrame:
        folders = [escape_glob(folder) for folder in folders]
        if not folders:
            return create_literal_df(self.spark, [], f"{self.schema}, batch_id BIGINT")
        reader = self.spark.read.schema(
            f"{self.schema}, batch_id BIGINT, attempt STRING"
        )
        return reader.option("basePath", self.path).parquet(*folders).drop("attempt")
