"""Scratch space on shared storage, so that intermediate results survive executor loss."""

import re
import tempfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from blotter.errors import InputError
from blotter.session import temporary_settings
from blotter.sources.filesystem import TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[TemporaryFolder]] = ContextVar("short_lived_folders")


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise InputError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="blotter-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a scratch folder inside the shared folder and return its path.

    It is deleted when the application ends or an enclosing ``short_lived_scratch`` block exits.
    """
    return _create_temp_folder(spark, prefix).path


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """Delete the block's scratch folders on exit, e.g. after each streaming micro-batch."""
    folders = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes each action's shuffle files as soon as it finishes.

    A chain of materialized steps then only needs enough disk space for its largest shuffle.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    return temporary_settings(spark, {setting: "true"})


def materialize(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back.

    This durably truncates the lineage. Later steps read only the columns they need, and joins are
    planned from the table's actual size instead of an estimate. Pass a scratch ``folder`` created
    in advance to keep the result after the enclosing ``short_lived_scratch`` block exits.
    """
    spark = rows.sparkSession
    path = folder or create_scratch_folder(spark, "stage")
    rows.write.parquet(path, mode="append", compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


def materialize_steps(
    rows: DataFrame, steps: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply the steps in sequence, materializing each result, and return the final one.

    Once a result is written, the step's intermediate tables and the previous result are deleted,
    so scratch space never holds more than one step's input, intermediate tables and output.
    """
    spark, previous_folder = rows.sparkSession, None
    for step in steps:
        folder = _create_temp_folder(spark, "stage")
        with short_lived_scratch(), eager_shuffle_cleanup(spark):
            rows = materialize(step(rows), folder.path)
        if previous_folder:
            previous_folder.remove()
        previous_folder = folder
    return rows


def _create_temp_folder(spark: SparkSession, prefix: str) -> TemporaryFolder:
    folder = TemporaryFolder(spark, shared_folder(spark), prefix)
    _scoped_folders.get([]).append(folder)
    return folder
