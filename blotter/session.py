"""SparkSession creation and configuration tuned for these jobs."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The JVM does not JIT-compile larger methods, so skipping whole-stage codegen is faster there.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Refreshes and streams run the same plans repeatedly, so cache their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Applications are single-user, and a shared class loader lets all queries reuse that code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Deliveries contain thousands of small files, so avoid one listing task per file.
    LISTING_TASKS_SETTING: "256",
    # Recording the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the value passed to spark-submit.

    These settings do not affect results, so the library also works with your own session.
    """
    builder = SparkSession.builder.appName("blotter").config(
        map=SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def temporary_settings(spark: SparkSession, overrides: dict) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def tune_for_small_files(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily let each task list many directories and read hundreds of small files.

    By default, each directory gets its own listing task and each file has a 4 MB open cost.
    """
    return temporary_settings(
        spark,
        {
            LISTING_TASKS_SETTING: 2 * spark.sparkContext.defaultParallelism,
            "spark.sql.files.openCostInBytes": "256k",
        },
    )
