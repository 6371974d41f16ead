"""Shared streaming infrastructure: the job base class, input folders and backfills."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from blotter.operators.batches import split_by_quantiles
from blotter.session import LISTING_TASKS_SETTING, temporary_settings
from blotter.sources import filesystem
from blotter.sources.scratch import short_lived_scratch


class StreamJob(ABC):
    """Base class for streaming jobs that store their checkpoint and tables under ``folder``.

    A job created with the same folder as an earlier one resumes from its checkpoint.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply streaming transformations to the input. Overrides may take several streams."""
        return stream

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Write a micro-batch of the prepared stream. Spark may replay it after a restart."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output that the job has written so far."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. "1 minute"), else ``availableNow``."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._process_and_tidy)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all available input, then stop."""
        # By default a file source launches one task per new file just to get its size.
        listing_tasks = self.spark.sparkContext.defaultParallelism
        with temporary_settings(self.spark, {LISTING_TASKS_SETTING: listing_tasks}):
            self.start(*streams).awaitTermination()

    def _process_and_tidy(self, batch: DataFrame, batch_id: int) -> None:
        with short_lived_scratch():
            self.process(batch, batch_id)


class Inbox:
    """A Parquet landing folder that serves as a streaming file source."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType | str):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        filesystem.make_folder(spark, folder)

    def deliver(self, df: DataFrame) -> None:
        """Append rows to the folder. Call between stream runs so that they form one micro-batch."""
        df.write.parquet(self.folder, mode="append")

    def stream(self) -> DataFrame:
        """Read the folder as a stream with the declared schema."""
        return self.spark.readStream.schema(self.schema).parquet(self.folder)


def backfill(job: StreamJob, num_batches: int, **inputs: DataFrame) -> DataFrame:
    """Replay historical data through a job in ascending batches, and return its result.

    Pass each input as a keyword argument named after the column to order it by.
    """
    batches_by_inbox = {
        Inbox(
            job.spark, f"{job.folder}/inbox_by_{order_column}", df.schema
        ): split_by_quantiles(df, order_column, num_batches)
        for order_column, df in inputs.items()
    }
    for batch_index in range(num_batches):
        for inbox, input_batches in batches_by_inbox.items():
            inbox.deliver(input_batches[batch_index])
        job.catch_up(*(inbox.stream() for inbox in batches_by_inbox))
    return job.result()
