"""Shared runtime for streaming jobs: checkpointing, idempotent batch logs and feed replay."""

from abc import ABC, abstractmethod
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from askhouse.definitions import TableDefinition
from askhouse.functions.dates import period_number
from askhouse.model import POST_UPDATES
from askhouse.plans.inputs import read_table
from askhouse.sources import files
from askhouse.sources.scratch import Scratch
from askhouse.sources.staging import StagingArea
from askhouse.sources.xml_lines import read_lines
from askhouse.warehouse import no_rows

REPLAY_CHUNKS = 3


class StreamJob(ABC):
    """Base class for micro-batch jobs that keep their checkpoint and logs in one folder.

    Restart a job on the same folder to resume. Any interrupted batch is then reprocessed, so
    ``handle`` must be idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.staging = StagingArea(spark, folder)

    @abstractmethod
    def handle(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch."""

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Process the available data and stop, or run at interval ``every``, e.g. "1 minute"."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            stream.writeStream.foreachBatch(self.handle)
            .option("checkpointLocation", f"{self.staging.root}/checkpoint")
            .trigger(**trigger)
            .start()
        )


class BatchLog:
    """An append-only dataset partitioned by batch ID. A retried batch overwrites its partition."""

    def __init__(self, staging: StagingArea, table: TableDefinition) -> None:
        self._staging = staging
        self._table = table

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch to its partition, and return a DataFrame that reads it back."""
        folder = f"{self._staging.path(self._table.name)}/batch_id={batch_id}"
        df.select(self._table.columns).write.mode("overwrite").parquet(folder)
        return self._staging.spark.read.schema(self._table.schema).parquet(folder)

    def read(self, before: int | None = None) -> DataFrame:
        """Read all rows, or only those with a batch ID less than ``before``."""
        spark = self._staging.spark
        name = self._table.name
        if not files.exists(spark, self._staging.path(name)):
            return no_rows(spark, self._table)
        schema = StructType([*self._table.schema]).add("batch_id", "long")
        df = self._staging.read(TableDefinition(name, schema))
        return (df if before is None else df.filter(F.col("batch_id") < before)).drop(
            "batch_id"
        )


def read_feed(
    spark: SparkSession, path: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Return a stream of post updates from Parquet files arriving in a folder."""
    return (
        _file_stream(spark, max_files_per_batch)
        .schema(POST_UPDATES.schema)
        .parquet(path)
    )


def read_deliveries(
    spark: SparkSession, path: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Return a stream of lines from XML files arriving in a folder or its subfolders."""
    return read_lines(_file_stream(spark, max_files_per_batch), path)


def _file_stream(
    spark: SparkSession, max_files_per_batch: int | None
) -> DataStreamReader:
    # By default, Spark ignores files that are more than a week older than the newest one.
    reader = files.limit_listing_tasks(spark).readStream.option("maxFileAge", "36500d")
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader


def replay_feed(job: StreamJob, data_dir: str, num_chunks: int = REPLAY_CHUNKS) -> None:
    """Backfill a job from the archived feed.

    Updates are delivered in chunks by arrival time. The job resumes from its checkpoint for each
    chunk, simulating scheduled runs.
    """
    updates = read_table(job.spark, data_dir, POST_UPDATES)
    with Scratch(job.spark, "replay") as scratch:
        for chunk in split_into_chunks(
            updates, period_number(F.col("arrived_at"), seconds=1), num_chunks
        ):
            chunk.write.mode("append").parquet(scratch.path("inbox"))
            job.start(read_feed(job.spark, scratch.path("inbox"))).awaitTermination()


def split_into_chunks(
    df: DataFrame, range_key: Column, num_chunks: int
) -> Iterator[DataFrame]:
    """Split rows into equal ranges of a non-null integer key. Empty input gives one empty chunk."""
    min_key, max_key = df.agg(F.min(range_key), F.max(range_key)).first()
    if min_key is None:
        yield df
        return
    width = (max_key - min_key) // num_chunks + 1
    for start in range(min_key, max_key + 1, width):
        yield df.filter(range_key.between(start, min(start + width - 1, max_key)))
