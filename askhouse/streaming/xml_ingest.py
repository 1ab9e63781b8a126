"""Ingest each XML delivery exactly once as it arrives in a folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from askhouse.definitions import TableDefinition
from askhouse.model import DELIVERIES_ARCHIVE, POSTS, POSTS_XML
from askhouse.operators.joins import union_all
from askhouse.plans.inputs import read_table
from askhouse.session import run_concurrently
from askhouse.sources import files
from askhouse.sources.archive import restore_lines
from askhouse.sources.scratch import Scratch, new_scratch_path
from askhouse.sources.xml_lines import CORRUPT, ParseMode, file_number, parse_records
from askhouse.streaming.runtime import (
    REPLAY_CHUNKS,
    BatchLog,
    StreamJob,
    split_into_chunks,
    read_deliveries,
)

_ORIGIN = StructType().add("file_path", "string").add("file_id", "long")
STAGED_POSTS = TableDefinition("delivered_posts", StructType([*_ORIGIN, *POSTS.schema]))
QUARANTINE = TableDefinition(
    "quarantine", StructType([*_ORIGIN]).add("raw_line", "string")
)


class XmlIngestJob(StreamJob):
    """Appends valid records to ``staged`` and malformed records to ``quarantine``.

    Use ``read_deliveries(spark, path)`` as the input stream.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.staged = BatchLog(self.staging, STAGED_POSTS)
        self.quarantine = BatchLog(self.staging, QUARANTINE)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        parsed = parse_records(
            batch.withColumn("file_id", file_number()), POSTS_XML, ParseMode.PERMISSIVE
        )
        with Scratch(self.spark, "records") as scratch:
            records = scratch.save(parsed.withColumnRenamed(CORRUPT, "raw_line"))
            run_concurrently(
                self.spark,
                lambda: self.staged.append(
                    records.filter("raw_line IS NULL"), batch_id
                ),
                lambda: self.quarantine.append(
                    records.filter("raw_line IS NOT NULL"), batch_id
                ),
            )


def stream_xml_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the archived deliveries as a stream, and return every record with its destination."""
    job = XmlIngestJob(spark, new_scratch_path(spark, "xml-ingest"))
    archived = read_table(spark, data_dir, DELIVERIES_ARCHIVE)
    with Scratch(spark, "replay") as scratch:
        # Defining a stream lists its whole folder, so define it once, while the folder is empty.
        files.create_folder(spark, scratch.path("inbox"))
        deliveries = read_deliveries(spark, scratch.path("inbox"))
        for index, lines in enumerate(
            split_into_chunks(archived, F.col("file_id"), REPLAY_CHUNKS)
        ):
            restore_lines(lines, scratch.path(f"inbox/wave-{index}"))
            job.start(deliveries).awaitTermination()
    staged = job.staged.read().selectExpr(
        "file_id", "'staged' AS destination", "id", "last_activity_date", "score"
    )
    quarantined = job.quarantine.read().selectExpr(
        "file_id", "'quarantine' AS destination", "raw_line"
    )
    return union_all([staged, quarantined])
