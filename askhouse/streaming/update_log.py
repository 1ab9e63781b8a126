"""Deduplicate an at-least-once feed into a log that contains each update exactly once."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from askhouse.definitions import TableDefinition
from askhouse.functions.dates import SECONDS_PER_HOUR, seconds_between
from askhouse.model import POST_UPDATES
from askhouse.operators.versions import deduplicate_wide_rows
from askhouse.sources.scratch import new_scratch_path
from askhouse.streaming.runtime import BatchLog, StreamJob, replay_feed
from askhouse.warehouse import RangedTable, Warehouse

LATE_AFTER_HOURS = 24

_SEEN_UPDATES = TableDefinition(
    "seen_updates", StructType().add("update_id", "long").add("batch", "long")
)


class UpdateLog(StreamJob):
    """Appends each update to ``log`` on first arrival, dropping duplicates however late they are.

    The processed IDs in ``seen`` are range-partitioned. A batch reads only the ranges for its IDs.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.log = BatchLog(self.staging, POST_UPDATES)
        self.seen = RangedTable(
            Warehouse(spark, f"{folder}/state"), _SEEN_UPDATES, ["update_id"]
        )

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        seen_ids = self.seen.live_records(near=batch).filter(F.col("batch") < batch_id)
        logged = self.log.append(deduplicate_updates(batch, seen_ids), batch_id)
        with self.seen.warehouse.transaction() as transaction:
            self.seen.apply(
                transaction, logged.select("update_id", F.lit(batch_id).alias("batch"))
            )


def deduplicate_updates(batch: DataFrame, seen: DataFrame) -> DataFrame:
    """Return one row for each ``update_id`` in the batch that is not already in ``seen``."""
    return deduplicate_wide_rows(batch, "update_id").join(
        seen.select("update_id"), "update_id", "left_anti"
    )


def arrived_later_than(hours: int) -> Column:
    """Check whether an update arrived over ``hours`` after its activity date; null if undated."""
    delay = seconds_between(F.col("last_activity_date"), F.col("arrived_at"))
    return delay > hours * SECONDS_PER_HOUR


def stream_dedup_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archived feed into a log, and return its updates with an ``is_late`` flag."""
    job = UpdateLog(spark, new_scratch_path(spark, "update-log"))
    replay_feed(job, data_dir)
    is_late = arrived_later_than(LATE_AFTER_HOURS).eqNullSafe(True).alias("is_late")
    return job.log.read().select(
        "update_id", "id", "arrived_at", "is_deleted", "last_activity_date", is_late
    )
