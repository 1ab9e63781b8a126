"""Monitor the feed's data quality by activity date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from askhouse.definitions import TableDefinition
from askhouse.model import POST_UPDATES
from askhouse.operators.checks import SUCCESS, merge_check_counts, is_invalid_row
from askhouse.plans.suites import POSTS_COMPLETENESS, posts_check
from askhouse.session import run_concurrently
from askhouse.sources.scratch import Scratch, new_scratch_path
from askhouse.streaming.runtime import StreamJob, replay_feed
from askhouse.streaming.update_log import arrived_later_than, deduplicate_updates
from askhouse.warehouse import RangedTable, Warehouse

DAILY_CHECKS = "daily_checks"
ALLOWED_DELAY_HOURS = 168

_COUNTS = ("updates", "bad_rows", "with_owner")
_EXCLUDED_UPDATES = TableDefinition(
    f"{DAILY_CHECKS}_set_aside",
    StructType().add("update_id", "long").add("feed_row", POST_UPDATES.schema),
)
_COUNTED_UPDATES = TableDefinition(
    f"{DAILY_CHECKS}_updates", StructType().add("update_id", "long")
)


class DailyChecks(StreamJob):
    """Maintains the ``daily_checks`` table, counting each update exactly once.

    Undated or late updates are excluded and available from ``set_aside``. Lateness is computed
    from the row itself rather than a watermark, so it doesn't depend on batch boundaries.

    The processed IDs in ``seen`` are committed in the same transaction as the metrics, so neither
    a retried batch nor a job with a new checkpoint can double-count or miss an update.
    """

    def __init__(self, warehouse: Warehouse, folder: str) -> None:
        super().__init__(warehouse.spark, folder)
        self.warehouse = warehouse
        self.seen = RangedTable(warehouse, _COUNTED_UPDATES, ["update_id"])
        self._set_aside = RangedTable(warehouse, _EXCLUDED_UPDATES, ["update_id"])

    def set_aside(self) -> DataFrame:
        return self._set_aside.live_records().select("feed_row.*")

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        is_on_time = arrived_later_than(ALLOWED_DELAY_HOURS).eqNullSafe(False)
        with Scratch(
            self.spark, "unseen"
        ) as scratch, self.warehouse.transaction() as transaction:
            unseen = scratch.save(
                deduplicate_updates(batch, self.seen.live_records(near=batch))
            )
            feed_row = F.struct(POST_UPDATES.columns).alias("feed_row")
            excluded = unseen.filter(~is_on_time).select("update_id", feed_row)
            run_concurrently(
                self.spark,
                lambda: self.seen.apply(transaction, unseen.select("update_id")),
                lambda: self._set_aside.apply(transaction, excluded),
                lambda: transaction.replace(
                    DAILY_CHECKS, self._metrics(unseen.filter(is_on_time))
                ),
            )

    def _metrics(self, updates: DataFrame) -> DataFrame:
        check = posts_check()
        partial_counts = [
            updates.groupBy(F.to_date("last_activity_date").alias("activity_day")).agg(
                F.count("*").alias("updates"),
                F.count_if(is_invalid_row(check)).alias("bad_rows"),
                F.count("owner_user_id").alias("with_owner"),
            )
        ]
        if self.warehouse.exists(DAILY_CHECKS):
            partial_counts.append(
                self.warehouse.table(DAILY_CHECKS).select("activity_day", *_COUNTS)
            )
        completeness = F.col("with_owner") / F.col("updates")
        passes = (F.col("bad_rows") == 0) & (
            completeness >= POSTS_COMPLETENESS["owner_user_id"]
        )
        status = F.when(passes, SUCCESS).otherwise(check.level.value)
        metrics = {"owner_completeness": completeness, "check_status": status}
        return merge_check_counts(partial_counts, ["activity_day"]).withColumns(metrics)


def stream_daily_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archived feed through the daily checks, and return each day's metrics."""
    warehouse = Warehouse.new(spark)
    replay_feed(
        DailyChecks(warehouse, new_scratch_path(spark, "daily-checks")), data_dir
    )
    return warehouse.table(DAILY_CHECKS).drop("with_owner")
