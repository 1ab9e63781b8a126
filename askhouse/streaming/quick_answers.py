"""Match questions to answers posted within 24 hours, regardless of arrival order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from askhouse.definitions import TableDefinition
from askhouse.functions.dates import SECONDS_PER_HOUR, seconds_between
from askhouse.model import ANSWER, QUESTION
from askhouse.operators.joins import lookup_join
from askhouse.operators.timelines import with_latest_marker_time
from askhouse.session import run_concurrently
from askhouse.sources.scratch import Scratch, new_scratch_path
from askhouse.streaming.runtime import StreamJob, replay_feed
from askhouse.warehouse import RangedTable, Warehouse

QUICK_HOURS = 24

_PAIR = StructType().add("question_id", "long").add("answer_id", "long")
QUICK_ANSWERS = TableDefinition(
    "quick_answers", StructType([*_PAIR]).add("wait_seconds", "long")
)

# One row per creation time reported for a question or an answer. Questions have a null answer_id.
_POST_EVENTS = TableDefinition(
    "quick_answers_sightings",
    StructType([*_PAIR]).add("creation_date", "timestamp_ntz"),
)


class QuickAnswers(StreamJob):
    """Maintains the ``quick_answers`` table, with each pair's minimum wait across all versions.

    Each batch recomputes only the affected questions and reads only their key ranges. The minimum
    wait always comes from the latest question version at or before the answer, so versions never
    need to be cross joined.
    """

    def __init__(self, warehouse: Warehouse, folder: str) -> None:
        super().__init__(warehouse.spark, folder)
        self.warehouse = warehouse
        self.pairs = RangedTable(warehouse, QUICK_ANSWERS, _PAIR.fieldNames())
        self.sightings = RangedTable(warehouse, _POST_EVENTS, _POST_EVENTS.columns)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        with Scratch(
            self.spark, "pairs"
        ) as scratch, self.warehouse.transaction() as transaction:
            new_events = scratch.save(_extract_post_events(batch))
            history = self.sightings.live_records(near=new_events)
            question_ids = new_events.select("question_id")
            prior_events = lookup_join(
                history, question_ids.distinct(), "question_id", "left_semi"
            )
            pairs = _find_quick_answer_pairs(prior_events.unionByName(new_events))
            run_concurrently(
                self.spark,
                lambda: self.sightings.apply(transaction, new_events),
                lambda: self.pairs.apply(transaction, scratch.save(pairs)),
            )


def stream_quick_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archived feed through ``QuickAnswers``, and return the question-answer pairs."""
    job = QuickAnswers(Warehouse.new(spark), new_scratch_path(spark, "quick"))
    replay_feed(job, data_dir)
    return job.pairs.live_records()


def _extract_post_events(updates: DataFrame) -> DataFrame:
    return (
        updates.filter("NOT is_deleted AND creation_date IS NOT NULL")
        .selectExpr(
            f"CASE post_type_id WHEN {QUESTION} THEN id WHEN {ANSWER} THEN parent_id END"
            " AS question_id",
            f"IF(post_type_id = {ANSWER}, id, NULL) AS answer_id",
            "creation_date",
        )
        .filter("question_id IS NOT NULL")
        .distinct()
    )


def _find_quick_answer_pairs(events: DataFrame) -> DataFrame:
    is_question = F.col("answer_id").isNull()
    wait_seconds = seconds_between(F.col("marked_at"), F.col("creation_date"))
    return (
        with_latest_marker_time(events, "question_id", "creation_date", is_question)
        .filter(~is_question & (wait_seconds <= QUICK_HOURS * SECONDS_PER_HOUR))
        .groupBy("question_id", "answer_id")
        .agg(F.min(F.floor(wait_seconds).cast("bigint")).alias("wait_seconds"))
    )
