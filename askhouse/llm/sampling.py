"""Deterministic, size-limited sampling that is independent of partitioning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askhouse.llm.text import sanitize_text

MAX_EXAMPLES = 50_000


def bounded_sample(df: DataFrame, key: str, limit: int, seed: int = 0) -> DataFrame:
    """Return the ``limit`` rows with the smallest key hashes, or all rows if there are fewer."""
    key_hash = F.xxhash64(key, F.lit(seed))
    # Pre-filter by hash so that each task doesn't send its own top ``limit`` rows.
    fraction = (2 * limit + 100) / max(df.count(), 1)
    return (
        df.filter(key_hash / 2.0**64 + 0.5 <= fraction).orderBy(key_hash).limit(limit)
    )


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` documents as ``doc_id``, ``text`` and a 0/1 ``label``.

    Rows with a null id or any other label are excluded. Duplicate ids are collapsed into one
    example, using the maximum label and the maximum text.
    """
    valid_labels = (
        labels.select("doc_id", F.col(label_col).try_cast("double").alias("label"))
        .filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    return (
        docs.select("doc_id", sanitize_text("text").alias("text"))
        .join(
            F.broadcast(bounded_sample(valid_labels, "doc_id", max_examples)), "doc_id"
        )
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
    )
