"""Queries that run each operator on a full table in a data directory and summarise the result.

The directory contains ``documents``, ``labels``, ``benchmark``, ``embeddings`` and ``pages`` as
``<name>.parquet``. Jobs that train a model reserve a ``held_out`` fold of the documents for
evaluation. Folds are assigned by the CRC-32 of ``doc_id`` cast to a string.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from askhouse.llm import bpe
from askhouse.llm.decontamination import Decontamination
from askhouse.llm.language_id import identify_languages, train_language_profiles
from askhouse.llm.language_model import score_texts, train_language_model
from askhouse.llm.minhash import group_near_duplicates
from askhouse.llm.neighbours import NeighbourDescent
from askhouse.llm.quality import score_quality, train_quality_model
from askhouse.llm.substrings import remove_repeats
from askhouse.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from askhouse.llm.warc_reader import read_warc
from askhouse.llm.warc_writer import PAGE_ID, REFERS_TO_PAGE_ID, write_warc
from askhouse.sources.scratch import new_scratch_path
from askhouse.sources.staging import StagingArea


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of good quality; ``predicted`` is 1 at 0.3 or above."""
    staging = StagingArea(spark, data_dir)
    docs = staging.read("documents")
    model = train_quality_model(docs, staging.read("labels").filter(~_is_held_out()))
    return _select_predictions(score_quality(docs, model), cutoff=0.3)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's primary language, its share as ``score``, and the language count."""
    docs = StagingArea(spark, data_dir).read("documents")
    predictions = identify_languages(
        docs, train_language_profiles(docs.filter(~_is_held_out()))
    )
    n_languages = F.array_size("languages").alias("n_languages")
    return predictions.select(
        "doc_id", _is_held_out(), "lang_pred", "score", n_languages
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under the corpus unigram and log-bilinear models."""
    docs = StagingArea(spark, data_dir).read("documents")
    held_out = _is_held_out(folds=7, fold=2)
    model = train_language_model(docs.filter(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out,
        "n_tokens",
        "n_known",
        F.lit(model.total_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and cluster at cosine >= 0.95, plus the search recall."""
    groups = NeighbourDescent(threshold=0.95).group(
        StagingArea(spark, data_dir).read("embeddings")
    )
    return groups.rows.withColumn("audited_recall", F.lit(groups.recall))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    docs = StagingArea(spark, data_dir).read("documents")
    tokenizer = load_word_tokenizer()
    return bpe.decode(bpe.encode(docs, tokenizer, packed=True), tokenizer).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word spans seen in an earlier document and count the words removed per document.

    ``kept_sha256`` is the digest of the remaining words, joined by single spaces.
    """
    deduped = remove_repeats(StagingArea(spark, data_dir).read("documents"), window=50)
    normalized_text = F.trim(
        F.regexp_replace("kept_text", r"[ \t-\r](?:[ \t-\r]+|(?<! ))", " ")
    )
    return deduped.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents ``contaminated`` by benchmark items and count the matched items.

    ``n_reworded`` counts the matched items that appear with different numbers, names or units.
    """
    staging = StagingArea(spark, data_dir)
    return (
        Decontamination()
        .mark(staging.read("documents"), staging.read("benchmark"))
        .selectExpr(
            "doc_id",
            "array_size(leaks) > 0 AS contaminated",
            "bigint(array_size(leaks)) AS n_items",
            "bigint(array_size(filter(leaks, leak -> leak.changed_values > 0))) AS n_reworded",
            "aggregate(leaks, 0L, (sum, leak) -> sum + leak.matched_tokens) AS matched_tokens",
        )
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic; ``predicted`` is 1 at 0.5 or above."""
    docs = StagingArea(spark, data_dir).read("documents")
    return _select_predictions(
        score_toxicity(docs, toxicity_model(spark, data_dir)), cutoff=0.5
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at Jaccard similarity >= 0.85 over 5-word shingles."""
    docs = StagingArea(spark, data_dir).read("documents")
    return group_near_duplicates(docs, threshold=0.85, shingle_words=5)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as WARC to shared scratch storage, then read back each record's metadata."""
    archive_dir = new_scratch_path(spark, "archive")
    write_warc(
        StagingArea(spark, data_dir).read("pages"), archive_dir, min_revisit_bytes=0
    )
    headers = F.col("headers")
    content_length = F.col("http_headers")["content-length"].cast("bigint")
    size = F.when(F.col("record_type") == "revisit", content_length).otherwise(
        F.length("payload")
    )
    return read_warc(spark, archive_dir).select(
        headers[PAGE_ID.lower()].cast("bigint").alias("page_id"),
        size.alias("payload_bytes"),
        "payload_digest",
        "record_type",
        headers[REFERS_TO_PAGE_ID.lower()].cast("bigint").alias("refers_to"),
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the labelled documents, excluding the held-out fold."""
    staging = StagingArea(spark, data_dir)
    return train_toxicity_model(
        staging.read("documents"), staging.read("labels").filter(~_is_held_out())
    )


def load_word_tokenizer(tokenizer_dir: str | None = None) -> bpe.WordBpe:
    """Load the 49,408-token vocabulary from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return bpe.WordBpe.load(os.path.join(tokenizer_dir, "word_bpe_49k.json"))


def _is_held_out(folds: int = 5, fold: int = 0) -> Column:
    fold_id = F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds
    return fold_id.eqNullSafe(fold).alias("held_out")


def _select_predictions(scored: DataFrame, cutoff: float) -> DataFrame:
    predicted = (F.col("score") >= cutoff).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out(), "score", predicted)
