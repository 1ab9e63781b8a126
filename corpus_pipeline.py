"""Corpus pipeline: toxicity filtering, deduplication, benchmark decontamination and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data folder with the labelled
``documents``, their ``labels`` and the ``benchmark``. All but the last preserve the columns of
``docs``. Null and empty texts pass through every stage, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askhouse.llm import bpe
from askhouse.llm.decontamination import Decontamination
from askhouse.llm.minhash import drop_near_duplicates
from askhouse.llm.queries import toxicity_model, load_word_tokenizer
from askhouse.llm.steps import ScratchTables, keep
from askhouse.llm.substrings import remove_repeats
from askhouse.llm.toxicity import drop_toxic
from askhouse.sources.staging import StagingArea


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a predicted toxicity probability above 0.5."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 0.8 similarity, keeping one lowest-id row per cluster and all null-id rows."""
    return drop_near_duplicates(docs, threshold=0.8)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word spans that also occur in a document with a lower id.

    Documents that lose every word are dropped. ``n_chars`` is recomputed where the text changed.
    """
    packed_df = docs.select("doc_id", "text", F.struct("*").alias("row"))
    is_unchanged = F.col("n_removed") == 0
    cleaned_df = remove_repeats(packed_df).filter(
        is_unchanged | (F.col("n_removed") < F.col("n_words"))
    )
    updated_row = F.col("row").withField("text", F.col("kept_text"))
    if "n_chars" in docs.columns:
        text_length = F.length("kept_text").cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", text_length)
    output_row = F.when(is_unchanged, F.col("row")).otherwise(updated_row)
    return cleaned_df.select(output_row.alias("row")).select("row.*")


def without_benchmark_items(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a benchmark item, even with different numbers, names or units."""
    return Decontamination().drop_leaking(
        docs, StagingArea(spark, sf_dir).read("benchmark")
    )


def as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``n_tokens``, ``token_ids`` and the SHA-256 of the decoded text."""
    tokenizer = load_word_tokenizer()
    decoded_df = bpe.decode(bpe.encode(docs, tokenizer).drop("text"), tokenizer)
    return decoded_df.withColumn("decoded_sha256", F.sha2("decoded", 256)).drop(
        "decoded"
    )


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("repeated_passages", without_repeated_passages),
    ("decontamination", without_benchmark_items),
    ("tokenization", as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``. Each result is written as Parquet and read back."""
    docs = StagingArea(spark, sf_dir).read("documents")
    *filter_stages, (final_name, final_stage) = STAGES
    with ScratchTables(spark, "pipeline") as scratch:
        for _, stage in filter_stages:
            docs = scratch.save(stage(spark, docs, sf_dir))
        return keep(final_stage(spark, docs, sf_dir), final_name)
