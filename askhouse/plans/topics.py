"""Topic modeling on question text, and how well the existing tags cover each topic."""

import math

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from askhouse.functions.words import words
from askhouse.operators.joins import lookup_join
from askhouse.operators.ranking import top_per_group
from askhouse.operators.topic_model import fit_topics, with_dominant_topic
from askhouse.plans.site import Site
from askhouse.sources.scratch import Scratch, materialize

# Numbers and very rare or very common words carry no topic signal, so the vocabulary omits them.
_MIN_DOC_FREQUENCY = 2
_MAX_DOC_FRACTION = 0.15
# A tag is associated with a topic if it is at least MIN_LIFT times as frequent there as in other
# questions. A topic is covered if at least COVERAGE_THRESHOLD of its questions have such a tag.
MIN_LIFT = 2.0
COVERAGE_THRESHOLD = 0.5
# Topics with fewer questions than this are too small to need a tag.
MIN_TOPIC_SIZE = 20

# Each pass samples as many questions as the corpus contains.
_TRAINING_PARAMS = {"passes": 15, "learning_offset": 0.01, "seed": 0}
_TOP_WORDS = 8
_NO_TOPIC = -1


def question_topics(
    spark: SparkSession, data_dir: str, topics: int = 20, max_buckets: int = 2**19
) -> DataFrame:
    """Fit latent Dirichlet allocation (LDA) on question titles and bodies; return a row per topic.

    Each question is assigned to its dominant topic, or to a null topic if it has no vocabulary
    words. ``tag_share`` is the fraction of a topic's questions that have an associated tag, and
    ``leading_tag`` is the most distinctive such tag. ``is_uncovered`` flags low tag coverage.

    The full vocabulary is used. Words are hashed into four times as many buckets, capped at
    ``max_buckets``, which bounds the model's memory at ``topics * max_buckets`` values.
    """
    site = Site(spark, data_dir)
    with Scratch(spark, "topics") as scratch:
        distinct_words = F.array_distinct(words("title", "body")).alias("words")
        tokenized, num_docs = scratch.save_and_count(
            site.questions("tags", distinct_words)
        )
        doc_words = tokenized.select("id", F.explode("words").alias("word"))
        in_freq_range = F.col("count").between(
            _MIN_DOC_FREQUENCY, _MAX_DOC_FRACTION * num_docs
        )
        vocabulary, vocab_size = scratch.save_and_count(
            doc_words.groupBy("word")
            .count()
            .filter(in_freq_range & F.col("word").rlike(r"\p{L}"))
        )
        filtered = lookup_join(doc_words, vocabulary, "word", "left_semi")
        documents = scratch.save(
            filtered.groupBy("id").agg(F.collect_list("word").alias("words"))
        )
        if vocab_size:
            doc_topics = _assign_dominant_topics(
                documents, num_docs, topics, min(4 * vocab_size, max_buckets)
            )
        else:
            doc_topics = documents.withColumn("topic", F.lit(_NO_TOPIC))
        assignments = tokenized.select("id", "tags").join(doc_topics, "id", "left")
        assignments = scratch.save(assignments.fillna({"topic": _NO_TOPIC}))

        topic_counts = assignments.groupBy("topic").agg(F.count("*").alias("questions"))
        size_by_topic = dict.fromkeys(range(topics), 0) | dict(topic_counts.collect())
        topic_size_map = F.create_map(
            *[F.lit(n) for pair in size_by_topic.items() for n in pair]
        )
        topic_size = topic_size_map[F.col("topic")].cast("bigint")
        needs_tag = (F.col("topic") != _NO_TOPIC) & (topic_size >= MIN_TOPIC_SIZE)
        report = (
            spark.createDataFrame(list(size_by_topic), "int")
            .toDF("topic")
            .join(_top_words(assignments, topic_size, num_docs), "topic", "left")
            .join(
                _tag_coverage(site, assignments, topic_size, num_docs, scratch),
                "topic",
                "left",
            )
            .withColumn(
                "tag_share", F.coalesce(F.try_divide("covered", topic_size), F.lit(0.0))
            )
            .select(
                F.nullif("topic", F.lit(_NO_TOPIC)).alias("topic"),
                F.coalesce("top_words", F.lit("")).alias("top_words"),
                topic_size.alias("questions"),
                "leading_tag",
                "tag_share",
                (needs_tag & (F.col("tag_share") < COVERAGE_THRESHOLD)).alias(
                    "is_uncovered"
                ),
            )
        )
        return materialize(report, "topics")


def _assign_dominant_topics(
    documents: DataFrame, num_docs: int, topics: int, buckets: int
) -> DataFrame:
    # Each task aggregates a full model, so the partition count grows sublinearly with the corpus.
    # It depends only on the data, which keeps the topics reproducible across clusters.
    partitions = math.ceil(math.sqrt(num_docs) / 16)
    hasher = HashingTF(
        inputCol="words", outputCol="features", numFeatures=buckets, binary=True
    )
    features = hasher.transform(
        documents.repartition(partitions, "id").sortWithinPartitions("id")
    )
    hashed = features.select(
        "id", "words", F.unwrap_udt("features")["indices"].alias("buckets")
    )
    model = fit_topics(hashed, topics, buckets, **_TRAINING_PARAMS)
    return with_dominant_topic(hashed, model).drop("buckets")


def _compare_topic_frequencies(
    df: DataFrame, item_col: str, topic_size: Column, num_docs: int
) -> DataFrame:
    """Compute word or tag frequency inside each topic (``share``) and outside (``elsewhere``)."""
    # Each window partition has at most one row per topic.
    outside_count = F.sum("count").over(Window.partitionBy(item_col)) - F.col("count")
    outside_share = F.coalesce(
        F.try_divide(outside_count, num_docs - topic_size), F.lit(0.0)
    )
    shares = {"share": F.col("count") / topic_size, "elsewhere": outside_share}
    return df.groupBy("topic", item_col).count().withColumns(shares)


def _top_words(assignments: DataFrame, topic_size: Column, num_docs: int) -> DataFrame:
    doc_words = assignments.select("topic", F.explode("words").alias("word"))
    order_by = [F.expr("elsewhere - share"), F.col("word")]
    ranked = top_per_group(
        _compare_topic_frequencies(doc_words, "word", topic_size, num_docs),
        ["topic"],
        order_by,
        _TOP_WORDS,
    )
    sorted_words = F.sort_array(F.collect_list(F.struct("place", "word")))["word"]
    return ranked.groupBy("topic").agg(
        F.array_join(sorted_words, " ").alias("top_words")
    )


def _tag_coverage(
    site: Site,
    assignments: DataFrame,
    topic_size: Column,
    num_docs: int,
    scratch: Scratch,
) -> DataFrame:
    """Find each topic's ``leading_tag`` and count its questions ``covered`` by associated tags."""
    doc_tags = scratch.save(site.by_tag(assignments.drop("words")))
    is_associated = (F.col("share") >= MIN_LIFT * F.col("elsewhere")) & (
        F.col("count") > 1
    )
    topic_tags = scratch.save(
        _compare_topic_frequencies(doc_tags, "tag_name", topic_size, num_docs).filter(
            is_associated
        )
    )
    joined = lookup_join(
        doc_tags, topic_tags.withColumnRenamed("topic", "home"), "tag_name"
    )
    leading_tag = F.min(F.struct(F.expr("elsewhere - share"), "tag_name"))["tag_name"]
    return (
        joined.filter("topic = home")
        .groupBy("topic")
        .agg(leading_tag.alias("leading_tag"), F.count_distinct("id").alias("covered"))
    )
