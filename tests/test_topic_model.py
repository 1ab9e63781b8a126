"""Compare the topic model with Spark ML's LDA on synthetic documents."""

import random

import numpy as np
from pyspark.ml.clustering import LDA
from pyspark.ml.linalg import Vectors

from askhouse.operators.topic_model import fit_topics, with_dominant_topic
from tests.support import collect_sorted_rows


def test_topics_match_spark_lda_with_same_seed(spark):
    rng, rows = random.Random(0), []
    for doc_id in range(600):
        first_bucket = doc_id % 3 * 40
        buckets = sorted(
            rng.sample(range(first_bucket, first_bucket + 70), rng.randint(1, 60))
        )
        rows.append(
            (doc_id, buckets, Vectors.sparse(200, buckets, [1.0] * len(buckets)))
        )
    docs_df = spark.createDataFrame(rows, ["id", "buckets", "features"])
    docs_df = docs_df.repartition(2, "id").sortWithinPartitions("id")
    spark_lda = LDA(
        k=5, maxIter=3, subsamplingRate=1.0, learningOffset=0.01, seed=7
    ).fit(docs_df)
    model = fit_topics(
        docs_df, topics=5, buckets=200, passes=3, learning_offset=0.01, seed=7
    )
    np.testing.assert_allclose(
        model.prior, spark_lda.estimatedDocConcentration().toArray(), 1e-8
    )
    assert collect_sorted_rows(
        with_dominant_topic(docs_df, model), "id", "topic"
    ) == sorted(
        (row.id, row.topicDistribution.argmax())
        for row in spark_lda.transform(docs_df).collect()
    )
