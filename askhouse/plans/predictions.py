"""Models that train on posts before a cutoff date and predict later activity.

To tune a model, pass only the posts before ``CUTOFF`` and an earlier ``cutoff``, so that the
final test set doesn't leak into hyperparameter selection.
"""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from askhouse.functions.tokens import tokens
from askhouse.functions.words import words
from askhouse.operators.associations import learn_associations, learn_item_associations
from askhouse.operators.itemsets import Baskets
from askhouse.operators.joins import lookup_join, union_all
from askhouse.operators.ranking import number_rows, top_per_group
from askhouse.plans.site import Site
from askhouse.session import run_concurrently
from askhouse.sources.scratch import Scratch

CUTOFF = "2023-01-01"

# Writing style features. All have a similar scale, so one regularization strength suits them all.
_STYLE_FEATURES = {
    "title_length": "log1p(length(title))",
    "body_length": "log1p(length(body))",
    "paragraphs": "log1p(regexp_count(body, '<p>'))",
    "tag_count": "log1p(size(tokens))",
    "title_asks": "endswith(rtrim(title), '?')",
    "body_asks": "contains(body, '?')",
    "has_code_block": "contains(body, '<pre')",
    "has_code": "contains(body, '<code')",
    "has_link": "contains(body, '<a ')",
    "has_list": "contains(body, '<li')",
}
# The L2 penalty in units of training rows, so that regularization weakens as the data grows.
_RIDGE_ROWS = 20


def predict_question_tags(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = CUTOFF,
    top_k: int = 3,
    min_strength: float = 0.1,
    vote_power: float = 2,
) -> DataFrame:
    """Predict tags for each new question from the words in its title and body.

    Each word-to-tag association rule of at least ``min_strength`` adds a vote weighted by its
    strength raised to ``vote_power``. A higher exponent favors one strongly predictive word over
    many weak ones. Any remaining slots fall back to the most frequent tags.
    """
    site = Site(spark, data_dir)
    word_features = F.array_distinct(words("title", "body")).alias("features")
    question_tags = site.by_tag(site.questions("tags", where=_before(cutoff)))
    labels = question_tags.groupBy("id").agg(F.collect_set("tag_name").alias("labels"))
    training_data = site.questions(word_features, where=_before(cutoff)).join(
        labels, "id"
    )
    rules, priors = learn_associations(training_data, min_strength)

    new_questions = Scratch(spark, "new-questions").save(
        site.questions(word_features, where=~_before(cutoff))
    )
    question_words = new_questions.select("id", F.explode("features").alias("feature"))
    votes = lookup_join(question_words, rules, "feature").select(
        "id", "label", "strength"
    )
    frequent_tags = [
        row.label for row in priors.orderBy(F.desc("prior"), "label").take(top_k)
    ]
    fallback = F.posexplode(F.lit(frequent_tags).cast("array<string>")).alias(
        "commonness", "label"
    )
    scores = (
        union_all([votes, new_questions.select("id", fallback)])
        .groupBy("id", "label")
        .agg(
            _deterministic_sum(F.pow("strength", vote_power)).alias("score"),
            F.min("commonness").alias("commonness"),
        )
    )
    sort_order = [
        F.desc_nulls_last("score"),
        F.asc_nulls_last("commonness"),
        F.asc("label"),
    ]
    top_tags = top_per_group(scores, ["id"], sort_order, top_k)
    return top_tags.selectExpr("id AS post_id", "place", "label AS tag_name")


def predict_accepted_answer(
    spark: SparkSession, data_dir: str, cutoff: str = CUTOFF, tag_buckets: int = 2**17
) -> DataFrame:
    """Predict each new question's probability of an accepted answer from its style and tags.

    Tags are hashed into ``tag_buckets`` features, which should far exceed the number of tags.
    """
    text_exprs = [
        f"coalesce({name}, '') AS {name}" for name in ("title", "body", "tags")
    ]
    style_exprs = [
        f"double({feature}) AS {name}" for name, feature in _STYLE_FEATURES.items()
    ]
    scratch = Scratch(spark, "acceptance")
    questions, (training_count, positive_count) = scratch.save_and_measure(
        Site(spark, data_dir)
        .question_rows.filter("creation_date IS NOT NULL")
        .withColumn("is_training", _before(cutoff))
        .selectExpr(
            "id",
            "is_training",
            "double(accepted_answer_id IS NOT NULL) AS label",
            *text_exprs,
        )
        .withColumn("tokens", tokens("tags"))
        .selectExpr("id", "is_training", "label", "tokens", *style_exprs)
        .dropDuplicates(["id"]),
        F.expr("struct(count_if(is_training), count_if(is_training AND label = 1))"),
    )
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="tag_vector", numFeatures=tag_buckets
    )
    assembler = VectorAssembler(
        inputCols=[*_STYLE_FEATURES, "tag_vector"], outputCol="features"
    )
    questions = assembler.transform(hashing_tf.transform(questions))
    new_questions = questions.filter("NOT is_training")
    if 0 < positive_count < training_count:
        estimator = LogisticRegression(
            regParam=_RIDGE_ROWS / training_count, standardization=False, tol=1e-4
        )
        estimator.fit(questions.filter("is_training")).save(scratch.path("model"))
        # Reloading drops the fitted model's session reference, so it can be sent to executors.
        model = LogisticRegressionModel.load(scratch.path("model"))
        new_questions = model.transform(new_questions)
        probability = vector_to_array("probability")[1]
    else:
        # With fewer than two classes in the training data, fall back to a smoothed base rate.
        probability = F.lit((positive_count + 1) / (training_count + 2))
    return new_questions.select(
        F.col("id").alias("post_id"),
        (F.col("label") == 1).alias("has_accepted"),
        probability.alias("probability"),
    )


def recommend_tags_to_answerers(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = CUTOFF,
    top_k: int = 5,
    min_strength: float = 0.02,
    popularity_weight: float = 0.5,
) -> DataFrame:
    """Recommend to each answerer tags that they haven't answered in yet.

    A tag's score is its affinity with the user's own tags plus ``popularity_weight`` times its
    share of all answerers. Affinity uses association rules of at least ``min_strength``, mined
    from answered questions. Co-occurrence is computed per question rather than per user, because
    a question has few tags while a user may have thousands.
    """
    site = Site(spark, data_dir)
    scratch = Scratch(spark, "recommendations")
    is_training = _before(cutoff) & F.col("owner_user_id").isNotNull()
    answers = site.answers(F.col("owner_user_id").alias("user_id"), where=is_training)
    question_tags = scratch.save(site.question_tags())
    answered_tags = question_tags.join(
        answers.select("question_id").distinct(), "question_id", "left_semi"
    )
    user_tag_counts, rules = run_concurrently(
        spark,
        lambda: scratch.save(
            lookup_join(answers, question_tags, "question_id")
            .groupBy("user_id", "tag_name")
            .count()
        ),
        lambda: learn_item_associations(
            Baskets.gather(answered_tags, "question_id", "tag_name"), min_strength
        ),
    )
    return _rank_new_tags(user_tag_counts, rules, top_k, popularity_weight, scratch)


def _rank_new_tags(
    user_tag_counts: DataFrame,
    rules: DataFrame,
    top_k: int,
    popularity_weight: float,
    scratch: Scratch,
) -> DataFrame:
    """Return the ``top_k`` unseen tags for each user, given their answer counts per tag."""
    users, user_count = scratch.save_and_count(
        user_tag_counts.groupBy("user_id").agg(
            F.count("*").alias("tags"), F.sum("count").alias("answers")
        )
    )
    popularity = number_rows(
        user_tag_counts.groupBy("tag_name").agg(
            (F.count("*") / user_count).alias("popularity")
        ),
        [F.desc("popularity"), F.asc("tag_name")],
        "popularity_rank",
    )

    user_features = lookup_join(user_tag_counts, users, "user_id").withColumnRenamed(
        "tag_name", "feature"
    )
    related_tags = lookup_join(user_features, rules, "feature").selectExpr(
        "user_id", "label AS tag_name", "strength * count / answers AS affinity"
    )
    # Tags without affinity rank by popularity alone, so for a user with n tags, the best unseen
    # ones are guaranteed to be among the n + top_k most popular.
    ranks = F.explode(F.sequence(F.lit(1), F.col("tags") + top_k)).alias(
        "popularity_rank"
    )
    popular_tags = lookup_join(
        users.select("user_id", ranks), popularity, "popularity_rank"
    )
    candidates = (
        union_all(
            [
                related_tags,
                popular_tags.selectExpr("user_id", "tag_name", "0D AS affinity"),
                user_tag_counts,
            ]
        )
        .groupBy("user_id", "tag_name")
        .agg(
            _deterministic_sum(F.col("affinity")).alias("affinity"),
            F.max("count").alias("answered"),
        )
        .filter("answered IS NULL")
    )
    score = F.col("affinity") + popularity_weight * F.col("popularity")
    scored_candidates = lookup_join(candidates, popularity, "tag_name")
    top_tags = top_per_group(
        scored_candidates, ["user_id"], [score.desc(), F.asc("popularity_rank")], top_k
    )
    return top_tags.select("user_id", "place", "tag_name")


def _before(cutoff: str) -> Column:
    return F.col("creation_date") < F.lit(cutoff).cast("timestamp_ntz")


def _deterministic_sum(value: Column) -> Column:
    """Sum in fixed point, so that row order can't affect the result or how ties are broken."""
    return F.sum((value * 1e9).cast("bigint")) / 1e9
