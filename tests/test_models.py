"""Evaluate models on held-out posts created after the training cutoff."""

import random
from datetime import datetime

from askhouse.functions.words import words
from askhouse.model import POSTS, TAGS
from askhouse.plans.predictions import (
    predict_accepted_answer,
    predict_question_tags,
    recommend_tags_to_answerers,
)
from askhouse.plans.site_sql import WITH_SITE
from askhouse.plans.topics import question_topics
from tests.support import (
    make_answer,
    connect_duckdb,
    post,
    collect_sorted_rows,
    tag,
    write_table,
)

OLD_CREATION_DATE = datetime(2020, 1, 1)
OLD_POST_PREDICATE = "creation_date < '2023-01-01'"


def query_result_metrics(result_df, data_dir, sql):
    """Register the DataFrame as table ``result``, run the query and return its first row."""
    connection = connect_duckdb(data_dir)
    connection.register("result", result_df.toArrow())
    return connection.sql(WITH_SITE + sql).fetchall()[0]


def write_small_site(data_dir, posts, tag_names="abc"):
    data_dir.mkdir(exist_ok=True)
    write_table(data_dir, POSTS, posts)
    write_table(
        data_dir,
        TAGS,
        [tag(tag_id, name) for tag_id, name in enumerate([*tag_names, None])],
    )
    return str(data_dir)


def test_tokenizer_strips_markup_and_preserves_language_names(spark):
    texts_df = spark.createDataFrame(
        [(None, '<p class="x">C++ &amp; C#, a < Été</p>')], "title string, body string"
    )
    assert texts_df.select(words("title", "body")).first()[0] == [
        "c++",
        "c#",
        "a",
        "été",
    ]


def test_tag_predictions_outperform_popularity_baseline(spark, sample_site):
    row_count, distinct_count, question_count, hits, baseline_hits = (
        query_result_metrics(
            predict_question_tags(spark, sample_site),
            sample_site,
            f""", labels AS (FROM questions JOIN post_tags USING (id))
        SELECT count(*), count(DISTINCT (post_id, tag_name)),
               (SELECT count(*) FROM questions WHERE NOT {OLD_POST_PREDICATE}),
               (SELECT count(*) FROM result JOIN labels USING (tag_name) WHERE id = post_id),
               (SELECT count(*) FROM labels WHERE NOT {OLD_POST_PREDICATE} AND tag_name IN (
                   SELECT tag_name FROM labels WHERE {OLD_POST_PREDICATE}
                   GROUP BY 1 ORDER BY -count(*) LIMIT 3))
        FROM result""",
        )
    )
    assert row_count == distinct_count == 3 * question_count
    assert hits > 3 * baseline_hits


def test_tag_predictions_do_not_leak_holdout_labels(spark, tmp_path):
    training_posts = [
        post(n, creation_date=OLD_CREATION_DATE, title=title, tags=tags)
        for n, (title, tags) in enumerate([("x", "<a>")] * 3 + [("y", "<b>")] * 2)
    ]
    holdout_posts = [
        post(8, title=None, body=None, tags="<c>"),
        post(9, title="Y?", tags="<a>"),
        post(7, creation_date=None),
    ]
    predictions_df = predict_question_tags(
        spark,
        write_small_site(tmp_path, training_posts + holdout_posts + holdout_posts),
    )
    assert collect_sorted_rows(predictions_df) == [
        (8, 1, "a"),
        (8, 2, "b"),
        (9, 1, "b"),
        (9, 2, "a"),
    ]


def test_acceptance_model_meets_auc_and_calibration_thresholds(spark, sample_site):
    auc, bias, missing_predictions = query_result_metrics(
        predict_accepted_answer(spark, sample_site),
        sample_site,
        f"""SELECT (SELECT avg((sign(a.probability - b.probability) + 1) / 2)
                    FROM result a JOIN result b ON a.has_accepted AND NOT b.has_accepted),
               avg(probability - has_accepted::INT),
               (SELECT count(*) FROM questions WHERE NOT {OLD_POST_PREDICATE}) - count(probability)
        FROM result""",
    )
    assert auc > 0.62 and abs(bias) < 0.05 and missing_predictions == 0


def test_acceptance_model_falls_back_to_base_rate(spark, tmp_path):
    posts = [
        post(1, creation_date=OLD_CREATION_DATE),
        post(2, title=None, body=None, tags=None, accepted_answer_id=5),
    ]
    predictions_df = predict_accepted_answer(spark, write_small_site(tmp_path, posts))
    assert collect_sorted_rows(predictions_df) == [(2, True, 1 / 3)]


def test_recommendations_outperform_popularity_baseline(spark, large_site):
    recommendation_count, user_count, already_seen_count, hits, baseline_hits = (
        query_result_metrics(
            recommend_tags_to_answerers(spark, large_site),
            large_site,
            f""", answered AS MATERIALIZED (
            SELECT DISTINCT a.owner_user_id AS user_id, tag_name, a.{OLD_POST_PREDICATE} AS is_old
            FROM answers a JOIN questions q ON q.id = a.parent_id JOIN post_tags t ON t.id = q.id
            WHERE user_id IS NOT NULL
        ), known AS (FROM answered WHERE is_old), later AS (FROM answered WHERE NOT is_old),
        popular AS (
            FROM (FROM (SELECT DISTINCT user_id FROM known SEMI JOIN later USING (user_id)),
                       (SELECT tag_name, count(*) AS users FROM known GROUP BY 1))
            ANTI JOIN known USING (user_id, tag_name)
            QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY users DESC) <= 5
        )
        SELECT count(DISTINCT (user_id, tag_name)), (SELECT count(DISTINCT user_id) FROM known),
               (SELECT count(*) FROM result JOIN known USING (user_id, tag_name)),
               (SELECT count(*) FROM result JOIN later USING (user_id, tag_name)),
               (SELECT count(*) FROM popular JOIN later USING (user_id, tag_name))
        FROM result""",
        )
    )
    assert recommendation_count == 5 * user_count and already_seen_count == 0
    assert hits > 1.5 * baseline_hits


def test_recommendations_are_limited_to_available_candidates(spark, tmp_path):
    questions = [post(1, tags="<a>"), post(2, tags="<a><b>"), post(3, tags="<c>")]
    answers = [
        make_answer(
            4, 1, owner_user_id=-1, creation_date=OLD_CREATION_DATE, tags="<b>"
        ),
        make_answer(5, 2, owner_user_id=7, creation_date=OLD_CREATION_DATE),
        make_answer(6, 3, owner_user_id=7),
        make_answer(7, 3, owner_user_id=None, creation_date=OLD_CREATION_DATE),
    ]
    site = write_small_site(tmp_path, questions + answers + answers)
    assert collect_sorted_rows(recommend_tags_to_answerers(spark, site)) == [
        (-1, 1, "b")
    ]


def test_topic_model_detects_untagged_topic(spark, tmp_path):
    rng = random.Random(0)
    stems_by_tag = {"<a>": "oven", "<b>": "gear", None: "moss"}
    posts = [
        post(
            post_id,
            tags=tags,
            title=None,
            body=" ".join(
                stem + rng.choice("abcdefghij") + rng.choice("klmn") for _ in range(12)
            ),
        )
        for post_id, (tags, stem) in enumerate(list(stems_by_tag.items()) * 150)
    ]
    site = write_small_site(tmp_path, [*posts, post(999, title=None, body=None)])
    topics = question_topics(spark, site, topics=3).collect()
    coverage_by_stem = {
        topic.top_words[:4]: (topic.leading_tag, topic.is_uncovered) for topic in topics
    }
    assert coverage_by_stem.pop("") == (None, False)
    assert coverage_by_stem == {
        "oven": ("a", False),
        "gear": ("b", False),
        "moss": (None, True),
    }
    assert sum(topic.questions for topic in topics) == len(posts) + 1


def test_topic_model_uses_rare_words_and_measures_coverage_across_all_tags(
    spark, tmp_path
):
    """Over 20,000 words are more frequent than the untagged topic's words, and no tag dominates."""
    rng = random.Random(0)
    post_specs = [("oven", 11_000, "abcd")] * 300 + [("gear", 11_000, "efgh")] * 300
    posts = [
        post(
            post_id,
            tags=f"<{rng.choice(tags)}>",
            title=None,
            body=" ".join(
                f"{stem}{word_id}" for word_id in rng.sample(range(vocab_size), 700)
            ),
        )
        for post_id, (stem, vocab_size, tags) in enumerate(
            post_specs + [("moss", 3_000, "?")] * 30
        )
    ]
    topics = question_topics(
        spark, write_small_site(tmp_path, posts, "abcdefgh"), topics=4
    ).collect()
    assert sorted(topic.topic for topic in topics) == [0, 1, 2, 3]
    assert sum(topic.questions for topic in topics) == len(posts)
    assert {topic.top_words[:4] for topic in topics if topic.is_uncovered} == {"moss"}
