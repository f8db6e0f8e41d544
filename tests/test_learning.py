"""Tests for ML models on holdout posts and degenerate inputs. The texts and labels here are synthetic."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedmill import schemas
from feedmill.learning import likes, segments, sentiment, suggestions, topics
from feedmill.plans import learning, sql
from feedmill.plans.inputs import landing_posts
from tests.support.results import (
    assert_matches_sql,
    query_duckdb,
    collect_sorted,
    values,
)
from tests.support.rows import make_landing_row, landing, make_df_from_tuples

CUTOFF = learning.HOLDOUT_START
HOLDOUT_TIMESTAMP = "2024-01-09 10:00"


def predict_texts(spark, model, *texts) -> dict:
    predictions_df = sentiment.score(
        model, make_df_from_tuples(spark, "id int, text string", enumerate(texts))
    )
    return dict(collect_sorted(predictions_df, "text", "predicted"))


def test_sentiment_beats_majority_class_baseline_on_holdout(spark, sample_dir):
    posts = learning.post_sentiment(spark, sample_dir).collect()
    ((majority_label, _),) = Counter(
        post.label for post in posts if post.split == "train"
    ).most_common(1)
    holdout_posts = [post for post in posts if post.split == "test"]
    assert {post.predicted for post in posts} == set(sentiment.SENTIMENTS)
    accuracy = np.mean([post.predicted == post.label for post in holdout_posts])
    assert (
        accuracy
        > np.mean([post.label == majority_label for post in holdout_posts]) + 0.25
    )


def test_assigns_latest_valid_label_and_split_to_each_post(spark, awkward_dir):
    expected_sql = f"""
        WITH {sql.load_statement("shared/posts")},
        labels AS (
            SELECT tweet_id AS id, arg_max(sentiment, label_id) AS label FROM sentiment_labels
            WHERE sentiment IN ('positive', 'neutral', 'negative') GROUP BY tweet_id
        )
        SELECT id AS tweet_id,
               CASE WHEN label IS NULL THEN 'unlabelled'
                    WHEN post_date < '2024-01-08' THEN 'train' ELSE 'test' END AS split,
               label
        FROM posts LEFT JOIN labels USING (id)"""
    assert_matches_sql(
        learning.post_sentiment(spark, awkward_dir).drop("predicted"),
        awkward_dir,
        expected_sql,
    )


def test_saved_sentiment_model_handles_negation_and_ignores_holdout_labels(spark, lake):
    train_labels = {
        "so good": "positive",
        "so bad": "negative",
        "not good": "negative",
        "not bad": "positive",
    }
    examples = [(text, label, "train") for text, label in train_labels.items()] * 20
    examples += [("so good", "neutral", "test")] * 500
    sentiment.train_and_save(
        lake,
        make_df_from_tuples(spark, "text string, label string, split string", examples),
    )
    predictions = predict_texts(spark, sentiment.load(lake), *train_labels, None, "")
    assert predictions.pop(None) == predictions.pop("") in sentiment.SENTIMENTS
    assert predictions == train_labels


@pytest.mark.parametrize(
    ("examples", "guess"),
    [
        ([], "neutral"),
        ([("fine", "positive")], "positive"),
        ([(None, "negative")] * 2 + [("", "positive")], "negative"),
    ],
)
def test_sentiment_predicts_constant_label_for_degenerate_training_data(
    spark, examples, guess
):
    model = sentiment.train(
        make_df_from_tuples(spark, "text string, label string", examples)
    )
    assert predict_texts(spark, model, "anything", None) == {
        "anything": guess,
        None: guess,
    }


def test_sentiment_retains_weaker_predictive_terms_in_large_vocabulary(spark):
    text_expr = "array_join(transform(sequence(1, 75), place -> concat('w', id % 2000, 'x', place)), ' ') AS text"
    strong_signal_df = spark.range(2000 * 14).selectExpr(
        text_expr, "if(id % 2 = 0, 'positive', 'negative') AS label"
    )
    weak_signal_df = make_df_from_tuples(
        spark,
        "text string, label string",
        [("good", "positive"), ("bad", "negative")] * 11,
    )
    model = sentiment.train(strong_signal_df.union(weak_signal_df))
    assert predict_texts(spark, model, "good", "bad") == {
        "good": "positive",
        "bad": "negative",
    }


def test_predicted_likes_beat_mean_baseline_on_holdout(spark, sample_dir):
    posts = learning.predict_likes(spark, sample_dir).collect()
    train_mean = np.mean([post.actual for post in posts if post.split == "train"])
    actual, predicted = np.array(
        [(post.actual, post.predicted) for post in posts if post.split == "test"]
    ).T
    assert np.linalg.norm(actual - predicted) < 0.6 * np.linalg.norm(
        actual - train_mean
    )


def test_predicted_likes_are_finite_and_free_of_holdout_metric_leakage(
    spark, awkward_dir
):
    expected_sql = f"""
        WITH {sql.load_statement("shared/posts")}
        SELECT id AS tweet_id, if(post_date < '2024-01-08', 'train', 'test') AS split,
               ln(1 + public_metrics_like_count) AS actual
        FROM posts
        WHERE public_metrics_like_count >= 0 AND 'retweeted' NOT IN [link['type'] FOR link IN referenced_tweets]"""
    predictions_df = learning.predict_likes(spark, awkward_dir)
    assert_matches_sql(predictions_df.drop("predicted"), awkward_dir, expected_sql)

    metric_columns = [f"public_metrics_{name}" for name in schemas.POST_COUNTERS.names]
    perturbed_metrics = {
        name: F.col(name) * F.when(F.col("created_at") >= CUTOFF, 3).otherwise(1)
        for name in metric_columns
    }
    perturbed_predictions_df = likes.expected_likes(
        landing_posts(spark, awkward_dir).withColumns(perturbed_metrics), CUTOFF
    )
    assert all(math.isfinite(value) for value in values(predictions_df, "predicted"))
    assert values(perturbed_predictions_df, "predicted") == pytest.approx(
        values(predictions_df, "predicted")
    )


@pytest.mark.parametrize(
    ("train_likes", "expected"), [([], 0), ([0, 0], 0), ([4], math.log(5))]
)
def test_predicted_likes_with_empty_or_minimal_training_data(
    spark, train_likes, expected
):
    rows = [
        make_landing_row(n, f"p{n}", public_metrics_like_count=count)
        for n, count in enumerate(train_likes)
    ]
    predictions_df = likes.expected_likes(
        landing(
            spark,
            *rows,
            make_landing_row(9, "new", HOLDOUT_TIMESTAMP, public_metrics_like_count=7),
        ),
        CUTOFF,
    )
    assert values(predictions_df.filter("split = 'test'"), "predicted") == [
        pytest.approx(expected)
    ]


def test_segments_form_compact_clusters_ordered_by_follower_count(spark, sample_dir):
    profiles_sql = """
        SELECT user_id, COLUMNS('^user_public_metrics') FROM landing_posts WHERE user_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY line_id DESC) = 1 ORDER BY user_id"""
    complete_profiles = {
        user_id: metrics
        for user_id, *metrics in query_duckdb(sample_dir, profiles_sql)
        if None not in metrics
    }
    user_ids, _, segment_ids, distances = zip(
        *collect_sorted(learning.user_segments(spark, sample_dir))
    )
    assert list(user_ids) == list(complete_profiles)

    features = np.log1p(list(complete_profiles.values()))
    cluster_labels = np.array(segment_ids) - 1
    centroids = np.array(
        [features[cluster_labels == cluster].mean(axis=0) for cluster in range(5)]
    )
    centroid_distances = np.linalg.norm(features[:, None] - centroids, axis=2)
    assert list(centroids[:, 0]) == sorted(centroids[:, 0])
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(features)), cluster_labels]
    )
    assert np.mean(centroid_distances.argmin(axis=1) == cluster_labels) >= 0.97
    assert (
        np.square(distances).sum()
        <= 0.36 * np.square(features - features.mean(axis=0)).sum()
    )


@pytest.mark.parametrize(
    ("followers", "expected"),
    [([7, 7], [1, 1]), ([9, 0, 0, 500, None, -1], [2, 1, 1, 3])],
)
def test_low_cardinality_input_yields_one_segment_per_distinct_profile(
    spark, followers, expected
):
    default_metrics = {
        f"user_public_metrics_{name}": 1 for name in schemas.USER_COUNTERS.names
    }
    rows = (
        make_landing_row(
            n,
            "p",
            user_id=f"u{n}",
            **default_metrics | {"user_public_metrics_followers_count": count},
        )
        for n, count in enumerate(followers)
    )
    actual = collect_sorted(
        segments.user_segments(landing(spark, *rows)), "user_id", "segment", "distance"
    )
    assert [row[1:] for row in actual] == [
        (segment, pytest.approx(0)) for segment in expected
    ]


def test_produces_five_segments_when_most_profiles_are_identical(spark):
    metric_exprs = (
        f"if(id < 5, 1000 + id, 0) AS user_public_metrics_{name}"
        for name in schemas.USER_COUNTERS.names
    )
    profiles_df = spark.range(3000).selectExpr(
        "id AS line_id", "string(id) AS user_id", *metric_exprs
    )
    assert set(values(segments.user_segments(profiles_df), "segment")) == {
        1,
        2,
        3,
        4,
        5,
    }


@pytest.mark.parametrize(
    ("dataset", "share_of_baseline"), [("awkward_dir", 0), ("sample_dir", 1.2)]
)
def test_recommendations_exclude_used_hashtags_and_beat_popularity_baseline(
    spark, request, dataset, share_of_baseline
):
    data_dir = request.getfixturevalue(dataset)
    hashtag_usage_sql = f"""
        WITH {sql.load_statement("shared/post_hashtags")}
        SELECT DISTINCT author_id, hashtag, post_date < '2024-01-08' FROM post_hashtags WHERE author_id IS NOT NULL"""
    train_hashtags = defaultdict(set)
    holdout_hashtags = defaultdict(set)
    for author, hashtag, is_train in query_duckdb(data_dir, hashtag_usage_sql):
        (train_hashtags if is_train else holdout_hashtags)[author].add(hashtag)
    author_counts = Counter(
        hashtag for used in train_hashtags.values() for hashtag in used
    )
    candidates = sorted(
        (hashtag for hashtag in author_counts if author_counts[hashtag] >= 3),
        key=lambda h: (-author_counts[h], h),
    )
    recommendations = defaultdict(list)
    for author, *recommendation in collect_sorted(
        learning.recommend_hashtags(spark, data_dir)
    ):
        recommendations[author].append(recommendation)

    hits = baseline_hits = 0
    for author, used in train_hashtags.items():
        unused = [hashtag for hashtag in candidates if hashtag not in used]
        ranks, hashtags, scores = (
            map(list, zip(*recommendations.pop(author))) if unused else ([], [], [])
        )
        assert ranks == list(range(1, min(5, len(unused)) + 1))
        assert len(set(hashtags) & set(unused)) == len(ranks)
        assert scores == sorted(scores, reverse=True)
        hits += len(holdout_hashtags[author].intersection(hashtags))
        baseline_hits += len(holdout_hashtags[author].intersection(unused[:5]))
    assert not recommendations
    assert hits >= share_of_baseline * baseline_hits


def test_recommends_last_unused_hashtag_and_ignores_holdout_posts(spark):
    popular_hashtags = [f"#t{i}" for i in range(2500)]
    author_hashtags = [
        (author, [hashtag])
        for author in ("busy", "a", "b", "c")
        for hashtag in popular_hashtags
    ]
    author_hashtags += [(author, ["#rare"]) for author in "abc"]
    rows = [
        make_landing_row(n, f"p{n}", author_id=author, hashtags=hashtags)
        for n, (author, hashtags) in enumerate(author_hashtags)
    ]
    rows += [
        make_landing_row(
            -n, f"later{n}", HOLDOUT_TIMESTAMP, author_id=str(n), hashtags=["#future"]
        )
        for n in range(1, 9)
    ]
    result_df = suggestions.suggest_hashtags(landing(spark, *rows), CUTOFF)
    assert collect_sorted(result_df, "author_id", "rank", "hashtag") == [
        ("busy", 1, "#rare")
    ]


def test_recovers_synthetic_topics_using_only_word_tokens(spark):
    rng = random.Random(5)
    vocabulary_by_topic = {
        true_topic: [f"{true_topic}{i}" for i in range(10)]
        for true_topic in ("sport", "food", "music")
    }
    rows = [
        make_landing_row(
            n,
            f"{true_topic} {n}",
            text=" ".join(
                ["the", *rng.sample(vocabulary_by_topic[true_topic], 6), "#misleading"]
            ),
        )
        for n, true_topic in enumerate(list(vocabulary_by_topic) * 40)
    ]
    result_df = topics.assign_topics(
        landing(spark, *rows, make_landing_row(999, "blank 0")), k=3
    )

    assignments = {
        (post.id.split()[0], post.topic, post.top_words) for post in result_df.collect()
    }
    assert sorted(topic for _, topic, _ in assignments) == [topics.NO_TOPIC, 1, 2, 3]
    for true_topic, _, top_words in assignments:
        assert set(top_words.split(", ")) <= set(
            vocabulary_by_topic.get(true_topic, [""])
        )


def test_assigns_topic_to_every_nonempty_post_with_large_vocabulary(spark):
    columns = (
        "id AS line_id",
        "string(id) AS id",
        "timestamp'2024-01-05' AS created_at",
        "'w' || id % 80000 AS text",
    )
    result_df = topics.assign_topics(spark.range(240_000).selectExpr(*columns), k=2)
    assert result_df.filter(F.col("topic") != topics.NO_TOPIC).count() == 240_000


@pytest.mark.parametrize(
    ("dataset", "least_topics"), [("awkward_dir", 1), ("sample_dir", 12)]
)
def test_daily_topic_counts_sum_to_daily_post_counts(
    spark, request, dataset, least_topics
):
    data_dir = request.getfixturevalue(dataset)
    daily_topics_df = learning.post_topics(spark, data_dir)
    expected_sql = f"WITH {sql.load_statement('shared/posts')} SELECT post_date, count(*) AS posts FROM posts GROUP BY ALL"
    assert_matches_sql(
        daily_topics_df.groupBy("post_date").agg(F.sum("post_count").alias("posts")),
        data_dir,
        expected_sql,
    )
    assert len(set(values(daily_topics_df, "topic"))) >= least_topics
