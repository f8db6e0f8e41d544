"""Classify post sentiment with naive Bayes over unigrams and bigrams, using chi-squared feature selection.

The model is a table of term weights that is joined at scoring time, so the vocabulary can be of any size.
"""

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.functions import text
from feedmill.ingest.deliveries import latest_posts
from feedmill.learning.holdout import split_at
from feedmill.operators.joins import prefilter_lookup, skew_join
from feedmill.sources.lake import Lake
from feedmill.sources.scratch import Scratch, materialize

MODEL_NAME = "sentiment"
SENTIMENTS = ("neutral", "positive", "negative")

# Chi-squared critical value for two degrees of freedom at p = 0.01.
CHI_SQUARED_THRESHOLD = 9.21

# Bias term added to every text. Its weights are the class log priors.
PRIOR_TERM = ""
# Weights are log probabilities in integer millionths, so that their sum does not depend on row order.
WEIGHT_SCALE = 1_000_000


def labelled_posts(
    landing: DataFrame, labels: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return each post's ``text``, latest valid manual ``label`` and ``split`` (train, test or unlabelled)."""
    valid = labels.filter(F.col("sentiment").isin(*SENTIMENTS))
    latest_labels = valid.groupBy(F.col("tweet_id").alias("id")).agg(
        F.max_by("sentiment", "label_id").alias("label")
    )
    posts = latest_posts(landing, "text", split_at(cutoff).alias("split")).join(
        latest_labels, "id", "left"
    )
    return posts.withColumn("split", F.expr("if(label IS NULL, 'unlabelled', split)"))


def _with_terms(posts: DataFrame) -> DataFrame:
    """Add ``terms``, the distinct unigrams and bigrams of the text. Bigrams capture negation."""
    bigrams = "zip_with(terms, slice(terms, 2, size(terms)), (word, next) -> concat(word, ' ', next))"
    terms = F.expr(f"array_except(concat(terms, {bigrams}), array(NULL))")
    return posts.withColumn("terms", text.words("text")).withColumn("terms", terms)


def _select_significant_terms(
    examples: DataFrame, label_counts: dict[str, int]
) -> DataFrame:
    """Return the terms that are significant under a chi-squared test, with their post counts per label."""
    total = sum(label_counts.values())
    chi_squared = F.lit(0)
    for label, count in label_counts.items():
        expected = F.col("posts") * (count / total)
        chi_squared += (F.col(label) - expected) ** 2 / expected
    return (
        examples.select("label", F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(
            F.count("*").alias("posts"),
            *(F.count_if(F.col("label") == label).alias(label) for label in SENTIMENTS),
        )
        .filter(chi_squared >= CHI_SQUARED_THRESHOLD)
    )


def train(labelled: DataFrame) -> DataFrame:
    """Train on ``text`` and ``label`` rows and return each significant ``term`` with a weight per observed sentiment.

    Training is count-based and deterministic: the same rows give the same model.
    """

    def weight_columns(
        term: Column, log_probs: dict[str, Column | float]
    ) -> list[Column]:
        scaled = (
            F.round(F.lit(log_probs.get(label)).cast("double") * WEIGHT_SCALE)
            for label in SENTIMENTS
        )
        return [
            term.alias("term"),
            *(
                weight.cast("long").alias(label)
                for weight, label in zip(scaled, SENTIMENTS)
            ),
        ]

    label_counts = dict(labelled.groupBy("label").count().collect())
    with Scratch(labelled.sparkSession, "sentiment") as scratch:
        significant_terms = _select_significant_terms(
            _with_terms(labelled), label_counts
        )
        terms, (vocab_size, *sums) = scratch.store_measured(
            significant_terms, F.count("*"), *map(F.sum, SENTIMENTS)
        )
        totals = dict(zip(SENTIMENTS, sums))
        likelihoods = {
            label: F.log((F.col(label) + 1) / (F.lit(totals[label]) + vocab_size))
            for label in label_counts
        }
        log_priors = {
            label: math.log(count / sum(label_counts.values()))
            for label, count in label_counts.items()
        }
        prior = scratch.spark.range(1, numPartitions=1).select(
            weight_columns(F.lit(PRIOR_TERM), log_priors)
        )
        return materialize(
            terms.select(weight_columns(F.col("term"), likelihoods)).union(prior)
        )


def train_and_save(lake: Lake, posts: DataFrame) -> DataFrame:
    """Train on the train split of :func:`labelled_posts` and publish the model to the lake as the latest version."""
    lake.publish_model(MODEL_NAME, train(posts.filter("split = 'train'")).write.parquet)
    return load(lake)


def load(lake: Lake) -> DataFrame:
    """Load the latest saved model from the lake."""
    return lake.spark.read.parquet(lake.newest_model(MODEL_NAME))


def score(model: DataFrame, posts: DataFrame) -> DataFrame:
    """Add ``predicted`` to rows with a unique ``id`` and a ``text``. Ties are broken in ``SENTIMENTS`` order."""
    post_terms = _with_terms(posts).select(
        "id", F.explode(F.array_append("terms", PRIOR_TERM)).alias("term")
    )
    class_scores = F.array(*map(F.sum, SENTIMENTS))
    best_index = F.coalesce(
        F.array_position(class_scores, F.array_max(class_scores)).cast("int"), F.lit(1)
    )
    predictions = (
        skew_join(post_terms, prefilter_lookup(model, post_terms, ["term"]), ["term"])
        .groupBy("id")
        .agg(F.element_at(F.lit(list(SENTIMENTS)), best_index).alias("predicted"))
    )
    return posts.join(predictions, "id").select(*posts.columns, "predicted")
