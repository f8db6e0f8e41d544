"""Cluster posts into topics using spherical k-means on TF-IDF vectors.

Posts are too short to mix topics, so each is assigned exactly one. Hashtags are excluded so that posts with and without
them are treated alike. Feature hashing keeps the dimension fixed without dropping words, whatever the vocabulary size.
"""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import ElementwiseProduct, HashingTF
from pyspark.ml.linalg import Vectors
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmill.functions import text, utc
from feedmill.ingest.deliveries import latest_posts
from feedmill.operators.ranking import top_k_per_group
from feedmill.sources.scratch import Scratch, materialize

FEATURES = 1 << 16
TOP_WORDS = 8

# Topic id for posts with no words.
NO_TOPIC = 0


def _vectorize(posts: DataFrame, post_count: int) -> DataFrame:
    """Add ``features``. Very common and very rare words are down-weighted, so no stop word list is needed."""
    hashed = HashingTF(
        numFeatures=FEATURES, binary=True, inputCol="words", outputCol="hashed"
    ).transform(posts)
    doc_freq = hashed.agg(Summarizer.sum(F.col("hashed"))).first()[0].toArray()
    weights = (
        np.log((post_count + 1) / np.maximum(doc_freq, 1)) * doc_freq / (doc_freq + 10)
    )
    scaler = ElementwiseProduct(
        scalingVec=Vectors.dense(weights), inputCol="hashed", outputCol="features"
    )
    return scaler.transform(hashed).drop("hashed")


def _describe_topics(assigned: DataFrame, post_count: int) -> DataFrame:
    """Return the ``top_words`` of each ``topic``, ranked by in-topic post count times inverse document frequency."""
    counts = (
        assigned.select("topic", F.explode("words").alias("word"))
        .groupBy("word", "topic")
        .count()
    )
    weight = F.col("count") * F.log(
        (post_count + 1) / F.sum("count").over(Window.partitionBy("word"))
    )
    top_words = top_k_per_group(
        counts.withColumn("weight", weight),
        ["topic"],
        TOP_WORDS,
        F.desc("weight"),
        "word",
    )
    sorted_words = F.sort_array(F.collect_list(F.struct("rank", "word")))["word"]
    return top_words.groupBy("topic").agg(
        F.array_join(sorted_words, ", ").alias("top_words")
    )


def assign_topics(landing: DataFrame, k: int = 12, seed: int = 1) -> DataFrame:
    """Return each post's ``id``, ``post_date`` and ``topic`` (1 to ``k``), with that topic's ``top_words``."""
    texts = latest_posts(landing, utc.date_of("created_at").alias("post_date"), "text")
    has_words = F.size("words") > 0
    with Scratch(landing.sparkSession, "topics") as scratch:
        words = F.array_distinct(text.words("text")).alias("words")
        posts, post_count = scratch.store_counted(
            texts.select("id", "post_date", words), has_words
        )
        assigned = posts.filter(~has_words).withColumn("topic", F.lit(NO_TOPIC))
        if post_count:
            vectors = scratch.store(_vectorize(posts.filter(has_words), post_count))
            clustered = (
                KMeans(k=k, distanceMeasure="cosine", seed=seed)
                .fit(vectors)
                .transform(vectors)
            )
            assigned = assigned.union(
                clustered.select(*posts.columns, F.col("prediction") + 1)
            )
        assigned = materialize(assigned)
    with_top_words = assigned.drop("words").join(
        F.broadcast(_describe_topics(assigned, post_count)), "topic", "left"
    )
    return with_top_words.fillna({"top_words": ""}).select(
        "id", "post_date", "topic", "top_words"
    )


def daily_topics(landing: DataFrame, k: int = 12) -> DataFrame:
    """Count posts per topic and day, including each topic's top words."""
    return (
        assign_topics(landing, k)
        .groupBy("topic", "top_words", "post_date")
        .agg(F.count("*").alias("post_count"))
    )
