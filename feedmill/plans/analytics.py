"""Reports on hashtags, activity, authors, places, conversations, the user graph and the feed."""

from pyspark.sql import DataFrame, SparkSession

from feedmill.analytics import (
    activity,
    authors,
    conversations,
    feed_health,
    hashtags,
    network,
    places,
    sketches,
)
from feedmill.ingest import lines
from feedmill.plans.inputs import (
    feed_lines,
    landing_posts,
    search_pages,
    read_exported_table,
)
from feedmill.sources.lake import Lake
from feedmill.warehouse.layout import DIM_PLACE, DIM_TWEET, DIM_USER


def daily_top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's ten most used hashtags, with their rank on the previous day."""
    return hashtags.daily_top(landing_posts(spark, data_dir))


def trending_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten hashtags by growth in author count compared with the previous three days."""
    return hashtags.trending(landing_posts(spark, data_dir))


def hashtag_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report usage, lifetime, engagement and the most liked post for each hashtag."""
    return hashtags.engagement(landing_posts(spark, data_dir))


def hashtag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hashtag pairs that co-occur in at least three posts, with their association strength."""
    return hashtags.cooccurrence(landing_posts(spark, data_dir))


def hashtag_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group hashtags into topic communities by co-occurrence frequency."""
    return hashtags.communities(landing_posts(spark, data_dir))


def weekday_hour_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored tweets and their authors by weekday and hour."""
    return activity.weekday_hour_activity(
        read_exported_table(spark, data_dir, DIM_TWEET)
    )


def hourly_engagement_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly posts and engagement, with a rolling 24-hour window and the day-over-day change."""
    return activity.hourly_trend(landing_posts(spark, data_dir))


def engagement_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate engagement by author tier and attachment type, with subtotals."""
    return activity.engagement_by_segment(landing_posts(spark, data_dir))


def engagement_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the growth rate of likes for each redelivered post."""
    return activity.like_growth(landing_posts(spark, data_dir))


def author_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each author's profile, posting behaviour, engagement and most used hashtag."""
    return authors.scorecard(landing_posts(spark, data_dir))


def follower_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each user's follower count by day."""
    return authors.follower_growth(landing_posts(spark, data_dir))


def popularity_tier_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between popularity tiers for stored users."""
    return authors.tier_transitions(read_exported_table(spark, data_dir, DIM_USER))


def top_hashtags_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five hashtags for each country."""
    return places.top_hashtags_by_country(
        read_exported_table(spark, data_dir, DIM_TWEET),
        read_exported_table(spark, data_dir, DIM_PLACE),
    )


def place_activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up geotagged posts to place, country and global totals."""
    return places.activity_rollup(landing_posts(spark, data_dir))


def geo_grid_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate geotagged posts on a one-degree grid."""
    return places.grid_activity(landing_posts(spark, data_dir))


def conversation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each conversation's size, participants, duration and time to first reply."""
    return conversations.summary(landing_posts(spark, data_dir))


def reply_thread_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's parent, topmost collected ancestor and depth in its reply thread."""
    return conversations.thread_depths(landing_posts(spark, data_dir))


def share_cascades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far each post spread through retweets and quotes."""
    return conversations.share_cascades(landing_posts(spark, data_dir))


def latest_edit_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest collected version of each post."""
    return conversations.latest_edits(landing_posts(spark, data_dir))


def user_interaction_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build directed edges between users with counts of mentions, replies, retweets and quotes."""
    return network.interaction_edges(landing_posts(spark, data_dir))


def user_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's PageRank in the mention graph."""
    return network.influence(landing_posts(spark, data_dir))


def interaction_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of users in the reply graph."""
    return network.reply_components(landing_posts(spark, data_dir))


def delivery_lag_and_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicates, redeliveries and delivery lag by arrival hour."""
    return feed_health.delivery_report(landing_posts(spark, data_dir))


def collection_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failed requests and new posts per keyword and day, to help allocate the request quota."""
    return feed_health.collection_yield(search_pages(spark, data_dir))


def scan_search_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each stored response's status, pagination token, post and lookup counts, and missing lookup entries."""
    return feed_health.page_contents(search_pages(spark, data_dir))


def skipped_batch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report feed batches at or below the landing high-water mark, and the posts that skipping them would lose."""
    valid_lines = lines.accepted_lines(lines.parse_lines(feed_lines(spark, data_dir)))
    return feed_health.lines_below_high_water_mark(
        landing_posts(spark, data_dir), valid_lines
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every field and JSON type in the feed, and whether the landing table retains it."""
    return feed_health.schema_drift(feed_lines(spark, data_dir))


def approx_hashtag_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct author and post counts per hashtag."""
    return sketches.hashtag_reach(landing_posts(spark, data_dir))


def approx_heavy_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: hashtags that account for at least 0.5% of all occurrences in the raw feed."""
    return sketches.frequent_hashtags(landing_posts(spark, data_dir))


def approx_engagement_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of likes, retweets and impressions per popularity tier."""
    return sketches.engagement_quantiles(landing_posts(spark, data_dir))


def approx_rolling_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily author sketches and use them to estimate daily, weekly and cumulative distinct authors."""
    daily_sketches = sketches.update_author_sketches(
        Lake.sandbox(spark), landing_posts(spark, data_dir)
    )
    return sketches.rolling_authors(daily_sketches)
