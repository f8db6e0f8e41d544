"""Business definitions that must stay consistent across jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedmill.functions.columns import ColumnLike, as_column, size_or_zero, or_zero

# Inclusive follower count bounds of the Middle popularity tier.
MIDDLE_TIER_MIN_FOLLOWERS = 1000
MIDDLE_TIER_MAX_FOLLOWERS = 5000

# Days that reports count as the weekend.
WEEKEND = ("Friday", "Saturday")

# Sentinel strings that legacy loads stored for a missing value and a missing tier.
MISSING_TEXT = "NaN"
MISSING_TIER = "null"

MEDIA_TYPES = ("photo", "video", "animated_gif")

# Reference types in a post's referenced_tweets.
REPLY = "replied_to"
RETWEET = "retweeted"
QUOTE = "quoted"

FOLLOWERS = "user_public_metrics_followers_count"


def popularity_tier(
    followers: ColumnLike,
    middle_min: int = MIDDLE_TIER_MIN_FOLLOWERS,
    middle_max: int = MIDDLE_TIER_MAX_FOLLOWERS,
) -> Column:
    """Classify a follower count as High, Middle or Low. A null count is Low."""
    followers = as_column(followers)
    return (
        F.when(followers > middle_max, "High")
        .when(followers >= middle_min, "Middle")
        .otherwise("Low")
    )


def restricts_replies(setting: ColumnLike) -> Column:
    """Return whether a reply setting limits who can reply, or null if the setting is null."""
    return as_column(setting) != "everyone"


def engagement() -> Column:
    """Sum a landing row's likes, retweets, replies and quotes, treating null counts as 0."""
    likes, *other_counts = (
        or_zero(f"public_metrics_{kind}_count")
        for kind in ("like", "retweet", "reply", "quote")
    )
    return sum(other_counts, likes)


def has_media() -> Column:
    """Return whether a landing row references any media attachment."""
    return size_or_zero("attachments_media_keys") > 0


def linked_ids(*types: str) -> Column:
    """Return a landing row's referenced post ids for the given ``types``, in array order. Ids may be null."""
    references = F.filter("referenced_tweets", lambda ref: ref["type"].isin(*types))
    return F.transform(references, lambda ref: ref["id"])


def has_link(*types: str) -> Column:
    """Return whether a landing row has a reference of any of the given ``types``."""
    return size_or_zero(linked_ids(*types)) > 0


def mentioned_ids() -> Column:
    """Return the ids of the users mentioned in a landing row. Ids may be null."""
    return F.transform("entities_mentions", lambda mention: mention["id"])
