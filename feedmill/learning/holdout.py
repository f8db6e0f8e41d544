"""Time-based train/test split: models are trained on earlier posts and evaluated on later ones."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_at(cutoff: datetime) -> Column:
    """Return ``train`` for posts created before the cutoff and ``test`` otherwise."""
    return F.when(F.col("created_at") < cutoff, "train").otherwise("test")
