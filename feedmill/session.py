"""SparkSession setup for the CLI. The library itself works with any session."""

from pyspark.sql import SparkSession

# Applied only when not already set by spark-submit or spark-defaults.conf.
DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if this introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this type has column statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def start_session(job_name: str) -> SparkSession:
    """Get or create a session named after the job, with the Spark UI disabled."""
    spark = (
        SparkSession.builder.appName(f"feedmill {job_name}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    for key, value in DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
