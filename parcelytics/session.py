"""A SparkSession configured for the engine's jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app: str = "parcelytics", **conf: str) -> SparkSession:
    """Get or create a session with adaptive execution and UTC time.

    ``conf`` entries are passed as Spark settings (use ``spark_sql_shuffle_partitions`` style
    keys with dots replaced by underscores, or a dict via ``**{"spark.x": "y"}``).
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
    }
    for key, value in {**defaults, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()

