"""A Spark session with the settings the jobs rely on."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job assumes: UTC instants, adaptive execution with skew handling.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


# Defaults a caller may override: batch jobs need no web page.
DEFAULT_CONF = {
    "spark.ui.enabled": "false",
}


def get_session(master: str | None = None, app_name: str = "batchlake",
                extra: dict[str, str] | None = None) -> SparkSession:
    """Build or reuse a session with the required settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **REQUIRED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    return spark
