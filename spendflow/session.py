"""Session defaults for the bill jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(app_name: str = "spendflow", master: str | None = None, shuffle_partitions: int | None = None):
    """A session with the settings the jobs rely on.

    Times are interpreted in UTC, adaptive execution re-plans shuffles at run
    time (coalescing small partitions and splitting skewed ones), and the UI
    stays off for batch runs.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()
