"""SparkSession helpers and recommended configuration. Jobs also run on any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use the sort order within bucket files so that bucketed joins can skip the sort.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    # A build exceeds the default of 100 generated classes, and streams reuse theirs every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended configuration, overridden by ``settings``."""
    options = {**RECOMMENDED_CONFIG, **(settings or {})}
    return SparkSession.builder.appName("rimeforge").config(map=options).getOrCreate()


def new_isolated_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same SparkContext and settings but separate temporary views."""
    new_session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if new_session.conf.isModifiable(key):
            new_session.conf.set(key, value)
    return new_session
