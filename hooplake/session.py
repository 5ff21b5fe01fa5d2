"""Spark session configuration tuned for these jobs. Results do not depend on these settings."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even if it introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Box scores compress 10x or more, so even small files benefit from multiple tasks.
    "spark.sql.files.openCostInBytes": "256k",
    # Cap listing parallelism; the default launches one task for each of thousands of landed files.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    # Whole-stage codegen on full 45-column rows produces methods that the JIT compiles too late to help.
    "spark.sql.codegen.maxFields": "40",
    # The wide projections of one daily run overflow the default cache of 100 generated classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column costs more than building the column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with `DEFAULT_SPARK_CONF`, overridden by `settings`."""
    options = {**DEFAULT_SPARK_CONF, **(settings or {})}
    return SparkSession.builder.appName("hooplake").config(map=options).getOrCreate()
