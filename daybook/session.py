"""Spark session factory with recommended settings for these jobs. All settings are optional."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column operation triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The jobs share most of their stages, so let them reuse compiled code from the codegen cache.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Streaming state spans many small directories; listing on the driver is faster than a job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # Parsing costs far more than opening a file, so even a few megabytes are worth splitting.
    "spark.sql.files.openCostInBytes": "1m",
    # Spark renders the plan for its listeners on every AQE plan update.
    "spark.sql.ui.explainMode": "simple",
}


def build_session(
    app_name: str = "daybook", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the session. Master and resources are left to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SETTINGS, **(settings or {})}
    )
    return builder.getOrCreate()
