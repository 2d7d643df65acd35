"""Spark session setup for the CLI. The library itself works with any session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Even a small load may touch hundreds of date partitions. Write them on all cores and list them with few tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "16",
    "spark.sql.session.timeZone": "UTC",
    # Loads, streams and graph iterations run many similar plans; these settings let them reuse compiled code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # The JVM does not JIT-compile larger methods; above this limit Spark splits the generated code instead.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Both features produce plan debugging information, which can cost as much as running a small query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# These warn about intentional behavior: reading CSV columns by position, and an unpartitioned window over top-N rows.
_QUIET_LOGGERS = (
    "org.apache.spark.sql.catalyst.csv.CSVHeaderChecker",
    "org.apache.spark.sql.execution.window.WindowExec",
)


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and shuffle partition count are left to ``spark-submit``."""
    spark = (
        SparkSession.builder.appName("skyledger")
        .config(map={**SETTINGS, **(overrides or {})})
        .getOrCreate()
    )
    for logger in _QUIET_LOGGERS:
        spark._jvm.org.apache.logging.log4j.core.config.Configurator.setLevel(
            logger, "ERROR"
        )
    return spark
