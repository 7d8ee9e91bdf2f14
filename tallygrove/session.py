"""SparkSession setup for local mode. On a cluster, use the provided session instead."""

import os

from pyspark.sql import SparkSession


def local_session(
    cores: int | None = None, memory: str = "8g", **settings: str
) -> SparkSession:
    """Get or create a local session with error-only logging and one shuffle partition per core."""
    cores = cores or os.cpu_count()
    defaults = {
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # The remaining settings cut query planning and compile time, which dominates on small data.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.ui.explainMode": "simple",
        "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("tallygrove")
    spark = builder.config(map=defaults | settings).getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
