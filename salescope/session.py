"""Session settings for running the jobs on one machine (tests, benchmarks, CLI).

On a cluster the session comes from the platform; the library only reads
settings from it.  Here we pin what the analyses assume: UTC session time,
adaptive execution with skew handling, and a shuffle partition count that
matches the cores.  ``checkpoint_dir`` is applied only when the session has
none, which is the case for local runs.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int | None = None, checkpoint_dir: str | None = None, app: str = "salescope") -> SparkSession:
    """A local ``SparkSession`` tuned for the analyses (Spark UI off)."""
    parts = shuffle_partitions or cores
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.conf.get("spark.checkpoint.dir", None) and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
        spark.conf.set("salescope.output.dir", checkpoint_dir.rstrip("/") + "/salescope")
    return spark
