"""Where jobs write their tables.

The root is the session setting ``salescope.output.dir`` when present, else
the ``salescope`` folder inside the cluster's shared checkpoint folder
(``spark.checkpoint.dir``).  Both must name storage every executor can
reach; the library never falls back to a machine-local temporary folder.
"""

from __future__ import annotations

import hashlib
import os
import time
import uuid
from collections.abc import Callable
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_SETTING = "salescope.output.dir"


def output_root(spark: SparkSession) -> str:
    """Root folder for job outputs, read from the session."""
    configured = spark.conf.get(OUTPUT_DIR_SETTING, None)
    if configured:
        return configured
    shared = spark.conf.get("spark.checkpoint.dir", None)
    if not shared:
        # Spark adds a folder of its own for each session, which a restart would not find.
        own = spark.sparkContext.getCheckpointDir()
        shared = own and os.path.dirname(own.rstrip("/"))
    if not shared:
        raise RuntimeError(
            f"No output location: set '{OUTPUT_DIR_SETTING}' or 'spark.checkpoint.dir' to a shared folder"
        )
    return os.path.join(shared, "salescope")


def source_tag(source_dir: str) -> str:
    """Short stable tag of a source folder, so outputs of different sources never mix."""
    place = source_dir.rstrip("/") if urlparse(source_dir).scheme else os.path.abspath(source_dir)
    return hashlib.sha1(place.encode("utf-8")).hexdigest()[:12]


def table_location(spark: SparkSession, job: str, source_dir: str, table: str) -> str:
    """Folder of one output table of ``job`` for ``source_dir``."""
    return os.path.join(output_root(spark), job, source_tag(source_dir), table)


def _file_system(spark: SparkSession, path: str):
    """The table's own file system and its path there."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is anything at ``path``, on whatever file system it lies."""
    files, place = _file_system(spark, path)
    return files.exists(place)


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file, on whatever file system it lies."""
    files, place = _file_system(spark, path)
    return files.exists(place) and files.getFileStatus(place).isFile()


def publish(table: DataFrame, path: str, *partition_by: str) -> None:
    """Write a new version of the table at ``path``; readers find the old one until it is complete."""
    table.write.mode("errorifexists").partitionBy(*partition_by).parquet(f"{path}/version-{time.time_ns():020d}-{new_run_id()}")


def set_aside(table: DataFrame) -> tuple[DataFrame, Callable[[], None]]:
    """Write a table to a new folder and return it as read from there, with a function that deletes this folder.

    Unlike a persisted table it does not hold on to the shuffle files that it was made from,
    and unlike a checkpoint it can go as soon as it is no longer needed.
    """
    spark = table.sparkSession
    path = f"{output_root(spark)}/set_aside/{new_run_id()}"
    table.write.mode("errorifexists").parquet(path)
    files, place = _file_system(spark, path)
    return spark.read.schema(table.schema).parquet(path), lambda: files.delete(place, True)


def published(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest complete version of the table at ``path``, if there is one."""
    files, place = _file_system(spark, path)
    found = [str(s.getPath().toString()) for s in files.listStatus(place)] if files.exists(place) else []
    complete = [v for v in found if files.exists(_file_system(spark, f"{v}/_SUCCESS")[1])]
    return max(complete, default=None)


def new_run_id() -> str:
    """Identifier of one run, unique across runs and machines."""
    return uuid.uuid4().hex
