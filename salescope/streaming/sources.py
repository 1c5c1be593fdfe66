"""Streaming readers for arriving order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salescope.plans.outputs import is_file
from salescope.sources.tables import FACT_SALES


def order_line_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Order lines as a stream, file by file in arrival (modification time) order.

    ``source`` is a folder that receives Parquet files of order lines, or a
    single Parquet file.  Lines inside a file are read in stored order.
    """
    reader = spark.readStream.schema(FACT_SALES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, source):
        folder, _, name = source.rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder or ".")
    return reader.option("pathGlobFilter", "*.parquet").parquet(source)
