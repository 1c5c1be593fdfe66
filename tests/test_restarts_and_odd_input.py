"""Published versions, source tags, empty tables and odd text, all made up for the tests."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from salescope.plans.outputs import publish, published, source_tag
from salescope.sources.csv_io import export_csv, load_csv


def test_a_failed_write_leaves_the_published_version(spark, scratch_dir):
    path = os.path.join(scratch_dir, "table")
    assert published(spark, path) is None
    publish(spark.range(3), path)
    with pytest.raises(Exception, match="broken on purpose"):
        publish(spark.range(5).select(F.raise_error(F.lit("broken on purpose")).cast("long").alias("id")), path)
    assert spark.read.parquet(published(spark, path)).count() == 3
    publish(spark.range(4), path)
    assert spark.read.parquet(published(spark, path)).count() == 4


def test_tags_of_remote_folders_do_not_depend_on_the_working_directory(monkeypatch, scratch_dir):
    before = source_tag("s3a://b/sales")
    monkeypatch.chdir(scratch_dir)
    assert source_tag("s3a://b/sales") == before


def test_csv_keeps_line_breaks_and_tells_empty_text_from_null(spark, scratch_dir):
    rows = spark.createDataFrame([(1, "two\nlines", ""), (2, None, "x")], "k bigint, a string, b string")
    path = os.path.join(scratch_dir, "out")
    export_csv(rows, path)
    assert sorted(map(tuple, load_csv(spark, path, rows.schema).collect())) == [(1, "two\nlines", ""), (2, None, "x")]
