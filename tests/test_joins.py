"""The skew-safe lookup returns exactly what a plain left join returns, hot keys included."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from salescope.operators.joins import hot_keys, lookup
from tests.conftest import as_bag


def _lines(spark):
    # A third of the lines on key 1, a sixth with no key, the rest spread, plus unknown keys.
    rows = [(1, i) for i in range(600)] + [(None, i) for i in range(300)] + [(k % 50 + 2, i) for k, i in enumerate(range(800))]
    rows += [(999, 1), (998, 2)]
    return spark.createDataFrame(rows, "k bigint, v bigint").repartition(6)


def _dim(spark):
    return spark.createDataFrame([(k, f"name{k}") for k in range(1, 60)], "k bigint, name string")


def test_lookup_equals_plain_left_join(spark):
    lines, dim = _lines(spark), _dim(spark)
    got = lookup(lines, dim, "k", ["name"], matched_key_as="dim_k", buckets=8)
    plain = lines.join(dim.withColumnRenamed("k", "dim_k"), F.col("k") == F.col("dim_k"), "left").select("k", "v", "name", "dim_k")
    assert got.count() == lines.count()
    assert as_bag(got.select("k", "v", "name", "dim_k").collect()) == as_bag(plain.collect())


def test_hot_keys_are_bounded(spark):
    lines = _lines(spark)
    hot = [tuple(r) for r in hot_keys(lines, "k", 8).collect()]
    # key 1 holds 600 of 1702 lines: 2.8 shares of 1/8, so 3 salts
    assert hot == [(1, 3)]
    many = hot_keys(lines, "k", 1000).collect()
    assert len(many) <= 1000
    assert sum(r["_salts"] for r in many) < 2 * 1000


def test_lookup_is_exact_with_many_buckets(spark):
    lines, dim = _lines(spark), _dim(spark)
    got = lookup(lines, dim, "k", ["name"], matched_key_as="dim_k", buckets=1000)
    plain = lines.join(dim.withColumnRenamed("k", "dim_k"), F.col("k") == F.col("dim_k"), "left").select("k", "v", "name", "dim_k")
    assert as_bag(got.select("k", "v", "name", "dim_k").collect()) == as_bag(plain.collect())


def test_hot_key_lines_spread_over_salts(spark):
    lines, dim = _lines(spark), _dim(spark)
    salted = lookup(lines, dim, "k", ["name"], buckets=8)
    plan = salted._jdf.queryExecution().optimizedPlan().toString()
    assert "xxhash64(" in plan and "explode" in plan.lower()
    assert "rand(" not in plan
