"""Published catalog names and the lasting sales table."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F
from salescope.plans import warehouse
from salescope.plans.outputs import new_run_id
from salescope.sources import load_star
from tests.conftest import as_bag, data_dir


@pytest.fixture
def database(spark):
    name = f"sales_{new_run_id()[:8]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{spark.conf.get('salescope.output.dir')}/{name}'")
    return name


def test_a_table_of_someone_else_is_left_alone(spark, database):
    spark.sql(f"CREATE TABLE {database}.dim_products AS SELECT 1 AS one")
    with pytest.raises(ValueError, match="other columns"):
        warehouse.publish_table(load_star(spark, data_dir("sf0.001")).products, "dim_products", database)
    assert spark.table(f"{database}.dim_products").collect() == [(1,)]


def loaded(spark, deliveries, path):
    for delivery in deliveries:
        warehouse.load_delivery(delivery, path)
    return as_bag(warehouse.held_lines(spark, path).collect())


def test_any_order_and_split_of_deliveries_gives_the_same_table(spark, scratch_dir):
    lines = load_star(spark, data_dir("odd")).sales
    lines = lines.unionByName(lines.limit(200).withColumn("loaded_at", F.col("loaded_at") - F.expr("interval 40 days"))).checkpoint()
    expected = as_bag(lines.groupBy(*warehouse.LINE_COLUMNS).agg(F.min("loaded_at").alias("loaded_at")).collect())
    rng = random.Random(8)
    for attempt, parts in enumerate((1, 3, 4)):
        dealt = [lines.where(F.pmod(F.xxhash64(*lines.columns), F.lit(parts)) == i) for i in range(parts)]
        rng.shuffle(dealt)
        assert loaded(spark, [*dealt, dealt[0], lines.limit(0)], os.path.join(scratch_dir, str(attempt))) == expected


def test_a_failed_load_leaves_the_table_as_it_was(spark, scratch_dir):
    lines, path = load_star(spark, data_dir("sf0.001")).sales, os.path.join(scratch_dir, "lines")
    before = loaded(spark, [lines.where("quantity = 1")], path)
    broken = lines.withColumn("price", F.when(F.col("quantity") > 2, F.raise_error(F.lit("made up"))).otherwise(F.col("price")).cast("bigint"))
    with pytest.raises(Exception, match="made up"):
        warehouse.load_delivery(broken, path)
    assert as_bag(warehouse.held_lines(spark, path).collect()) == before
