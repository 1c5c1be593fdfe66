"""Streaming jobs equal their batch queries for any batch split and across restarts."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from salescope.plans import jobs
from salescope.sources.tables import read_table
from salescope.streaming import maintained
from salescope.streaming.sources import order_line_stream
from tests.conftest import as_bag, data_dir


@pytest.fixture(scope="module")
def landing(spark):
    """The odd fact table cut into six arrival parts, in load-time order."""
    source = data_dir("odd")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    sales = read_table(spark, source, "fact_sales")
    staged = os.path.join(root, "staged")
    sales.withColumn("_part", F.ntile(6).over(Window.orderBy("loaded_at"))).write.partitionBy("_part").parquet(staged)
    return source, root, staged


def _deliver(staged: str, landing_dir: str, parts: range) -> None:
    """Copy the files of each part into the landing folder, as a feed would."""
    for p in parts:
        folder = os.path.join(staged, f"_part={p}")
        for i, name in enumerate(sorted(n for n in os.listdir(folder) if n.endswith(".parquet"))):
            shutil.copyfile(os.path.join(folder, name), os.path.join(landing_dir, f"lines_{p}_{i}.parquet"))


@pytest.mark.parametrize(
    "stream_job,batch_job",
    [
        ("streaming_customer_report", "customer_report_view"),
        ("streaming_product_report", "_product_report"),
        ("streaming_kpi_totals", None),
        ("streaming_monthly_sales", "sales_by_month"),
        ("streaming_running_sales", "running_sales"),
        ("streaming_category_share", "category_share"),
    ],
)
def test_stream_survives_restarts(spark, landing, stream_job, batch_job):
    source, root, staged = landing
    incoming = os.path.join(root, stream_job, "incoming")
    os.makedirs(incoming)
    run = getattr(maintained, stream_job)
    # First run sees three files in two batches, the second run the rest one file per batch.
    _deliver(staged, incoming, range(1, 4))
    run(spark, source, source=incoming, max_files_per_trigger=2)
    _deliver(staged, incoming, range(4, 7))
    run(spark, source, source=incoming, max_files_per_trigger=1)
    # A third run with nothing new changes nothing.
    got = run(spark, source, source=incoming)
    if batch_job is None:
        expected = jobs.total_sales(spark, source).collect()[0][0]
        row = got.collect()[0]
        assert row["total_sales"] == expected
        assert row["total_order"] == jobs.total_orders(spark, source).collect()[0][0]
        assert row["ordered_customers"] == jobs.ordering_customers(spark, source).collect()[0][0]
        assert row["total_quantity"] == jobs.total_quantity(spark, source).collect()[0][0]
    else:
        batch = getattr(jobs, batch_job)(spark, source)
        assert as_bag(got.collect()) == as_bag(batch.select(*got.columns).collect())


def test_a_frequent_value_is_sent_once_for_each_batch_of_lines():
    """Null and repeated values, made up for the test."""
    batch = pa.RecordBatch.from_pydict({"of": ["buyer"] * 5000, "value": ["7"] * 3000 + [None] * 1000 + ["8", "9"] * 500})
    rows = [r for part in maintained.without_near_repeats([batch, batch.slice(0, 0)]) for r in part.to_pylist()]
    assert sorted(rows, key=str) == sorted([{"of": "buyer", "value": v} for v in ("7", "8", "9", None)], key=str)


def test_what_a_stream_remembers_is_kept_on_disk(spark, scratch_dir):
    lines = order_line_stream(spark, f"{data_dir('sf0.001')}/fact_sales.parquet")
    query = maintained.maintain(maintained.kpi_aggregate(lines), maintained.finish_kpi, f"{scratch_dir}/result", f"{scratch_dir}/progress")
    query.awaitTermination()
    operators = query.recentProgress[0]["stateOperators"]
    assert operators and all(any(name.startswith("rocksdb") for name in o["customMetrics"]) for o in operators)
    assert not any(spark.conf.get(name, None) for name in maintained.STATE_ON_DISK)


def test_few_tables_hold_what_came_before():
    assert [maintained.tables_up_to(n) for n in (0, 1, 6, 7, 8)] == [[], [1], [6, 4], [7, 6, 4], [8]]
    assert max(len(maintained.tables_up_to(n)) for n in range(5000)) == 12
