"""The plain scans return every row as stored, with NULLs and repeated rows."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from salescope.plans import jobs
from tests.conftest import as_bag, data_dir


@pytest.mark.parametrize(("job", "table"), [("scan_sales", "fact_sales"), ("scan_customers", "dim_customers"), ("scan_products", "dim_products")])
def test_scan_returns_every_row_unchanged(spark, job, table):
    stored = pq.read_table(os.path.join(data_dir("odd"), f"{table}.parquet"))
    found = getattr(jobs, job)(spark, data_dir("odd"))
    assert found.columns == stored.column_names
    names = [n for n in stored.column_names if n != "loaded_at"]
    assert as_bag(found.select(*names).collect()) == as_bag(zip(*(stored[n].to_pylist() for n in names)))


def test_scan_keeps_nulls_and_repeated_rows(spark, scratch_dir):
    schema = jobs.scan_products(spark, data_dir("odd")).schema
    row = (7, 1, "P-7", "Bell ", None, None, None, "No", 0, None, None)
    spark.createDataFrame([row, row, (None,) * len(schema)], schema).write.parquet(f"{scratch_dir}/dim_products.parquet")
    assert as_bag(jobs.scan_products(spark, scratch_dir).collect()) == as_bag([row, row, (None,) * len(schema)])
