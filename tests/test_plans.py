"""Plan shape: filters reach the scan, only needed columns are read, no Python rows, no cross joins."""

from __future__ import annotations

import pytest

from salescope.plans import jobs
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


def test_date_filter_is_pushed_to_the_scan(spark, folder):
    plan = _plan(jobs.sales_by_year(spark, folder))
    assert "PushedFilters: [IsNotNull(order_date)]" in plan


def test_only_needed_columns_are_read(spark, folder):
    plan = _plan(jobs.total_sales(spark, folder))
    assert "ReadSchema: struct<sales_amount:bigint>" in plan


def test_kpi_report_scans_the_fact_table_once(spark, folder):
    plan = _plan(jobs.kpi_report(spark, folder))
    assert plan.count("fact_sales.parquet") == 1


@pytest.mark.parametrize(
    "name",
    ["customer_report_view", "product_yoy", "category_share", "revenue_by_customer", "fewest_order_customers", "sales_quality_audit", "margin_by_category", "product_abc_classes", "category_monthly_sales"],
)
def test_no_python_rows_or_cartesian_products(spark, folder, name):
    plan = _plan(getattr(jobs, name)(spark, folder))
    assert "BatchEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_abc_running_total_runs_per_range(spark, folder):
    plan = _plan(jobs.product_abc_classes(spark, folder))
    # The window over the products is partitioned by range, not global.
    per_product = [line for line in plan.splitlines() if "Window [sum(total_sales" in line]
    assert per_product and all("windowspecdefinition(_range" in line for line in per_product)
