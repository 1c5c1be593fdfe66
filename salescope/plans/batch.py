"""The scheduled analytics batch: every exploration and analytics query, each to its own folder.

A run writes ``<root>/analytics_batch/<source>/run=<id>/<query>/`` as
Parquet, one folder per query, and returns one row per query with its
folder and row count.  Queries are submitted from a few driver threads at
once, so small queries fill the cluster while large ones are still running;
each query is still a distributed Spark job.  Queries that only summarise a
report of the same run read its written rows instead of the order lines.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.operators import  trends
from salescope.plans import jobs
from salescope.plans.outputs import new_run_id, table_location
from salescope.sources import load_star

Job = Callable[[SparkSession, str], DataFrame]

BATCH_QUERIES: dict[str, Job] = {
    "profile_tables": jobs.profile_tables,
    "profile_columns": jobs.profile_columns,
    "distinct_countries": jobs.distinct_countries,
    "country_row_counts": jobs.country_row_counts,
    "product_hierarchy": jobs.product_hierarchy,
    "order_date_range": jobs.order_date_range,
    "customer_age_range": jobs.customer_age_range,
    "total_sales": jobs.total_sales,
    "total_quantity": jobs.total_quantity,
    "average_price": jobs.average_price,
    "total_orders": jobs.total_orders,
    "products_sold": jobs.products_sold,
    "total_customers": jobs.total_customers,
    "ordering_customers": jobs.ordering_customers,
    "kpi_report": jobs.kpi_report,
    "customers_by_country": jobs.customers_by_country,
    "customers_by_gender": jobs.customers_by_gender,
    "products_by_category": jobs.products_by_category,
    "avg_cost_by_category": jobs.avg_cost_by_category,
    "margin_by_category": jobs.margin_by_category,
    "revenue_by_customer": jobs.revenue_by_customer,
    "items_by_country": jobs.items_by_country,
    "ranked_products": jobs.ranked_products,
    "top_products": jobs.top_products,
    "bottom_products": jobs.bottom_products,
    "fewest_order_customers": jobs.fewest_order_customers,
    "sales_by_year": jobs.sales_by_year,
    "sales_by_month": jobs.sales_by_month,
    "peak_monthly_sales": jobs.peak_monthly_sales,
    "running_sales": jobs.running_sales,
    "running_sales_ytd": jobs.running_sales_ytd,
    "running_avg_price": jobs.running_avg_price,
    "product_yoy": jobs.product_yoy,
    "category_yoy": jobs.category_yoy,
    "category_monthly_sales": jobs.category_monthly_sales,
    "category_share": jobs.category_share,
    "country_share": jobs.country_share,
    "product_abc_classes": jobs.product_abc_classes,
    "cost_segments": jobs.cost_segments,
    "customer_segments": jobs.customer_segments,
    "segment_by_country": jobs.segment_by_country,
    "customer_report": jobs.customer_report_view,
    "product_report": jobs._product_report,
    "late_arrival_by_month": jobs.late_arrival_by_month,
    "shipping_performance_by_month": jobs.shipping_performance_by_month,
    "customer_cohort_retention": jobs.customer_cohort_retention,
    "new_vs_returning_by_month": jobs.new_vs_returning_by_month,
    "customer_segment_moves": jobs.customer_segment_moves,
    "basket_pairs": jobs.basket_pairs,
    "monthly_sales_forecast": jobs.monthly_sales_forecast,
    "customer_value_clusters": jobs.customer_value_clusters,
    "reorder_prediction": jobs.reorder_prediction,
    "margin_at_cost_of_the_day": jobs.margin_at_cost_of_the_day,
    "active_customers_90_days": jobs.active_customers_90_days,
    "sales_cube": jobs.sales_cube,
    "matching_customers": jobs.matching_customers,
    "next_category_paths": jobs.next_category_paths,
    "product_recommendations": jobs.product_recommendations,
    "time_to_next_order": jobs.time_to_next_order,
    "duplicate_sales_lines": jobs.duplicate_sales_lines,
    "sales_quality_audit": jobs.sales_quality_audit,
    "approx_distinct_orders": jobs.approx_distinct_orders,
    "approx_distinct_customers_by_month": jobs.approx_distinct_customers_by_month,
    "approx_order_value_quantiles": jobs.approx_order_value_quantiles,
    "approx_top_products": jobs.approx_top_products,
}


def _month_series(by_month: DataFrame) -> DataFrame:
    return by_month.withColumnRenamed("order_year", "date_time")


#: Queries that follow from results of the same run: which ones, and how, given the order lines and these results.
FROM_RESULTS: dict[str, tuple[tuple[str, ...], Callable[..., DataFrame]]] = {
    "peak_monthly_sales": (("sales_by_month",), lambda sales, months: trends.peak_of_months(months)),
    "running_sales": (("sales_by_month",), lambda sales, months: trends.running_sales_from_months(_month_series(months))),
    "running_sales_ytd": (("sales_by_month",), lambda sales, months: trends.running_sales_ytd_from_months(_month_series(months))),
}


def analytics_batch(
    spark: SparkSession,
    source_dir: str,
    queries: dict[str, Job] | None = None,
    concurrency: int = 4,
) -> DataFrame:
    """Run every batch query on ``source_dir`` and write each result to its own folder.

    A query of ``FROM_RESULTS`` waits for the results it needs and reads them; if the run
    leaves one of them out, or runs another job under the query's name, that job is run.
    Returns ``(query_name, output_path, row_count)`` per query, counted from
    the written files.
    """
    selected = queries or BATCH_QUERIES
    run_folder = table_location(spark, "analytics_batch", source_dir, f"run={new_run_id()}")

    def follows(name: str) -> bool:
        needed = FROM_RESULTS.get(name, ((), None))[0]
        return bool(needed) and all(selected.get(n) is BATCH_QUERIES[n] for n in (name, *needed))

    paths: dict[str, Future[str]] = {}

    def run(name: str) -> str:
        path = os.path.join(run_folder, name)
        if follows(name):
            needed, derive = FROM_RESULTS[name]
            result = derive(load_star(spark, source_dir).sales, *[spark.read.parquet(paths[n].result()) for n in needed])
        else:
            result = selected[name](spark, source_dir)
        result.write.mode("errorifexists").parquet(path)
        return path

    with ThreadPoolExecutor(max_workers=max(1, concurrency)) as pool:
        # Results are submitted before what follows from them, so a waiting thread never keeps them from starting.
        for name in sorted(selected, key=follows):
            paths[name] = pool.submit(run, name)
    written = [(name, paths[name].result()) for name in selected]

    counts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(name).alias("query_name"), F.lit(path).alias("output_path"), "row_count"
        )
        for name, path in written
    ]
    out = counts[0]
    for part in counts[1:]:
        out = out.unionByName(part)
    return out
