"""One job per published query: ``job(spark, source_dir) -> DataFrame``.

``source_dir`` holds the tables as ``<name>.parquet``.  Parameters default to
the values the published reports use (reporting date 2025-01-15, VIP
threshold 5000 over at least 12 months, product tiers at 10000 and 50000).
Jobs that publish tables write them under
:func:`salescope.plans.outputs.output_root` and return what they wrote,
read back, so the result is exactly what downstream readers will see.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.operators import (
    activity,
    approx,
    baskets,
    catalog,
    clustering,
    cohorts,
    cube,
    explore,
    forecast,
    measures,
    pareto,
    paths,
    people,
    profiling,
    quality,
    ranking,
    recommend,
    reorder,
    reports,
    segments,
    shares,
    trends,
)
from salescope.plans.outputs import new_run_id, publish, published, table_location
from salescope.sources import load_star
from salescope.sources.catalog_feed import classify_feed_lines
from salescope.sources.csv_io import export_csv, load_csv
from salescope.sources.tables import DIM_PRODUCTS, FACT_SALES

REPORT_DATE = dt.date(2025, 1, 15)
VIP_SALES = 5000
MIN_MONTHS = 12
MID_TIER = 10000
HIGH_TIER = 50000


# ---------------------------------------------------------------- scans


def scan_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order line, all columns."""
    return load_star(spark, source_dir).sales


def scan_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every customer, all columns."""
    return load_star(spark, source_dir).customers


def scan_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every product, all columns."""
    return load_star(spark, source_dir).products


# ---------------------------------------------------------------- profiling


def _profiled(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return load_star(spark, source_dir).all()


def profile_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Columns and rows of each input table."""
    return profiling.profile_tables(_profiled(spark, source_dir))


def profile_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Position, type and NULL count of every column of every input table."""
    return profiling.profile_columns(_profiled(spark, source_dir))


# ---------------------------------------------------------------- exploration


def distinct_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct customer country values."""
    return explore.distinct_countries(load_star(spark, source_dir).customers)


def country_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer rows per country value."""
    return explore.country_row_counts(load_star(spark, source_dir).customers)


def product_hierarchy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct category / subcategory / product name triples."""
    return explore.product_hierarchy(load_star(spark, source_dir).products)


def order_date_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last order date and months between."""
    return explore.order_date_range(load_star(spark, source_dir).sales)


def customer_age_range(spark: SparkSession, source_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Oldest and youngest customer and their ages on the reporting date."""
    return explore.customer_age_range(load_star(spark, source_dir).customers, as_of)


# ---------------------------------------------------------------- measures


def total_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum of all line totals."""
    return measures.total_sales(load_star(spark, source_dir).sales)


def total_quantity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units over all lines."""
    return measures.total_quantity(load_star(spark, source_dir).sales)


def average_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Truncated mean unit price per line."""
    return measures.average_price(load_star(spark, source_dir).sales)


def total_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct orders."""
    return measures.total_orders(load_star(spark, source_dir).sales)


def products_sold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct product keys on lines."""
    return measures.products_sold(load_star(spark, source_dir).sales)


def total_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Registered customers."""
    return measures.total_customers(load_star(spark, source_dir).customers)


def ordering_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct customer keys on lines."""
    return measures.ordering_customers(load_star(spark, source_dir).sales)


def kpi_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Six headline measures in long form."""
    t = load_star(spark, source_dir)
    return measures.kpi_report(t.sales, t.products, t.customers)


def customers_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers per country."""
    return measures.customers_by_country(load_star(spark, source_dir).customers)


def customers_by_gender(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers per gender value."""
    return measures.customers_by_gender(load_star(spark, source_dir).customers)


def products_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalogue size per category."""
    return measures.products_by_category(load_star(spark, source_dir).products)


def avg_cost_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Truncated mean product cost per category."""
    return measures.avg_cost_by_category(load_star(spark, source_dir).products)


def margin_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum of unit margins per category."""
    t = load_star(spark, source_dir)
    return measures.margin_by_category(t.sales, t.products)


def revenue_by_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales per customer with names."""
    t = load_star(spark, source_dir)
    return measures.revenue_by_customer(t.sales, t.customers)


def items_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units per customer country."""
    t = load_star(spark, source_dir)
    return measures.items_by_country(t.sales, t.customers)


# ---------------------------------------------------------------- rankings


def ranked_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product names ranked from the lowest sales, ranks 1 to 5."""
    t = load_star(spark, source_dir)
    return ranking.ranked_products(t.sales, t.products)


def top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Best-selling product names, ranks 1 to 5."""
    t = load_star(spark, source_dir)
    return ranking.top_products(t.sales, t.products)


def bottom_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five sold product names with the lowest sales."""
    t = load_star(spark, source_dir)
    return ranking.bottom_products(t.sales, t.products)


def fewest_order_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Three buying customers with the fewest orders."""
    t = load_star(spark, source_dir)
    return ranking.fewest_order_customers(t.sales, t.customers)


# ---------------------------------------------------------------- time series


def sales_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales, buyers and units per order year."""
    return trends.sales_by_year(load_star(spark, source_dir).sales)


def sales_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales, buyers and units per order month."""
    return trends.sales_by_month(load_star(spark, source_dir).sales)


def peak_monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Largest monthly sales."""
    return trends.peak_monthly_sales(load_star(spark, source_dir).sales)


def running_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales with all-time running total."""
    return trends.running_sales(load_star(spark, source_dir).sales)


def running_sales_ytd(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales with year-to-date running total."""
    return trends.running_sales_ytd(load_star(spark, source_dir).sales)


def running_avg_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales, running total, mean price and its expanding mean."""
    return trends.running_avg_price(load_star(spark, source_dir).sales)


def product_yoy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year over year per product name."""
    t = load_star(spark, source_dir)
    return trends.product_yoy(t.sales, t.products)


def category_yoy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year over year per product category."""
    t = load_star(spark, source_dir)
    return trends.category_yoy(t.sales, t.products)


def category_monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales, units and orders per category and month."""
    t = load_star(spark, source_dir)
    return trends.category_monthly_sales(t.sales, t.products)


def late_arrival_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Late-arriving lines and sales per order month."""
    return trends.late_arrival_by_month(load_star(spark, source_dir).sales)


def shipping_performance_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days to ship and late shipments per order month."""
    return trends.shipping_performance_by_month(load_star(spark, source_dir).sales)


def monthly_sales_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Twelve-month sales forecast per category."""
    t = load_star(spark, source_dir)
    return forecast.monthly_sales_forecast(t.sales, t.products)


# ---------------------------------------------------------------- shares and segments


def category_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales and percent share per product category."""
    t = load_star(spark, source_dir)
    return shares.category_share(t.sales, t.products)


def country_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales and percent share per customer country."""
    t = load_star(spark, source_dir)
    return shares.country_share(t.sales, t.customers)


def product_abc_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pareto class (A, B or C) of each sold product by its running share of sales."""
    t = load_star(spark, source_dir)
    return pareto.product_abc_classes(t.sales, t.products)


def cost_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products per cost band."""
    return segments.cost_segments(load_star(spark, source_dir).products)


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers per spending segment."""
    t = load_star(spark, source_dir)
    return segments.customer_segments(t.sales, t.customers, VIP_SALES, MIN_MONTHS)


def segment_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers per country and spending segment."""
    t = load_star(spark, source_dir)
    return segments.segment_by_country(t.sales, t.customers, VIP_SALES, MIN_MONTHS)


def customer_segment_moves(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers who moved between spending segments, per month."""
    t = load_star(spark, source_dir)
    return segments.customer_segment_moves(t.sales, t.customers, VIP_SALES, MIN_MONTHS)


def basket_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products bought together in the same order, with support and lift."""
    return baskets.basket_pairs(load_star(spark, source_dir).sales)


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each first-order-month cohort that orders again in each later month."""
    return cohorts.customer_cohort_retention(load_star(spark, source_dir).sales)


def new_vs_returning_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers ordering for the first time versus again, and their sales, per month."""
    return cohorts.new_vs_returning_by_month(load_star(spark, source_dir).sales)


def customer_value_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Value cluster of each customer from recency, frequency and spend."""
    t = load_star(spark, source_dir)
    return clustering.customer_value_clusters(t.sales, t.customers, REPORT_DATE)


def active_customers_90_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers active within 90 days, joining and lapsing, day by day."""
    return activity.active_customers(load_star(spark, source_dir).sales, days=90)


def time_to_next_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of orders followed by another within each number of days."""
    return activity.time_to_next_order(load_star(spark, source_dir).sales)


def matching_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """One key per person for customers registered more than once."""
    return people.matching_customers(load_star(spark, source_dir).customers)


def next_category_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Paths through the subcategories that a tenth of the customers take."""
    t = load_star(spark, source_dir)
    return paths.next_category_paths(t.sales, t.products, min_share=0.1)


def sales_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales by year, country and category with all subtotals."""
    t = load_star(spark, source_dir)
    return cube.sales_cube(t.sales, t.customers, t.products)


def reorder_prediction(spark: SparkSession, source_dir: str, cutoff: dt.date = dt.date(2024, 7, 1), end: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """How likely each customer is to order in the second half of 2024, from the orders before it."""
    t = load_star(spark, source_dir)
    return reorder.reorder_prediction(t.sales, t.customers, cutoff, end)


def product_recommendations(spark: SparkSession, source_dir: str, cutoff: dt.date = dt.date(2024, 10, 1)) -> DataFrame:
    """Ten products for each customer that they had not bought before the last quarter of 2024."""
    t = load_star(spark, source_dir)
    return recommend.product_recommendations(t.sales, t.customers, t.products, cutoff)


# ---------------------------------------------------------------- reports


def _customer_report(spark: SparkSession, source_dir: str) -> DataFrame:
    t = load_star(spark, source_dir)
    return reports.customer_report(t.sales, t.customers, REPORT_DATE, VIP_SALES, MIN_MONTHS)


def _product_report(spark: SparkSession, source_dir: str) -> DataFrame:
    t = load_star(spark, source_dir)
    return reports.product_report(t.sales, t.products, REPORT_DATE, MID_TIER, HIGH_TIER)


def customer_report_view(spark: SparkSession, source_dir: str, view_name: str = "report_view") -> DataFrame:
    """Customer report published as a named view and read back by that name."""
    return reports.publish_view(_customer_report(spark, source_dir), view_name)


def product_report_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product report written as CSV files (one new folder per run), read back."""
    path = table_location(spark, "product_report_export", source_dir, f"run={new_run_id()}")
    report = _product_report(spark, source_dir).select(*reports.PRODUCT_REPORT_COLUMNS)
    export_csv(report, path)
    schema = report.schema
    return load_csv(spark, path, schema)


def product_segment_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products and sales per product-report tier."""
    return segments.product_segment_counts(_product_report(spark, source_dir))


def report_segment_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers and sales per age band and segment of the customer report."""
    return segments.report_segment_summary(_customer_report(spark, source_dir))


# ---------------------------------------------------------------- data quality


def duplicate_sales_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines delivered more than once."""
    return quality.duplicate_sales_lines(load_star(spark, source_dir).sales)


def orphan_sales_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine lines with an unknown product or customer; keep the rest as clean lines.

    One pass writes both tables as the two ``line_status`` partitions of a new
    version, so a run that fails leaves the last one in place: ``line_status=quarantine`` holds the orphans with their flags and
    ``line_status=clean`` the remaining lines.  Returns the quarantine table.
    """
    t = load_star(spark, source_dir)
    flagged = quality.flag_orphans(t.sales, t.customers, t.products)
    orphan = F.col("unknown_product") | F.col("unknown_customer")
    path = table_location(spark, "orphan_sales_lines", source_dir, "sales_lines")
    marked = flagged.withColumn("line_status", F.when(orphan, "quarantine").otherwise("clean"))
    publish(marked, path, "line_status")
    columns = [f.name for f in FACT_SALES.fields] + ["unknown_product", "unknown_customer"]
    return spark.read.schema(marked.schema).parquet(published(spark, path)).filter(F.col("line_status") == "quarantine").select(*columns)


def clean_sales_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines kept as clean by the last ``orphan_sales_lines`` run on ``source_dir``."""
    path = table_location(spark, "orphan_sales_lines", source_dir, "sales_lines")
    return spark.read.parquet(published(spark, path)).filter(F.col("line_status") == "clean").select(*[f.name for f in FACT_SALES.fields])


def sales_quality_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failing rows per validation check; every run appends its own audit rows."""
    t = load_star(spark, source_dir)
    run_id = new_run_id()
    audit = quality.sales_quality_audit(t.sales, t.customers, t.products).withColumn(
        "audited_at", F.current_timestamp()
    )
    path = table_location(spark, "sales_quality_audit", source_dir, "audit")
    audit.withColumn("run_id", F.lit(run_id)).write.mode("append").partitionBy("run_id").parquet(path)
    return spark.read.parquet(path).filter(F.col("run_id") == run_id).select("check_name", "failing_rows", "total_rows")


def sales_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check that report totals agree with the fact table."""
    t = load_star(spark, source_dir)
    return quality.sales_reconciliation(t.sales, t.customers, t.products, REPORT_DATE)


# ---------------------------------------------------------------- approximate


def approx_distinct_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct orders."""
    return approx.approx_distinct_orders(load_star(spark, source_dir).sales)


def approx_distinct_customers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct buyers per month."""
    return approx.approx_distinct_customers_by_month(load_star(spark, source_dir).sales)


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order value."""
    return approx.approx_order_value_quantiles(load_star(spark, source_dir).sales)


def approx_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products on at least 1% of lines, with estimated line counts."""
    return approx.approx_top_products(load_star(spark, source_dir).sales)


# ---------------------------------------------------------------- catalogue feed


def load_product_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed product table from the feed (replacing the previous one) plus a quarantine table.

    Both tables come from one classification of the feed: it is written once,
    partitioned by status, and the product table is derived from the valid
    part.  Returns the product table as written.
    """
    feed = load_star(spark, source_dir).feed
    staged_path = table_location(spark, "load_product_catalog", source_dir, "classified_lines")
    catalog_path = table_location(spark, "load_product_catalog", source_dir, "products")
    quarantine_path = table_location(spark, "load_product_catalog", source_dir, "quarantine")

    classified = classify_feed_lines(feed)
    classified.write.mode("overwrite").partitionBy("status").parquet(staged_path)
    staged = spark.read.schema(classified.schema).parquet(staged_path)
    staged.filter(F.col("status") == "invalid").select("file_name", "line_number", "line").write.mode(
        "overwrite"
    ).parquet(quarantine_path)
    publish(catalog.latest_from_valid(staged.filter(F.col("status") == "valid")), catalog_path)
    return spark.read.schema(DIM_PRODUCTS).parquet(published(spark, catalog_path))


def catalog_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invalid feed lines set aside by the last ``load_product_catalog`` run."""
    return spark.read.parquet(table_location(spark, "load_product_catalog", source_dir, "quarantine"))


def catalog_cost_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every change of a product's cost across the feed files, in delivery order."""
    return catalog.cost_changes(load_star(spark, source_dir).feed)


def product_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of every catalogue product, from where to where in the feed it held."""
    return catalog.product_history(load_star(spark, source_dir).feed)


def price_change_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly units and sales of each product around each change of its cost."""
    t = load_star(spark, source_dir)
    return catalog.price_change_impact(t.sales, t.feed)


def margin_at_cost_of_the_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gross profit per month and category at the catalogue cost in force when ordered."""
    t = load_star(spark, source_dir)
    return catalog.margin_at_cost_of_the_day(t.sales, t.feed)
