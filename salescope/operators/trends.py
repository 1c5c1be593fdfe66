"""Time series over order dates: periods, running totals and year over year.

Every series drops undated lines first; the filter reaches the Parquet scan.
Monthly series are aggregated to one row per month before any window, so the
(unpartitioned) running-total windows see a few hundred rows at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions import idiv, month_start, utc_date, versus_average, versus_previous
from salescope.operators.joins import attach_to_keys, lookup


def dated(sales: DataFrame) -> DataFrame:
    """Lines that carry an order date."""
    return sales.filter(F.col("order_date").isNotNull())


def sales_by_year(sales: DataFrame) -> DataFrame:
    """Sales, distinct buyers (unknown keys included) and units per order year."""
    return (
        dated(sales)
        .groupBy(F.year("order_date").cast("bigint").alias("order_year"))
        .agg(
            F.sum("sales_amount").cast("bigint").alias("total_sales"),
            F.countDistinct("customer_key").cast("bigint").alias("customer_count"),
            F.sum("quantity").cast("bigint").alias("total_quantity"),
        )
        .orderBy("order_year")
    )


def sales_by_month(sales: DataFrame) -> DataFrame:
    """Sales, distinct buyers and units per month; ``order_year`` holds the month's first day."""
    return (
        dated(sales)
        .groupBy(month_start("order_date").alias("order_year"))
        .agg(
            F.sum("sales_amount").cast("bigint").alias("total_sales"),
            F.countDistinct("customer_key").cast("bigint").alias("customer_count"),
            F.sum("quantity").cast("bigint").alias("total_quantity"),
        )
        .orderBy("order_year")
    )


def monthly_totals(sales: DataFrame) -> DataFrame:
    """``(date_time, total_sales, price_sum, price_lines)`` per month with a dated line."""
    return (
        dated(sales)
        .groupBy(month_start("order_date").alias("date_time"))
        .agg(
            F.sum("sales_amount").cast("bigint").alias("total_sales"),
            F.sum("price").cast("bigint").alias("price_sum"),
            F.count("price").cast("bigint").alias("price_lines"),
        )
    )


def peak_monthly_sales(sales: DataFrame) -> DataFrame:
    """Largest monthly sales total (NULL when there is no dated line)."""
    return peak_of_months(monthly_totals(sales))


def peak_of_months(per_month: DataFrame) -> DataFrame:
    """Largest ``total_sales`` of a monthly series."""
    return per_month.agg(F.max("total_sales").cast("bigint").alias("max_total_sales"))


def _running(per_month: DataFrame, by_year: bool) -> DataFrame:
    w = Window.orderBy("date_time")
    if by_year:
        w = Window.partitionBy(F.year("date_time")).orderBy("date_time")
    frame = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_month.withColumn("rolling_total", F.sum("total_sales").over(frame).cast("bigint"))


def running_sales_from_months(per_month: DataFrame) -> DataFrame:
    """All-time running total over a ``(date_time, total_sales)`` monthly series."""
    return _running(per_month.select("date_time", "total_sales"), by_year=False).orderBy("date_time")


def running_sales(sales: DataFrame) -> DataFrame:
    """Monthly sales with an all-time running total."""
    return running_sales_from_months(monthly_totals(sales))


def running_sales_ytd(sales: DataFrame) -> DataFrame:
    """Monthly sales with a running total that restarts every calendar year."""
    return running_sales_ytd_from_months(monthly_totals(sales))


def running_sales_ytd_from_months(per_month: DataFrame) -> DataFrame:
    """Running total over a ``(date_time, total_sales)`` monthly series that restarts every calendar year."""
    return _running(per_month.select("date_time", "total_sales"), by_year=True).orderBy("date_time")


def running_avg_price(sales: DataFrame) -> DataFrame:
    """Monthly sales, running total, truncated monthly mean price and its expanding mean.

    ``moving_average`` is cumulative: the truncated mean of all monthly means
    up to the month, each monthly mean itself truncated.
    """
    months = monthly_totals(sales).withColumn("avg_price", idiv("price_sum", "price_lines"))
    frame = Window.orderBy("date_time").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        months.select(
            "date_time",
            "total_sales",
            F.sum("total_sales").over(frame).cast("bigint").alias("rolling_total"),
            "avg_price",
            idiv(F.sum("avg_price").over(frame), F.count("avg_price").over(frame)).alias("moving_average"),
        )
        .orderBy("date_time")
    )


def yearly_comparison(per_year: DataFrame, entity: str) -> DataFrame:
    """Year over year for ``(order_year, <entity>, current_sales)`` rows.

    Each entity's years are compared with the truncated mean over all of its
    years (later ones included) and with its previous year *that has sales*,
    which need not be the calendar year before.  The window partitions by
    entity; a partition holds one row per year, so no partition can grow
    with the data.
    """
    by_entity = Window.partitionBy(entity)
    ordered = by_entity.orderBy("order_year")
    return (
        per_year.withColumn("avg_sales", idiv(F.sum("current_sales").over(by_entity), F.count("current_sales").over(by_entity)))
        .withColumn("diff_avg", (F.col("current_sales") - F.col("avg_sales")).cast("bigint"))
        .withColumn("category_avg", versus_average("diff_avg"))
        .withColumn("previous_year_sales", F.lag("current_sales", 1).over(ordered).cast("bigint"))
        .withColumn("year_diff", (F.col("current_sales") - F.col("previous_year_sales")).cast("bigint"))
        .withColumn("category_year", versus_previous("year_diff"))
        .select(
            "order_year",
            entity,
            "current_sales",
            "avg_sales",
            "diff_avg",
            "category_avg",
            "previous_year_sales",
            "year_diff",
            "category_year",
        )
        .orderBy(F.col(entity).asc_nulls_first(), "order_year")
    )


def yearly_sales_by_attribute(sales: DataFrame, products: DataFrame, attribute: str) -> DataFrame:
    """Dated sales per (order year, product attribute), summed per product first."""
    per_key = (
        dated(sales)
        .groupBy("product_key", F.year("order_date").cast("bigint").alias("order_year"))
        .agg(F.sum("sales_amount").alias("_sales"))
    )
    joined = attach_to_keys(per_key, products, "product_key", [attribute], "_matched_key")
    return joined.groupBy("order_year", attribute).agg(F.sum("_sales").cast("bigint").alias("current_sales"))


def product_yoy(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Yearly sales per product name against its mean year and previous year with sales."""
    return yearly_comparison(yearly_sales_by_attribute(sales, products, "product_name"), "product_name")


def category_yoy(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Yearly sales per product category against its mean year and previous year with sales."""
    return yearly_comparison(yearly_sales_by_attribute(sales, products, "category"), "category")


def category_monthly_sales(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Sales, units and distinct orders per (category, month) of dated lines.

    Lines are matched to the catalogue with the skew-safe lookup, carrying
    only the five columns used.  Distinct orders cannot be summed across
    products, so the matched lines are reduced to one row per (category,
    month, order), which combines map-side, and those rows are then counted
    per (category, month).
    """
    lines = dated(sales).select(
        "product_key", "order_number", month_start("order_date").alias("month"), "sales_amount", "quantity"
    )
    per_order = (
        lookup(lines, products, "product_key", ["category"])
        .groupBy("category", "month", "order_number")
        .agg(F.sum("sales_amount").alias("_sales"), F.sum("quantity").alias("_qty"))
    )
    return per_order.groupBy("category", "month").agg(
        F.sum("_sales").cast("bigint").alias("total_sales"),
        F.sum("_qty").cast("bigint").alias("total_quantity"),
        F.count("order_number").cast("bigint").alias("total_orders"),
    )


def late_arrival_by_month(sales: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Lines and sales per order month that arrived ``late_after_days`` or more after ordering.

    A line is late when it was loaded on or after midnight UTC starting the
    day ``order_date + late_after_days``; ``max_delay_days`` is the largest
    difference between the UTC load date and the order date in the month.
    """
    load_day = utc_date("loaded_at")
    late = load_day >= F.date_add("order_date", late_after_days)
    return (
        dated(sales)
        .groupBy(month_start("order_date").alias("month"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("total_lines"),
            F.count_if(late).cast("bigint").alias("late_lines"),
            F.coalesce(F.sum(F.when(late, F.col("sales_amount"))), F.lit(0)).cast("bigint").alias("late_sales"),
            F.max(F.datediff(load_day, F.col("order_date"))).cast("bigint").alias("max_delay_days"),
        )
        .orderBy("month")
    )


def shipping_performance_by_month(sales: DataFrame) -> DataFrame:
    """Days to ship and late shipments of the dated lines, per order month.

    ``shipped_lines`` have a shipping date; ``avg_days_to_ship`` and
    ``max_days_to_ship`` are over those lines (days from order to shipping).
    A line is late when it shipped after its due date; ``late_orders``
    counts the distinct orders with a late line.  Repeated lines count each
    time, as every other per-line measure here does.  One aggregation keyed
    on the month: the sums combine map-side, and the distinct order count is
    shuffled on (month, order), so a busy month still spreads out.
    """
    ship_days = F.datediff(F.col("shipping_date"), F.col("order_date"))
    late = F.col("shipping_date") > F.col("due_date")
    return (
        dated(sales)
        .groupBy(month_start("order_date").alias("month"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("total_lines"),
            F.count("shipping_date").cast("bigint").alias("shipped_lines"),
            (F.sum(ship_days).cast("double") / F.count(ship_days)).alias("avg_days_to_ship"),
            F.max(ship_days).cast("bigint").alias("max_days_to_ship"),
            F.count_if(late).cast("bigint").alias("late_lines"),
            F.countDistinct(F.when(late, F.col("order_number"))).cast("bigint").alias("late_orders"),
        )
        .orderBy("month")
    )
