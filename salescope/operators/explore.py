"""Exploration of the dimensions and the order-date range."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.functions import calendar_months, calendar_years


def as_of_date(as_of: dt.date | str | None) -> Column:
    """Reference date as a column; ``None`` means the current date of the query."""
    if as_of is None:
        return F.current_date()
    return F.lit(as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of)))


def distinct_countries(customers: DataFrame) -> DataFrame:
    """Distinct country values; NULL is a row of its own, ``n/a`` an ordinary value."""
    return customers.select("country").distinct()


def country_row_counts(customers: DataFrame) -> DataFrame:
    """Customer rows per country value, NULL as one group."""
    return customers.groupBy("country").agg(F.count(F.lit(1)).alias("row_count"))


def product_hierarchy(products: DataFrame) -> DataFrame:
    """Distinct (category, subcategory, product_name) triples, sorted ascending, NULL first."""
    cols = ["category", "subcategory", "product_name"]
    return products.select(*cols).distinct().orderBy(*[F.col(c).asc_nulls_first() for c in cols])


def order_date_range(sales: DataFrame) -> DataFrame:
    """First and last order date and the month boundaries between them."""
    return sales.agg(
        F.min("order_date").alias("min_orderdate"), F.max("order_date").alias("max_orderdate")
    ).select("min_orderdate", "max_orderdate", calendar_months("min_orderdate", "max_orderdate").alias("datediff_order"))


def customer_age_range(customers: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Oldest and youngest birthdate and their ages in calendar years on ``as_of``.

    Implausible dates are kept, so a future birthdate gives a negative age.
    """
    ref = as_of_date(as_of)
    return customers.agg(F.min("birthdate").alias("oldest"), F.max("birthdate").alias("youngest")).select(
        "oldest",
        calendar_years("oldest", ref).alias("oldest_age"),
        "youngest",
        calendar_years("youngest", ref).alias("youngest_age"),
    )
