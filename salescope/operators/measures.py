"""Headline measures and measures by one dimension attribute."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.functions import iavg
from salescope.operators.joins import attach_to_keys


def total_sales(sales: DataFrame) -> DataFrame:
    """Sum of line totals over every line (NULL when no amount is set)."""
    return sales.agg(F.sum("sales_amount").cast("bigint").alias("total_sales"))


def total_quantity(sales: DataFrame) -> DataFrame:
    """Units over every line, returns (negative quantities) included."""
    return sales.agg(F.sum("quantity").cast("bigint").alias("total_quantity"))


def average_price(sales: DataFrame) -> DataFrame:
    """Unweighted mean unit price per line, truncated toward zero."""
    return sales.agg(iavg("price").alias("avg_price"))


def total_orders(sales: DataFrame) -> DataFrame:
    """Number of distinct order numbers."""
    return sales.agg(F.countDistinct("order_number").cast("bigint").alias("total_order"))


def products_sold(sales: DataFrame) -> DataFrame:
    """Number of distinct product keys on order lines, unknown keys included."""
    return sales.agg(F.countDistinct("product_key").cast("bigint").alias("total_products"))


def total_customers(customers: DataFrame) -> DataFrame:
    """Registered customers: rows with a customer key."""
    return customers.agg(F.count("customer_key").cast("bigint").alias("total_customers"))


def ordering_customers(sales: DataFrame) -> DataFrame:
    """Number of distinct customer keys on order lines, unknown keys included."""
    return sales.agg(F.countDistinct("customer_key").cast("bigint").alias("ordered_customers"))


KPI_NAMES = [
    "Total Sales",
    "Total Quantity",
    "Average Price",
    "Total Nr. Orders",
    "Total Nr. Products",
    "Total Nr. Customers",
]


def kpi_report(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """The six headline measures in long form ``(measure_name, measure_value)``.

    The fact table is scanned once: its four measures come from one
    aggregate and are unpivoted, instead of one scan per measure.
    """
    fact = sales.agg(
        F.sum("sales_amount").cast("bigint").alias("m0"),
        F.sum("quantity").cast("bigint").alias("m1"),
        iavg("price").alias("m2"),
        F.countDistinct("order_number").cast("bigint").alias("m3"),
    )
    fact_long = fact.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(label).alias("measure_name"), F.col(f"m{i}").alias("measure_value"))
                    for i, label in enumerate(KPI_NAMES[:4])
                ]
            )
        )
    )
    catalogue = products.agg(F.count("product_name").cast("bigint").alias("measure_value")).select(
        F.lit(KPI_NAMES[4]).alias("measure_name"), "measure_value"
    )
    registered = customers.agg(F.count("customer_key").cast("bigint").alias("measure_value")).select(
        F.lit(KPI_NAMES[5]).alias("measure_name"), "measure_value"
    )
    return fact_long.unionByName(catalogue).unionByName(registered)


def _count_by(df: DataFrame, attribute: str, counted: str, alias: str) -> DataFrame:
    return (
        df.groupBy(attribute)
        .agg(F.count(counted).cast("bigint").alias(alias))
        .orderBy(F.col(alias).desc())
    )


def customers_by_country(customers: DataFrame) -> DataFrame:
    """Customers per country, largest first."""
    return _count_by(customers, "country", "customer_key", "total_customers")


def customers_by_gender(customers: DataFrame) -> DataFrame:
    """Customers per gender value, largest first."""
    return _count_by(customers, "gender", "customer_key", "total_customers")


def products_by_category(products: DataFrame) -> DataFrame:
    """Catalogue size per category, largest first."""
    return _count_by(products, "category", "product_key", "total_products")


def avg_cost_by_category(products: DataFrame) -> DataFrame:
    """Truncated mean product cost per category, highest first."""
    return products.groupBy("category").agg(iavg("cost").alias("avg_cost")).orderBy(F.col("avg_cost").desc())


def sums_by_attribute(
    sales: DataFrame,
    dim: DataFrame,
    key: str,
    attributes: list[str],
    measures: dict[str, str],
) -> DataFrame:
    """Sum fact measures per dimension attribute(s), aggregating before the join.

    Lines are first summed per fact ``key`` (map-side combined, so hot keys
    are harmless), then the one-row-per-key result is joined to ``dim`` and
    summed again per attribute.  Unknown and NULL keys get NULL attributes and
    fall in the NULL group, together with dimension rows whose attribute is
    NULL.  ``measures`` maps output name to fact column.
    """
    per_key = sales.groupBy(key).agg(*[F.sum(src).alias(name) for name, src in measures.items()])
    return sums_from_keys(per_key, dim, key, attributes, list(measures))


def sums_from_keys(per_key: DataFrame, dim: DataFrame, key: str, attributes: list[str], measures: list[str]) -> DataFrame:
    """Second half of :func:`sums_by_attribute`: per-key sums to per-attribute sums."""
    joined = attach_to_keys(per_key, dim, key, attributes, "_matched_key")
    return joined.groupBy(*attributes).agg(*[F.sum(name).cast("bigint").alias(name) for name in measures])


def margin_by_category(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Sum over lines of unit margin ``price - cost`` per category, highest first.

    Quantity is ignored.  Lines where price or cost is NULL are skipped; a
    category with no qualifying line gets NULL.  Since cost is fixed per
    product, the sum is ``sum(price) - cost * count(price)`` per product,
    which lets the lines be aggregated before the join.
    """
    per_key = sales.groupBy("product_key").agg(
        F.sum("price").alias("_price_sum"), F.count("price").alias("_price_lines")
    )
    joined = attach_to_keys(per_key, products, "product_key", ["category", "cost"], "_matched_key")
    margin = F.when(
        F.col("cost").isNotNull() & (F.col("_price_lines") > 0),
        F.col("_price_sum") - F.col("cost") * F.col("_price_lines"),
    )
    return (
        joined.groupBy("category")
        .agg(F.sum(margin).cast("bigint").alias("total_revenue"))
        .orderBy(F.col("total_revenue").desc())
    )


def revenue_by_customer(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Sales per customer with names, highest first; unmatched lines form one NULL row."""
    per_key = sales.groupBy("customer_key").agg(F.sum("sales_amount").alias("_sales"))
    joined = attach_to_keys(per_key, customers, "customer_key", ["first_name", "last_name"], "_matched_key")
    return (
        joined.groupBy("_matched_key", "first_name", "last_name")
        .agg(F.sum("_sales").cast("bigint").alias("total_revenue"))
        .select(F.col("_matched_key").alias("customer_key"), "first_name", "last_name", "total_revenue")
        .orderBy(F.col("total_revenue").desc())
    )


def items_by_country(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Units sold per customer country, highest first."""
    return sums_by_attribute(
        sales, customers, "customer_key", ["country"], {"total_sold_items": "quantity"}
    ).orderBy(F.col("total_sold_items").desc())


__all__ = [
    "KPI_NAMES",
    "avg_cost_by_category",
    "average_price",
    "customers_by_country",
    "customers_by_gender",
    "items_by_country",
    "kpi_report",
    "margin_by_category",
    "ordering_customers",
    "products_by_category",
    "products_sold",
    "revenue_by_customer",
    "sums_by_attribute",
    "total_customers",
    "total_orders",
    "total_quantity",
    "total_sales",
]
