"""DuckDB statements that state what each query returns, used to test the jobs.

Each ``sql/<query>.sql`` reads views named after the tables
(``fact_sales``, ``dim_customers``, ``dim_products``, ``product_feed_lines``)
and returns the rows the Spark job of the same name must return.  They are
written independently of the Spark code, directly from the definitions.
"""

from __future__ import annotations

from importlib import resources

#: Streaming queries that keep the result of a batch query current, and so share its statement.
MAINTAINED = {
    "streaming_category_share": "category_share",
    "streaming_customer_report": "customer_report_view",
    "streaming_monthly_sales": "sales_by_month",
    "streaming_product_report": "product_report_export",
    "streaming_running_sales": "running_sales",
}


def sql_names() -> list[str]:
    """Queries that have a DuckDB statement."""
    folder = resources.files("salescope.plans") / "sql"
    return sorted([*MAINTAINED, *(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))])


def expected_sql(name: str) -> str:
    """The DuckDB statement for query ``name``."""
    return (resources.files("salescope.plans") / "sql" / f"{MAINTAINED.get(name, name)}.sql").read_text(encoding="utf-8")
