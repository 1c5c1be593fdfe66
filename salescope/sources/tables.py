"""Schemas of the star schema and a reader that never infers types.

Every table is read with an explicit ``StructType`` so a malformed file fails
at read time instead of silently changing a column's type, and so Spark can
prune columns and push filters into the Parquet scan without sampling.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _S, _D, _TS = T.LongType(), T.StringType(), T.DateType(), T.TimestampType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in cols])


FACT_SALES = _schema(
    ("order_number", _S),
    ("product_key", _L),
    ("customer_key", _L),
    ("order_date", _D),
    ("shipping_date", _D),
    ("due_date", _D),
    ("sales_amount", _L),
    ("quantity", _L),
    ("price", _L),
    ("loaded_at", _TS),
)

DIM_CUSTOMERS = _schema(
    ("customer_key", _L),
    ("customer_id", _L),
    ("customer_number", _S),
    ("first_name", _S),
    ("last_name", _S),
    ("country", _S),
    ("marital_status", _S),
    ("gender", _S),
    ("birthdate", _D),
    ("create_date", _D),
)

DIM_PRODUCTS = _schema(
    ("product_key", _L),
    ("product_id", _L),
    ("product_number", _S),
    ("product_name", _S),
    ("category_id", _S),
    ("category", _S),
    ("subcategory", _S),
    ("maintenance", _S),
    ("cost", _L),
    ("product_line", _S),
    ("start_date", _D),
)

PRODUCT_FEED_LINES = _schema(("file_name", _S), ("line_number", _L), ("line", _S))

# The catalogue feed's header: the product columns, in file order.
CATALOGUE_COLUMNS = [f.name for f in DIM_PRODUCTS.fields]

SCHEMAS: dict[str, T.StructType] = {
    "fact_sales": FACT_SALES,
    "dim_customers": DIM_CUSTOMERS,
    "dim_products": DIM_PRODUCTS,
    "product_feed_lines": PRODUCT_FEED_LINES,
}


def table_path(source_dir: str, name: str) -> str:
    """Location of table ``name`` under ``source_dir`` (``<dir>/<name>.parquet``)."""
    return os.path.join(source_dir, f"{name}.parquet")


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(source_dir, name))


@dataclass
class StarTables:
    """Lazily read tables of one star schema folder."""

    spark: SparkSession
    source_dir: str
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def _get(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.source_dir, name)
        return self._cache[name]

    @property
    def sales(self) -> DataFrame:
        return self._get("fact_sales")

    @property
    def customers(self) -> DataFrame:
        return self._get("dim_customers")

    @property
    def products(self) -> DataFrame:
        return self._get("dim_products")

    @property
    def feed(self) -> DataFrame:
        return self._get("product_feed_lines")

    def all(self) -> dict[str, DataFrame]:
        return {name: self._get(name) for name in SCHEMAS}


def load_star(spark: SparkSession, source_dir: str) -> StarTables:
    """Handle on the tables of ``source_dir``; nothing is read until an action runs."""
    return StarTables(spark, source_dir)
