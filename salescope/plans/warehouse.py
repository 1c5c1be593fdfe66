"""Tables and a report that outlive the session which made them.

:func:`publish_sales_catalog` puts the sales tables and the customer report into the
session's catalog, where every other session of it finds them by name.
:func:`load_delivery` keeps a table of order lines that deliveries are merged into.
"""

from __future__ import annotations

import os
from functools import reduce
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.plans.outputs import exists, new_run_id, output_root, table_location
from salescope.sources import load_star
from salescope.sources.tables import FACT_SALES

CATALOG_TABLES = ("fact_sales", "dim_customers", "dim_products")
REPORT_VIEW = "report_view"

#: What identifies an order line: everything but the moment it arrived.
LINE_COLUMNS = [f.name for f in FACT_SALES.fields if f.name != "loaded_at"]


def publish_table(table: DataFrame, name: str, database: str) -> None:
    """Make ``table`` the content of the catalog table ``database.name``.

    The rows are written to a new folder before the name is pointed at it, so readers see
    the old content until the new one is complete, and a failed run changes nothing. A table
    of that name with other columns, or one that was not published this way, is left alone
    and raises an error.
    """
    spark = table.sparkSession
    full = f"spark_catalog.`{database}`.`{name}`"
    root = os.path.join(output_root(spark), "catalog", database, name)
    if spark.catalog.tableExists(full):
        held = spark.read.table(full).schema
        place = spark.sql(f"DESCRIBE TABLE EXTENDED {full}").where("col_name = 'Location'").first()
        if [(f.name, f.dataType) for f in held] != [(f.name, f.dataType) for f in table.schema]:
            raise ValueError(f"{database}.{name} exists with other columns")
        if not place or f"/catalog/{database}/{name}/" not in place["data_type"]:
            raise ValueError(f"{database}.{name} exists and was not published by this job")
    folder = os.path.join(root, new_run_id())
    table.write.mode("errorifexists").parquet(folder)
    if spark.catalog.tableExists(full):
        spark.sql(f"ALTER TABLE {full} SET LOCATION '{folder}'")
        spark.catalog.refreshTable(full)
    else:
        spark.sql(f"CREATE TABLE {full} USING parquet LOCATION '{folder}'")


def publish_report(spark: SparkSession, database: str, vip_sales: int = 5000, min_months: int = 12) -> None:
    """Store the customer report as a view over the published tables.

    The catalog keeps the view's SQL, so each read works the report out anew, with ages and
    recency on the day of reading and with lines that were added since.
    """
    statement = (resources.files("salescope.plans") / "views" / f"{REPORT_VIEW}.sql").read_text(encoding="utf-8")
    statement = statement.format(database=f"spark_catalog.`{database}`", vip_sales=vip_sales, min_months=min_months)
    spark.sql(f"CREATE OR REPLACE VIEW spark_catalog.`{database}`.{REPORT_VIEW} AS {statement}")


def publish_sales_catalog(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    """Publish order lines, customers, products and the customer report under lasting names.

    Returns one row per name, as a new session finds it: ``object_name``, ``object_type``
    (table or view), ``column_count`` and ``row_count``. Names go into ``database``, or else into
    the session's current one. Publishing again replaces the contents.
    """
    database = database or spark.catalog.currentDatabase()
    tables = load_star(spark, source_dir).all()
    for name in CATALOG_TABLES:
        publish_table(tables[name], name, database)
    publish_report(spark, database)
    reader = spark.newSession()
    reader.catalog.setCurrentDatabase(database)
    found = []
    for name in (*CATALOG_TABLES, REPORT_VIEW):
        kind = "view" if reader.catalog.getTable(name).tableType == "VIEW" else "table"
        rows = reader.table(name)
        found.append((name, kind, len(rows.columns), rows.count()))
    return spark.createDataFrame(found, "object_name string, object_type string, column_count bigint, row_count bigint")


def _lines_at(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in FACT_SALES.fields)}, order_month int").parquet(path)


def _merged(lines: DataFrame) -> DataFrame:
    return lines.groupBy(*LINE_COLUMNS, "order_month").agg(F.min("loaded_at").alias("loaded_at"))


def load_delivery(delivery: DataFrame, path: str) -> None:
    """Add delivered order lines to the table at ``path``, which holds each line once.

    Deliveries of a line are equal in all columns but ``loaded_at``, NULLs included; the table
    keeps the earliest. The outcome is the same for any order and split of the deliveries,
    and one loaded again changes nothing, so a load that failed is simply repeated.

    The table is partitioned by order month. Lines it lacks are appended, and only months in
    which a held line turns out to have arrived earlier are written anew; both appear
    only once they are complete. One load at a time may write to a table.
    """
    spark = delivery.sparkSession
    month = (F.year("order_date") * 100 + F.month("order_date")).cast("int")
    fresh = _merged(delivery.withColumn("order_month", month)).checkpoint()
    if not exists(spark, path):
        fresh.write.partitionBy("order_month").parquet(path)
        return

    def within(months: DataFrame) -> DataFrame:
        """Held lines of some months; there are few months, and reading skips all others."""
        wanted = [r["order_month"] for r in months.select("order_month").distinct().collect()]
        dated = F.col("order_month").isin([m for m in wanted if m is not None])
        return _lines_at(spark, path).where(dated | F.col("order_month").isNull() if None in wanted else dated)

    held = within(fresh).withColumnRenamed("loaded_at", "held_at").withColumn("held", F.lit(True))
    same = reduce(lambda a, b: a & b, [fresh[c].eqNullSafe(held[c]) for c in [*LINE_COLUMNS, "order_month"]])
    compared = fresh.join(held, same, "left").select(*[fresh[c] for c in fresh.columns], "held", "held_at").checkpoint()
    earlier = compared.where("held and loaded_at is not null and (held_at is null or loaded_at < held_at)").drop("held", "held_at")
    if not earlier.isEmpty():
        _merged(within(earlier).unionByName(earlier)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("order_month").parquet(path)
    compared.where("held is null").drop("held", "held_at").write.mode("append").partitionBy("order_month").parquet(path)


def held_lines(spark: SparkSession, path: str) -> DataFrame:
    """The table that :func:`load_delivery` keeps at ``path``."""
    return _lines_at(spark, path).select(*FACT_SALES.fieldNames())


def load_sales_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the delivered order lines of ``source_dir`` into the lasting sales table, and return it."""
    path = table_location(spark, "load_sales_lines", source_dir, "lines")
    load_delivery(load_star(spark, source_dir).sales, path)
    return held_lines(spark, path)
