"""Incrementally maintained results over a stream of order lines.

Every ``*_aggregate`` function turns a stream of order lines into a
streaming aggregate; :func:`maintain` runs it and keeps a result table
current.  The ``streaming_*`` job functions wire them to a source folder and
run until all available lines are consumed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.functions import month_start
from salescope.operators import reports, shares, trends
from salescope.operators.joins import lookup
from salescope.operators.measures import sums_from_keys
from salescope.plans.outputs import publish, published, table_location
from salescope.sources import load_star
from salescope.streaming.sources import order_line_stream

REPORT_DATE = dt.date(2025, 1, 15)
#: Dimension keys that are sent whole to every task; a larger dimension is shuffled.
MOST_KEYS = 1_000_000
#: Where a stream remembers what it has seen: on the executors' disks, with a bounded cache in memory.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def _null_long() -> Column:
    return F.lit(None).cast("bigint")


def _null_date() -> Column:
    return F.lit(None).cast("date")


def _branch(df: DataFrame, **cols: Column) -> DataFrame:
    return df.select(*[c.alias(name) for name, c in cols.items()])


def maintain(
    aggregate: DataFrame,
    finish: Callable[[DataFrame], DataFrame],
    result_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    processing_time: str | None = None,
):
    """Start the streaming ``aggregate`` and publish ``finish(aggregate)`` at ``result_path`` each batch.

    Complete output mode hands every batch the whole aggregate, so each
    batch rewrites the result from state alone; a batch replayed after a
    failure rewrites the same rows.  Distinct counts remember every value, so
    the state grows with the lines and is kept on disk, unless the session names
    another state store.  Returns the ``StreamingQuery``.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        publish(finish(batch), result_path)

    writer = (
        aggregate.writeStream.outputMode("complete")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_path)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    conf = aggregate.sparkSession.conf
    unset = [name for name in STATE_ON_DISK if conf.get(name, None) is None]
    try:
        for name in unset:
            conf.set(name, STATE_ON_DISK[name])
        return writer.start()
    finally:
        for name in unset:
            conf.unset(name)


def read_result(spark: SparkSession, aggregate: DataFrame, finish: Callable[[DataFrame], DataFrame], result_path: str) -> DataFrame:
    """The maintained result; before any line arrived, the result of no lines."""
    newest = published(spark, result_path)
    return spark.read.parquet(newest) if newest else finish(spark.createDataFrame([], aggregate.schema))


# ---------------------------------------------------------------- aggregates


def without_near_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each row of an Arrow batch once."""
    for batch in batches:
        yield from pa.Table.from_batches([batch]).group_by(batch.schema.names, use_threads=False).aggregate([]).to_batches()


def seen_once(rows: DataFrame) -> DataFrame:
    """Each distinct row of a stream, when it first comes.

    Spark sends all copies of a row to the task that remembers it. Copies in the same Arrow
    batch are dropped before that, so a value on a third of all lines sends that task one row
    for each batch of some thousand lines.
    """
    return rows.mapInArrow(without_near_repeats, rows.schema).dropDuplicates()


def _values(lines: DataFrame, *kept: str, **columns: str) -> DataFrame:
    """The ``kept`` columns with each named column that is not null: its name as ``of`` and its text as ``value``."""
    values = [F.struct(F.lit(name).alias("of"), F.col(c).cast("string").alias("value")) for name, c in columns.items()]
    return lines.select(*kept, F.inline(F.array(*values))).where(F.col("value").isNotNull())


def _one_of(name: str) -> Column:
    return F.when(F.col("of") == name, F.lit(1).cast("bigint"))


def kpi_aggregate(lines: DataFrame) -> DataFrame:
    """Sums of amount and units plus exact distinct orders and buyers, as one row."""
    g = F.lit(0)
    all_lines = _branch(lines, g=g, sales=F.col("sales_amount"), qty=F.col("quantity"), o=_null_long(), c=_null_long())
    values = seen_once(_values(lines, order="order_number", buyer="customer_key"))
    distinct = _branch(values, g=g, sales=_null_long(), qty=_null_long(), o=_one_of("order"), c=_one_of("buyer"))
    return all_lines.unionByName(distinct).groupBy("g").agg(
        F.sum("sales").alias("total_sales"), F.sum("qty").alias("total_quantity"),
        F.sum("o").alias("orders"), F.sum("c").alias("buyers"),
    )


def finish_kpi(agg: DataFrame) -> DataFrame:
    return agg.select(
        F.col("total_sales").cast("bigint"),
        F.col("total_quantity").cast("bigint"),
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("total_order"),
        F.coalesce("buyers", F.lit(0)).cast("bigint").alias("ordered_customers"),
    )


def monthly_aggregate(lines: DataFrame) -> DataFrame:
    """Per order month: sums of amount and units, exact distinct buyers."""
    dated = lines.filter(F.col("order_date").isNotNull()).withColumn("month", month_start("order_date"))
    all_lines = _branch(dated, month=F.col("month"), sales=F.col("sales_amount"), qty=F.col("quantity"), c=_null_long())
    buyers = _branch(
        seen_once(dated.filter(F.col("customer_key").isNotNull()).select("month", "customer_key")),
        month=F.col("month"), sales=_null_long(), qty=_null_long(), c=F.lit(1).cast("bigint"),
    )
    return all_lines.unionByName(buyers).groupBy("month").agg(
        F.sum("sales").alias("total_sales"), F.sum("qty").alias("total_quantity"), F.sum("c").alias("buyers")
    )


def finish_monthly(agg: DataFrame) -> DataFrame:
    return agg.select(
        F.col("month").alias("order_year"),
        F.col("total_sales").cast("bigint"),
        F.coalesce("buyers", F.lit(0)).cast("bigint").alias("customer_count"),
        F.col("total_quantity").cast("bigint"),
    ).orderBy("order_year")


def monthly_sales_aggregate(lines: DataFrame) -> DataFrame:
    """Per order month: sum of amounts."""
    return (
        lines.filter(F.col("order_date").isNotNull())
        .groupBy(month_start("order_date").alias("date_time"))
        .agg(F.sum("sales_amount").cast("bigint").alias("total_sales"))
    )


def product_sales_aggregate(lines: DataFrame) -> DataFrame:
    """Per fact product key: sum of amounts (undated lines included)."""
    return lines.groupBy("product_key").agg(F.sum("sales_amount").alias("total_sales"))


# ---------------------------------------------------------------- reports


def _matched(lines: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """``lines`` with the key of ``dim`` that they match as ``_matched_key``, without a task for all lines of a key."""
    keys = dim.select(F.col(key).alias("_matched_key"))
    if keys.count() <= MOST_KEYS:
        return lines.join(F.broadcast(keys), lines[key] == keys["_matched_key"], "left")
    return lookup(lines, dim, key, matched_key_as="_matched_key")


def tables_up_to(batch: int) -> list[int]:
    """Batches, newest first, whose tables of values hold all that came up to ``batch``, each value once.

    Batches are numbered from 1. Every second batch takes over the table before its own, every fourth the two
    before, and so on, so there are never more tables to read than ``batch`` has binary digits.
    """
    found = []
    while batch:
        found.append(batch)
        batch &= batch - 1
    return found


def add_to_measures(lines: DataFrame, dim: DataFrame, key: str, distinct_item: str, distinct_as: str, path: str, batch: int) -> DataFrame:
    """Measures per key of ``dim`` after the dated ``lines`` of ``batch``, and one row with a null key for all that match none.

    Two tables are kept for each batch below ``path``: the orders and ``distinct_item`` values of each key, to tell
    which are new, and the measures so far. A batch reads only the tables of those before it, so one that is
    repeated after a failure counts once.
    """
    spark = dim.sparkSession

    def kept(table: str, *batches: int) -> DataFrame:
        return spark.read.parquet(*[published(spark, f"{path}/{table}-{n}") for n in batches])

    same = [key, "of", "value"]
    matched = _matched(trends.dated(lines).select(*dict.fromkeys([key, "order_number", distinct_item, "sales_amount", "quantity", "order_date"])), dim, key)
    values = reports.key_values(matched, key, distinct_item)
    before = tables_up_to(batch - 1)
    if before:
        known = kept("values", *before).where("since is not null").select(*[F.col(c).alias(f"_{c}") for c in same], "since")
        values = values.join(known, reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in same]), "left")
        values = values.select(*same, "sales", "units", "first", "last", F.when(F.col("since").isNull(), batch).alias("since"))
        if taken_over := [n for n in before if n > batch & (batch - 1)]:
            older = kept("values", *taken_over).where("since is not null").select(*same, "since")
            values = values.unionByName(older, allowMissingColumns=True)
    else:
        values = values.withColumn("since", F.lit(batch))
    publish(values, f"{path}/values-{batch}")

    def new(of: str) -> Column:
        return F.count(F.when((F.col("of") == of) & (F.col("since") == batch), F.col("value")))

    measures = kept("values", batch).where((F.col("since") == batch) | F.col("since").isNull()).groupBy(key).agg(
        new("order").alias("total_orders"), F.sum("sales").alias("total_sales"), F.sum("units").alias("total_quantity"),
        new("item").alias(distinct_as), F.min("first").alias("first_date"), F.max("last").alias("last_date"),
    )
    if before:
        sums = [F.sum(c).alias(c) for c in ("total_orders", "total_sales", "total_quantity", distinct_as)]
        measures = measures.unionByName(kept("measures", batch - 1)).groupBy(key).agg(*sums, F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"))
    publish(measures, f"{path}/measures-{batch}")
    return kept("measures", batch)


# ---------------------------------------------------------------- jobs


def _run(spark: SparkSession, job: str, source_dir: str, aggregate: DataFrame, finish, settings: tuple = ()) -> DataFrame:
    """Consume what has arrived and return the result. Runs with other ``settings`` keep a result and progress of their own."""
    own = "-".join(["", *map(str, settings)])
    result_path = table_location(spark, job, source_dir, f"result{own}")
    checkpoint_path = table_location(spark, job, source_dir, f"progress{own}")
    query = maintain(aggregate, finish, result_path, checkpoint_path)
    query.awaitTermination()
    return read_result(spark, aggregate, finish, result_path)


def _run_report(
    spark: SparkSession, job: str, source_dir: str, lines: DataFrame, dim: DataFrame, key: str, distinct_item: str, distinct_as: str, finish, settings: tuple
) -> DataFrame:
    """Consume what has arrived, batch by batch, and return the report that ``finish`` makes of the measures."""
    own = "-".join(["", *map(str, settings)])
    result_path, kept_path, checkpoint_path = (table_location(spark, job, source_dir, f"{table}{own}") for table in ("result", "kept", "batches"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        publish(finish(add_to_measures(batch, dim, key, distinct_item, distinct_as, kept_path, batch_id + 1)), result_path)

    lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_path).trigger(availableNow=True).start().awaitTermination()
    none = f"{key} long, total_orders long, total_sales long, total_quantity long, {distinct_as} long, first_date date, last_date date"
    return read_result(spark, spark.createDataFrame([], none), finish, result_path)


def _lines(spark: SparkSession, source_dir: str, source: str | None, max_files_per_trigger: int | None) -> DataFrame:
    path = source or f"{source_dir.rstrip('/')}/fact_sales.parquet"
    return order_line_stream(spark, path, max_files_per_trigger)


def streaming_kpi_totals(spark: SparkSession, source_dir: str, source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Headline sales, units, distinct orders and distinct buyers, kept current."""
    agg = kpi_aggregate(_lines(spark, source_dir, source, max_files_per_trigger))
    return _run(spark, "streaming_kpi_totals", source or source_dir, agg, finish_kpi)


def streaming_monthly_sales(spark: SparkSession, source_dir: str, source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Monthly sales, distinct buyers and units, kept current; late lines update their month."""
    agg = monthly_aggregate(_lines(spark, source_dir, source, max_files_per_trigger))
    return _run(spark, "streaming_monthly_sales", source or source_dir, agg, finish_monthly)


def streaming_running_sales(spark: SparkSession, source_dir: str, source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Monthly sales and all-time running total, kept current."""
    agg = monthly_sales_aggregate(_lines(spark, source_dir, source, max_files_per_trigger))
    return _run(spark, "streaming_running_sales", source or source_dir, agg, trends.running_sales_from_months)


def streaming_category_share(spark: SparkSession, source_dir: str, source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Sales, grand total and percent share per product category, kept current.

    The stream keeps one sum per fact product key; each batch maps those to
    categories with the static catalogue, so no line-level join runs in the
    stream.
    """
    products = load_star(spark, source_dir).products
    agg = product_sales_aggregate(_lines(spark, source_dir, source, max_files_per_trigger))

    def finish(per_key: DataFrame) -> DataFrame:
        grouped = sums_from_keys(per_key, products, "product_key", ["category"], ["total_sales"])
        return shares.with_share(grouped).select("category", "total_sales", "over_sales", "percentage_sales")

    return _run(spark, "streaming_category_share", source or source_dir, agg, finish)


def streaming_customer_report(
    spark: SparkSession, source_dir: str, source: str | None = None, max_files_per_trigger: int | None = None,
    as_of: dt.date = REPORT_DATE, vip_sales: int = 5000, min_months: int = 12,
) -> DataFrame:
    """The per-customer report, kept current as lines arrive."""
    customers = load_star(spark, source_dir).customers
    lines = _lines(spark, source_dir, source, max_files_per_trigger)

    def finish(measures: DataFrame) -> DataFrame:
        return reports.finish_customer_report(measures, customers, as_of, vip_sales, min_months)

    settings = (as_of, vip_sales, min_months)
    return _run_report(spark, "streaming_customer_report", source or source_dir, lines, customers, "customer_key", "product_key", "total_products", finish, settings)


def streaming_product_report(
    spark: SparkSession, source_dir: str, source: str | None = None, max_files_per_trigger: int | None = None,
    as_of: dt.date = REPORT_DATE, mid: int = 10000, high: int = 50000,
) -> DataFrame:
    """The per-product report, kept current as lines arrive."""
    products = load_star(spark, source_dir).products
    lines = _lines(spark, source_dir, source, max_files_per_trigger)

    def finish(measures: DataFrame) -> DataFrame:
        return reports.finish_product_report(measures, products, as_of, mid, high)

    return _run_report(spark, "streaming_product_report", source or source_dir, lines, products, "product_key", "customer_key", "total_customers", finish, (as_of, mid, high))
