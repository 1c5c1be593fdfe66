"""Published outputs: CSV round trip, quarantine tables, audit runs, the view and the batch."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from salescope.plans import batch, jobs
from salescope.plans.outputs import set_aside, table_location
from salescope.sources.csv_io import export_csv, load_csv
from salescope.sources.tables import read_table
from tests.conftest import as_bag, data_dir


def test_csv_round_trip_keeps_spaces_and_nulls(spark, scratch_dir):
    df = spark.createDataFrame(
        [(1, " lead", "trail ", None, 1.5), (2, "a,b", "x", "x", None), (3, 'q"uote', "  ", None, 2.0)],
        "k bigint, a string, b string, c string, d double",
    )
    path = os.path.join(scratch_dir, "out")
    export_csv(df.coalesce(1), path)
    assert as_bag(load_csv(spark, path, df.schema).collect()) == as_bag(df.collect())
    with open(glob.glob(os.path.join(path, "*.csv"))[0], newline="", encoding="utf-8") as fh:
        lines = fh.read().splitlines()
    assert lines[0] == "k,a,b,c,d"
    assert "1, lead,trail ,,1.5" in lines


def test_csv_writes_null_as_an_empty_field_and_empty_text_quoted(spark, scratch_dir):
    df = spark.createDataFrame([(1, None, "")], "k bigint, a string, b string")
    path = os.path.join(scratch_dir, "out")
    export_csv(df.coalesce(1), path)
    with open(glob.glob(os.path.join(path, "*.csv"))[0], newline="", encoding="utf-8") as fh:
        assert fh.read().splitlines() == ["k,a,b", '1,,""']


def test_product_report_export_reads_back_the_report(spark):
    folder = data_dir("sf0.001")
    exported = jobs.product_report_export(spark, folder)
    assert as_bag(exported.collect()) == as_bag(jobs._product_report(spark, folder).collect())


def test_orphans_and_clean_lines_partition_the_fact_table(spark):
    folder = data_dir("odd")
    orphans = jobs.orphan_sales_lines(spark, folder)
    clean = jobs.clean_sales_lines(spark, folder)
    sales = read_table(spark, folder, "fact_sales")
    assert orphans.count() + clean.count() == sales.count()
    assert orphans.filter(~F.col("unknown_product") & ~F.col("unknown_customer")).count() == 0
    assert as_bag(orphans.drop("unknown_product", "unknown_customer").unionByName(clean).collect()) == as_bag(sales.collect())


def test_catalog_load_writes_products_and_quarantine(spark):
    folder = data_dir("sf0.01")
    products = jobs.load_product_catalog(spark, folder)
    quarantine = jobs.catalog_quarantine(spark, folder)
    assert products.select("product_key").distinct().count() == products.count()
    assert quarantine.columns == ["file_name", "line_number", "line"]
    assert quarantine.count() > 0


def test_each_audit_run_is_kept(spark):
    folder = data_dir("sf0.001")
    first = jobs.sales_quality_audit(spark, folder).collect()
    second = jobs.sales_quality_audit(spark, folder).collect()
    assert as_bag(first) == as_bag(second) and len(first) == 11
    runs = spark.read.parquet(table_location(spark, "sales_quality_audit", folder, "audit")).select("run_id").distinct().count()
    assert runs >= 2


def test_report_view_is_published(spark):
    folder = data_dir("sf0.001")
    jobs.customer_report_view(spark, folder, view_name="report_view_test")
    assert spark.catalog.tableExists("report_view_test")
    assert spark.table("report_view_test").count() == jobs.customer_report_view(spark, folder).count()


def test_analytics_batch_writes_every_query(spark):
    folder = data_dir("sf0.001")
    chosen = {k: batch.BATCH_QUERIES[k] for k in ("total_sales", "sales_by_month", "customer_report")}
    summary = {r["query_name"]: r for r in batch.analytics_batch(spark, folder, chosen).collect()}
    assert set(summary) == set(chosen)
    assert summary["sales_by_month"]["row_count"] == jobs.sales_by_month(spark, folder).count()
    assert os.path.isdir(summary["total_sales"]["output_path"])


def test_batch_queries_that_follow_from_results_equal_their_own_jobs(spark):
    folder = data_dir("odd")
    names = {n for name, (needed, _) in batch.FROM_RESULTS.items() for n in (name, *needed)}
    summary = {r["query_name"]: r for r in batch.analytics_batch(spark, folder, {n: batch.BATCH_QUERIES[n] for n in names}).collect()}
    for name in batch.FROM_RESULTS:
        assert as_bag(spark.read.parquet(summary[name]["output_path"]).collect()) == as_bag(batch.BATCH_QUERIES[name](spark, folder).collect()), name
    alone = batch.analytics_batch(spark, folder, {"running_sales": batch.BATCH_QUERIES["running_sales"]}).first()
    assert alone["row_count"] == summary["running_sales"]["row_count"]


def test_a_table_set_aside_is_read_back_and_only_its_own_folder_is_deleted(spark):
    table = spark.range(10).selectExpr("id", "if(id > 4, null, cast(id as string)) as name")
    first, delete_first = set_aside(table)
    second, _ = set_aside(table)
    folder = os.path.dirname(first.inputFiles()[0].removeprefix("file://"))
    assert as_bag(first.collect()) == as_bag(table.collect())
    delete_first()
    assert not os.path.exists(folder)
    assert as_bag(second.collect()) == as_bag(table.collect())
