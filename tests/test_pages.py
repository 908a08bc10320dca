"""Stored pages follow the order of the report, and a page reads only the ranges that hold it."""

from __future__ import annotations

from pyspark.sql import functions as F

from runlens.plans import pages


def test_any_page_equals_the_sorted_report(spark, scratch):
    report = spark.range(997).select((F.col("id") % 7).alias("group"), F.when(F.col("id") > 3, F.col("id")).alias("id"))
    order = [F.col("group").desc(), F.col("id").asc_nulls_first()]
    pages.store_pages(report, order, f"{scratch}/report", n_ranges=6)
    want = [tuple(row) for row in report.orderBy(*order).collect()]
    assert pages.count_rows(spark, f"{scratch}/report") == 997
    for page_no, per_page in ((1, 10), (50, 10), (100, 10), (101, 10), (2, 400), (1, 2000)):
        got = pages.read_page(spark, f"{scratch}/report", report.schema, page_no, per_page).orderBy("row_no")
        first = (page_no - 1) * per_page
        assert [tuple(row) for row in got.collect()] == [
            (*row, first + i + 1) for i, row in enumerate(want[first : first + per_page])]
    plan = pages.read_page(spark, f"{scratch}/report", report.schema, 50, 10)._jdf.queryExecution().toString()
    assert "_range" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_an_empty_report_has_empty_pages(spark, scratch):
    report = spark.range(0)
    pages.store_pages(report, [F.col("id")], f"{scratch}/none")
    assert pages.read_page(spark, f"{scratch}/none", report.schema, 1, 10).count() == 0
