"""Distinct tests from stored bitmaps equal a distinct count over the fact, also after an incremental refresh."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import functions as F

from compare import spark_rows
from runlens.plans import coverage, refresh, store
from runlens.sources.load import load_sources


def test_names_get_numbers_without_gaps(spark):
    names = spark.createDataFrame([(n,) for n in ["b", "a", None, "a", "", "ä", *map(str, range(500))]], "test_case string")
    numbers = coverage.number_names(names.repartition(7), after=10).collect()
    assert sorted(row["number"] for row in numbers) == list(range(11, 11 + 504))
    assert len({row["test_case"] for row in numbers}) == 504
    assert coverage.number_names(names.limit(0)).count() == 0


def test_bitmaps_count_any_window_and_follow_an_incremental_refresh(spark, sf_dir, scratch):
    sources = load_sources(spark, sf_dir)
    assert coverage.rolling_coverage(coverage.read_coverage(spark, scratch)).count() == 0
    early = replace(sources, test_runs=sources.test_runs.where("ingest_date < '2025-03-20'"))
    refresh.incremental_refresh(spark, early, scratch)
    first = coverage.index_coverage(spark, scratch)
    refresh.incremental_refresh(spark, sources, scratch)
    second = coverage.index_coverage(spark, scratch)
    assert len(first) == len(second) == 1 and first != second
    assert coverage.index_coverage(spark, scratch) == []
    fact, bitmaps = store.read_fact(spark, scratch, "test").cache(), coverage.read_coverage(spark, scratch).cache()
    last = fact.agg(F.max("exe_date")).first()[0]
    for days, by in ((1, []), (10, ["automation_lob"]), (400, ["automation_lob", "app_platform"]), (400, [])):
        start = last - dt.timedelta(days - 1)
        ran = fact.where(F.col("exe_date").between(start, last) & (F.col("no_of_runs") > 0) & F.col("test_case").isNotNull())
        want = ran.groupBy(*by).agg(F.count_distinct("test_case").alias("tests"))
        got = coverage.distinct_tests(bitmaps, start, last, *by)
        assert sorted(spark_rows(got), key=str) == sorted(spark_rows(want), key=str), (days, by)
