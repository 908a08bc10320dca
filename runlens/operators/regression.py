"""A short list of tests that together catch every known product bug."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runlens.functions.lineage import checkpointed


def caught_bugs(test_fact: DataFrame) -> DataFrame:
    """``(test_case, issue_key)`` of the product bugs that failed runs of a test carry."""
    return test_fact.where(
        (F.col("bug_type") == "Product Bugs") & (F.col("result") == "FAILED")
        & F.col("test_case").isNotNull() & F.col("issue_key").isNotNull()
    ).select("test_case", "issue_key").distinct()


def regression_suite(caught: DataFrame) -> DataFrame:
    """Tests in the order in which each adds most bugs that the ones before it miss, ties by name, until all are caught.

    A test that beats every other test of each bug it still adds keeps its
    place whatever is chosen elsewhere.  Each round takes all such tests at
    once, so the number of rounds depends on how bugs overlap, not on the
    length of the list.  What a test adds only shrinks, so the list is in the
    order of ``new_bugs`` and, among equals, of names.
    """
    caught = checkpointed(caught.select("test_case", "issue_key").distinct())
    open_bugs, chosen = caught, None
    while not open_bugs.isEmpty():
        adds = open_bugs.groupBy("test_case").agg(F.count(F.lit(1)).alias("new_bugs"))
        ranked = open_bugs.join(adds, "test_case")
        best = ranked.groupBy("issue_key").agg(F.min(F.struct(-F.col("new_bugs"), "test_case"))["test_case"].alias("best"))
        taken = checkpointed(
            ranked.join(best, "issue_key").groupBy("test_case", "new_bugs")
            .agg(F.bool_and(F.col("best") == F.col("test_case")).alias("wins")).where("wins").select("test_case", "new_bugs"))
        chosen = taken if chosen is None else chosen.unionByName(taken)
        now_caught = open_bugs.join(taken, "test_case", "left_semi").select("issue_key").distinct()
        open_bugs = checkpointed(open_bugs.join(now_caught, "issue_key", "left_anti"))
    if chosen is None:
        chosen = caught.select("test_case", F.lit(0).cast("long").alias("new_bugs"))
    larger = Window.orderBy(F.desc("new_bugs")).rowsBetween(Window.unboundedPreceding, -1)
    levels = chosen.groupBy("new_bugs").agg(F.count(F.lit(1)).alias("n")).select(
        "new_bugs", F.coalesce(F.sum("n").over(larger), F.lit(0)).alias("tests_before"),
        F.coalesce(F.sum(F.col("n") * F.col("new_bugs")).over(larger), F.lit(0)).alias("bugs_before"))
    place = F.row_number().over(Window.partitionBy("new_bugs").orderBy("test_case"))
    totals = caught.groupBy("test_case").agg(F.count(F.lit(1)).alias("all_bugs"))
    return (
        chosen.withColumn("place", place).join(levels, "new_bugs").join(totals, "test_case")
        .select((F.col("tests_before") + F.col("place")).cast("int").alias("pos"), "test_case", "new_bugs", "all_bugs",
                (F.col("bugs_before") + F.col("place") * F.col("new_bugs")).alias("caught_so_far"))
    )
