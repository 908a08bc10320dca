"""From raw documents to training shards: quality, near-duplicates, benchmark leaks, source weights, shards.

Each stage takes what the stage before it kept.  ``run`` writes every stage's
result to the shared checkpoint folder, so a lost executor or a later stage
never repeats the stages before it.

Columns that the stages do not know pass through, but for ``shard``, which the
last stage sets.  Documents without an id are left out, as nothing could name
them later; those with a null, empty or blank text fail the quality rules.
Rows that repeat an id are one document: the near-duplicate stage keeps one.
No documents in give no documents out.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.functions.lineage import shared_checkpoint_dir
from runlens.llm.decontamination import SHORTEST_EDITED, find_leaks
from runlens.llm.mixing import mix_sources
from runlens.llm.near_duplicates import group_near_duplicates
from runlens.llm.quality import judge_quality
from runlens.llm.sharding import assign_shards

SHARDS = 24


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep; ``labels`` calibrates the rules."""
    verdicts = judge_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _with_ids(docs, verdicts.where("kept"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, that with the smallest id."""
    groups = group_near_duplicates(docs, percent=80)
    return _with_ids(docs, groups.where("kept")).dropDuplicates(["doc_id"])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item; items that are too short to tell from honest text don't count."""
    leaks = find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).where(F.col("n_characters") >= SHORTEST_EDITED)
    return docs.join(leaks.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as their source's target weight asks for, at most twice."""
    copies = mix_sources(docs).groupBy("doc_id").agg(F.max("copies").cast("int").alias("n")).where("n > 0")
    each = copies.select("doc_id", F.explode(F.sequence(F.lit(1), "n"))).select("doc_id")
    return docs.join(each, "doc_id").select(docs.columns)


def shard_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their training shard."""
    return assign_shards(docs, [1.0] * SHARDS)


def _with_ids(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    return docs.join(wanted.select("doc_id"), "doc_id", "left_semi").select(docs.columns)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source weights", mix_to_target_weights),
    ("sharding", shard_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``: the documents to train on, each with its shard."""
    folder = f"{shared_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
