"""Runnable corpus jobs: each takes a Spark session and the folder holding the source tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from runlens.llm.decontamination import find_leaks
from runlens.llm.licenses import scan_licenses
from runlens.llm.main_text import extract_main_text
from runlens.llm.mixing import mix_sources
from runlens.llm.near_duplicates import group_near_duplicates
from runlens.llm.quality import judge_quality
from runlens.llm.repeated_lines import remove_repeated_lines
from runlens.llm.repeated_spans import remove_repeated_spans
from runlens.llm.sharding import shard_manifest
from runlens.llm.source_divergence import audit_sources
from runlens.llm.token_alignment import align_tokens
from runlens.llm.token_counts import count_tokens

N_SHARDS = 24
TOKENIZER_FILE = "piece_bpe_32k.model"
BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def token_counts(spark: SparkSession, source_dir: str, model_path: str | None = None) -> DataFrame:
    """Tokens of every document, to budget training runs and find documents over the context length."""
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return count_tokens(_table(spark, source_dir, "documents"), model_path)


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each document is taken so that sources meet their target weights, none beyond two epochs."""
    return mix_sources(_table(spark, source_dir, "documents")).drop("source", "copies")


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """The shard and slot of every document among 24 equal shards, stable when a shard is added."""
    return shard_manifest(_table(spark, source_dir, "documents"), [1.0] * N_SHARDS)


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    return judge_quality(_table(spark, source_dir, "documents"), _table(spark, source_dir, "labels"))


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate group of every document and which document of each group to keep."""
    return group_near_duplicates(_table(spark, source_dir, "documents"))


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the sentences and lines that an earlier document already has."""
    return remove_repeated_lines(_table(spark, source_dir, "documents"))


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark items found in documents, to keep test data out of the training data."""
    return find_leaks(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


def license_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence phrases and notices in every document, to tell what may be used."""
    return scan_licenses(_table(spark, source_dir, "documents"))


def documents_without_copied_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without strings of 50 bytes that an earlier document has."""
    return remove_repeated_spans(_table(spark, source_dir, "documents")).drop("kept")


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The article of every web page, to make documents of it."""
    return extract_main_text(_table(spark, source_dir, "pages"))


def token_alignment(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two models match in every document, to carry weights or labels from one to the other."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return align_tokens(_table(spark, source_dir, "documents"),
                        os.path.join(folder, BYTE_TOKENIZER_FILE), os.path.join(folder, TOKENIZER_FILE))


def source_divergence(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, to find odd or redundant ones."""
    return audit_sources(_table(spark, source_dir, "documents"))
