"""The corpus pipeline on small made-up documents: each stage alone, and all of them over written tables."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, "
          "_copies string, n string, shard string, item_id long, kept string, component_id long")
CLEAN, COPIES, LEAKED, SPAM = range(0, 40), range(100, 110), range(200, 205), range(300, 305)


def _words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(3, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Made-up tables: clean documents, near copies, leaked benchmark items, repetitive text and odd rows."""
    rng = random.Random(3)
    item = _words(rng, 30)
    texts = {i: _words(rng, 120) for i in CLEAN}
    texts |= {i: texts[i - 100] + " end" for i in COPIES}
    texts |= {i: _words(rng, 60) + " " + item.upper() + " " + _words(rng, 60) for i in LEAKED}
    texts |= {i: "buy this thing now and then buy it again " * 30 for i in SPAM}
    texts |= {400: None, 401: "", 402: " \n ", 403: _words(rng, 50_000)}
    rows = [(i, t, "en" if i % 3 else None, "ab"[i % 2] if i % 5 else None, 1, "x", "x", "x", 1, "x", 1)
            for i, t in texts.items()]
    path = str(tmp_path_factory.mktemp("corpus"))
    odd = [rows[0], (None,) * 11, (None, _words(rng, 50), *(None,) * 9)]
    spark.createDataFrame([*rows, *odd], SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1) for i in CLEAN] + [(None, None)], "doc_id long, quality int").write.parquet(
        f"{path}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None), (None, "")], "item_id long, text string").write.parquet(
        f"{path}/benchmark.parquet")
    return path


def _ids(df) -> Counter:
    return Counter(row["doc_id"] for row in df.select("doc_id").collect())


def test_each_filter_removes_only_what_it_is_for(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    good = _ids(corpus_pipeline.keep_good_documents(spark, docs, folder))
    assert set(good) == {*CLEAN, *COPIES, *LEAKED, 403}
    single = _ids(corpus_pipeline.keep_one_of_near_duplicates(spark, docs, folder))
    assert set(single) == {*CLEAN, *LEAKED, SPAM[0], 400, 401, 402, 403} and set(single.values()) == {1}
    free = _ids(corpus_pipeline.drop_benchmark_leaks(spark, docs, folder))
    assert _ids(docs) - free == Counter(LEAKED)


def test_stages_keep_the_columns_and_take_no_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        some, none = stage(spark, docs, folder), stage(spark, docs.limit(0), folder)
        assert sorted(some.columns) == sorted(docs.columns) and none.count() == 0
        if number < len(corpus_pipeline.STAGES) - 1:
            assert some.columns == docs.columns


def test_the_whole_pipeline(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    taken = Counter(row["doc_id"] for row in rows)
    assert set(taken) <= {*CLEAN, 403} and max(taken.values()) <= 2
    assert all(0 <= row["shard"] < corpus_pipeline.SHARDS for row in rows)
    assert len({(row["doc_id"], row["shard"]) for row in rows}) == len(taken)
