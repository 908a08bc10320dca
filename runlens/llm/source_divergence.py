"""How far the sources of a language differ in their words, and which words set a source apart."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import IllegalArgumentException
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlens.functions.lineage import checkpointed

AS_LETTERS = bytes(byte if byte > 127 else ord(chr(byte).lower()) if chr(byte).isalpha() else 32 for byte in range(256))
"""For each byte of a text: A-Z in lower case, and a space for ASCII characters that aren't letters."""
PART_BYTES = 2**23
"""Bytes of text whose terms are counted together in memory."""
LARGEST_VOCABULARY = 2**31 - 1


def share(count: Column | str, total: Column | str, vocabulary: Column | str) -> Column:
    """A term's smoothed share of a group's words in billionths, from 1, with exact whole numbers."""
    count, total, vocabulary = (c if isinstance(c, Column) else F.col(c) for c in (count, total, vocabulary))
    parts = F.lit(1_000_000_000).cast("decimal(10,0)") * (count + 2).cast("decimal(20,0)")
    return F.when(vocabulary > 0, F.call_function("div", parts, (total + 2 * vocabulary).cast("decimal(20,0)")) + 1)


def distance(p: str, q: str) -> Column:
    """What a term with shares ``p`` and ``q`` adds to the triangular discrimination of two groups."""
    return F.call_function("div", (F.col(p) - F.col(q)) * (F.col(p) - F.col(q)), F.col(p) + F.col(q))


def _terms_in_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, pa.Array]]:
    """Parts of the rows, each with the row and the word number of every term in them, and the words.

    Parts keep a task's memory small, however many texts a batch holds.  Text
    that begins or ends between terms gives an empty term there.
    """
    for batch in batches:
        text = batch.column("text")
        valid, offsets, letters = text.buffers()
        letters = pa.py_buffer((letters.to_pybytes() if letters else b"").translate(AS_LETTERS))
        text = pa.Array.from_buffers(text.type, len(text), [valid, offsets, letters], offset=text.offset)
        size = max(1, PART_BYTES * len(text) // max(1, letters.size))
        for start in range(0, len(text), size):
            terms = pc.ascii_split_whitespace(text.slice(start, size))
            coded = pc.list_flatten(terms).dictionary_encode()
            yield batch.slice(start, size), pc.list_parent_indices(terms).to_numpy(), coded.indices.to_numpy(), coded.dictionary


def _distinct(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct numbers in order and how often each comes; with counts, numpy sorts, which is far faster than its hashing."""
    return np.unique(numbers, return_counts=True)


def _marked(words: pa.Array, word: np.ndarray, langs: pa.Array, lang: np.ndarray) -> pa.Array:
    """Words, each followed by a zero character and its language in hexadecimal digits."""
    marks = pa.array(["\0" + name.encode().hex() for name in langs.to_pylist()], words.type)
    return pc.binary_join_element_wise(words.take(pa.array(word)), marks.take(pa.array(lang)), pa.scalar("", words.type))


def _documents_with_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(term, documents)``: in how many documents of its language a part of the texts has each marked term."""
    for rows, row, word, words in _terms_in_parts(batches):
        lang = rows.column("lang").dictionary_encode()
        once, _ = _distinct(row * np.int64(len(words)) + word)
        row, word = np.divmod(once, len(words))
        found, documents = _distinct(lang.indices.to_numpy()[row] * np.int64(len(words)) + word)
        of_lang, word = np.divmod(found, len(words))
        yield pa.record_batch([_marked(words, word, lang.dictionary, of_lang), pa.array(documents, pa.int64())], names=["term", "documents"])


def _terms_by_count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(source, times, terms)``: the terms that a source has equally often in a part of the texts, each once."""
    for rows, row, word, words in _terms_in_parts(batches):
        lang, source = rows.column("lang").dictionary_encode(), rows.column("source").dictionary_encode()
        group = source.indices.to_numpy() * np.int64(len(lang.dictionary)) + lang.indices.to_numpy()
        found, times = _distinct(group[row] * len(words) + word)
        group, word = np.divmod(found, len(words))
        of_source, of_lang = np.divmod(group, len(lang.dictionary))
        order = np.lexsort((times, of_source))
        of_source, times = of_source[order], times[order]
        starts = np.flatnonzero(np.diff(of_source, prepend=-1) | np.diff(times, prepend=-1))
        terms = _marked(words, word[order], lang.dictionary, of_lang[order])
        lists = pa.ListArray.from_arrays(pa.array([*starts, len(terms)], pa.int32()), terms)
        yield pa.record_batch(
            [source.dictionary.take(pa.array(of_source[starts])), pa.array(times[starts], pa.int64()), lists], names=["source", "times", "terms"])


def term_counts(docs: DataFrame, min_docs: int) -> DataFrame:
    """``(lang, source, term, count)`` of the terms that ``min_docs`` documents of their language have.

    The counts are sums of sparse count vectors.  One vectoriser serves all
    languages, as each term carries its language.  It meets only terms with
    enough documents when it learns its vocabulary, as most terms are rare, and
    then each term once for all equal counts, not at each place in the texts.
    """
    texts = docs.select("lang", "source", "text")
    common = (
        texts.mapInArrow(_documents_with_terms, "term string, documents long")
        .groupBy("term").agg(F.sum("documents").alias("documents")).where(F.col("documents") >= min_docs))
    vectoriser = CountVectorizer(inputCol="terms", outputCol="vector", vocabSize=LARGEST_VOCABULARY)
    try:
        model = vectoriser.fit(common.select(F.array("term").alias("terms")))
    except IllegalArgumentException as error:
        if "vocabulary size" not in str(error):
            raise
        return docs.sparkSession.createDataFrame([], "lang string, source string, term string, count long")
    vocabulary = docs.sparkSession.createDataFrame(
        pd.DataFrame({"index": range(len(model.vocabulary)), "term": model.vocabulary}), "index int, term string")
    counted = texts.mapInArrow(_terms_by_count, "source string, times long, terms array<string>")
    word, lang = F.substring_index("term", "\0", 1), F.decode(F.unhex(F.substring_index("term", "\0", -1)), "UTF-8")
    return (
        model.transform(counted).select("source", "times", F.explode(F.unwrap_udt("vector")["indices"]).alias("index"))
        .groupBy("index", "source").agg(F.sum("times").alias("count"))
        .join(vocabulary, "index").select(lang.alias("lang"), "source", word.alias("term"), "count")
        .where(F.col("term") != "")
    )


def _pair_values(groups: DataFrame, terms: DataFrame) -> DataFrame:
    """``(lang, source, other, value)`` for each two sources of a language, by the order of their names.

    A term that a source lacks has the same share ``none`` for all such terms.
    So the sum starts as if both sources lacked all terms.  Then terms of one
    side are corrected, many at a time as equal shares count together, and
    last the terms that both have.
    """
    left = groups.select("lang", "vocabulary", "source", F.col("none").alias("p0"))
    right = groups.select("lang", F.col("source").alias("other"), F.col("none").alias("q0"))
    pairs = left.join(right, "lang").where(F.col("source") < F.col("other"))
    neither = distance("p0", "q0")
    alike = terms.groupBy("lang", "source", "p").agg(F.count(F.lit(1)).alias("n"))
    one_side = [
        alike.select("lang", F.col("source").alias(side), F.col("p").alias("own"), "n")
        .join(pairs, ["lang", side])
        .select("lang", "source", "other", (F.col("n") * (distance("own", lacks) - neither)).alias("value"))
        for side, lacks in (("source", "q0"), ("other", "p0"))]
    mine = terms.select("lang", "term", "source", "p", F.col("none").alias("p0"))
    theirs = terms.select("lang", "term", F.col("source").alias("other"), F.col("p").alias("q"), F.col("none").alias("q0"))
    both_sides = mine.join(theirs, ["lang", "term"]).where(F.col("source") < F.col("other")).select(
        "lang", "source", "other", (distance("p", "q") - distance("p", "q0") - distance("p0", "q") + neither).alias("value"))
    parts = pairs.select("lang", "source", "other", F.coalesce(F.col("vocabulary") * neither, F.lit(0)).alias("value"))
    for part in (*one_side, both_sides):
        parts = parts.unionByName(part)
    return parts.groupBy("lang", "source", "other").agg(F.sum("value").alias("value"))


def audit_sources(
    docs: DataFrame, min_docs: int = 10, top_terms: int = 10, text: str = "text", lang: str = "lang", source: str = "source"
) -> DataFrame:
    """``(lang, source, part, item, value, rank)``: each source of each language against the others.

    Part ``pair`` ranks the other sources of the language by how much their
    words differ, part ``term`` the ``top_terms`` terms that a source uses more
    than its language does.  Terms are runs of letters (A-Z in lower case) and
    count if ``min_docs`` documents of the language have them.  All arithmetic
    is exact, so equal inputs give equal ranks; ties go by name.

    Null texts, languages and sources count as empty ones, repeated rows
    count each time, texts are read whole, and an empty table gives no rows.
    The driver holds the vocabulary: the terms with ``min_docs`` documents,
    not all words.
    """
    rows = docs.select(*[F.coalesce(F.col(column).cast("string"), F.lit("")).alias(name)
                         for column, name in ((lang, "lang"), (source, "source"), (text, "text"))])
    counts = checkpointed(term_counts(rows, min_docs))
    in_lang = counts.groupBy("lang", "term").agg(F.sum("count").alias("count"))
    langs = in_lang.groupBy("lang").agg(F.sum("count").alias("lang_total"), F.count(F.lit(1)).alias("vocabulary"))
    totals = counts.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    groups = checkpointed(
        rows.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
        .fillna(0, ["total", "vocabulary", "lang_total"])
        .withColumn("none", share(F.lit(0), "total", "vocabulary")))
    terms = checkpointed(counts.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", share("count", "total", "vocabulary").alias("p"), "none"))
    pairs = _pair_values(groups, terms)
    both_ways = pairs.union(pairs.select("lang", "other", "source", "value"))
    usual = in_lang.join(langs, "lang").select("lang", "term", share("count", "lang_total", "vocabulary").alias("q"))
    typical = terms.join(usual, ["lang", "term"]).where(F.col("p") > F.col("q")).select(
        "lang", "source", F.col("term").alias("item"), distance("p", "q").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    others = both_ways.toDF("lang", "source", "item", "value").withColumn("rank", rank)
    apart = typical.withColumn("rank", rank).where(F.col("rank") <= top_terms)
    return others.withColumn("part", F.lit("pair")).unionByName(apart.withColumn("part", F.lit("term"))).select(
        "lang", "source", "part", "item", "value", "rank")
