"""Removing sentences and lines that already stand in an earlier document."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.functions.lineage import checkpointed

SHORTEST_SENTENCE = 8
"""Sentences of fewer words repeat by chance within a line; they only go together with their neighbours."""
LINE = re.compile(r"[^\s](?:[^\n]*[^\s])?")
SENTENCE = re.compile(r"[^\s].*?(?:[.!?](?=\s)|\Z)", re.DOTALL)

Unit = tuple[int, int, bytes | None]
"""Start and end in the text, and a digest if copies of the unit are looked for."""


def _digest(unit: str, shortest: int) -> bytes | None:
    """Names a unit without regard to case and the amount of white space; None for one of fewer words."""
    words = unit.lower().split()
    return xxhash.xxh3_128_digest(" ".join(words).encode("utf-8", "surrogatepass")) if len(words) >= shortest else None


def text_lines(text: str, shortest_line: int = 1) -> list[tuple[Unit, list[Unit]]]:
    """Each line that isn't blank, with its sentences if it has several."""
    lines = []
    for line in LINE.finditer(text):
        at = line.start()
        sentences = [(at + found.start(), at + found.end(), _digest(found[0], SHORTEST_SENTENCE)) for found in SENTENCE.finditer(line[0])]
        lines.append(((at, line.end(), _digest(line[0], shortest_line)), sentences if len(sentences) > 1 else []))
    return lines


def repeated_runs(lines: list[tuple[Unit, list[Unit]]], repeated: set[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans of the ``repeated`` units; short sentences between two of them belong to the span."""
    runs: list[tuple[int, int]] = []
    joined = False
    for line, sentences in lines:
        for start, end, digest in [line] if line[:2] in repeated or not sentences else sentences:
            if (start, end) in repeated:
                if joined:
                    runs[-1] = (runs[-1][0], end)
                else:
                    runs.append((start, end))
                joined = True
            elif digest is not None or not sentences:
                joined = False
    return runs


def remove_repeated_lines(
    docs: DataFrame, shortest_line: int = 1, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``docs`` without the lines and sentences that stand in an earlier place: one row per row of ``docs``.

    Lines of ``shortest_line`` words or more count, by default all of them, so
    menus and footers go too.  Within a line that is new as a whole, sentences
    of ``SHORTEST_SENTENCE`` words or more are looked for.

    Returns the key, ``text`` (what is left), ``n_bytes`` (of the input),
    ``n_removed`` (bytes), ``n_spans`` and ``removed``, the removed spans as
    character offsets into the input text.  Places rank by key, then by offset,
    so the first copy stays.  Rows that repeat a key are one place, and keep or
    lose the same units.  Rows without a key rank last and are told apart by
    their text.  A null text has no units and stays null.  Texts of any length
    are read whole; a task holds the units of one text at a time.

    Units meet their digest's first place through a minimum that is combined
    before the shuffle, so a line that every document has is one small group.
    """
    place = F.struct(F.col(key).isNull().alias("unnamed"), F.col(key).alias("key"),
                     F.when(F.col(key).isNull(), F.md5(F.col(text).cast("binary"))).alias("content"))
    rows = docs.select(place.alias("place"), F.col(text).cast("string").alias("text"))
    place_type = rows.schema["place"].dataType.simpleString()

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, starts, ends, names = [], [], [], []
            for i, value in enumerate(batch.column(1)):
                for line, sentences in text_lines(value.as_py() or "", shortest_line):
                    for start, end, digest in (line, *sentences):
                        if digest is not None:
                            at.append(i)
                            starts.append(start)
                            ends.append(end)
                            names.append(digest)
            yield pa.record_batch(
                [batch.column(0).take(pa.array(at, pa.int64())), pa.array(starts, pa.int32()), pa.array(ends, pa.int32()),
                 pa.array(names, pa.binary())], names=["place", "start", "end", "digest"])

    units = checkpointed(rows.mapInArrow(digests, f"place {place_type}, start int, end int, digest binary"))
    first = units.groupBy("digest").agg(
        F.min(F.struct("place", "start")).alias("first"), F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    later = (
        units.join(first.select("digest", "first"), "digest")
        .where(F.struct("place", "start") > F.col("first"))
        .groupBy("place").agg(F.collect_set(F.struct("start", "end")).alias("units"))
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, sizes, removed, spans = [], [], [], []
            for value, units in zip(batch.column(1), batch.column(2)):
                whole = value.as_py()
                repeated = {(unit["start"], unit["end"]) for unit in units.as_py() or ()}
                runs = repeated_runs(text_lines(whole, shortest_line), repeated) if repeated and whole else []
                ends = [0, *(end for _, end in runs)]
                left = whole and "".join(whole[a:b] for a, b in zip(ends, [*(start for start, _ in runs), len(whole)]))
                sizes.append(len((whole or "").encode("utf-8", "surrogatepass")))
                removed.append(sizes[-1] - len((left or "").encode("utf-8", "surrogatepass")))
                texts.append(left)
                spans.append([{"start": start, "end": end} for start, end in runs])
            span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
            yield pa.record_batch(
                [batch.column(0), pa.array(texts, pa.string()), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(spans, pa.list_(span))], names=["place", "text", "n_bytes", "n_removed", "removed"])

    return (
        rows.join(later, "place", "left")
        .mapInArrow(cut, f"place {place_type}, text string, n_bytes long, n_removed long, "
                         "removed array<struct<start int, end int>>")
        .select(F.col("place.key").alias(key), F.col("text").alias(text), "n_bytes", "n_removed",
                F.size("removed").cast("long").alias("n_spans"), "removed")
    )
