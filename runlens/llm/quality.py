"""Quality rules whose thresholds provably reject few good documents."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.functions.lineage import checkpointed

SYMBOLS = b"#*$%&|<>"
SPACES = " \t\n\x0b\x0c\r"
WINDOW = 8
"""Words in a repeated window."""
CUTOFFS = 100
"""The score from 0 to 1 is judged in so many steps."""

FEATURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, score double"


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words covered by runs of ``window`` words that stand in the text twice or more, the first included."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    runs = np.zeros(n, np.uint64)
    for i in range(window):
        runs = (runs ^ (runs >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + n]
    order = np.argsort(runs, kind="stable")
    same = runs[order][1:] == runs[order][:-1]
    if not same.any():
        return 0
    starts = np.zeros(len(words) + 1, np.int64)
    again = np.union1d(order[1:][same], order[:-1][same])
    np.add.at(starts, again, 1)
    np.add.at(starts, again + window, -1)
    return int((np.cumsum(starts)[:-1] > 0).sum())


def text_features(text: str | None) -> tuple[int, int, int, int, int, float]:
    """The values named in ``FEATURES`` for one text.

    The score is the largest of four shares: symbols per word, words in repeated
    runs, repeated lines beyond the first, and capital letters among all
    characters of words, the last counted from one half up.
    """
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    if not words:
        return 0, 0, 0, 0, 0, 0.0
    chars = len(text) - sum(map(text.count, SPACES))
    symbols = len(raw) - len(raw.translate(None, SYMBOLS))
    lines = [line for line in raw.split(b"\n") if line.strip()]
    repeated_lines = len(lines) - len(set(lines))
    repeated = repeated_words(words)
    capitals = len(raw) - len(raw.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    score = max(symbols / len(words), repeated / len(words), (repeated_lines - 1) / len(lines), 2 * capitals / chars - 1, 0.0)
    return len(words), chars, symbols, repeated_lines, repeated, min(1.0, score)


def binomial_tail(k: int, n: int, p: float) -> float:
    """P(X <= k) for X ~ Binomial(n, p), summed from its largest term down to rounding error."""
    if k >= n:
        return 1.0
    log_term = (math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
                + k * math.log(p) + (n - k) * math.log1p(-p))
    if k > n * p:  # the upper tail is the smaller one here
        return 1.0 - binomial_tail(n - k - 1, n, 1 - p)
    total = term = 1.0
    for i in range(k, 0, -1):
        term *= i / (n - i + 1) * (1 - p) / p
        total += term
        if term < total * 1e-17:
            break
    return min(1.0, math.exp(log_term) * total)


def choose_cutoff(good: np.ndarray, bad: np.ndarray, risk: float, error: float) -> float | None:
    """The lowest score to reject, from counts of labelled documents per score step; None: reject nothing.

    Cutoffs are tested from the most lenient down.  One is safe if so few good
    documents reach it that a true rejection rate of ``risk`` would show so
    few with probability ``error`` at most: an exact binomial test.  The first
    unsafe cutoff ends the search, so the tests within a stratum need no
    further correction.  Of the safe ones the cutoff with the most bad and
    fewest good documents above it is taken, the more lenient one in a tie.
    """
    n, best, chosen = int(good.sum()), 0, None
    for step in range(len(good) - 1, 0, -1):
        lost, caught = int(good[step:].sum()), int(bad[step:].sum())
        if n == 0 or binomial_tail(lost, n, risk) > error:
            break
        if caught - lost > best:
            best, chosen = caught - lost, step / (len(good) - 1)
    return chosen


def score_documents(docs: DataFrame, columns: list[str], text: str = "text") -> DataFrame:
    """``columns`` of each row of ``docs`` with its text's features."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in FEATURES.split(", ")]
        for batch in batches:
            found = [text_features(value.as_py()) for value in batch.column(0)]
            features = [pa.array(values, pa.float64() if name == "score" else pa.int64())
                        for name, values in zip(names, zip(*found) if found else [[]] * len(names))]
            yield pa.record_batch([*batch.columns[1:], *features], names=[*columns, *names])

    rows = docs.select(F.col(text).cast("string").alias("_text"), *columns)
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[1:])
    return rows.mapInArrow(measure, f"{kept}, {FEATURES}")


def judge_quality(
    docs: DataFrame, labels: DataFrame, risk: float = 0.02, error: float = 0.05,
    key: str = "doc_id", stratum: str = "lang", text: str = "text",
) -> DataFrame:
    """Features and verdict for each row of ``docs``: the key, the counts, ``base_failed``, ``kept``, ``score``.

    ``base_failed`` holds for under 20 words or over 30% of words in repeated
    runs.  Of the rest, a document is rejected if its score reaches the cutoff
    of its stratum.  ``labels`` has ``(key, quality)`` with quality 1 for good
    documents.  With probability ``1 - error`` no stratum's rule rejects more
    than ``risk`` of the good documents; ``error`` is shared out evenly over
    the strata.  A stratum with too few labels to prove that rejects nothing
    by score.  Null strata form one stratum; a null or blank text has no
    words and fails.  Rows that repeat a key are judged each by its own text.
    """
    scored = checkpointed(
        score_documents(docs.select(F.col(key).alias("_key"), F.col(stratum).alias("_stratum"),
                                    F.col(text).alias("_text")), ["_key", "_stratum"], "_text")
        .withColumn("_stratum", F.coalesce(F.concat(F.lit("="), F.col("_stratum").cast("string")), F.lit("")))
        .withColumn("base_failed", (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")))
        .withColumn("_step", F.floor(F.col("score") * CUTOFFS).cast("int"))
    )
    judged = labels.where(F.col("quality").isNotNull()).groupBy(F.col(key).alias("_key")).agg(
        F.min("quality").alias("_quality"))
    counts = (
        scored.where(~F.col("base_failed")).join(judged, "_key").groupBy("_stratum", "_step")
        .agg(F.sum((F.col("_quality") == 1).cast("long")).alias("good"),
             F.sum((F.col("_quality") != 1).cast("long")).alias("bad"))
    )
    per_stratum = error / max(1, scored.select("_stratum").distinct().count())

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        good, bad = (np.bincount(rows["_step"], rows[c], CUTOFFS + 1) for c in ("good", "bad"))
        return pd.DataFrame({"_stratum": rows["_stratum"][:1], "_cutoff": [choose_cutoff(good, bad, risk, per_stratum)]})

    cutoffs = counts.groupBy("_stratum").applyInPandas(choose, "_stratum string, _cutoff double")
    rejected = F.col("_step") >= F.round(F.col("_cutoff") * CUTOFFS)
    return scored.join(cutoffs, "_stratum", "left").select(
        F.col("_key").alias(key), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", (~F.col("base_failed") & ~F.coalesce(rejected, F.lit(False))).alias("kept"), "score",
    )
