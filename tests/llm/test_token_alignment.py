"""Aligned tokens against plain encodings of whole texts."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

from runlens.llm.token_alignment import Aligner, align_tokens

BITS = [" ", "  ", "▁", "_", ".", "x", "ab", "\n", "\t", "é", "漢", "😀", "　", "\x1c", "\x85", "\r\n", "<|endoftext|>", "'s", "1",
        "<s>", "\0", "the", "ﬁ"]


def _paths() -> tuple[str, str]:
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def _expected(texts: list[str | None]) -> list[tuple]:
    """One text at a time, whole, walking along both encodings."""
    with open(_paths()[0], encoding="utf-8") as a, open(_paths()[1], "rb") as b:
        models = Aligner(a.read(), b.read())
    found, counts = [], Counter()
    for text in texts:
        groups, ends = [], [{}, {}]
        if text:
            encodings = models.a.encode(" " + text, add_special_tokens=False).ids, models.b.encode(text)
            spelt = [b"".join(names[i] for i in ids) for names, ids in zip((models.bytes_a, models.bytes_b), encodings)]
            if spelt == [(" " + text).encode()] * 2:
                for side, (names, ids) in enumerate(zip((models.bytes_a, models.bytes_b), encodings)):
                    at = 0
                    for i in ids:
                        at += len(names[i])
                        ends[side][at] = i
        start = 0
        for end in sorted(ends[0].keys() & ends[1].keys()):
            groups.append([[i for at, i in side.items() if start < at <= end] for side in ends])
            start = end
        links = [(a[-1], b[-1]) for a, b in groups]
        counts.update(links)
        name = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        found.append((len(ends[0]), len(ends[1]), links, hashlib.sha256(name.encode()).hexdigest() if name else ""))
    best = Counter()
    for (_, b), count in counts.items():
        best[b] = max(best[b], count)
    return [(a, b, len(links), len(links), sum(counts[link] == best[link[1]] for link in links), sum(counts[link] for link in links), name)
            for a, b, links, name in found]


def test_alignment_equals_whole_encodings(spark):
    rng = random.Random(4)
    texts = [None, "", "word " * 20_000, "x" * 5000, "same text", "same text"]
    texts += ["".join(rng.choice(BITS) for _ in range(rng.randint(0, 14))) for _ in range(1500)]
    rows = [(i if i != 4 else None, text, 0, "") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, chunk long, pairs string").repartition(3)
    found = {row[0]: tuple(row[1:]) for row in align_tokens(docs, *_paths()).collect()}
    expected = _expected(texts)
    assert found == {i if i != 4 else None: row for i, row in enumerate(expected)}
    assert align_tokens(docs.limit(0), *_paths()).count() == 0
