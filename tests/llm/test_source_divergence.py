"""Differences between sources against sums over every term with whole numbers."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow as pa

from runlens.llm import source_divergence
from runlens.llm.source_divergence import audit_sources


def _expected(docs: list[tuple], min_docs: int, top: int) -> list[tuple]:
    in_docs, counts, groups, rows = Counter(), Counter(), set(), []
    for text, lang, source in docs:
        lang, source = lang or "", source or ""
        groups.add((lang, source))
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        in_docs.update((lang, word) for word in set(words))
        counts.update((lang, source, word) for word in words)

    def shares(count, kept):
        total = sum(map(count, kept))
        return {word: 1 + 10**9 * (count(word) + 2) // (total + 2 * len(kept)) for word in kept}

    def gap(p, q):
        return (p - q) ** 2 // (p + q)

    for lang in {lang for lang, _ in groups}:
        kept = [word for (of, word), n in in_docs.items() if of == lang and n >= min_docs]
        sources = [source for of, source in groups if of == lang]
        share = {source: shares(lambda word: counts[lang, source, word], kept) for source in sources}
        usual = shares(lambda word: sum(counts[lang, source, word] for source in sources), kept)
        for source in sources:
            own = share[source]
            others = [(-sum(gap(own[word], share[other][word]) for word in kept), other) for other in sources if other != source]
            apart = [(-gap(own[word], usual[word]), word) for word in kept if counts[lang, source, word] and own[word] > usual[word]]
            for part, ranked in (("pair", sorted(others)), ("term", sorted(apart)[:top])):
                rows += [(lang, source, part, item, -value, rank) for rank, (value, item) in enumerate(ranked, 1)]
    return sorted(rows)


def test_divergence_equals_plain_sums(spark):
    rng = random.Random(7)
    words = ["The", "the", "of", "été", "É", "a1b", "x-y", "漢字", "Z", "rare", "zebra", "so", "it's"]
    docs = [(" ".join(rng.choices(words, weights=range(13, 0, -1), k=rng.randint(0, 30))), rng.choice(["en", "de", None, ""]),
             rng.choice(["a", "b", "c", "\0", None])) for _ in range(300)]
    docs += [(None, "fr", "only"), (None, None, None), ("word " * 30_000, "en", "long"), docs[0], docs[0]]
    rows = spark.createDataFrame([(*doc, 1, "x") for doc in docs], "text string, lang string, source string, value long, term string")
    found = audit_sources(rows, min_docs=5, top_terms=4)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, found.collect())) == _expected(docs, 5, 4)
    assert sorted(map(tuple, audit_sources(rows.limit(4)).collect())) == _expected([tuple(r)[:3] for r in rows.limit(4).collect()], 10, 10)
    assert audit_sources(rows.limit(0)).count() == 0


def test_tasks_count_terms_in_small_parts_and_pass_each_on_once_per_count():
    texts = ["The word, the end. " * 500] * 2_000
    batch = pa.record_batch([["en"] * 2_000, ["a", "b"] * 1_000, texts], names=["lang", "source", "text"])
    parts = list(source_divergence._terms_by_count(iter([batch])))
    assert len(parts) > 1
    assert sum(len(terms) for part in parts for terms in part["terms"].to_pylist()) <= 2 * 4 * len(parts)
    found = Counter()
    for part in parts:
        for row in part.to_pylist():
            found.update({(row["source"], term.split("\0")[0]): row["times"] for term in row["terms"] if term[0] != "\0"})
    assert found == {(source, term): 500_000 * (1 + (term == "the")) for source in "ab" for term in ("the", "word", "end")}
    documents = Counter()
    for part in source_divergence._documents_with_terms(iter([batch])):
        documents.update({row["term"]: row["documents"] for row in part.to_pylist()})
    assert documents["the\x00656e"] == 2_000
