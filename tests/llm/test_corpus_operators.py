"""Corpus operators against brute-force versions on small made-up rows, odd ones included."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from runlens.llm import decontamination, licenses, mixing, near_duplicates, quality, quotes
from runlens.llm import repeated_lines, repeated_spans, sharding, token_counts

SCHEMA = "doc_id long, text string, lang string, source string, _row string, key long, size string"


def _sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 6))) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Made-up texts: originals, copies, edited copies, shared passages, and odd ones."""
    rng = random.Random(5)
    found: dict[int, str | None] = {}
    passage = _sentence(rng, 60)
    for i in range(60):
        words = _sentence(rng, rng.randint(5, 150)).split(" ")
        found[i] = " ".join(words)
        if i % 5 == 0:
            words[len(words) // 2] = "edited"
            found[100 + i] = " ".join(words)
        if i % 7 == 0:
            found[200 + i] = found[i]
        if i % 9 == 0:
            found[300 + i] = found[i] + "\n" + passage + " " + _sentence(rng, 9)
    return found | {400: None, 401: "", 402: " \n\t", 403: "a", 404: "A b", 405: "x " * 3000, 406: "\x00é　z" * 40}


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with clashing extra columns, one repeated row and one row without any value."""
    rows = [(i, t, "en" if i % 2 else None, "ab"[i % 2] if i % 3 else None, "r", 1, "s") for i, t in texts.items()]
    return spark.createDataFrame([*rows, rows[3], (None,) * 7], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _by_id(df) -> dict:
    return {row["doc_id"]: row for row in df.collect() if row["doc_id"] is not None}


def test_token_counts_equal_the_tokenizer(docs, empty, texts):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    found = _by_id(token_counts.count_tokens(docs, path))
    assert {i: row["n_tokens"] for i, row in found.items()} == {i: len(model.encode(t or "")) for i, t in texts.items()}
    assert token_counts.count_tokens(empty, path).count() == 0
    lengths, rng = token_counts.WordLengths(model), random.Random(1)
    for _ in range(3000):
        text = "".join(rng.choice(" ▁_².,;({x1ab\n\té") for _ in range(rng.randint(0, 12)))
        assert lengths.count(text, {}) == len(model.encode(text)), repr(text)


def test_near_duplicates_equal_all_pairs(docs, empty, texts):
    def shingles(text):
        words = (text or "").encode().lower().split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {i: shingles(t) for i, t in texts.items()}
    smallest = {i: i for i in sets}
    for _ in range(4):
        for i, a in sets.items():
            for j, b in sets.items():
                if a and 100 * len(a & b) >= 85 * len(a | b):
                    smallest[i] = min(smallest[i], smallest[j])
    found = _by_id(near_duplicates.group_near_duplicates(docs))
    assert {i: (r["n_shingles"], r["component_id"], r["kept"]) for i, r in found.items()} == {
        i: (len(sets[i]), smallest[i], smallest[i] == i) for i in sets}
    assert near_duplicates.group_near_duplicates(empty).count() == 0


def test_large_buckets_are_compared_in_parts(docs, monkeypatch):
    whole = near_duplicates.group_near_duplicates(docs)
    before = sorted(map(tuple, whole.where("doc_id is not null").collect()))
    monkeypatch.setattr(near_duplicates, "PART_SETS", 1)
    parts = near_duplicates.group_near_duplicates(docs)
    assert sorted(map(tuple, parts.where("doc_id is not null").collect())) == before


def test_mix_meets_targets(docs, empty):
    rows = mixing.mix_sources(docs).collect()
    sizes = {s: sum(r["size"] for r in rows if r["source"] == s) for s in ("a", "b", None)}
    weights, total, capped = {"a": 3, "b": 1, None: 2}, 1.5 * sum(sizes.values()), {}
    while True:  # clamp and share the excess again until no source is above
        left = (total - sum(capped.values())) / sum(w for s, w in weights.items() if s not in capped)
        above = {s: 2.0 * sizes[s] for s in weights if s not in capped and left * weights[s] > 2 * sizes[s]}
        if not above:
            break
        capped |= above
    for source, weight in weights.items():
        own = [r for r in rows if r["source"] == source]
        target = capped.get(source, left * weight)
        assert all(math.isclose(r["target"], target) and r["taken"] <= 2 * r["size"] for r in own)
        assert abs(sum(r["taken"] for r in own) - target) <= max(r["size"] for r in own) / 2 + 1e-6
    assert mixing.mix_sources(empty).count() == 0


def test_leaks_with_edits_are_found(spark, docs, empty, texts):
    item = texts[1] if len(texts[1]) > 60 else texts[2]
    bench = spark.createDataFrame([(1, item), (2, None), (3, "short"), (4, "q" * 80)], "item_id long, text string")
    changed = item.upper().replace(" ", "  ", 3)
    changed = changed[:30] + "#" + changed[31:]
    more = spark.createDataFrame([(900, "Before. " + changed + " After.")], "doc_id long, text string")
    found = decontamination.find_leaks(docs.select("doc_id", "text").union(more), bench).collect()
    assert {900, next(i for i, t in texts.items() if t == item)} <= {r["doc_id"] for r in found}
    assert {r["item_id"] for r in found} == {1} and {r["distance"] for r in found if r["doc_id"] == 900} == {1}
    assert decontamination.find_leaks(empty, bench).count() == 0
    assert decontamination.find_leaks(docs, bench.limit(0)).count() == 0


def test_short_items_are_found_word_for_word(spark):
    docs = spark.createDataFrame(
        [(1, "So: what is the\n capital of Peru?"), (2, "What is the capitol of Peru?"), (3, "somewhat is the capital of Peruvians"),
         (4, "Is it 42?"), (5, "It is 423")], "doc_id long, text string")
    bench = spark.createDataFrame([(1, "What is the capital of Peru"), (2, "42"), (3, " "), (4, None)], "item_id long, text string")
    found = decontamination.find_leaks(docs, bench).collect()
    assert sorted((r["doc_id"], r["item_id"], r["distance"], r["n_characters"]) for r in found) == [(1, 1, 0, 27), (4, 2, 0, 2)]


def test_leaks_equal_comparing_everywhere(spark):
    rng = random.Random(8)
    items = {i: _sentence(rng, n).lower() for i, n in enumerate((3, 8, 12, 20, 30))}
    docs = {}
    for i in range(60):
        letters = list(items[i % 5])
        for _ in range(rng.randint(0, len(letters) // 12)):
            letters[rng.randrange(len(letters))] = rng.choice(["", "q", "zz"])
        docs[i] = f"{_sentence(rng, 5)} {''.join(letters)} {_sentence(rng, 5)}"
    expected = set()
    for i, text in docs.items():
        whole = decontamination.normalise(text)
        for number, item in items.items():
            edits = decontamination.allowed_edits(item, 0.07)
            if edits and decontamination.edit_distance_within(item, whole)[0] <= edits or f" {item} " in f" {whole} ":
                expected.add((i, number))
    frames = [spark.createDataFrame(list(rows.items()), f"{name} long, text string") for rows, name in ((docs, "doc_id"), (items, "item_id"))]
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(*frames).collect()}
    assert found == expected and len({i for i, _ in found}) < len(docs)


def test_edit_distance_equals_the_full_table():
    rng = random.Random(2)
    for _ in range(500):
        pattern, text = ("".join(rng.choice("abc") for _ in range(rng.randint(1, 14))) for _ in range(2))
        row = [0] * (len(text) + 1)
        for i, a in enumerate(pattern, 1):
            new = [i]
            for j, b in enumerate(text, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
            row = new
        assert decontamination.edit_distance_within(pattern, text)[0] == min(row)


def test_license_places(spark, docs, empty):
    text = "The MIT License, mit-license. Licensed under the Apache License, Version 2.0; GNU General Public License"
    more = spark.createDataFrame([(900, text), (901, "license mit general license")], "doc_id long, text string")
    found = _by_id(licenses.scan_licenses(docs.select("doc_id", "text").union(more)))
    assert tuple(found[900])[2:7] == (4, 1, 14, "apache,gpl,mit", "apache,apache-2.0,gpl,mit")
    assert found[901]["n_base"] == 0 and found[901]["first_word"] is None and found[400]["n_words"] == 0
    assert licenses.scan_licenses(empty).count() == 0
    phrases = [phrase for clauses in licenses.NOTICES.values() for phrase in clauses.values()]
    for phrase in [*licenses.BASE_PHRASES, *phrases]:
        assert licenses._anchor_words() & set(phrase.split()), phrase


def test_every_clause_is_found_without_the_rest_of_its_licence(spark, docs):
    clauses = [(label, clause) for label, found in licenses.NOTICES.items() for clause in found]
    # Made-up files: each clause alone among other words, and the same words in reverse.
    rows = [(1000 + i, f"Notes. {clause.capitalize()}, and so on.") for i, (_, clause) in enumerate(clauses)]
    rows += [(2000 + i, " ".join(clause.split()[::-1])) for i, (_, clause) in enumerate(clauses)]
    found = _by_id(licenses.scan_licenses(docs.select("doc_id", "text").union(
        spark.createDataFrame(rows, "doc_id long, text string"))))
    for i, (label, _) in enumerate(clauses):
        assert label in found[1000 + i]["labels"].split(",") and found[1000 + i]["score"] > 0.99, label
        assert found[2000 + i]["labels"] == "", label


def test_word_rarity_counts_texts_without_notices(spark):
    """Made-up texts: "sublicense" is common, but only in texts that can hold no notice."""
    clause = next(c for c in licenses.NOTICES["mit-text"] if "sublicense" in c)
    texts = [(0, clause.replace("restriction", "limits")), *((i, "we sublicense and sell copies") for i in range(1, 400))]
    shares = []
    for rows in (texts, [(i, text.replace("sublicense", "rent")) for i, text in texts[1:]] + texts[:1]):
        found = _by_id(licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")))
        assert found[0]["labels"] == "mit-text"
        shares.append(found[0]["score"])
    assert shares[0] < shares[1] < 1


def test_license_phrases_equal_brute_force(spark):
    rng = random.Random(4)
    words = ["MIT", "License", "Apache", "general", "PUBLIC", "license", "é", "x2"]
    texts = {i: rng.choice([" ", "-", "\n"]).join(rng.choices(words, k=rng.randint(0, 60))) for i in range(80)}
    found = _by_id(licenses.scan_licenses(spark.createDataFrame([*texts.items()], "doc_id long, text string")))
    for i, text in texts.items():
        read = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
        places = [(k, label) for phrase, label in licenses.BASE_PHRASES.items() for k in range(len(read))
                  if read[k : k + len(phrase.split())] == phrase.split()]
        starts = [k for k, _ in places]
        want = (len(read), len(places), min(starts, default=None), max(starts, default=None),
                ",".join(sorted({label for _, label in places})))
        assert tuple(found[i])[1:6] == want, text


def test_conversations_from_quotes(spark):
    messages = [  # made-up mail
        (1, "Shall we meet?\nAt noon?"), (2, "Yes.\nAnn wrote:\n> Shall we meet?\n> At noon?"),
        (3, "Fine.\n> Yes.\n>> Shall we meet?\n>> At noon?"), (4, "Other topic"), (5, None), (6, "> never sent\nWhat?"),
        (None, "lost"), (4, "Other topic"),
    ]
    found = quotes.link_quotes(spark.createDataFrame(messages, "message_id long, text string")).orderBy("message_id")
    assert [tuple(r) for r in found.collect()] == [
        (1, 0, 1, None, 0, "Shall we meet?\nAt noon?"), (1, 1, 2, 1, 1, "Yes."), (1, 2, 3, 2, 2, "Fine."),
        (4, 0, 4, None, 0, "Other topic"), (5, 0, 5, None, 0, ""), (6, 0, 6, None, 1, "What?")]
    assert quotes.link_quotes(spark.createDataFrame([], "message_id long, text string")).count() == 0


def test_long_and_branching_conversations(spark):
    # Made-up replies: a chain of 40, and a message that 20 others quote.
    chain = [(i, f"note {i}" + (f"\n> note {i - 1}" if i > 1 else "")) for i in range(1, 41)]
    star = [(100 + i, f"answer {i}" + ("\n> answer 0" if i else "")) for i in range(21)]
    found = quotes.link_quotes(spark.createDataFrame(chain + star, "message_id long, text string")).collect()
    assert {(r.message_id, r.conversation_id, r.position) for r in found} == {
        *((i, 1, i - 1) for i in range(1, 41)), *((100 + i, 100, i) for i in range(21))}


def test_repeated_lines_keep_the_first_copy(docs, empty, texts):
    found = _by_id(repeated_lines.remove_repeated_lines(docs))
    with_passage = sorted(i for i in texts if 300 <= i < 400)
    passage = texts[with_passage[0]].split("\n")[1].split(".")[0]
    assert [i for i in with_passage if passage in found[i]["text"]] == with_passage[:1]
    for i, row in found.items():
        left = texts[i]
        for span in reversed(row["removed"]):
            left = left[: span["start"]] + left[span["end"] :]
        assert row["text"] == left and row["n_removed"] == len((texts[i] or "").encode()) - len((left or "").encode())
    assert repeated_lines.remove_repeated_lines(empty).count() == 0


def test_repeated_lines_of_any_length_go(spark):
    rng = random.Random(3)
    lines = ["Home", "About us", "Terms of use", "", "  ", "home", *(_sentence(rng, 4) for _ in range(15))]
    texts = {i: "\n".join(rng.choices(lines, k=rng.randint(0, 8))) for i in range(60)}
    frame = spark.createDataFrame([*texts.items()], "doc_id long, text string")
    seen = set()
    for i, row in sorted(_by_id(repeated_lines.remove_repeated_lines(frame)).items()):
        left = []
        for line in texts[i].split("\n"):
            name = " ".join(line.lower().split())
            if name and name not in seen:
                left.append(line)
                seen.add(name)
        assert row["text"].split() == " ".join(left).split(), i
    kept = _by_id(repeated_lines.remove_repeated_lines(frame, shortest_line=3))
    assert sum(row["text"].lower().count("home") for row in kept.values()) == sum(t.lower().count("home") for t in texts.values())


def _check_spans(result, texts):
    found, seen = _by_id(result), set()
    for i, text in sorted(texts.items()):
        raw = (text or "").encode()
        strings = [raw[k : k + 50] for k in range(len(raw) - 49)]
        gone = {k + j for k, s in enumerate(strings) if s in seen for j in range(50)}
        seen.update(strings)
        left = bytes(b for k, b in enumerate(raw) if k not in gone)
        spans = sum(k - 1 not in gone for k in gone)
        assert tuple(found[i])[1:5] == (len(raw), len(gone), spans, hashlib.sha256(left).hexdigest()), i


def test_repeated_spans_equal_brute_force(docs, empty, texts):
    _check_spans(repeated_spans.remove_repeated_spans(docs), texts)
    assert repeated_spans.remove_repeated_spans(empty).count() == 0


def test_repeated_spans_around_a_common_phrase(spark, docs, texts, monkeypatch):
    """Made-up texts that share one phrase in many surroundings, so that its runs are split into strings."""
    monkeypatch.setattr(repeated_spans, "CROWD", 3)
    _check_spans(repeated_spans.remove_repeated_spans(docs), texts)
    rng = random.Random(8)
    around = [_sentence(rng, 12) for _ in range(12)]
    common = {i: rng.choice(around) + " read the terms of use first " + rng.choice(around) for i in range(150)}
    frame = spark.createDataFrame([*common.items()], "doc_id long, text string").repartition(5)
    _check_spans(repeated_spans.remove_repeated_spans(frame), common)


def test_a_short_common_phrase_brings_no_texts_together():
    """Made-up texts of random letters that share 18 bytes, too few for a repeat of 50."""
    rng = random.Random(10)
    texts = ["{}, terms of service{}".format(*("".join(rng.choices("abcdefgh", k=60)) for _ in range(2))).encode() for _ in range(200)]
    number, _, _, lead, _ = repeated_spans.lead_runs(texts, 50)
    assert len({*zip(lead.tolist(), number.tolist())}) == len({*lead.tolist()})


def test_repeated_spans_of_texts_cut_into_slices(spark):
    rng = random.Random(9)
    long = "".join(rng.choices("abcdefghij ", k=2 * repeated_spans.SLICE + 1000))
    moved = {1: long, 2: "x" + long[300:] + "y", 3: long[repeated_spans.SLICE - 30 : repeated_spans.SLICE + 30]}
    frame = spark.createDataFrame([*moved.items()], "doc_id long, text string")
    found = _by_id(repeated_spans.remove_repeated_spans(frame))
    assert [bytes(found[i]["kept"]) for i in (1, 2, 3)] == [long.encode(), b"xy", b""]


def test_nearest_smaller_values_and_suffix_ranks():
    rng = random.Random(2)
    for size in (0, 1, 2, 7, 64, 200):
        values = [rng.randrange(9) for _ in range(size)]
        want = [max((j for j in range(i) if values[j] < values[i]), default=-1) for i in range(size)]
        assert repeated_spans.previous_smaller(np.array(values, int)).tolist() == want
    data = bytes(rng.choices(b"ab", k=300))
    for length in (3, 8, 11, 50):
        ranks = repeated_spans.suffix_ranks(np.frombuffer(data, np.uint8), length)[: 301 - length]
        order = sorted({data[i : i + length] for i in range(301 - length)})
        place = {r: k for k, r in enumerate(sorted(set(ranks.tolist())))}
        assert [place[r] for r in ranks.tolist()] == [order.index(data[i : i + length]) for i in range(301 - length)]


def test_shards_are_gapless_and_stable(docs, empty):
    rows = sharding.shard_manifest(docs, [1.0] * 4).collect()
    for shard in range(4):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots))) and slots
    assert all(r["grown_shard"] in (r["shard"], 4) for r in rows)
    assert sharding.shard_manifest(empty, [1.0]).count() == 0
    shares = docs.sparkSession.range(20000).select(F.col("id").alias("doc_id"), F.lit("").alias("text"))
    counts = {r[0]: r[1] for r in sharding.assign_shards(shares, [1, 0, 3]).groupBy("shard").count().collect()}
    assert set(counts) == {0, 2} and abs(counts[2] / 20000 - 0.75) < 0.02


def test_quality_features_and_cutoffs(spark, docs, empty):
    text = "a b c d e f g h\n" * 2 + "x # y\n\n"
    assert quality.text_features(text)[:5] == (19, 19, 1, 1, 16)
    assert math.isclose(quality.binomial_tail(2, 10, 0.3), sum(math.comb(10, i) * 0.3**i * 0.7 ** (10 - i) for i in range(3)))
    assert math.isclose(quality.binomial_tail(8, 10, 0.3), 1 - 10 * 0.3**9 * 0.7 - 0.3**10)
    labels = spark.createDataFrame([(1, 1), (2, None), (None, 1)], "doc_id long, quality int")
    found = _by_id(quality.judge_quality(docs, labels))
    assert not found[400]["kept"] and found[405]["base_failed"]
    assert all(row["kept"] != row["base_failed"] for row in found.values())
    assert quality.judge_quality(empty, labels).count() == 0


def test_cutoffs_hold_on_held_out_documents():
    import numpy as np

    rng = np.random.default_rng(3)
    draw = lambda a, b, n: np.bincount((rng.beta(a, b, n) * 100).astype(int), minlength=101)
    cutoff = quality.choose_cutoff(draw(1, 12, 4000), draw(6, 6, 800), 0.02, 0.0125)
    held_out = draw(1, 12, 20000)
    assert cutoff is not None and held_out[round(cutoff * 100):].sum() / 20000 <= 0.02
    assert quality.choose_cutoff(draw(1, 12, 20), draw(6, 6, 800), 0.02, 0.0125) is None
