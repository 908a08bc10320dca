"""Finding benchmark items that leaked into documents, small edits included."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_CHARACTERS = 16_000_000
"""Benchmark text searched for in one pass over the documents; it bounds what is broadcast."""
SHORTEST_EDITED = 40
"""Items with fewer characters must be found word for word, as a few edits make honest text of them."""


def normalise(text: str) -> str:
    """Lower case, with one space for any white space."""
    return " ".join(text.lower().split())


def pieces_of(item: str, edits: int) -> list[tuple[int, str]]:
    """``edits + 1`` pieces with their offsets: ``edits`` changes leave at least one of them whole."""
    cuts = [len(item) * i // (edits + 1) for i in range(edits + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def allowed_edits(item: str, edit_share: float) -> int:
    return int(len(item) * edit_share) if len(item) >= SHORTEST_EDITED else 0


def whole_words(text: str, start: int, end: int) -> bool:
    """Whether no letter or digit runs over either end of a part of the text."""
    return not (start and text[start - 1 : start + 1].isalnum() or end < len(text) and text[end - 1 : end + 1].isalnum())


def edit_distance_within(pattern: str, text: str) -> tuple[int, int]:
    """Smallest edit distance between ``pattern`` and any part of ``text``, and where that part ends.

    Myers' algorithm: the differences between neighbours in a column of the
    distance table are two bit vectors, so a character costs a few operations
    on whole numbers.
    """
    masks: dict[str, int] = {}
    for i, character in enumerate(pattern):
        masks[character] = masks.get(character, 0) | 1 << i
    full, last = (1 << len(pattern)) - 1, 1 << len(pattern) - 1
    up, down, distance = full, 0, len(pattern)
    best = (distance, 0)
    for at, character in enumerate(text, 1):
        equal = masks.get(character, 0)
        diagonal = ((equal & up) + up ^ up) | equal | down
        rises = down | ~(diagonal | up) & full
        falls = up & diagonal
        distance += bool(rises & last) - bool(falls & last)
        rises = rises << 1 & full
        falls = falls << 1 & full
        up = falls | ~(diagonal | rises) & full
        down = rises & diagonal
        if distance < best[0]:
            best = (distance, at)
    return best


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, edit_share: float = 0.07,
    key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """``(key, item_id, distance, n_characters, end)``: each row of ``docs`` with each benchmark item that it contains.

    An item is contained if some part of the document is at most
    ``edit_share`` of the item's length away in edits of single characters.
    Case and white space are ignored.  ``end`` is where that part ends in the
    document's normalised text.  Items under ``SHORTEST_EDITED`` characters
    count only as whole words without edits; ``n_characters`` tells them apart.
    Null and blank items match nothing, null and empty documents contain
    nothing, and repeated rows give repeated results.  Documents are searched
    whole, one at a time.

    The benchmark goes to all tasks in blocks of bounded size, one pass over
    the documents for each.  Documents stay in their task: an automaton finds
    the items' pieces, and only the text around a found piece is compared.
    """
    import ahocorasick

    items = benchmark.where(F.col(item_text).isNotNull()).select(
        F.col(item_key).alias("item"), F.col(item_text).alias("text")).distinct()
    blocks = -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARACTERS)
    rows = docs.where(F.length(text) > 0).select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    key_type, item_type = rows.schema["key"].dataType.simpleString(), items.schema["item"].dataType.simpleString()
    schema = f"key {key_type}, item {item_type}, distance int, n_characters int, end int"
    item_arrow = {"bigint": pa.int64(), "int": pa.int32()}.get(item_type, pa.string())

    def search(shared):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            wanted = [(item, normalise(whole)) for item, whole in shared.value]
            places: dict[str, list[tuple[int, int]]] = {}
            for number, (_, whole) in enumerate(wanted):
                if whole:
                    for offset, piece in pieces_of(whole, allowed_edits(whole, edit_share)):
                        places.setdefault(piece, []).append((number, offset))
            automaton = ahocorasick.Automaton()
            for piece, where in places.items():
                automaton.add_word(piece, (len(piece), where))
            automaton.make_automaton()
            for batch in batches:
                found = []
                for i, value in enumerate(batch.column(1)):
                    document = normalise(value.as_py())
                    best: dict[int, tuple[int, int]] = {}
                    compared: set[tuple[int, int]] = set()
                    for end, (length, where) in automaton.iter(document) if places else ():
                        for number, offset in where:
                            item = wanted[number][1]
                            edits = allowed_edits(item, edit_share)
                            start = end + 1 - length - offset - edits
                            if (number, start) in compared or number in best and not best[number][0]:
                                continue
                            if len(item) < SHORTEST_EDITED and not whole_words(document, start, end + 1):
                                continue
                            compared.add((number, start))
                            stop, start = start + len(item) + 2 * edits, max(0, start)
                            distance, at = edit_distance_within(item, document[start:stop])
                            if distance <= edits and (distance, start + at) < best.get(number, (edits + 1, 0)):
                                best[number] = distance, start + at
                    found += [(i, number, *rest) for number, rest in best.items()]
                yield pa.record_batch(
                    [batch.column(0).take(pa.array([f[0] for f in found], pa.int64())),
                     pa.array([wanted[f[1]][0] for f in found], item_arrow), pa.array([f[2] for f in found], pa.int32()),
                     pa.array([len(wanted[f[1]][1]) for f in found], pa.int32()), pa.array([f[3] for f in found], pa.int32())],
                    names=["key", "item", "distance", "n_characters", "end"])
        return run

    result = docs.sparkSession.createDataFrame([], schema)
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        shared = docs.sparkSession.sparkContext.broadcast([tuple(row) for row in part.collect()])
        leaks = rows.mapInArrow(search(shared), schema)
        result = leaks if blocks == 1 else result.unionByName(leaks)
    return result.withColumnsRenamed({"key": key, "item": item_key})
