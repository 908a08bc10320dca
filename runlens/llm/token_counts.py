"""Token counts of whole documents without running the tokenizer on every word."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARK = "▁"
"""The mark that the tokenizer writes for a space."""
CACHED_WORDS = 1_000_000
"""A worker's cache is emptied beyond so many words; counts don't depend on it."""
LONGEST_CACHED = 64

WORD_CHARACTER = re.compile(r"\w")

_workers: dict[int, tuple[WordLengths, dict[str, int]]] = {}


class WordLengths:
    """Tokens of a text as the sum over its words, which are encoded once each.

    A text's tokens are those of its parts if no vocabulary piece spans two
    parts.  Parts end before spaces and between letters and punctuation.  The
    few letters that do join punctuation in some piece (``joiners``) keep
    everything up to the next space together.
    """

    def __init__(self, model) -> None:
        pieces = [model.id_to_piece(i) for i in range(model.vocab_size())
                  if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        joiners = set()
        for piece in pieces:
            if "\n" in piece or re.search(f"[^{MARK}]{MARK}", piece):
                raise ValueError("the vocabulary has pieces that span words, so texts can't be counted word by word")
            for x, y in zip(piece.lstrip(MARK), piece.lstrip(MARK)[1:]):
                if bool(WORD_CHARACTER.match(x)) != bool(WORD_CHARACTER.match(y)):
                    joiners.add(x if WORD_CHARACTER.match(x) else y)
        space, other = f"[ {MARK}]", f"[^ {MARK}]"
        parts = rf"{space}*(?:\w+|[^\w {MARK}]+)|{space}+"
        letters = "".join(map(re.escape, sorted(joiners)))
        self.model = model
        self.parts = re.compile(parts).findall
        self.has_joiner = re.compile(f"[{letters}]" if joiners else "(?!)").search
        self.careful_parts = re.compile(f"{space}*{other}*[{letters}]{other}*|{parts}" if joiners else parts).findall
        self.frequent = self.encode([p.replace(MARK, " ", 1) for p in pieces if re.fullmatch(rf"{MARK}\w+", p)])

    def encode(self, parts: list[str]) -> dict[str, int]:
        """Tokens of each part.  A line break before it, which joins nothing, takes up the space that the model adds."""
        before = len(self.model.encode("\n"))
        return {part: len(ids) - before
                for part, ids in zip(parts, self.model.encode(["\n" + part for part in parts], num_threads=1))}

    def count(self, text: str | None, cache: dict[str, int]) -> int:
        """Tokens of one text; parts missing in ``cache`` are encoded together and remembered."""
        if not text:
            return 0
        parts = (self.careful_parts if self.has_joiner(text) else self.parts)(" " + text)
        try:
            return sum(map(cache.__getitem__, parts))
        except KeyError:
            new = self.encode([part for part in set(parts) if part not in cache])
        cache.update(new)
        total = sum(map(cache.__getitem__, parts))
        for part in new:
            if len(part) > LONGEST_CACHED:
                del cache[part]
        return total


def count_tokens(
    docs: DataFrame, model_path: str, limit: int = 4096, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``(key, n_bytes, n_tokens, over_limit)`` for each row of ``docs``, for a SentencePiece model file.

    Counts are those of the tokenizer on the whole text, without begin, end or
    other added tokens; a null text counts as empty.  The driver reads the
    model file and broadcasts it with the lengths of the vocabulary's words, a
    table no larger than the vocabulary.  Each worker looks words up there and
    then in its own cache, and encodes only those it has not met.  Rows never
    leave their task, so a lost executor costs its own tasks and no more.
    """
    import sentencepiece

    lengths = WordLengths(sentencepiece.SentencePieceProcessor(model_file=model_path))
    shared = docs.sparkSession.sparkContext.broadcast((lengths.model.serialized_model_proto(), lengths.frequent))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        proto, frequent = shared.value
        name = hash(proto)
        if name not in _workers:
            _workers[name] = (WordLengths(sentencepiece.SentencePieceProcessor(model_proto=proto)), dict(frequent))
        own, cache = _workers[name]
        for batch in batches:
            counts = []
            for value in batch.column(1):
                counts.append(own.count(value.as_py(), cache))
                if len(cache) > CACHED_WORDS:
                    cache.clear()
                    cache.update(frequent)
            yield pa.record_batch([batch.column(0), batch.column(2), pa.array(counts, pa.int64())],
                                  names=["key", "n_bytes", "n_tokens"])

    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"), size.alias("n_bytes"))
    key_type = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(count, f"key {key_type}, n_bytes long, n_tokens long").select(
        F.col("key").alias(key), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )
