"""Where two tokenizers cut the same text, and which of their tokens belong together."""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runlens.functions.lineage import checkpointed

MARK = "▁"
"""How the piece model writes a space."""
CACHED_WORDS = 500_000
"""A worker forgets its words beyond so many; results don't depend on it."""
CHUNK_CHARACTERS = 8_000_000
"""Text that is encoded and scored together; a longer document makes a chunk of its own."""

WORDS = re.compile(r"(?<=\S)(?= [\s\S])").split
"""Both tokenizers cut before a space that follows something else, so these parts can be encoded on their own.

A single space at the very end stays with its word, as the piece model adds a space only to a text that isn't empty.
"""

_workers: dict[int, Aligner] = {}


def byte_characters() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on, in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [byte for byte in range(256) if byte not in set(plain)]
    return {chr(byte): byte for byte in plain} | {chr(256 + i): byte for i, byte in enumerate(other)}


def last_overlaps(ends_a: np.ndarray, ends_b: np.ndarray) -> np.ndarray:
    """For each token of A, the A token that ends its group of overlapping tokens.

    ``ends_a`` and ``ends_b`` are where the tokens of the same bytes end.
    Every token points to the overlapping one that reaches farthest to the
    right, A's if two reach equally far.  Following two steps at once until
    nothing changes leads each token to the last one of its group, which
    points to itself.
    """
    n = len(ends_a)
    over_a = np.searchsorted(ends_b, ends_a)
    points_to = np.concatenate([
        np.where(ends_b[over_a] > ends_a, n + over_a, np.arange(n)), np.searchsorted(ends_a, ends_b)])
    while True:
        further = points_to[points_to]
        if np.array_equal(further, points_to):
            return points_to[:n]
        points_to = further


class Aligner:
    """Tokens, groups and links of words, worked out once for each word that a worker meets."""

    def __init__(self, bytes_model: str, pieces_model: bytes) -> None:
        import sentencepiece
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a = Tokenizer.from_str(bytes_model)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces_model)
        byte_of = byte_characters()
        self.bytes_a = [b""] * (1 + max(self.a.get_vocab().values()))
        for entry, i in self.a.get_vocab().items():
            self.bytes_a[i] = bytes(map(byte_of.__getitem__, entry)) if all(c in byte_of for c in entry) else entry.encode()
        pieces = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        if any(re.search(f"[^{MARK}]{MARK}", piece) for piece in pieces):
            raise ValueError("the vocabulary has pieces that span words, so texts can't be encoded word by word")
        self.bytes_b = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace(MARK, " ").encode()
                        for i, piece in enumerate(pieces)]
        self.text_a, self.text_b = (list(map(str, range(len(entries)))) for entries in (self.bytes_a, self.bytes_b))
        self.length_a, self.length_b = (np.fromiter(map(len, entries), np.int64) for entries in (self.bytes_a, self.bytes_b))
        self.forget()

    def forget(self) -> None:
        self.number: dict[str, int] = {}
        self.sizes = np.zeros((0, 3), np.int64)
        """Tokens of A, tokens of B and groups of each word; all 0 if the tokens don't spell the word."""
        self.groups: list[str] = []
        self.links: list[np.ndarray] = []
        """The linked ids of each word as ``b << 32 | a``."""

    def spells(self, word: str, a: list[int], b: list[int]) -> bool:
        return (b"".join(map(self.bytes_a.__getitem__, a)) == word.encode() == b"".join(map(self.bytes_b.__getitem__, b))
                and MARK not in word)

    def learn(self, words: list[str]) -> None:
        """Encode and align new words, all of them at once."""
        ids_a = [encoding.ids for encoding in self.a.encode_batch(words, add_special_tokens=False)]
        ids_b = self.b.encode([word[1:] for word in words], num_threads=1)
        if not self.spells("".join(words), list(chain.from_iterable(ids_a)), list(chain.from_iterable(ids_b))):
            for i, (word, a, b) in enumerate(zip(words, ids_a, ids_b)):
                if not self.spells(word, a, b):
                    ids_a[i] = ids_b[i] = []
        flat_a, flat_b = (np.fromiter(chain.from_iterable(ids), np.int64) for ids in (ids_a, ids_b))
        ends_a, ends_b = np.cumsum(self.length_a[flat_a]), np.cumsum(self.length_b[flat_b])
        last = np.unique(last_overlaps(ends_a, ends_b)) if len(flat_a) else flat_a
        last_b = np.searchsorted(ends_b, ends_a[last])
        pairs = flat_b[last_b] << 32 | flat_a[last]
        texts, at_a, at_b = [], 0, 0
        text_a, text_b = ([names[i] for i in ids.tolist()] for names, ids in ((self.text_a, flat_a), (self.text_b, flat_b)))
        for end_a, end_b in zip((last + 1).tolist(), (last_b + 1).tolist()):
            texts.append(",".join(text_a[at_a:end_a]) + "|" + ",".join(text_b[at_b:end_b]))
            at_a, at_b = end_a, end_b
        n_a, n_b = (np.fromiter(map(len, ids), np.int64) for ids in (ids_a, ids_b))
        ends = np.searchsorted(last, np.cumsum(n_a))
        self.sizes = np.concatenate([self.sizes, np.stack([n_a, n_b, np.diff(ends, prepend=0)], axis=1)])
        at = 0
        for word, end in zip(words, ends.tolist()):
            self.number[word] = len(self.number)
            self.groups.append(";".join(texts[at:end]))
            self.links.append(pairs[at:end])
            at = end

    def words_of(self, texts: list[str | None]) -> list[np.ndarray]:
        """The numbers of each text's words; none if the tokens of one word don't spell it."""
        words = [WORDS(" " + text) if text else [] for text in texts]
        new = [word for word in dict.fromkeys(chain.from_iterable(words)) if word not in self.number]
        if new:
            self.learn(new)
        found = [np.fromiter(map(self.number.__getitem__, own), np.int64, len(own)) for own in words]
        return [numbers if self.sizes[numbers, 2].all() else numbers[:0] for numbers in found]


_ENCODED = [("chunk", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("groups", pa.string()),
            ("words", pa.binary()), ("pairs", pa.list_(pa.int64())), ("times", pa.list_(pa.int64())),
            ("word_ends", pa.binary()), ("word_pairs", pa.binary())]
_ENCODED_SQL = ("chunk long, n_a long, n_b long, n_groups long, groups string, words binary, "
                "pairs array<long>, times array<long>, word_ends binary, word_pairs binary")


def _chunk_rows(aligner: Aligner, chunk: int, documents: list[np.ndarray]) -> list[tuple]:
    """A row for each document with its words numbered within the chunk, and one for the chunk with the links of those words."""
    flat = np.concatenate(documents)
    known, local, seen = np.unique(flat, return_inverse=True, return_counts=True)
    links = [aligner.links[i] for i in known.tolist()]
    sizes = np.fromiter(map(len, links), np.int64, len(links))
    pairs, which = np.unique(np.concatenate(links), return_inverse=True) if links else (flat, flat)
    times = np.bincount(which, np.repeat(seen, sizes), len(pairs)).astype(np.int64)
    rows, at = [], 0
    for numbers in documents:
        text = ";".join([aligner.groups[i] for i in numbers.tolist()])
        rows.append((chunk, *aligner.sizes[numbers].sum(axis=0).tolist(), hashlib.sha256(text.encode()).hexdigest() if text else "",
                     local[at : at + len(numbers)].astype(np.uint32).tobytes(), None, None, None, None))
        at += len(numbers)
    rows.append((chunk, None, None, None, None, None, pairs, times,
                 np.cumsum(sizes).astype(np.uint32).tobytes(), which.astype(np.uint32).tobytes()))
    return rows


def align_tokens(
    docs: DataFrame, bytes_model_path: str, pieces_model_path: str, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``(key, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256)`` for each row of ``docs``.

    A space and the text are encoded by a byte-level model A (a ``tokenizers``
    file) and a piece model B (a SentencePiece file).  Where tokens of both
    end at the same byte, a group ends, and those two tokens are linked.  A
    pair of ids counts as often as the corpus links it.  ``n_best`` are the
    document's links whose pair counts most among all pairs with its B id,
    ``count_sum`` adds the counts of all its links, and ``groups_sha256``
    names its groups, written ``a1,a2|b1;a3|b2``.

    Null and empty texts, and texts that the tokens of A or B don't spell,
    have zeros and an empty name.  A text of any length is taken whole, word by
    word; a stretch without spaces is one word.  Repeated rows count each time,
    rows without a key like others.

    The driver broadcasts the two model files.  Each document is encoded once.
    Its links are summed within chunks of documents first, so what is shuffled
    for the counts is one row per chunk and pair, and no pair is hot.
    """
    with open(bytes_model_path, encoding="utf-8") as a, open(pieces_model_path, "rb") as b:
        shared = docs.sparkSession.sparkContext.broadcast((a.read(), b.read()))
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    key_type = rows.schema["key"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = hash(shared.value[1])
        if name not in _workers:
            _workers[name] = Aligner(*shared.value)
        aligner, chunk = _workers[name], TaskContext.get().partitionId() << 32

        def written(keys: pa.Array, texts: list[str | None]) -> pa.RecordBatch:
            columns = zip(*_chunk_rows(aligner, chunk, aligner.words_of(texts)))
            return pa.record_batch(
                [pa.concat_arrays([keys, pa.nulls(1, keys.type)]),
                 *[pa.array(list(values), kind) for values, (_, kind) in zip(columns, _ENCODED)]],
                names=["key", *[column for column, _ in _ENCODED]])

        for batch in batches:
            texts, waiting = [], 0
            for i, value in enumerate(batch.column(1), 1):
                texts.append(value.as_py())
                waiting += len(texts[-1] or "")
                if waiting >= CHUNK_CHARACTERS or i == batch.num_rows:
                    yield written(batch.column(0).slice(i - len(texts), len(texts)), texts)
                    texts, waiting, chunk = [], 0, chunk + 1
                    if len(aligner.number) > CACHED_WORDS:
                        aligner.forget()

    encoded = checkpointed(rows.mapInArrow(encode, f"key {key_type}, {_ENCODED_SQL}"))
    placed = encoded.where(F.col("pairs").isNotNull()).select(
        "chunk", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("chunk", "link.*")
    counts = placed.groupBy("pairs").agg(F.sum("times").alias("count")).withColumn(
        "best", F.col("count") == F.max("count").over(Window.partitionBy(F.shiftright("pairs", 32))))
    scored = placed.join(counts, "pairs").groupBy("chunk").agg(
        F.array_sort(F.collect_list(F.struct("pairs", "count", "best"))).alias("links")).select(
        "chunk", F.col("links.count").alias("counts"), F.col("links.best").alias("best"))
    chunks = encoded.where(F.col("pairs").isNotNull()).select("chunk", "word_ends", "word_pairs").join(
        scored, "chunk", "left").withColumnRenamed("chunk", "name")
    documents = encoded.where(F.col("pairs").isNull()).select("key", "chunk", "n_a", "n_b", "n_groups", "groups", "words")

    def score(documents: pa.Table, chunk: pa.Table) -> pa.Table:
        """Sums over the words of each document of one chunk, whose pairs are numbered in their order."""
        ends, pairs = (np.frombuffer(chunk.column(name)[0].as_py(), np.uint32) for name in ("word_ends", "word_pairs"))
        sums = []
        for name in ("best", "counts"):
            of_pairs = np.array(chunk.column(name)[0].as_py() or [], np.int64)
            of_words = np.diff(np.concatenate([[0], np.cumsum(of_pairs[pairs])])[np.concatenate([[0], ends])])
            sums.append(pa.array([int(of_words[np.frombuffer(words.as_py(), np.uint32)].sum())
                                  for words in documents.column("words")], pa.int64()))
        kept = [documents.column(name) for name in ("key", "n_a", "n_b", "n_groups", "n_groups")]
        return pa.table([*kept, *sums, documents.column("groups")],
                        names=["key", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    return documents.groupBy("chunk").cogroup(chunks.groupBy("name")).applyInArrow(
        score, f"key {key_type}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
               "groups_sha256 string").withColumnRenamed("key", key)
