"""Removing byte strings that already occur in an earlier document."""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runlens.functions.lineage import checkpointed

GRAM = 24
"""Bytes of the short strings by which repeats find each other.

Long enough that different passages seldom share one by chance, also among
very many texts, as each such meeting is compared byte by byte.
"""
LONGEST_RUN = 2**15 - 1
"""Strings in a run; longer runs, as in periodic text, are cut."""
SLICE = 500_000
"""Bytes of text that are hashed at once; longer texts are cut into overlapping slices."""
SENT = 32_000_000
"""Bytes of text whose runs leave a task together."""
CROWD = 10_000
"""Runs with one lead that are compared in one task; beyond, they are split into their strings."""

SETTLED = 0
"""Stands for the content of runs that need no further look."""

_BASE = 0x9E3779B97F4A7C15
_CODES = np.random.default_rng(7).integers(1, 2**64, 256, np.uint64)


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, as many as the longest slice so far needs."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def of(cls, size: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < size:
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
                factors = np.full(size, base, np.uint64)
                factors[0] = 1
                setattr(cls, name, np.multiply.accumulate(factors))
        return cls.up[:size], cls.down[:size]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def lead_runs(texts: list[bytes], length: int, gram: int = GRAM) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring ``length``-byte strings that have the same lead, over all texts.

    The lead of a string is the smallest hash of a string of ``gram`` bytes in it,
    so equal strings have equal leads wherever they stand.  Returns the text's number,
    the offset of the run's first string, the number of strings, the lead, and
    a hash of all the run's bytes.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    if len(data) < length:
        return tuple(np.empty(0, t) for t in (np.int64, np.int64, np.int64, np.int64, np.int64))
    up, down = _Powers.of(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * up[:-1], out=sums[1:])
    gram = min(gram, length)
    lead = _mixed((sums[gram:] - sums[:-gram]) * down[: len(data) - gram + 1])
    width, reach = length - gram + 1, 1
    while 2 * reach <= width:
        lead = np.minimum(lead[:-reach], lead[reach:])
        reach *= 2
    if reach < width:
        lead = np.minimum(lead[: reach - width], lead[width - reach :])
    text = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    whole = text[: len(lead)] == text[length - 1 :]
    change = np.ones(len(lead) + 1, bool)
    change[1:-1] = (lead[1:] != lead[:-1]) | (whole[1:] != whole[:-1])
    cuts = np.flatnonzero(change)
    starts, ends = cuts[:-1][whole[cuts[:-1]]], cuts[1:][whole[cuts[:-1]]]
    parts = -(-(ends - starts) // LONGEST_RUN)
    part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    starts, ends = np.repeat(starts, parts) + part * LONGEST_RUN, np.repeat(ends, parts)
    ends = np.minimum(ends, starts + LONGEST_RUN)
    content = _mixed((sums[ends + length - 1] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
    first = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    return text[starts], starts - first[text[starts]], ends - starts, lead[starts].view(np.int64), content.view(np.int64)


def suffix_ranks(data: np.ndarray, length: int, at: np.ndarray | None = None) -> np.ndarray:
    """Rank of the suffixes at the given bytes, or at every byte, by their first ``length`` bytes.

    Equal ranks mean equal bytes.  The last suffixes count as if zeros followed.
    Only the given suffixes are sorted, by eight bytes at a time, the last ones first.
    """
    at = np.arange(len(data)) if at is None else at
    words, known = np.concatenate([data, np.zeros(length, np.uint8)]).astype(np.uint64), 1
    while known < min(8, length):
        step = min(known, length - known)
        words[:-known] = words[:-known] << np.uint64(8 * step) | words[known:] >> np.uint64(8 * (known - step))
        known += step
    # The last eight bytes may overlap those before: they are only looked at where these are equal.
    keys = [words[at + offset] for offset in (*range(0, length - known, known), length - known)]
    order = np.lexsort(keys[::-1])
    new = np.arange(len(order)) == 0
    for key in keys:
        new[1:] |= np.diff(key[order]) != 0
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(new)
    return ranks


def previous_smaller(values: np.ndarray) -> np.ndarray:
    """Index of the nearest smaller value before each value, -1 without one.

    Minima over 1, 2, 4, ... neighbours tell how far each value may step back.
    """
    minima = [values]
    while 2 ** len(minima) <= len(values):
        reach, low = 2 ** (len(minima) - 1), minima[-1].copy()
        low[reach:] = np.minimum(minima[-1][reach:], minima[-1][:-reach])
        minima.append(low)
    at = np.arange(len(values)) - 1
    for level in reversed(range(len(minima))):
        at = np.where((at >= 0) & (minima[level][at] >= values), at - 2**level, at)
    return np.maximum(at, -1)


def earlier_matches(documents: np.ndarray, runs: list[bytes], length: int) -> list[np.ndarray]:
    """For each string of ``length`` bytes in each run, whether a smaller document has it too.

    Among all suffixes of smaller documents, the nearest ones before and after a
    suffix in suffix order share the most bytes with it: its longest previous
    factor.  It matters only whether that factor has ``length`` bytes, so the
    order looks no further than that.
    """
    counts = np.array([len(run) - length + 1 for run in runs])
    first = np.concatenate([[0], np.cumsum([len(run) for run in runs])[:-1]])
    owner = np.repeat(np.arange(len(runs)), counts)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts) + first[owner]
    ranks = suffix_ranks(np.frombuffer(b"".join(runs), np.uint8), length, at)
    order = np.argsort(ranks)
    same = np.zeros(len(order) + 1, bool)
    same[1:-1] = ranks[order[1:]] == ranks[order[:-1]]
    # A suffix unlike both of its neighbours has no factor of this length.
    order = order[same[1:] | same[:-1]]
    document = np.unique(documents, return_inverse=True)[1][owner[order]]
    before = previous_smaller(document)
    after = len(order) - 1 - previous_smaller(document[::-1])[::-1]
    suffix = np.append(ranks[order], 0)
    earlier = np.zeros(len(owner), bool)
    earlier[order] = (suffix[before] == suffix[:-1]) | (suffix[after] == suffix[:-1])
    return np.split(earlier, np.cumsum(counts)[:-1])


def packed_places(starts: np.ndarray, counts: np.ndarray, checks: np.ndarray | int) -> np.ndarray:
    """Offset, number of strings and the text's check bits of each run in one number."""
    return starts | counts << 31 | checks << 46


def unpacked_places(places: list[int], check: int) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and numbers of strings of the runs that belong to the text with these check bits."""
    packed = np.array(places, np.int64)
    packed = packed[packed >> 46 == check]
    return packed & 2**31 - 1, packed >> 31 & LONGEST_RUN


def check_bits(text: bytes) -> int:
    """Tells the texts of rows that repeat a key apart."""
    return zlib.crc32(text) >> 15


def settle_copies(rank: np.ndarray, content: np.ndarray) -> np.ndarray:
    """Which runs stand in full in a document of smaller rank among the given ones."""
    order = np.lexsort((rank, content))
    new = np.ones(len(order), bool)
    new[1:] = np.diff(content[order]) != 0
    settled = np.empty(len(order), bool)
    settled[order] = rank[order] > rank[order][np.flatnonzero(new)][np.cumsum(new) - 1]
    return settled


def remove_repeated_spans(docs: DataFrame, length: int = 50, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row of ``docs`` without the bytes of strings that start in a document with a smaller key too.

    A string has ``length`` bytes of UTF-8.  Returns the key, ``n_bytes``,
    ``n_removed``, ``n_spans`` (maximal removed runs), ``kept_sha256`` and
    ``kept``, the bytes that are left.  Strings are looked up in the input, not
    in what is left of it.  A null text counts as empty.  A row without a key
    is kept whole and is no reason to remove anything.  Rows that repeat a key
    are one document: nothing is removed from one because of another.  Texts may
    be as long as a row can hold; a task needs memory for a few copies of one.

    Neighbouring strings are handled as runs that share a lead, about one run
    for 17 bytes.  Copies of whole runs count once: all but the first document's
    are removed, those within a batch of rows before they are shuffled, so the
    runs of a passage that very many documents share mostly stay where they are.
    The different runs of a lead are put in suffix order, where the previous and
    next smaller documents give each string's longest previous factor.  Where
    very many runs share a lead, as around a common phrase, each of their
    strings becomes a lead of its own, so that no task gets them all.
    """
    content = F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary")
    rows = docs.select(F.col(key).alias("key"), content.alias("text"))
    key_type = rows.schema["key"].dataType.simpleString()

    def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            checks = np.array([check_bits(t) for t in texts], np.int64)
            rank = np.unique(batch.column(0).to_numpy(zero_copy_only=False), return_inverse=True)[1]
            for slices in _packs(_slices(texts, length), SENT):
                found = []
                for part in _packs(slices, SLICE):
                    owners, offsets, pieces = zip(*part)
                    number, start, *rest = lead_runs(list(pieces), length)
                    found.append((np.array(owners)[number], start + np.array(offsets)[number], *rest))
                number, start, count, lead, whole = map(np.concatenate, zip(*found))
                place = packed_places(start, count, checks[number])
                settled = settle_copies(rank[number], whole)
                lead[settled], whole[settled] = whole[settled] ^ place[settled] * 31, SETTLED
                yield pa.record_batch(
                    [batch.column(0).take(pa.array(number)), pa.array(place), pa.array(lead), pa.array(whole)],
                    names=["key", "place", "lead", "content"])

    same_lead, same_run = Window.partitionBy("lead"), Window.partitionBy("lead", "content")
    settled = F.col("content") == SETTLED
    shared = (
        rows.where(F.col("key").isNotNull() & (F.octet_length("text") >= length))
        .mapInArrow(find_runs, f"key {key_type}, place long, lead long, content long")
        .withColumn("first", F.min("key").over(same_lead)).withColumn("last", F.max("key").over(same_lead))
        .withColumn("differ", F.min("content").over(same_lead) != F.max("content").over(same_lead))
        .where(settled | (F.col("first") != F.col("last")))
        .withColumn("copied", settled | (F.col("key") > F.min("key").over(same_run)))
        .where(F.col("copied") | F.col("differ"))
        .withColumn("crowded", (F.count_if(~F.col("copied")).over(same_lead) > CROWD).cast("long"))
    )
    places = checkpointed(shared.groupBy("key").agg(
        F.collect_list(F.when(F.col("copied"), F.col("place"))).alias("copied"),
        F.collect_list(F.when(~F.col("copied"), F.col("place"))).alias("open"),
        # The last bit of a lead tells whether it is crowded.
        F.collect_list(F.when(~F.col("copied"), F.col("lead").bitwiseAND(-2).bitwiseOR(F.col("crowded")))).alias("leads")))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0)
            rank = np.unique(keys.to_numpy(zero_copy_only=False), return_inverse=True)[1]
            for part in _packs(_open_runs(batch, length), SENT):
                owner, place, lead, runs = zip(*part)
                owner, place, lead = np.array(owner), np.array(place, np.int64), np.array(lead, np.int64)
                crowded = lead & 1 == 1
                few = np.flatnonzero(~crowded)
                yield pa.record_batch(
                    [keys.take(pa.array(owner[few])), pa.array(place[few]), pa.array(lead[few]),
                     pa.array([runs[i] for i in few], pa.binary())], names=["key", "place", "lead", "run"])
                if crowded.any():
                    many = np.flatnonzero(crowded)
                    number, start, count, lead, whole = lead_runs([runs[i] for i in many], length, gram=length)
                    number = many[number]
                    string = packed_places((place[number] & 2**31 - 1) + start, count, place[number] >> 46)
                    # A string that the batch has in a smaller document needs no comparison: its run is left out.
                    settled = settle_copies(rank[owner[number]], whole)
                    lead[settled] = whole[settled] ^ string[settled] * 31
                    yield pa.record_batch(
                        [keys.take(pa.array(owner[number])), pa.array(string), pa.array(lead),
                         pa.array([None if done else runs[i][a : a + n + length - 1]
                                   for i, a, n, done in zip(number, start, count, settled)], pa.binary())],
                        names=["key", "place", "lead", "run"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["key", "place"]
        for table in _whole_groups(batches, "lead"):
            known = table.column("run").is_null()
            yield from table.filter(known).select(names).to_batches()
            table = table.filter(pc.invert(known)).combine_chunks()
            if not table.num_rows:
                continue
            places = table.column("place").to_numpy()
            matched = earlier_matches(table.column("key").to_numpy(), table.column("run").to_pylist(), length)
            owners, found = [], []
            for i, mask in enumerate(matched):
                if mask.any():
                    edges = np.flatnonzero(np.diff(mask.astype(np.int8), prepend=0, append=0)).reshape(-1, 2)
                    start, check = places[i] & 2**31 - 1, places[i] >> 46
                    found.append(packed_places(start + edges[:, 0], edges[:, 1] - edges[:, 0], check))
                    owners += [i] * len(edges)
            own = table.column("key").combine_chunks().take(pa.array(owners, pa.int64()))
            yield pa.record_batch([own, pa.array(np.concatenate(found) if found else [], pa.int64())], names=names)

    # Both joins keep all texts, so that Spark deals the texts out once and reads them twice.
    matched = (
        rows.join(places.select("key", "open", "leads"), "key", "left")
        .mapInArrow(fetch, f"key {key_type}, place long, lead long, run binary")
        .repartition("lead").sortWithinPartitions("lead")
        .mapInArrow(compare, f"key {key_type}, place long")
        .groupBy("key").agg(F.collect_list("place").alias("matched"))
    )
    removed = places.select("key", "copied").join(matched, "key", "left").select(
        "key", F.concat("copied", F.coalesce("matched", F.array().cast("array<bigint>"))).alias("places"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = []
            for value, places in zip(batch.column(1), batch.column(2)):
                whole, spans = value.as_py(), 0
                left = whole
                if places.is_valid and len(places):
                    starts, counts = unpacked_places(places.as_py(), check_bits(whole))
                    gaps = _gaps(starts, starts + counts + length - 1, len(whole))
                    spans, left = len(gaps) - 1, b"".join([whole[a:b] for a, b in gaps])
                results.append((len(whole), len(whole) - len(left), spans, hashlib.sha256(left).hexdigest(), left))
            columns = zip(*results) if results else [[]] * 5
            types = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
            yield pa.record_batch([batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types))],
                                  names=["key", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return (
        rows.join(removed, "key", "left")
        .mapInArrow(cut, f"key {key_type}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
        .withColumnRenamed("key", key)
    )


def _slices(texts: list[bytes], length: int) -> Iterator[tuple[int, int, bytes]]:
    """Number of the text, offset and bytes of slices that together hold each string once."""
    for i, text in enumerate(texts):
        for offset in range(0, len(text) - length + 1, SLICE):
            yield i, offset, text[offset : offset + SLICE + length - 1]


def _open_runs(batch: pa.RecordBatch, length: int) -> Iterator[tuple[int, int, int, bytes]]:
    """Row number, place, lead and bytes of the runs that must be compared, for rows of key, text, places and leads."""
    for i, (_, value, wanted, leads) in enumerate(zip(*batch.columns)):
        if not wanted.is_valid or not len(wanted):
            continue
        whole = value.as_py()
        check, places, leads = check_bits(whole), wanted.values.to_numpy(), leads.values.to_numpy()
        own = places >> 46 == check
        for place, lead in zip(places[own].tolist(), leads[own].tolist()):
            start = place & 2**31 - 1
            yield i, place, lead, whole[start : start + (place >> 31 & LONGEST_RUN) + length - 1]


def _packs(items: Iterable[tuple], size: int) -> Iterator[list[tuple]]:
    """The items in lists, each closed once the bytes that its items end with reach ``size``."""
    pack, held = [], 0
    for item in items:
        pack.append(item)
        held += len(item[-1])
        if held >= size:
            yield pack
            pack, held = [], 0
    if pack:
        yield pack


def _gaps(starts: np.ndarray, ends: np.ndarray, size: int) -> list[tuple[int, int]]:
    """What the given ranges leave of ``size`` bytes: the parts before, between and after them, empty ones at the ends too."""
    order = np.argsort(starts)
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.flatnonzero(starts[1:] > reach[:-1]) + 1
    lefts = np.concatenate([[0], reach[new - 1], reach[-1:]])
    rights = np.concatenate([starts[:1], starts[new], [size]])
    return list(zip(lefts.tolist(), rights.tolist()))


def _whole_groups(batches: Iterator[pa.RecordBatch], name: str) -> Iterator[pa.Table]:
    """The rows of sorted batches, cut only between different values of the column ``name``."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column(name).to_numpy()
        if waiting and values[0] != waiting[-1].column(name)[-1].as_py():
            yield pa.Table.from_batches(waiting)
            waiting = []
        cut = int(np.flatnonzero(values == values[-1])[0])
        if cut:
            yield pa.Table.from_batches([*waiting, batch.slice(0, cut)])
            waiting = []
        waiting.append(batch.slice(cut))
    if waiting:
        yield pa.Table.from_batches(waiting)
