"""Removal of repeated byte strings by induced suffix sorting.

Every byte that lies in a ``length``-byte string which also starts earlier in the
corpus is removed. Suffixes are sorted by induction, as in eSAIS (Bingmann, Fischer
and Osipov, 2013): the suffixes at sampled positions are sorted directly, and the
order and common-prefix length of the suffixes one byte further left follow from the
byte in front and the order already known, again and again.

The samples are minimizers: each ``length``-byte string contains one, chosen by its
content alone. Equal strings therefore have equal samples at equal places, so a shard
of suffixes is all that share one sample, and no string's repeats lie in two shards.
Samples that occur once have no repeats and are dropped before any text is moved.

A shard's tuples wait in a queue ordered by (shard, byte in front, rank), and each
carries the common-prefix length with the tuple before it. A shard of more than
``LARGE`` bytes goes to unnamed files of its task instead, dealt out by a longer sample,
and again by a still longer one where a part is too large (``LargeShard``). Memory thus
stays bounded however many different texts surround one sample.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE = 24
#: Bytes of one array that a task holds in memory; larger ones are mapped from disk.
IN_MEMORY = 64 << 20
#: Bytes of segments that are sorted together; a larger shard is sorted alone.
TOGETHER = 8 << 20
#: Bytes of segments in one shard beyond which it is split on disk.
LARGE = 32 << 20
#: Files that a large shard is dealt out to.
FILES = 16
BASE = np.uint64(0x9E3779B97F4A7C15)
#: Stands for a NULL id, and comes after all others.
LAST = (1 << 63) - 1
PLACE = np.uint64((1 << 32) - 1)
_POWERS: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_POWERS[0]) < n:
        inverse = np.uint64(pow(int(BASE), -1, 1 << 64))
        for k, base in enumerate((BASE, inverse)):
            steps = np.full(2 * n, base, np.uint64)
            steps[0] = 1
            _POWERS[k] = np.cumprod(steps)
    return _POWERS[0][:n], _POWERS[1][:n]


def samples(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The minimizers of all ``length``-byte strings of ``data``.

    Returns their hashes and places, and the first and last start of the strings that each one stands for.
    """
    size = min(SAMPLE, length)
    if len(data) < length:
        return np.zeros(0, np.int64), *[np.zeros(0, np.int64)] * 3
    power, inverse = _powers(len(data))
    prefix = np.concatenate((np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power)))
    hashes = (prefix[size:] - prefix[:-size]) * inverse[: len(data) - size + 1]
    hashes = (hashes ^ hashes >> np.uint64(32)) * BASE
    hashes ^= hashes >> np.uint64(29)
    least = hashes & ~PLACE | np.arange(len(hashes), dtype=np.uint64)
    width, done = length - size + 1, 1
    while done < width:
        step = min(done, width - done)
        least = np.minimum(least[:-step], least[step:])
        done += step
    place = (least & PLACE).astype(np.int64)
    first = np.concatenate(([0], np.flatnonzero(place[1:] != place[:-1]) + 1))
    last = np.concatenate((first[1:], [len(place)])) - 1
    return hashes[place[first]].view(np.int64), place[first], first, last


def _room(n: int, kind: type) -> np.ndarray:
    """An array of ``n`` items, in memory or in an unnamed file."""
    if n * np.dtype(kind).itemsize <= IN_MEMORY:
        return np.empty(n, kind)
    return np.memmap(tempfile.TemporaryFile(), dtype=kind, mode="w+", shape=(n,))


class InductionQueue:
    """Suffix tuples in order of (shard, byte in front, rank), each with its common-prefix length.

    ``advance`` takes the tuples in their present order with the byte in front of each,
    and leaves the order of the suffixes that begin with that byte.
    """

    def __init__(self, shard: np.ndarray, item: np.ndarray, common: np.ndarray):
        self.shard, self.item, self.common = shard, item, common

    def keep(self, which: np.ndarray) -> None:
        """Drops tuples; a neighbour's common prefix is the least of those it now spans."""
        chosen = np.flatnonzero(which)
        if len(chosen) < len(which):
            starts = np.concatenate(([0], chosen[:-1] + 1))[: len(chosen)]
            common = np.minimum.reduceat(self.common, starts) if len(chosen) else self.common[:0]
            if len(chosen):
                # The last range runs to the end of the array; only its part up to the tuple counts.
                common[-1] = self.common[starts[-1] : chosen[-1] + 1].min()
            self.shard, self.item, self.common = self.shard[chosen], self.item[chosen], common
            self._cut()

    def _cut(self) -> None:
        self.common[np.flatnonzero(np.concatenate(([True], self.shard[1:] != self.shard[:-1]))[: len(self.shard)])] = 0

    def advance(self, front: np.ndarray) -> None:
        key = _room(len(front), np.int64)
        key[:] = self.shard * 256 + front
        order = np.argsort(key, kind="stable")
        key = key[order]
        common = np.zeros(len(order), np.int64)
        same = np.flatnonzero(key[1:] == key[:-1]) + 1
        low, high = order[same - 1] + 1, order[same] + 1
        common[same] = self.common[high - 1]
        apart = np.flatnonzero(high - low > 1)
        if len(apart):
            # Between two tuples that were not neighbours lies a range; its least common prefix is theirs.
            bounds = np.column_stack((low[apart], high[apart])).ravel()
            common[same[apart]] = np.minimum.reduceat(np.append(self.common, 0), bounds)[::2]
        common[same] += 1
        self.shard, self.item, self.common = self.shard[order], self.item[order], common


def first_starts(shard: np.ndarray, texts: list[bytes], place: np.ndarray, low: np.ndarray, high: np.ndarray, rank: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The strings that have no equal one of smaller ``rank`` in their shard.

    Segment i is ``texts[i]`` with its sample at ``place[i]``; its strings start from
    ``low[i]`` to ``high[i]`` bytes before the sample. ``rank`` orders the segments by
    where they stand in the corpus. Returns (segment, bytes before the sample).
    """
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    begin = np.cumsum(sizes) - sizes
    flat = _room(int(sizes.sum()), np.uint8)
    flat[:] = np.frombuffer(b"".join(texts), np.uint8)
    tails = [t[p:] for t, p in zip(texts, place.tolist())]
    order = np.array(sorted(range(len(texts)), key=lambda i: (shard[i], tails[i])), np.int64)
    common = np.zeros(len(order), np.int64)
    for k in range(1, len(order)):
        i, j = order[k - 1], order[k]
        if shard[i] == shard[j]:
            common[k] = _common_prefix(tails[i], tails[j])
    queue = InductionQueue(shard[order], order, common)
    found = []
    sample = begin + place
    for before in range(int(high.max(initial=0)) + 1):
        if before:
            queue.keep(high[queue.item] >= before)
            queue.advance(flat[sample[queue.item] - before])
        starts = np.flatnonzero(queue.common < length)
        item = queue.item
        inside = low[item] <= before
        # Equal strings are neighbours whose common prefixes reach the length; the one of least rank stays.
        least = np.minimum.reduceat(np.where(inside, rank[item], np.iinfo(np.int64).max), starts)
        own = inside & (rank[item] == np.repeat(least, np.diff(np.append(starts, len(item)))))
        found.append((item[own], np.full(own.sum(), before)))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


class LargeShard:
    """Segments around one sample, on disk, in parts that fit in memory.

    A string of ``length`` bytes that contains the sample begins fewer than ``step`` bytes
    before it, and then also holds the ``step`` bytes behind it, or it holds the ``step``
    bytes in front. Either way it contains a sample longer by ``step``. Segments are cut
    into these two kinds of strings and dealt out by the longer sample, so equal strings
    still meet. Once the sample is as long as the strings, only equal strings are left
    together, and of those one is kept.

    A segment is (bytes, low, high): its strings start from ``low`` to ``high`` bytes
    before the sample, which stands at ``high``. It comes with the place of its first copy.
    """

    KINDS = pa.schema([("segment", pa.binary()), ("low", pa.int32()), ("high", pa.int32()), ("doc", pa.int64()), ("tie", pa.int64()), ("start", pa.int32())])

    def __init__(self, length: int, limit: int, sample: int, depth: int = 0):
        self.length, self.limit, self.sample, self.depth = length, limit, sample, depth
        self.step = (length - sample + 1) // 2
        self.files = [tempfile.TemporaryFile() for _ in range(FILES)]
        self.writers = [pa.ipc.new_stream(file, self.KINDS) for file in self.files]

    def add(self, rows: Iterable[tuple]) -> None:
        """Takes rows (segment, low, high, doc, tie, start)."""
        parts: list[dict[tuple, tuple]] = [{} for _ in self.files]
        width = self.sample + self.step
        for row in rows:
            for segment, low, high, *at in self._longer(*row):
                part = parts[hash((segment[high : high + width], self.depth)) % FILES]
                _keep_first(part, (segment, low, high), tuple(at))
        for part, writer in zip(parts, self.writers):
            if part:
                columns = zip(*[(*segment, *at) for segment, at in part.items()])
                writer.write_batch(pa.RecordBatch.from_arrays([pa.array(c, kind.type) for c, kind in zip(columns, self.KINDS)], schema=self.KINDS))

    def _longer(self, segment: bytes, low: int, high: int, doc: int, tie: int, start: int) -> Iterator[tuple]:
        step = self.step
        if not step:
            yield segment, low, high, doc, tie, start
            return
        if low < step:
            top = min(high, step - 1)
            yield segment[high - top :], low, top, doc, tie, start + high - top
        if high >= step:
            bottom = max(low, step)
            yield segment[: high - bottom + self.length], bottom - step, high - step, doc, tie, start

    def parts(self) -> Iterator[list[tuple]]:
        """All rows, in lists of at most about ``limit`` bytes of segments; equal strings are in one list."""
        for writer in self.writers:
            writer.close()
        for file in self.files:
            file.seek(0)
            known: dict[tuple, tuple] = {}
            size, deeper = 0, None
            for batch in pa.ipc.open_stream(file):
                rows = zip(*[c.to_pylist() for c in batch.columns])
                if deeper:
                    deeper.add(rows)
                    continue
                for segment, low, high, *at in rows:
                    size += len(segment) * _keep_first(known, (segment, low, high), tuple(at))
                if size > self.limit:
                    deeper = LargeShard(self.length, self.limit, self.sample + self.step, self.depth + 1)
                    deeper.add((*segment, *at) for segment, at in known.items())
                    known = {}
            file.close()
            if deeper:
                yield from deeper.parts()
            elif known:
                yield [(*segment, *at) for segment, at in known.items()]


def shard_rows(columns: list[np.ndarray]) -> Iterator[tuple]:
    """Rows for a ``LargeShard`` from columns (hash, segment, place, low, high, doc, tie, start)."""
    _, segments, _, *numbers = columns
    return zip(segments, *[c.tolist() for c in numbers])


def _keep_first(known: dict[tuple, tuple], segment: tuple, at: tuple) -> bool:
    """Notes where a segment stands first; true if it is new."""
    before = known.get(segment)
    if before is None or at < before:
        known[segment] = at
    return before is None


def _common_prefix(a: bytes, b: bytes) -> int:
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n
    differ = int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")
    return n - (differ.bit_length() + 7) // 8


def _ranges(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted numbers as ranges [start, end)."""
    if not len(numbers):
        return numbers, numbers
    cut = np.flatnonzero(np.diff(numbers) > 1)
    return numbers[np.concatenate(([0], cut + 1))], numbers[np.concatenate((cut, [len(numbers) - 1]))] + 1


def remove_repeats(df: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 100, return_text: bool = False, large: int = LARGE) -> DataFrame:
    """What is left of each text without its repeated bytes.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` and, if asked for,
    ``kept``, the remaining bytes. Texts are their UTF-8 bytes; NULL counts as empty.
    A string starts earlier if its document has a smaller id, or at an earlier place of
    the same document. Ids are whole numbers; NULL comes last. Documents with equal ids
    are ordered by a hash of their texts; rows equal in both count as one document and
    get one result. Shards of more than ``large`` bytes are split on disk.
    """
    ids = df.agg(F.count("*").alias("n"), F.countDistinct(doc_id).alias("d")).first()
    number = F.coalesce(F.col(doc_id).cast("long"), F.lit(LAST))
    # Neither a literal 0 nor nullable: both would change one of the plans that share an exchange.
    tie = F.coalesce(number % 1, F.lit(0)) if ids["n"] == ids["d"] else F.xxhash64(F.col(text))
    docs = df.select(number.alias("doc"), tie.alias("tie"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("data"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, size = [], 0
            for i in range(batch.num_rows):
                hashes = samples(np.frombuffer(batch.column(2)[i].as_py(), np.uint8), length)[0]
                held.append((np.full(len(hashes), i), hashes, np.arange(len(hashes), dtype=np.int32)))
                size += len(hashes)
                if size > 500_000 or i == batch.num_rows - 1:
                    row, hashes, number = (np.concatenate(x) for x in zip(*held))
                    yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row)), batch.column(1).take(pa.array(row)), pa.array(hashes), pa.array(number)], ["doc", "tie", "hash", "number"])
                    held, size = [], 0

    found = docs.mapInArrow(find, "doc bigint, tie bigint, hash bigint, number int")
    repeated = found.groupBy("hash").agg(F.count("*").alias("n")).filter("n > 1").select("hash")
    shared = found.join(repeated, "hash").groupBy("doc", "tie").agg(F.collect_set("number").alias("numbers"))
    # Texts are dealt out by document once; the last step below reads the same exchange again.
    suspects = docs.join(shared, ["doc", "tie"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_seen: dict[tuple, tuple] = {}
        size = 0

        def out() -> pa.RecordBatch:
            rows = [(*segment, *at) for segment, at in first_seen.items()]
            kinds = [pa.int64(), pa.binary(), pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int32()]
            return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], ["hash", "segment", "place", "low", "high", "doc", "tie", "start"])

        for batch in batches:
            for i in range(batch.num_rows):
                doc, tie, data = (batch.column(k)[i].as_py() for k in range(3))
                own = np.sort(batch.column(3)[i].values.to_numpy())
                hashes, place, first, last = (x[own] for x in samples(np.frombuffer(data, np.uint8), length))
                for h, p, a, b in zip(hashes.tolist(), place.tolist(), first.tolist(), last.tolist()):
                    segment, at = (h, data[a : b + length], p - a, p - b, p - a), (doc, tie, a)
                    known = first_seen.get(segment)
                    if known is None or at < known:
                        first_seen[segment] = at
                        size += (known is None) * (b - a + length + 300)
                if size > IN_MEMORY:
                    yield out()
                    first_seen.clear()
                    size = 0
        if first_seen:
            yield out()

    # Of equal segments only the first can hold a first string. Tasks drop most of the others before the shuffle.
    segments = suspects.select("doc", "tie", "data", "numbers").mapInArrow(cut, "hash bigint, segment binary, place int, low int, high int, doc bigint, tie bigint, start int")
    distinct = (
        segments.repartition("hash").groupBy("hash", "segment", "place", "low", "high")
        .agg(F.min(F.struct("doc", "tie", "start")).alias("at")).select("hash", "segment", "place", "low", "high", "at.*")
    )

    def solve(columns: list[np.ndarray]) -> pa.RecordBatch:
        hashes, texts, place, low, high, doc, tie, start = columns
        shard = np.concatenate(([0], np.cumsum(hashes[1:] != hashes[:-1])))
        rank = np.empty(len(doc), np.int64)
        rank[np.lexsort((start, tie, doc))] = np.arange(len(doc))
        item, before = first_starts(shard, list(texts), place.astype(np.int64), low.astype(np.int64), high.astype(np.int64), rank, length)
        at = start[item] + place[item] - before
        order = np.lexsort((at, item))
        item, at = item[order], at[order]
        new = np.flatnonzero(np.concatenate(([True], (item[1:] != item[:-1]) | (at[1:] != at[:-1] + 1))))
        end = np.append(new[1:], len(item)) - 1
        item = item[new]
        return pa.RecordBatch.from_arrays([pa.array(doc[item]), pa.array(tie[item]), pa.array(at[new].astype(np.int32)), pa.array(at[end].astype(np.int32) + np.int32(1))], ["doc", "tie", "a", "b"])

    def solve_large(shard: LargeShard) -> Iterator[pa.RecordBatch]:
        for rows in shard.parts():
            texts, low, high, doc, tie, start = zip(*rows)
            yield solve([np.zeros(len(rows), np.int64), texts, *map(np.array, (high, low, high, doc, tie, start))])

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = []
        size = 0
        on_disk, sample = None, 0
        for batch in batches:
            columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            if on_disk:
                own = int(np.searchsorted(columns[0], sample, "right"))
                on_disk.add(shard_rows([c[:own] for c in columns]))
                columns = [c[own:] for c in columns]
                if len(columns[0]):
                    yield from solve_large(on_disk)
                    on_disk = None
            if not len(columns[0]):
                continue
            size += sum(map(len, columns[1]))
            held.append(columns)
            if size >= TOGETHER or size >= large:
                whole = [np.concatenate(x) for x in zip(*held)]
                last = int(np.searchsorted(whole[0], whole[0][-1]))
                if last:
                    yield solve([c[:last] for c in whole])
                held = [[c[last:] for c in whole]]
                size = sum(map(len, held[0][1]))
                if size >= large:
                    on_disk, sample = LargeShard(length, large, min(SAMPLE, length)), whole[0][-1]
                    on_disk.add(shard_rows(held[0]))
                    held, size = [], 0
        if on_disk:
            yield from solve_large(on_disk)
        if held:
            yield solve([np.concatenate(x) for x in zip(*held)])

    firsts = (
        distinct.sortWithinPartitions("hash").mapInArrow(sort, "doc bigint, tie bigint, a int, b int")
        .groupBy("doc", "tie").agg(F.collect_list(F.struct("a", "b")).alias("firsts"))
    )

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i in range(batch.num_rows):
                data = batch.column(1)[i].as_py()
                gone = np.zeros(0, np.int64)
                if batch.column(2)[i].is_valid:
                    _, _, first, last = samples(np.frombuffer(data, np.uint8), length)
                    own = batch.column(2)[i].values.to_numpy()
                    change = np.zeros(len(data) + 1, np.int64)
                    np.add.at(change, first[own], 1)
                    np.add.at(change, last[own] + 1, -1)
                    for span in batch.column(3)[i].as_py() or ():
                        change[span["a"]] -= 1
                        change[span["b"]] += 1
                    covered = np.concatenate(([0], np.cumsum(np.cumsum(change)[:-1] > 0)))
                    gone = np.flatnonzero(covered[1:] > covered[np.maximum(np.arange(1, len(data) + 1) - length, 0)])
                starts, ends = _ranges(gone)
                kept = b"".join(data[a:b] for a, b in zip([0, *ends.tolist()], [*starts.tolist(), len(data)]))
                rows.append((len(data), len(gone), len(starts), hashlib.sha256(kept).hexdigest(), *([kept] if return_text else [])))
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
            columns = [pa.array(list(x), kind) for x, kind in zip(zip(*rows), kinds)] if rows else [pa.array([], k) for k in kinds[: 4 + return_text]]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"][: 5 + return_text])

    id_type = df.schema[doc_id].dataType.simpleString()
    answer = f"doc_id {id_type}, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string" + ", kept binary" * return_text
    own_id = F.when(F.col("doc") != LAST, F.col("doc")).cast(id_type).alias("doc_id")
    return docs.join(shared.join(firsts, ["doc", "tie"], "left"), ["doc", "tie"], "left").select(own_id, "data", "numbers", "firsts").mapInArrow(strip, answer)
