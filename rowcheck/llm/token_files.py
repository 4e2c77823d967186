"""Token ids of a corpus in compact files that many tasks can decode at once.

``write_token_files`` turns texts into the ids of a ``tokenizers`` file, orders them by
document and codes them with a range asymmetric numeral system (rANS). All blocks share
one static table of frequencies, counted over the whole corpus. A block holds whole
documents and is coded on its own, its ids dealt in turn to up to ``LANES`` states that
numpy advances together. The file keeps for each block a checkpoint (how many ids stand
before it, which documents it holds, and the states from which decoding starts) and a
checksum, so that any block can be read alone.

The files are the Parquet tables ``blocks`` and ``frequencies`` of one folder: Spark
commits them whole, splits them among readers, and finds them in any store.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Frequencies add up to two to this power; it bounds the vocabulary.
SCALE_BITS = 20
SLOTS = 1 << SCALE_BITS
#: States lie from LOWEST up to 2**32 times as much; they shed and take in 32 bits at a time.
LOWEST = np.uint64(1 << 31)
LANES = 1024
#: A block ends with the document that brings it to so many ids.
BLOCK_IDS = 1 << 17
#: Characters that are tokenized at a time, and words whose ids a task remembers before it starts afresh.
SLICE, REMEMBERED = 1 << 22, 2_000_000
#: A character that stands between words when many are tokenized at once.
MARK = "\x00"


class TextEncoder:
    """Gives the ids that the tokenizer gives a whole text, without its begin and end tokens.

    Where the tokenizer drops white space and never looks across it, every word is
    tokenized once and then remembered.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        a, mark, b = self.ids("ab"), self.ids(MARK), self.ids("B.c")
        by_words = len(mark) == 1 and self.ids(f"ab {MARK}\nB.c ") == [*a, *mark, *b]
        self.mark = mark[0] if by_words else None
        self.forget()

    def forget(self) -> None:
        """Starts with no known words. Their ids lie end to end in ``held``, of which ``filled`` are in use."""
        self.known: dict[str, int] = {}
        self.first = self.size = np.zeros(0, np.int32)
        self.held, self.filled = np.zeros(1 << 16, np.uint32), 0

    def ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def learn(self, words: list[str]) -> None:
        """Tokenizes new words, many at once."""
        plain, odd = [w for w in words if MARK not in w], [w for w in words if MARK in w]
        parts, sizes = [], []
        for at in range(0, len(plain), 200):
            ids = np.array(self.ids("".join(f"{w} {MARK} " for w in plain[at : at + 200])), np.uint32)
            ends = np.flatnonzero(ids == self.mark)
            parts.append(np.delete(ids, ends))
            sizes.append(np.diff(ends, prepend=-1) - 1)
        for word in odd:
            parts.append(np.array(self.ids(word), np.uint32))
            sizes.append(np.array([len(parts[-1])]))
        if not parts:
            return
        ids, size = np.concatenate(parts), np.concatenate(sizes).astype(np.int32)
        self.known.update(zip([*plain, *odd], range(len(self.known), len(self.known) + len(words))))
        self.first = np.append(self.first, self.filled + np.cumsum(size, dtype=np.int32) - size)
        self.size = np.append(self.size, size)
        while self.filled + len(ids) > len(self.held):
            self.held = np.append(self.held, np.zeros_like(self.held))
        self.held[self.filled : self.filled + len(ids)] = ids
        self.filled += len(ids)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, and how many each text has."""
        if self.mark is None:
            found = [np.array(self.ids(t), np.uint32) for t in texts.to_pylist()]
            return np.concatenate(found), np.fromiter(map(len, found), np.int64, len(found))
        split = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary.to_pylist()
        new = [w for w in distinct if w not in self.known]
        if len(self.known) + len(new) > REMEMBERED:
            self.forget()
            new = distinct
        self.learn(new)
        word = np.fromiter(map(self.known.__getitem__, distinct), np.int32, len(distinct))[words.indices.to_numpy()]
        sizes = self.size[word]
        ends = np.cumsum(sizes, dtype=np.int32)
        # Each id's place among the held ones: where its word starts there, and its place in the word.
        every = self.held[np.repeat(self.first[word] - (ends - sizes), sizes) + np.arange(ends[-1], dtype=np.int32)]
        until = np.concatenate(([0], ends))[split.offsets.to_numpy() - split.offsets[0].as_py()]
        return every, np.diff(until).astype(np.int64)


@cache
def _encoder(path: str) -> TextEncoder:
    """The process's encoder for a file; workers that Spark reuses read it once."""
    return TextEncoder(path)


def scaled_frequencies(counts: np.ndarray) -> np.ndarray:
    """Frequencies that add up to ``SLOTS``, at least 1 for every id that occurs."""
    seen = np.count_nonzero(counts)
    if seen >= SLOTS:
        raise ValueError(f"more than {SLOTS - 1} different ids")
    scaled = (counts > 0) + (counts / max(counts.sum(), 1) * (SLOTS - seen)).astype(np.int64)
    scaled[np.argmax(counts)] += SLOTS - scaled.sum()
    return scaled.astype(np.uint64)


class BlockCoder:
    """Codes blocks of ids by one table of frequencies."""

    def __init__(self, frequencies: np.ndarray):
        self.frequency = frequencies
        self.before = np.cumsum(frequencies) - frequencies
        self.owner = np.repeat(np.arange(len(frequencies), dtype=np.uint32), frequencies.astype(np.int64))

    @staticmethod
    def lanes(n: int) -> int:
        return min(LANES, n // 128 + 1)

    def encode(self, ids: np.ndarray) -> bytes:
        """The lanes' last states, then the words that decoding takes in, in that order."""
        width = self.lanes(len(ids))
        state = np.full(width, LOWEST)
        words = []
        frequency, before = self.frequency[ids], self.before[ids]
        for at in reversed(range(0, len(ids), width)):
            own, first = frequency[at : at + width], before[at : at + width]
            x = state[: len(own)]
            full = x >= own << np.uint64(63 - SCALE_BITS)
            words.append(x[full].astype(np.uint32))
            x = np.where(full, x >> np.uint64(32), x)
            whole = x // own
            state[: len(own)] = (whole << np.uint64(SCALE_BITS)) + (x - whole * own) + first
        return state.astype("<u8").tobytes() + b"".join(w.astype("<u4").tobytes() for w in reversed(words))

    def decode(self, data: bytes, n: int) -> np.ndarray:
        width = self.lanes(n)
        state = np.frombuffer(data, "<u8", width).astype(np.uint64)
        words = np.frombuffer(data, "<u4", offset=8 * width).astype(np.uint64)
        ids, taken = np.empty(n, np.uint32), 0
        for at in range(0, n, width):
            x = state[: min(width, n - at)]
            slot = x & np.uint64(SLOTS - 1)
            own = self.owner[slot]
            ids[at : at + len(x)] = own
            x = self.frequency[own] * (x >> np.uint64(SCALE_BITS)) + slot - self.before[own]
            low = np.flatnonzero(x < LOWEST)
            x[low] = x[low] << np.uint64(32) | words[taken : taken + len(low)]
            taken += len(low)
            state[: len(x)] = x
        return ids


def _slices(texts: pa.Array) -> Iterator[pa.Array]:
    """The texts in order, in arrays that end once they hold ``SLICE`` bytes."""
    held = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(texts):
        last = min(int(np.searchsorted(held, (held[first - 1] if first else 0) + SLICE)) + 1, len(texts))
        yield texts.slice(first, last - first)
        first = last


def token_ids(df: DataFrame, tokenizer: str, end_id: int, doc_id: str = "doc_id", text: str = "text", width: str = "<u4") -> DataFrame:
    """Rows (doc_id, ids): each text's ids and ``end_id``, as little-endian integers of the numpy type ``width``. NULL texts count as empty.

    ``tokenizer`` names a tokenizer file that every executor can read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        for batch in batches:
            first = 0
            for texts in _slices(pc.fill_null(batch.column(1).cast(pa.string()), "")):
                ids, sizes = encoder.encode(texts)
                ends = np.cumsum(sizes)
                data = np.insert(ids, ends, end_id).astype(width).tobytes()
                offsets = np.dtype(width).itemsize * np.concatenate(([0], ends + np.arange(1, len(ends) + 1)))
                column = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(texts)), column.cast(pa.binary())], ["doc_id", "ids"])
                first += len(texts)

    return df.select(F.col(doc_id), F.col(text)).mapInArrow(run, f"doc_id {df.schema[doc_id].dataType.simpleString()}, ids binary")


def count_ids(tokens: DataFrame, ids: str = "ids", width: str = "<u4") -> np.ndarray:
    """How often each id occurs, by id. The driver receives one row per id of the vocabulary."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for value in batch.column(0):
                counts = np.bincount(np.frombuffer(value.as_buffer(), width))
                if len(counts) > len(total):
                    total = np.pad(total, (0, len(counts) - len(total)))
                total[: len(counts)] += counts
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["id", "n"])

    found = tokens.select(ids).mapInArrow(run, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((pc.max(found["id"]).as_py() or 0) + 1 if len(found) else 1, np.int64)
    counts[found["id"].to_numpy()] = found["n"].to_numpy()
    return counts


def write_token_files(df: DataFrame, folder: str, tokenizer: str, end_id: int, doc_id: str = "doc_id", text: str = "text") -> None:
    """Writes the ids of all texts, each closed by ``end_id``, to the new folder ``folder``.

    Documents stand in ascending order of their id, NULL first; those of one id follow by a
    hash of their ids. Texts are tokenized once and kept in the folder's table ``tokens``.
    """
    spark = df.sparkSession
    id_type = df.schema[doc_id].dataType.simpleString()
    # While they are kept and sorted, the ids of most vocabularies need two bytes.
    width = "<u2" if max(Tokenizer.from_file(tokenizer).get_vocab_size() - 1, end_id) < 1 << 16 else "<u4"
    token_ids(df, tokenizer, end_id, doc_id, text, width).write.option("compression", "zstd").parquet(f"{folder}/tokens")
    tokens = spark.read.parquet(f"{folder}/tokens")
    frequencies = scaled_frequencies(count_ids(tokens, width=width))
    table = pa.table({"id": np.flatnonzero(frequencies), "frequency": frequencies[frequencies > 0].astype(np.int64)})
    spark.createDataFrame(table).coalesce(1).write.parquet(f"{folder}/frequencies")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, task, start = BlockCoder(frequencies), TaskContext.get().partitionId(), 0
        docs: list = []
        held: list[np.ndarray] = []

        def block() -> pa.RecordBatch:
            ids = np.concatenate(held)
            values = [task, start, docs, [len(own) for own in held], len(ids), zlib.crc32(ids.tobytes()), coder.encode(ids)]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], ["task", "start", "doc_ids", "sizes", "n_ids", "crc32", "data"])

        size = 0
        for batch in batches:
            types = [pa.int64(), pa.int64(), pa.list_(batch.schema.types[0]), pa.list_(pa.int64()), pa.int64(), pa.int64(), pa.binary()]
            for doc, ids in zip(batch.column(0).to_pylist(), batch.column(1)):
                docs.append(doc)
                held.append(np.frombuffer(ids.as_py(), width).astype("<u4"))
                size += len(held[-1])
                if size >= BLOCK_IDS:
                    yield block()
                    start, size, docs, held = start + size, 0, [], []
        if held:
            yield block()

    keys = [F.col("doc_id").asc_nulls_first(), F.xxhash64("ids"), F.monotonically_increasing_id()]
    ordered = tokens.select("doc_id", "ids", *[key.alias(name) for key, name in zip(keys[1:], ("tie", "copy"))]).orderBy(keys[0], "tie", "copy")
    ordered.select("doc_id", "ids").mapInArrow(
        run, f"task bigint, start bigint, doc_ids array<{id_type}>, sizes array<bigint>, n_ids bigint, crc32 bigint, data binary"
    ).write.option("compression", "none").parquet(f"{folder}/blocks")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Rows (doc_id, start, ids) of all documents; ``start`` counts the ids of the documents before.

    A block whose checksum does not fit ends the job with an error.
    """
    table = spark.read.parquet(f"{folder}/frequencies").toArrow()
    frequencies = np.zeros(table["id"].to_numpy().max(initial=0) + 1, np.uint64)
    frequencies[table["id"].to_numpy()] = table["frequency"].to_numpy()
    blocks = spark.read.parquet(f"{folder}/blocks")
    # One row per task that wrote blocks.
    tasks = blocks.groupBy("task").agg(F.sum("n_ids").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = blocks.join(F.broadcast(tasks.select("task", before.alias("before"))), "task")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = BlockCoder(frequencies)
        for batch in batches:
            for i in range(batch.num_rows):
                start, docs, sizes, crc, data = (batch.column(k)[i] for k in range(5))
                sizes = sizes.values.to_numpy()
                ids = coder.decode(data.as_py(), int(sizes.sum()))
                if zlib.crc32(ids.tobytes()) != crc.as_py():
                    raise ValueError(f"damaged block at id {start} of {folder}")
                ends = np.cumsum(sizes)
                column = pa.array([ids[a:b].tobytes() for a, b in zip(ends - sizes, ends)], pa.binary())
                yield pa.RecordBatch.from_arrays([docs.values, pa.array(start.as_py() + ends - sizes), column], ["doc_id", "start", "ids"])

    id_type = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    return placed.select((F.col("before") + F.col("start")).alias("start"), "doc_ids", "sizes", "crc32", "data").mapInArrow(
        run, f"doc_id {id_type}, start bigint, ids binary"
    )
