"""Token counts of byte-level BPE, merged in rank-synchronous numpy arrays.

A text is split into pre-tokens by the tokenizer's pattern. The pre-tokens of a
batch are laid end to end as one ragged array of symbols. In each turn every
sequence finds its pair of lowest merge rank, and all these pairs are merged at
once, until no sequence has a mergeable pair. The surviving symbols are counted.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The byte-level pre-token pattern.
PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: Pre-tokens whose counts a task remembers; beyond that it starts afresh.
REMEMBERED = 500_000


def byte_characters() -> dict[str, int]:
    """The printable characters that byte-level vocabularies write for the 256 bytes."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class BytePairCounter:
    """Counts tokens as the ``tokenizers`` library does for a byte-level BPE file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            self._load(json.load(file))

    def _load(self, spec: dict) -> None:
        vocabulary = spec["model"]["vocab"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        characters = byte_characters()
        self.first = np.zeros(256, np.int64)
        for character, byte in characters.items():
            self.first[byte] = vocabulary[character]
        self.width = len(vocabulary)
        pairs = np.array([vocabulary[a] * self.width + vocabulary[b] for a, b in merges], np.int64)
        order = np.argsort(pairs)
        self.pairs, self.ranks = pairs[order], order
        self.merged = np.array([vocabulary[a + b] for a, b in merges], np.int64)
        special = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.find = regex.compile(PATTERN).findall
        self.known: dict[str, int] = {}

    def symbols_left(self, pretokens: list[str]) -> np.ndarray:
        """How many symbols remain of each pre-token after all merges."""
        encoded = [p.encode("utf-8", "surrogatepass") for p in pretokens]
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
        symbols = self.first[np.frombuffer(b"".join(encoded), np.uint8)]
        owner = np.repeat(np.arange(len(sizes)), sizes)
        left = sizes.copy()
        none = len(self.merged)
        while len(symbols) > 1:
            pair = symbols[:-1] * self.width + symbols[1:]
            found = np.minimum(np.searchsorted(self.pairs, pair), none - 1)
            rank = np.where((self.pairs[found] == pair) & (owner[:-1] == owner[1:]), self.ranks[found], none)
            rank = np.append(rank, none)
            starts = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
            lowest = np.minimum.reduceat(rank, starts)
            lengths = np.diff(np.append(starts, len(owner)))
            best = np.repeat(lowest, lengths)
            merge = (rank == best) & (best < none)
            # Of overlapping pairs (a run of one symbol) every other one is merged, from the left.
            place = np.arange(len(merge))
            run = place - np.maximum.accumulate(np.where(merge, -1, place))
            merge &= run % 2 == 1
            at = np.flatnonzero(merge)
            symbols[at] = self.merged[rank[at]]
            np.subtract.at(left, owner[at], 1)
            stay = best < none
            stay[at + 1] = False
            symbols, owner = symbols[stay], owner[stay]
        return left

    def counts(self, texts: list[str]) -> list[int]:
        """Tokens of each whole text; a special string counts as one token."""
        split = self.special.split if self.special else lambda text: [text]
        parts = [split(text) for text in texts]
        pretokens = [[p for part in own for p in self.find(part)] for own in parts]
        seen = set().union(*pretokens)
        new = [p for p in seen if p not in self.known]
        if len(self.known) + len(new) > REMEMBERED:
            self.known, new = {}, list(seen)
        if new:
            self.known.update(zip(new, self.symbols_left(new).tolist()))
        return [len(own) - 1 + sum(map(self.known.__getitem__, found)) for own, found in zip(parts, pretokens)]


def in_slices(texts: list[str], characters: int = 1 << 20) -> Iterator[list[str]]:
    """The texts in order, in lists that end once they hold so many characters."""
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text)
        if size >= characters:
            yield part
            part, size = [], 0
    if part:
        yield part


def token_counts(df: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows (doc_id, n_bytes, n_tokens), one per input row; NULL texts count as empty.

    ``tokenizer`` names a tokenizer file that every executor can read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(tokenizer)
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            tokens = [n for part in in_slices(texts) for n in counter.counts(part)]
            sizes = [len(t.encode("utf-8", "surrogatepass")) for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(tokens, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    id_type = df.schema[doc_id].dataType.simpleString()
    return df.select(F.col(doc_id), F.col(text)).mapInArrow(run, f"doc_id {id_type}, n_bytes bigint, n_tokens bigint")


_COUNTERS: dict[str, BytePairCounter] = {}


def _counter(path: str) -> BytePairCounter:
    """The process's counter for a file; workers that Spark reuses read it once."""
    if path not in _COUNTERS:
        _COUNTERS[path] = BytePairCounter(path)
    return _COUNTERS[path]


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
