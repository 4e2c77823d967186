"""Language-model scores by a probabilistic suffix tree.

A text is read as its words, A-Z in lower case, with one space between them and an
end mark. The tree predicts each byte from the bytes before it. A context of up to
``DEPTH`` bytes is a state of the tree if it is frequent enough and its next-byte
distribution diverges enough from that of the context one byte shorter. A state's
distribution is smoothed with its parent's (Witten and Bell, 1991), and a byte is
scored at the longest state that is a suffix of what stands before it.

Counts come from all training texts. How often a context must occur to become a state rises
only with the square root of the corpus, so the tree grows with it. It is kept as a table,
and scoring reads it in blocks of about ``BLOCK`` rows at most: a state and all that are shorter by leading bytes
share their last two bytes, so a block of such endings scores its positions alone. Each block
is sent to every task for one pass over the texts; small trees need a single pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowcheck.session import run_dir

DEPTH = 6
#: Occurrences that a context needs to become a state, as a share of the square root of all positions.
ROOT_SHARE = 0.01
#: Rows of the tree that are sent out at once.
BLOCK = 3_000_000
#: How much the shorter state counts in smoothing, in observations for each next byte that a state has seen.
TRUST = 3
#: Least gain of a state over its parent, in nats for each next byte it has seen.
MIN_GAIN = 1.0
#: Words of at least this share of all tokens are looked up in the tasks, others by join; there are at most 1 / FREQUENT of them.
FREQUENT = 1e-6
#: Distinct keys that a task counts before it passes them on.
COUNTED = 2_000_000
END = 10
GRAM = np.uint64((1 << 8 * (DEPTH + 1)) - 1)
STEP = 1 << 20
SLOT = np.uint64(8)
BASE = np.uint64(0x9E3779B97F4A7C15)


def normal_form(text: str | None) -> bytes:
    """The text's words in lower case, joined by single spaces and closed by the end mark."""
    return b" ".join((text or "").encode("utf-8", "surrogatepass").lower().split()) + b"\n"


def grams(data: bytes) -> np.ndarray:
    """For each byte of whole texts in normal form: the ``DEPTH`` bytes before it and itself, packed. End marks stand before each text."""
    symbols = np.frombuffer(bytes([END]) * DEPTH + data, np.uint8).astype(np.uint64)
    packed = np.zeros(len(data), np.uint64)
    for k in range(DEPTH + 1):
        packed = packed << SLOT | symbols[k : k + len(data)]
    starts = np.append(0, np.flatnonzero(symbols[DEPTH:-1] == END) + 1) if data else np.zeros(0, np.int64)
    for k in range(DEPTH):
        # The k-th byte of a text has k bytes of it before; what stands before those is another text's.
        at = starts + k
        at = at[at < np.append(starts[1:], len(data))]
        own = np.uint64((1 << 8 * (k + 1)) - 1)
        ends = np.uint64(int.from_bytes(bytes([END]) * (DEPTH - k) + bytes(k + 1), "big"))
        packed[at] = packed[at] & own | ends
    return packed


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word, and of each text's end, with its place in ``data``."""
    symbols = np.frombuffer(data, np.uint8)
    ends = np.flatnonzero((symbols == 32) | (symbols == END))
    # Polynomial hashes of the prefixes; a word's is the difference of two, scaled to start at power 0.
    power, inverse = _powers(len(data) + 1)
    prefix = np.concatenate((np.zeros(1, np.uint64), np.cumsum((symbols.astype(np.uint64) + np.uint64(1)) * power[: len(data)])))
    starts = np.concatenate((np.zeros(1, np.int64), ends[:-1] + 1))
    words = (prefix[ends] - prefix[starts]) * inverse[starts] + np.uint64(1)
    words = (words ^ words >> np.uint64(32)) * BASE
    is_end = symbols[ends] == END
    filled = ends > starts
    place = np.concatenate((ends[filled], ends[is_end]))
    return np.concatenate((words[filled], np.zeros(is_end.sum(), np.uint64))).view(np.int64), place


_POWERS: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64."""
    if len(_POWERS[0]) < n:
        inverse = np.uint64(pow(int(BASE), -1, 1 << 64))
        for k, base in enumerate((BASE, inverse)):
            steps = np.full(n + n // 4, base, np.uint64)
            steps[0] = 1
            _POWERS[k] = np.cumprod(steps)
    return _POWERS[0][:n], _POWERS[1][:n]


def slices(column: pa.Array) -> Iterator[tuple[int, int, bytes, np.ndarray]]:
    """Neighbouring rows of at most about ``STEP`` bytes: first and last row, their normal forms and where each ends."""
    first, parts, size = 0, [], 0
    for i in range(len(column)):
        parts.append(normal_form(column[i].as_py()))
        size += len(parts[-1])
        if size >= STEP or i == len(column) - 1:
            yield first, i + 1, b"".join(parts), np.cumsum([len(p) for p in parts])
            first, parts, size = i + 1, [], 0


def _counted(df: DataFrame, text: str, keys_of) -> DataFrame:
    """Rows (key, n): how often each key occurs in all texts. Tasks add up what they can hold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        size = 0
        out = lambda keys, counts: pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts)], ["key", "n"])
        for batch in batches:
            for _, _, data, _ in slices(batch.column(0)):
                held.append(np.unique(keys_of(data), return_counts=True))
                size += len(held[-1][0])
                if size > 3 * COUNTED // 2:
                    held = [_added(held)]
                    size = len(held[0][0])
                    if size > COUNTED:
                        yield out(*held[0])
                        held, size = [], 0
        if held:
            yield out(*_added(held))

    return df.select(F.col(text)).mapInArrow(run, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n"))


def _added(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, place = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
    return keys, np.bincount(place, np.concatenate([n for _, n in parts]), len(keys)).astype(np.int64)


class SuffixTree:
    """States by length, each with smoothed log10 probabilities of its next bytes."""

    def __init__(self, lengths: np.ndarray, keys: np.ndarray, counts: np.ndarray):
        first = np.zeros(256)
        first[keys[lengths == 0]] = counts[lengths == 0]
        self.first = np.log10((first + 1) / (first.sum() + 256))
        self.levels: list[tuple[np.ndarray, ...]] = []
        for k in range(1, DEPTH + 1):
            own = np.flatnonzero(lengths == k)
            own = own[np.argsort(keys[own])]
            key, n = keys[own].astype(np.uint64), counts[own].astype(float)
            states, place = np.unique(key >> SLOT, return_inverse=True)
            seen, total = TRUST * np.bincount(place, minlength=len(states)), np.bincount(place, n, len(states))
            parent = 10.0 ** self.log10(key, k - 1) if len(key) else np.zeros(0)
            self.levels.append((states, np.log10(seen / (seen + total)), key, np.log10((n + seen[place] * parent) / (total + seen)[place])))

    def log10(self, packed: np.ndarray, depth: int = DEPTH) -> np.ndarray:
        """The log10 probability of each gram's last byte at its longest state of up to ``depth`` bytes."""
        score, left = np.zeros(len(packed)), np.arange(len(packed))
        for k in range(depth, 0, -1):
            states, back, keys, own = self.levels[k - 1]
            if not len(states):
                continue
            gram = packed[left] & np.uint64((1 << 8 * (k + 1)) - 1)
            state = np.minimum(np.searchsorted(states, gram >> SLOT), len(states) - 1)
            inside = states[state] == gram >> SLOT
            key = np.minimum(np.searchsorted(keys, gram), len(keys) - 1)
            known = inside & (keys[key] == gram)
            score[left[known]] += own[key[known]]
            score[left[inside & ~known]] += back[state[inside & ~known]]
            left = left[~known]
        score[left] += self.first[packed[left] & np.uint64(255)]
        return score


def fit_tree(df: DataFrame, text: str = "text", min_count: int | None = None, min_gain: float = MIN_GAIN) -> DataFrame:
    """The suffix tree of all texts of ``df``: rows (k, key, n, ending), where a state of k bytes is followed n times by the last byte of ``key``.

    ``ending`` holds the state's last two bytes; it is NULL for shorter states. ``min_count``
    is how often a state occurs at least; by default the corpus decides.
    """
    counts = _counted(df, text, lambda data: grams(data).view(np.int64))
    suffix = lambda k: F.col("key").bitwiseAND(F.lit((1 << 8 * (k + 1)) - 1))
    by_length = counts.select("n", F.explode(F.array(*[F.struct(F.lit(k).alias("k"), suffix(k).alias("key")) for k in range(DEPTH + 1)])).alias("g"))
    every = by_length.groupBy("g.k", "g.key").agg(F.sum("n").alias("n")).withColumn("state", F.shiftright("key", 8))
    totals = every.groupBy("k", "state").agg(F.sum("n").alias("total"), F.count("*").alias("seen"))
    # A table of one row.
    positions = F.broadcast(every.filter("k = 0").agg((F.sqrt(F.sum("n")) * ROOT_SHARE if min_count is None else F.lit(min_count)).alias("least")))
    frequent = every.join(totals, ["k", "state"]).join(positions).filter("k = 0 OR total >= least").drop("least").checkpoint()
    shorter = frequent.select((F.col("k") + 1).alias("k"), F.col("key").alias("short"), (F.col("n") / F.col("total")).alias("parent"))
    mask = F.element_at(F.array(*[F.lit((1 << 8 * k) - 1) for k in range(1, DEPTH + 1)]), F.greatest("k", F.lit(1)))
    gains = (
        frequent.filter("k > 0").withColumn("short", F.col("key").bitwiseAND(mask)).join(shorter, ["k", "short"])
        .groupBy("k", "state").agg(F.sum(F.col("n") * F.log(F.col("n") / F.col("total") / F.col("parent"))).alias("gain"), F.count("*").alias("seen"))
    )
    states = gains.filter(F.col("gain") >= min_gain * F.col("seen")).select("k", "state")
    kept = frequent.join(states, ["k", "state"], "left_semi").select("k", "key", "n").union(frequent.filter("k = 0").select("k", "key", "n"))
    return kept.withColumn("ending", F.when(F.col("k") >= 2, F.shiftright("key", 8).bitwiseAND(0xFFFF))).checkpoint()


def block_ranges(tree: DataFrame, block: int = BLOCK) -> list[tuple[int, int]]:
    """First and last ending of the blocks that the tree is read in."""
    cuts, first, held = [], 0, 0
    for ending, n in sorted(map(tuple, tree.filter("ending IS NOT NULL").groupBy("ending").count().collect())):
        if held and held + n > block:
            cuts.append((first, ending - 1))
            first, held = ending, 0
        held += n
    return [*cuts, (first, 0xFFFF)]


def tree_block(tree: DataFrame, first: int = 0, last: int = 0xFFFF) -> SuffixTree:
    """The states with these endings and all states of fewer than two bytes."""
    rows = tree.filter(F.col("ending").isNull() | F.col("ending").between(first, last)).toArrow()
    return SuffixTree(*[rows[name].to_numpy().astype(np.int64) for name in ("k", "key", "n")])


def in_block(tree: SuffixTree, grams: np.ndarray, first: int, last: int) -> np.ndarray:
    """The log10 probability of each gram's last byte, 0 for grams whose context ends outside the tree's block."""
    ending = grams >> SLOT & np.uint64(0xFFFF)
    own = (ending >= first) & (ending <= last)
    scores = np.zeros(len(grams))
    scores[own] = tree.log10(grams[own])
    return scores


def score_texts(
    df: DataFrame, training: Column, doc_id: str = "doc_id", text: str = "text", min_count: int | None = None, min_gain: float = MIN_GAIN, block: int = BLOCK
) -> DataFrame:
    """Scores all rows of ``df`` with what the rows where ``training`` is true teach.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``.
    Tokens are the words and one end for each text. ``base_score`` adds up log10((c +
    1) / (N + 1 * (V + 1))) for a token that occurs c times among the N training tokens,
    V of them distinct; ``score`` is the tree's log10 probability. NULL texts count as
    empty, and a condition that is NULL as false. A tree of more than ``block`` rows takes
    more than one pass over the texts, which are then kept in the shared folder.
    """
    trains = F.coalesce(training, F.lit(False))
    taught = df.filter(trains)
    tree = fit_tree(taught, text, min_count, min_gain)
    ranges = block_ranges(tree, block)
    words = _counted(taught, text, lambda data: word_hashes(data)[0]).checkpoint()
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    common = words.filter(F.col("n") >= max(total * FREQUENT, 1)).toArrow().sort_by("key")
    context = df.sparkSession.sparkContext
    numbered = df.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), (~trains).alias("held_out"))
    if len(ranges) > 1:
        # Every pass must find the same rows under the same numbers.
        folder = run_dir(df.sparkSession, "texts")
        numbered.write.option("compression", "zstd").parquet(folder)
        numbered = df.sparkSession.read.parquet(folder)
    shared = context.broadcast(((*ranges[0], tree_block(tree, *ranges[0])), common["key"].to_numpy(), np.log10(common["n"].to_numpy() + 1.0)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (low, high, tree), keys, logs = shared.value
        for batch in batches:
            for first, last, data, ends in slices(batch.column(2)):
                n = last - first
                gram, place = np.unique(grams(data), return_inverse=True)
                owner = np.repeat(np.arange(n), np.diff(ends, prepend=0))
                score = np.bincount(owner, in_block(tree, gram, low, high)[place], n)
                token, at = word_hashes(data)
                owner = owner[at]
                found = np.minimum(np.searchsorted(keys, token), len(keys) - 1) if len(keys) else np.zeros(len(token), np.int64)
                known = keys[found] == token if len(keys) else np.zeros(len(token), bool)
                base = np.bincount(owner[known], logs[found[known]], n)
                rare = np.flatnonzero(~known)
                rare = rare[np.argsort(owner[rare], kind="stable")]
                edges = np.searchsorted(owner[rare], np.arange(n + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        *[batch.column(k).slice(first, n) for k in (0, 1, 3)], pa.array(np.bincount(owner, minlength=n)),
                        pa.array(np.bincount(owner[known], minlength=n)), pa.array(base), pa.array(score), pa.ListArray.from_arrays(pa.array(edges), pa.array(token[rare])),
                    ],
                    ["row", "doc_id", "held_out", "n_tokens", "n_common", "common_score", "score", "rare"],
                )

    def more(block: Broadcast) -> DataFrame:
        """The scores that a further block of the tree adds."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            low, high, tree = block.value
            for batch in batches:
                for first, last, data, ends in slices(batch.column(1)):
                    gram, place = np.unique(grams(data), return_inverse=True)
                    owner = np.repeat(np.arange(last - first), np.diff(ends, prepend=0))
                    score = np.bincount(owner, in_block(tree, gram, low, high)[place], last - first)
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, last - first), pa.array(score)], ["row", "more"])

        return numbered.select("row", "text").mapInArrow(run, "row bigint, more double").checkpoint()

    id_type = df.schema[doc_id].dataType.simpleString()
    scored = numbered.mapInArrow(
        run, f"row bigint, doc_id {id_type}, held_out boolean, n_tokens bigint, n_common bigint, common_score double, score double, rare array<bigint>"
    ).checkpoint()
    further = [more(context.broadcast((*ends, tree_block(tree, *ends)))) for ends in ranges[1:]]
    if further:
        added = reduce(DataFrame.union, further).groupBy("row").agg(F.sum("more").alias("more"))
        scored = scored.join(added, "row").withColumn("score", F.col("score") + F.col("more")).drop("more")
    uncommon = (
        scored.select("row", F.explode("rare").alias("key")).join(words, "key")
        .groupBy("row").agg(F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("rare_score"))
    )
    scale = float(np.log10(total + distinct + 1))
    return scored.join(uncommon, "row", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(int(total)).cast("long").alias("train_tokens"),
        (F.col("common_score") + F.coalesce("rare_score", F.lit(0.0)) - F.col("n_tokens") * scale).alias("base_score"),
        "score",
    )
