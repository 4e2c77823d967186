"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A fingerprint has a bit for each bit position that is set in over half of the
hashes of a text's word shingles. Documents link when their fingerprints differ in
at most ``radius`` bits; linked documents form components.

Equal fingerprints are collapsed first, so copies cost nothing further. The
distinct ones are dealt into shards: the 64 bits are cut into ``radius + 2``
blocks, and two fingerprints within the radius agree in at least two of them, so
they meet in the shard of those two blocks. Each shard builds a BK-tree, whose
children are keyed by their Hamming distance to the parent, and a search follows
only the edges within the radius. The trees travel by shuffle, not by broadcast,
because their total size has no bound.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Shingles whose bits are counted at once, and search steps held at once.
STEP = 1 << 17


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The SimHash of a text as an unsigned integer; 0 for a text without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle, len(words))
    starts, ends = starts[: len(words) - size + 1], ends[size - 1 :]
    counts = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(starts), STEP):
        part = zip(starts[at : at + STEP].tolist(), ends[at : at + STEP].tolist())
        hashes = np.array([digest(joined[a:b], 42) for a, b in part], np.uint64)
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(starts), bitorder="little").view(np.uint64)[0])


def fingerprints(df: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """Rows (doc_id, bits): each row's fingerprint as a signed 64-bit integer."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits)], ["doc_id", "bits"])

    id_type = df.schema[doc_id].dataType.simpleString()
    return df.select(F.col(doc_id), F.col(text)).mapInArrow(run, f"doc_id {id_type}, bits bigint")


def block_masks(radius: int) -> list[int]:
    """Masks over two of ``radius + 2`` blocks of the 64 bits, one for each pair of blocks."""
    cuts = [64 * k // (radius + 2) for k in range(radius + 3)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    return [a | b for a, b in combinations(blocks, 2)]


def _spread(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ranges [low, high): the index of the range and each number in it."""
    sizes = high - low
    owner = np.repeat(np.arange(len(low)), sizes)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + low[owner]


def bk_trees(bits: np.ndarray, tree: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """BK-trees over distinct fingerprints, one per value of ``tree`` (sorted).

    Returns the edges in order of their key ``65 * parent + distance``, and the child
    at each. All trees grow together: in each turn every fingerprint that is not
    placed yet goes down one edge, and the first to arrive at an empty edge stays.
    """
    first = np.concatenate(([True], tree[1:] != tree[:-1]))
    at = np.maximum.accumulate(np.where(first, np.arange(len(bits)), 0))
    waiting = np.flatnonzero(~first)
    keys, children = [], []
    while len(waiting):
        edge = at[waiting] * 65 + np.bitwise_count(bits[waiting] ^ bits[at[waiting]])
        edges, arrived, which = np.unique(edge, return_index=True, return_inverse=True)
        keys.append(edges)
        children.append(waiting[arrived])
        at[waiting] = waiting[arrived][which]
        waiting = np.delete(waiting, arrived)
    if not keys:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    key, child = np.concatenate(keys), np.concatenate(children)
    order = np.argsort(key, kind="stable")
    return key[order], child[order]


def links_within(bits: np.ndarray, tree: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of positions in one tree whose fingerprints differ in at most ``radius`` bits."""
    key, child = bk_trees(bits, tree)
    root = np.maximum.accumulate(np.where(np.concatenate(([True], tree[1:] != tree[:-1])), np.arange(len(bits)), 0))
    steps = [(np.arange(a, min(a + STEP, len(bits))), root[a : a + STEP]) for a in range(0, len(bits), STEP)]
    while steps:
        query, node = steps.pop()
        distance = np.bitwise_count(bits[query] ^ bits[node]).astype(np.int64)
        near = (distance <= radius) & (node < query)
        yield query[near], node[near]
        low = np.searchsorted(key, node * 65 + np.maximum(distance - radius, 0))
        high = np.searchsorted(key, node * 65 + np.minimum(distance + radius, 64), side="right")
        owner, edge = _spread(low, high)
        for a in range(0, len(edge), STEP):
            steps.append((query[owner[a : a + STEP]], child[edge[a : a + STEP]]))


def _join(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merges the classes of each pair in ``label``, which names a class by its smallest position."""
    while len(a):
        one, two = label[a], label[b]
        differ = one != two
        a, b, one, two = a[differ], b[differ], one[differ], two[differ]
        np.minimum.at(label, np.maximum(one, two), np.minimum(one, two))
        while not np.array_equal(up := label[label], label):
            label[:] = up


def shard_links(distinct: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) between the fingerprints ``bits`` that join every pair within the radius, found by BK-trees.

    A shard returns its classes as stars around their first member, so a dense
    shard returns fewer links than it has fingerprints.
    """
    masks = block_masks(radius)
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    shards = F.explode(F.array(*[F.struct(F.lit(k).alias("mask"), F.col("bits").bitwiseAND(F.lit(m)).alias("part")) for k, m in enumerate(signed)]))
    rows = distinct.select("bits", shards.alias("s")).select("bits", "s.mask", "s.part")

    def solve(mask: np.ndarray, part: np.ndarray, bits: np.ndarray) -> pa.RecordBatch:
        changes = np.concatenate(([0], np.cumsum((mask[1:] != mask[:-1]) | (part[1:] != part[:-1]))))
        shared = np.bincount(changes)[changes] > 1
        tree, bits = changes[shared], bits[shared]
        label = np.arange(len(bits))
        if len(bits):
            for a, b in links_within(bits.view(np.uint64), tree, radius):
                _join(label, a, b)
        member = np.flatnonzero(label != np.arange(len(bits)))
        return pa.RecordBatch.from_arrays([pa.array(bits[member]), pa.array(bits[label[member]])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = []
        for batch in batches:
            columns = [batch.column(i).to_numpy(zero_copy_only=False) for i in (1, 2, 0)]
            if not len(columns[0]):
                continue
            # The last shard of a batch may go on in the next one.
            last = np.flatnonzero((columns[0] != columns[0][-1]) | (columns[1] != columns[1][-1]))
            cut = last[-1] + 1 if len(last) else 0
            if held and (cut or (held[-1][0][-1], held[-1][1][-1]) != (columns[0][0], columns[1][0])):
                yield solve(*[np.concatenate(x) for x in zip(*held, [c[:cut] for c in columns])])
                held = []
            elif cut:
                yield solve(*[c[:cut] for c in columns])
            held.append([c[cut:] for c in columns])
        if held:
            yield solve(*[np.concatenate(x) for x in zip(*held)])

    return rows.repartition("mask", "part").sortWithinPartitions("mask", "part").mapInArrow(run, "a bigint, b bigint")


def components(links: DataFrame) -> DataFrame:
    """Rows (node, root): each linked node with the smallest node of its connected component.

    Alternates large-star and small-star steps (Kiveris et al., 2014) until the links
    are stars. Every step is a grouped minimum joined back, so no task holds a node's
    neighbours, and its result is checkpointed.
    """
    edges = links.filter("a <> b").select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u")).distinct().checkpoint()
    state = None
    while True:
        both = edges.union(edges.select("u", "v"))
        least = both.groupBy("v").agg(F.least(F.min("u"), F.col("v")).alias("m"))
        large = both.join(least, "v").filter("u > v").select(F.col("u").alias("v"), F.col("m").alias("u")).distinct()
        smallest = large.groupBy("v").agg(F.min("u").alias("m"))
        small = large.join(smallest, "v").select(F.explode(F.array(F.struct(F.col("u").alias("v"), F.col("m").alias("u")), F.struct("v", F.col("m").alias("u")))).alias("e"))
        edges = small.select("e.*").filter("v <> u").distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("v", "u").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("v").alias("node"), F.col("u").alias("root"))
        state = now


def near_duplicates(df: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3, radius: int = 3) -> DataFrame:
    """Rows (doc_id, bits, component_id), one per input row.

    ``component_id`` is the smallest id reachable over links, the row's own included.
    NULL and blank texts have fingerprint 0, which links like any other. Rows with a
    NULL id get a component, but do not name one.
    """
    prints = fingerprints(df, doc_id, text, shingle).checkpoint()
    distinct = prints.groupBy("bits").agg(F.min("doc_id").alias("first"))
    roots = components(shard_links(distinct, radius))
    rooted = distinct.join(roots, distinct["bits"] == roots["node"], "left").select("bits", "first", F.coalesce("root", "bits").alias("root"))
    named = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return prints.join(rooted.join(named, "root").select("bits", "component_id"), "bits").select("doc_id", "bits", "component_id")


def keep_first_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """One row of ``docs`` of each group of near-duplicates: that of the smallest id, NULL coming last."""
    # An id can stand on several texts, so a row is named by both.
    row = F.struct(F.col(f"`{doc_id}`").isNull().alias("unnamed"), F.col(f"`{doc_id}`").alias("id"), F.xxhash64(f"`{text}`").alias("text"))
    found = near_duplicates(docs.select(row.alias("row"), F.col(f"`{text}`").alias("text")), "row", "text", **options)
    copies = found.filter(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias("copy_row"))
    kept = docs.join(copies, row == copies["copy_row"], "left_anti")
    repeated = found.filter(F.col("doc_id") == F.col("component_id")).groupBy("doc_id").count().filter("count > 1").select(F.col("doc_id").alias("repeated_row")).checkpoint()
    if repeated.isEmpty():
        return kept
    # Only rows that are equal in id and text are left to choose from.
    again = row == repeated["repeated_row"]
    return kept.join(repeated, again, "left_anti").union(kept.join(repeated, again, "left_semi").dropDuplicates([doc_id, text]))
