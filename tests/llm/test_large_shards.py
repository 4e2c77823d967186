"""Shards of repeated text that are larger than the memory they may take."""

from __future__ import annotations

import random

from rowcheck.llm.repeated_spans import LargeShard

LENGTH, SAMPLE = 100, "a phrase of 24 letters..".encode()


def strings(rows):
    """Every string that the segments hold, with the first place where it begins."""
    found: dict[bytes, tuple] = {}
    for segment, low, high, doc, tie, start in rows:
        for before in range(low, high + 1):
            at = high - before
            string, place = segment[at : at + LENGTH], (doc, tie, start + at)
            assert len(string) == LENGTH
            found[string] = min(place, found.get(string, place))
    return found


def test_one_phrase_in_many_surroundings_is_split_into_small_parts():
    rng = random.Random(4)
    around = lambda kinds: b"".join(rng.choice(kinds) for _ in range(76 // len(kinds[0])))
    varied, alike = [bytes([c]) for c in range(97, 123)], [b"same", b"text"]
    rows = []
    for doc in range(3000):
        # A third of the documents repeat long passages, so that only long samples tell them apart.
        kinds = alike if doc % 3 == 0 else varied
        low, high = sorted((rng.randrange(77), rng.randrange(77)))
        text = around(kinds) + SAMPLE + around(kinds)
        rows.append((text[76 - high : 76 - low + LENGTH], low, high, doc, 0, 1000 - high))
    shard = LargeShard(LENGTH, 20_000, len(SAMPLE))
    for first in range(0, len(rows), 700):
        shard.add(rows[first : first + 700])
    parts = list(shard.parts())
    assert len(parts) > 20 and max(sum(len(row[0]) for row in part) for part in parts) <= 20_000
    by_part = [strings(part) for part in parts]
    together = {string: place for part in by_part for string, place in part.items()}
    # Equal strings are all in one part, and none is lost.
    assert sum(map(len, by_part)) == len(together)
    assert together == strings(rows)


def test_a_string_with_endless_copies_is_kept_once():
    shard = LargeShard(LENGTH, 1000, len(SAMPLE))
    text = b"x" * 38 + SAMPLE + b"y" * 38
    shard.add((text + bytes([i % 250]) * (i % 9), max(38 - i % 9, 0), 38, i, 0, 7) for i in range(5000))
    kept = [row for part in shard.parts() for row in part if text in row[0]]
    assert strings(kept)[text] == (0, 0, 7) and len(kept) < 60
