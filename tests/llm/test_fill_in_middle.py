"""Rearranged texts against the whole output built in memory, on texts made up for the test."""

from __future__ import annotations

import hashlib

import pytest

from rowcheck.llm import fill_in_middle
from rowcheck.llm.fill_in_middle import output_pieces, plan, rearranged_digests, rearranged_pieces

SHAPE = "doc_id long, text string, row string, place string, piece string"
sha = lambda text: hashlib.sha256(text.encode()).hexdigest()


def whole(doc_id, text):
    """Form, cut sizes and output of one document, from its definition."""
    text = text or ""
    digits = sha(f"1:{'' if doc_id is None else doc_id}")
    h = [int(digits[i * 8 : i * 8 + 8], 16) for i in range(4)]
    if text == "" or "<P>" in text or "<S>" in text or "<M>" in text or h[2] % 100 >= 90:
        return "plain", None, None, text
    a, b = sorted([h[0] % (len(text) + 1), h[1] % (len(text) + 1)])
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("size", [1, 3, 4, 1000])
def test_pieces_make_the_output(size):
    for doc_id in range(60):
        text = "añ日👩b" * (doc_id % 5)
        form, first, second = plan(doc_id, text)
        pieces = list(output_pieces(form, first, second, text, size))
        assert "".join(pieces) == whole(doc_id, text)[3]
        assert all(len(p) <= size + 3 for p in pieces)


def test_digests_match_the_whole_output(spark):
    texts = [None, "", "a", "é👩‍👩‍👧 日本", "with <M> inside", "<P", " \n\t", "same text", "same text", "long " * 200_000]
    rows = [(None if i == 11 else i // 2 if i > 380 else i, texts[i % 10] if i % 10 < 9 or i == 9 else f"text {i} " * (i % 30), "x", "x", "x") for i in range(400)]
    got = rearranged_digests(rearranged_pieces(spark.createDataFrame(rows, SHAPE).repartition(4))).collect()
    expected = [(i, len(t or ""), *whole(i, t)[:3], sha(whole(i, t)[3]), sha(t or "")) for i, t, *_ in rows]
    order = lambda row: tuple((v is not None, v or 0) for v in (row[0], row[1])) + (row[6],)
    assert sorted(map(tuple, got), key=order) == sorted(expected, key=order)
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    assert len(rows[9][1]) > 10 * fill_in_middle.PIECE


def test_empty_table(spark):
    assert rearranged_digests(rearranged_pieces(spark.createDataFrame([], SHAPE))).collect() == []
