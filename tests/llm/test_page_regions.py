"""Main text of pages that lack telling tags or names, and of broken markup, all made up for the test."""

from __future__ import annotations

import random
import time

import numpy as np
import pytest

from rowcheck.llm import html_regions
from rowcheck.llm.html_regions import extract_pages, main_text

STORY = ["Under the bridge a heron waits for the tide to turn and bring the fish back in.", "Nobody in the village could say how long it had stood there, or why.", "Short."]
LINKS = "".join(f'<li><a href="/{w}">{w}</a></li>' for w in "Home News Sport Weather Travel Contact".split())
PLAIN = f"<body><ul>{LINKS}</ul><div><h2>The patient heron</h2>{''.join(f'<p>{p}</p>' for p in STORY)}</div><ul>{LINKS}</ul></body>"


def test_ratios_pick_the_text_of_pages_without_names():
    assert main_text(PLAIN) == "\n".join(["The patient heron", *STORY])
    cells = PLAIN.replace("<ul>", "<table><tr>").replace("</ul>", "</table>").replace("<li>", "<td>").replace("</li>", "")
    assert main_text(cells) == "\n".join(["The patient heron", *STORY])


def test_equal_ratios_cannot_tell_text_from_links(monkeypatch):
    monkeypatch.setattr(html_regions, "smoothed", lambda ratios: np.ones(len(ratios)))
    assert main_text(PLAIN) != "\n".join(["The patient heron", *STORY])


@pytest.mark.parametrize("odd", ["<![ endif]-->", "<![x]>", "<![if !IE]>", "<![CDATA[a]]>", "<!", "<!-->", "<?php", "</", "<a b='", "&#xFFFFFFF;", "<!DOCTYPE [<!ENTITY"])
def test_odd_markup_never_ends_the_run(odd):
    assert STORY[0] in main_text(f"<p>{STORY[0]}</p>{odd}")
    main_text(odd)


def test_random_markup_never_raises():
    rng = random.Random(9)
    bits = ["<", ">", "!", "[", "-->", "<!--", "<![", "</", "<?", "&#x", "&", '"', "=", "<div ", "<td>", "</td>", "<article>", "<form>", "<script>", "x ", "\x00"]
    for _ in range(5000):
        main_text("".join(rng.choices(bits, k=rng.randint(1, 15))))


@pytest.mark.parametrize("piece", ["<td>cell", "<div>text", "</div>text", "<li>item<ul>"])
def test_unclosed_elements_take_linear_time(piece):
    began = time.monotonic()
    assert main_text(piece * 50_000)
    assert time.monotonic() - began < 15


def test_pages_through_spark(spark):
    rows = [(1, "a", PLAIN, "x"), (1, "a", PLAIN, "x"), (2, None, None, "x"), (None, "b", "", "x"), (3, "c", "<![ endif]-->", "x")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    story = "\n".join(["The patient heron", *STORY])
    got = sorted(((r.page_id, r.url, r.text) for r in extract_pages(df).collect()), key=str)
    assert got == sorted([(1, "a", story), (1, "a", story), (2, None, ""), (None, "b", ""), (3, "c", "")], key=str)
    assert extract_pages(df.limit(0)).collect() == []
