"""Rearranges texts so that a model learns to fill in a missing middle.

A text of n code points is cut in two places into prefix, middle and suffix, which are
written in another order behind markers. Its document's id decides the places and the
form, so that reruns agree.

Long texts are never put together in one piece. Each text is emitted as pieces of up to
``PIECE`` code points with their place in the output. One exchange by document with a
secondary sort by place brings them in order (``repartition`` and ``sortWithinPartitions``:
Spark's sorter spills, Python only streams), and each piece goes into a running digest.
The text is restored from the same stream: markers tell the parts apart, a second sort
within the partitions puts the parts back in their first order, and a second digest runs over them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowcheck.llm.arrow_rows import map_rows

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Texts in 100 that are rearranged, and of those the ones that begin with the suffix.
REARRANGED, SUFFIX_FIRST = 90, 20
PIECE = 1 << 16
ABOUT = "n bigint, form string, prefix_chars bigint, middle_chars bigint"


def plan(doc_id: object, text: str) -> tuple[str, int, int]:
    """The form of a document's output and where its prefix and its middle end.

    ``psm`` writes prefix, suffix, middle; ``spm`` suffix, prefix, middle; ``plain`` the text itself.
    """
    digits = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digits[at : at + 8], 16) for at in range(0, 32, 8))
    if not text or h3 % 100 >= REARRANGED or any(marker in text for marker in (PREFIX, SUFFIX, MIDDLE)):
        return "plain", 0, 0
    first, second = sorted((h1 % (len(text) + 1), h2 % (len(text) + 1)))
    return ("spm" if h4 % 100 < SUFFIX_FIRST else "psm"), first, second


def output_pieces(form: str, first: int, second: int, text: str, size: int = PIECE) -> Iterator[str]:
    """The output in order, in pieces; a marker begins a piece."""
    parts = {PREFIX: (0, first), MIDDLE: (first, second), SUFFIX: (second, len(text))}
    order = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}.get(form)
    for marker, (start, end) in [(m, parts[m]) for m in order] if order else [("", (0, len(text)))]:
        yield marker + text[start : min(start + size, end)]
        for at in range(start + size, end, size):
            yield text[at : min(at + size, end)]


def rearranged_pieces(df: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The outputs of all texts in pieces: rows (row, doc_id, n, form, prefix_chars, middle_chars, place, piece).

    ``row`` tells input rows apart, also those that share an id. A row's pieces by ``place``, put
    together, are its output. NULL texts count as empty; ``prefix_chars`` and ``middle_chars``
    are NULL for plain texts.
    """

    def pieces(rows: Iterator[tuple]) -> Iterator[tuple]:
        for row, doc, value in rows:
            value = value or ""
            form, first, second = plan(doc, value)
            sizes = (None, None) if form == "plain" else (first, second - first)
            for place, piece in enumerate(output_pieces(form, first, second, value)):
                yield row, doc, len(value), form, *sizes, place, piece

    rows = df.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return map_rows(rows, pieces, f"row bigint, doc_id {df.schema[doc_id].dataType.simpleString()}, {ABOUT}, place bigint, piece string")


def _output_digests(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Pieces in output order: each is stripped of its marker and gets its part's place in the text; the last carries the output's digest."""
    digest, part, held = hashlib.sha256(), 0, None
    for row, *about, place, piece in rows:
        if held and held[0] != row:
            yield *held[:-2], digest.hexdigest(), held[-1]
            held = None
        if held:
            yield held
        if not place:
            digest, part = hashlib.sha256(), 0
        digest.update(piece.encode("utf-8", "surrogatepass"))
        marker = piece[:3] if about[2] != "plain" else ""
        if marker in (PREFIX, MIDDLE, SUFFIX):
            part = (PREFIX, MIDDLE, SUFFIX).index(marker)
            piece = piece[3:]
        held = (row, *about, part, place, None, piece)
    if held:
        yield *held[:-2], digest.hexdigest(), held[-1]


def _restored_digests(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Pieces in text order: one row for each text with both digests."""
    held = None
    for row, *about, _, _, output, piece in rows:
        if held is None or held[0] != row:
            if held:
                yield *held[1], held[2], held[3].hexdigest()
            held = [row, about, None, hashlib.sha256()]
        held[2] = output or held[2]
        held[3].update(piece.encode("utf-8", "surrogatepass"))
    if held:
        yield *held[1], held[2], held[3].hexdigest()


def rearranged_digests(pieces: DataFrame) -> DataFrame:
    """One row for each text of ``rearranged_pieces``: the SHA-256 of its output, and of the text restored from the output."""
    about = f"doc_id {pieces.schema['doc_id'].dataType.simpleString()}, {ABOUT}"
    in_output = pieces.repartition("row").sortWithinPartitions("row", "place")
    stripped = map_rows(in_output, _output_digests, f"row bigint, {about}, part bigint, place bigint, output_sha256 string, piece string")
    in_text = stripped.sortWithinPartitions("row", "part", "place")
    return map_rows(in_text, _restored_digests, f"{about}, output_sha256 string, restored_sha256 string")
