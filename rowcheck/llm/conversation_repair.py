"""Repairs the turn structure of damaged conversations at the least cost.

A sound conversation is empty, or an optional system turn followed by pairs of a user
and an assistant turn. Four edits lead there: Keep a turn (free), Rerole it to user or
assistant (1), Delete it (2), Insert an empty user or assistant turn (5). Blank and
repeated turns must go; a turn that breaks off costs 5 more if it stays.

The cheapest edits come from a dynamic programme over the four states of that grammar,
run from the last turn to the first. Less its smallest entry, its cost vector takes few
values, so the step over every block of ``BLOCK`` turns is worked out once, for each
vector, and conversations are then read a block at a time (the method of the Four
Russians). Going forward again, each block's vectors are expanded from its right end,
which shows for every state the first edit, in alphabetical order, that is still cheapest.

No task holds a whole conversation's text. Turns are sorted over the cluster and packed
into parts; a conversation's parts meet in one task first without their text, a few bytes
a turn, and then again with it, one part at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from itertools import product

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowcheck.llm.arrow_rows import map_rows
from rowcheck.llm.words import SPACES

BLOCK = 4
#: Most turns, and about the most characters, of a part.
PART_TURNS, PART_CHARS = 1000, 1 << 20
REROLE, DELETE, INSERT, BROKEN_OFF = 1, 2, 5, 5

#: Grammar states: nothing yet, after the system turn, after a user turn, after an assistant turn.
#: For each, the role that a rerole or insert can give there and the state it leads to.
WANTED = (("user", 2), ("user", 2), ("assistant", 3), ("user", 2))
KEPT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
AT_END = (0, 2 * INSERT, INSERT, 0)
#: What a turn can be: one that must go, or its role's initial and whether it breaks off.
SYMBOLS = [None, *product("sua?", (False, True))]
LEGAL = {"su", "ua", "au"}


def _step(after: tuple[int, ...], symbol: tuple[str, bool] | None) -> tuple[list[int], list[tuple[str, int]]]:
    """For each state before a turn: the least cost from there on, and the edits up to and with the turn with the state they lead to."""
    options: list[list[tuple[int, str, int]]] = []
    for state in range(4):
        found = [(DELETE + after[state], "D", state)]
        if symbol:
            initial, broken_off = symbol
            extra = BROKEN_OFF * broken_off
            if (state, initial) in KEPT:
                to = KEPT[state, initial]
                found.append((extra + after[to], "K", to))
            to = WANTED[state][1]
            found.append((REROLE + extra + after[to], "R", to))
        options.append(found)
    best = []
    for state in range(4):
        every, inserts, at = [], 0, state
        # More than three inserts in a row only repeat a state.
        for inserts in range(4):
            every += [(INSERT * inserts + cost, "I" * inserts + edit, to) for cost, edit, to in options[at]]
            at = WANTED[at][1]
        best.append(min(every))
    return [cost for cost, _, _ in best], [(edits, to) for _, edits, to in best]


@cache
def _tables() -> tuple[np.ndarray, np.ndarray, list, np.ndarray, np.ndarray, np.ndarray]:
    """Steps between normalised vectors for one turn, its edits, steps for a block of turns, and the vectors."""
    vectors = [AT_END]
    number = {AT_END: 0}
    to, cost, edits = [], [], []
    for vector in vectors:
        steps = [_step(vector, symbol) for symbol in SYMBOLS]
        for costs, _ in steps:
            least = tuple(c - min(costs) for c in costs)
            if least not in number:
                number[least] = len(vectors)
                vectors.append(least)
        to.append([number[tuple(c - min(costs) for c in costs)] for costs, _ in steps])
        cost.append([min(costs) for costs, _ in steps])
        edits.append([e for _, e in steps])
    one_to, one_cost = np.array(to), np.array(cost)
    # A block's number has its first turn as highest digit; its last turn is stepped over first.
    block_to, block_cost = np.arange(len(vectors))[:, None], np.zeros((len(vectors), 1), int)
    for _ in range(BLOCK):
        block_cost = (block_cost[:, None, :] + one_cost[block_to].transpose(0, 2, 1)).reshape(len(vectors), -1)
        block_to = one_to[block_to].transpose(0, 2, 1).reshape(len(vectors), -1)
    return one_to, one_cost, edits, block_to, block_cost, np.array(vectors)


def cheapest_edits(initials: str, faults: str) -> tuple[int, list[str]]:
    """The least cost, and for each turn the edits up to and with it; inserts after the last turn come as one more entry.

    ``initials`` has a character for each turn's role; ``faults`` has ``b`` (blank), ``d`` (repeated), ``t`` (breaks off) or ``-``.
    Among equally cheap edits the alphabetically first win.
    """
    one_to, one_cost, edits, block_to, block_cost, vectors = _tables()
    symbols = [0 if fault in "bd" else 1 + 2 * "sua?".index(initial if initial in "sua" else "?") + (fault == "t") for initial, fault in zip(initials, faults)]
    head = len(symbols) % BLOCK
    blocks = np.array(symbols[head:], int).reshape(-1, BLOCK) @ (len(SYMBOLS) ** np.arange(BLOCK - 1, -1, -1))
    vector, cost, borders = 0, 0, [0]
    for block in reversed(blocks.tolist()):
        cost += int(block_cost[vector, block])
        vector = int(block_to[vector, block])
        borders.append(vector)
    state, found = 0, []
    for end in range(head, len(symbols) + 1, BLOCK):
        own = symbols[max(end - BLOCK, 0) : end]
        after = [borders.pop()]
        for symbol in reversed(own[1:]):
            after.append(int(one_to[after[-1], symbol]))
        if end == head and own:
            cost += sum(int(one_cost[right, symbol]) for right, symbol in zip(after, reversed(own)))
            vector = int(one_to[after[-1], own[0]])
        for symbol, right in zip(own, reversed(after)):
            edit, state = edits[right][symbol][state]
            found.append(edit)
    return cost + int(vectors[vector][0]), [*found, "I" * (AT_END[state] // INSERT)]


def marked_turns(df: DataFrame, conv_id: str, turn: str, role: str, text: str) -> DataFrame:
    """Every turn with its first fault, in order: by conversation and turn, then by role and a digest of the text."""
    filled = lambda name: F.coalesce(F.col(name), F.lit(" "))
    rows = df.select(F.col(conv_id).alias("conv_id"), F.col(turn).cast("long").alias("turn"), filled(role).alias("role"), filled(text).alias("text"))
    rows = rows.withColumns({"digest": F.unhex(F.md5("text")), "copy": F.monotonically_increasing_id()})
    # Only what occurs again is joined back; copies within one turn are told apart when parts are packed.
    first = (
        rows.groupBy(F.col("conv_id").alias("c"), F.col("role").alias("r"), F.col("digest").alias("d"))
        .agg(F.min(F.struct("turn")).alias("first"), F.count("*").alias("n")).filter("n > 1")
    )
    joined = rows.join(first, rows.conv_id.eqNullSafe(first.c) & (rows.role == first.r) & (rows.digest == first.d), "left")
    words = F.btrim("text", F.lit(SPACES))
    fault = F.when(words == "", "b").when(F.struct("turn") > F.col("first"), "d").when(~F.right(words, F.lit(1)).isin(".", "!", "?"), "t").otherwise("-")
    return joined.select("conv_id", "turn", "role", "text", fault.alias("fault"), "digest", "copy").orderBy(
        F.col("conv_id").asc_nulls_first(), F.col("turn").asc_nulls_first(), "role", "digest", "copy"
    )


PART = (
    "with_text boolean, place bigint, faults string, initials string, first_row string, last_row string, "
    "first_turn bigint, last_turn bigint, n_turns bigint, roles array<string>, texts array<string>"
)
REPORT = "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint"


def _parts(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Neighbouring turns of one conversation as two rows, without and with their text."""
    place = TaskContext.get().partitionId() << 32
    own, conv, chars = [], None, 0

    def packed() -> Iterator[tuple]:
        turns = [t for _, t, *_ in own if t is not None]
        key = lambda row: f"{row[1]} {row[5].hex()} {row[2]}"
        same = lambda a, b: a[1] == b[1] and a[2] == b[2] and a[5] == b[5]
        faults = "".join("d" if i and row[4] != "b" and same(own[i - 1], row) else row[4] for i, row in enumerate(own))
        head = (faults, "".join(row[2][:1] or " " for row in own), key(own[0]), key(own[-1]), turns[0] if turns else None, turns[-1] if turns else None, len(set(turns)))
        yield (conv, False, place, *head, None, None)
        yield (conv, True, place, *[None] * 7, [row[2] for row in own], [row[3] for row in own])

    for row in rows:
        if own and (row[0] != conv or len(own) == PART_TURNS or chars > PART_CHARS):
            yield from packed()
            place += 1
            own, chars = [], 0
        conv = row[0]
        own.append(row)
        chars += len(row[3])
    if own:
        yield from packed()


def _repaired(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Parts with their repaired turns, from a conversation's parts without and then with their text."""
    heads: list[tuple] = []
    edits: list[str] = []
    report: tuple = ()
    part = at = state = 0
    for conv, with_text, _, *head, roles, texts in rows:
        if not with_text:
            if part:
                heads, part = [], 0
            heads.append(head)
            continue
        if not part:
            report, edits = _judged(heads)
            at = state = 0
        part += 1
        own = edits[at : at + len(texts)]
        at += len(texts)
        if part == len(heads):
            own.append(edits[-1])
        turns = []
        for i, row_edits in enumerate(own):
            for edit in row_edits:
                if edit == "K":
                    state = KEPT[state, roles[i][:1]]
                    turns.append({"role": roles[i], "text": texts[i]})
                elif edit != "D":
                    role, state = WANTED[state]
                    turns.append({"role": role, "text": texts[i] if edit == "R" else ""})
        yield (conv, part - 1, *report, "".join(own), turns)


def _judged(heads: list[tuple]) -> tuple[tuple[int, ...], list[str]]:
    """The report columns of a conversation and its cheapest edits, from its parts without text."""
    faults, last_row, last_turn, n_turns = [], None, None, 0
    for own, _, first, last, first_turn, end_turn, n in heads:
        faults.append("d" + own[1:] if first == last_row and own[0] != "b" else own)
        n_turns += n - (n > 0 and first_turn == last_turn)
        last_row, last_turn = last, end_turn if n else last_turn
    faults, initials = "".join(faults), "".join(head[1] for head in heads)
    first_turn = next((head[4] for head in heads if head[6]), None)
    gaps = 0 if first_turn is None else last_turn - first_turn + 1 - n_turns
    illegal = sum(a + b not in LEGAL for a, b in zip(initials, initials[1:]))
    cost, edits = cheapest_edits(initials, faults)
    return (gaps, *(faults.count(f) for f in "bdt"), illegal, cost), edits


def repair_conversations(df: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The repaired turns of every conversation, in parts of at most about a thousand turns.

    Rows (conv_id, part, gaps, blank, duplicate, truncated, illegal, cost, audit, turns).
    ``turns`` holds (role, text) in order; ``audit`` the initials of the part's edits. The
    numbers are those of the whole conversation, the same in each part: turn numbers
    missing between the first and the last, faulty turns by their first fault, neighbours
    whose roles cannot follow each other, and the cost of the edits.

    NULL roles and texts count as one space, NULL ids as one conversation. Turns without a
    number come first; turns of one number follow by role, then by a digest of their text.
    An empty table gives no rows. Other columns are ignored. A conversation's parts come
    one after the other within a task.
    """
    id_type = df.schema[conv_id].dataType.simpleString()
    parts = map_rows(marked_turns(df, conv_id, turn, role, text), _parts, f"conv_id {id_type}, {PART}")
    in_order = parts.repartition("conv_id").sortWithinPartitions("conv_id", "with_text", "place")
    return map_rows(in_order, _repaired, f"conv_id {id_type}, part bigint, {REPORT}, audit string, turns array<struct<role: string, text: string>>")


def repair_report(df: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: the columns of ``repair_conversations``, with the whole audit and, for the turns, ``repaired_sha256``.

    That is the SHA-256 of the repaired turns, written ``role:text`` and joined by line breaks.
    """
    repaired = repair_conversations(df, conv_id, turn, role, text)

    def joined(rows: Iterator[tuple]) -> Iterator[tuple]:
        head, audit, digest, begun = None, [], hashlib.sha256(), False
        for conv, part, *report, edits, turns in rows:
            if not part:
                if head:
                    yield *head, "".join(audit), digest.hexdigest()
                head, audit, digest, begun = (conv, *report), [], hashlib.sha256(), False
            audit.append(edits)
            for line in turns:
                digest.update(f"{'\n' * begun}{line['role']}:{line['text']}".encode())
                begun = True
        if head:
            yield *head, "".join(audit), digest.hexdigest()

    return map_rows(repaired, joined, f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}, {REPORT}, audit string, repaired_sha256 string")
