"""Conversation repair against an exhaustive search over edits, on turns made up for the test."""

from __future__ import annotations

import hashlib
import random
from itertools import groupby

from rowcheck.llm import conversation_repair
from rowcheck.llm.conversation_repair import cheapest_edits, repair_conversations, repair_report

SHAPE = "conv_id long, turn long, role string, text string, part string, place string, digest string"


def cheapest_by_search(initials: str, faults: str) -> tuple[int, str]:
    """The least cost and its first audit, by keeping the best audit for every state and turn."""
    after = {"": "su", "s": "u", "u": "a", "a": "u"}
    best = {"": (0, "")}

    def with_inserts(best):
        for _ in range(4):
            for state, (cost, audit) in list(best.items()):
                for role in after[state]:
                    if role != "s":
                        best[role] = min(best.get(role, (10**9, "")), (cost + 5, audit + "I"))
        return best

    for initial, fault in zip(initials, faults):
        new: dict[str, tuple[int, str]] = {}
        for state, (cost, audit) in with_inserts(best).items():
            options = [(state, 2, "D")]
            if fault in "-t":
                extra = 5 * (fault == "t")
                options += [(initial, extra, "K")] if initial in after[state] and initial else []
                options += [(role, 1 + extra, "R") for role in after[state] if role != "s"]
            for role, more, edit in options:
                new[role] = min(new.get(role, (10**9, "")), (cost + more, audit + edit))
        best = new
    return min(found for state, found in with_inserts(best).items() if state in ("", "a"))


def test_cheapest_edits_match_a_search():
    rng = random.Random(4)
    for n in [*range(9)] * 150 + [50] * 20:
        initials = "".join(rng.choice("suauax ") for _ in range(n))
        faults = "".join(rng.choice("---tbd") for _ in range(n))
        cost, edits = cheapest_edits(initials, faults)
        assert (cost, "".join(edits)) == cheapest_by_search(initials, faults), (initials, faults)
        assert len(edits) == n + 1


def by_hand(rows) -> dict:
    """The report of every conversation, one row at a time."""
    found = {}
    digest = lambda text: hashlib.md5(text.encode()).digest()
    rows = [(c, t, " " if r is None else r, " " if x is None else x) for c, t, r, x, *_ in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or 0, r[2], digest(r[3])))
    for conv, own in groupby(rows, key=lambda r: r[0]):
        own = list(own)
        seen, faults = set(), ""
        for _, _, role, text in own:
            words = text.strip(" \t\n\x0b\x0c\r")
            faults += "b" if not words else "d" if (role, text) in seen else "t" if words[-1] not in ".!?" else "-"
            seen.add((role, text))
        initials = "".join(r[2][:1] or " " for r in own)
        cost, audit = cheapest_by_search(initials, faults)
        turns = [r[1] for r in own if r[1] is not None]
        left, lines = iter(own), []
        for edit in audit:
            row = next(left) if edit != "I" else None
            if edit == "D":
                continue
            role = row[2] if edit == "K" else "assistant" if lines and lines[-1][0] == "u" else "user"
            lines.append(f"{role}:{row[3] if row else ''}")
        found[conv] = (
            max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, *(faults.count(f) for f in "bdt"), sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest(),
        )
    return found


def made_up(n: int, seed: int) -> list[tuple]:
    rng = random.Random(seed)
    texts = ["Yes.", "No!", "And then", "", " \n", None, "Why?", "é — ça. ", "word " * 400 + "end."]
    return [
        (rng.choice([None, 1, 2, 3, 3, 3, 3, *range(4, 30)]), rng.choice([None, *range(12)]), rng.choice(["system", "user", "user", "assistant", "assistant", "tool", "", None]), rng.choice(texts), "x", "x", "x")
        for _ in range(n)
    ]


def test_reports_match_rows_done_by_hand(spark):
    rows = made_up(600, 5)
    got = {r[0]: tuple(r)[1:] for r in repair_report(spark.createDataFrame(rows, SHAPE)).collect()}
    assert got == by_hand(rows)


def test_a_conversation_cut_into_many_parts(spark):
    rows = [(1, i // 3, ["user", "assistant"][i % 2], f"Line {i % 700}.", "x", "x", "x") for i in range(5000)] + made_up(50, 6)
    table = spark.createDataFrame(rows, SHAPE).repartition(8)
    parts = repair_conversations(table).collect()
    assert sum(r.conv_id == 1 for r in parts) >= 5
    assert {r[0]: tuple(r)[1:] for r in repair_report(table).collect()} == by_hand(rows)
    assert max(len(r.turns) for r in parts) <= conversation_repair.PART_TURNS + 10


def test_empty_table(spark):
    assert repair_report(spark.createDataFrame([], SHAPE)).collect() == []
