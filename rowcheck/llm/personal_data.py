"""Personal data by patterns and a linear-chain conditional random field (CRF).

Fixed patterns find well-formed e-mail addresses, IP addresses, card numbers and
telephone numbers. The CRF adds what has the look of personal data but breaks the
patterns, such as a card number with a typing error, and secrets such as access
tokens. It labels words by features of their shape and of their neighbours. It is
trained from the small labelled table below and decoded by Viterbi in numpy batches.

Every label but ``other`` needs a word with a digit or an @, so only such words and
their neighbours are decoded; all others are ``other`` in any decoding.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds in the order in which spans are listed.
KINDS = ("email", "ip", "card", "phone", "secret")
LABELS = ("other", *KINDS)

DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
LOCAL_END = re.compile(r"[^A-Za-z0-9._%+-]")
#: The start is not preceded by a digit: a failing run of digits need not be tried again from its middle.
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
MARKED = re.compile(r"[0-9@]+")
SPACES = " \t\n\x0b\x0c\r"
WORD = re.compile(r"[^\x20\x09-\x0D]+")

#: Words that tell what a number or a long string after them is.
HINTS = {
    **dict.fromkeys(("token", "key", "api_key", "secret", "password"), "secret"), **dict.fromkeys(("commit", "revision", "sha1", "sha256", "hash", "checksum"), "hash"),
    **dict.fromkeys(("order", "invoice", "tracking", "ticket", "parcel"), "order"), **dict.fromkeys(("call", "phone", "tel", "ring", "mobile", "fax"), "phone"),
    **dict.fromkeys(("card", "visa", "mastercard", "charge", "pay"), "card"),
}
#: Labelled examples, made up for training: ``[kind:words]`` marks personal data.
EXAMPLES = """\
write to [email:jane.roe@mail.example.org] or come by at 10
mail [email:bob@example] soon
contact [email:k.lee(@)example.com] for details
her address is [email:info@shop.example.net], he said
ask the.[email:17@mail4.example.com] about it
the server [ip:10.20.30.40] is down
ping [ip:192.168.0.1] and wait
from [ip:8.8.4.4] to [ip:172.16.254.3] in 20 ms
the host [ip:203.0.113.77] answered
card [card:4539578763621486] was charged
pay with [card:5500-0000-0000-0004] please
the number [card:4929123412341234] and the
and [card:6011000990139424] in of
| [card:3530111333300000] | was | paid
that [card:5105219038847710]
charge [card:4000 1234 5678 9010] today
call [phone:+1 (212) 555-0100] after 5
call [phone:(212) 555-0199] now
tel [phone:+49 30 901820] in the morning
phone [phone:555-0142-77] or
and [phone:+1 (303) 555-0187] the
reach us: [phone:+33 1 70 18 99 00], daily
ring [phone:0171 555 0144] tonight
call [phone:020 7946 0018] or [phone:0161 496 0123] today
phone: [phone:0345 555 0167]
token = [secret:"6963cf2252542ac80a49796fb487f2bcfd2e216b"] with
token = [secret:"0440A9F9904B6E13B2FBB6B18770CC2BB92C4FAD"]!! TO
api_key: [secret:53e93b6751a59a3465151901da58c3c394e59e0c]
password = [secret:"hunter2secret99"] and
secret [secret:58c890bb6bef798e181678cd4929c017f93bc7e3] here
key = [secret:a3f5c9d1e7b2a4c6]
the token = [secret:"5fefc29cad9620bcfab75bb23d31c867e6df8a51"] that
fixed in commit b5356fb988063dabcf242f52dc4d22c72fa8fa10 last week
the commit d7dd1b4c1ef11bcd0da20cdb5834752dbb5ab6b1 broke it
revision e22b7a6dcc31835f4b1a5fe34eeed8a9093286bf of the file
sha1 ab972113e7efa2477b9377ce4fbd961c01ffec9f of the archive
commit 26d8268d91f1 and others
order 5310772046581920347 shipped today
my order number is 6200413398571120045
invoice 202311450098123456 is due
order no. 4471902836650173 of May
tracking 7712003948561120 arrived
in 1998 there were 250 people
the price rose from 1,250.00 to 2,300.50 in 2021
on 12.05.2023 at 14:30 we met
version 3.11.2 of the program
section 4.2 and table 17
pages 101-120 in volume 3
order 20231 shipped on 2024-01-15
CC BY-NC 4.0. all rights reserved
population 8336817 in 2022
it is 100% sure and 50% off
ISBN 978-3-16-148410-0 is a book
the 1st and the 2nd of 33 cases
a4 paper, b12 and covid19 or h2o
follow @someone and @other_one today
sizes 10x20x30 and 1920x1080 px
0.5 kg, 25 km/h and 1e6 cells
id 57556957388 and part 12345678
RFC 2119, page 4 of 12
| 12 | 345 | 6789 |
the sum 1000000000 is large
"""


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """Pattern matches as (kind number, start, end), by kind and start."""
    found = []
    end = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > end and not LOCAL_END.match(text[start - 1]):
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            found.append((0, start, end))
        at = text.find("@", max(at + 1, end))
    if MARKED.search(text):
        found += [(1, *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m.group().split("."))]
        found += [(2, *m.span()) for m in CARD.finditer(text) if _is_card(m.group())]
        found += [(3, *m.span()) for m in PHONE.finditer(text) if 8 <= sum(c in "0123456789" for c in m.group()) <= 15]
    return found


def _is_card(text: str) -> bool:
    digits = [int(c) for c in text if c not in " -"] if len(text) < 40 else []
    if not 16 <= len(digits) <= 19:
        return False
    doubled = [d * 2 - 9 * (d > 4) for d in digits[-2::-2]]
    return (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


@lru_cache(maxsize=100_000)
def shape(word: str) -> tuple[str, str]:
    """The word's form with runs of letters and digits shortened, and how many digits and characters it has."""
    core = word.strip("\"'`.,;:!?#*$%&|<>[]{}") or word
    form = re.sub(r"a+", "a", re.sub(r"9+", "9", re.sub(r"[^\W\d_]", "a", re.sub(r"[0-9]", "9", core[:64]))))
    digits = sum(c in "0123456789" for c in core)
    if len(core) >= 16 and core.isascii() and core.isalnum() and not core.isdigit() and digits:
        form = "mixed"
    return form[:12], f"{min(digits, 20) if digits < 9 else digits // 4 * 4 if digits < 20 else 20}/{min(len(core) // 8, 4)}"


def features(words: list[str], i: int) -> tuple[str, ...]:
    """Names of what is true of word ``i``."""
    form, amount = shape(words[i])
    before = shape(words[i - 1])[0] if i else "^"
    after = shape(words[i + 1])[0] if i + 1 < len(words) else "$"
    names = (f"form {form}", f"amount {amount}", f"both {form} {amount}", f"before {before}", f"after {after}", f"pair {before} {form}", "bias")
    hint = next((HINTS[w] for w in (x.lower().strip("\"':=,.#") for x in reversed(words[max(0, i - 3) : i])) if w in HINTS), "")
    return (*names, f"hint {hint}") if hint else names


def labelled_examples() -> list[tuple[list[str], list[int]]]:
    """The words and label numbers of each line of ``EXAMPLES``."""
    rows = []
    for line in EXAMPLES.splitlines():
        words, labels, glued = [], [], False
        for piece in re.split(r"(\[[a-z]+:[^\]]*\])", line):
            marked = re.fullmatch(r"\[([a-z]+):([^\]]*)\]", piece)
            own, label = (marked[2], LABELS.index(marked[1])) if marked else (piece, 0)
            parts = WORD.findall(own)
            if parts and glued and own[0] not in SPACES:
                words[-1] += parts.pop(0)
                labels[-1] = labels[-1] or label
            words += parts
            labels += [label] * len(parts)
            glued = bool(own) and own[-1] not in SPACES
        rows.append((words, labels))
    return rows


class ChainModel:
    """Weights of a linear-chain CRF over word features."""

    def __init__(self, rows: list[tuple[list[str], list[int]]], turns: int = 300, speed: float = 0.3, decay: float = 0.01):
        names = sorted({name for words, _ in rows for i in range(len(words)) for name in features(words, i)})
        self.number = {name: k for k, name in enumerate(names)}
        self.weights = np.zeros((len(names) + 1, len(LABELS)))
        self.moves = np.zeros((len(LABELS), len(LABELS)))
        known = [[self._known(words, i) for i in range(len(words))] for words, _ in rows]
        for _ in range(turns):
            up, move_up = -decay * self.weights, -decay * self.moves
            for ids, (_, labels) in zip(known, rows):
                single, double = self._expected(np.array([self.weights[k].sum(axis=0) for k in ids]))
                for t, k in enumerate(ids):
                    np.add.at(up, k, np.eye(len(LABELS))[labels[t]] - single[t])
                np.add.at(move_up, (labels[:-1], labels[1:]), 1)
                move_up -= double
            self.weights += speed * up / np.sqrt(len(rows))
            self.moves += speed * move_up / np.sqrt(len(rows))
        self.weights[-1] = 0

    def _known(self, words: list[str], i: int) -> list[int]:
        return [self.number[name] for name in features(words, i) if name in self.number]

    def _expected(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Label probabilities of each word, and summed ones of neighbouring pairs, by the forward-backward pass."""
        moves = np.exp(self.moves)
        local = np.exp(scores - scores.max(axis=1, keepdims=True))
        ahead, behind = np.empty_like(local), np.ones_like(local)
        ahead[0] = local[0] / local[0].sum()
        for t in range(1, len(local)):
            ahead[t] = (ahead[t - 1] @ moves) * local[t]
            ahead[t] /= ahead[t].sum()
        for t in range(len(local) - 2, -1, -1):
            behind[t] = moves @ (local[t + 1] * behind[t + 1])
            behind[t] /= behind[t].sum()
        single = ahead * behind
        double = np.zeros_like(moves)
        for t in range(len(local) - 1):
            pair = ahead[t][:, None] * moves * (local[t + 1] * behind[t + 1])
            double += pair / pair.sum()
        return single / single.sum(axis=1, keepdims=True), double

    def decode(self, sequences: list[list[str]]) -> list[np.ndarray]:
        """The most probable labels of each sequence of words, all sequences side by side, longest first."""
        order = sorted(range(len(sequences)), key=lambda k: -len(sequences[k]))
        lengths = np.array([len(sequences[k]) for k in order])
        scores = [np.array([self.weights[self._known(sequences[k], i)].sum(axis=0) for i in range(len(sequences[k]))]) for k in order]
        best, back = np.array([s[0] for s in scores]), []
        for t in range(1, int(lengths.max(initial=0))):
            n = int((lengths > t).sum())
            paths = best[:n, :, None] + self.moves
            back.append(paths.argmax(axis=1))
            best[:n] = paths.max(axis=1) + np.array([s[t] for s in scores[:n]])
        labels = [np.zeros(n, np.int64) for n in lengths]
        state = best.argmax(axis=1)
        for t in range(int(lengths.max(initial=0)) - 1, -1, -1):
            for k in range(int((lengths > t).sum())):
                labels[k][t] = state[k]
            if t:
                n = int((lengths > t).sum())
                state[:n] = back[t - 1][np.arange(n), state[:n]]
        return [labels[at] for at in np.argsort(order)]


def stretches(text: str, reach: int = 2) -> list[list[tuple[int, int]]]:
    """Words with a digit or an @ and up to ``reach`` words on either side, as lists of neighbouring (start, end)."""
    found: list[list[tuple[int, int]]] = []
    done = 0
    for mark in MARKED.finditer(text):
        if mark.start() < done:
            continue
        start = mark.start()
        while start and text[start - 1] not in SPACES:
            start -= 1
        word = WORD.match(text, start)
        before = []
        at = start
        while len(before) < reach and at > done:
            end = at
            while end > done and text[end - 1] in SPACES:
                end -= 1
            at = end
            while at > done and text[at - 1] not in SPACES:
                at -= 1
            if at < end:
                before.insert(0, (at, end))
        joined = found and (before[0][0] if before else start) - done <= 1 and len(before) < reach
        if not joined:
            found.append([])
        found[-1] += [*before, word.span()]
        done = word.end()
    for row in found:
        last = row[-1][1]
        following = WORD.search(text, last)
        if following:
            row.append(following.span())
    return found


def all_spans(texts: list[str], model: ChainModel) -> list[tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]]:
    """For each text its pattern matches, and these with the spans that the model adds between them."""
    rows = [stretches(text) for text in texts]
    flat = [(k, row) for k, own in enumerate(rows) for row in own]
    decoded = model.decode([[texts[k][a:b] for a, b in row] for k, row in flat]) if flat else []
    base = [base_spans(text) for text in texts]
    added: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for (k, row), labels in zip(flat, decoded):
        text, i = texts[k], 0
        while i < len(row):
            j = i
            while j + 1 < len(row) and labels[j + 1] == labels[i]:
                j += 1
            if labels[i]:
                # Neighbours with one label can be several pieces of data, of which patterns match only some.
                for start, end in _between(row[i][0], row[j][1], base[k]):
                    while start < end and not (text[start].isalnum() or text[start] in "+("):
                        start += 1
                    while start < end and not text[end - 1].isalnum():
                        end -= 1
                    if MARKED.search(text, start, end):
                        added[k].append((int(labels[i]) - 1, start, end))
            i = j + 1
    return [(own, sorted({*own, *more})) for own, more in zip(base, added)]


def _between(start: int, end: int, matches: list[tuple[int, int, int]]) -> Iterator[tuple[int, int]]:
    """What is left of the range without the matches."""
    for a, b in sorted((a, b) for _, a, b in matches if a < end and start < b):
        if start < a:
            yield start, a
        start = max(start, b)
    if start < end:
        yield start, end


def written(spans: list[tuple[int, int, int]]) -> str:
    """Spans as ``kind:start:end``, joined by commas."""
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in spans)


@lru_cache(maxsize=1)
def default_model() -> ChainModel:
    """The model of ``EXAMPLES``. Training is deterministic and takes seconds, so a worker may repeat it."""
    return ChainModel(labelled_examples())


def find_personal_data(df: DataFrame, doc_id: str = "doc_id", text: str = "text", model: ChainModel | None = None) -> DataFrame:
    """Rows (doc_id, base, spans), one per input row: pattern matches, and all spans.

    Both are written as ``kind:start:end`` in code points, end exclusive, by kind and
    start. NULL texts count as empty.
    """
    shared = df.sparkSession.sparkContext.broadcast(model or default_model())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1024):
                batch = whole.slice(at, 1024)
                found = all_spans([t.as_py() or "" for t in batch.column(1)], shared.value)
                columns = [pa.array([written(x[i]) for x in found], pa.string()) for i in (0, 1)]
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "base", "spans"])

    id_type = df.schema[doc_id].dataType.simpleString()
    return df.select(F.col(doc_id), F.col(text)).mapInArrow(run, f"doc_id {id_type}, base string, spans string")


def masked(text: str | None, spans: list[tuple[int, int, int]]) -> str | None:
    """The text with each span replaced by its kind in angle brackets; where spans overlap, the first stands for them."""
    if not text or not spans:
        return text
    pieces, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            pieces += [text[at:start], f"<{KINDS[kind].upper()}>"]
        at = max(at, end)
    return "".join([*pieces, text[at:]])


def mask_personal_data(docs: DataFrame, text: str = "text", model: ChainModel | None = None) -> DataFrame:
    """The rows of ``docs`` with all personal data masked in the text column; other columns are unchanged."""
    shared = docs.sparkSession.sparkContext.broadcast(model or default_model())
    place = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1024):
                batch = whole.slice(at, 1024)
                texts = batch.column(place).to_pylist()
                found = all_spans([t or "" for t in texts], shared.value)
                clean = pa.array([masked(t, spans) for t, (_, spans) in zip(texts, found)], batch.schema.field(place).type)
                yield pa.RecordBatch.from_arrays([clean if i == place else c for i, c in enumerate(batch.columns)], schema=batch.schema)

    return docs.mapInArrow(run, docs.schema)
