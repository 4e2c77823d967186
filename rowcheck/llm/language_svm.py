"""Language identification in two levels of linear support vector machines.

The family of a text's language is predicted first. Within the family, one machine
for each pair of its languages separates close relatives, and the language with
the most wins is taken. All machines see the byte 3-grams of the whole text,
counted into ``BINS`` hashed bins.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BINS = 2048
#: Labelled texts per language that the machines are fitted on, at most; they are those of the smallest hash.
PER_LANGUAGE = 300
#: Families of languages by ISO 639-1 code. A language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "uralic": ("et", "fi", "hu"),
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes}
LETTER = regex.compile(r"\p{L}")
#: Digits, marks and white space of ASCII all count as one space.
PLAIN = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))
STEP = 1 << 20


def profile(text: str) -> np.ndarray:
    """Square roots of the shares of the text's hashed 3-grams."""
    data = np.frombuffer((" " + text.lower() + " ").encode("utf-8", "replace").translate(PLAIN), np.uint8)
    counts = np.zeros(BINS)
    for at in range(0, len(data) - 2, STEP):
        part = data[at : at + STEP + 2].astype(np.uint32)
        grams = (part[:-2] << 16 | part[1:-1] << 8 | part[2:]) * np.uint32(2654435761)
        counts += np.bincount(grams >> np.uint32(21), minlength=BINS)
    counts[(0x202020 * 2654435761 % (1 << 32)) >> 21] = 0
    return np.sqrt(counts / max(counts.sum(), 1.0)).astype(np.float32)


def fit_machine(x: np.ndarray, y: np.ndarray, turns: int = 200, decay: float = 1e-4) -> np.ndarray:
    """Weights (the last is the bias) of a linear machine with squared hinge loss; ``y`` is 1 or -1. Both classes weigh the same."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    y = y.astype(np.float32)
    share = np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y < 0).sum(), 1)).astype(np.float32)
    weights, speed = np.zeros(x.shape[1], np.float32), np.zeros(x.shape[1], np.float32)
    for _ in range(turns):
        short = np.maximum(0, 1 - y * (x @ (weights + np.float32(0.9) * speed)))
        speed = np.float32(0.9) * speed + np.float32(0.5) * (x.T @ (share * y * short) - np.float32(decay) * weights)
        weights = weights + speed
    return weights


class LanguageModel:
    """Family and language machines, fitted on profiles and their languages."""

    def __init__(self, profiles: np.ndarray, languages: list[str]):
        own = np.array(languages, object)
        family = np.array([FAMILY_OF.get(code, f"only {code}") for code in languages], object)
        self.languages = {f: sorted(set(own[family == f])) for f in sorted(set(family))}
        self.families = self._pairs(profiles, family, list(self.languages))
        self.relatives = {f: self._pairs(profiles, own, codes) for f, codes in self.languages.items()}

    @staticmethod
    def _pairs(x: np.ndarray, labels: np.ndarray, classes: list[str]) -> list[tuple[int, int, np.ndarray]]:
        machines = []
        for i, j in combinations(range(len(classes)), 2):
            rows = (labels == classes[i]) | (labels == classes[j])
            machines.append((i, j, fit_machine(x[rows], np.where(labels[rows] == classes[i], 1.0, -1.0))))
        return machines

    @staticmethod
    def _vote(x: np.ndarray, machines: list[tuple[int, int, np.ndarray]], n: int) -> tuple[np.ndarray, np.ndarray]:
        """The winner of each row and the smallest margin among the winner's machines. Ties go to the larger sum of margins."""
        wins, lead = np.zeros((len(x), n)), np.full((len(x), n), 20.0)
        for i, j, weights in machines:
            margin = x @ weights[:-1] + weights[-1]
            wins[:, i] += (margin > 0) + 1e-3 * np.tanh(margin)
            wins[:, j] += (margin <= 0) - 1e-3 * np.tanh(margin)
            lead[:, i], lead[:, j] = np.minimum(lead[:, i], margin), np.minimum(lead[:, j], -margin)
        winner = wins.argmax(axis=1)
        return winner, lead[np.arange(len(x)), winner]

    def predict(self, x: np.ndarray) -> tuple[list[str], np.ndarray]:
        """The language of each profile and a score from 0 to 1."""
        names = list(self.languages)
        family, margin = self._vote(x, self.families, len(names))
        found = np.empty(len(x), object)
        for k, name in enumerate(names):
            rows = np.flatnonzero(family == k)
            if len(rows):
                winner, own = self._vote(x[rows], self.relatives[name], len(self.languages[name]))
                found[rows] = [self.languages[name][w] for w in winner]
                margin[rows] = np.minimum(margin[rows], own)
        return found.tolist(), 1 / (1 + np.exp(-3 * margin))


def fit_languages(df: DataFrame, text: str = "text", lang: str = "lang", per_language: int = PER_LANGUAGE, seed: int = 5) -> LanguageModel | None:
    """A model of the labelled rows of ``df``; None if there are none.

    Rows without text or language are left out, and equal texts count once. Of each language,
    about ``per_language`` texts are used at most; a threshold on a hash of the text picks them.
    """
    labelled = df.select(F.col(lang).alias("lang"), F.col(text).alias("text")).filter("lang IS NOT NULL AND text IS NOT NULL")
    labelled = labelled.withColumn("draw", F.shiftrightunsigned(F.xxhash64(F.lit(seed), "text"), 11))
    counts = dict(map(tuple, labelled.groupBy("lang").agg(F.approx_count_distinct("draw", 0.02)).collect()))
    if not counts:
        return None
    chosen = F.lit(False)
    for code, n in counts.items():
        chosen = chosen | ((F.col("lang") == code) & (F.col("draw") < int(min(1.0, per_language / max(n, 1)) * (1 << 53))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([profile(t.as_py()).tobytes() for t in batch.column(1)], pa.binary())], ["lang", "x"])

    rows = labelled.filter(chosen).dropDuplicates(["lang", "draw"]).select("lang", "text").mapInArrow(run, "lang string, x binary").collect()
    rows.sort(key=lambda r: (r["lang"], bytes(r["x"])))
    if not rows:
        return None
    return LanguageModel(np.frombuffer(b"".join(bytes(r["x"]) for r in rows), np.float32).reshape(-1, BINS), [r["lang"] for r in rows])


def predict_languages(df: DataFrame, model: LanguageModel | None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows (doc_id, lang_pred, score), one per input row.

    A text that is NULL or has no letter is ``und`` with score 0, as is every text without a model.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1024):
                batch = whole.slice(at, 1024)
                texts = [t.as_py() or "" for t in batch.column(1)]
                names, scores = ["und"] * len(texts), np.zeros(len(texts))
                known = [i for i, t in enumerate(texts) if LETTER.search(t)] if shared.value else []
                if known:
                    found, scores[known] = shared.value.predict(np.stack([profile(texts[i]) for i in known]))
                    for i, name in zip(known, found):
                        names[i] = name
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    id_type = df.schema[doc_id].dataType.simpleString()
    return df.select(F.col(doc_id), F.col(text)).mapInArrow(run, f"doc_id {id_type}, lang_pred string, score double")


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """Whether crc32 of the id as text falls into the part that is kept from training."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == part, F.lit(False))
