"""Language identification with interpolated Kneser-Ney character models.

Each language gets a model of four-letter sequences, interpolated down to single letters. A text goes
to the language with the lowest cross-entropy per character. Texts that no language explains are
rejected, by limits calibrated on the training texts.

Letters are folded into 48 classes (space, a to z, and 21 classes that other letters are hashed to),
so a language has at most 48**4 sequences and the model's size is bounded whatever the corpus holds.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline.llm.common import chunked, small_batches, tidy

CLASSES = 48
ORDER = 4
UNDETERMINED = "und"


@functools.cache
def letter_classes() -> np.ndarray:
    """The class of every lower-case code point: 0 for all but letters."""
    table = np.zeros(0x110000, np.int32)
    for code in range(0x110000):
        if chr(code).isalpha():
            table[code] = code - 96 if 97 <= code <= 122 else 27 + code * 2654435761 % 4294967296 % (CLASSES - 27)
    return table


def letter_sequences(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Every position's sequence of ``ORDER`` classes, newest in the lowest digit, and how many
    positions each text has. Runs of other characters count as one space; a text without letters has
    no positions."""
    lowered = [t.lower() for t in texts]
    codes = np.frombuffer(("\n" + "\n".join(lowered)).encode("utf-32-le", "surrogatepass"), np.uint32)
    classes = letter_classes()[codes]
    starts = np.concatenate(([0], np.cumsum([len(t) + 1 for t in lowered])[:-1]))
    kept = classes != 0
    kept[1:] |= classes[:-1] != 0
    kept[starts] = True
    lengths = np.add.reduceat(kept, starts, dtype=np.int64)
    classes = classes[kept]
    first = np.repeat(np.concatenate(([0], np.cumsum(lengths)[:-1])), lengths)
    place = np.arange(len(classes)) - first
    grams = classes.copy()
    for back in range(1, ORDER):
        earlier = np.zeros_like(classes)
        earlier[back:] = classes[:-back]
        earlier[place < back] = 0
        grams += earlier * CLASSES**back
    return grams[place > 0], lengths - 1


class KneserNey:
    """One language's interpolated Kneser-Ney model, from its sequences and their counts."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        self.levels = []
        for order in range(ORDER, 0, -1):
            contexts, at = np.unique(grams // CLASSES, return_inverse=True)
            once, twice = (counts == 1).sum(), (counts == 2).sum()
            discount = min(0.95, max(0.05, once / max(1, once + 2 * twice)))
            totals = np.bincount(at, counts)
            kinds = np.bincount(at)
            self.levels.append((grams, counts - discount, contexts, totals, discount * kinds))
            # A shorter sequence counts once for every letter that it was seen to follow.
            grams, counts = np.unique(grams % CLASSES ** (order - 1), return_counts=True)

    def probability(self, grams: np.ndarray, level: int = 0) -> np.ndarray:
        if level == ORDER:
            return np.full(len(grams), 1 / CLASSES)
        lower = self.probability(grams % CLASSES ** (ORDER - level - 1), level + 1)
        known, weights, contexts, totals, spare = self.levels[level]
        at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
        own = np.where(known[at] == grams, weights[at], 0.0)
        at = np.minimum(np.searchsorted(contexts, grams // CLASSES), len(contexts) - 1)
        seen = contexts[at] == grams // CLASSES
        return np.where(seen, (own + spare[at] * lower) / totals[at], lower)


@dataclass
class LanguageModel:
    """All languages' models over one sorted array of the sequences that any of them has seen."""

    languages: list[str]
    models: list[KneserNey]
    grams: np.ndarray
    bits: np.ndarray
    limits: np.ndarray

    @classmethod
    def of(cls, counts: dict[str, tuple[np.ndarray, np.ndarray]]) -> LanguageModel:
        languages = sorted(counts)
        models = [KneserNey(*counts[x]) for x in languages]
        grams = np.unique(np.concatenate([counts[x][0] for x in languages])) if languages else np.zeros(0, np.int32)
        made = cls(languages, models, grams, np.zeros((0, 0)), np.full(len(languages), np.inf))
        made.bits = made.surprise(grams)
        return made

    def surprise(self, grams: np.ndarray) -> np.ndarray:
        """Bits that each language needs for the last letter of each sequence."""
        return np.stack([-np.log2(m.probability(grams)) for m in self.models], 1).astype(np.float32) if self.models else np.zeros((len(grams), 0), np.float32)

    def entropies(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Per text: bits per character in each language, and the number of characters."""
        grams, lengths = letter_sequences(texts)
        sums = np.zeros((len(texts), len(self.languages)))
        if len(grams) and self.languages:
            at = np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)
            bits = self.bits[at]
            unseen = self.grams[at] != grams
            if unseen.any():
                new, back = np.unique(grams[unseen], return_inverse=True)
                bits[unseen] = self.surprise(new)[back]
            filled = np.flatnonzero(lengths)
            starts = np.concatenate(([0], np.cumsum(lengths[filled])[:-1]))
            sums[filled] = np.add.reduceat(bits, starts, dtype=np.float64)
        return sums / np.maximum(lengths, 1)[:, None], lengths

    def identify(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Per text: its language, the confidence in it, and whether it is rejected."""
        names: list[str] = []
        scores, rejected = [], []
        for chunk in chunked(texts):
            bits, lengths = self.entropies(chunk)
            if not self.languages:
                names += [UNDETERMINED] * len(chunk)
                scores.append(np.zeros(len(chunk)))
                rejected.append(np.ones(len(chunk), bool))
                continue
            best = bits.argmin(1)
            least = bits[np.arange(len(chunk)), best]
            blank = lengths == 0
            names += [UNDETERMINED if none else self.languages[b] for b, none in zip(best, blank, strict=True)]
            scores.append(np.where(blank, 0.0, 1 / np.exp2(least[:, None] - bits).sum(1)))
            rejected.append(blank | (least > self.limits[best]))
        return names, np.concatenate(scores or [np.zeros(0)]), np.concatenate(rejected or [np.zeros(0, bool)])


def fit(docs: DataFrame, text: str = "text", language: str = "lang", slack: float = 1.25) -> LanguageModel:
    """Learn a model of each language from all rows of ``docs`` that have text and language.

    Counts and rejection limits cover every row. A language's limit is the highest cross-entropy that
    one of its texts has in it, times ``slack``.
    """
    labelled = docs.select(F.col(text).alias("text"), F.col(language).alias("lang")).where("text is not null and lang is not null")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, names = batch.column(0).to_pylist(), np.array(batch.column(1).to_pylist(), object)
            for name in sorted(set(names)):
                parts = [np.unique(letter_sequences(c)[0], return_counts=True) for c in chunked([texts[i] for i in np.flatnonzero(names == name)])]
                grams, at = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
                counts = np.bincount(at, np.concatenate([n for _, n in parts]), len(grams)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(grams), pa.string()), pa.array(grams, pa.int32()), pa.array(counts)], ["lang", "gram", "n"])

    table = labelled.mapInArrow(tidy(count), "lang string, gram int, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    names = np.array(table.column("lang").to_pylist(), object)
    grams, counts = table.column("gram").to_numpy(), table.column("n").to_numpy()
    by_language = {}
    for name in sorted(set(names)):
        own = np.flatnonzero(names == name)
        own = own[np.argsort(grams[own])]
        by_language[name] = (grams[own].astype(np.int32), counts[own])
    model = LanguageModel.of(by_language)
    if not by_language:
        return model
    model.limits = slack * _worst_fits(labelled, model)
    return model


def _worst_fits(labelled: DataFrame, model: LanguageModel) -> np.ndarray:
    """Per language, the highest cross-entropy among its texts. Texts under 100 characters vary too
    much to calibrate by."""
    long_enough = labelled.where(F.length("text") >= 100)
    shared = labelled.sparkSession.sparkContext.broadcast(model)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            names = batch.column(1).to_pylist()
            bits = np.concatenate([shared.value.entropies(c)[0] for c in chunked(batch.column(0).to_pylist())] or [np.zeros((0, 1))])
            own = [float(b[shared.value.languages.index(x)]) for x, b in zip(names, bits, strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(own, pa.float64())], ["lang", "bits"])

    worst = dict(long_enough.mapInArrow(tidy(measure), "lang string, bits double").groupBy("lang").agg(F.max("bits")).collect())
    return np.array([worst.get(x) or np.inf for x in model.languages])


def identify_languages(docs: DataFrame, model: LanguageModel, key: list[Column], text: str = "text") -> DataFrame:
    """The ``key`` columns of every document with ``lang_pred``, ``score`` (0 to 1) and ``rejected``.

    A null text, or one without letters, is ``und`` with score 0 and rejected. Ties go to the
    language that sorts first. Repeated rows are judged alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(*key, F.col(text).alias("lang_pred"))
    schema = rows.withColumns({"score": F.lit(0.0), "rejected": F.lit(False)}).schema

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            names, scores, rejected = shared.value.identify(batch.column(batch.num_columns - 1).to_pylist())
            columns = [*batch.columns[:-1], pa.array(names, pa.string()), pa.array(scores), pa.array(rejected)]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "score", "rejected"])

    return rows.mapInArrow(tidy(judge), schema)


def drop_rejected(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` without the documents whose text no language of the model explains."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    place = docs.columns.index(text)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            yield batch.filter(pa.array(~shared.value.identify(batch.column(place).to_pylist())[2]))

    return docs.mapInArrow(tidy(keep), docs.schema)
