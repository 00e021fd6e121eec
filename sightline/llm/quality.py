"""Quality scores without labelled data.

A few heuristic labellers each vote good or bad on a text, or abstain. They overlap and err, so
expectation-maximisation estimates how accurate each is from how they agree over the whole corpus. The
resulting probabilities label a sample of texts, from which a linear scorer over hashed character
trigrams and the labellers' complaints learns. The scorer then judges every text, also those on which
the labellers abstain.

Votes form at most 3**7 patterns, so estimation needs only a small table of counts.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline.llm.common import chunked

LABELLERS = ("marks", "capitals", "distinct_words", "echoes", "word_length", "letters", "separators")
FEATURES = 1 << 11
SAMPLE_TEXTS = 4000  # texts that the scorer learns from, half of them likely bad
SEPARATORS = "|*-•·>/"
GOOD, BAD, ABSTAIN = "g", "b", "-"


@functools.cache
def character_kinds() -> np.ndarray:
    """0 for white space, 1 small letters and letters without case, 2 capitals, 3 digits, 4 the rest."""
    kind = lambda c: 0 if c.isspace() else 2 if c.isupper() else 1 if c.isalpha() else 3 if c.isdigit() else 4
    return np.fromiter((kind(chr(code)) for code in range(0x110000)), np.uint8, 0x110000)


def codes_of(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    codes = np.frombuffer(("\n".join(texts) + "\n").encode("utf-32-le", "surrogatepass"), np.uint32)
    return codes, np.concatenate(([0], np.cumsum([len(t) + 1 for t in texts])[:-1]))


def votes(texts: list[str]) -> list[str]:
    """A letter per labeller for each text; all abstain on a text without words."""
    codes, starts = codes_of(texts)
    kinds = character_kinds()[codes]
    counts = np.stack([np.add.reduceat(kinds == k, starts, dtype=np.int64) for k in range(5)], 1)
    found = []
    for text, (_, small, capital, digits, marks) in zip(texts, counts.tolist(), strict=True):
        words = text.split()
        if not words:
            found.append(ABSTAIN * len(LABELLERS))
            continue
        solid, letters = small + capital + digits + marks, small + capital
        echoes = sum(map(eq, words, words[1:])) / len(words)
        separators = sum(map(words.count, SEPARATORS)) / len(words)
        judge = lambda value, good, bad: GOOD if value <= good else BAD if value >= bad else ABSTAIN
        found.append(
            judge(marks / solid, 0.08, 0.18)
            + (judge(capital / letters, 0.15, 0.5) if letters else ABSTAIN)
            + judge(-len(set(words)) / len(words), -0.3, -0.1)
            + judge(echoes, 0.05, 0.2)
            + judge(abs(solid / len(words) - 6), 3, 6)
            + judge(1 - letters / solid, 0.1, 0.25)
            + judge(separators, 0.05, 0.2)
        )
    return found


def estimate(patterns: dict[str, int], steps: int = 100) -> tuple[dict[str, float], np.ndarray]:
    """The probability that texts with each vote pattern are good, and each labeller's chance of voting
    good, bad or not at all on good and on bad texts."""
    names = sorted(patterns)
    weights = np.array([patterns[n] for n in names], float)
    marks = np.array([[[v == kind for kind in (GOOD, BAD, ABSTAIN)] for v in n] for n in names], float)
    good = np.where(marks[:, :, 1].any(1), 0.1, 0.9)  # a text with any fault is bad to begin with
    for _ in range(steps):
        classes = np.stack([good, 1 - good]) * weights
        chances = (np.einsum("cp,pjk->cjk", classes, marks) + 0.1) / (classes.sum(1)[:, None, None] + 0.3)
        prior = (classes.sum(1) + 1) / (weights.sum() + 2)
        score = np.einsum("pjk,cjk->pc", marks, np.log(chances)) + np.log(prior)
        good = 1 / (1 + np.exp(np.clip(score[:, 1] - score[:, 0], -500, 500)))
    return dict(zip(names, good.tolist(), strict=True)), chances


def trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Each character's hashed trigram, and where each text begins."""
    codes, starts = codes_of(texts)
    mixed = codes * np.uint32(2654435761)
    mixed[1:] ^= codes[:-1] * np.uint32(2246822519)
    mixed[2:] ^= codes[:-2] * np.uint32(3266489917)
    for ahead in (0, 1):  # nothing is carried over from the text before
        mixed[np.minimum(starts + ahead, len(codes) - 1)] = 0
    return (mixed >> np.uint32(21)).astype(np.int32), starts


def complaints(patterns: list[str]) -> np.ndarray:
    """Which labellers call each text bad."""
    return np.array([[v == BAD for v in p] for p in patterns], np.float64).reshape(-1, len(LABELLERS))


def train(counts: np.ndarray, patterns: list[str], labels: np.ndarray, steps: int = 300) -> tuple[np.ndarray, float]:
    """Logistic regression on trigram shares and complaints: their weights and an intercept."""
    shares = counts / np.maximum(counts.sum(1, keepdims=True), 1)
    shares = np.hstack([shares, complaints(patterns)])
    centre, spread = shares.mean(0), shares.std(0) + 1e-4
    scale = spread * np.sqrt(np.where(np.arange(shares.shape[1]) < FEATURES, FEATURES, 1))
    x = (shares - centre) / scale
    weights, intercept = np.zeros(x.shape[1]), 0.0
    for _ in range(steps):
        error = 1 / (1 + np.exp(-(x @ weights + intercept))) - labels
        weights -= 0.5 * (x.T @ error / len(labels) + 1e-4 * weights)
        intercept -= 0.5 * error.mean()
    weights = weights / scale
    return weights, float(intercept - centre @ weights)


def score_quality(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``key``, ``quality`` (0 to 1, from the scorer), ``weak_label`` (the labellers'
    probability) and ``good``, whether quality is at least a half.

    Null, empty and blank texts get quality 0. Repeated rows are scored alike.
    """
    named = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = named.schema["key"].dataType.simpleString()

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [v for chunk in chunked(batch.column(0).to_pylist()) for v in votes(chunk)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string())], ["votes"])

    patterns = {r["votes"]: r["count"] for r in named.select("text").mapInArrow(vote, "votes string").groupBy("votes").count().collect()}
    if not patterns:
        return named.sparkSession.createDataFrame([], f"`{key}` {kind}, quality double, weak_label double, good boolean")
    labels, _ = estimate(patterns)
    rows = {False: 0, True: 0}
    for pattern, count in patterns.items():
        rows[labels[pattern] >= 0.5] += count
    shares = {side: min(1.0, SAMPLE_TEXTS / 2 / max(1, n)) for side, n in rows.items()}

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            draws, texts = batch.column(1).to_numpy() / (1 << 30), batch.column(0).to_pylist()
            texts = [t for t, draw in zip(texts, draws, strict=True) if draw < max(shares.values())]
            draws = draws[draws < max(shares.values())]
            at = 0
            for chunk in chunked(texts):
                hashed, starts = trigrams(chunk)
                ends = [*starts[1:], len(hashed)]
                for pattern, first, last in zip(votes(chunk), starts, ends, strict=True):
                    label = labels[pattern]
                    if draws[at] < shares[label >= 0.5] and pattern != ABSTAIN * len(LABELLERS):
                        bag = np.bincount(hashed[first:last], minlength=FEATURES).astype(np.float32)
                        yield pa.RecordBatch.from_arrays([pa.array([bag.tobytes()], pa.binary()), pa.array([pattern]), pa.array([label])], ["bag", "votes", "label"])
                    at += 1

    drawn: Column = F.pmod(F.xxhash64(F.lit(5), "key", "text"), F.lit(1 << 30))
    sample = named.select("text", drawn.alias("draw")).mapInArrow(describe, "bag binary, votes string, label double").toArrow()
    bags = np.frombuffer(b"".join(sample.column(0).to_pylist()), np.float32).reshape(-1, FEATURES)
    weights, intercept = train(bags, sample.column(1).to_pylist(), sample.column(2).to_numpy()) if len(bags) else (np.zeros(FEATURES + len(LABELLERS)), 0.0)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, weak = [np.zeros(0)], []
            for chunk in chunked(batch.column(1).to_pylist()):
                hashed, starts = trigrams(chunk)
                lengths = np.diff([*starts, len(hashed)])
                patterns = votes(chunk)
                mean = np.add.reduceat(weights[hashed], starts) / lengths + complaints(patterns) @ weights[FEATURES:]
                blank = np.array([not t or t.isspace() for t in chunk])
                scores.append(np.where(blank, 0.0, 1 / (1 + np.exp(-np.clip(mean + intercept, -500, 500)))))
                weak += [labels[p] for p in patterns]
            quality = np.concatenate(scores)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(quality), pa.array(weak, pa.float64()), pa.array(quality >= 0.5)], [key, "quality", "weak_label", "good"])

    return named.mapInArrow(judge, f"`{key}` {kind}, quality double, weak_label double, good boolean")
