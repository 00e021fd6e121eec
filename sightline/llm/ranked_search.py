"""Exact ranked search of texts in all documents, with ball trees over sparse vectors of terms.

A document's vector holds a saturated number of occurrences for each term, a query's vector the terms'
weights, and their inner product is the score. Every task builds ball trees over its documents. A ball's
centre and radius bound the score of all documents in it, so that whole balls are left out as soon as
enough better documents are known. What remains is scored in whole numbers.

Terms are runs of ASCII letters and digits and all other characters, with A to Z in lower case.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import floor, log, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from sightline.llm.common import best_rows, small_batches
from sightline.session import materialize

# Bytes of query text that are searched for at once; more queries take further rounds.
QUERY_BYTES = 1 << 22
# Terms in the documents that one tree covers, and documents in a leaf.
TREE_TERMS = 1 << 21
LEAF = 64
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms_of(text: bytes) -> list[bytes]:
    return text.translate(TERM_BYTES).split()


def term_weight(documents: int, holding: int) -> int:
    return floor(1000 * log((2 * documents + 2) / (2 * holding + 1)))


def length_measure(length: int, documents: int, total: int) -> int:
    """100 for a document of average length, where ``documents`` have ``total`` terms together."""
    return 50 + 50 * length * documents // total


def saturated(count: np.ndarray, measure: np.ndarray) -> np.ndarray:
    """The vectors' values for terms that occur ``count`` times. A longer document needs more of them."""
    return 1_000_000_000 * count // (1000 * count + 20 * measure)


@dataclass
class Vectors:
    """Sparse vectors in a row: vector i has the terms and values from ``first[i]`` to ``first[i + 1]``."""

    first: np.ndarray
    term: np.ndarray
    value: np.ndarray

    def __len__(self) -> int:
        return len(self.first) - 1

    def take(self, rows: np.ndarray) -> Vectors:
        sizes = np.diff(self.first)[rows]
        first = np.concatenate(([0], np.cumsum(sizes)))
        at = np.arange(first[-1]) + np.repeat(self.first[rows] - first[:-1], sizes)
        return Vectors(first, self.term[at], self.value[at])

    def products(self, dense: np.ndarray) -> np.ndarray:
        """Inner products with ``dense``. No vector here is empty."""
        return np.add.reduceat(dense[self.term] * self.value, self.first[:-1])


@dataclass
class Ball:
    """Documents around a centre. ``radius`` is rounded up, so no document lies outside."""

    terms: np.ndarray
    centre: np.ndarray
    radius: float
    parts: tuple[Ball, Ball] | None
    rows: np.ndarray
    documents: Vectors | None

    def bound(self, query: np.ndarray, norm: float) -> float:
        """At least the largest inner product of ``query`` with a document in the ball."""
        return (float(query[self.terms] @ self.centre) + norm * self.radius) * (1 + 1e-9) + 1


def build_ball(documents: Vectors, rows: np.ndarray, scale: np.ndarray) -> Ball:
    """The tree over ``documents``, known as ``rows``, in the space where term t is stretched by ``scale[t]``."""
    stretched = Vectors(documents.first, documents.term, documents.value * scale[documents.term])
    norms = np.add.reduceat(stretched.value**2, documents.first[:-1])

    def distances(point: np.ndarray) -> np.ndarray:
        # Differences of large numbers lose digits; the small share added makes up for more than that.
        own = float(point @ point)
        return np.sqrt(np.maximum(norms - 2 * stretched.products(point) + own, 0) + 1e-9 * (norms + own))

    def dense(row: int) -> np.ndarray:
        part = slice(documents.first[row], documents.first[row + 1])
        return np.bincount(documents.term[part], stretched.value[part], len(scale))

    centre = np.bincount(documents.term, stretched.value, len(scale)) / len(documents)
    away = distances(centre)
    terms = np.flatnonzero(centre)
    ball = Ball(terms, centre[terms], float(away.max()), None, rows, None)
    if len(rows) <= LEAF:
        ball.documents = documents
        return ball
    one = dense(int(away.argmax()))
    from_one = distances(one)
    nearer = from_one - distances(dense(int(from_one.argmax())))
    order = np.argsort(nearer, kind="stable")
    # Each document joins the nearer of two far ones, unless that leaves one side with next to none.
    cut = int((nearer < 0).sum())
    if min(cut, len(order) - cut) < len(order) // 16 + 1:
        cut = len(order) // 2
    sides = np.sort(order[:cut]), np.sort(order[cut:])
    ball.parts = tuple(build_ball(documents.take(side), rows[side], scale) for side in sides)
    return ball


def search_ball(root: Ball, weights: np.ndarray, scale: np.ndarray, best: list[tuple], keys: list, limit: int) -> list[tuple]:
    """The ``limit`` best of ``best`` and the documents under ``root``, as sorted (-score, key is null, key).
    Balls are opened in the order of their bounds, until none can hold a better document."""
    query = np.divide(weights, scale, out=np.zeros(len(scale)), where=scale > 0)
    norm = sqrt(float(query @ query)) * (1 + 1e-9)
    heap = [(-root.bound(query, norm), 0, root)]
    opened = 0
    while heap:
        bound, _, ball = heapq.heappop(heap)
        lowest = -best[-1][0] if len(best) >= limit else 1
        if -bound < lowest:
            break
        if ball.parts:
            for part in ball.parts:
                opened += 1
                heapq.heappush(heap, (-part.bound(query, norm), opened, part))
            continue
        scores = ball.documents.products(weights)
        found = [(-int(scores[i]), keys[ball.rows[i]] is None, keys[ball.rows[i]]) for i in np.flatnonzero(scores >= lowest)]
        if found:
            best = heapq.nsmallest(limit, best + found)
    return best


def _count_terms(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Every document's number of terms, and which of ``numbers`` occur in it how often."""
    names = ["key", "length", "terms", "counts"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            lengths, terms, counts = [], [], []
            for text in batch.column(1).cast(pa.binary()):
                words = terms_of(text.as_py() or b"")
                found = Counter(map(numbers.get, words))
                found.pop(None, None)
                lengths.append(len(words))
                terms.append(np.fromiter(found.keys(), np.int32, len(found)))
                counts.append(np.fromiter(found.values(), np.int32, len(found)))
            columns = [pa.array(lengths, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names)

    kind = docs.schema["key"].dataType.simpleString()
    return docs.mapInArrow(count, f"key {kind}, length long, terms array<int>, counts array<int>").where("length > 0")


def _search(docs: DataFrame, queries: list[set[bytes]], limit: int) -> DataFrame:
    """``query`` (its place in ``queries``), ``key`` and ``score`` of every task's best documents."""
    numbers = {term: i for i, term in enumerate(sorted(set().union(*queries)))}
    counted = materialize(_count_terms(docs, numbers), "term-counts")
    documents, total = counted.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    weights = np.full(len(numbers), term_weight(documents, 0), np.int64)
    for term, holding in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = term_weight(documents, holding)
    # A term's weight is shared between query and documents, which keeps balls small in common terms.
    scale = np.sqrt(weights.astype(float))
    wanted = [np.array([numbers[t] for t in sorted(q)], np.int64) for q in queries]
    kind = docs.schema["key"].dataType

    def trees(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Ball, list]]:
        held, size = [], 0
        for batch in batches:
            for first in range(0, len(batch), 1024):
                held.append(batch.slice(first, 1024))
                size += len(held[-1].column(2).flatten())
                if size >= TREE_TERMS:
                    yield _tree(held, scale, documents, total)
                    held, size = [], 0
        if size:
            yield _tree(held, scale, documents, total)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple]] = [[] for _ in wanted]
        for root, keys in trees(batches):
            for i, terms in enumerate(wanted):
                query = np.zeros(len(scale), np.int64)
                query[terms] = weights[terms]
                best[i] = search_ball(root, query, scale, best[i], keys, limit)
        rows = [(i, key, -score) for i, found in enumerate(best) for score, _, key in found]
        if rows:
            number, key, score = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(number, pa.int64()), pa.array(key, to_arrow_type(kind)), pa.array(score, pa.int64())], ["query", "key", "score"])

    return counted.where(F.size("terms") > 0).mapInArrow(search, f"query long, key {kind.simpleString()}, score long")


def _tree(batches: list[pa.RecordBatch], scale: np.ndarray, documents: int, total: int) -> tuple[Ball, list]:
    table = pa.Table.from_batches(batches).combine_chunks()
    terms, counts = table.column("terms").combine_chunks(), table.column("counts").combine_chunks()
    sizes = np.diff(terms.offsets.to_numpy())
    first = np.concatenate(([0], np.cumsum(sizes)))
    measures = np.array([length_measure(n, documents, total) for n in table.column("length").to_pylist()], np.int64)
    values = saturated(counts.flatten().to_numpy().astype(np.int64), np.repeat(measures, sizes))
    vectors = Vectors(first, terms.flatten().to_numpy().astype(np.int64), values)
    return build_ball(vectors, np.arange(len(vectors)), scale), table.column("key").to_pylist()


def ranked_search(docs: DataFrame, queries: DataFrame, key: str = "doc_id", text: str = "text", query_key: str = "item_id", query_text: str = "text", limit: int = 50) -> DataFrame:
    """The ``limit`` best documents of every query: ``query_key``, ``rank`` from 1, ``key`` and ``score``.

    Equal scores are ranked by ``key``, null last. Documents without a common term are never listed; a
    null or empty text has no terms, on either side. Repeated documents are ranked one by one. Rows of
    ``queries`` with the same key, null included, are one query with the terms of all their texts. Other
    columns are left out. An empty table on either side gives no rows.
    """
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    asked = materialize(queries.select(F.col(query_key).alias("item"), F.col(query_text).alias("text")).distinct(), "queries")
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    rounds = size // QUERY_BYTES + 1
    found = None
    for number in range(rounds):
        texts: dict = {}
        for item, words in asked.where(F.pmod(F.xxhash64("item"), F.lit(rounds)) == number).collect():
            texts.setdefault(item, set()).update(terms_of((words or "").encode()))
        items = [item for item, terms in texts.items() if terms]
        names = docs.sparkSession.createDataFrame(list(enumerate(items)), f"query long, item {asked.schema['item'].dataType.simpleString()}")
        part = _search(docs, [texts[i] for i in items], limit).join(F.broadcast(names), "query").drop("query")
        found = part if found is None else found.unionByName(part)
    order = [F.desc("score"), F.asc_nulls_last("key")]
    ranked = best_rows(found, "item", [F.desc("score"), F.asc_nulls_last("key")], limit)
    return ranked.select(F.col("item").alias(query_key), "rank", F.col("key").alias(key), "score")
