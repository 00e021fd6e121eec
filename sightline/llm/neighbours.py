"""Approximate nearest neighbours by inner product, from shifted space-filling curves.

Vectors are projected to a few dimensions and put in order along several Hilbert curves, each with its
own rotation and shift. Near vectors are often near on some curve, so every query is compared with the
blocks of rows around its place on each curve, by exact products of the original vectors.

How many blocks that takes depends on the data: few for vectors in tight groups, and most of them for
vectors without structure. It is measured before the search, on a bounded sample of queries with their
true neighbours, so that the target recall is met.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sightline.llm.common import grouped, number_rows, runs_of
from sightline.session import materialize

CURVES = 4
DIMENSIONS = 6
BITS = 8
BLOCK_ROWS = 16384
SLICE_QUERIES = 4096
SAMPLE_VECTORS = 4096
SAMPLE_QUERIES = 128


def hilbert_index(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """The places of integer points (rows, below ``2**bits``) along the Hilbert curve, by Gray codes."""
    x = points.astype(np.int64).T.copy()
    n = len(x)
    mask = 1 << (bits - 1)
    while mask > 1:
        for i in range(n):
            high = (x[i] & mask) > 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & (mask - 1))
            x[0] ^= np.where(high, mask - 1, swap)
            x[i] ^= swap
        mask >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    mask = 1 << (bits - 1)
    while mask > 1:
        turn ^= np.where(x[n - 1] & mask, mask - 1, 0)
        mask >>= 1
    x ^= turn
    index = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(n):
            index = (index << 1) | ((x[i] >> bit) & 1)
    return index


class Curves:
    """Projections to each curve's grid, fitted to a sample of vectors."""

    def __init__(self, sample: np.ndarray, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.centre = sample.mean(0)
        _, _, axes = np.linalg.svd(sample - self.centre, full_matrices=False)
        axes = axes[: max(DIMENSIONS, len(axes) // 2)]
        self.maps, self.shifts = [], []
        for _ in range(CURVES):
            turn = np.linalg.qr(rng.normal(size=(len(axes), len(axes))))[0][:, :DIMENSIONS]
            self.maps.append(axes.T @ turn)
            self.shifts.append(rng.random(turn.shape[1]) / 4)
        self.spread = [4 * (np.abs((sample - self.centre) @ m).std(0) + 1e-12) for m in self.maps]

    def keys(self, vectors: np.ndarray) -> list[np.ndarray]:
        cells = []
        for turn, shift, spread in zip(self.maps, self.shifts, self.spread, strict=True):
            place = ((vectors - self.centre) @ turn / spread + 1) * 0.375 + shift
            cells.append(hilbert_index(np.clip(place * (1 << BITS), 0, (1 << BITS) - 1)))
        return cells


def usable(vector: str) -> Column:
    """Vectors without null or non-finite components that are not all zero."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def best_products(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, count: int) -> Iterator[tuple[int, int, float]]:
    """Each query's ``count`` largest products with other ids, ties to the smaller id."""
    order = np.argsort(ids, kind="stable")
    vectors, ids = vectors[order], ids[order]
    for first in range(0, len(queries), 256):
        scores = queries[first : first + 256] @ vectors.T
        for query, row in zip(query_ids[first : first + 256], scores, strict=True):
            row[ids == query] = -np.inf
            near = np.arange(len(row))
            if len(row) > count:
                near = np.flatnonzero(row >= np.partition(row, -count)[-count])
            near = near[np.argsort(-row[near], kind="stable")][:count]
            yield from ((int(query), int(ids[k]), float(row[k])) for k in near if row[k] > -np.inf)


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)


def found(rows: Sequence[tuple[int, int, float]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.float64()))], ["query_id", "vec_id", "score"])


def query_slices(queries: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Slices of the queries along each curve, from the number of ``queries`` (curves, blocks) that lie in
    each block: the slice of each block's queries, and the first and last slice that meet the block.

    Queries of one block stay together, so a slice has at most ``SLICE_QUERIES`` and a block's rows."""
    own = (queries.cumsum(1) - queries) // SLICE_QUERIES
    at = np.arange(queries.shape[1])
    return own, own[:, np.maximum(at - reach, 0)], own[:, np.minimum(at + reach, len(at) - 1)]


def nearest(pairs: DataFrame, count: int) -> DataFrame:
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return pairs.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def nearest_neighbours(rows: DataFrame, is_query: Column, key: str = "vec_id", vector: str = "embedding", count: int = 20, recall: float = 0.97) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``count`` rows nearest to each query.

    Queries are the rows where ``is_query`` holds, and are not their own neighbours. Vectors that are
    null or zero or hold null or non-finite components take no part, nor do those whose length differs
    from most vectors'. Of equal vectors, the smallest ids win.
    """
    valid = rows.select(F.col(key).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"), is_query.alias("query")).where(F.col("vec_id").isNotNull() & usable("vector"))
    sizes = valid.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    pairs = "query_id long, vec_id long, score double"
    if not sizes:
        return nearest(rows.sparkSession.createDataFrame([], pairs), count)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = np.array(batch.column(1).flatten()).reshape(len(batch), -1) if len(batch) else []
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([v.tobytes() for v in data], pa.binary()), batch.column(2)], ["vec_id", "vector", "query"])

    packed = materialize(valid.where(F.size("vector") == sizes["n"]).mapInArrow(pack, "vec_id long, vector binary, query boolean"), "vectors")
    # More copies of one vector than this can't be among the nearest, wherever the query lies.
    copies = Window.partitionBy("vector").orderBy("vec_id")
    candidates = packed.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= count + 1).drop("copy")
    items = candidates.withColumn("query", F.lit(False)).union(packed.where("query"))

    total = packed.count()
    chosen = lambda salt, n: F.pmod(F.xxhash64(F.lit(salt), "vec_id"), F.lit(1 << 30)) < int((1 << 30) * min(1.0, n / total)) + 1
    curves = Curves(matrix(packed.where(chosen(1, SAMPLE_VECTORS)).select("vector").toArrow().column(0)) if total > DIMENSIONS else np.eye(sizes["n"]))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for curve, keys in enumerate(curves.keys(matrix(batch.column(1))) if len(batch) else []):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(batch), curve, np.int32)), pa.array(keys), *batch.columns], ["curve", "place", "vec_id", "vector", "query"])

    placed = items.mapInArrow(place, "curve int, place long, vec_id long, vector binary, query boolean")
    ordered = number_rows(placed, [F.col(c) for c in ("curve", "place", "vec_id", "query")], "position")
    on_curve = items.count()
    blocks = -(-on_curve // BLOCK_ROWS)
    ordered = ordered.withColumn("block", F.floor((F.col("position") - F.col("curve") * F.lit(on_curve)) * F.lit(blocks) / F.lit(on_curve)).cast("int"))
    reach = _reach(ordered, candidates, packed.where(F.col("query") & chosen(2, SAMPLE_QUERIES * total / max(1, packed.where("query").count()))), count, recall, blocks)

    around = F.explode(F.sequence(F.greatest(F.col("block") - reach, F.lit(0)), F.least(F.col("block") + reach, F.lit(blocks - 1)))).alias("block")
    # However many queries reach a block, a task compares it with one slice of them at a time.
    queries = np.zeros((CURVES, blocks), np.int64)
    for r in ordered.where("query").groupBy("curve", "block").count().collect():
        queries[r["curve"], r["block"]] = r["count"]
    slices = [(*map(int, at), *(int(s[at]) for s in query_slices(queries, reach))) for at in np.ndindex(queries.shape)]
    sliced = ordered.join(F.broadcast(rows.sparkSession.createDataFrame(slices, "curve int, block int, own int, first int, last int")), ["curve", "block"])
    asked = sliced.where("query").select("curve", around, F.col("own").alias("slice"), "vec_id", "vector", "query")
    offered = sliced.where("not query").select("curve", "block", F.explode(F.sequence("first", "last")).alias("slice"), "vec_id", "vector", "query")
    met = grouped(offered.union(asked), ["curve", "block", "slice"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in runs_of(batches, ["curve", "block", "slice"]):
            asks, ids, vectors = np.array(block.column("query")), block.column("vec_id").to_numpy(), matrix(block.column("vector"))
            yield from map(found, batched(best_products(vectors[asks], ids[asks], vectors[~asks], ids[~asks], count), 256 * count))

    return nearest(met.mapInArrow(compare, pairs).groupBy("query_id", "vec_id").agg(F.max("score").alias("score")), count)


def _reach(ordered: DataFrame, candidates: DataFrame, sample: DataFrame, count: int, recall: float, blocks: int) -> int:
    """How many blocks to each side hold a share of ``recall`` of the sampled queries' neighbours on
    some curve. The sample has about ``SAMPLE_QUERIES`` queries, compared with every candidate."""
    if blocks == 1:
        return 0
    asked = sample.select("vec_id", "vector").toArrow()
    if not len(asked):
        return blocks
    queries, query_ids = matrix(asked.column(1)), asked.column(0).to_numpy()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield found(list(best_products(queries, query_ids, matrix(batch.column(1)), batch.column(0).to_numpy(), count)))

    truth = nearest(candidates.mapInArrow(compare, "query_id long, vec_id long, score double"), count).select("query_id", "vec_id")
    own = ordered.where("query").select("curve", F.col("vec_id").alias("query_id"), F.col("block").alias("own"))
    steps = truth.join(ordered.where("not query").select("curve", "vec_id", "block"), "vec_id").join(own, ["curve", "query_id"])
    least = steps.groupBy("query_id", "vec_id").agg(F.min(F.abs(F.col("block") - F.col("own"))).alias("steps"))
    return least.agg(F.percentile("steps", F.lit(recall))).first()[0].__ceil__()
