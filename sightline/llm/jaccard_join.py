"""Similarity join of documents on the Jaccard similarity of their word shingles.

Candidates come from a chosen-path join. Every set of shingles is embedded as ``COORDINATES`` minimum
hashes. A run splits all sets by a few sampled coordinates: sets that share a coordinate's value go to
the same bucket, and buckets that are still large are split again in the same way. Sets in a small
bucket are compared by their coordinates. Runs repeat until a pair at the threshold has met with the
target probability.

The exact check follows. Sets that candidates connect are brought together once, and every pair in
such a group is compared by its whole sets, in blocks when the group is large.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.llm.common import free_name, grouped, runs_of, small_batches, split_by_keys, tidy
from sightline.llm.components import components
from sightline.llm.shingles import mixed, shingle_sets
from sightline.session import materialize

COORDINATES = 64
MAX_SPLITS = 3
BUCKET_SETS = 1000
# Similarity that the coordinates must show for a pair to be a candidate, below the threshold by
# four standard errors of the estimate from 64 coordinates.
MARGIN = 0.2

SEEDS = np.random.default_rng(20).integers(1 << 63, size=COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def runs_needed(threshold: float, recall: float) -> int:
    """Runs after which a pair at the threshold has met with probability ``recall``, even if its
    bucket is split ``MAX_SPLITS`` times. A split samples 1/threshold coordinates on average."""
    meet = 1.0
    for _ in range(MAX_SPLITS):
        meet = 1 - math.exp(-meet)
    return math.ceil(math.log(1 - recall) / math.log(1 - meet))


def split(paths: np.ndarray, coordinates: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows and new paths after one split. Each path samples its own coordinates, and a set goes on
    under each sampled coordinate's value."""
    salts = np.arange(1, COORDINATES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    draws = mixed(paths[:, None] ^ salts)
    rows, at = np.nonzero(draws < np.uint64(int((1 << 64) / (threshold * COORDINATES))))
    return rows, mixed(draws[rows, at] + coordinates[rows, at].astype(np.uint64) * SEEDS[0])


def sketch(docs: DataFrame, key: str, text: str, width: int, threshold: float, runs: int) -> DataFrame:
    """Per row: its key, ``node`` (a digest of its set, null without words), the coordinates, and the
    buckets of the first split."""
    schema = f"{key} {docs.schema[key].dataType.simpleString()}, row struct<a: long, b: long>, node binary, coordinates binary, paths array<long>"
    starts = mixed(np.arange(1, runs + 1, dtype=np.uint64))

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            nodes, sketches, paths = [], [], []
            for values in shingle_sets(batch.column(2).to_pylist(), width):
                if not len(values):
                    nodes.append(None), sketches.append(None), paths.append(None)
                    continue
                least = np.array([(values * seed).min() for seed in SEEDS])
                nodes.append(hashlib.blake2b(values.tobytes(), digest_size=16).digest())
                sketches.append(mixed(least).astype(np.uint16).tobytes())
                paths.append(np.unique(split(starts, np.broadcast_to(least, (runs, COORDINATES)), threshold)[1]).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(nodes, pa.binary()), pa.array(sketches, pa.binary()), pa.array(paths, pa.list_(pa.int64()))],
                [key, "row", "node", "coordinates", "paths"],
            )

    return docs.select(key, row_key(key, text).alias("row"), text).mapInArrow(tidy(make), schema)


def row_key(key: str, text: str):
    """Tells rows apart that share a key; equal rows have the same. Two hashes, as one of 64 bits would
    mistake some rows for each other among ten billion."""
    return F.struct(F.xxhash64(F.col(key), F.col(text)).alias("a"), F.xxhash64(F.lit(1), F.col(key), F.col(text)).alias("b"))


def similar_in_bucket(coordinates: np.ndarray, least: float) -> Iterator[tuple[int, int]]:
    """Links that connect all sets of a bucket whose coordinates agree in a share of ``least``."""
    roots = np.arange(len(coordinates))
    for i in range(len(coordinates) - 1):
        alike = i + 1 + np.flatnonzero((coordinates[i + 1 :] == coordinates[i]).mean(1) >= least)
        for root in np.unique(roots[alike]):
            if root != roots[i]:
                yield i, int(alike[roots[alike] == root][0])
                roots[roots == root] = roots[i]


def counted(members: DataFrame, group: str) -> DataFrame:
    """The members of groups of two or more, with the group's size ``n``."""
    return members.join(members.groupBy(group).agg(F.count("*").alias("n")).where("n > 1"), group)


def blocks(members: DataFrame, item: str, size: int) -> DataFrame:
    """``members`` with the blocks ``i`` and ``j`` to compare them in: a group of up to ``size`` is
    one block; a larger one is dealt into parts, and every two parts meet in one block."""
    parts = members.withColumn("parts", F.ceil(F.col("n") / size).cast("int")).withColumn("part", F.pmod(F.hash(item), "parts"))
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    return parts.select("*", other).selectExpr("*", "least(part, other) i", "greatest(part, other) j").drop("parts", "other", "n")


def candidate_links(sets: DataFrame, threshold: float) -> DataFrame:
    """Links ``a``, ``b`` between sets that met in a bucket and look similar."""
    members = sets.select(F.explode("paths").alias("path"), "node")
    found = []
    for level in range(1, MAX_SPLITS + 1):
        met = counted(members, "path")
        if level == 1:
            met = met.join(sets.select("node", "coordinates"), "node")
        met = materialize(met.select("path", "node", "coordinates", "n"), "buckets")
        found.append(met.where(F.col("n") <= BUCKET_SETS) if level < MAX_SPLITS else met)
        members = _split_again(met.where(F.col("n") > BUCKET_SETS), threshold)
        if level < MAX_SPLITS and met.where(F.col("n") > BUCKET_SETS).isEmpty():
            break
    together = found[0]
    for more in found[1:]:
        together = together.union(more)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = []
        for bucket in runs_of(batches, ["path", "i", "j"]):
            names = bucket.column("node").to_pylist()
            coordinates = np.frombuffer(b"".join(bucket.column("coordinates").to_pylist()), np.uint16).reshape(-1, COORDINATES)
            pairs += [(names[a], names[b]) for a, b in similar_in_bucket(coordinates, threshold - MARGIN)]
        yield pa.RecordBatch.from_arrays([pa.array([p[k] for p in pairs], pa.binary()) for k in (0, 1)], ["a", "b"])

    dealt = grouped(blocks(together, "node", BUCKET_SETS), ["path", "i", "j"])
    return dealt.mapInArrow(tidy(link), "a binary, b binary")


def _split_again(large: DataFrame, threshold: float) -> DataFrame:
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coordinates = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint16).reshape(-1, COORDINATES)
            rows, paths = split(batch.column(0).to_numpy().view(np.uint64), coordinates, threshold)
            yield pa.RecordBatch.from_arrays([pa.array(paths.view(np.int64)), *(batch.column(i).take(pa.array(rows)) for i in (1, 2))], ["path", "node", "coordinates"])

    return large.drop("n").mapInArrow(tidy(deal), "path long, node binary, coordinates binary")


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all pairs of sets."""
    values, at = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shared = np.bincount(at, minlength=len(values)) > 1
    column = np.cumsum(shared) - 1
    kept = shared[at]
    owner, at = owner[kept], column[at[kept]]
    order = np.argsort(at, kind="stable")
    owner, at = owner[order], at[order]
    total = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(shared.sum()), 4096):
        low, high = np.searchsorted(at, (first, first + 4096))
        marks = np.zeros((len(sets), 4096), np.float32)
        marks[owner[low:high], at[low:high] - first] = 1
        total += marks @ marks.T
    return total


def exact_links(texts: DataFrame, width: int, threshold: float) -> DataFrame:
    """Per set and block: its number of links, and one linked set (``b``) that joins it to its class.

    ``texts`` has ``root``, ``node``, ``text`` and the blocks. A pair is counted in one block only.
    """

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs_of(batches, ["root", "i", "j"]):
            rows = {node: k for k, node in enumerate(group.column("node").to_pylist())}  # repeated rows once
            names, group = list(rows), group.take(list(rows.values()))
            part = group.column("part").to_numpy()
            sets = list(shingle_sets(group.column("text").to_pylist(), width))
            sizes = np.array([len(s) for s in sets], np.float32)
            common = overlaps(sets)
            linked = common >= threshold * (sizes[:, None] + sizes - common) - 1e-3
            np.fill_diagonal(linked, False)
            if group.column("i")[0] != group.column("j")[0]:
                linked &= part[:, None] != part
            label = np.arange(len(names))
            while True:  # the smallest index that each set can reach
                nearest = np.minimum(label, np.where(linked, label, len(names)).min(1))
                nearest = nearest[nearest]
                if (nearest == label).all():
                    break
                label = nearest
            found = linked.sum(1)
            with_links = np.flatnonzero(found)
            ends = [[names[k] for k in with_links], [names[label[k]] for k in with_links]]
            yield pa.RecordBatch.from_arrays([*(pa.array(e, pa.binary()) for e in ends), pa.array(found[with_links].astype(np.int64))], ["a", "b", "links"])

    return grouped(texts, ["root", "i", "j"]).mapInArrow(tidy(check), "a binary, b binary, links long")


def jaccard_classes(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, threshold: float = 0.8, recall: float = 0.99) -> DataFrame:
    """Per document: ``key``, ``row`` (see ``row_key``), ``class_id``, ``links``, ``copies``, ``kept``.

    Documents are linked if the Jaccard similarity of their shingle sets is at least ``threshold``.
    Links chain into classes, and ``class_id`` is the smallest key in the class. ``links`` counts the
    different sets that the document's set is linked to, and ``copies`` the rows that have the same
    set, itself included. ``kept`` marks the document with the class's smallest key. Documents without
    words (null and empty texts too) are linked to nothing and are classes of their own.
    """
    sketches = materialize(sketch(docs, key, text, width, threshold, runs_needed(threshold, recall)), "sketches")
    worded = sketches.where("node is not null")
    identity = F.struct(F.col(key).isNull().alias("unnamed"), F.col(key).alias("key"), "row")
    sets = worded.groupBy("node").agg(F.min(identity).alias("first"), F.count("*").alias("copies"), F.first("coordinates").alias("coordinates"), F.first("paths").alias("paths"))
    sets = materialize(sets, "sets")
    candidates = components(candidate_links(sets, threshold))
    members = candidates.union(candidates.select("root", "root").distinct()).join(sets.select("node", F.col("first.row").alias("row")), "node")
    named = docs.select(row_key(key, text).alias("row"), F.col(text).alias("text"))
    members = materialize(members, "groups")
    named, _ = split_by_keys(named, "row", members.select("row"))
    dealt = blocks(counted(members, "root"), "node", BUCKET_SETS)
    checked = materialize(exact_links(dealt.join(named, "row"), width, threshold), "links")
    classes = components(checked.select("a", "b"))
    links = checked.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    rooted = sets.select("node", "first", "copies").join(classes, "node", "left").join(links, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("smallest"))
    described = rooted.join(smallest, "root").select("node", "smallest", F.coalesce("links", F.lit(0)).alias("links"), "copies")
    joined = worded.select(key, "row", "node").join(described, "node")
    joined = joined.select(key, "row", F.col("smallest.key").alias("class_id"), "links", "copies", F.col("row").eqNullSafe(F.col("smallest.row")).alias("kept"))
    alone = sketches.where("node is null").selectExpr(f"`{key}`", "row", f"`{key}` class_id", "0L links", "1L copies", "true kept")
    return joined.union(alone)


def drop_similar(docs: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``docs`` with one document of each class left, the one with the smallest key. Documents without
    words stay. Of rows that are alike in key and text, one stays."""
    classes = materialize(jaccard_classes(docs, key, text, **options).select("row", "kept"), "classes")
    row = free_name(docs, "row")
    dropped = classes.where("not kept").select(F.col("row").alias(row))
    repeated = classes.groupBy(F.col("row").alias(row)).count().where("count > 1").select(row)
    named = docs.withColumn(row, row_key(key, text))
    doubtful, rest = split_by_keys(named, row, dropped.union(repeated))
    return doubtful.join(dropped, row, "left_anti").dropDuplicates([row]).unionByName(rest).select(docs.columns)
