"""Connected components of a large graph, from alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.llm.common import join_spread
from sightline.session import materialize


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` of every node in ``edges`` (``a``, ``b``); the root is the smallest node.

    Each step links every node's larger neighbours, then its smaller ones, to the smallest node it
    knows. The steps end when nothing changes, after a number of steps that grows with the logarithm
    of the graph. Every step is written, so none repeats the ones before it. A node with a large share
    of all links is looked up where its links lie, so they never meet in one task.
    """
    pairs = materialize(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct(), "edges")
    state = _state(pairs)
    while state[0]:
        both = pairs.union(pairs.select("v", "u"))
        least = materialize(both.groupBy("u").agg(F.min("v").alias("m"), F.count("*").alias("count")), "least-neighbours")
        smallest = least.select("u", F.least("u", "m").alias("m"))
        large = join_spread(both, smallest, "u", least, 2 * state[0]).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = materialize(large.distinct(), "edges")
        lowest = materialize(large.groupBy("u").agg(F.min("v").alias("m"), F.count("*").alias("count")), "least-neighbours")
        smallest = lowest.select("u", "m")
        small = join_spread(large, smallest, "u", lowest, state[0]).where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        pairs = materialize(small.union(smallest).distinct(), "edges")
        before, state = state, _state(pairs)
        if state == before:
            break
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("root"))


def _state(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first())
