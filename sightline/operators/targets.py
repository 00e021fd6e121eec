"""What to look for next: taxa that others record where an observer goes, and the observer never has."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sightline.session import materialize

# Places that the areas or the records of one task may name, repeats counted: a few hundred MB in Python.
PLACES_PER_TASK = 4_000_000


def telling_places(lists: DataFrame) -> DataFrame:
    """``lists`` (``spot``, ``place_id``) without places that a wider one stands for.

    Places lie within each other: whatever is in a city is in its country too. If every list that holds a
    place has the same widest place, both meet the same lists, and the widest one is enough. It is kept
    itself, as it is the widest of a list that holds it.
    """
    sizes = lists.groupBy("place_id").agg(F.count("*").alias("n"))
    widest = lists.join(sizes, "place_id").groupBy("spot").agg(F.max_by("place_id", F.struct("n", "place_id")).alias("widest"))
    spans = lists.join(widest, "spot").groupBy("place_id").agg(F.min("widest").alias("a"), F.max("widest").alias("b"))
    return lists.join(spans.where("a = b and a <> place_id").select("place_id"), "place_id", "left_anti")


def _first_taxa(areas: pa.Table, records: pa.Table) -> pa.Table:
    """Per area, its ``longest`` most observed taxa among ``records``, equal numbers by taxon id. A record that
    lies in several places of an area counts once."""
    lists = records["places"].combine_chunks()
    place = lists.flatten().to_numpy()
    by_place = np.argsort(place, kind="stable")
    known, begin = np.unique(place[by_place], return_index=True)
    held = np.append(begin[1:], len(place)) - begin
    record = np.repeat(np.arange(len(records)), lists.value_lengths().to_numpy())[by_place]
    taxa, taxon = np.unique(records["taxon_id"].to_numpy(), return_inverse=True)
    number, last_hit = records["n"].to_numpy(), np.zeros(len(records), np.int64)

    found = [[np.zeros(0, np.int64)] * 3]
    visited = areas["visited"].combine_chunks()
    ends = np.cumsum(visited.value_lengths().to_numpy())
    visited = visited.flatten().to_numpy()
    places_at = np.searchsorted(known, visited)
    places_at[~np.isin(visited, known)] = -1
    for area, end, before, longest in zip(areas["area"].to_pylist(), ends, np.append(0, ends), areas["longest"].to_pylist()):
        at = places_at[before:end]
        at = at[at >= 0]
        hits = np.arange(held[at].sum())
        records_hit = record[hits + np.repeat(begin[at] - np.cumsum(held[at]) + held[at], held[at])]
        last_hit[records_hit] = hits
        once = records_hit[last_hit[records_hit] == hits]
        numbers = np.bincount(taxon[once], number[once], len(taxa)).astype(np.int64)
        some = np.flatnonzero(numbers)
        best = some[np.argsort(-numbers[some], kind="stable")[:longest]]
        found.append([np.full(len(best), area), taxa[best], numbers[best]])
    return pa.table(dict(zip(("area", "taxon_id", "n_observations"), map(np.concatenate, zip(*found)))))


def most_observed(areas: DataFrame, records: DataFrame) -> DataFrame:
    """The most observed taxa per area: at least the first ``longest``, whole numbers of observations.

    ``areas`` hold ``area``, their places ``visited`` and ``longest``; ``records`` a ``taxon_id``, its ``places``
    and the number ``n`` of observations. Pairs of areas and records are far more than either, so they are never
    rows: areas and taxa are dealt into groups, and one task counts one group of areas over one group of taxa.
    Only the groups are sent, each to as many tasks as the other side has groups.
    """
    side = math.isqrt(areas.sparkSession.sparkContext.defaultParallelism - 1) + 1

    def groups(rows: DataFrame, places: str) -> int:
        return max(side, math.ceil((rows.agg(F.sum(F.size(places))).first()[0] or 0) / PLACES_PER_TASK))

    def dealt(key: str, number: int):
        return F.pmod(F.xxhash64(key), F.lit(number)).cast("int")

    def each(number: int):
        return F.explode(F.sequence(F.lit(0), F.lit(number - 1)))

    of_areas, of_taxa = groups(areas, "visited"), groups(records, "places")
    left = areas.select("*", dealt("area", of_areas).alias("a"), each(of_taxa).alias("t")).groupBy("a", "t")
    right = records.select("*", dealt("taxon_id", of_taxa).alias("t"), each(of_areas).alias("a")).groupBy("a", "t")
    return left.cogroup(right).applyInArrow(_first_taxa, "area long, taxon_id long, n_observations long")


def target_taxa(observations: DataFrame, taxa: DataFrame, limit: int = 10) -> DataFrame:
    """Per observer, the ``limit`` taxa that others record most often in the observer's places and that the
    observer has recorded nowhere.

    ``observations`` are loaded rows with their list ``places``; rows without an observer or a taxon are
    left out. An observation in several of the places counts once. Equal numbers go by taxon id.

    Observers who visit the same places share one ranking. One who has recorded m taxa finds the answer
    among its first m + ``limit``, so work grows with the observers' own lists, not with all pairs of
    observers and taxa.
    """
    rows = observations.where("user_id is not null and taxon_id <> 0")
    seen = materialize(rows.select("user_id", "taxon_id", F.array_sort("places").alias("places")), "seen-taxa")
    located = seen.where(F.size("places") > 0)
    spots = materialize(located.select("places").distinct().withColumn("spot", F.monotonically_increasing_id()), "spots")
    places = materialize(telling_places(spots.select("spot", F.explode("places").alias("place_id"))), "telling-places")

    visits = located.select("user_id", "places").distinct().join(spots, "places").select("user_id", "spot")
    visited = visits.join(places, "spot").groupBy("user_id").agg(F.array_sort(F.collect_set("place_id")).alias("visited"))
    visited = materialize(visited, "visited-places")
    own = materialize(seen.select("user_id", "taxon_id").distinct(), "own-taxa")
    reach = own.groupBy("user_id").agg((F.count("*") + limit).cast("int").alias("reach"))
    reaching = visited.join(reach, "user_id")
    areas = materialize(reaching.groupBy("visited").agg(F.min("user_id").alias("area"), F.max("reach").alias("longest")), "areas")

    told = places.groupBy("spot").agg(F.array_sort(F.collect_set("place_id")).alias("told"))
    recorded = located.groupBy("places", "taxon_id").agg(F.count("*").alias("n")).join(spots, "places").join(told, "spot")
    records = materialize(recorded.groupBy(F.col("told").alias("places"), "taxon_id").agg(F.sum("n").alias("n")), "recorded-taxa")
    by_number = Window.partitionBy("area").orderBy(F.desc("n_observations"), "taxon_id")
    ranking = most_observed(areas, records).withColumn("rank", F.row_number().over(by_number))

    asked = reaching.join(areas, "visited").select("user_id", "area", F.explode(F.sequence(F.lit(1), F.col("reach"))).alias("rank"))
    unseen = asked.join(ranking, ["area", "rank"]).join(own, ["user_id", "taxon_id"], "left_anti")
    first = unseen.withColumn("position", F.row_number().over(Window.partitionBy("user_id").orderBy("rank"))).where(F.col("position") <= limit)
    names = taxa.select("taxon_id", F.col("name").alias("taxon_name"))
    return first.join(names, "taxon_id", "left").select("user_id", "position", "taxon_id", "taxon_name", "n_observations")
