"""Best-fit packing of tokenized documents into sequences of a fixed length.

Packing depends on lengths only, and there are as many lengths as a sequence has tokens. So the plan is
made from the number of pieces of each length, a table of bounded size, and describes runs of equal
sequences. Pieces are then numbered within their length and look up their place in the plan.

The plan matches large pieces first: those above a third of the capacity meet at most in pairs, each
with the largest partner that fits. Smaller pieces, longest first, go where they leave the least room.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sightline.llm.common import small_batches, tidy
from sightline.llm.tokens import text_tokenizer
from sightline.session import materialize

CAPACITY = 4096
END_OF_DOCUMENT = 1


@dataclass
class Run:
    """``count`` pieces of one length in sequences ``first``, ``first + 1``...; ``each`` of them in a
    row from ``offset`` on in every sequence."""

    length: int
    count: int
    first: int
    offset: int
    each: int


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[Run]:
    """Runs for ``counts[length]`` pieces of every length, by length; whole sequences are gapless."""
    left = {n: c for n, c in counts.items() if c}
    runs: list[Run] = []
    open_bins: dict[int, list[tuple[int, int]]] = {}  # by room left: first sequence and number of alike ones
    rooms: list[int] = []
    used = 0

    def place(length: int, pieces: int, first: int, room: int, each: int) -> None:
        bins = pieces // each
        runs.append(Run(length, pieces, first, capacity - room, each))
        if rest := room - each * length:
            if not open_bins.get(rest):
                open_bins[rest] = []
                insort(rooms, rest)
            open_bins[rest].append((first, bins))

    large = sorted(n for n in left if 3 * n > capacity)
    while large:
        longest = large[-1]
        at = bisect_left(large, capacity - longest + 1) - 1
        partner = large[at] if at >= 0 else None
        alone = partner is None
        bins = left[longest] if alone else left[longest] // 2 if partner == longest else min(left[longest], left[partner])
        if partner == longest and not bins:  # one is left over: it takes the next smaller one
            partner = large[at - 1] if at > 0 else None
            alone, bins = partner is None, 1
        if alone:
            place(longest, bins, used, capacity, 1)
        elif partner == longest:
            place(longest, 2 * bins, used, capacity, 2)
            left[longest] -= bins
        else:
            runs.append(Run(longest, bins, used, 0, 1))
            place(partner, bins, used, capacity - longest, 1)
            left[partner] -= bins
        left[longest] -= bins
        used += bins
        large = [n for n in large if left[n]]

    for length in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        pieces = left[length]
        while pieces:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                room, first, bins = capacity, used, -(-pieces // (capacity // length))
                used += bins
            else:
                room = rooms[at]
                first, bins = open_bins[room].pop()
            each = min(room // length, pieces)
            taken = min(bins, pieces // each)
            if taken < bins:
                if room == capacity:
                    used -= bins - taken
                else:
                    open_bins[room].append((first + taken, bins - taken))
            if room < capacity and not open_bins[room]:
                rooms.remove(room)
            place(length, taken * each, first, room, each)
            pieces -= taken * each
    return sorted(runs, key=lambda r: (r.length, r.first, r.offset))


def token_pieces(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", capacity: int = CAPACITY, keep_ids: bool = False) -> DataFrame:
    """The documents' pieces: ``key``, ``piece``, ``start``, ``length``, ``ids_crc32`` and, if asked
    for, ``ids``. A document is the ids of its text and an end mark, cut where it exceeds ``capacity``."""
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return _pieces(rows, tokenizer, capacity, keep_ids).drop("part", "row", "nth").withColumnRenamed("key", key)


def _pieces(docs: DataFrame, tokenizer: str, capacity: int, keep_ids: bool) -> DataFrame:
    """The pieces with the ``part`` of the table they are in, their ``row`` in it, and ``nth``: how many
    pieces of the same length come before them there."""
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
    fixed = ["piece", "start", "length", "ids_crc32", "part", "row", "nth"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_tokenizer(tokenizer).encode
        part, seen, row = TaskContext.get().partitionId(), Counter(), 0
        for batch in small_batches(batches):
            owners, rows, kept = [], [], []
            for k, value in enumerate(batch.column(1).to_pylist()):
                ids = encode(value or "") + end
                for start in range(0, len(ids) // 4, capacity):
                    piece = ids[4 * start : 4 * (start + capacity)]
                    length = len(piece) // 4
                    owners.append(k)
                    rows.append((start // capacity, start, length, zlib.crc32(piece), part, row, seen[length]))
                    seen[length] += 1
                    row += 1
                    if keep_ids:
                        kept.append(np.frombuffer(piece, "<i4"))
            columns = [pa.array(values, pa.int64()) for values in (zip(*rows, strict=True) if rows else [[]] * len(fixed))]
            columns[0] = columns[0].cast(pa.int32())
            if keep_ids:
                columns.append(pa.array(kept, pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owners, pa.int32())), *columns], ["key", *fixed, *["ids"] * keep_ids])

    kind = docs.schema["key"].dataType.simpleString()
    schema = f"key {kind}, piece int, start long, length long, ids_crc32 long, part long, row long, nth long" + ", ids array<int>" * keep_ids
    return docs.mapInArrow(tidy(cut), schema)


def pack_documents(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", capacity: int = CAPACITY, keep_ids: bool = False) -> DataFrame:
    """Every piece of every document with its ``sequence_id`` and its ``offset`` there, and its token
    ``ids`` if asked for.

    ``tokenizer`` is the tokenizer's file, at a path that all executors have. A null or empty text is
    one piece, the end mark. Repeated rows are packed as often as they occur. An empty table gives no
    rows. Other columns are left out.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    written = materialize(_pieces(rows, tokenizer, capacity, keep_ids), "pieces")
    pieces = written.drop("ids")
    counts = materialize(pieces.groupBy("length", "part").count(), "piece-lengths")
    runs = plan_sequences({r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}, capacity)
    plan = np.array([(r.length, r.count, r.first, r.offset, r.each) for r in runs], np.int64).reshape(-1, 5)
    begins = np.concatenate(([0], np.cumsum(plan[:, 1])))[:-1]

    # Pieces of a length are numbered through the parts, from what the parts before hold.
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
    numbered = pieces.join(firsts, ["length", "part"]).withColumn("nth", F.col("nth") + F.col("earlier")).drop("earlier")
    names = ["key", "piece", "start", "length", "ids_crc32", "part", "row", "nth"]
    schema = numbered.select(*names[:-1], F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            position = begins[np.searchsorted(plan[:, 0], batch.column("length").to_numpy())] + batch.column("nth").to_numpy()
            run = np.searchsorted(begins, position, "right") - 1
            _, _, first, offset, each = plan[run].T
            bins, place = np.divmod(position - begins[run], each)
            offsets = offset + place * batch.column("length").to_numpy()
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(first + bins), pa.array(offsets)], schema.names)

    placed = numbered.select(*names).mapInArrow(look_up, schema)
    if keep_ids:  # only here do the ids move, and never through Python again
        placed = placed.join(written.select("part", "row", "ids"), ["part", "row"])
    return placed.drop("part", "row").withColumnRenamed("key", key)


def token_sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences themselves, from pieces that kept their ids: ``sequence_id`` and ``ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))
