"""Helpers that several corpus operators share."""

from __future__ import annotations

import ctypes
import functools
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sightline.session import materialize

# Characters handled at once by the array code, which bounds a task's memory whatever a batch holds.
# A single longer text is still handled whole.
CHUNK_CHARS = 1 << 20


def free_name(frame: DataFrame, name: str) -> str:
    """``name``, with underscores appended until no column of ``frame`` has it."""
    taken = {c.lower() for c in frame.columns}
    while name.lower() in taken:
        name += "_"
    return name


def chunked(texts: Sequence[str | None], limit: int = CHUNK_CHARS) -> Iterator[list[str]]:
    """The texts in order, in lists of about ``limit`` characters; null counts as empty."""
    chunk: list[str] = []
    size = 0
    for text in texts:
        chunk.append(text or "")
        size += len(chunk[-1])
        if size >= limit:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


@functools.cache
def _trim():
    return getattr(ctypes.CDLL(None), "malloc_trim", lambda _: 0)


def release_memory() -> None:
    """Give freed memory back to the system. Spark reuses its Python workers, and what one step has
    freed would otherwise stay with the worker while the next step, or the JVM beside it, needs it."""
    pa.default_memory_pool().release_unused()
    _trim()(0)


def tidy(task: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """An Arrow function that gives back what it has freed, once its own variables are gone as well."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from task(batches)
        release_memory()

    return run


def small_batches(batches: Iterable[pa.RecordBatch], limit: int = 4 * CHUNK_CHARS) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``limit`` bytes, so that a task turns few texts into Python
    objects at a time."""
    for batch in batches:
        rows = max(1, len(batch) * limit // max(1, batch.nbytes))
        for first in range(0, len(batch), rows):
            yield batch.slice(first, rows)
            release_memory()


def number_rows(frame: DataFrame, order: Iterable[Column], name: str) -> DataFrame:
    """Write ``frame`` in ``order`` and return it with positions from 0 in column ``name``.

    Rows are dealt out by ranges of ``order`` and numbered within each range; the ranges' row counts,
    one number per partition, give the offsets. So no task sorts more than its range. ``order`` should
    end in a column that tells equal rows apart, or a large tie stays in one range. ``frame`` is
    written first, as finding the ranges reads it once more.
    """
    order = list(order)
    frame = materialize(frame, "unnumbered")
    local = free_name(frame, "row_in_range")
    ranged = frame.repartitionByRange(*order).sortWithinPartitions(*order)
    written = materialize(ranged.withColumn(local, F.monotonically_increasing_id()), "numbered")
    part = F.shiftright(F.col(local), 33)
    sizes = sorted(tuple(r) for r in written.groupBy(part.alias("p")).count().collect())
    offsets, total = [], 0
    for number, rows in sizes:
        offsets.append((number, total))
        total += rows
    key, offset = free_name(written, "range_number"), free_name(written, "range_offset")
    starts = frame.sparkSession.createDataFrame(offsets, f"{key} long, {offset} long")
    within = F.col(local).bitwiseAND(F.lit((1 << 33) - 1))
    return (
        written.withColumn(key, part.cast("long"))
        .join(F.broadcast(starts), key)
        .withColumn(name, F.col(offset) + within)
        .drop(key, offset, local)
    )


def split_by_keys(frame: DataFrame, key: str, keys: DataFrame, slots: int = 1 << 27) -> tuple[DataFrame, DataFrame]:
    """``frame`` in two parts: rows whose ``key`` may be in ``keys`` (one column), and rows that aren't.

    A join of the first part with ``keys`` then moves few rows that it drops. Keys are marked in a
    bitmap of ``slots`` bits, at most 16 MB, which is broadcast; the more keys, the less it tells apart.
    """
    slot = lambda c: F.pmod(F.xxhash64(F.lit(11), F.col(c)), F.lit(slots))
    number, position = F.bitmap_bucket_number, F.bitmap_bit_position
    own = keys.select(slot(keys.columns[0]).alias("slot"))
    marks, bits = free_name(frame, "key_marks"), free_name(frame, "key_bits")
    bitmap = own.groupBy(number("slot").alias(marks)).agg(F.bitmap_construct_agg(position("slot")).alias(bits))
    joined = frame.join(F.broadcast(materialize(bitmap, "bitmap")), number(slot(key)) == F.col(marks), "left")
    at = position(slot(key))
    octet = F.conv(F.hex(F.substring(F.col(bits), (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.coalesce(F.call_function("getbit", octet, (at % 8).cast("int")) == 1, F.lit(False))
    return joined.where(marked).drop(marks, bits), joined.where(~marked).drop(marks, bits)


def join_spread(frame: DataFrame, table: DataFrame, key: str, counts: DataFrame, rows: int) -> DataFrame:
    """``frame`` joined with ``table``, which has a row for every key, without a task for one hot key.

    ``counts`` holds each key's number of rows in ``frame`` (``key``, ``count``), and ``rows`` is their
    sum. Fewer than a thousand keys can hold over a thousandth of the rows: these are looked up in a
    broadcast table, and only the rows of the other keys move.
    """
    hot = F.broadcast(table.join(counts.where(F.col("count") > rows // 1000 + 1).select(key), key, "left_semi"))
    often = frame.join(hot, key)
    return often.unionByName(frame.join(hot.select(key), key, "left_anti").join(table, key))


def best_rows(frame: DataFrame, group: str, order: Sequence[Column], limit: int, shares: int = 64) -> DataFrame:
    """The first ``limit`` rows of each group in ``order``, with their ``rank`` from 1. Groups are thinned
    out in ``shares`` parts before what is left of a group meets in one task."""
    share = F.pmod(F.xxhash64(*frame.columns), F.lit(shares))
    first = lambda rows, *keys: rows.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= limit)
    return first(first(frame, group, share), group)


def grouped(frame: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``frame`` dealt out and sorted so that the rows of each key lie together, for ``runs_of``."""
    return frame.repartition(*keys).sortWithinPartitions(*keys)


def runs_of(batches: Iterable[pa.RecordBatch], keys: Sequence[str]) -> Iterator[pa.Table]:
    """The rows of each key in turn, from the batches of a ``grouped`` frame. Far cheaper than a
    grouped-map call for each key when most keys have a few rows."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if rest is not None:
            table = pa.concat_tables([rest, table]).combine_chunks()
        if not len(table):
            continue
        changed = np.zeros(len(table), bool)
        for key in keys:
            values = np.array(table.column(key).to_pylist(), object)
            changed[1:] |= values[1:] != values[:-1]
        bounds = [0, *np.flatnonzero(changed).tolist()]
        for first, last in zip(bounds[:-1], bounds[1:], strict=True):
            yield table.slice(first, last - first)
        rest = table.slice(bounds[-1])
    if rest is not None:
        yield rest
    del rest
    release_memory()
