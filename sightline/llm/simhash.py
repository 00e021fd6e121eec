"""Near copies by SimHash: fingerprints that differ in few bits, found through tables of distances.

A fingerprint has a bit where most of the text's shingles have it. Every fingerprint's Hamming distances
to fixed reference fingerprints are computed once. Two fingerprints that differ in t bits have distances
to any reference that differ by t at most, so most pairs are told apart by their distances alone.

Thirty-two references each have two neighbouring bits. Such a reference's distance, less that to zero,
depends on its two bits only, so fingerprints two bits apart agree on all but two of these differences.
Dealt into five groups, the differences agree in three groups at least. Only fingerprints that agree on
three groups are compared, and none that belong together are missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from sightline.llm.common import join_spread, small_batches
from sightline.llm.components import components
from sightline.session import materialize

BITS = 64
FARTHEST = 2
WIDTH = 3
SEED = 42
PAIRED = [3 << i for i in range(0, BITS, 2)]
GROUPS = [PAIRED[g::5] for g in range(5)]
# References of no pattern: every bit of a product's upper half is as good as random.
SCATTERED = [(i * 0x9E3779B97F4A7C15F39CC0605CEDC835 >> 40) % (1 << BITS) for i in range(1, 17)]
# Fingerprints that agree on three groups are compared pair by pair up to this number.
CROWD = 64

SMALL_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
SHINGLES_AT_ONCE = 1 << 17


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def shingle_hashes(text: bytes, width: int = WIDTH) -> Iterator[np.ndarray]:
    """The hashes of a text's shingles, repeats included, some at a time. A text of fewer words has one
    shingle, and one without words has none."""
    joined = b" ".join(text.translate(SMALL_LETTERS).split())
    if not joined:
        return
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts, ends = np.append(0, gaps + 1), np.append(gaps, len(joined))
    count = max(1, len(starts) - width + 1)
    starts, ends = starts[:count], ends[-count:]
    for first in range(0, count, SHINGLES_AT_ONCE):
        part = slice(first, first + SHINGLES_AT_ONCE)
        found = [xxh64_intdigest(joined[s:e], SEED) for s, e in zip(starts[part].tolist(), ends[part].tolist(), strict=True)]
        yield np.array(found, np.uint64)


def simhash(text: bytes, width: int = WIDTH) -> int:
    """The text's fingerprint as a signed number; zero without words."""
    ones, total = np.zeros(BITS, np.int64), 0
    for hashes in shingle_hashes(text, width):
        ones += np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(0, np.int64)
        total += len(hashes)
    return int(np.packbits(2 * ones > total).view(">i8")[0])


def add_simhash(docs: DataFrame, text: str = "text", name: str = "simhash") -> DataFrame:
    """``docs`` without ``text`` but with its fingerprint (a long) as column ``name``, which must be free."""
    kept = [c for c in docs.columns if c != text]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = batch.column(len(kept)).cast(pa.binary())
            found = pa.array([simhash(t.as_py() or b"") for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], found], [*kept, name])

    schema = docs.select(*kept).withColumn(name, F.lit(0).cast("long")).schema
    return docs.select(*kept, text).mapInArrow(add, schema)


def distance(fingerprint: Column, other: Column | int) -> Column:
    return F.bit_count(fingerprint.bitwiseXOR(other if isinstance(other, Column) else F.lit(_signed(other))))


def _group(fingerprint: Column, references: list[int]) -> Column:
    """The references' distances less that to zero, as the digits of one number."""
    number, zero = F.lit(0).cast("long"), distance(fingerprint, 0)
    for reference in references:
        number = number * 3 + F.shiftright(distance(fingerprint, reference) - zero + 2, 1)
    return number


def linked_fingerprints(distinct: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` between the fingerprints in the only column of ``distinct``, such that those
    ``FARTHEST`` bits apart or less are connected."""
    fp = F.col(distinct.columns[0])
    digits = distinct.select(fp.alias("fp"), *[_group(fp, g).alias(f"g{i}") for i, g in enumerate(GROUPS)])
    threes = F.array(*[F.struct(F.lit(n).alias("groups"), *[F.col(f"g{i}").alias(f"k{j}") for j, i in enumerate(three)]) for n, three in enumerate(combinations(range(5), 3))])
    keyed = digits.select("fp", F.explode(F.transform(threes, lambda three: F.xxhash64(three))).alias("key"))
    shared = keyed.groupBy("key").count().where("count > 1")
    keyed = materialize(keyed.join(shared, "key"), "shared-distances")

    references = [0, *PAIRED, *SCATTERED]
    few = keyed.where(F.col("count") <= CROWD).select("key", "fp", F.array(*[distance(F.col("fp"), r).cast("byte") for r in references]).alias("table"))
    near = F.forall(F.zip_with("x.table", "y.table", lambda p, q: F.abs(p - q) <= FARTHEST), lambda ok: ok)
    pairs = few.alias("x").join(few.alias("y"), (F.col("x.key") == F.col("y.key")) & (F.col("x.fp") < F.col("y.fp")) & near)
    pairs = pairs.where(distance(F.col("x.fp"), F.col("y.fp")) <= FARTHEST).select(F.col("x.fp").alias("a"), F.col("y.fp").alias("b"))

    # In a crowd, comparing pairs would take the square of its size. Fingerprints two bits apart have a
    # common neighbour one bit from both, and at most 65 fingerprints can share it.
    crowd = keyed.where(F.col("count") > CROWD).select("fp").distinct()
    steps = F.array(*[F.lit(_signed(1 << i)) for i in range(BITS)], F.lit(0).cast("long"))
    around = crowd.select("fp", F.explode(steps).alias("step")).select("fp", F.col("fp").bitwiseXOR(F.col("step")).alias("middle"))
    meeting = around.groupBy("middle").agg(F.array_sort(F.collect_list("fp")).alias("fps")).where(F.size("fps") > 1)
    chained = meeting.select(F.get("fps", F.lit(0)).alias("a"), F.explode("fps").alias("b")).where("a <> b")
    return pairs.union(chained).distinct()


def simhash_components(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row's ``key``, its ``fingerprint`` in hexadecimal and its ``component_id``: the smallest key
    among all documents that can be reached over links.

    A null or empty text has fingerprint zero and is linked like any other. Repeated rows and equal texts
    share a fingerprint, and so a component. A null key gets a component as well but never names one
    unless all keys in it are null. Other columns are left out; an empty table gives no rows.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    marked = materialize(add_simhash(rows, name="fp"), "fingerprints")
    counts = materialize(marked.groupBy("fp").agg(F.min("key").alias("least"), F.count("*").alias("count")), "fingerprint-counts")
    roots = components(linked_fingerprints(counts.select("fp"))).withColumnRenamed("node", "fp")
    known = counts.join(roots, "fp", "left").select("fp", "least", F.coalesce("root", "fp").alias("root"))
    names = known.groupBy("root").agg(F.min("least").alias("component_id"))
    named = materialize(known.join(names, "root").select("fp", "component_id"), "components")
    found = join_spread(marked, named, "fp", counts, marked.count())
    return found.select(F.col("key").alias(key), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
