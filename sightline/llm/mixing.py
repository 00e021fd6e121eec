"""Mix sources to target weights by repeating and leaving out whole documents.

Every source gets a share of the mix by weight, up to a limit of repetition; what a source can't take
goes to the others. The source's rate is its target over its size. Each document is emitted
``floor(rate)`` times, and once more if a draw seeded by its key and text falls under the fraction
that is left. The draws' limit is set on the words of the source's own documents, so that a source
comes near its target even if a few documents hold most of its words.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sightline.llm.common import free_name, number_rows
from sightline.session import materialize

WEIGHTS = (3.0, 1.0, 2.0)
# Draws are told apart to this many steps, which bounds the rows that describe a source.
DRAWS = 4096


def word_count(text: str) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def draw(key: str, text: str, seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), F.col(key), F.col(text)), F.lit(DRAWS)).cast("int")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, limit: float) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from ``source`` and ``source_size``.

    Sources in code-point order, null last, take ``weights`` in turn. All targets rise together in
    proportion to weight until they sum to ``share`` of all words; a target stops at ``limit`` times
    its source's size. Only sums reach the driver.
    """
    ranked = number_rows(sizes, [F.col("source").asc_nulls_last()], "rank")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("rank") % len(weights) + 1).cast("int"))
    ranked = ranked.withColumn("weight", weight).withColumn("most", limit * F.col("source_size"))
    wanted = share * (sizes.agg(F.sum("source_size")).first()[0] or 0)
    level, full = 0.0, -1
    while True:
        stops = F.col("weight") * level >= F.col("most")
        now, taken, open_weight = ranked.agg(F.count_if(stops), F.sum(F.when(stops, F.col("most"))), F.sum(F.when(~stops, F.col("weight")))).first()
        if now == full or not open_weight:
            break
        full, level = now, (wanted - (taken or 0.0)) / open_weight
    return ranked.select("source", "source_size", F.least(F.col("weight") * level if open_weight else F.col("most"), "most").alias("target"))


def source_rates(sized: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5, limit: float = 2.0) -> DataFrame:
    """Per source of ``sized`` (``source``, ``size``, ``draw``): its size and target, the ``whole``
    copies of each document, and the number of draws, ``extra``, that give one more."""
    by_draw = materialize(sized.groupBy("source", "draw").agg(F.sum("size").alias("words")), "draws")
    targets = source_targets(by_draw.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, limit)
    rates = targets.withColumn("whole", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("int"))
    rates = materialize(rates.withColumn("more", F.col("target") - F.col("whole") * F.col("source_size")), "rates")
    drawn = by_draw.withColumn("taken", F.sum("words").over(Window.partitionBy("source").orderBy("draw")))
    named = rates.select(F.col("source").alias("s"), "more")
    near = drawn.join(named, F.col("source").eqNullSafe(F.col("s"))).where(F.abs(F.col("taken") - F.col("more")) < F.col("more"))
    cut = near.groupBy(F.col("source").alias("s")).agg(F.min_by("draw", F.struct(F.abs(F.col("taken") - F.col("more")), "draw")).alias("last"))
    joined = rates.join(cut, F.col("source").eqNullSafe(F.col("s")), "left")
    return materialize(joined.select("source", "source_size", "target", "whole", (F.coalesce("last", F.lit(-1)) + 1).alias("extra")), "rates")


def mixed_sizes(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text", seed: int = 7, **options) -> DataFrame:
    """Per document: ``key``, ``size``, ``source_size``, ``target`` and the words the mix ``taken``.

    A null text has no words. Documents without a source are a source of their own. Rows that are
    alike in key and text are drawn alike.
    """
    sized = docs.select(F.col(key).alias("key"), F.col(source).alias("source"), word_count(text).alias("size"), draw(key, text, seed).alias("draw"))
    sized = materialize(sized, "sizes")
    rates = source_rates(sized, **options).withColumnRenamed("source", "s")
    copies = F.col("whole") + (F.col("draw") < F.col("extra")).cast("int")
    joined = sized.join(rates, F.col("source").eqNullSafe(F.col("s")))
    return joined.select(F.col("key").alias(key), "size", "source_size", "target", (copies * F.col("size")).alias("taken"))


def mix_sources(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text", seed: int = 7, **options) -> DataFrame:
    """The mix itself: ``docs`` with each row as often as the mix takes it, in the same columns."""
    sized = docs.select(F.col(source).alias("source"), word_count(text).alias("size"), draw(key, text, seed).alias("draw"))
    rates = source_rates(sized, **options)
    own, whole, extra, copy = (free_name(docs, n) for n in ("mix_source", "mix_whole", "mix_extra", "mix_copy"))
    rates = rates.select(F.col("source").alias(own), F.col("whole").alias(whole), F.col("extra").alias(extra))
    joined = docs.join(rates, F.col(source).eqNullSafe(F.col(own)))
    copies = F.col(whole) + (draw(key, text, seed) < F.col(extra)).cast("int")
    return joined.withColumn(copy, F.explode(F.array_repeat(F.lit(0), copies))).select(docs.columns)
