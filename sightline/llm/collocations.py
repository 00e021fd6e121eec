"""Phrases whose words belong together, by language, from exact counts of all phrases.

Every task counts the phrases of its texts and builds them into automata, one for each range of
beginnings. The automata of a range are united, and counts of equal phrases add up. Longer phrases are
counted only where both their shorter halves may be frequent, which a bitmap of fixed size tells.
Finally the counts of each phrase's parts are looked up in the automata of the parts' ranges.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline.llm.automata import NAMES, SCHEMA, CountAutomaton, summed, united
from sightline.llm.common import best_rows, grouped, join_spread, release_memory, small_batches
from sightline.llm.shingles import BASE, mixed, powers
from sightline.session import materialize

UNKNOWN = "und"
# Bytes of text that a task counts at once, words behind each range of beginnings, and the most ranges.
BYTES_AT_ONCE = 1 << 24
RANGE_WORDS = 1 << 21
MOST_RANGES = 4096
SLOTS = 27  # the bitmap has two to the power of this many bits, 16 MB
SAMPLED_TEXTS = 4000

# A to Z in small letters, and a line end for every character that ends a piece.
TABLE = bytes(10 if b in b".,;:!?\n\x0b\x0c\r" else b for b in range(256)).lower()

Bound = tuple[str, bytes, bytes]


def whole_pieces(text: bytes, limit: int) -> Iterator[bytes]:
    """The text with A to Z in small letters and a line end after each piece, cut behind pieces into parts
    of about ``limit`` bytes."""
    text = text.translate(TABLE)
    first = 0
    while first < len(text):
        last = text.find(b"\n", first + limit) + 1 or len(text)
        yield text[first:last]
        first = last


def numbered_words(text: bytes) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words in order, and for each word of the text its number and the piece that it is in."""
    raw = np.frombuffer(text, np.uint8)
    inside = (raw != 32) & (raw != 9) & (raw != 10)
    first = np.flatnonzero(inside & np.concatenate(([True], ~inside[:-1])))
    piece = np.cumsum(raw == 10, dtype=np.int32)[first]
    letters = raw[inside]
    bounds = np.append(np.cumsum(inside, dtype=np.int32)[first] - 1, len(letters)).astype(np.int32)
    coded = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(bounds), pa.py_buffer(letters)]).dictionary_encode()
    order = pc.sort_indices(coded.dictionary)
    rank = np.empty(len(order), np.int64)
    rank[order.to_numpy()] = np.arange(len(order))
    return coded.dictionary.take(order), rank[coded.indices.to_numpy()], piece


def word_hashes(words: pa.Array) -> np.ndarray:
    sizes = pc.binary_length(words).to_numpy().astype(np.int64)
    letters = np.frombuffer(b"".join(words.to_pylist()), np.uint8).astype(np.uint64)
    first = np.cumsum(sizes) - sizes
    place = np.arange(len(letters)) - np.repeat(first, sizes)
    return mixed(np.add.reduceat((letters + np.uint64(1)) * powers(BASE, int(sizes.max(initial=0)) + 1)[place], first))


def phrase_slots(lang: str, hashes: np.ndarray, columns: list[np.ndarray]) -> np.ndarray:
    """The bitmap's slots for phrases, from their words' hashes."""
    code = np.full(len(columns[0]), crc32(lang.encode()), np.uint64)
    for column in columns:
        code = mixed(code * np.uint64(BASE) + hashes[column])
    return code >> np.uint64(64 - SLOTS)


def range_bounds(docs: DataFrame) -> list[Bound]:
    """Language and first two words at which ranges of phrases begin, from a sample of texts. They spread
    the work and don't change what is counted."""

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows = []
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()), strict=True):
                words = (text.as_py() or b"").translate(TABLE).split()
                at = range(0, len(words) - 1, len(words) // 16 + 1)
                rows += [(lang, words[i], words[i + 1], len(words) / len(at)) for i in at]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.string(), pa.binary(), pa.binary(), pa.float64()))], ["lang", "first", "second", "words"])

    share = min(1.0, SAMPLED_TEXTS / max(1, docs.count()))
    found = docs.sample(share, 7).mapInArrow(pick, "lang string, first binary, second binary, words double").collect()
    ranges = min(MOST_RANGES, int(sum(r["words"] for r in found) / share) // RANGE_WORDS + 1)
    pairs = sorted((r["lang"], bytes(r["first"]), bytes(r["second"])) for r in found)
    return sorted({pairs[i * len(pairs) // ranges] for i in range(1, ranges)})


def count_phrases(docs: DataFrame, width: int, bounds: list[Bound], frequent: np.ndarray | None, minimum: int) -> DataFrame:
    """United automata of all phrases of ``width`` words that occur ``minimum`` times, by ``range`` and
    ``lang``, with the ``total`` of all counts. ``frequent`` marks the slots of shorter phrases."""

    def automata(lang: str, held: list[bytes]) -> Iterator[tuple]:
        words, text, piece = numbered_words(b"\n".join(held))
        last = max(0, len(text) - width + 1)
        at = np.flatnonzero(piece[:last] == piece[width - 1 :])
        if frequent is not None:
            hashes = word_hashes(words)
            for shift in (0, 1):
                slot = phrase_slots(lang, hashes, [text[at + shift + i] for i in range(width - 1)])
                at = at[frequent[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1 == 1]
        columns, counts = summed([text[at + i] for i in range(width)], np.ones(len(at), np.int64))
        # Bounds are turned into places among this task's sorted phrases.
        places, first = [], bisect_right(bounds, (lang,))
        own = [b for b in bounds[first:] if b[0] == lang]
        for _, one, two in own:
            low, high = 0, len(counts)
            while low < high:
                middle = (low + high) // 2
                phrase = tuple(words[int(c[middle])].as_py() for c in columns[:2])
                low, high = (low, middle) if phrase >= (one, two) else (middle + 1, high)
            places.append(low)
        edges = [0, *places, len(counts)]
        for i, (low, high) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
            if low < high:
                yield first + i, lang, CountAutomaton.build(words, [c[low:high] for c in columns], counts[low:high])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[bytes]] = {}
        size = 0
        for batch in small_batches(batches):
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()), strict=True):
                for part in whole_pieces(text.as_py() or b"", BYTES_AT_ONCE // 4):
                    held.setdefault(lang, []).append(part)
                    size += len(part)
                    if size >= BYTES_AT_ONCE:
                        for name, parts in held.items():
                            yield from map(_batch, automata(name, parts))
                        held, size = {}, 0
                        release_memory()
        for name, parts in held.items():
            yield from map(_batch, automata(name, parts))

    def unite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, parts, known, fresh = None, [], 0, 0

        def finished() -> Iterator[pa.RecordBatch]:
            words, columns, counts = united(parts)
            often = counts >= minimum
            if width == 1 or often.any():
                kept = often if often.any() else counts == counts.max()
                yield _batch((*key, CountAutomaton.build(words, [c[kept] for c in columns], counts[kept])), int(counts.sum()))

        for batch in batches:
            for i in range(len(batch)):
                if key != (own := (batch.column(0)[i].as_py(), batch.column(1)[i].as_py())):
                    if parts:
                        yield from finished()
                    key, parts, known, fresh = own, [], 0, 0
                parts.append(CountAutomaton.of_row(batch, i))
                fresh += len(parts[-1].targets[-1])
                if fresh > max(RANGE_WORDS, known) and len(parts) > 1:
                    parts = [CountAutomaton.build(*united(parts))]
                    known, fresh = len(parts[0].targets[-1]), 0
        if parts:
            yield from finished()
        release_memory()

    schema = f"range int, lang string, total long, {SCHEMA}"
    return materialize(grouped(docs.mapInArrow(count, schema), ["range", "lang"]).mapInArrow(unite, schema), "phrase-counts")


def _batch(row: tuple[int, str, CountAutomaton], total: int = 0) -> pa.RecordBatch:
    number, lang, automaton = row
    fixed = [pa.array([number], pa.int32()), pa.array([lang]), pa.array([total], pa.int64())]
    return pa.RecordBatch.from_arrays([*fixed, *automaton.columns()], ["range", "lang", "total", *NAMES])


def spelled_phrases(automata: DataFrame, minimum: int) -> DataFrame:
    """``lang``, ``phrase`` (its words joined by spaces), count ``a`` and ``slot`` in the bitmap."""

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                automaton, lang = CountAutomaton.of_row(batch, i), batch.column("lang")[i].as_py()
                columns, counts = automaton.phrases()
                slots = phrase_slots(lang, word_hashes(automaton.words), columns).astype(np.int64)
                words = [automaton.words.take(pa.array(c)) for c in columns]
                phrase = pc.binary_join_element_wise(*words, b" ") if len(words) > 1 else words[0]
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(counts)), phrase.cast(pa.string()), pa.array(counts), pa.array(slots)], ["lang", "phrase", "a", "slot"])

    return automata.mapInArrow(spell, "lang string, phrase string, a long, slot long").where(F.col("a") >= minimum)


def marked_slots(phrases: DataFrame) -> np.ndarray:
    """A bitmap of the phrases' slots."""
    bits = np.zeros(1 << (SLOTS - 3), np.uint8)
    place = F.col("slot") + 1  # the functions count from one
    for number, part in phrases.groupBy(F.bitmap_bucket_number(place)).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place))).collect():
        bits[(number - 1) * len(part) : number * len(part)] = np.frombuffer(part, np.uint8)
    return bits


def part_counts(parts: DataFrame, automata: DataFrame, bounds: list[Bound]) -> DataFrame:
    """``lang``, ``part`` and its count ``f``, looked up in the automaton of the part's range."""

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts = [(lang, *(part.encode().split(b" ", 2) + [b""])[:2]) for lang, part in zip(*batch.to_pydict().values(), strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array([bisect_right(bounds, s) for s in starts], pa.int32()), *batch.columns], ["range", "lang", "part"])

    def look_up(asked: pa.Table, counted: pa.Table) -> pa.Table:
        words = pc.split_pattern(asked.column("part").combine_chunks(), " ")
        sizes = pc.list_value_length(words).to_numpy(zero_copy_only=False)
        found = np.zeros(len(asked), np.int64)
        for batch in counted.to_batches():
            for i in range(len(batch)):
                automaton = CountAutomaton.of_row(batch, i)
                width = len(automaton.ways)
                own = np.flatnonzero(sizes == width)
                if len(own):
                    flat = words.take(pa.array(own)).flatten().cast(pa.binary())
                    found[own] = automaton.look_up([flat.take(pa.array(np.arange(k, len(flat), width))) for k in range(width)])
        return pa.table({"lang": asked.column("lang"), "part": asked.column("part"), "f": found})

    routed = parts.select("lang", "part").mapInArrow(route, "range int, lang string, part string")
    return routed.groupBy("range", "lang").cogroup(automata.groupBy("range", "lang")).applyInArrow(look_up, "lang string, part string, f long")


def _joined(words: Column, first: Column | int, size: Column | int) -> Column:
    return F.array_join(F.slice(words, first, size), " ")


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", longest: int = 4, minimum: int = 30, limit: int = 2000) -> DataFrame:
    """The ``limit`` phrases of each language whose words belong together most.

    A phrase has 2 to ``longest`` words and ``a`` occurrences, at least ``minimum``. Cut in two, its parts
    occur ``l`` and ``r`` times. Its ``score`` is 2,000,000 a / (l + r), rounded down, for the cut that
    gives the least. A phrase goes if a longer one that holds it occurs at least 0.8 times as often. ``n``
    is the language's number of words; rows are ranked by ``score``, ``a`` and ``phrase``.

    Null texts are empty, and texts of no language are counted under ``und``. Repeated rows count each
    time. Other columns are not read. An empty table gives no rows.
    """
    docs = docs.select(F.coalesce(lang, F.lit(UNKNOWN)).alias("lang"), F.col(text).alias("text"))
    bounds = range_bounds(docs)
    counted, spelled, frequent = [], [], None
    for width in range(1, longest + 1):
        counted.append(count_phrases(docs, width, bounds, frequent, minimum))
        spelled.append(spelled_phrases(counted[-1], minimum))
        if width < longest:
            frequent = marked_slots(spelled[-1])
    automata = counted[0]
    for more in counted[1:]:
        automata = automata.unionByName(more)
    phrases = spelled[1]
    for more in spelled[2:]:
        phrases = phrases.unionByName(more)
    phrases = materialize(phrases.drop("slot"), "phrases").withColumn("words", F.split("phrase", " "))
    size = F.size("words")

    inner = lambda w, n: F.transform(F.sequence(F.lit(1), F.size(w) - n + 1), lambda i: _joined(w, i, n))
    shorter = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda n: inner(F.col("words"), n)))
    longer = phrases.where(size > 2).select("lang", F.explode(shorter).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = phrases.join(longer, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < 80 * F.col("a"), F.lit(True)))

    cuts = kept.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    sides = F.array(F.struct(F.lit(0).alias("side"), _joined(F.col("words"), 1, F.col("k")).alias("part")), F.struct(F.lit(1).alias("side"), _joined(F.col("words"), F.col("k") + 1, size).alias("part")))
    halves = cuts.select("lang", "phrase", "a", "k", F.inline(sides)).withColumn("key", F.struct("lang", "part"))
    halves = materialize(halves, "parts")
    asked = materialize(halves.groupBy("key").count(), "part-uses")
    known = materialize(part_counts(asked.select("key.*"), automata, bounds).select(F.struct("lang", "part").alias("key"), "f"), "part-counts")
    both = join_spread(halves.drop("part"), known, "key", asked, halves.count())
    of_side = lambda n: F.max(F.when(F.col("side") == n, F.col("f")))
    scored = both.groupBy("lang", "phrase", "a", "k").agg(of_side(0).alias("l"), of_side(1).alias("r"))
    score = F.expr("CAST(a AS DECIMAL(38, 0)) * 2000000 div (l + r)").alias("score")
    least = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score, "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.*")
    best = best_rows(least.drop("k"), "lang", [F.desc("score"), F.desc("a"), F.asc("phrase")], limit)
    sizes = counted[0].groupBy("lang").agg(F.sum("total").alias("n"))
    return best.join(sizes, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
