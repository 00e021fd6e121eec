"""Document fingerprints: Merkle trees over sections and paragraphs.

A paragraph is a line. A section ends at an empty line, or after a paragraph whose digest says so, about
one in eight, so an edit moves only the sections around it. A section's digest covers those of its
paragraphs, and the root covers the sections. Equal roots mean equal texts.

Below each paragraph stand short marks of its clauses. A clause ends after punctuation of any script, or
where the last three characters say so. So it depends on the text around it alone, not on how far it is
from the start of its line, and an insertion changes no clause but its own.

A fingerprint is the root, ``|``, and the sections, joined by ``;``. A section is its digest and its
paragraphs, joined by ``,``. A paragraph is eight hex digits of its digest and eight for each clause: six of
its mark and two of its length.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache
from hashlib import blake2b
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.llm.common import small_batches, tidy

# Marks that end a clause or a sentence: Latin, Chinese and Japanese, Arabic, Devanagari, Armenian, Ethiopic.
MARKS = re.compile(r"[.,;:!?|…。，、；：！？،؛؟।॥։።]+[^\S\n]*|\n")
SHORTEST, LONGEST = 12, 255  # characters of a clause that ends without a mark, and of any clause
FACTOR = 0x9E3779B97F4A7C15
POWERS = np.array(list(accumulate([FACTOR] * LONGEST, lambda a, b: a * b % 2**64)), np.uint64)


def clauses(text: str) -> tuple[np.ndarray, str]:
    """Where the clauses of a text end, and their marks and lengths, eight hex digits for each."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64) + np.uint64(1)
    mixed = codes * POWERS[0]
    mixed[1:] += codes[:-1] * POWERS[1]
    mixed[2:] += codes[:-2] * POWERS[2]
    marked = [m.end() for m in MARKS.finditer(text)]
    # Ends by content have an odd number, so that one sort tells them apart from those at marks.
    found = np.sort(np.concatenate((np.array([*marked, len(text)]) * 2, np.flatnonzero(mixed >> np.uint64(59) == 0) * 2 + 3)))
    ends, last = [], 0
    for number in found.tolist():
        end = number >> 1
        if end - last >= SHORTEST or end > last and not number & 1:
            if end - last > LONGEST:
                ends.extend(range(last + LONGEST, end, LONGEST))
            ends.append(end)
            last = end
    ends = np.array(ends)
    starts = np.concatenate(([0], ends[:-1]))
    sizes = ends - starts
    sums = np.add.reduceat(codes * POWERS[np.arange(len(codes)) - np.repeat(starts, sizes)], starts)
    return ends, (sums >> np.uint64(40) << np.uint64(8) | sizes.astype(np.uint64)).astype(">u4").tobytes().hex()


def fingerprint(text: str | None) -> str:
    """The fingerprint of a text; null and empty texts share one."""
    root, sections = blake2b(digest_size=16), []
    if text:
        ends, leaves = clauses(text)
        lines = [f"{line}\n" for line in text.split("\n")]
        lines[-1] = lines[-1][:-1]
        lines = lines if lines[-1] else lines[:-1]
        bounds = np.searchsorted(ends, list(accumulate(map(len, lines)))) + 1
        section, paragraphs, first = blake2b(digest_size=16), [], 0
        for k, (line, last) in enumerate(zip(lines, bounds.tolist(), strict=True), 1):
            digest = blake2b(line.encode("utf-8", "surrogatepass"), digest_size=16).digest()
            section.update(digest)
            paragraphs.append(digest[:4].hex() + leaves[8 * first : 8 * last])
            first = last
            if line == "\n" or digest[0] < 32 or k == len(lines):
                root.update(section.digest())
                sections.append(",".join([section.hexdigest()[:16], *paragraphs]))
                section, paragraphs = blake2b(digest_size=16), []
    return f"{root.hexdigest()}|{';'.join(sections)}"


def leaves_of(sections: Counter) -> Counter:
    """How often each clause, with its length, occurs in the sections."""
    data = "".join([p[8:] for section, n in sections.items() for p in section.split(",")[1:] * n])
    return Counter(np.frombuffer(bytes.fromhex(data), ">u4").tolist())


def likeness(one: str, other: str) -> float:
    """The share of both texts' characters that lie in clauses they have in common, 0 to 1. The order of
    clauses doesn't count: it is 1 for a text whose clauses were only moved, though the roots differ."""
    if one[:32] == other[:32]:
        return 1.0
    # Sections that both trees have need no look inside.
    a, b = (Counter(tree[33:].split(";") if tree[33:] else []) for tree in (one, other))
    weigh = lambda leaves: sum((leaf & 255) * n for leaf, n in leaves.items())
    same, rest_a, rest_b = leaves_of(a & b), leaves_of(a - b), leaves_of(b - a)
    equal = 2 * weigh(same)
    return (equal + 2 * weigh(rest_a & rest_b)) / (equal + weigh(rest_a) + weigh(rest_b))


def branches(tree: str) -> list[tuple[str, int, list]]:
    """The sections of a fingerprint as nodes: digest, characters, and the nodes below."""
    sections = []
    for section in tree[33:].split(";") if tree[33:] else []:
        digest, *paragraphs = section.split(",")
        below = []
        for p in paragraphs:
            leaves = [(p[i : i + 8], int(p[i + 6 : i + 8], 16), []) for i in range(8, len(p), 8)]
            below.append((p[:8], sum(size for _, size, _ in leaves), leaves))
        sections.append((digest, sum(size for _, size, _ in below), below))
    return sections


def changed_spans(old: str, new: str) -> list[tuple[int, int]]:
    """Where the text of ``old`` differs from that of ``new``: spans of characters in the old text that
    were changed or removed, or empty ones where something was added. Only branches whose digests
    differ are looked into: sections first, then their paragraphs, then clauses."""

    def differing(a: list, b: list, at: int) -> Iterator[tuple[int, int]]:
        starts = list(accumulate((size for _, size, _ in a), initial=at))
        steps = SequenceMatcher(None, [n[0] for n in a], [n[0] for n in b], autojunk=False).get_opcodes()
        for kind, i, j, k, m in steps:
            if kind != "equal":
                below_a, below_b = ([n for node in nodes for n in node[2]] for nodes in (a[i:j], b[k:m]))
                inner = list(differing(below_a, below_b, starts[i])) if below_a and below_b else []
                yield from inner or [(starts[i], starts[j])]

    return [] if old[:32] == new[:32] else list(differing(branches(old), branches(new), 0))


def add_fingerprints(frame: DataFrame, texts: dict[str, str], likenesses: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """``frame`` with a fingerprint column for each text column in ``texts`` (new name: text column),
    which it replaces, and a column for each pair of fingerprints in ``likenesses``.

    Null and empty texts have the same fingerprint, and repeated rows stay. An empty table gives no rows.
    A column that already has one of the new names is replaced.
    """
    likenesses = likenesses or {}
    gone = {c.lower() for c in (*texts, *texts.values(), *likenesses)}
    kept = [c for c in frame.columns if c.lower() not in gone]
    rows = frame.select(*(F.col(f"`{c}`") for c in kept), *(F.col(c).alias(name) for name, c in texts.items()))
    schema = rows.withColumns({name: F.lit(0.0) for name in likenesses}).schema if likenesses else rows.schema

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = lru_cache(2 * len(texts))(fingerprint)  # a text often recurs in the next row
        for batch in small_batches(batches):
            made = dict(zip(texts, zip(*([known(t) for t in row] for row in zip(*(batch.column(name).to_pylist() for name in texts), strict=True)), strict=True), strict=False))
            near = [pa.array([likeness(x, y) for x, y in zip(made[a], made[b], strict=True)], pa.float64()) for a, b in likenesses.values()]
            columns = [*batch.columns[: len(kept)], *(pa.array(v, pa.string()) for v in made.values()), *near]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return rows.mapInArrow(tidy(add), schema)
