"""Sets of word shingles, as sorted arrays of 64-bit hashes.

A word is a run of letters and digits, in lower case. A shingle is a run of ``width`` words; a text of
fewer words is one shingle, and a text without words has none.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np

from sightline.llm.common import chunked

BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)


@functools.cache
def word_characters() -> np.ndarray:
    return np.fromiter((chr(code).isalnum() for code in range(0x110000)), bool, 0x110000)


@functools.lru_cache(maxsize=2)
def powers(base: int, size: int) -> np.ndarray:
    made = np.full(size, base, np.uint64)
    made[0] = 1
    return np.multiply.accumulate(made)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def shingle_sets(texts: list[str | None], width: int = 5) -> Iterator[np.ndarray]:
    """The set of shingles of each text.

    Hashes are differences of one running polynomial sum over the characters, so their cost does not
    depend on ``width``.
    """
    for chunk in chunked(texts):
        lowered = [t.lower() for t in chunk]
        codes = np.frombuffer(("\n" + "\n".join(lowered) + "\n").encode("utf-32-le", "surrogatepass"), np.uint32)
        inside = word_characters()[codes]
        firsts = np.concatenate(([0], np.cumsum([len(t) + 1 for t in lowered])))
        kept = inside.copy()
        kept[1:] |= inside[:-1]
        kept[firsts] = True
        codes = np.where(inside, codes, 1)[kept].astype(np.uint64)
        firsts = np.cumsum(kept)[firsts] - 1
        room = 1 << max(20, int(len(codes)).bit_length())
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(codes * powers(BASE, room)[: len(codes)], dtype=np.uint64)))
        gaps = np.flatnonzero(codes == 1)
        bounds = np.searchsorted(gaps, firsts)
        for first, last in zip(bounds[:-1], bounds[1:], strict=True):
            own = gaps[first : last + 1]
            if len(own) > 2 and own[-1] == own[-2] + 1:  # the text ends in a gap of its own
                own = own[:-1]
            words = len(own) - 1
            if words == 1 and own[1] == own[0] + 1:
                yield np.zeros(0, np.uint64)
                continue
            n = max(1, words - width + 1)
            start, end = own[:n], own[words - n + 1 :]
            yield np.unique(mixed((sums[end] - sums[start]) * powers(INVERSE, room)[start]))
