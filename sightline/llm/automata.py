"""Acyclic automata that spell phrases word by word and carry each phrase's count.

All phrases of an automaton have the same number of words, so its states lie in layers. A path from the
only state of the first layer spells a phrase, and its last step holds the count. States that lead on by
one and the same step are one state, so rare phrases with equal endings share them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SCHEMA = "words array<binary>, ways array<array<int>>, steps array<array<int>>, targets array<array<long>>"
NAMES = ["words", "ways", "steps", "targets"]


def summed(columns: list[np.ndarray], counts: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """The distinct phrases in order, one column of word numbers for each word, with their summed counts."""
    if not len(counts):
        return columns, counts
    code = columns[0].astype(np.int64)
    for column in columns[1:]:
        if code.max() >> 31:
            code = np.unique(code, return_inverse=True)[1]
        code = code << 32 | column
    order = np.argsort(code)
    code = code[order]
    first = np.flatnonzero(np.concatenate(([True], code[1:] != code[:-1])))
    return [c[order[first]] for c in columns], np.add.reduceat(counts[order], first)


@dataclass
class CountAutomaton:
    """``words`` are sorted. State i of a layer has ``ways[i]`` steps; each has a word's number and a
    target: a state of the next layer, or the count in the last one."""

    words: pa.Array
    ways: list[np.ndarray]
    steps: list[np.ndarray]
    targets: list[np.ndarray]

    @classmethod
    def build(cls, words: pa.Array, columns: list[np.ndarray], counts: np.ndarray) -> CountAutomaton:
        """From distinct sorted phrases, given by one column of word numbers for each word."""
        used, flat = np.unique(np.concatenate(columns), return_inverse=True)
        columns = np.split(flat, len(columns))
        new = [np.arange(len(counts)) == 0]  # by length of a beginning: where another one begins
        for column in columns[:-1]:
            new.append(new[-1] | np.concatenate(([True], column[1:] != column[:-1])))
        new.append(np.ones(len(counts), bool))
        ways, steps, targets = [], [], []
        target = counts
        for depth in reversed(range(len(columns))):
            at = np.flatnonzero(new[depth + 1])
            step = columns[depth][at]
            way = np.diff(np.append(np.flatnonzero(new[depth][at]), len(at)))
            if depth:
                way, step, target, state = _shared(way, step, target)
            ways.insert(0, way)
            steps.insert(0, step)
            targets.insert(0, target)
            if depth:
                target = state
        return cls(words.take(pa.array(used)), ways, steps, targets)

    def phrases(self) -> tuple[list[np.ndarray], np.ndarray]:
        """What ``build`` was given: the phrases in order, and their counts."""
        columns: list[np.ndarray] = []
        state = np.zeros(1, np.int64)
        for way, step, target in zip(self.ways, self.steps, self.targets, strict=True):
            sizes = way[state]
            arcs = np.repeat((np.cumsum(way) - way)[state] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            columns = [np.repeat(c, sizes) for c in columns] + [step[arcs]]
            state = target[arcs]
        return columns, state

    def look_up(self, columns: list[pa.Array]) -> np.ndarray:
        """The counts of phrases, given by one column of words for each word; 0 for those that are not here."""
        state, known = np.zeros(len(columns[0]), np.int64), np.ones(len(columns[0]), bool)
        for column, way, step, target in zip(columns, self.ways, self.steps, self.targets, strict=True):
            number = pc.fill_null(pc.index_in(column, value_set=self.words), -1).to_numpy().astype(np.int64)
            ways = np.repeat(np.arange(len(way)), way) << 32 | step
            at = np.minimum(np.searchsorted(ways, state << 32 | np.maximum(number, 0)), len(ways) - 1)
            known &= (number >= 0) & (ways[at] == (state << 32 | number))
            state = np.where(known, target[at], 0)
        return state

    def columns(self) -> list[pa.Array]:
        """The columns in ``SCHEMA``, with one row."""
        layers = [_nested(self.ways, pa.int32()), _nested(self.steps, pa.int32()), _nested(self.targets, pa.int64())]
        return [_one_list(values) for values in (self.words, *layers)]

    @classmethod
    def of_row(cls, batch: pa.RecordBatch, i: int) -> CountAutomaton:
        words, *layers = [batch.column(c)[i].values for c in NAMES]
        return cls(words, *[[layer.values.to_numpy() for layer in found] for found in layers])


def _one_list(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _nested(layers: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    bounds = np.cumsum([0, *map(len, layers)])
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.concatenate(layers), kind))


def _shared(way: np.ndarray, step: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, ...]:
    """A layer in which states with one and the same single step are one state, and each old state's number."""
    first = np.cumsum(way) - way
    alone = np.flatnonzero((way == 1) & (target[first] < 1 << 31))
    _, chosen, same = np.unique(step[first[alone]].astype(np.int64) << 31 | target[first[alone]], return_index=True, return_inverse=True)
    kept = np.ones(len(way), bool)
    kept[alone] = False
    kept[alone[chosen]] = True
    state = np.cumsum(kept) - 1
    state[alone] = state[alone[chosen]][same]
    arcs = np.repeat(kept, way)
    return way[kept], step[arcs], target[arcs], state


def united(parts: list[CountAutomaton]) -> tuple[pa.Array, list[np.ndarray], np.ndarray]:
    """The words, phrases and summed counts of several automata, as ``CountAutomaton.build`` takes them."""
    words = pc.unique(pa.concat_arrays([p.words for p in parts]))
    words = words.take(pc.sort_indices(words))
    spelled = [(pc.index_in(p.words, value_set=words).to_numpy().astype(np.int64), *p.phrases()) for p in parts]
    columns = [np.concatenate([numbers[columns[i]] for numbers, columns, _ in spelled]) for i in range(len(parts[0].ways))]
    return words, *summed(columns, np.concatenate([counts for *_, counts in spelled]))
