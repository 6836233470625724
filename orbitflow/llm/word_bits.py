"""How likely words are in their context, bit by bit, by logistic context mixing.

Every common word has a binary code, short for frequent words; one more code,
``other``, stands for all words without one. Each bit of a code is a decision at
a node of the code tree. Five predictors look up how often a 0 and a 1 followed
at that node: at all times, after the previous word, after the previous two,
after the last very frequent word, and after the last two of those. Very frequent
words tell the language or kind of a text, also when other words lie between.
The tables are indexed by a hash of context and node, so their size is fixed.

The predictions are added up in the logistic domain with weights that a gate, the
depth of the node, selects. Weights are learned online, and a last table adapts
the mixed prediction to what really followed when the mixer was about as sure.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from heapq import heapify, heappop, heapreplace

import numpy as np

PREDICTORS = 5
SLOT_BITS = 19
# Words among the so many most frequent ones tell the kind of a text.
MARKERS = 64
# Deeper nodes share the weights of the last depth.
DEPTHS = 24
# The last table's steps for how sure the mixer was, each half a unit wide.
STEPS = 33
# Words whose decisions are made at once.
CHUNK = 50_000
SPREAD = np.uint32(0x9E3779B1)


def code_tree(counts: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """The node above each word or node, -1 above the root, and the side it lies
    on. The two rarest are joined until one is left."""
    above, side = np.full(2 * len(counts) - 1, -1, np.int32), np.zeros(2 * len(counts) - 1, np.int8)
    heap = [(count, k) for k, count in enumerate(counts)]
    heapify(heap)
    for node in range(len(counts), len(above)):
        count, left = heappop(heap)
        more, right = heap[0]
        heapreplace(heap, (count + more, node))
        above[left] = above[right] = node
        side[right] = 1
    return above, side


class WordCode:
    """The codes of words 0, 1, ... with these counts, most frequent first. The
    last one is ``other``. ``steps[d]`` holds each word's node at depth d, times
    two, plus its bit there. Only the tree goes to other processes, which is a
    tenth of the steps."""

    def __init__(self, counts: list[int]) -> None:
        self.__setstate__(code_tree(counts))

    def __getstate__(self) -> tuple[np.ndarray, np.ndarray]:
        return self.tree

    def __setstate__(self, tree: tuple[np.ndarray, np.ndarray]) -> None:
        self.tree = above, side = tree
        words = (len(above) + 1) // 2
        self.other = words - 1
        at, found = np.arange(words), []
        self.sizes = np.zeros(words, np.int64)
        while (inside := above[at] >= 0).any():
            found.append(np.where(inside, (above[at] - words) * 2 + side[at], 0))
            self.sizes += inside
            at = np.where(inside, above[at], at)
        self.steps = np.zeros((len(found), words), np.uint32)
        for up, step in enumerate(found):
            has = np.flatnonzero(self.sizes > up)
            self.steps[self.sizes[has] - 1 - up, has] = step[has]


def contexts(ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """What the four predictors with a context know before each word. ``ids``
    holds the words of texts of these ``sizes``, text after text."""
    place = np.arange(len(ids))
    start = np.repeat(np.cumsum(sizes) - sizes, sizes)
    last = np.where(place > start, place - 1, -1)
    marker = np.roll(np.maximum.accumulate(np.where(ids < MARKERS, place, -1)), 1)
    marker = np.where((place > start) & (marker >= start), marker, -1)
    # The place -1, before a text, holds no word.
    named = np.append(ids + 1, 0).astype(np.uint32)
    last_two, two_markers = np.append(last, -1)[last], np.append(marker, -1)[marker]
    kinds = [(last, None), (last, last_two), (marker, None), (marker, two_markers)]
    made = np.empty((len(kinds), len(ids)), np.uint32)
    for k, (one, two) in enumerate(kinds):
        mixed = (named[one] + np.uint32(k << 28)) * SPREAD
        if two is not None:
            mixed = ((mixed ^ (mixed >> np.uint32(15))) + named[two]) * SPREAD
        made[k] = mixed ^ (mixed >> np.uint32(16))
    return made


@dataclass
class Level:
    """The decisions of some words at one depth: which words, their slots in the
    predictors' tables, and what followed."""

    depth: int
    word: np.ndarray
    slots: np.ndarray
    bit: np.ndarray

    def places(self) -> np.ndarray:
        """Where tables with an entry for each bit have these decisions."""
        return self.slots * np.uint32(2) + self.bit


def levels(code: WordCode, ids: np.ndarray, known: np.ndarray) -> Iterator[Level]:
    """The decisions of words ``ids`` with contexts ``known``, depth by depth.
    Words with long codes come first, so that those that go on are a slice."""
    size = code.sizes[ids]
    word = np.argsort(-size.astype(np.int8), kind="stable")
    ids, known = ids.take(word), known.take(word, axis=1)
    ended = np.cumsum(np.bincount(size, minlength=len(code.steps) + 1))
    for depth, steps in enumerate(code.steps):
        left = len(ids) - ended[depth]
        if not left:
            return
        step = steps.take(ids[:left])
        node = step >> np.uint32(1)
        slots = np.empty((PREDICTORS, left), np.uint32)
        np.bitwise_and(node, np.uint32((1 << SLOT_BITS) - 1), out=slots[0])
        hashed = np.bitwise_xor(known[:, :left], node * np.uint32(0x85EBCA6B), out=slots[1:])
        hashed *= np.uint32(0xC2B2AE35)
        hashed >>= np.uint32(32 - SLOT_BITS)
        yield Level(min(depth, DEPTHS - 1), word[:left], slots, step & np.uint32(1))


def chunks(ids: np.ndarray, known: np.ndarray, words: int = CHUNK) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words and their contexts, some at a time."""
    for at in range(0, len(ids), words):
        yield ids[at : at + words], known[:, at : at + words]


def empty_counts() -> np.ndarray:
    return np.zeros((PREDICTORS, 2 << SLOT_BITS), np.int32)


def empty_followed() -> np.ndarray:
    return np.zeros((2, DEPTHS, STEPS), np.int64)


def add_counts(counts: np.ndarray, code: WordCode, ids: np.ndarray, known: np.ndarray) -> None:
    """Adds what followed each context; a slot has its zero count, then its one."""
    for part in chunks(ids, known):
        for level in levels(code, *part):
            for count, places in zip(counts, level.places(), strict=True):
                np.add.at(count, places.astype(np.intp), np.int32(1))


@dataclass
class WordMixer:
    code: WordCode
    odds: np.ndarray | None = None
    weights: np.ndarray = field(default_factory=lambda: np.full((DEPTHS, PREDICTORS), 0.25, np.float32))
    shifts: np.ndarray = field(default_factory=lambda: np.zeros((DEPTHS, STEPS), np.float32))
    learning: bool = False

    def settle(self, counts: np.ndarray, learning: bool = False) -> None:
        """Turns counts into log odds. For ``learning`` from the counted texts, each
        slot has odds for a zero and for a one, without that decision itself."""
        self.learning = learning
        zeros, ones = counts[:, ::2] + np.float32(0.3), counts[:, 1::2] + np.float32(0.3)
        if not learning:
            self.odds = np.log(ones / zeros).astype(np.float32)
            return
        self.odds = np.empty(counts.shape, np.float32)
        self.odds[:, ::2] = np.log(ones / np.maximum(zeros - 1, 0.3))
        self.odds[:, 1::2] = np.log(np.maximum(ones - 1, 0.3) / zeros)

    def _mixed(self, level: Level) -> tuple[np.ndarray, np.ndarray]:
        votes = np.empty(level.slots.shape, np.float32)
        for vote, odds, places in zip(votes, self.odds, level.places() if self.learning else level.slots, strict=True):
            odds.take(places, out=vote, mode="clip")
        return votes, np.clip(self.weights[level.depth] @ votes, -12, 12)

    def learn(self, followed: np.ndarray, ids: np.ndarray, known: np.ndarray, rate: float = 0.3, words: int = 5000) -> None:
        """Learns weights, and adds what followed each mixed prediction to ``followed``."""
        for part in chunks(ids, known, words):
            for level in levels(self.code, *part):
                votes, mixed = self._mixed(level)
                followed[:, level.depth] += np.bincount(_step(mixed) + level.bit * np.int64(STEPS), minlength=2 * STEPS).reshape(2, STEPS)
                error = level.bit.astype(np.float64) - 1 / (1 + np.exp(-mixed))
                self.weights[level.depth] += rate * (votes @ error).astype(np.float32) / max(len(error), 50)

    def refine(self, followed: np.ndarray) -> None:
        """Shifts predictions by how far they were off; a step that has seen
        little shifts little."""
        zeros, ones = followed
        middle = (np.arange(STEPS) - STEPS // 2) / 2
        expected = 1 / (1 + np.exp(-middle))
        self.shifts = (np.log((ones + 50 * expected) / (zeros + 50 * (1 - expected))) - middle).astype(np.float32)

    def log_probability(self, ids: np.ndarray, known: np.ndarray) -> np.ndarray:
        """The natural logarithm of each word's probability in its context."""
        found = np.zeros(len(ids))
        for at, part in enumerate(chunks(ids, known)):
            for level in levels(self.code, *part):
                _, mixed = self._mixed(level)
                mixed += self.shifts[level.depth].take(_step(mixed))
                against = mixed * (1 - 2 * level.bit.astype(np.float32))
                found[at * CHUNK + level.word] -= np.log(1 + np.exp(against))
        return found


def _step(mixed: np.ndarray) -> np.ndarray:
    return np.clip(np.rint(2 * mixed) + STEPS // 2, 0, STEPS - 1).astype(np.int64)
