"""How likely a word's spelling is, bit by bit, by logistic context mixing.

Every byte of a word, and the space after it, is eight binary decisions. For
each one several predictors look up how often a 0 and a 1 followed the same last
few bytes; their tables are indexed by a hash of that context, so their size is
fixed. The predictions are added up in the logistic domain with weights that a
gate selects: how many of the predictors know their context. Weights are learned
online, chunk by chunk, and a last table adapts the mixed prediction to what
really followed when the mixer was about as sure.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

ORDERS = (1, 2, 3, 4, 6)
SLOT_BITS = 19
STEPS = 33


@dataclass
class Decisions:
    """The binary decisions of some words, word after word."""

    words: int
    word: np.ndarray
    bit: np.ndarray
    node: np.ndarray
    slots: list[np.ndarray]


def decisions(words: list[bytes]) -> Decisions:
    """``words`` hold no space. The empty word is its closing space alone."""
    data = np.frombuffer(b" ".join(words) + b" ", np.uint8).astype(np.uint64)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    word = np.repeat(np.arange(len(words)), sizes)
    place = np.arange(len(data)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    shift = np.arange(7, -1, -1, dtype=np.uint64)
    node = (data[:, None] | np.uint64(256)) >> (shift + np.uint64(1))
    hashed, slots = np.zeros(len(data), np.uint64), []
    for back in range(1, max(ORDERS) + 1):
        before = np.where(place >= back, np.roll(data, back), 0).astype(np.uint64)
        hashed = (hashed + before + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        if back in ORDERS:
            mixed = (hashed ^ (hashed >> np.uint64(29)))[:, None] + node
            mixed *= np.uint64(0xBF58476D1CE4E5B9)
            mixed >>= np.uint64(64 - SLOT_BITS)
            slots.append(mixed.view(np.int64).ravel())
    bit = (data[:, None] >> shift) & np.uint64(1)
    return Decisions(len(words), np.repeat(word, 8), bit.ravel().astype(np.int64), node.ravel().astype(np.int64), slots)


def empty_counts() -> np.ndarray:
    return np.zeros((len(ORDERS), 2 << SLOT_BITS), np.int64)


def empty_followed() -> np.ndarray:
    return np.zeros((2, 256 * STEPS), np.int64)


def add_counts(counts: np.ndarray, made: Decisions) -> None:
    """Adds what followed each context; a slot has its zeros, then its ones."""
    for k, slots in enumerate(made.slots):
        np.add.at(counts[k], 2 * slots + made.bit, 1)


def _log_odds(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    odds = np.log((ones + 0.3) / (zeros + 0.3))
    return np.where((zeros + ones > 0) & (odds == 0), 1e-9, odds).astype(np.float32)


@dataclass
class Mixer:
    weights: np.ndarray = field(default_factory=lambda: np.full((len(ORDERS) + 1, len(ORDERS)), 1 / len(ORDERS)))
    followed: np.ndarray | None = None
    odds: np.ndarray | None = None
    learning: bool = False

    def settle(self, counts: np.ndarray, learning: bool = False) -> None:
        """Turns counts into log odds, which are zero only where a context was
        never seen. For ``learning`` from the counted words, each slot has odds for a
        zero and for a one, without that decision itself."""
        self.learning = learning
        self.odds = np.empty((len(counts), counts.shape[1] // (1 if learning else 2)), np.float32)
        for odds, zeros, ones in zip(self.odds, counts[:, ::2], counts[:, 1::2], strict=True):
            if learning:
                odds[::2] = _log_odds(np.maximum(zeros - 1, 0), ones)
                odds[1::2] = _log_odds(zeros, np.maximum(ones - 1, 0))
            else:
                odds[:] = _log_odds(zeros, ones)

    def _votes(self, made: Decisions) -> tuple[np.ndarray, np.ndarray]:
        votes, known = np.empty((len(ORDERS), len(made.bit)), np.float32), np.zeros(len(made.bit), np.int64)
        for vote, odds, slots in zip(votes, self.odds, made.slots, strict=True):
            odds.take(2 * slots + made.bit if self.learning else slots, out=vote, mode="clip")
            known += vote != 0
        return votes, known

    def _mixed(self, votes: np.ndarray, known: np.ndarray) -> np.ndarray:
        mixed = np.zeros(len(known))
        for weights, vote in zip(self.weights.T, votes, strict=True):
            mixed += np.ascontiguousarray(weights).take(known) * vote
        return np.clip(mixed, -12, 12)

    def _refined(self, mixed: np.ndarray, node: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        plain = 1 / (1 + np.exp(-mixed))
        cell = node * STEPS + np.clip(np.rint(2 * mixed) + STEPS // 2, 0, STEPS - 1).astype(np.int64)
        if self.followed is None:
            return plain, cell
        zeros, ones = self.followed[0].take(cell), self.followed[1].take(cell)
        # The table's say grows with what it has seen.
        return (ones + 8 * plain) / (zeros + ones + 8), cell

    def learn(self, words: list[bytes], chunk: int = 200, rate: float = 1.0, passes: int = 5) -> None:
        """Learns weights, chunk by chunk. The decisions of a word take a hundred
        times its memory, so each pass makes those of one chunk at a time."""
        for number in range(passes):
            for at in range(0, len(words), chunk):
                made = decisions(words[at : at + chunk])
                votes, known = self._votes(made)
                mixed = self._mixed(votes, known)
                error = made.bit - 1 / (1 + np.exp(-mixed))
                seen = np.maximum(np.bincount(known, minlength=len(self.weights)), 50)
                for k, vote in enumerate(votes):
                    self.weights[:, k] += rate / (1 + number) * np.bincount(known, error * vote, len(self.weights)) / seen

    def add_followed(self, followed: np.ndarray, made: Decisions) -> None:
        """Adds to a last table what followed each mixed prediction."""
        votes, known = self._votes(made)
        _, cell = self._refined(self._mixed(votes, known), made.node)
        for value in (0, 1):
            followed[value] += np.bincount(cell[made.bit == value], minlength=followed.shape[1])

    def log_probability(self, words: list[bytes]) -> np.ndarray:
        """The natural logarithm of each word's probability."""
        if not words:
            return np.zeros(0)
        made = decisions(words)
        votes, known = self._votes(made)
        chance, _ = self._refined(self._mixed(votes, known), made.node)
        return np.bincount(made.word, np.log(np.where(made.bit == 1, chance, 1 - chance)), made.words)
