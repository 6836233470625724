"""Toxic texts by weak supervision.

Many simple voters look at a text: a lexicon of insults, and patterns (so many
words that start alike) found to go with toxic labels. No voter is trusted by
itself. A generative model estimates from their agreement how accurate each one
is, sharing out the weight of voters that always fire together, and gives every
sample text a probability of being toxic. A linear classifier over the voters'
counts learns these probabilities and scores the whole corpus.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from orbitflow.llm.common import fold, prepared, release_prepared, schema_with, small_batches, spare_name, stored
from orbitflow.llm.quality import labelled_sample

# Common English insults.
INSULTS = (
    "bastard", "bitch", "clown", "creep", "disgusting", "dumb", "fool", "freak", "garbage", "idiot", "imbecile", "jerk",
    "loser", "lunatic", "maggot", "moron", "pathetic", "pig", "scum", "stupid", "trash", "ugly", "vermin", "worthless",
)

PREFIXES = range(4, 9)  # letters
TIMES = (1, 2, 3, 5)
TRAINING_ROWS = 20_000
MOST_PATTERNS = 5000
WORDS = re.compile(r"[\W\d_]+")


def _words(text: str | None) -> str:
    return " " + WORDS.sub(" ", (text or "").lower())


def _patterns(text: str | None) -> set[tuple[str, int]]:
    """Every (start of a word, times it occurs at least) of a text."""
    starts: Counter[str] = Counter()
    for word, n in Counter(_words(text).split()).items():
        for k in PREFIXES:
            if len(word) >= k:
                starts[word[:k]] += n
    return {(start, t) for start, n in starts.items() for t in TIMES if n >= t}


@dataclass(frozen=True)
class Pattern:
    """At least ``times`` words that begin with ``start``, and how many clean
    and toxic texts of the sample have that."""

    start: str
    times: int
    clean: int
    toxic: int


def find_patterns(sample: DataFrame, least: int = 6, precision: float = 0.8) -> list[Pattern]:
    """Patterns that at least ``least`` toxic texts of the sample have, and that
    are toxic with at least ``precision``. Of patterns whose starts begin alike
    only the best stays, as the others say the same again."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_prepared()
        found: dict[tuple[str, int], list[int]] = {}
        for batch in batches:
            for text, label in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                for pattern in _patterns(text.as_py()):
                    found.setdefault(pattern, [0, 0])[int(label)] += 1
        rows = [(start, t, *n) for (start, t), n in found.items()]
        for at in range(0, len(rows), 10_000):
            yield pa.RecordBatch.from_pylist(
                [dict(zip(("start", "times", "clean", "toxic"), row, strict=True)) for row in rows[at : at + 10_000]],
                pa.schema([("start", pa.string()), ("times", pa.int32()), ("clean", pa.int64()), ("toxic", pa.int64())]),
            )

    counts = sample.select("text", "label").mapInArrow(count, "start string, times int, clean long, toxic long")
    totals = counts.groupBy("start", "times").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    good = totals.where((F.col("toxic") >= least) & (F.col("toxic") >= precision * (F.col("toxic") + F.col("clean"))))
    best = good.orderBy(F.desc(F.col("toxic") - 4 * F.col("clean")), F.desc(F.length("start")), "times", "start")
    kept: list[Pattern] = []
    for row in best.limit(MOST_PATTERNS).collect():
        if not any(row.start.startswith(p.start) or p.start.startswith(row.start) for p in kept):
            kept.append(Pattern(**row.asDict()))
    return kept


@dataclass
class Voters:
    """The lexicon and the patterns, as one search for starts of words."""

    patterns: list[Pattern]

    def __post_init__(self) -> None:
        self.starts = [p.start for p in self.patterns]
        self.search = ahocorasick.Automaton()
        for word in INSULTS:
            self.search.add_word(f" {word} ", -1)
        for k, start in enumerate(self.starts):
            self.search.add_word(f" {start}", k)
        self.search.make_automaton()
        self.times = np.array([p.times for p in self.patterns], int)

    def votes(self, text: str | None) -> np.ndarray:
        """1.0 where a voter calls the text toxic. The lexicon is two voters:
        one insult, and three or more."""
        counts = np.zeros(len(self.starts) + 1)
        for _, k in self.search.iter(_words(text) + " "):
            counts[k] += 1
        insults = counts[-1]
        return np.concatenate([[insults >= 1, insults >= 3], counts[:-1] >= self.times]).astype(float)


def label_model(votes: np.ndarray, right: np.ndarray, wrong: np.ndarray, passes: int = 30) -> np.ndarray:
    """The probability that each row is toxic, from the voters' agreement.

    Expectation-maximisation over each voter's accuracy where it fires; silence
    is an abstention. ``right`` and ``wrong`` are what is known of each voter
    beforehand, as counts. Voters that fire together more often than the label
    explains share the weight of one.
    """
    fired, any_vote = votes.sum(axis=0), votes.any(axis=1)
    toxic = np.where(any_vote, 0.9, 0.02)
    for _ in range(passes):
        accuracy = (toxic @ votes + right) / (fired + right + wrong)
        on, off = (toxic @ votes) / (toxic.sum() + 1), ((1 - toxic) @ votes) / ((1 - toxic).sum() + 1)
        rest = votes - np.outer(toxic, on) - np.outer(1 - toxic, off)
        alike = rest.T @ rest
        scale = np.sqrt(np.maximum(np.diag(alike), 1e-9))
        alike = np.clip(alike / scale / scale[:, None], 0, 1)
        evidence = (votes / np.maximum(votes @ alike, 1)) @ np.log(accuracy / (1 - accuracy))
        toxic = np.where(any_vote, 1 / (1 + np.exp(-np.clip(evidence, -30, 30))), 0.02)
    return toxic


def fit_linear(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, passes: int = 25) -> np.ndarray:
    """Logistic regression on probabilities ``y``; the last weight is the
    intercept. Newton's method."""
    x = np.hstack([x, np.ones((len(x), 1))])
    ridge = np.diag([penalty] * (x.shape[1] - 1) + [1e-3])
    w = np.zeros(x.shape[1])
    for _ in range(passes):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


@dataclass
class ToxicityModel:
    patterns: list[Pattern]
    weights: np.ndarray


def fit_toxicity(sample: DataFrame) -> ToxicityModel:
    """Learns from ``text`` and ``label`` of a bounded sample. Labels choose
    the patterns and say how far to trust them; with none, the lexicon remains."""
    sample = stored(sample.select("text", "label"), "labelled")
    patterns = find_patterns(sample)

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        voters = Voters(patterns)
        for batch in batches:
            rows = [np.packbits(voters.votes(text.as_py()) > 0).tobytes() for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary())], ["votes"])

    packed = [r.votes for r in sample.select("text").mapInArrow(vote, "votes binary").collect()]
    width = len(patterns) + 2
    votes = np.array([np.unpackbits(np.frombuffer(p, np.uint8))[:width] for p in packed], float).reshape(-1, width)
    right = np.array([4, 4, *(p.toxic for p in patterns)], float)
    wrong = np.array([1, 1, *(p.clean for p in patterns)], float) + 0.5
    toxic = label_model(votes, right, wrong)
    return ToxicityModel(patterns, fit_linear(votes, toxic))


def with_toxicity(docs: DataFrame, model: ToxicityModel, name: str) -> DataFrame:
    """Adds the score ``name``, from 0 to 1, of each whole ``text``."""
    at, patterns, weights = docs.columns.index("text"), model.patterns, model.weights

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        voters = prepared(tuple(patterns), lambda: Voters(patterns))
        for batch in small_batches(batches):
            totals = [voters.votes(text.as_py()) @ weights[:-1] + weights[-1] for text in batch.column(at)]
            scores = pa.array(1 / (1 + np.exp(-np.array(totals, float))))
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, name])

    return docs.mapInArrow(score, schema_with(docs, name, DoubleType()))


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Per document: ``doc_id``, ``held_out`` (no label of it was learned
    from), ``score`` and ``predicted``, 1 where the score reaches ``threshold``.
    Null texts count as empty ones."""
    model = fit_toxicity(labelled_sample(docs, labels, "toxic", TRAINING_ROWS))
    scored = with_toxicity(docs.select("doc_id", "text"), model, "score")
    return scored.select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose toxicity score is below ``threshold``."""
    model = fit_toxicity(labelled_sample(docs, labels, "toxic", TRAINING_ROWS))
    name = spare_name(docs.columns, "toxicity")
    return with_toxicity(docs, model, name).where(F.col(name) < threshold).drop(name)
