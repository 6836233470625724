"""Groups the spelling variants of words: slips of one letter and the usual form.

The words of a vocabulary that differ by one letter are the pairs accepted by a
composition of finite-state machines: the vocabulary's minimised acceptor, a
transducer that inserts, deletes or replaces one letter, and the acceptor again.
Up to the edit both acceptors are in the same state, so the composition is
enumerated from there, once for each state.

The vocabulary is dealt out by its first letters, that is by the state which they
lead to. Words that differ within those letters agree in all later ones, and meet
by them. Where too many words begin alike, more letters tell them apart.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orbitflow.llm.common import small_batches, stored

WORDS = re.compile("[a-zÀ-ÿ]+")
# Letters by which words are told apart at once, and the most words that one
# task composes at once. Neither changes the result.
STEP = 3
LARGEST_GROUP = 30_000
# Distinct words that a task counts before it hands them on.
COUNTED_AT_ONCE = 300_000


def count_words(docs: DataFrame, text: str = "text", least_letters: int = 7) -> DataFrame:
    """``(word, n)``: how often each word of ``least_letters`` or more occurs in
    all texts. Words are runs of Latin letters; only A to Z are lower-cased."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            long = {word: n for word, n in found.items() if len(word) >= least_letters}
            found.clear()
            return pa.RecordBatch.from_arrays([pa.array(long.keys(), pa.string()), pa.array(long.values(), pa.int64())], ["word", "n"])

        for batch in small_batches(batches):
            for value in batch.column(0).cast(pa.binary()):
                found.update(WORDS.findall((value.as_py() or b"").lower().decode()))
            if len(found) > COUNTED_AT_ONCE:
                yield counted()
        yield counted()

    return docs.select(text).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Acceptor:
    """The smallest deterministic automaton that accepts the given words."""

    def __init__(self, words: list[str]) -> None:
        self.arcs: list[dict[str, int]] = []
        self.final: list[bool] = []
        known: dict[tuple, int] = {}

        def settled(final: bool, arcs: dict[str, int]) -> int:
            """The state that accepts this; equal ones are one state."""
            key = (final, *arcs.items())
            if key not in known:
                known[key] = len(self.arcs)
                self.arcs.append(arcs)
                self.final.append(final)
            return known[key]

        # The states along the last word, which later words may still change.
        path: list[list] = [["" in words, {}]]
        last = ""
        for word in [*sorted({*words} - {""}), ""]:
            shared = next((i for i, (a, b) in enumerate(zip(last, word)) if a != b), min(len(last), len(word)))
            while len(path) > shared + 1:
                state = settled(*path.pop())
                path[-1][1][last[len(path) - 1]] = state
            path += [[False, {}] for _ in word[shared:]]
            path[-1][0] |= word != ""
            last = word
        self.start = settled(*path[0])

    def shared(self, one: int, other: int) -> Iterator[str]:
        """What is accepted from both states."""
        todo = [(one, other, "")]
        while todo:
            a, b, text = todo.pop()
            if self.final[a] and self.final[b]:
                yield text
            more = self.arcs[b]
            todo += [(state, more[letter], text + letter) for letter, state in self.arcs[a].items() if letter in more]

    def one_edit(self) -> Iterator[tuple[str, str]]:
        """The pairs of accepted words that differ by one letter, each once."""
        edits = [list(self._edits(state)) for state in range(len(self.arcs))]
        leads = []  # whether any state that can be reached has edits; arcs lead to earlier states
        for state, arcs in enumerate(self.arcs):
            leads.append(bool(edits[state]) or any(leads[to] for to in arcs.values()))
        todo = [(self.start, "")]
        while todo:
            state, text = todo.pop()
            for one, other in edits[state]:
                yield text + one, text + other
            todo += [(to, text + letter) for letter, to in self.arcs[state].items() if leads[to]]

    def _edits(self, state: int) -> Iterator[tuple[str, str]]:
        arcs = list(self.arcs[state].items())
        for i, (letter, to) in enumerate(arcs):
            for other, beside in arcs[i + 1 :]:
                for rest in self.shared(to, beside):
                    yield letter + rest, other + rest
            for rest in self.shared(to, state):
                if rest[:1] != letter:  # else the same deletion starts one letter later
                    yield letter + rest, rest


def near_words(words: DataFrame) -> DataFrame:
    """``(word, n_near, near, near_n)`` for all ``words (word, n)`` that differ from
    others by exactly one inserted, deleted or replaced letter: how many there
    are, and the most frequent of them (ties: the first in code-point order)."""
    start, open_words, groups = 0, words, []
    while True:
        # Words that first differ in the next letters agree after them, or after
        # one more in the longer word.
        ways = [_cut(start, STEP + more) for more in (0, 1)]
        cut = open_words.select(F.inline(F.array_distinct(F.array(*ways))), "n")
        groups.append(_grouped(cut).withColumn("within", F.lit(STEP)))
        # The others begin alike.
        start += STEP
        begun = open_words.where(F.length("word") >= start)
        rows = begun.select(F.inline(F.array(_cut(start, None))), "n")
        large = stored(rows.groupBy("head").count().where(F.col("count") > LARGEST_GROUP).select("head"), "large-groups")
        groups.append(_grouped(rows.join(large, "head", "left_anti")).withColumn("within", F.lit(None).cast("int")))
        if large.isEmpty():
            break
        begins = F.substring("word", 1, start)
        open_words = stored(begun.join(large, begins == F.col("head"), "left_semi"), "large-group-words")
    found = reduce(DataFrame.unionByName, groups).mapInArrow(_compose, "word string, n_near long, near string, near_n long")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select(
        "word", "n_near", "best.near", (-F.col("best.less")).alias("near_n")
    )


def _cut(start: int, letters: int | None) -> Column:
    """A word as its first ``start`` letters, the next ``letters`` and the rest."""
    size = F.length("word") if letters is None else F.lit(letters)
    return F.struct(
        F.substring("word", 1, start).alias("head"),
        F.substr("word", F.lit(start + 1), size).alias("middle"),
        F.substr("word", F.lit(start + 1) + size).alias("tail"),
    )


def _grouped(rows: DataFrame) -> DataFrame:
    """The words that share head and tail, as lists, where there are two or more."""
    lists = F.collect_list("middle").alias("middles"), F.collect_list("n").alias("counts")
    return rows.groupBy("head", "tail").agg(*lists).where(F.size("middles") > 1)


def _compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The near words that each group holds; no two words meet in two groups.
    ``within`` is where words of a group must first differ, if not anywhere."""
    for batch in small_batches(batches):
        found: list[tuple] = []
        for head, tail, middles, counts, within in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            n, near = dict(zip(middles, counts, strict=True)), defaultdict(list)
            for one, other in Acceptor(middles).one_edit():
                if within is None or one[:within] != other[:within] and min(len(one), len(other)) <= within:
                    near[one].append(other)
                    near[other].append(one)
            for middle, others in near.items():
                # Equally frequent words of a group are in the order of their middles and tail.
                best = min(others, key=lambda other: (-n[other], other + tail))
                found.append((head + middle + tail, len(others), head + best + tail, n[best]))
        columns = list(zip(*found, strict=True)) or [()] * 4
        types = (pa.string(), pa.int64(), pa.string(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["word", "n_near", "near", "near_n"])


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where ``forms (word, form)`` lead in the end. Each form is
    several times as frequent as its word, so no way is long and none a circle."""
    roots = stored(forms.withColumnRenamed("form", "root"), "roots")
    while True:
        next_roots = roots.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        moved = roots.join(next_roots, "root", "left")
        if moved.where("beyond IS NOT NULL").isEmpty():
            return roots
        roots = stored(moved.select("word", F.coalesce("beyond", "root").alias("root")), "roots")


def group_spellings(
    docs: DataFrame, text: str = "text", least_letters: int = 7, least_count: int = 2, times: int = 10
) -> DataFrame:
    """Returns, for every word of ``least_letters`` or more that occurs
    ``least_count`` times or more, ``word``; ``form``, its most frequent near word
    if that is at least ``times`` as frequent, else null (ties: the first in
    code-point order); ``root``, the last word reached by following forms; ``n``;
    ``n_near``, the number of its near words; and ``form_n``.

    Null and empty texts have no words; repeated rows count again. Other columns
    of ``docs`` are not looked at.
    """
    words = stored(count_words(docs, text, least_letters).where(F.col("n") >= least_count), "words")
    usual = F.col("near_n") >= times * F.col("n")
    found = stored(
        words.join(near_words(words), "word", "left").select(
            "word",
            F.when(usual, F.col("near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
            F.when(usual, F.col("near_n")).alias("form_n"),
        ),
        "near-words",
    )
    roots = _roots(found.where("form IS NOT NULL").select("word", "form"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
