"""Repairs the order of roles in conversations with the fewest, cheapest edits.

A good conversation has an optional system turn, then user and assistant turns
in alternation. A repair keeps turns, gives them another role, deletes them or
inserts empty ones. It is found as a lightest derivation: an item says that the
first ``at`` turns are dealt with and which role came last, and each edit deduces
an item from another. An item's weight is (cost, audit), where the audit lists
the edits' initials. An edit adds to the cost and appends to the audit, so it never
makes a weight less, nor does it change the order of two weights of one item. So
items can be taken from an agenda lightest first, and the first weight with which
one is taken is its best (Knuth's generalisation of Dijkstra's algorithm).

A long conversation is cut into pieces of bounded size. Each piece is solved from
every role that may come before it, in parallel, and the pieces' answers are
joined in order. Insertions stand before a turn or at the very end, so audits over
the same turns never begin one another, and the lightest ways through the pieces
make the lightest way through the whole.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from itertools import chain, count, groupby, islice
from typing import Any

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from orbitflow.llm.common import small_batches, stored

# What may follow each state: the initial of the last role kept, or none yet.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
COMPLETE = ("", "a")
NAMES = {"u": "user", "a": "assistant"}
RELABEL, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
PIECE_TURNS = 256
LEGAL_PAIRS = ("su", "ua", "au")
COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


@dataclass
class Turn:
    number: int | None
    role: str
    text: str
    fault: str | None


def lightest(turns: list[Turn], before: str, last: bool = False) -> dict[str, tuple[int, str]]:
    """The lightest repair of ``turns`` for each role it can end with, when
    ``before`` came before them. Only after the last turn of a conversation
    may it end with insertions, and must it be complete."""
    agenda, done, ends = [(0, "", 0, before)], set(), {}
    while agenda:
        cost, audit, at, state = heapq.heappop(agenda)
        if (at, state) in done:
            continue
        done.add((at, state))
        if at == len(turns) and (not last or state in COMPLETE):
            ends[state] = cost, audit
            if last:
                break
        wanted = NEXT[state][-1]
        if at < len(turns):
            turn = turns[at]
            if turn.fault not in ("blank", "duplicate"):
                more = cost + TRUNCATED * (turn.fault == "truncated")
                if turn.role[:1] and turn.role[:1] in NEXT[state]:
                    heapq.heappush(agenda, (more, audit + "K", at + 1, turn.role[0]))
                heapq.heappush(agenda, (more + RELABEL, audit + "R", at + 1, wanted))
            heapq.heappush(agenda, (cost + DELETE, audit + "D", at + 1, state))
        if at < len(turns) or last:
            heapq.heappush(agenda, (cost + INSERT, audit + "I", at, wanted))
    return ends


def repaired(turns: list[Turn], before: str, audit: str) -> Iterator[tuple[str, str]]:
    """The ``(role, text)`` of the turns that the edits of ``audit`` leave."""
    state, rest = before, iter(turns)
    for edit in audit:
        turn = None if edit == "I" else next(rest)
        if edit == "D":
            continue
        role = turn.role if edit == "K" else NAMES[NEXT[state][-1]]
        state = role[0]
        yield role, turn.text if turn else ""


@dataclass
class Piece:
    """Some successive turns and the lightest ways through them."""

    turns: list[Turn]
    ways: dict[str, dict[str, tuple[int, str]]]


@dataclass
class Way:
    """The lightest repair so far that ends with a role. ``rank`` orders the
    audits of all ways; the audit itself is kept as a chain of pieces."""

    cost: int = 0
    rank: int = 0
    audit: tuple | None = None
    text: Any = field(default_factory=hashlib.sha256)
    empty: bool = True


class Repair:
    """Joins the pieces of one conversation, given in order."""

    def __init__(self) -> None:
        self.ways = {"": Way()}
        self.counts = dict.fromkeys(COUNTS, 0)
        self.first: int | None = None
        self.newest: int | None = None
        self.distinct = 0
        self.role: str | None = None

    def add(self, piece: Piece, last: bool = False) -> None:
        for turn in piece.turns:
            if turn.number is not None and turn.number != self.newest:
                self.first = turn.number if self.first is None else self.first
                self.newest, self.distinct = turn.number, self.distinct + 1
            if turn.fault:
                self.counts[turn.fault] += 1
            if self.role is not None:
                self.counts["illegal"] += self.role + turn.role[:1] not in LEGAL_PAIRS
            self.role = turn.role[:1]
        best: dict[str, tuple] = {}
        for before, way in self.ways.items():
            ways = piece.ways.get(before) or lightest(piece.turns, before, last)
            for end, (cost, audit) in ways.items():
                found = way.cost + cost, way.rank, audit, before
                best[end] = min(found, best.get(end, found))
        order = {key: rank for rank, key in enumerate(sorted({found[1:3] for found in best.values()}))}
        self.ways = {end: self._extended(piece, found, order[found[1:3]]) for end, found in best.items()}

    def _extended(self, piece: Piece, found: tuple, rank: int) -> Way:
        cost, _, audit, before = found
        way = self.ways[before]
        text, empty = way.text.copy(), way.empty
        for role, words in repaired(piece.turns, before, audit):
            text.update(f"{'' if empty else chr(10)}{role}:{words}".encode())
            empty = False
        return Way(cost, rank, (way.audit, audit), text, empty)

    def result(self) -> tuple:
        """The row of the conversation: counts, audit and digest."""
        self.add(Piece([], {}), last=True)
        way = min(self.ways.values(), key=lambda w: (w.cost, w.rank))
        parts, audit = [], way.audit
        while audit:
            audit, part = audit
            parts.append(part)
        if self.first is not None:
            self.counts["gaps"] = self.newest - self.first + 1 - self.distinct
        self.counts["cost"] = way.cost
        return *self.counts.values(), "".join(reversed(parts)), way.text.hexdigest()


def _pieces(rows: Iterable[tuple]) -> Iterator[list[Turn]]:
    """Cuts one conversation's rows into pieces and tells each turn's fault."""
    turns, previous = [], None
    for number, role, text, repeats in rows:
        if role is None:  # stands for a conversation without turns
            continue
        same = (number, role, text)
        bare = text.strip(" \t\n\r\x0b\x0c")
        fault = None
        if not bare:
            fault = "blank"
        elif repeats or same == previous:
            fault = "duplicate"
        elif bare[-1] not in ".!?":
            fault = "truncated"
        previous = same
        turns.append(Turn(number, role, text, fault))
        if len(turns) == PIECE_TURNS:
            yield turns
            turns = []
    if turns:
        yield turns


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Repairs the conversations of ``turns (conv_id, turn, role, text)``.

    A turn's first fault counts: blank, a duplicate of an earlier role and text, or
    truncated, that is without a full stop, question or exclamation mark at its
    end. Blank and duplicate turns must go; keeping a truncated one costs 3 more. A
    new role costs 3, a deletion 4 and an insertion 3.

    Returns per conversation ``conv_id``; ``gaps`` in the numbers of its turns; the
    number of ``blank``, ``duplicate`` and ``truncated`` turns; ``illegal``, the
    neighbours whose roles may not follow each other; the repair's ``cost``;
    ``audit``, the initials of its edits (Keep, Rerole, Delete, Insert), the first in
    ASCII order among the cheapest; and ``repaired_sha256`` of the repaired
    ``role:text`` lines.

    Turns are taken by number, nulls first, then role and text. A null role or text
    counts as one space; other columns are ignored. ``conversations (conv_id)`` may
    name conversations that have no turns: they get zeros, an empty audit and the
    digest of nothing.
    """
    blank = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c)
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), blank("role"), blank("text"))
    # A turn repeats an earlier one if that has a lower number; repeats under one
    # number lie next to each other and are told where they are read.
    same = ["conv_id", "role", F.md5(F.col("text").cast("binary")).alias("digest")]
    number = F.struct("turn")  # nulls are the least
    repeats = (
        rows.groupBy(*same)
        .agg(F.min(number).alias("first"), F.max(number).alias("newest"))
        .where("first <> newest")
        .select(F.col("conv_id").alias("_conv"), F.col("role").alias("_role"), "digest", "first")
    )
    on = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("role") == F.col("_role"))
    on &= F.md5(F.col("text").cast("binary")) == F.col("digest")
    marked = rows.join(repeats, on, "left").select(
        "conv_id", "turn", "role", "text", F.coalesce(number > F.col("first"), F.lit(False)).alias("repeats")
    )
    if conversations is not None:
        none = F.lit(None)
        marked = marked.unionByName(
            conversations.select("conv_id").distinct().select(
                "conv_id", none.cast("long").alias("turn"), none.cast("string").alias("role"),
                none.cast("string").alias("text"), F.lit(False).alias("repeats"),
            )
        )
    # Ranges split a conversation of any length; the start of a text is enough to
    # place it, so that the bounds stay small.
    ordered = marked.repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 40)).sortWithinPartitions(
        "conv_id", "turn", "role", "text"
    )
    conv_id = StructField("conv_id", turns.schema["conv_id"].dataType)
    result = StructType(
        [conv_id, *[StructField(c, LongType()) for c in COUNTS], StructField("audit", StringType()), StructField("repaired_sha256", StringType())]
    )
    handed_on = StructType([*result, StructField("place", LongType()), StructField("piece", BinaryType())])
    found = stored(ordered.mapInArrow(_in_rows(_solve, handed_on), handed_on), "repairs")
    long = found.where("piece IS NOT NULL").select("conv_id", "place", "piece")
    joined = long.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(_in_rows(_join, result), result)
    return found.where("piece IS NULL").select(*result.names).unionByName(joined)


def _in_rows(work: Callable[[Iterator[tuple]], Iterator[tuple]], schema: StructType) -> Callable:
    """Lets ``work`` take and give single rows."""
    types = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in small_batches(batches) for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        made = work(rows)
        while some := list(islice(made, 1000)):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some, strict=True), types.types, strict=True)], schema=types)

    return run


def _solve(rows: Iterator[tuple]) -> Iterator[tuple]:
    """The result of every conversation that is short and lies in this task alone.
    The first and the last one may go on in another task: they are handed on in
    pieces, and so are long ones."""
    places = count(TaskContext.get().partitionId() << 40)
    none = (None,) * (len(COUNTS) + 2)

    def hand_on(conv_id: Any, turns: list[Turn]) -> tuple:
        piece = Piece(turns, {before: lightest(turns, before) for before in NEXT})
        return conv_id, *none, next(places), pickle.dumps(piece)

    held, first = None, True
    for conv_id, own in groupby(rows, key=lambda row: row[0]):
        if held:
            repair = Repair()
            repair.add(Piece(held[1], {}))
            yield held[0], *repair.result(), None, None
            held = None
        pieces = _pieces(row[1:] for row in own)
        turns, more = next(pieces, []), next(pieces, None)
        if first or more:
            yield hand_on(conv_id, turns)
            for piece in chain([more] if more else [], pieces):
                yield hand_on(conv_id, piece)
        else:
            held = conv_id, turns
        first = False
    if held:
        yield hand_on(*held)


def _join(rows: Iterator[tuple]) -> Iterator[tuple]:
    """The result of conversations whose pieces come in order."""
    for conv_id, pieces in groupby(rows, key=lambda row: row[0]):
        repair = Repair()
        for _, _, piece in pieces:
            repair.add(pickle.loads(piece))
        yield conv_id, *repair.result()
