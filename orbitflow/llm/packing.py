"""Packs documents into fixed-length token sequences by length patterns.

Only the histogram of piece lengths is needed to plan a packing, and it has at
most ``length`` entries however large the corpus is. The plan enumerates
patterns of a few lengths that fill a sequence, fits how often to use each one
by non-negative least squares, rounds down, and packs what remains by best fit.
Spark then numbers the pieces of each length and looks every piece's place up.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orbitflow.llm.common import small_batches, stored
from orbitflow.llm.tokens import encoder, read_definition

# Lengths are grouped into this many classes for the fit.
CLASSES = 128
# Pieces in these lowest classes fill gaps instead of taking part in patterns.
FILLERS = 8
SALTS = 64

PIECES = "doc_id long, piece int, start long, length int, ids_crc32 long"


def cut_documents(docs: DataFrame, tokenizer: str, length: int = 4096, end_id: int = 1, keep_ids: bool = False) -> DataFrame:
    """One row per piece of at most ``length`` tokens: ``doc_id``, ``piece``,
    ``start``, ``length``, ``ids_crc32`` and, if asked for, ``ids``.

    Each document is its ids and ``end_id``, so a null or empty text is one
    token long. Only documents longer than ``length`` are cut.
    """
    definition = read_definition(tokenizer)
    end = np.array([end_id], "<u4").tobytes()
    schema = PIECES + (", ids array<int>" if keep_ids else "")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition).encode
        for batch in small_batches(batches):
            rows: list[tuple] = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()), strict=True):
                data = encode(text.as_py()) + end
                for number, at in enumerate(range(0, len(data), 4 * length)):
                    part = data[at : at + 4 * length]
                    rows.append((doc_id, number, at // 4, len(part) // 4, zlib.crc32(part), part))
            columns = list(zip(*rows, strict=True))
            arrays = [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64()), strict=False)]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if keep_ids:
                offsets = np.concatenate([[0], np.cumsum(columns[3])]).astype(np.int32)
                arrays.append(pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(columns[5]), "<i4")))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(arrays, names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema)


def non_negative_fit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The x >= 0 that minimises |ax - b|, by the active-set method."""
    x, used = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    slack = 1e-9 * max(1.0, float(np.abs(a.T @ b).max(initial=0)))
    for _ in range(3 * a.shape[0]):
        gradient = a.T @ (b - a @ x)
        gradient[used] = -np.inf
        if gradient.max(initial=-np.inf) <= slack:
            break
        used[int(gradient.argmax())] = True
        while True:
            trial = np.zeros_like(x)
            trial[used] = np.linalg.lstsq(a[:, used], b, rcond=None)[0]
            bad = used & (trial <= 0)
            if not bad.any():
                break
            step = (x[bad] / np.maximum(x[bad] - trial[bad], 1e-300)).min()
            x += step * (trial - x)
            used &= x > 1e-12
            x[~used] = 0
        x = trial
    return x


def length_patterns(classes: list[int], total: int) -> list[tuple[int, ...]]:
    """One to three of ``classes``, largest first, that add up to ``total``.
    Patterns that leave room aren't offered, or the fit would use them."""
    known, found = set(classes), {(total,)} & {(c,) for c in classes}
    for a in known:
        found |= {(a, total - a)} if total - a in known and a >= total - a else set()
        found |= {(a, b, total - a - b) for b in known if total - a - b in known and a >= b >= total - a - b}
    return sorted(found, reverse=True)


class Plan:
    """Where the pieces of each length go: runs of pieces numbered alike from
    ``first`` share an offset and take consecutive sequences."""

    def __init__(self) -> None:
        self.runs: list[tuple[int, int, int, int]] = []  # length, first, sequence, offset
        self.taken: dict[int, int] = {}
        self.open: list[tuple[int, int, int]] = []  # room, sequence, how many
        self.sequences = 0

    def put(self, length: int, sequence: int, count: int, offset: int) -> None:
        first = self.taken.get(length, 0)
        self.runs.append((length, first, sequence, offset))
        self.taken[length] = first + count


def plan_packing(histogram: dict[int, int], length: int = 4096) -> Plan:
    """Plans a packing of ``histogram[n]`` pieces of each length ``n``."""
    plan, left = Plan(), dict(histogram)
    grain = -(-length // CLASSES)
    by_class: dict[int, list[int]] = {}
    for n in sorted(left, reverse=True):
        by_class.setdefault(-(-n // grain), []).append(n)
    classes = [c for c in by_class if c > FILLERS]
    patterns = length_patterns(classes, length // grain)
    if patterns:
        place = {c: i for i, c in enumerate(classes)}
        a = np.zeros((len(classes), len(patterns)))
        for j, pattern in enumerate(patterns):
            for c in pattern:
                a[place[c], j] += 1
        wanted = np.array([float(sum(left[n] for n in by_class[c])) for c in classes])
        for pattern, times in zip(patterns, np.floor(non_negative_fit(a, wanted) + 1e-6).astype(int), strict=True):
            _repeat(plan, left, [by_class[c] for c in pattern], int(times), length)
    _best_fit(plan, left, length)
    return plan


def _repeat(plan: Plan, left: dict[int, int], slots: list[list[int]], times: int, length: int) -> None:
    """Uses a pattern ``times`` times, in runs of equal exact lengths."""
    while times > 0:
        chosen: list[int] = []
        for lengths in slots:
            usable = (n for n in lengths if left[n] > chosen.count(n))
            n = next(usable, None)
            if n is None:
                return
            chosen.append(n)
        run = min(times, *(left[n] // chosen.count(n) for n in chosen))
        offset = 0
        for n in chosen:
            plan.put(n, plan.sequences, run, offset)
            left[n] -= run
            offset += n
        insort(plan.open, (length - offset, plan.sequences, run))
        plan.sequences += run
        times -= run


def _best_fit(plan: Plan, left: dict[int, int], length: int) -> None:
    """Packs the remaining pieces, longest first, each into the fullest
    sequence with room; equal sequences are treated together."""
    for n in sorted(left, reverse=True):
        while left[n]:
            at = bisect_left(plan.open, (n,))
            if at == len(plan.open):
                fits = length // n
                insort(plan.open, (length, plan.sequences, max(1, -(-left[n] // fits))))
                plan.sequences += plan.open[-1][2]
                at = len(plan.open) - 1
            room, sequence, count = plan.open.pop(at)
            each = min(room // n, left[n])  # pieces for each of these sequences
            full = min(count, left[n] // each)
            for k in range(each):
                plan.put(n, sequence, full, length - room + k * n)
            left[n] -= each * full
            if room - each * n:
                insort(plan.open, (room - each * n, sequence, full))
            if count > full:
                insort(plan.open, (room, sequence + full, count - full))


def pack(pieces: DataFrame, length: int = 4096) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces of at most ``length``
    tokens, which must come from a stored table.

    Pieces of one length are interchangeable. They are numbered within hashed
    parts of their length, so that a very common length is spread over tasks.
    Repeated rows each get a place of their own.
    """
    salted = pieces.withColumn("salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(SALTS)).cast("int"))
    counts = stored(salted.groupBy("length", "salt").agg(F.count("*").alias("n")), "lengths")
    histogram = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = plan_packing(histogram, length)
    before = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("length", "salt", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    order = Window.partitionBy("length", "salt").orderBy("doc_id", "piece")
    numbered = salted.withColumn("number", F.row_number().over(order) - 1).join(bases, ["length", "salt"])
    runs = np.array(sorted(plan.runs), np.int64).reshape(-1, 4)
    # One number for a length and a place in it: places stay below 2^48.
    keys = (runs[:, 0] << 48) + runs[:, 1]
    names = pieces.columns
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("length").to_numpy().astype(np.int64)
            number = batch.column("number").to_numpy()
            run = runs[np.searchsorted(keys, (sizes << 48) + number, "right") - 1] if len(runs) else runs
            kept = [batch.column(c) for c in names]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(run[:, 2] + number - run[:, 1]), pa.array(run[:, 3])],
                [*names, "sequence_id", "offset"],
            )

    return numbered.select(*names, (F.col("base") + F.col("number")).alias("number")).mapInArrow(
        place, f"{schema}, sequence_id long, offset long"
    )


def pack_documents(
    docs: DataFrame, tokenizer: str, length: int = 4096, end_id: int = 1, keep_ids: bool = False
) -> DataFrame:
    """Cuts and packs whole documents: one row per piece with its place.

    Columns: those of ``cut_documents``, ``sequence_id`` and ``offset``.
    An empty table gives an empty table; other input columns are not read.
    """
    return pack(stored(cut_documents(docs, tokenizer, length, end_id, keep_ids), "pieces"), length)
