"""Byte-level BPE: texts to token ids and back, from a file of merge ranks.

A text is split by a pattern, and each piece is merged by itself: of all
neighbouring tokens whose joined bytes are a token too, the pair with the lowest
rank becomes one token, the leftmost first, until none is left. The ranks of
all pairs lie in a segment tree, so a piece of n bytes takes about n log n
steps, however long it is. Pieces repeat, so each worker remembers their ids.
"""

from __future__ import annotations

import base64
import hashlib
import re
from array import array
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, DataType, LongType, StringType, StructField, StructType

from orbitflow.llm.common import prepared, small_batches, spare_name

# Letters and numbers that Unicode gained after version 16, the one by which
# texts are split; to the pattern they are signs. Code points and ranges.
NEWER_LETTERS = """
558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DF1 16EA0-16EB8 16EBB-16ED3 16FF2-16FF3 187F8-187FF 18CD6-18CDA
18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96
1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E
2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
NEWER_NUMBERS = "11DE0-11DE9 1246F 12475-1247F 12550-12686 16FF4-16FF6"


def _class(points: str) -> str:
    return "[" + "".join("-".join(f"\\U{int(p, 16):08X}" for p in span.split("-")) for span in points.split()) + "]"


def _pattern(letter: str, number: str, sign: str) -> regex.Pattern:
    """Splits a text into contractions, words, numbers, signs and white space."""
    return regex.compile(rf"(?V1)'s|'t|'re|'ve|'m|'ll|'d| ?{letter}+| ?{number}+| ?{sign}+|\s+(?!\S)|\s+")


NEWER = re.compile(_class(NEWER_LETTERS + NEWER_NUMBERS))
SPLIT = _pattern(r"\p{L}", r"\p{N}", r"[^\s\p{L}\p{N}]")
# The same for texts that hold newer code points; several times slower.
SPLIT_NEWER = _pattern(
    rf"[\p{{L}}--{_class(NEWER_LETTERS)}]",
    rf"[\p{{N}}--{_class(NEWER_NUMBERS)}]",
    rf"[[^\s\p{{L}}\p{{N}}]||{NEWER.pattern}]",
)
# The rank of neighbours that are no token together, above all ranks; the bits that
# hold a pair's place in the segment tree, and the nodes below each of its nodes.
NO_PAIR = 1 << 30
PLACE = 32
LAST_PLACE = (1 << PLACE) - 1
FAN = 16
# Pieces kept with their ids in each Python worker, and the longest such piece
# in bytes: about 250 MB at most. Once full, new pieces are merged each time.
CACHED_PIECES = 1_000_000
LONGEST_CACHED = 64


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Token bytes and their ids, from lines of base64 text and a number."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines()) if token}


class LowestPair:
    """A segment tree over the bytes of a piece. Leaf i stands for the pair whose
    first token starts at byte i: its rank, then i, in one number. Every node
    above is the lowest of ``FAN`` nodes below, so the root tells which pair has
    the lowest rank and where the leftmost such pair starts."""

    def __init__(self, ranks: list[int]) -> None:
        level = [rank << PLACE | i for i, rank in enumerate(ranks)]
        self.levels = [level]
        while len(level) > FAN:
            level = [min(level[i : i + FAN]) for i in range(0, len(level), FAN)]
            self.levels.append(level)
        self.top = level

    def put(self, at: int, rank: int) -> None:
        lowest = rank << PLACE | at
        for level in self.levels:
            level[at] = lowest
            if level is not self.top:
                at //= FAN
                lowest = min(level[at * FAN : at * FAN + FAN])

    def leftmost(self) -> int | None:
        """Where the leftmost of the lowest pairs starts, if there is a pair."""
        lowest = min(self.top)
        return None if lowest >= NO_PAIR << PLACE else lowest & LAST_PLACE


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The token ids of one piece."""
    if piece in ranks:
        return [ranks[piece]]
    size, rank = len(piece), ranks.get
    pairs = LowestPair([rank(piece[i : i + 2], NO_PAIR) for i in range(size - 1)] + [NO_PAIR])
    put, leftmost = pairs.put, pairs.leftmost
    # A live token starts where ``after`` is set, and ends there.
    after, before = list(range(1, size + 1)), list(range(-1, size - 1))
    while (at := leftmost()) is not None:
        gone = after[at]
        end = after[at] = after[gone]
        after[gone] = 0
        put(gone, NO_PAIR)
        if end < size:
            before[end] = at
            put(at, rank(piece[at : after[end]], NO_PAIR))
        else:
            put(at, NO_PAIR)
        left = before[at]
        if left >= 0:
            put(left, rank(piece[left:end], NO_PAIR))
    return [ranks[piece[start:end]] for start, end in enumerate(after) if end]


class BytePairs(dict):
    """Encodes and decodes with one set of ranks; maps pieces to their ids."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        super().__init__()
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}

    def __missing__(self, piece: str) -> bytes:
        data = piece.encode()
        ids = array("I", merge(data, self.ranks)).tobytes()
        if len(self) < CACHED_PIECES and len(data) <= LONGEST_CACHED:
            self[piece] = ids
        return ids

    def encode(self, text: str) -> array:
        split = SPLIT_NEWER if NEWER.search(text) else SPLIT
        return array("I", b"".join(map(self.__getitem__, split.findall(text))))

    def decode(self, ids: array) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def encode_texts(docs: DataFrame, ranks_path: str, text: str = "text") -> DataFrame:
    """Puts ``ids`` in the place of ``text``: the token ids of the whole text as
    little-endian unsigned 32-bit integers. A null text has none, like an empty one."""
    return _replaced(docs, text, ranks_path, {"ids": BinaryType()}, lambda pairs, value: (pairs.encode(value or "").tobytes(),))


def decode_ids(encoded: DataFrame, ranks_path: str, ids: str = "ids") -> DataFrame:
    """Puts ``decoded``, the bytes of the text, in the place of ``ids``."""
    return _replaced(encoded, ids, ranks_path, {"decoded": BinaryType()}, lambda pairs, value: (pairs.decode(array("I", value or b"")),))


def text_digests(docs: DataFrame, ranks_path: str, text: str = "text") -> DataFrame:
    """Encodes each whole text, decodes its ids, and puts in its place what two
    encoders can be compared by: ``n_tokens``, the SHA-256 of the decimal ids
    joined by commas (``ids_sha256``) and that of the decoded bytes
    (``decoded_sha256``)."""

    def digests(pairs: BytePairs, value: str | None) -> tuple[int, str, str]:
        ids = pairs.encode(value or "")
        listed = ",".join(map(str, ids)).encode()
        return len(ids), hashlib.sha256(listed).hexdigest(), hashlib.sha256(pairs.decode(ids)).hexdigest()

    new = {"n_tokens": LongType(), "ids_sha256": StringType(), "decoded_sha256": StringType()}
    return _replaced(docs, text, ranks_path, new, digests)


def _replaced(
    rows: DataFrame, source: str, ranks_path: str, new: dict[str, DataType], make: Callable[[BytePairs, Any], tuple]
) -> DataFrame:
    """Makes the columns ``new`` of column ``source``, row by row. A new column
    whose name is taken gets underscores after it."""
    with open(ranks_path, "rb") as file:
        data = file.read()
    key = hashlib.sha256(data).digest()
    kept = rows.drop(source)
    schema = StructType([*kept.schema.fields, *[StructField(spare_name(kept.columns, n), t) for n, t in new.items()]])

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = prepared(key, lambda: BytePairs(read_ranks(data)))
        for batch in small_batches(batches):
            made = zip(*[make(pairs, value.as_py()) for value in batch.column(batch.num_columns - 1)], strict=True)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *map(pa.array, made)], schema.names)

    return rows.select(*kept.columns, source).mapInArrow(replace, schema)
