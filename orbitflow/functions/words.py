"""Column expressions that decode little-endian readout words.

Spark cannot cast BINARY to BIGINT, so a word's eight bytes are read as a
big-endian number (``hex`` then ``conv(..., 16, -10)``, one string round
trip per word) and their order is then reversed with shifts and masks on the
long. Everything stays inside JVM expressions and whole-stage code
generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orbitflow.functions.layout import HIT_LAYOUT, WORD_BYTES, Field


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def reverse_bytes(x: Column) -> Column:
    """The long ``x`` with its eight bytes in reverse order."""
    out = None
    for k in range(WORD_BYTES):
        byte = F.shiftrightunsigned(x, 8 * k).bitwiseAND(F.lit(0xFF).cast("long"))
        term = F.shiftleft(byte, 8 * (WORD_BYTES - 1 - k))
        out = term if out is None else out.bitwiseOR(term)
    return out


def le_word(value: str | Column, index: str | Column | int) -> Column:
    """Signed 64-bit integer stored little-endian at word ``index`` of ``value``."""
    return reverse_bytes(be_word(value, index))


def be_word(value: str | Column, index: str | Column | int) -> Column:
    """The eight bytes at word ``index`` of ``value``, read big-endian."""
    return _be_word(value, F.lit(index) if isinstance(index, int) else _col(index))


def _be_word(value: str | Column, index: Column) -> Column:
    raw = F.hex(F.substring(_col(value), index * WORD_BYTES + 1, F.lit(WORD_BYTES)))
    return F.conv(raw, 16, -10).cast("long")


def le_words(value: str | Column, nwords: int) -> Column:
    """The first ``nwords`` words of ``value`` as an array, for work inside a row."""
    # Two steps, since a lambda evaluates its expressions anew wherever they occur.
    return F.transform(F.transform(F.sequence(F.lit(0), F.lit(nwords - 1)), lambda i: _be_word(value, i)), reverse_bytes)


def field(word: str | Column, spec: Field) -> Column:
    """Unsigned field ``spec`` of a word, with its offset added."""
    value = F.shiftrightunsigned(_col(word), spec.shift).bitwiseAND(F.lit(spec.mask).cast("long"))
    return value + F.lit(spec.offset).cast("long") if spec.offset else value


def hit_columns(word: str | Column) -> list[Column]:
    """The six decoded fields of ``word``, named as in the hit table."""
    return [field(word, spec).alias(spec.name) for spec in HIT_LAYOUT]


def pack_word(fields: dict[str, Column]) -> Column:
    """Inverse of :func:`hit_columns`: build the signed word from six decoded fields."""
    word = F.lit(0).cast("long")
    for spec in HIT_LAYOUT:
        raw = (fields[spec.name].cast("long") - F.lit(spec.offset).cast("long")).bitwiseAND(
            F.lit(spec.mask).cast("long")
        )
        word = word.bitwiseOR(F.shiftleft(raw, spec.shift))
    return word


def link_name(key: str | Column) -> Column:
    """Readout link name: the record key read as text, null for a null key."""
    return _col(key).cast("string")
