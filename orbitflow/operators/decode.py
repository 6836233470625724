"""Decoding detector messages into words and hits.

A message is valid when its payload is non-null and holds at least
``nwords`` words; exactly the first ``nwords`` words are read and any extra
bytes are ignored. Invalid messages give no words; :func:`payload_status`
lists them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orbitflow.functions.layout import HIT_FIELDS, RECORD_BYTES, WORD_BYTES, WORDS_PER_MESSAGE
from orbitflow.functions.words import be_word, hit_columns, reverse_bytes

MESSAGE_KEY = ("partition", "offset")


def is_valid(value: str | Column = "value", nwords: int = WORDS_PER_MESSAGE) -> Column:
    """True for a payload holding at least ``nwords`` whole words (false for null)."""
    v = F.col(value) if isinstance(value, str) else value
    return is_valid_length(F.length(v), nwords)


def is_valid_length(length: Column, nwords: int = WORDS_PER_MESSAGE) -> Column:
    """:func:`is_valid` from the payload length (null for a null payload)."""
    return F.coalesce(length >= nwords * WORD_BYTES, F.lit(False))


def payload_bytes(records: DataFrame) -> Column:
    """Payload length in bytes, null for a null payload; read from
    ``value_length`` when the records carry lengths in place of payloads."""
    return F.col("value_length") if "value_length" in records.columns else F.length("value")


def _check_nwords(nwords: int) -> None:
    if nwords < 1:
        raise ValueError("nwords must be at least 1")


def valid_messages(messages: DataFrame, nwords: int = WORDS_PER_MESSAGE) -> DataFrame:
    _check_nwords(nwords)
    return messages.where(is_valid("value", nwords))


def message_words(
    messages: DataFrame, nwords: int = WORDS_PER_MESSAGE, keep: Sequence[str] = MESSAGE_KEY
) -> DataFrame:
    """One row per word of each valid message: ``keep`` columns, word_idx, word."""
    _check_nwords(nwords)
    exploded = valid_messages(messages, nwords).select(
        *keep, F.explode(F.sequence(F.lit(0), F.lit(nwords - 1))).alias("word_idx"), "value"
    )
    # Reading the bytes is dear. Spark repeats a column's expression in the filters that
    # follow, once for each use, but never what comes out of an explode.
    read = exploded.select(*keep, "word_idx", F.explode(F.array(be_word("value", "word_idx"))).alias("_read"))
    return read.select(*keep, "word_idx", reverse_bytes(F.col("_read")).alias("word"))


def bit_fields(words: DataFrame, word: str = "word", keep: Sequence[str] | None = None) -> DataFrame:
    """Adds the six readout fields of ``word``; ``keep`` picks the other columns kept."""
    cols = [c for c in words.columns] if keep is None else list(keep)
    return words.select(*cols, *hit_columns(word))


def unpack_hits(
    messages: DataFrame, nwords: int = WORDS_PER_MESSAGE, keep: Sequence[str] = MESSAGE_KEY
) -> DataFrame:
    """The hit table: ``keep`` columns, word_idx and the six fields of every word."""
    words = message_words(messages, nwords, keep)
    return words.select(*keep, "word_idx", *hit_columns("word"))


def distinct_word_fields(words: DataFrame) -> DataFrame:
    """Each distinct word value once, with its six fields."""
    return bit_fields(words.select("word").distinct(), keep=["word"])


def payload_status(records: DataFrame, record_bytes: int = RECORD_BYTES) -> DataFrame:
    """Records whose payload is not exactly one message long.

    status is 'null', 'short' (rejected from decoding) or 'long' (decoded
    from its first ``record_bytes`` bytes).
    """
    length = payload_bytes(records).cast("long")
    status = (
        F.when(length.isNull(), F.lit("null"))
        .when(length < record_bytes, F.lit("short"))
        .when(length > record_bytes, F.lit("long"))
    )
    return records.select("partition", "offset", length.alias("length"), status.alias("status")).where(
        F.col("status").isNotNull()
    )


def rejected_records(records: DataFrame, nwords: int = WORDS_PER_MESSAGE) -> DataFrame:
    """Records that cannot be decoded (null or short payload), with their envelope."""
    return records.where(~is_valid("value", nwords))


HIT_COLUMNS = ("partition", "offset", "word_idx", *HIT_FIELDS)
