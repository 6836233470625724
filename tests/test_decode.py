"""Word decoding: golden words, random words against Python's struct, and
malformed messages."""

from __future__ import annotations

import struct

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orbitflow.functions.layout import HIT_FIELDS
from orbitflow.functions.words import hit_columns, pack_word
from orbitflow.operators.decode import message_words, payload_status, unpack_hits
from orbitflow.operators.trigger import trigger_hits
from orbitflow.sources.run_files import file_records, partial_files

# Bytes in wire order and the decoded word and fields.
GOLDEN = [
    ("0000000000000000", 0, (0, 0, 1, 0, 0, -1)),
    ("FFFFFFFFFFFFFFFF", -1, (3, 15, 512, 4294967295, 4095, 30)),
    ("0000000000000080", -9223372036854775808, (2, 0, 1, 0, 0, -1)),
    ("FFFFFFFFFFFFFF7F", 9223372036854775807, (1, 15, 512, 4294967295, 4095, 30)),
    ("0807060504030201", 72623859790382856, (0, 0, 130, 25297539, 56, 7)),
    ("860C204E00001441", 4689373113310252166, (1, 0, 139, 10000, 100, 5)),
    ("7EBD01C7FFFF1585", -8856891618133688962, (2, 1, 139, 4294960000, 3563, 29)),
]


def _messages(spark, payloads):
    rows = [(0, i, p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "partition int, offset long, value binary")


def test_golden_words(spark):
    payload = bytes.fromhex("".join(h for h, _, _ in GOLDEN))
    msgs = _messages(spark, [payload])
    words = message_words(msgs, nwords=len(GOLDEN)).orderBy("word_idx").collect()
    assert [w["word"] for w in words] == [w for _, w, _ in GOLDEN]
    hits = unpack_hits(msgs, nwords=len(GOLDEN)).orderBy("word_idx").collect()
    assert [tuple(h[f] for f in HIT_FIELDS) for h in hits] == [f for _, _, f in GOLDEN]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(min_value=-(2**63), max_value=2**63 - 1), min_size=1, max_size=64))
def test_random_words_match_struct_and_round_trip(spark, words):
    payload = struct.pack(f"<{len(words)}q", *words)
    msgs = _messages(spark, [payload])
    decoded = message_words(msgs, nwords=len(words)).orderBy("word_idx")
    fields = decoded.select("word", *hit_columns("word"))
    packed = fields.select("word", pack_word({f: F.col(f) for f in HIT_FIELDS}).alias("packed")).collect()
    assert [r["word"] for r in packed] == words
    assert all(r["word"] == r["packed"] for r in packed)


def test_extra_bytes_are_ignored_and_short_or_null_give_nothing(spark):
    twenty = bytes(range(20))
    msgs = _messages(spark, [twenty, bytes(10), None])
    hits = unpack_hits(msgs, nwords=2).collect()
    assert sorted((h["offset"], h["word_idx"]) for h in hits) == [(0, 0), (0, 1)]


def test_nwords_below_one_is_rejected(spark):
    with pytest.raises(ValueError):
        unpack_hits(_messages(spark, [bytes(8)]), nwords=0)


def test_payload_status(spark):
    msgs = _messages(spark, [bytes(1024), bytes(1032), bytes(0), None])
    got = sorted((r["offset"], r["length"], r["status"]) for r in payload_status(msgs).collect())
    assert got == [(1, 1032, "long"), (2, 0, "short"), (3, None, "null")]


def test_records_of_whole_and_partial_files(spark):
    files = spark.createDataFrame(
        [("a", 3072, bytes(range(256)) * 12), ("b", 3080, bytes(3080)), ("c", 0, b"")],
        "path string, length long, content binary",
    )
    records = file_records(files).orderBy("record_index").collect()
    assert [(r["path"], r["record_index"]) for r in records] == [("a", 0), ("a", 1), ("a", 2)]
    assert records[1]["value"] == (bytes(range(256)) * 12)[1024:2048]
    assert [r["path"] for r in partial_files(files).collect()] == ["b"]


def test_filters_do_not_read_the_bytes_again(spark):
    records = spark.createDataFrame([], "partition int, offset long, value binary")
    words = message_words(records).where("word <> 0")
    triggers = trigger_hits(unpack_hits(records))
    for found in (words, triggers):
        assert found._jdf.queryExecution().optimizedPlan().toString().count("conv(") == 1
