"""Near-duplicate documents by SimHash, found through covering bit masks.

A document's fingerprint has a bit set where over half of its word shingles'
hashes have it set. Two fingerprints within the radius r are found without
comparing all pairs: every bit position gets a non-zero vector of r + 1 bits,
and each of the 2^(r+1) - 1 non-zero vectors v gives the mask of the positions
whose vector has an odd overlap with v. For any r positions some v is
orthogonal to all their vectors, so two fingerprints that differ only there
agree under that mask. No pair within the radius is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orbitflow.llm.common import spare_name, stored, to_join
from orbitflow.llm.components import components
from orbitflow.llm.units import comparison_units, dealt_out, in_units, joining_links

BITS = 64


def fingerprint(text: str | None, words: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included.

    A-Z count as a-z. Fewer words than a shingle has make one shingle, and a
    text without words has fingerprint zero.
    """
    found = (text or "").encode("utf-8", "replace").lower().split()
    if not found:
        return 0
    shingles = zip(*(found[k:] for k in range(words)), strict=False) if len(found) > words else [found]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(42)), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def covering_masks(radius: int) -> list[int]:
    """Bit masks under one of which any two fingerprints within ``radius`` agree."""
    vectors = [k % ((2 << radius) - 1) + 1 for k in range(BITS)]
    return [
        sum(1 << k for k, vector in enumerate(vectors) if (vector & v).bit_count() % 2)
        for v in range(1, 2 << radius)
    ]


def _digest() -> Column:
    """Tells texts apart; a null text is an empty one."""
    return F.unhex(F.md5(F.coalesce("text", F.lit(""))))


def fingerprints(docs: DataFrame, words: int = 3, digest: bool = False) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a long holding the 64 bits) of all rows,
    and on demand the ``digest`` of their texts."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(text.as_py(), words) for text in batch.column(1)], np.uint64)
            columns = [batch.column(0), pa.array(prints.view(np.int64)), *batch.columns[2:]]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "fingerprint", "digest"][: len(columns)])

    more = [_digest().alias("digest")] if digest else []
    schema = "doc_id long, fingerprint long" + (", digest binary" if digest else "")
    return docs.select(F.col("doc_id").cast("long"), "text", *more).mapInArrow(hashed, schema)


def _close_links(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links that join the close fingerprints of each unit, as few as possible."""
    for unit in in_units(batches):
        prints = unit.column("fingerprint").to_numpy().view(np.uint64)
        rows, others = unit.sides()
        near = np.bitwise_count(prints[rows][:, None] ^ prints[others]) <= radius
        a, b = np.nonzero(np.triu(near, 1) if rows is others else near)
        if len(a):
            ends = prints.view(np.int64)[joining_links(rows[a], others[b], len(prints))]
            yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])


def _fingerprint_groups(distinct: DataFrame, radius: int) -> DataFrame:
    """``distinct``, which has each ``fingerprint`` once, and ``group``, the same
    for all fingerprints reachable over steps of at most ``radius`` bits."""
    masks = F.array(*[F.lit(m - (1 << BITS) if m >> 63 else m) for m in covering_masks(radius)])
    rows = distinct.select("fingerprint", F.posexplode(masks).alias("table", "mask"))
    rows = rows.select("fingerprint", F.xxhash64("table", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias("bucket"))
    links = dealt_out(comparison_units(rows, "bucket", "fingerprint")).mapInArrow(
        lambda batches: _close_links(batches, radius), "a long, b long"
    )
    groups = to_join(components(links), distinct.count())
    return distinct.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        *distinct.columns, F.coalesce("component_id", "fingerprint").alias("group")
    )


def near_duplicates(docs: DataFrame, words: int = 3, radius: int = 3) -> DataFrame:
    """Per row: ``doc_id``, ``fingerprint`` (16 hex digits), ``component_id``
    (the smallest doc_id reachable over fingerprints that differ in at most
    ``radius`` bits, itself included) and ``kept`` (one document of each
    component). Rows with equal texts are linked, empty and null texts too.
    Repeated doc_ids keep a row each; a null doc_id is never a component's id
    unless no other is in it.
    """
    prints = stored(fingerprints(docs, words), "fingerprints")
    # Copies share a fingerprint: only distinct ones are compared.
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    count = distinct.count()
    named = _fingerprint_groups(distinct, radius)
    firsts = named.groupBy("group").agg(F.min("first_id").alias("component_id"))
    ids = stored(named.join(to_join(firsts, count), "group").select("fingerprint", "component_id"), "fingerprint-components")
    return prints.join(to_join(ids, count), "fingerprint").select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
        F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, words: int = 3, radius: int = 3) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates: that with the
    smallest doc_id, a null one last. Rows are told apart by doc_id and text, so
    different texts with one doc_id, or with none, are different documents."""
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "digest")
    prints = stored(fingerprints(docs, words, digest=True), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min(key).alias("first")), "distinct-fingerprints")
    count = distinct.count()
    named = stored(_fingerprint_groups(distinct, radius), "fingerprint-groups")
    firsts = named.groupBy("group").agg(F.min("first").alias("first"))
    firsts = stored(named.select("fingerprint", "group").join(to_join(firsts, count), "group").select("fingerprint", "first"), "first-rows")
    rows = prints.join(to_join(firsts, count), "fingerprint").groupBy("doc_id", "digest")
    rows = rows.agg(F.max(key == F.col("first")).alias("kept"), F.count("*").alias("rows")).where("NOT kept OR rows > 1")
    names = {c: spare_name(docs.columns, f"other_{c}") for c in ("doc_id", "digest")}
    other = stored(rows.withColumnsRenamed(names), "other-rows")
    other = to_join(other, other.count())
    same = F.col("doc_id").cast("long").eqNullSafe(F.col(names["doc_id"])) & (_digest() == F.col(names["digest"]))
    # Only repeated rows, rare or absent, need to be brought together.
    repeated = docs.join(other.where("kept"), same).dropDuplicates([*names.values()]).select(*[F.col(f"`{c}`") for c in docs.columns])
    return docs.join(other.select(*names.values()), same, "left_anti").unionByName(repeated)
