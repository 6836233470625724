"""Near-duplicate vectors through learned binary codes.

Iterative quantisation turns the main directions of a sample of vectors until
the signs of the turned components lose as little as possible; each bit is cut
at its median, so that codes are balanced. The bits form several tables of
short keys (multi-index hashing): near-duplicates differ in few bits, so they
agree on a whole key in some table. Whoever shares a key is compared by the
original vectors in double precision, so no link is wrong.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitflow.llm.common import stored
from orbitflow.llm.components import components
from orbitflow.llm.units import comparison_units, dealt_out, in_units, joining_links
from orbitflow.llm.vectors import matrix, one_row_each, usable

# The rotation is learned from about this many vectors, chosen by hash. All
# vectors are then coded and compared.
SAMPLE_VECTORS = 10_000
KEY_BITS = 16
TABLES = 12


@dataclass
class Rotation:
    """Turns vectors into ``TABLES`` keys of ``KEY_BITS`` bits."""

    directions: np.ndarray
    cuts: np.ndarray

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        wide = np.zeros((len(vectors), len(self.directions)))
        wide[:, : vectors.shape[1]] = vectors[:, : wide.shape[1]]
        bits = (unit_length(wide) @ self.directions > self.cuts).reshape(len(vectors), TABLES, KEY_BITS)
        return bits @ (1 << np.arange(KEY_BITS))


def unit_length(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length one. Scaling by the largest component first keeps the
    squares of very large or small numbers in range."""
    vectors = vectors / np.maximum(np.abs(vectors).max(axis=1, keepdims=True, initial=0), 1e-300)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)


def learn_rotation(sample: np.ndarray, seed: int = 5, passes: int = 30) -> Rotation:
    """Fits as many rotations as the keys need bits for, each from a random
    start, to the main directions of ``sample``."""
    sample = unit_length(sample)
    size, bits = sample.shape[1], TABLES * KEY_BITS
    main = np.linalg.eigh(np.cov(sample, rowvar=False, bias=True).reshape(size, size))[1][:, ::-1][:, :64]
    flat, rng, found = sample @ main, np.random.default_rng(seed), []
    while sum(f.shape[1] for f in found) < bits:
        turn = np.linalg.qr(rng.normal(size=(main.shape[1],) * 2))[0]
        for _ in range(passes):
            turned = flat @ turn
            signs = np.where(turned > np.median(turned, axis=0), 1.0, -1.0)
            left, _, right = np.linalg.svd(flat.T @ signs)
            turn = left @ right
        found.append(main @ turn)
    directions = np.hstack(found)[:, :bits]
    return Rotation(directions, np.median(sample @ directions, axis=0))


def _compare(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    """Rows (a, null, links) count links; rows (a, b, 0) join their ends."""
    for unit in in_units(batches):
        ids, copies = unit.column("first_id").to_numpy(), unit.column("copies").to_numpy()
        keys, table = np.array(unit.column("keys").to_pylist()), unit.column("table")[0].as_py()
        vectors = unit_length(matrix(unit.column("embedding")))
        rows, others = unit.sides()
        linked = vectors[rows] @ vectors[others].T >= similarity
        if rows is others:
            linked = np.triu(linked, 1)
        a, b = (side[at] for side, at in zip((rows, others), np.nonzero(linked), strict=True))
        # Vectors can share several keys. Only the first of them counts.
        new = ~(keys[a, :table] == keys[b, :table]).any(axis=1)
        a, b = a[new], b[new]
        if len(a):
            links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
            found = np.flatnonzero(links)
            ends = joining_links(a, b, len(ids))
            columns = [
                pa.array(np.concatenate([ids[found], ids[ends[:, 0]]])),
                pa.concat_arrays([pa.nulls(len(found), pa.int64()), pa.array(ids[ends[:, 1]], pa.int64())]),
                pa.array(np.concatenate([links[found], np.zeros(len(ends))]).astype(np.int64)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["a", "b", "links"])


def near_duplicate_vectors(vectors: DataFrame, similarity: float = 0.98) -> DataFrame:
    """Per vector: ``vec_id``, ``n_links`` (others with the same label and a
    cosine of at least ``similarity``), ``component_id`` (the smallest vec_id
    reachable over links, itself included) and ``kept``.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``. A vector that is
    null, empty or zero, or holds null or non-finite components, and one
    without a label, links with nothing. Rows that repeat a vec_id count once.
    """
    table = one_row_each(vectors, "embedding", "label")
    linking = table.where(usable("embedding") & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    # Equal vectors are one, with a number of copies.
    distinct = stored(linking.groupBy("label", "embedding").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies")), "distinct-vectors")
    n = max(1, distinct.count())
    chosen = F.pmod(F.xxhash64("first_id"), F.lit(1 << 30)) <= int(min(1.0, SAMPLE_VECTORS / n) * (1 << 30))
    sample = distinct.where(chosen).select("embedding").limit(2 * SAMPLE_VECTORS).toArrow()
    if not sample.num_rows:
        return table.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    rotation = learn_rotation(matrix(sample.column(0)))

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = pa.array(list(rotation.keys(matrix(batch.column(2)))), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], keys], ["first_id", "label", "keys"])

    coded = distinct.select("first_id", F.col("label").cast("string"), "embedding").mapInArrow(code, "first_id long, label string, keys array<long>")
    rows = coded.select("first_id", "keys", "label", F.posexplode("keys").alias("table", "key"))
    rows = rows.select("first_id", "keys", "table", F.xxhash64("label", "table", "key").alias("bucket"))
    # Vectors travel only with rows that have somebody to be compared with.
    units = comparison_units(stored(rows, "keys"), "bucket", "first_id").join(distinct.select("first_id", "embedding", "copies"), "first_id")
    found = stored(dealt_out(units).mapInArrow(lambda batches: _compare(batches, similarity), "a long, b long, links long"), "vector-links")
    counts = found.groupBy(F.col("a").alias("first_id")).agg(F.sum("links").alias("links"))
    groups = components(found.where("b IS NOT NULL").select("a", "b")).withColumnRenamed("node", "first_id")
    named = distinct.join(counts, "first_id", "left").join(groups, "first_id", "left")
    named = named.select(
        "label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "first_id").alias("component_id")
    )
    result = table.join(named, ["label", "embedding"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )
    return result.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
