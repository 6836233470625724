"""Exact search for the highest inner products, with cheap bounds first.

A vector is cut into segments, and each segment is summed up by its mean and
its deviation. The distance of two vectors is at least that of their summaries,
which bounds the inner product from above. Vectors whose bound under a few long
segments cannot reach a query's best scores are left out first, then those that
fail under more, shorter segments. Only the survivors are compared in full, so
the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orbitflow.llm.common import sorted_groups
from orbitflow.llm.vectors import matrix, one_row_each, usable

SEGMENTS = (4, 16)
# Vectors and queries that meet in one task at a time.
BLOCK = 4096
# Queries that are compared with all vectors of a block at once.
TOGETHER = 64

RESULT = "query_id long, vec_id long, score long"


def summaries(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Segment means and deviations, scaled so that the inner product of two
    summaries is the largest that the vectors themselves can have."""
    parts = np.array_split(vectors, min(segments, vectors.shape[1]), axis=1)
    means = [p.mean(axis=1) for p in parts]
    spread = [np.sqrt(((p - m[:, None]) ** 2).sum(axis=1)) for p, m in zip(parts, means, strict=True)]
    return np.stack([m * np.sqrt(p.shape[1]) for p, m in zip(parts, means, strict=True)] + spread, axis=1)


def best_matches(
    queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query the ids and scores of its ``k`` highest inner products
    with other vectors, ties to smaller ids. All values are whole numbers."""
    levels = [(summaries(queries, s), summaries(vectors, s)) for s in SEGMENTS]
    # Doubles multiply much faster, and hold sums of whole numbers exactly up to 2 ** 53.
    largest = np.abs(queries).max() * np.abs(vectors).max() * vectors.shape[1]
    kind = float if largest < 2**53 else np.int64
    whole, asked = vectors.astype(kind, copy=False), queries.astype(kind, copy=False)
    for at in range(0, len(queries), TOGETHER):
        some = slice(at, at + TOGETHER)
        left, possible = np.arange(len(ids)), ids != query_ids[some, None]
        if len(ids) > k:
            bound = levels[0][0][some] @ levels[0][1].T
            slack = 1e-9 * (1 + np.abs(bound).max(axis=1))
            bound[~possible] = -np.inf
            # The scores of the k most promising vectors are a floor for the rest.
            first = np.argpartition(-bound, k - 1)[:, :k]
            floor = np.einsum("qd,qkd->qk", asked[some], whole[first]).min(axis=1)
            enough = (floor - slack)[:, None]
            possible &= bound >= enough
            for of_queries, of_vectors in levels[1:]:
                left, possible = _needed(left, possible)
                possible &= of_queries[some] @ of_vectors[left].T >= enough
            left, possible = _needed(left, possible)
        for scores, may in zip(asked[some] @ whole[left].T, possible, strict=True):
            found, scores = ids[left[may]], scores[may].astype(np.int64)
            if len(found) > k:
                best = scores >= np.partition(scores, -k)[-k]
                found, scores = found[best], scores[best]
            order = np.lexsort((found, -scores))[:k]
            yield found[order], scores[order]


def _needed(left: np.ndarray, possible: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Only the vectors that are still possible for one of the queries."""
    needed = possible.any(axis=0)
    return left[needed], possible[:, needed]


def top_scores(vectors: DataFrame, is_query: Column, k: int = 5, scale: float = 256.0) -> DataFrame:
    """The ``k`` vectors with the highest scores for each query: ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``.

    ``vectors`` has ``vec_id`` and ``embedding``; rows for which ``is_query``
    holds are the queries. Components x count as floor(scale * x), and a score
    is the inner product. Vectors that are null or empty, or hold null or
    non-finite components, take no part. Rows that repeat a vec_id count once.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    valid = vectors.where(usable("embedding") & F.col("vec_id").isNotNull())
    table = one_row_each(valid.select("vec_id", whole.alias("values"), is_query.alias("asks")), "values", "asks")
    n, asking = table.agg(F.count("*"), F.count_if("asks")).first()
    across, down = max(1, -(-n // BLOCK)), max(1, -(-asking // BLOCK))
    place = lambda parts, seed: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    # Every block of queries meets every block of vectors once.
    met = table.select("vec_id", "values", F.lit(False).alias("asks"), place(across, 1).alias("x"), every(down).alias("y")).unionByName(
        table.where("asks").select("vec_id", "values", "asks", every(across).alias("x"), place(down, 2).alias("y"))
    )
    unit = (F.col("x").cast("long") * down + F.col("y")).alias("unit")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, "unit"):
            asks = group.column("asks").to_numpy()
            ids, values = group.column("vec_id").to_numpy(), matrix(group.column("values"))
            if asks.any() and not asks.all():
                found = list(best_matches(values[asks], ids[asks], values[~asks], ids[~asks], k))
                columns = np.repeat(ids[asks], [len(f[0]) for f in found]), *map(np.concatenate, zip(*found, strict=True))
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    dealt = met.select(unit, "vec_id", "values", "asks").repartition("unit").sortWithinPartitions("unit")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = dealt.mapInArrow(search, RESULT).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
