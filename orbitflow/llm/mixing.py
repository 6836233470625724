"""Mixes the sources of a corpus to target weights by Poisson replication.

Each document is repeated as often as a Poisson draw says, whose mean is the
repetition rate its source needs. The draw inverts the distribution at a
uniform number hashed from the document's key, source and text and a seed, so a
retried task or a second run draws the same. Everything runs as column expressions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orbitflow.llm.common import spare_name, stored

# A draw with a larger mean is the sum of several draws, each with a mean of at
# most this, because exp(-mean) would underflow.
LARGEST_MEAN = 32.0


def repetition_rates(
    docs: DataFrame, weights: Mapping[str, float] | None = None, temperature: float = 0.5, source: str = "source"
) -> DataFrame:
    """Per source: its text bytes, target weight and mean repetition rate.

    ``weights`` gives the share of text each source is to have; a source it
    leaves out gets none. Without it a source's weight is its share of the text
    to the power ``temperature``, which lifts small sources. The mix is as
    large as the input. Null is a source of its own (``weights[None]``).
    """
    sizes = docs.groupBy(F.col(source).alias("source")).agg(
        F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("double").alias("bytes")
    )
    if weights is None:
        raw = F.pow("bytes", F.lit(float(temperature)))
    else:
        raw = F.lit(0.0)
        for name, weight in weights.items():
            raw = F.when(F.col("source").eqNullSafe(F.lit(name)), F.lit(float(weight))).otherwise(raw)
    sizes = sizes.withColumn("raw", raw)
    total = sizes.agg(F.sum("bytes").alias("all_bytes"), F.sum("raw").alias("all_raw")).first()
    weight = F.col("raw") / F.lit(float(total.all_raw or 1.0))
    return sizes.select(
        "source", "bytes", weight.alias("weight"), (weight * F.lit(float(total.all_bytes or 0.0)) / F.col("bytes")).alias("rate")
    )


def _cumulative(mean: Column) -> Column:
    """P(X <= 0), P(X <= 1), ... of a Poisson variable, far into its tail."""
    start = F.struct(F.exp(-mean).alias("p"), F.array(F.exp(-mean)).alias("sums"))
    longest = F.ceil(mean + 12 * F.sqrt(mean) + 20).cast("int")

    def add(state: Column, k: Column) -> Column:
        p = state["p"] * mean / k
        return F.struct(p.alias("p"), F.concat(state["sums"], F.array(F.element_at(state["sums"], -1) + p)).alias("sums"))

    return F.aggregate(F.sequence(F.lit(1), longest), start, add, lambda state: state["sums"])


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    temperature: float = 0.5,
    seed: int = 17,
    key: Sequence[str] = ("doc_id",),
    source: str = "source",
    copy: str | None = "copy",
) -> DataFrame:
    """Repeats documents so that sources reach their target weights, and
    shuffles the result over all partitions.

    Returns the columns of ``docs`` and ``copy``, the number of the repetition
    from 1 (``copy=None`` leaves it out; an input column of that name is
    replaced). Rows that agree in ``key``, source and text draw the same count;
    a null or shared key alone ties no rows together. A null or empty text
    counts one byte. An empty table gives an empty table.
    """
    rates = repetition_rates(docs, weights, temperature, source)
    draws = F.greatest(F.ceil(F.col("rate") / LARGEST_MEAN), F.lit(1)).cast("int")
    rates = stored(
        rates.select("source", draws.alias("draws"), _cumulative(F.col("rate") / draws).alias("sums")), "rates"
    )
    columns = [c for c in docs.columns if copy is None or c.lower() != copy.lower()]
    number, place = (spare_name(columns, n) for n in (copy or "copy", "place"))
    row = spare_name(docs.columns, "row_hash")
    names = {c: spare_name(docs.columns, f"rate_{c}") for c in rates.columns}
    for old, new in names.items():
        rates = rates.withColumnRenamed(old, new)
    # Hashed one by one: a hash of several columns skips nulls.
    parts = [F.xxhash64(F.col(f"`{c}`")) for c in (*key, source, "text")]

    def draw(k: Column) -> Column:
        uniform = F.shiftrightunsigned(F.xxhash64(F.col(row), F.lit(seed), k), 11) / F.lit(float(1 << 53))
        return F.size(F.filter(F.col(names["sums"]), lambda p: p <= uniform))

    times = F.aggregate(F.sequence(F.lit(1), F.col(names["draws"])), F.lit(0), lambda n, k: n + draw(k))
    kept = [F.col(f"`{c}`") for c in columns]
    repeated = (
        docs.withColumn(row, F.xxhash64(*parts))
        .join(rates, F.col(f"`{source}`").eqNullSafe(F.col(names["source"])))
        .withColumn(names["draws"], times)
        .where(F.col(names["draws"]) > 0)
        .select(*kept, row, F.explode(F.sequence(F.lit(1), F.col(names["draws"]))).alias(number))
        .withColumn(place, F.xxhash64(F.col(row), F.lit(seed + 1), F.col(number)))
        .drop(row)
    )
    shuffled = repeated.repartition(F.col(place)).sortWithinPartitions(place).drop(place)
    return shuffled if copy is not None else shuffled.drop(number)
