"""Approximate summaries for quick looks at large streams."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orbitflow.operators.occupancy import occupancy


def approx_distinct_orbits(hits: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct orbits per UTC minute of record time."""
    return hits.groupBy(F.date_trunc("minute", "timestamp").alias("minute_start")).agg(
        F.approx_count_distinct("ORBIT_CNT", rsd).cast("double").alias("distinct_orbits")
    )


def orbit_multiplicity_quantiles(
    hits: DataFrame, probabilities: Sequence[float] = (0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of hits per orbit, one row per probability."""
    per_orbit = hits.groupBy("ORBIT_CNT").agg(F.count(F.lit(1)).alias("n"))
    probs = [float(p) for p in probabilities]
    quantiles = per_orbit.agg(F.percentile_approx("n", probs, accuracy).alias("_q"))
    zipped = F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("_q").alias("n_at_p"))
    return quantiles.select(F.inline(zipped)).select(F.col("p").cast("double"), F.col("n_at_p").cast("long"))


def heavy_channels(hits: DataFrame, share: float = 0.01) -> DataFrame:
    """Board and channel pairs holding at least ``share`` of all hits.

    The pair space is bounded (16 x 512), so the counts come from a partial
    aggregation that is exact and as cheap as a sketch.
    """
    occ = occupancy(hits).withColumn("_total", F.sum("COUNT").over(Window.partitionBy()))
    return occ.where(F.col("COUNT") >= F.col("_total") * share).select(
        "FPGA", "TDC_CHANNEL", F.col("COUNT").cast("double").alias("count_est")
    )


def sampled_occupancy(messages: DataFrame, unpack, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """Occupancy estimated from a Bernoulli sample of messages, scaled by
    1/fraction; ``sampled_hits`` is the raw count behind each estimate."""
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be in (0, 1]")
    sample = messages.sample(withReplacement=False, fraction=fraction, seed=seed)
    occ = occupancy(unpack(sample))
    return occ.select(
        "FPGA",
        "TDC_CHANNEL",
        (F.col("COUNT") / F.lit(fraction)).alias("COUNT_est"),
        F.col("COUNT").alias("sampled_hits"),
    )
