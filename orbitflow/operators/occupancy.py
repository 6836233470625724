"""Occupancy and hit histograms.

Every aggregation here is combinable, so Spark counts partially inside
each task before the shuffle: a task sends at most one row per group it saw,
whatever the skew of boards, channels or links.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orbitflow.functions.layout import FPGA_VALUES, TDC_CHANNELS


def occupancy(hits: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Hits per (``by``, FPGA, TDC_CHANNEL); silent channels are absent."""
    return hits.groupBy(*by, "FPGA", "TDC_CHANNEL").agg(F.count(F.lit(1)).alias("COUNT"))


def noisy_channels(occ: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` busiest pairs ranked by COUNT desc, then FPGA, TDC_CHANNEL asc."""
    # The occupancy table is bounded by the readout range (8192 pairs), so
    # the total is taken over one window partition.
    with_total = occ.withColumn("_total", F.sum("COUNT").over(Window.partitionBy()))
    ranked = with_total.orderBy(F.col("COUNT").desc(), "FPGA", "TDC_CHANNEL").limit(top)
    order = Window.orderBy(F.col("COUNT").desc(), "FPGA", "TDC_CHANNEL")
    return ranked.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "FPGA",
        "TDC_CHANNEL",
        "COUNT",
        (F.col("COUNT") / F.col("_total")).alias("share"),
    )


def readout_range(spark: SparkSession) -> DataFrame:
    """All 16 x 512 (FPGA, TDC_CHANNEL) pairs of the readout."""
    ids = spark.range(FPGA_VALUES * TDC_CHANNELS)
    return ids.select(
        (F.col("id") / TDC_CHANNELS).cast("long").alias("FPGA"),
        (F.col("id") % TDC_CHANNELS + 1).alias("TDC_CHANNEL"),
    )


def silent_channels(spark: SparkSession, occ: DataFrame) -> DataFrame:
    """Pairs of the readout range with no hit."""
    return readout_range(spark).join(occ.select("FPGA", "TDC_CHANNEL"), ["FPGA", "TDC_CHANNEL"], "left_anti")


def head_distribution(hits: DataFrame) -> DataFrame:
    """Hits and distinct messages per HEAD value."""
    per_message = hits.groupBy("HEAD", "partition", "offset").agg(F.count(F.lit(1)).alias("_n"))
    return per_message.groupBy("HEAD").agg(F.sum("_n").alias("hits"), F.count(F.lit(1)).alias("messages"))


def bx_histogram(hits: DataFrame) -> DataFrame:
    return hits.groupBy("FPGA", "BX_COUNTER").agg(F.count(F.lit(1)).alias("hits"))


def orbit_multiplicity(hits: DataFrame) -> DataFrame:
    """How many orbits hold each number of hits n."""
    per_orbit = hits.groupBy("ORBIT_CNT").agg(F.count(F.lit(1)).alias("n"))
    return per_orbit.groupBy("n").agg(F.count(F.lit(1)).alias("orbits"))


def event_size_distribution(events: DataFrame) -> DataFrame:
    """How many triggered orbits have each number of hits."""
    return events.groupBy("hits").agg(F.count(F.lit(1)).alias("orbits"))


def link_noisy_channels(link_occ: DataFrame, factor: float = 5.0, min_hits: int = 100, reach: int = 2) -> DataFrame:
    """Per readout link, the channels that spike above their neighbours:
    more than ``factor`` times the busiest channel within ``reach`` channels
    on either side (same link and board), and at least ``min_hits`` hits.

    Channel counts fall smoothly along a board, so a hot channel stands out
    from its neighbours; a window per (link, board) holds at most 512 rows.
    """
    board = Window.partitionBy("link", "FPGA").orderBy("TDC_CHANNEL")
    below = F.max("COUNT").over(board.rangeBetween(-reach, -1))
    above = F.max("COUNT").over(board.rangeBetween(1, reach))
    scored = link_occ.select(
        "link", "FPGA", "TDC_CHANNEL", "COUNT",
        F.coalesce(F.greatest(below, above), F.lit(0)).cast("long").alias("neighbour_max"),
    )
    return scored.where(
        (F.col("COUNT") > F.greatest(F.col("neighbour_max"), F.lit(1)) * factor) & (F.col("COUNT") >= min_hits)
    ).select(
        "link", "FPGA", "TDC_CHANNEL", "COUNT", "neighbour_max",
        (F.col("COUNT") / F.greatest(F.col("neighbour_max"), F.lit(1))).alias("ratio"),
    )
