"""Detector data quality: noisy-channel masking and unusual batches."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orbitflow.operators.occupancy import occupancy

MASK_SCHEMA = "FPGA long, TDC_CHANNEL long, COUNT long, round int"


def _mask_board(pdf: pd.DataFrame, factor: float) -> pd.DataFrame:
    counts = pdf["COUNT"].astype("float64").to_numpy()
    masked_round = [0] * len(pdf)
    open_idx = list(range(len(pdf)))
    rnd = 0
    while len(open_idx) > 1:
        rnd += 1
        mean = sum(counts[i] for i in open_idx) / len(open_idx)
        hit = [i for i in open_idx if counts[i] > factor * mean]
        if not hit:
            break
        for i in hit:
            masked_round[i] = rnd
        open_idx = [i for i in open_idx if masked_round[i] == 0]
    out = pdf.assign(round=masked_round)
    out = out[out["round"] > 0]
    return out[["FPGA", "TDC_CHANNEL", "COUNT", "round"]].astype({"round": "int32"})


def noisy_channel_mask(occ: DataFrame, factor: float = 5.0) -> DataFrame:
    """Pairs masked as noisy, board by board, with the round that masked them.

    Each round takes the mean COUNT of the board's unmasked pairs and masks
    every pair above ``factor`` times it, until a round masks nothing. The
    rounds depend on each other, so each board (at most 512 pairs) runs as
    one pandas group.
    """
    return occ.select("FPGA", "TDC_CHANNEL", "COUNT").groupBy("FPGA").applyInPandas(
        lambda pdf: _mask_board(pdf, factor), MASK_SCHEMA
    )


def occupancy_anomaly_batches(hits: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Score each batch's occupancy against the usual pattern and flag outliers.

    The usual pattern is each pair's share of all hits. A batch's score is
    the mean of -ln(share) over its hits (its cross-entropy against the
    pattern): close to the pattern's entropy for an ordinary batch, lower
    when hits pile onto busy channels, higher when they fall on rarely hit
    ones. A batch is flagged when its score lies more than ``threshold``
    robust deviations (1.4826 x median absolute deviation) from the median
    score, on either side.
    """
    per_pair = occupancy(hits, ("batch_start",))
    # The pattern has one row per readout pair, at most 16 x 512.
    pattern = occupancy(hits).select(
        "FPGA", "TDC_CHANNEL", (-F.log(F.col("COUNT") / F.sum("COUNT").over(Window.partitionBy()))).alias("_surprise")
    )
    joined = per_pair.join(F.broadcast(pattern), ["FPGA", "TDC_CHANNEL"], "inner")
    scored = joined.groupBy("batch_start").agg(
        F.sum("COUNT").alias("hits"),
        (F.sum(F.col("COUNT") * F.col("_surprise")) / F.sum("COUNT")).alias("score"),
    )
    # Written once to the checkpoint folder: the scores feed two thresholds and the result.
    scored = scored.checkpoint()
    median = scored.agg(F.percentile_approx("score", 0.5, 10_000)).first()[0]
    if median is None:
        return scored.withColumn("flagged", F.lit(False))
    mad = scored.agg(F.percentile_approx(F.abs(F.col("score") - F.lit(median)), 0.5, 10_000)).first()[0]
    limit = threshold * 1.4826 * mad
    return scored.withColumn("flagged", F.abs(F.col("score") - F.lit(median)) > F.lit(limit))
