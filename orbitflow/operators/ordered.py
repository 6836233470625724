"""Ordered scans within keys that may be very large.

A window partitioned by a Kafka partition or a readout link sends all of
that key's rows to one task; a hot key then becomes one huge task. These
helpers split each key into ranges (buckets) of the ordering column,
compute the window inside each bucket in parallel, and repair the first
rows of each bucket from a small per-bucket summary, which holds one row per
bucket and is itself windowed per key.

The bucket expression must be non-decreasing in the ordering, so that a
bucket holds a contiguous run of each key's rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _bucketed(df: DataFrame, bucket: Column) -> DataFrame:
    return df.withColumn("_bucket", bucket)


def with_previous(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Sequence[str], bucket: Column, prefix: str = "prev_"
) -> DataFrame:
    """Adds ``prev_<c>``: the value of each ``c`` on the preceding row of the
    same ``keys`` in ``order`` (null on the first row)."""
    b = _bucketed(df, bucket)
    inner = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    with_lag = b.select(
        "*",
        *[F.lag(c).over(inner).alias(f"{prefix}{c}") for c in cols],
        (F.row_number().over(inner) == 1).alias("_first"),
    )
    last = b.groupBy(*keys, "_bucket").agg(
        F.max_by(F.struct(*cols), F.struct(*order)).alias("_last")
    )
    across = Window.partitionBy(*keys).orderBy("_bucket")
    carried = last.select(*keys, "_bucket", F.lag("_last").over(across).alias("_carry"))
    joined = with_lag.join(carried, [*keys, "_bucket"], "left")
    return joined.select(
        *df.columns,
        *[
            F.when(F.col("_first"), F.col("_carry")[c]).otherwise(F.col(f"{prefix}{c}")).alias(f"{prefix}{c}")
            for c in cols
        ],
    )


def with_running_max_before(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], col: str, bucket: Column, name: str
) -> DataFrame:
    """Adds ``name``: the largest ``col`` over rows strictly before this one in
    ``order`` within ``keys`` (null when there are none)."""
    b = _bucketed(df, bucket)
    inner = Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = b.select("*", F.max(col).over(inner).alias("_local"))
    per_bucket = b.groupBy(*keys, "_bucket").agg(F.max(col).alias("_bmax"))
    across = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select(*keys, "_bucket", F.max("_bmax").over(across).alias("_carry"))
    joined = local.join(carried, [*keys, "_bucket"], "left")
    return joined.select(*df.columns, F.greatest("_local", "_carry").alias(name))


def with_running_sum(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], col: str, bucket: Column, name: str
) -> DataFrame:
    """Adds ``name``: the sum of ``col`` over rows up to and including this
    one in ``order`` within ``keys``."""
    b = _bucketed(df, bucket)
    inner = Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = b.select("*", F.sum(col).over(inner).alias("_local"))
    per_bucket = b.groupBy(*keys, "_bucket").agg(F.sum(col).alias("_bsum"))
    across = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select(*keys, "_bucket", F.coalesce(F.sum("_bsum").over(across), F.lit(0)).alias("_carry"))
    joined = local.join(carried, [*keys, "_bucket"], "left")
    return joined.select(*df.columns, (F.col("_local") + F.col("_carry")).alias(name))


def offset_bucket(col: str = "offset", size: int = 1 << 20) -> Column:
    """Ranges of ``size`` consecutive offsets."""
    return F.floor(F.col(col) / F.lit(size)).cast("long")


def time_bucket(col: str = "timestamp", millis: int = 60_000) -> Column:
    """Ranges of ``millis`` milliseconds of a timestamp column."""
    return F.floor(F.unix_millis(F.col(col)) / F.lit(millis)).cast("long")
