"""Bucketed ordered scans give what one window per key gives, whatever the
bucket size, including a key holding most rows and buckets left empty."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from orbitflow.operators.ordered import with_previous, with_running_max_before, with_running_sum


def _rows(seed: int):
    rng = random.Random(seed)
    rows = []
    for k in range(4):
        # Key 0 is hot; offsets leave gaps so some buckets are empty.
        n = 300 if k == 0 else rng.randint(0, 20)
        offsets = sorted(rng.sample(range(1000), n))
        rows += [(k, o, rng.randint(0, 50), rng.randint(0, 1)) for o in offsets]
    return rows


def _key(row):
    return (row["k"], row["o"])


@pytest.mark.parametrize("size", [1, 7, 64, 5000])
def test_matches_plain_windows(spark, size):
    df = spark.createDataFrame(_rows(size), "k int, o long, v long, f long")
    bucket = F.floor(F.col("o") / size).cast("long")
    w = Window.partitionBy("k").orderBy("o")
    expected = df.select(
        "k",
        "o",
        F.lag("v").over(w).alias("prev_v"),
        F.max("v").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("mx"),
        F.sum("f").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cs"),
    )
    got = with_previous(df, ["k"], ["o"], ["v"], bucket)
    got = with_running_max_before(got, ["k"], ["o"], "v", bucket, "mx")
    got = with_running_sum(got, ["k"], ["o"], "f", bucket, "cs")
    exp = sorted(expected.collect(), key=_key)
    out = sorted(got.select("k", "o", "prev_v", "mx", "cs").collect(), key=_key)
    assert [tuple(r) for r in out] == [tuple(r) for r in exp]
