"""Per-message summaries of decoded detector messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitflow.functions.layout import HIT_LAYOUT
from orbitflow.functions.words import field, link_name
from orbitflow.operators.ordered import time_bucket, with_previous

_ORBIT = next(f for f in HIT_LAYOUT if f.name == "ORBIT_CNT")


def padding_words(words: DataFrame) -> DataFrame:
    """Messages with all-zero words: how many, and the first one's index."""
    zeros = words.where(F.col("word") == 0)
    return zeros.groupBy("partition", "offset").agg(
        F.count(F.lit(1)).alias("zero_words"), F.min("word_idx").alias("first_zero")
    )


def orbit_span(words: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Smallest and largest orbit of each message's non-zero words, and how
    many distinct orbits they hold; a message of zero words only has null
    bounds and 0 orbits."""
    orbit = F.when(F.col("word") != 0, field("word", _ORBIT))
    per_word = words.select("partition", "offset", *keep, orbit.alias("_orbit"))
    return per_word.groupBy("partition", "offset", *keep).agg(
        F.min("_orbit").alias("min_orbit"),
        F.max("_orbit").alias("max_orbit"),
        F.count_distinct("_orbit").alias("orbits"),
    )


def link_orbit_regressions(spans: DataFrame, bucket_millis: int = 60_000) -> DataFrame:
    """Messages whose smallest orbit lies below the largest orbit of the
    same link's preceding message (by timestamp, partition, offset).

    ``spans`` has partition, offset, timestamp, key, min_orbit, max_orbit.
    """
    linked = spans.select(
        link_name("key").alias("link"), "timestamp", "partition", "offset", "min_orbit", "max_orbit"
    ).where(F.col("link").isNotNull() & F.col("min_orbit").isNotNull())
    prev = with_previous(
        linked, ["link"], ["timestamp", "partition", "offset"], ["max_orbit"], time_bucket("timestamp", bucket_millis)
    )
    return prev.where(F.col("min_orbit") < F.col("prev_max_orbit")).select(
        "link",
        "partition",
        "offset",
        F.col("prev_max_orbit"),
        "min_orbit",
        (F.col("prev_max_orbit") - F.col("min_orbit")).alias("regression"),
    )
