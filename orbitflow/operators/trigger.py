"""Trigger selection and event building.

A trigger hit has the decoded channel ``channel`` (139) and an orbit
divisible by ``prescale`` (10000). An event is the set of hits sharing the
orbit of a trigger hit. By default, as in the streaming job, an orbit with k
trigger hits gives each of its hits k times.

Only hits whose orbit is a multiple of the prescale can belong to a
triggered orbit, so every join below first keeps those candidates. The join
then moves a small fraction of the hit table instead of all of it; adaptive
execution turns it into a broadcast when the trigger side turns out small
and splits skewed orbits (such as orbit 0 of padding words) otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orbitflow.functions.layout import TRIGGER_CHANNEL, TRIGGER_PRESCALE


def is_trigger(channel: int = TRIGGER_CHANNEL, prescale: int = TRIGGER_PRESCALE) -> Column:
    return (F.col("TDC_CHANNEL") == F.lit(channel)) & (F.col("ORBIT_CNT") % F.lit(prescale) == 0)


def trigger_candidates(hits: DataFrame, prescale: int = TRIGGER_PRESCALE) -> DataFrame:
    """Hits in orbits that a trigger could select (orbit divisible by the prescale)."""
    return hits.where(F.col("ORBIT_CNT") % F.lit(prescale) == 0)


def trigger_hits(hits: DataFrame, channel: int = TRIGGER_CHANNEL, prescale: int = TRIGGER_PRESCALE) -> DataFrame:
    """The trigger hits, all columns kept."""
    return hits.where(is_trigger(channel, prescale))


def trigger_orbits(hits: DataFrame, channel: int = TRIGGER_CHANNEL, prescale: int = TRIGGER_PRESCALE) -> DataFrame:
    """ORBIT_CNT of every trigger hit; an orbit with k trigger hits appears k times."""
    return trigger_hits(hits, channel, prescale).select("ORBIT_CNT")


def trigger_counts(
    hits: DataFrame, by: Sequence[str] = (), channel: int = TRIGGER_CHANNEL, prescale: int = TRIGGER_PRESCALE
) -> DataFrame:
    """Number of trigger hits per (``by``, ORBIT_CNT): the triggered orbits."""
    return trigger_hits(hits, channel, prescale).groupBy(*by, "ORBIT_CNT").agg(F.count(F.lit(1)).alias("_triggers"))


def event_hits(
    hits: DataFrame,
    by: Sequence[str] = (),
    dedupe: bool = False,
    channel: int = TRIGGER_CHANNEL,
    prescale: int = TRIGGER_PRESCALE,
) -> DataFrame:
    """Hits of triggered orbits, matched on (``by``, ORBIT_CNT).

    With ``dedupe=False`` a hit whose orbit has k trigger hits appears k
    times; with ``dedupe=True`` once. ``by=("batch_start",)`` keeps the
    match inside each batch.
    """
    candidates = trigger_candidates(hits, prescale)
    counts = trigger_counts(candidates, by, channel, prescale)
    keys = [*by, "ORBIT_CNT"]
    if dedupe:
        return candidates.join(counts.select(*keys), keys, "left_semi").select(*hits.columns)
    joined = candidates.join(counts, keys, "inner")
    copies = F.explode(F.array_repeat(F.lit(True), F.col("_triggers").cast("int"))).alias("_copy")
    return joined.select(*hits.columns, copies).drop("_copy")


def triggered_orbit_hits(
    hits: DataFrame, by: Sequence[str] = (), channel: int = TRIGGER_CHANNEL, prescale: int = TRIGGER_PRESCALE
) -> DataFrame:
    """Each hit of a triggered orbit once, with ``_triggers``, the orbit's trigger hits."""
    candidates = trigger_candidates(hits, prescale)
    counts = trigger_counts(candidates, by, channel, prescale)
    return candidates.join(counts, [*by, "ORBIT_CNT"], "inner")


def events_per_orbit(
    hits: DataFrame,
    channel: int = TRIGGER_CHANNEL,
    prescale: int = TRIGGER_PRESCALE,
    message_key: Sequence[str] = ("partition", "offset"),
    messages_name: str = "messages",
) -> DataFrame:
    """One row per triggered orbit: trigger_hits, hits, boards and the number
    of distinct messages (identified by ``message_key``) holding its hits.

    Hits are first reduced per (orbit, message, board), so each orbit's
    final group holds a few rows per message rather than every hit.
    """
    joined = triggered_orbit_hits(hits, (), channel, prescale)
    per_message = joined.groupBy("ORBIT_CNT", "_triggers", *message_key, "FPGA").agg(
        F.count(F.lit(1)).alias("_n")
    )
    return per_message.groupBy("ORBIT_CNT").agg(
        F.first("_triggers").alias("trigger_hits"),
        F.sum("_n").alias("hits"),
        F.count_distinct("FPGA").alias("boards"),
        F.count_distinct(*message_key).alias(messages_name),
    )


def lost_event_hits(
    hits: DataFrame, by: Sequence[str] = ("batch_start",), channel: int = TRIGGER_CHANNEL, prescale: int = TRIGGER_PRESCALE
) -> DataFrame:
    """Hits of orbits triggered somewhere whose own batch holds no trigger of that orbit."""
    candidates = trigger_candidates(hits, prescale)
    anywhere = trigger_counts(candidates, (), channel, prescale).select("ORBIT_CNT")
    local = trigger_counts(candidates, by, channel, prescale).select(*by, "ORBIT_CNT")
    lost = candidates.join(anywhere, "ORBIT_CNT", "left_semi").join(local, [*by, "ORBIT_CNT"], "left_anti")
    return lost.select(*hits.columns)


def trigger_time_box(hits: DataFrame, channel: int = TRIGGER_CHANNEL, prescale: int = TRIGGER_PRESCALE) -> DataFrame:
    """Per board, how many hits lie ``bx_delta`` bunch crossings from a trigger
    hit of their orbit (negative: before it). Trigger hits aren't counted as hits.

    Both sides are counted per orbit and bunch crossing before they are joined,
    so a crowded orbit joins a few thousand counts, not its hits.
    """
    candidates = trigger_candidates(hits, prescale)
    counted = candidates.groupBy("ORBIT_CNT", "FPGA", "BX_COUNTER", is_trigger(channel, prescale).alias("_trigger")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    triggers = counted.where("_trigger").groupBy("ORBIT_CNT", F.col("BX_COUNTER").alias("_bx")).agg(F.sum("_n").alias("_k"))
    return (
        counted.where("NOT _trigger")
        .join(triggers, "ORBIT_CNT")
        .groupBy("FPGA", (F.col("BX_COUNTER") - F.col("_bx")).alias("bx_delta"))
        .agg(F.sum(F.col("_n") * F.col("_k")).alias("pairs"))
    )
