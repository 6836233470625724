"""Whether the readout is healthy: clocks that run apart and channels that fall silent."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orbitflow.functions.layout import HIT_LAYOUT, WORDS_PER_MESSAGE
from orbitflow.functions.words import field, le_words, link_name
from orbitflow.operators.decode import valid_messages

ORBIT = next(f for f in HIT_LAYOUT if f.name == "ORBIT_CNT")


def message_orbits(records: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """``keep`` and ``orbit``, the lower median orbit of each valid message's words,
    padding left out. Each row is worked out by itself, without a shuffle."""
    words = F.filter(le_words("value", WORDS_PER_MESSAGE), lambda w: w != 0)
    orbits = F.array_sort(F.transform(words, lambda w: field(w, ORBIT)))
    found = valid_messages(records).select(*keep, orbits.alias("_orbits")).where(F.size("_orbits") > 0)
    return found.select(*keep, F.expr("_orbits[(size(_orbits) - 1) div 2]").alias("orbit"))


def link_clock_drift(records: DataFrame) -> DataFrame:
    """Per readout link, the least-squares line through its messages' orbits over
    time: ``orbits_per_second``, ``first_orbit`` (at the link's first message) and
    ``max_deviation``, the farthest that a message lies from the line.

    The line comes from centred sums that tasks can merge, so large orbit numbers
    lose no precision. Links whose messages all have one time have no line."""
    keyed = records.where("key IS NOT NULL")
    points = message_orbits(keyed, ("key", "timestamp")).select(
        link_name("key").alias("link"), F.unix_micros("timestamp").alias("_at"), F.col("orbit").cast("double").alias("_orbit")
    )
    first = points.groupBy("link").agg(F.min("_at").alias("_first"))
    timed = points.join(first, "link").select("link", ((F.col("_at") - F.col("_first")) / 1e6).alias("_t"), "_orbit")
    lines = timed.groupBy("link").agg(
        F.count(F.lit(1)).alias("messages"),
        F.regr_slope("_orbit", "_t").alias("orbits_per_second"),
        F.regr_intercept("_orbit", "_t").alias("first_orbit"),
    )
    off = F.abs(F.col("_orbit") - (F.col("first_orbit") + F.col("orbits_per_second") * F.col("_t")))
    return timed.join(lines, "link").groupBy("link", "messages", "orbits_per_second", "first_orbit").agg(F.max(off).alias("max_deviation"))


def channel_dropouts(words_by_minute: DataFrame) -> DataFrame:
    """Each channel's longest silence while its board kept sending.

    ``words_by_minute`` has the hits' ``minute``, ``FPGA`` and ``TDC_CHANNEL``. A
    board's live minutes, those with a hit, are numbered; a channel's silence is a
    gap in the numbers of its own minutes, also before its first and after its last.
    Hits are counted per minute first, so the windows see one row per minute."""
    # The joins below ask for these keys. Asking here keeps all their inputs alike, so
    # that Spark counts the hits once.
    counts = words_by_minute.where("FPGA IS NOT NULL AND minute IS NOT NULL").groupBy("FPGA", "TDC_CHANNEL", "minute").agg(F.count(F.lit(1)).alias("n"))
    by_board = Window.partitionBy("FPGA").orderBy("minute")
    boards = (
        counts.groupBy("FPGA", "minute").agg(F.sum("n").alias("board_n"))
        .withColumn("live", F.row_number().over(by_board))
        .withColumn("upto", F.sum("board_n").over(by_board))
    )
    ends = boards.groupBy("FPGA").agg(F.max("live").alias("last_live"), F.max("upto").alias("all_n"))
    own = counts.join(boards, ["FPGA", "minute"]).join(ends, "FPGA")
    by_channel = Window.partitionBy("FPGA", "TDC_CHANNEL").orderBy("live")

    def silence(start, end, missed):
        """Comparable: the longest silence is the greatest, then the earliest."""
        return F.struct((end - start).alias("minutes"), (-start).alias("start"), missed.alias("missed"))

    next_live = F.coalesce(F.lead("live").over(by_channel), F.col("last_live") + 1)
    next_upto = F.coalesce(F.lead(F.col("upto") - F.col("board_n")).over(by_channel), F.col("all_n"))
    gaps = own.select(
        "FPGA", "TDC_CHANNEL", "n",
        silence(F.col("live") + 1, next_live, next_upto - F.col("upto")).alias("after"),
        silence(F.lit(1), F.col("live"), F.col("upto") - F.col("board_n")).alias("before"),
        F.row_number().over(by_channel).alias("place"),
    )
    longest = gaps.groupBy("FPGA", "TDC_CHANNEL").agg(
        F.sum("n").alias("hits"), F.max(F.when(F.col("place") == 1, F.greatest("after", "before")).otherwise(F.col("after"))).alias("s")
    )
    starts = boards.select("FPGA", F.col("live").alias("_start"), F.col("minute").alias("silent_from"))
    found = longest.withColumn("_start", F.when(F.col("s.minutes") > 0, -F.col("s.start")))
    return found.join(starts, ["FPGA", "_start"], "left").select(
        "FPGA", "TDC_CHANNEL", "hits", F.col("s.minutes").cast("long").alias("silent_minutes"), "silent_from", F.col("s.missed").alias("missed_board_hits")
    )
