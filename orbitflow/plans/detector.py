"""Jobs over the decoded detector stream: words, hits, occupancy, triggers,
events and their documents, over the whole landed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitflow.functions.layout import EVENT_FIELDS
from orbitflow.operators import approx, documents, health, messages, occupancy as occ_ops, quality, trigger
from orbitflow.operators.decode import distinct_word_fields
from orbitflow.plans.tables import detector_hits, detector_records, detector_words, link_column
from orbitflow.session import new_work_dir
from orbitflow.sources.topic import write_topic


def unpack_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid detector message decoded into its 128 hits."""
    return detector_hits(spark, tables_dir)


def message_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 128 little-endian words of every valid message."""
    return detector_words(spark, tables_dir)


def bit_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six readout fields of each distinct word of the stream."""
    return distinct_word_fields(detector_words(spark, tables_dir))


def occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits per board and channel over the whole stream."""
    return occ_ops.occupancy(detector_hits(spark, tables_dir))


def link_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits per readout link, board and channel; null links form one group."""
    records = detector_records(spark, tables_dir, ("key", "value")).withColumn("link", link_column())
    from orbitflow.operators.decode import unpack_hits as decode

    return occ_ops.occupancy(decode(records, keep=("link",)), ("link",))


def link_noisy_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Channels that stand out within their readout link (links with a key
    only). All-zero padding words are left out: they fill every partial
    message on board 0, channel 1, and would stand out on every link."""
    from orbitflow.functions.words import hit_columns

    words = detector_words(spark, tables_dir, keep=("key",)).where(F.col("word") != 0)
    hits = words.select(link_column().alias("link"), *hit_columns("word")).where(F.col("link").isNotNull())
    return occ_ops.link_noisy_channels(occ_ops.occupancy(hits, ("link",)), 5.0)


def noisy_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty busiest board and channel pairs."""
    return occ_ops.noisy_channels(occupancy(spark, tables_dir), 20)


def silent_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of the readout range that never recorded a hit."""
    return occ_ops.silent_channels(spark, occupancy(spark, tables_dir))


def head_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return occ_ops.head_distribution(detector_hits(spark, tables_dir))


def bx_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return occ_ops.bx_histogram(detector_hits(spark, tables_dir))


def orbit_multiplicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return occ_ops.orbit_multiplicity(detector_hits(spark, tables_dir))


def trigger_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trigger.trigger_hits(detector_hits(spark, tables_dir))


def trigger_orbits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trigger.trigger_orbits(detector_hits(spark, tables_dir))


def event_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits of triggered orbits, once per trigger hit of their orbit."""
    return trigger.event_hits(detector_hits(spark, tables_dir))


def event_hits_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits of triggered orbits, each once."""
    return trigger.event_hits(detector_hits(spark, tables_dir), dedupe=True)


def events_per_orbit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trigger.events_per_orbit(detector_hits(spark, tables_dir))


def event_size_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return occ_ops.event_size_distribution(events_per_orbit(spark, tables_dir))


def occupancy_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    return documents.occupancy_document(occupancy(spark, tables_dir))


def event_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All event hits of the table in one document; unbounded in size, so
    large tables should use per-batch or per-orbit documents."""
    return documents.event_document(event_hits(spark, tables_dir))


def event_documents_per_orbit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return documents.orbit_documents(event_hits(spark, tables_dir))


def json_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return documents.json_messages(occupancy(spark, tables_dir))


def json_topic_sink(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Publishes each event hit once as an unkeyed JSON message (offline, to a
    folder) and reads back what was written."""
    out = path or new_work_dir(spark, "event-hit-messages")
    messages_df = documents.unkeyed_json_messages(event_hits_dedup(spark, tables_dir), EVENT_FIELDS)
    write_topic(messages_df, path=out, mode="overwrite")
    return spark.read.parquet(out)


def padding_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.padding_words(detector_words(spark, tables_dir))


def orbit_span_per_message(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.orbit_span(detector_words(spark, tables_dir))


def link_orbit_regressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    words = detector_words(spark, tables_dir, keep=("partition", "offset", "timestamp", "key"))
    return messages.link_orbit_regressions(messages.orbit_span(words, keep=("timestamp", "key")))


def approx_distinct_orbits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_orbits(detector_hits(spark, tables_dir, keep=("timestamp",)))


def approx_orbit_multiplicity_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.orbit_multiplicity_quantiles(detector_hits(spark, tables_dir))


def approx_heavy_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.heavy_channels(detector_hits(spark, tables_dir), 0.01)


def sampled_occupancy(spark: SparkSession, tables_dir: str, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    from orbitflow.operators.decode import unpack_hits as decode

    return approx.sampled_occupancy(detector_records(spark, tables_dir, ("value",)), decode, fraction, seed)


def noisy_channel_mask(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.noisy_channel_mask(occupancy(spark, tables_dir))


def trigger_rate_by_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid messages, trigger hits and distinct triggered orbits per minute."""
    from orbitflow.operators.decode import is_valid, unpack_hits as decode

    records = detector_records(spark, tables_dir, ("timestamp", "value")).withColumn("minute_start", F.date_trunc("minute", "timestamp"))
    per_minute = records.groupBy("minute_start").agg(F.count_if(is_valid("value")).alias("messages"))
    triggers = trigger.trigger_hits(decode(records, keep=("minute_start",)))
    per_minute_triggers = triggers.groupBy("minute_start").agg(
        F.count(F.lit(1)).alias("trigger_hits"), F.count_distinct("ORBIT_CNT").alias("triggered_orbits")
    )
    joined = per_minute.where(F.col("messages") > 0).join(per_minute_triggers, "minute_start", "left")
    return joined.select(
        "minute_start",
        "messages",
        F.coalesce("trigger_hits", F.lit(0).cast("long")).alias("trigger_hits"),
        F.coalesce("triggered_orbits", F.lit(0).cast("long")).alias("triggered_orbits"),
    )


def trigger_time_box(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time of hits relative to their trigger, board by board, from which drift
    times are calibrated. Padding words are left out."""
    from orbitflow.functions.words import hit_columns

    words = detector_words(spark, tables_dir, keep=()).where(F.col("word") != 0)
    return trigger.trigger_time_box(words.select(*hit_columns("word")))


def link_clock_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether all readout links count orbits at the same pace, which building
    events on the orbit counter alone relies on."""
    return health.link_clock_drift(detector_records(spark, tables_dir, ("timestamp", "key", "value")))


def channel_dropouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each channel's longest silence while its board kept sending, to find
    channels that died or dropped out during data taking."""
    from orbitflow.functions.words import hit_columns
    from orbitflow.operators.decode import message_words as decode

    records = detector_records(spark, tables_dir, ("timestamp", "value")).withColumn("minute", F.date_trunc("minute", "timestamp"))
    words = decode(records, keep=("minute",)).where(F.col("word") != 0)
    return health.channel_dropouts(words.select("minute", *hit_columns("word")))


def monitor_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the live monitor would publish with other batch times, words per
    message and triggers, to choose its start settings."""
    from orbitflow.operators.settings import MonitorSettings, rehearse

    settings = [
        MonitorSettings(), MonitorSettings(batch_ms=100), MonitorSettings(batch_ms=5000),
        MonitorSettings(nwords=64), MonitorSettings(prescale=1000), MonitorSettings(channel=77),
    ]
    return rehearse(detector_records(spark, tables_dir, ("timestamp", "value")), settings)
