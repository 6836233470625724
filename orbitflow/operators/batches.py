"""Batch-local results over stored records.

The streaming job works one micro-batch at a time: counts restart each
batch and a hit joins only the triggers of its own batch. On a stored table
a batch is the 500 ms window of record time holding the message, aligned to
the epoch; a ``batch_start`` column carries it, and grouping or joining by
it gives every batch's result in one plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitflow.functions.layout import (
    BATCH_MILLIS,
    EVENT_FIELDS,
    TRIGGER_CHANNEL,
    TRIGGER_PRESCALE,
    WORDS_PER_MESSAGE,
)
from orbitflow.operators.decode import is_valid_length, payload_bytes
from orbitflow.operators.documents import document_text, event_document, occupancy_document, OCCUPANCY_FIELDS
from orbitflow.operators.occupancy import occupancy
from orbitflow.operators.trigger import event_hits, is_trigger

BATCH = ("batch_start",)


def batch_start(ts: str = "timestamp", millis: int = BATCH_MILLIS) -> Column:
    """Start of the ``millis`` window holding ``ts``, aligned to 1970-01-01 UTC."""
    ms = F.unix_millis(F.col(ts))
    return F.timestamp_millis(ms - F.pmod(ms, F.lit(millis)))


def micro_batches(records: DataFrame, nwords: int = WORDS_PER_MESSAGE) -> DataFrame:
    """Per batch with a valid message: valid messages, invalid ones, hits."""
    valid = is_valid_length(payload_bytes(records), nwords)
    per_batch = records.groupBy(batch_start().alias("batch_start")).agg(
        F.count_if(valid).alias("messages"), F.count_if(~valid).alias("invalid")
    )
    return per_batch.where(F.col("messages") > 0).select(
        "batch_start", "messages", "invalid", (F.col("messages") * nwords).alias("hits")
    )


def occupancy_documents(hits: DataFrame) -> DataFrame:
    """batch_start and the occupancy document text of each batch with hits."""
    docs = occupancy_document(occupancy(hits, BATCH), BATCH)
    return docs.select("batch_start", document_text(OCCUPANCY_FIELDS).alias("value"))


def event_documents(
    hits: DataFrame, dedupe: bool = False, channel: int = TRIGGER_CHANNEL, prescale: int = TRIGGER_PRESCALE
) -> DataFrame:
    """batch_start and the event document text of each batch with a trigger."""
    docs = event_document(event_hits(hits, BATCH, dedupe, channel, prescale), BATCH)
    return docs.select("batch_start", document_text(EVENT_FIELDS).alias("value"))


def monitor_documents(hits: DataFrame) -> DataFrame:
    """Both outputs of the monitoring job: (batch_start, doc, value)."""
    occ = occupancy_documents(hits).select("batch_start", F.lit("occupancy").alias("doc"), "value")
    ev = event_documents(hits).select("batch_start", F.lit("event").alias("doc"), "value")
    return occ.unionByName(ev)


def trigger_gate(hits: DataFrame, channel: int = TRIGGER_CHANNEL, prescale: int = TRIGGER_PRESCALE) -> DataFrame:
    """Per batch with hits: whether one of them is a trigger hit."""
    return hits.groupBy("batch_start").agg(F.max(is_trigger(channel, prescale)).alias("has_trigger"))


def empty_batch_gate(spark: SparkSession, records: DataFrame, nwords: int = WORDS_PER_MESSAGE) -> DataFrame:
    """Every batch window from the earliest record's to the latest's, and
    whether it holds a valid message (and so emits documents)."""
    valid = is_valid_length(payload_bytes(records), nwords)
    starts = records.select(batch_start().alias("batch_start"), valid.alias("_valid"))
    per_batch = starts.groupBy("batch_start").agg(F.max("_valid").alias("emits"))
    bounds = per_batch.agg(
        F.min(F.unix_millis("batch_start")).alias("lo"), F.max(F.unix_millis("batch_start")).alias("hi")
    ).first()
    if bounds is None or bounds["lo"] is None:
        return per_batch.select("batch_start", "emits").where(F.lit(False))
    grid = spark.range(bounds["lo"], bounds["hi"] + 1, BATCH_MILLIS).select(
        F.timestamp_millis("id").alias("batch_start")
    )
    return grid.join(per_batch, "batch_start", "left").select(
        "batch_start", F.coalesce(F.col("emits"), F.lit(False)).alias("emits")
    )
