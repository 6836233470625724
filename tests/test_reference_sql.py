"""Every job with reference SQL gives the same multiset of rows as DuckDB,
on clean tables at two scales and on the small table with odd rows (nulls,
repeated rows and keys)."""

from __future__ import annotations

import pytest

from orbitflow.plans import batches, detector, files, streams, topic
from orbitflow.plans.reference_sql import reference_sql
from tests.conftest import duck, duck_rows, spark_rows, tables_dir

JOBS = {
    "unpack_hits": detector.unpack_hits,
    "message_words": detector.message_words,
    "bit_fields": detector.bit_fields,
    "message_payload": topic.message_payload,
    "binary_record_scan": files.binary_record_scan,
    "record_count": files.record_count,
    "payload_validation": topic.payload_validation,
    "occupancy": detector.occupancy,
    "repeat_records": files.repeat_records,
    "binary_topic_sink": files.binary_topic_sink,
    "message_dedup": topic.message_dedup,
    "duplicate_deliveries": topic.duplicate_deliveries,
    "repeated_payloads": topic.repeated_payloads,
    "out_of_order_records": topic.out_of_order_records,
    "latest_commits": topic.latest_commits,
    "consumer_lag": topic.consumer_lag,
    "partition_load": topic.partition_load,
    "throughput_per_second": topic.throughput_per_second,
    "raw_file_inventory": files.raw_file_inventory,
    "duplicate_raw_files": files.duplicate_raw_files,
    "padding_words": detector.padding_words,
    "event_hits_by_batch": batches.event_hits_by_batch,
    "events_per_orbit": detector.events_per_orbit,
    "late_event_hits": batches.late_event_hits,
    "trigger_rate_by_minute": detector.trigger_rate_by_minute,
    "event_size_distribution": detector.event_size_distribution,
    "orbit_multiplicity": detector.orbit_multiplicity,
    "link_occupancy": detector.link_occupancy,
    "noisy_channels": detector.noisy_channels,
    "link_noisy_channels": detector.link_noisy_channels,
    "silent_channels": detector.silent_channels,
    "head_distribution": detector.head_distribution,
    "trigger_filter": detector.trigger_filter,
    "trigger_orbits": detector.trigger_orbits,
    "event_hits": detector.event_hits,
    "event_hits_dedup": detector.event_hits_dedup,
    "occupancy_document": detector.occupancy_document,
    "event_document": detector.event_document,
    "json_messages": detector.json_messages,
    "json_topic_sink": detector.json_topic_sink,
    "occupancy_by_batch": batches.occupancy_by_batch,
    "resume_after_stop": topic.resume_after_stop,
    "empty_batch_gate": batches.empty_batch_gate,
    "trigger_gate": batches.trigger_gate,
    "link_sessions": topic.link_sessions,
    "orbit_span_per_message": detector.orbit_span_per_message,
    "link_orbit_regressions": detector.link_orbit_regressions,
    "bx_histogram": detector.bx_histogram,
    "raw_file_hits": files.raw_file_hits,
    "raw_file_occupancy": files.raw_file_occupancy,
    "raw_file_events_per_orbit": files.raw_file_events_per_orbit,
    "event_documents_per_orbit": detector.event_documents_per_orbit,
    "approx_heavy_channels": detector.approx_heavy_channels,
    "offset_gaps": topic.offset_gaps,
    "commit_rewinds": topic.commit_rewinds,
    "raw_file_replay": files.raw_file_replay,
    "run_report": files.run_report,
    "trigger_time_box": detector.trigger_time_box,
    "readout_archive": files.readout_archive,
    "channel_dropouts": detector.channel_dropouts,
    "monitor_settings": detector.monitor_settings,
    "batch_latency": streams.batch_latency,
}

# Streaming jobs run to the end of the stored table, then compare.
STREAM_JOBS = {
    "detector_stream_monitor": streams.detector_stream_monitor,
    "stream_pipeline": streams.detector_stream_monitor,
    "stream_occupancy": streams.stream_occupancy,
    "stream_events": streams.stream_events,
    "stream_events_dedup": streams.stream_events_dedup,
    "stream_micro_batches": streams.stream_micro_batches,
    "topic_source": streams.topic_source,
    "windowed_occupancy": streams.windowed_occupancy,
    "cumulative_occupancy_stream": streams.cumulative_occupancy_stream,
    "sliding_trigger_rate": streams.sliding_trigger_rate,
    "stream_event_building": streams.stream_event_building,
    "stream_replay": streams.stream_replay,
    "raw_file_stream": streams.raw_file_stream,
}
JOBS.update(STREAM_JOBS)

SQL = reference_sql()


def test_every_statement_has_a_job():
    assert set(SQL) <= set(JOBS)


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference(spark, name, scale):
    folder = tables_dir(scale)
    df = JOBS[name](spark, folder)
    expected = duck_rows(duck(folder), SQL[name])
    got = spark_rows(df)
    assert len(got) == len(expected)
    assert got == expected
