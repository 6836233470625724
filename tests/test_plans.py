"""Physical plans: filters and column pruning reach the scan, no job pairs
rows with a cartesian or nested-loop join, and the batch jobs keep Python
out of their hot path."""

from __future__ import annotations

import pytest

from orbitflow.plans import batches, detector, files, topic
from tests.conftest import tables_dir

# Batch jobs that should never evaluate Python per row or batch.
JVM_ONLY = {
    **{n: getattr(detector, n) for n in (
        "unpack_hits", "message_words", "bit_fields", "occupancy", "link_occupancy", "noisy_channels",
        "silent_channels", "head_distribution", "bx_histogram", "orbit_multiplicity", "trigger_filter",
        "trigger_orbits", "event_hits", "event_hits_dedup", "events_per_orbit", "event_size_distribution",
        "occupancy_document", "event_document", "event_documents_per_orbit", "json_messages", "padding_words",
        "orbit_span_per_message", "link_orbit_regressions", "approx_distinct_orbits",
        "approx_orbit_multiplicity_quantiles", "approx_heavy_channels", "trigger_rate_by_minute",
    )},
    **{n: getattr(batches, n) for n in (
        "occupancy_by_batch", "event_hits_by_batch", "late_event_hits", "micro_batches", "trigger_gate",
    )},
    **{n: getattr(topic, n) for n in (
        "message_payload", "duplicate_deliveries", "offset_gaps", "out_of_order_records", "repeated_payloads",
        "partition_load", "throughput_per_second", "link_sessions", "commit_rewinds", "consumer_lag",
        "resume_after_stop",
    )},
    **{n: getattr(files, n) for n in (
        "binary_record_scan", "record_count", "raw_file_inventory", "duplicate_raw_files", "repeat_records",
        "raw_file_hits", "raw_file_occupancy",
    )},
}


def _plan(df) -> str:
    return df._jdf.queryExecution().toString()


@pytest.mark.parametrize("name", sorted(JVM_ONLY))
def test_no_pairing_join_and_no_python(spark, name):
    plan = _plan(JVM_ONLY[name](spark, tables_dir("sf0.001")))
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert node not in plan, node


def test_topic_filter_and_pruning_reach_the_scan(spark):
    plan = _plan(detector.occupancy(spark, tables_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,dtr.raw.v1)]" in plan
    scan = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "key" not in scan.split("ReadSchema")[1]
    assert "timestampType" not in scan.split("ReadSchema")[1]


def test_event_join_sees_only_candidate_orbits(spark):
    plan = _plan(detector.event_hits(spark, tables_dir("sf0.001")))
    assert "% 10000) = 0)" in plan


def _exchanged_columns(plan: str) -> list[str]:
    return [line for line in plan.splitlines() if "Exchange hashpartitioning(" in line]


@pytest.mark.parametrize(
    "job",
    [topic.partition_load, topic.throughput_per_second, topic.repeated_payloads, batches.micro_batches],
    ids=lambda job: job.__name__,
)
def test_payloads_stay_out_of_the_shuffle(spark, job):
    plan = _plan(job(spark, tables_dir("sf0.001")))
    exchanges = _exchanged_columns(plan)
    assert exchanges
    for line in exchanges:
        assert "value#" not in line, line


def test_quarantine_filter_runs_before_deduplication(spark):
    from orbitflow.operators import decode
    from orbitflow.plans.tables import detector_records

    plan = _plan(decode.rejected_records(detector_records(spark, tables_dir("sf0.001"))))
    physical = plan.split("== Physical Plan ==")[1]
    below_exchange = physical.split("Exchange hashpartitioning(")[1]
    assert "length(value" in below_exchange
