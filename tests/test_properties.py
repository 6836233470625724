"""Properties of the decoded stream that hold whatever the data: hit counts,
independence from input partitioning, and sampled occupancy."""

from __future__ import annotations

from pyspark.sql import functions as F

from orbitflow.operators.approx import sampled_occupancy
from orbitflow.operators.decode import is_valid, unpack_hits
from orbitflow.operators.occupancy import occupancy
from orbitflow.operators.trigger import event_hits, trigger_counts
from orbitflow.plans.tables import detector_records
from tests.conftest import spark_rows, tables_dir


def test_occupancy_sums_to_128_per_valid_message(spark):
    records = detector_records(spark, tables_dir("odd"), ("value",))
    valid = records.where(is_valid("value")).count()
    total = occupancy(unpack_hits(records)).agg(F.sum("COUNT")).first()[0]
    assert total == 128 * valid


def test_event_rows_are_hits_times_triggers_per_orbit(spark):
    hits = unpack_hits(detector_records(spark, tables_dir("sf0.01"), ("value",))).persist()
    try:
        per_orbit = hits.groupBy("ORBIT_CNT").agg(F.count(F.lit(1)).alias("n"))
        triggers = trigger_counts(hits)
        expected = per_orbit.join(triggers, "ORBIT_CNT").agg(F.sum(F.col("n") * F.col("_triggers"))).first()[0]
        assert event_hits(hits).count() == expected
    finally:
        hits.unpersist()


def test_partitioning_does_not_change_results(spark):
    records = detector_records(spark, tables_dir("sf0.01"), ("value",))
    one = occupancy(unpack_hits(records.coalesce(1)))
    many = occupancy(unpack_hits(records.repartition(13)))
    assert spark_rows(one) == spark_rows(many)
    ev_one = event_hits(unpack_hits(records.coalesce(1)))
    ev_many = event_hits(unpack_hits(records.repartition(13)))
    assert spark_rows(ev_one) == spark_rows(ev_many)


def test_sampled_occupancy(spark):
    records = detector_records(spark, tables_dir("sf0.01"), ("value",))
    exact = occupancy(unpack_hits(records))
    whole = sampled_occupancy(records, unpack_hits, fraction=1.0)
    assert spark_rows(whole.select("FPGA", "TDC_CHANNEL", F.col("sampled_hits").alias("COUNT"))) == spark_rows(exact)
    half = sampled_occupancy(records, unpack_hits, fraction=0.5, seed=11)
    estimate = half.agg(F.sum("COUNT_est")).first()[0]
    total = exact.agg(F.sum("COUNT")).first()[0]
    assert abs(estimate - total) <= 0.1 * total
    assert half.where(F.col("COUNT_est") != F.col("sampled_hits") * 2).count() == 0
