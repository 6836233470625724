"""The archive of decoded hits: repeated landings, orbit ranges, quarantines."""

from __future__ import annotations

from pyspark.sql import functions as F

from orbitflow.operators.archive import ReadoutArchive
from orbitflow.plans.tables import detector_records, landed, run_files
from tests.conftest import spark_rows, tables_dir


def test_landing_again_adds_no_hit(spark, scratch):
    topic, files = landed(spark, tables_dir("sf0.001")), run_files(spark, tables_dir("sf0.001"))
    whole, parts = ReadoutArchive(spark, f"{scratch}/whole"), ReadoutArchive(spark, f"{scratch}/parts")
    whole.land(topic, files)
    early = F.minute("timestamp") < 30
    parts.land(topic.where(early), files.limit(0), "first")
    parts.land(topic.limit(0), files, "second")
    parts.land(topic, files, "third")
    expected = spark_rows(whole.contents())
    assert spark_rows(parts.contents()) == expected
    before = parts.hits().count()
    parts.land(topic, files, "fourth")
    parts.land(topic, files, "fourth")
    assert parts.hits().count() == before == 128 * parts.sources().count()
    assert spark_rows(parts.contents()) == expected


def test_a_landing_that_broke_off_is_not_seen(spark, scratch):
    topic, files = landed(spark, tables_dir("sf0.001")), run_files(spark, tables_dir("sf0.001"))
    archive = ReadoutArchive(spark, scratch)
    archive.land(topic, files.limit(0), "first")
    hits = archive.hits().count()
    # Made up for the test: hits were written, their digests not.
    archive.hits().limit(50).write.partitionBy("orbit_block").parquet(f"{scratch}/hits/landing=broken")
    assert archive.hits().count() == hits


def test_quarantines_and_orbit_folders(spark, scratch):
    topic, files = landed(spark, tables_dir("sf0.01")), run_files(spark, tables_dir("sf0.01"))
    archive = ReadoutArchive(spark, scratch)
    archive.land(topic, files, "first")
    archive.land(topic, files, "second")
    bad = detector_records(spark, tables_dir("sf0.01")).where("value IS NULL OR length(value) < 1024")
    assert spark_rows(archive.rejected_messages().select("partition", "offset")) == spark_rows(bad.select("partition", "offset"))
    assert spark_rows(archive.rejected_files().select("path")) == spark_rows(files.where("length % 1024 <> 0").select("path"))
    block = archive.hits().agg(F.max("orbit_block")).first()[0]
    chosen = archive.hits().where(F.col("orbit_block") == block)
    read = {f.rsplit("/", 2)[1] for f in chosen.select(F.input_file_name()).distinct().toPandas().iloc[:, 0]}
    assert read == {f"orbit_block={block}"}
    plan = chosen._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: []" not in plan
