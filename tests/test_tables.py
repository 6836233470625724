"""Maintained tables: merging again adds nothing, and merging in parts
equals one merge of everything."""

from __future__ import annotations

from pyspark.sql import functions as F
from orbitflow.operators.dedup import merge_new_records, read_unique_records
from orbitflow.plans.tables import landed
from tests.conftest import spark_rows, tables_dir


def test_landed_records_merge_once(spark, scratch):
    folder = tables_dir("odd")
    rows = landed(spark, folder)
    early = rows.where(F.col("offset") % 2 == 0)
    table = f"{scratch}/unique"
    merge_new_records(spark, early, table)
    merge_new_records(spark, rows, table)
    merge_new_records(spark, rows, table)
    got = read_unique_records(spark, table)
    assert got.columns == rows.columns
    assert got.count() == rows.select("topic", "partition", "offset").distinct().count()
    assert got.select("topic", "partition", "offset").distinct().count() == got.count()


def test_jobs_read_the_unique_table_without_a_shuffle(spark, scratch):
    from orbitflow.operators.decode import unpack_hits
    from orbitflow.operators.occupancy import occupancy
    from orbitflow.sources.topic import topic_records

    folder = tables_dir("odd")
    table = f"{scratch}/unique"
    merge_new_records(spark, landed(spark, folder), table)
    clean = topic_records(read_unique_records(spark, table), columns=("value",), unique=True)
    direct = topic_records(landed(spark, folder), columns=("value",))
    assert spark_rows(occupancy(unpack_hits(clean))) == spark_rows(occupancy(unpack_hits(direct)))
    plan = clean._jdf.queryExecution().toString()
    assert "Exchange" not in plan
    assert "PartitionFilters: [isnotnull(topic" in plan
