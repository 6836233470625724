"""Maintained tables: the landed topic without repeated deliveries, and the
current position of every consumer group.

Both are merged incrementally: rows already in the table are recognised by
their key and skipped, so running a merge again with the same input adds
nothing. Parquet files cannot be rewritten in place, so the positions table
is kept as numbered versions and readers take the newest.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitflow.operators.commits import latest_commits, merge_latest
from orbitflow.sources.topic import LANDED_SCHEMA, RECORD_KEY, unique_records


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def merge_new_records(spark: SparkSession, landed: DataFrame, table: str) -> None:
    """Appends landed records whose (topic, partition, offset) is not yet in
    ``table``; repeated deliveries within ``landed`` are kept once.

    The table is partitioned by topic, so a reader of one topic skips the
    files of the others; read it with :func:`read_unique_records`.
    """
    incoming = unique_records(landed)
    if path_exists(spark, table):
        known = spark.read.schema(LANDED_SCHEMA).parquet(table).select(*RECORD_KEY)
        incoming = incoming.join(known, list(RECORD_KEY), "left_anti")
    incoming.write.mode("append").partitionBy("topic").parquet(table)


def read_unique_records(spark: SparkSession, table: str) -> DataFrame:
    """The table kept by :func:`merge_new_records`, in landed column order."""
    return spark.read.schema(LANDED_SCHEMA).parquet(table).select(*[f.name for f in LANDED_SCHEMA.fields])


def _row_digest(df: DataFrame) -> F.Column:
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("\u0000null")) for c in df.columns]
    return F.sha2(F.concat_ws("\u0001", *[F.concat(F.length(p).cast("string"), F.lit(":"), p) for p in parts]), 256)


def _versions(spark: SparkSession, table: str) -> list[int]:
    if not path_exists(spark, table):
        return []
    fs, p = _fs(spark, table)
    names = [s.getPath().getName() for s in fs.listStatus(p)]
    return sorted(int(n.split("=", 1)[1]) for n in names if n.startswith("version="))


def read_latest_commits(spark: SparkSession, table: str) -> DataFrame:
    """The newest version of a positions table kept by :func:`upsert_latest_commits`."""
    versions = _versions(spark, f"{table}/positions")
    if not versions:
        raise FileNotFoundError(f"no positions table at {table}")
    return spark.read.parquet(f"{table}/positions/version={versions[-1]}")


def upsert_latest_commits(spark: SparkSession, commits: DataFrame, table: str) -> None:
    """Merges commit rows into the positions table at ``table``.

    Rows are first checked against a log of the rows already merged (by a
    digest of the whole row), so each distinct commit row counts once even
    when a merge is repeated.
    """
    log_path = f"{table}/log"
    positions_path = f"{table}/positions"
    rows = commits.distinct().withColumn("_row", _row_digest(commits))
    if path_exists(spark, log_path):
        seen = spark.read.parquet(log_path).select("_row")
        rows = rows.join(seen, "_row", "left_anti")
    batch_path = f"{table}/incoming-{uuid.uuid4().hex}"
    rows.write.parquet(batch_path)
    new_rows = spark.read.parquet(batch_path)
    versions = _versions(spark, positions_path)
    if versions:
        current = spark.read.parquet(f"{positions_path}/version={versions[-1]}")
        merged = merge_latest(current, new_rows.drop("_row"))
        nxt = versions[-1] + 1
    else:
        merged = latest_commits(new_rows.drop("_row"))
        nxt = 1
    merged.write.parquet(f"{positions_path}/version={nxt}")
    new_rows.select("_row").write.mode("append").parquet(log_path)
