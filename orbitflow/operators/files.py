"""Recorded run files: inventory, duplicates, record counts and replay copies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orbitflow.functions.layout import RECORD_BYTES
from orbitflow.functions.words import hit_columns
from orbitflow.operators.decode import message_words
from orbitflow.operators.trigger import is_trigger
from orbitflow.sources.run_files import file_records


def raw_file_inventory(files: DataFrame, record_bytes: int = RECORD_BYTES) -> DataFrame:
    """Per file: whole records, bytes of a partial last record and a status."""
    partial = F.col("length") % record_bytes
    status = (
        F.when(F.col("length") == 0, F.lit("empty")).when(partial > 0, F.lit("partial")).otherwise(F.lit("ok"))
    )
    return files.select(
        "path",
        F.expr(f"length div {record_bytes}").alias("records"),
        partial.alias("partial_bytes"),
        status.alias("status"),
    )


def duplicate_raw_files(files: DataFrame) -> DataFrame:
    """Non-empty files whose content equals that of a file with a smaller
    path, with the smallest such path as ``original``.

    Contents are identified by length and SHA-256 digest, computed where each
    file is read; only (path, length, digest) are shuffled, never the contents.
    """
    digests = files.where(F.col("length") > 0).select(
        "path", "length", F.sha2(F.col("content"), 256).alias("_digest")
    )
    originals = digests.groupBy("length", "_digest").agg(
        F.min("path").alias("original"), F.count(F.lit(1)).alias("_copies")
    ).where(F.col("_copies") > 1)
    joined = digests.join(originals, ["length", "_digest"], "inner")
    return joined.where(F.col("path") != F.col("original")).select("path", "original")


def record_count(files: DataFrame, record_bytes: int = RECORD_BYTES) -> DataFrame:
    """Total records of complete files, and the number of rejected files."""
    whole = F.col("length") % record_bytes == 0
    return files.agg(
        F.coalesce(F.sum(F.when(whole, F.expr(f"length div {record_bytes}"))), F.lit(0)).cast("long").alias("records"),
        F.count_if(~whole).alias("rejected_files"),
    )


def repeat_records(records: DataFrame, iterations: int, column: str = "iteration") -> DataFrame:
    """Every record ``iterations`` times, numbered 1..iterations in ``column``."""
    if iterations <= 0:
        return records.select(F.lit(0).cast("long").alias(column), *records.columns).where(F.lit(False))
    copies = F.explode(F.sequence(F.lit(1).cast("long"), F.lit(iterations).cast("long"))).alias(column)
    return records.select(copies, *records.columns)


def run_name(path: str = "path") -> Column:
    """The run a file belongs to: the name of the folder that holds it."""
    return F.regexp_extract(path, r"/([^/]*)/[^/]*\z", 1)


def run_report(files: DataFrame, record_bytes: int = RECORD_BYTES) -> DataFrame:
    """Per run: its files, copies of other files, rejected files, records, and
    the hits, channels, orbits and triggered orbits of its non-zero words.

    Copies count only as files and copies. Words are counted per file where
    the file is read, so that no file content is shuffled.
    """
    copies = duplicate_raw_files(files).select("path", F.lit(True).alias("_copy"))
    listed = files.select("path", "length").join(copies, "path", "left").withColumn("_copy", F.coalesce("_copy", F.lit(False)))
    whole, own = F.col("length") % record_bytes == 0, ~F.col("_copy")
    totals = listed.groupBy(run_name().alias("run")).agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if("_copy").alias("copies"),
        F.count_if(own & ~whole).alias("rejected"),
        F.coalesce(F.sum(F.when(own & whole, F.expr(f"length div {record_bytes}"))), F.lit(0)).alias("records"),
    )
    words = message_words(file_records(files, record_bytes), keep=("path",)).where(F.col("word") != 0)
    orbit = F.col("ORBIT_CNT")
    counted = words.select("path", *hit_columns("word")).groupBy(
        "path", "FPGA", "TDC_CHANNEL", F.when(is_trigger(), orbit).alias("_triggered")
    ).agg(F.count(F.lit(1)).alias("_n"), F.min(orbit).alias("_first"), F.max(orbit).alias("_last"))
    hits = counted.join(copies, "path", "left_anti").groupBy(run_name().alias("run")).agg(
        F.sum("_n").alias("hits"),
        F.count_distinct("FPGA", "TDC_CHANNEL").alias("channels"),
        F.min("_first").alias("first_orbit"),
        F.max("_last").alias("last_orbit"),
        F.count_distinct("_triggered").alias("triggered_orbits"),
    )
    return totals.join(hits, "run", "left").fillna(0, ["hits", "channels", "triggered_orbits"])
