"""Jobs over recorded run files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitflow.operators import files as file_ops, occupancy as occ_ops
from orbitflow.operators.archive import ReadoutArchive
from orbitflow.operators.decode import unpack_hits
from orbitflow.plans.tables import landed, run_files
from orbitflow.session import new_work_dir
from orbitflow.sources.run_files import file_records, partial_files
from orbitflow.sources.topic import write_topic


def binary_record_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every complete run file cut into 1024-byte records."""
    return file_records(run_files(spark, tables_dir))


def rejected_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paths of files ending in a partial record."""
    return partial_files(run_files(spark, tables_dir)).select("path", "length")


def record_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return file_ops.record_count(run_files(spark, tables_dir))


def raw_file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return file_ops.raw_file_inventory(run_files(spark, tables_dir))


def duplicate_raw_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return file_ops.duplicate_raw_files(run_files(spark, tables_dir))


def repeat_records(spark: SparkSession, tables_dir: str, iterations: int = 3) -> DataFrame:
    return file_ops.repeat_records(binary_record_scan(spark, tables_dir), iterations)


def binary_topic_sink(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Publishes every record unchanged as an unkeyed binary message (offline,
    to a folder) and reads back what was written."""
    out = path or new_work_dir(spark, "record-messages")
    records = binary_record_scan(spark, tables_dir)
    write_topic(records.select(F.lit(None).cast("binary").alias("key"), "value"), path=out, mode="overwrite")
    return spark.read.parquet(out)


def raw_file_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits of every record of the complete run files."""
    return unpack_hits(binary_record_scan(spark, tables_dir), keep=("path", "record_index"))


def raw_file_events_per_orbit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Triggered orbits of the recorded run files: trigger hits, hits, boards
    and the records holding them, for comparison with the live stream."""
    from orbitflow.operators.trigger import events_per_orbit

    return events_per_orbit(raw_file_hits(spark, tables_dir), message_key=("path", "record_index"), messages_name="records")


def raw_file_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return occ_ops.occupancy(raw_file_hits(spark, tables_dir))


def raw_file_replay(
    spark: SparkSession, tables_dir: str, iterations: int = 2, delay_ms: int = 0, path: str | None = None
) -> DataFrame:
    """The replay job: counts the records, quarantines files with a partial
    record, then sends every record to the topic once per pass, one pass
    after the other. Offline the topic is a folder; the sent messages are
    read back with their pass, path and record index."""
    from orbitflow.sources.run_files import file_records as cut

    out = path or new_work_dir(spark, "raw-file-replay")
    files_df = run_files(spark, tables_dir)
    partial_files(files_df).write.mode("overwrite").parquet(f"{out}/quarantine")
    records = cut(files_df).checkpoint()
    # The number of records is reported before anything is sent.
    spark.createDataFrame([(records.count(),)], "records long").write.mode("overwrite").parquet(f"{out}/report")
    for p in range(1, iterations + 1):
        sent = records.select(
            F.lit(None).cast("binary").alias("key"), "value", F.lit(p).cast("long").alias("pass"), "path", "record_index"
        )
        if delay_ms > 0:
            sent = _paced(sent, delay_ms)
        sent.write.mode("overwrite").parquet(f"{out}/topic/pass-{p:06d}")
    schema = "key binary, value binary, pass long, path string, record_index long"
    if iterations <= 0:
        return spark.createDataFrame([], "pass long, path string, record_index long, value binary")
    return (
        spark.read.schema(schema)
        .option("recursiveFileLookup", "true")
        .parquet(f"{out}/topic")
        .select("pass", "path", "record_index", "value")
    )


def _paced(df: DataFrame, delay_ms: int) -> DataFrame:
    """Waits ``delay_ms`` after each row in every task, like a paced sender."""
    import time

    def pace(batches):
        for pdf in batches:
            for i in range(len(pdf)):
                time.sleep(delay_ms / 1000.0)
                yield pdf.iloc[i : i + 1]

    return df.mapInPandas(pace, df.schema)


def run_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each recorded run is fit for analysis: files, copies, rejected
    files, records, hits, channels and triggered orbits."""
    return file_ops.run_report(run_files(spark, tables_dir))


def readout_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merges the live topic and the run files into one archive of hits, holding
    each readout record once, and lists its contents by orbit range and board."""
    archive = ReadoutArchive(spark, new_work_dir(spark, "readout-archive"))
    archive.land(landed(spark, tables_dir), run_files(spark, tables_dir))
    return archive.contents()
