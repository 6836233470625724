"""A lasting archive of decoded hits from the live topic and from run files.

A readout record is known by its bytes: however often it is delivered, replayed,
copied or recorded, its hits are archived once. Every landing writes the hits of
new records into folders by orbit range, then the records' digests. A landing
counts once its digests are complete, so one that broke off leaves nothing behind
that readers see, and can be repeated.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitflow.functions.layout import HIT_FIELDS, RECORD_BYTES
from orbitflow.operators.dedup import path_exists
from orbitflow.operators.decode import rejected_records, unpack_hits, valid_messages
from orbitflow.sources.run_files import file_records, partial_files
from orbitflow.sources.topic import payload_digest, topic_records

ORBITS_PER_BLOCK = 1_000_000
HIT_SCHEMA = "digest binary, word_idx int, " + ", ".join(f"{f} long" for f in HIT_FIELDS) + ", landing string, orbit_block long"
SOURCE_SCHEMA = "digest binary, in_topic boolean, in_files boolean, landing string"
MESSAGE_SCHEMA = "partition int, offset long, timestamp timestamp, key binary, value binary, landing string"
FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary, landing string"


class ReadoutArchive:
    """The archive under ``folder``; one landing may run at a time."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")

    def land(self, landed: DataFrame, files: DataFrame, landing: str | None = None) -> None:
        """Adds the readout records of topic rows and run files that are new.

        ``landing`` names this input, such as a micro-batch; a name that has
        landed is skipped. Undecodable messages and files that end in a partial
        record go to the quarantine, each once."""
        landing = landing or uuid.uuid4().hex
        if self._complete("sources", landing):
            return
        messages = topic_records(landed)
        self._set_aside("messages", rejected_records(messages), ["partition", "offset"], MESSAGE_SCHEMA, landing)
        self._set_aside("files", partial_files(files), ["path"], FILE_SCHEMA, landing)
        sightings = (
            valid_messages(messages)
            .select(F.substring("value", 1, RECORD_BYTES).alias("value"), F.lit(True).alias("in_topic"))
            .unionByName(file_records(files).select("value", F.lit(False).alias("in_topic")))
        )
        # Equal bytes meet by themselves, so copies are merged before they move.
        records = sightings.groupBy("value").agg(F.max("in_topic").alias("in_topic"), F.max(~F.col("in_topic")).alias("in_files"))
        records = records.withColumn("digest", payload_digest(F.col("value")))
        known = self.sources()
        new = records.join(known.select("digest"), "digest", "left_anti")
        block = F.expr(f"ORBIT_CNT div {ORBITS_PER_BLOCK}").alias("orbit_block")
        hits = unpack_hits(new, keep=("digest",)).select("*", block)
        # Rebalancing splits a crowded block, such as that of the padding words.
        hits.hint("rebalance", "orbit_block").write.mode("overwrite").partitionBy("orbit_block").parquet(self._path("hits", landing))
        seen = known.select("digest", F.col("in_topic").alias("_topic"), F.col("in_files").alias("_files"))
        news = records.select("digest", "in_topic", "in_files").join(seen, "digest", "left").where(
            "_topic IS NULL OR in_topic AND NOT _topic OR in_files AND NOT _files"
        )
        news.select("digest", "in_topic", "in_files").write.mode("overwrite").parquet(self._path("sources", landing))

    def hits(self) -> DataFrame:
        """Every archived hit once, with the ``digest`` of its record. A filter on
        ``orbit_block`` reads only the folders of those orbits."""
        landings = [r.landing for r in self._table("sources", SOURCE_SCHEMA).select("landing").distinct().collect()]
        return self._table("hits", HIT_SCHEMA).where(F.col("landing").isin(landings)).drop("landing")

    def sources(self) -> DataFrame:
        """Every archived record's digest, and whether it occurs in the topic and
        in the run files."""
        found = self._table("sources", SOURCE_SCHEMA)
        return found.groupBy("digest").agg(F.max("in_topic").alias("in_topic"), F.max("in_files").alias("in_files"))

    def rejected_messages(self) -> DataFrame:
        return self._table("messages", MESSAGE_SCHEMA).drop("landing")

    def rejected_files(self) -> DataFrame:
        return self._table("files", FILE_SCHEMA).drop("landing")

    def contents(self) -> DataFrame:
        """Per orbit block and board: hits, the records that hold them, and how many
        of the hits come from the topic and from the files; some from both."""
        per_record = self.hits().groupBy("orbit_block", "FPGA", "digest").agg(F.count(F.lit(1)).alias("_n"))
        n = F.col("_n")
        return per_record.join(self.sources(), "digest").groupBy("orbit_block", "FPGA").agg(
            F.sum(n).alias("hits"),
            F.count(F.lit(1)).alias("records"),
            F.sum(F.when(F.col("in_topic"), n).otherwise(0)).alias("topic_hits"),
            F.sum(F.when(F.col("in_files"), n).otherwise(0)).alias("file_hits"),
        )

    def _set_aside(self, table: str, rows: DataFrame, key: list[str], schema: str, landing: str) -> None:
        known = self._table(table, schema).where(F.col("landing") != landing).select(*key)
        rows.join(known, key, "left_anti").write.mode("overwrite").parquet(self._path(table, landing))

    def _path(self, table: str, landing: str) -> str:
        return f"{self.folder}/{table}/landing={landing}"

    def _complete(self, table: str, landing: str) -> bool:
        return path_exists(self.spark, f"{self._path(table, landing)}/_SUCCESS")

    def _table(self, table: str, schema: str) -> DataFrame:
        path = f"{self.folder}/{table}"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)
