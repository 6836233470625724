"""Prepares a document corpus for training, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and returns a table, which is
stored before the next stage reads it. All but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orbitflow.llm.common import stored
from orbitflow.llm.mixing import mix_sources
from orbitflow.llm.packing import pack_documents
from orbitflow.llm.quality import keep_good
from orbitflow.llm.simhash import drop_near_duplicates
from orbitflow.llm.tokens import default_tokenizer
from orbitflow.llm.toxicity import drop_toxic


def _labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/labels.parquet")


def drop_poor(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leaves out documents that the quality classifier rejects."""
    return keep_good(docs, _labels(spark, tables_dir))


def drop_insults(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leaves out documents that the toxicity classifier rejects."""
    return drop_toxic(docs, _labels(spark, tables_dir))


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats documents so that small sources weigh more, and shuffles them."""
    return mix_sources(docs, copy=None)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Packs the documents' token ids into sequences of 4096."""
    return pack_documents(docs, default_tokenizer(), keep_ids=True)


STAGES = [
    ("quality", drop_poor),
    ("toxicity", drop_insults),
    ("near_duplicates", drop_copies),
    ("source_mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to ``documents``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
