"""The corpus operators applied to whole tables, with production settings.

Each job takes ``(spark, tables_dir)`` and reads the tables it names there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitflow.llm import binary_codes, byte_pairs, mixing, packing, quality, scoring, simhash, token_files, top_scores, toxicity
from orbitflow.llm.tokens import default_tokenizer
from orbitflow.session import new_work_dir


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vector's links to near-duplicates of its label, and its group."""
    return binary_codes.near_duplicate_vectors(_table(spark, tables_dir, "embeddings"))


def best_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five vectors most like every fiftieth vector."""
    return top_scores.top_scores(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and group of near-duplicates."""
    return simhash.near_duplicates(_table(spark, tables_dir, "documents"))


def token_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes every document's token ids to compressed token files, reads them
    back, and gives each document's place, length and checksum."""
    folder = new_work_dir(spark, "tokens")
    token_files.write_token_files(_table(spark, tables_dir, "documents"), folder, default_tokenizer())
    return token_files.read_token_files(spark, folder, keep_ids=False)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document's tokens in sequences of 4096."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"), default_tokenizer())


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents, repeated so that small sources weigh more, and shuffled."""
    return mixing.mix_sources(_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document."""
    return quality.score_quality(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document."""
    return toxicity.score_toxicity(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How probable every document is to a language model of the corpus."""
    return scoring.score_texts(_table(spark, tables_dir, "documents"))


def byte_pair_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded to byte-level BPE ids and decoded again, as digests."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return byte_pairs.text_digests(docs, default_tokenizer("byte_bpe_multi_50k.tiktoken"))
