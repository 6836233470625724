"""A text quality score from a sparse ensemble of readable rules.

Shallow decision trees over text statistics propose rules (each path is a
conjunction of thresholds), a lasso logistic regression keeps the few that
matter, and the score is a plain column expression over the statistics.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from orbitflow.llm.common import fold, release_prepared, schema_with, small_batches, spare_name
from orbitflow.llm.rules import RuleModel, fit_rules
from orbitflow.llm.vectors import matrix

STATISTICS = (
    "words", "word_bytes", "distinct_words", "top_word", "capitals", "symbols", "doubled_symbols", "bars",
    "digits", "repeated_lines", "line_words", "sentence_ends",
)
CAPITALS = bytes(range(65, 91))
DIGITS = b"0123456789"
SYMBOLS = bytes(b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in ".,'")
DOUBLED = re.compile(rb"([!-/:-@\[-`{-~])\1")

# Labelled documents that the rules are learned from, at most.
TRAINING_ROWS = 20_000


def text_statistics(text: str | None) -> list[float]:
    """The ``STATISTICS`` of a whole text; all but the first are per word or
    per byte, so that they don't depend on its length. Empty texts have zeros."""
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    if not words:
        return [0.0] * len(STATISTICS)
    counts = Counter(words)
    lines = [line for line in data.split(b"\n") if line.strip()]
    n, size = len(words), len(data)
    without = lambda bytes_: (size - len(data.translate(None, bytes_))) / size
    return [
        float(np.log1p(n)), (size - n + 1) / n, len(counts) / n, max(counts.values()) / n, without(CAPITALS), without(SYMBOLS),
        len(DOUBLED.findall(data)) / n, data.count(b"|") / n, without(DIGITS), 1 - len(set(lines)) / len(lines),
        float(np.log1p(n / len(lines))), (data.count(b".") + data.count(b",")) / n,
    ]


def with_statistics(docs: DataFrame, name: str) -> DataFrame:
    """Adds the array ``name`` with the statistics of ``text``."""
    at = docs.columns.index("text")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_prepared()
        for batch in small_batches(batches):
            found = pa.array([text_statistics(text.as_py()) for text in batch.column(at)], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, found], [*batch.schema.names, name])

    return docs.mapInArrow(measure, schema_with(docs, name, ArrayType(DoubleType())))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int = TRAINING_ROWS, folds: int = 5) -> DataFrame:
    """``doc_id, text, label`` of at most ``rows`` labelled documents, chosen by
    the hash of their ids; none is from fold 0, which is held out. Labels that
    are null or differ between rows of a document are left out."""
    found = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & (fold("doc_id", folds) != 0))
    found = found.groupBy("doc_id").agg(F.min(label).alias("label"), F.max(label).alias("other")).where("label = other")
    chosen = found.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows).select(F.col("doc_id").alias("id"), F.col("label").cast("double"))
    # Bounded by ``rows``, so it can go to every task.
    return docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("id")).drop("id")


def learn_quality(sample: DataFrame) -> RuleModel:
    """Learns rules from ``text`` and ``label`` (0 or 1) of a bounded sample."""
    rows = with_statistics(sample.select("text", "label"), "stats").select("stats", "label").toArrow()
    return fit_rules(matrix(rows.column(0)), rows.column(1).to_numpy())


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, label: str = "quality") -> DataFrame:
    """Per document: ``doc_id``, ``held_out`` (no label of it was learned
    from), ``score`` from 0 to 1, and ``predicted``, 1 where the score reaches
    ``threshold``. Null texts count as empty ones."""
    model = learn_quality(labelled_sample(docs, labels, label))
    scored = with_statistics(docs.select("doc_id", "text"), "stats").select("doc_id", model.score("stats").alias("score"))
    return scored.select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` whose quality score reaches ``threshold``."""
    model = learn_quality(labelled_sample(docs, labels, "quality"))
    name = spare_name(docs.columns, "stats")
    return with_statistics(docs, name).where(model.score(name) >= threshold).drop(name)
