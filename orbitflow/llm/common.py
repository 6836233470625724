"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from orbitflow.session import new_work_dir


def spare_name(columns: Iterable[str], name: str) -> str:
    """``name``, or ``name`` with underscores added until no column has it.
    Spark compares names without regard to case."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name += "_"
    return name


def schema_with(df: DataFrame, name: str, kind: DataType) -> StructType:
    """The schema of ``df`` with one more column."""
    return StructType([*df.schema.fields, StructField(name, kind)])


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back. This cuts the
    lineage, survives lost executors, and tells Spark the table's true size,
    so that it broadcasts the table only where that is small."""
    spark: SparkSession = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


# Rows that a table may have to be sent whole to every task.
SENT_ROWS = 100_000


def to_join(df: DataFrame, rows: int) -> DataFrame:
    """``df``, of at most ``rows`` rows, as one side of a join. Spark judges a table
    by the size of its files, of which its rows can take many times in memory, and
    gathers it on the driver to send it out. Larger tables are merged instead."""
    return df if rows <= SENT_ROWS else df.hint("merge")


def fold(key: str, folds: int) -> Column:
    """The fold of a row: CRC-32 of its key as text, modulo ``folds``."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % folds


def small_batches(batches: Iterable[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in shorter batches, so that what a task makes of one
    batch, and what Spark reads back at once, stays small."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


_prepared: dict[object, object] = {}


def prepared(key: object, make: Callable[[], Any]) -> Any:
    """What ``make`` returns, kept in this Python worker from task to task.
    Spark uses a worker for many jobs: only the last thing prepared stays."""
    if key not in _prepared:
        _prepared.clear()
        _prepared[key] = make()
    return _prepared[key]


def release_prepared() -> None:
    """Frees what an earlier job prepared in this Python worker."""
    _prepared.clear()


def sorted_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Cuts a partition sorted by ``key`` (never null) into one table per key.
    Holds one batch and the group that is still open."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        if held and held[-1].column(key)[-1].as_py() != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        for start, end in zip(cuts[:-1], cuts[1:], strict=True):
            held.append(batch.slice(start, end - start))
            if end < len(keys):
                yield pa.Table.from_batches(held)
                held = []
    if held:
        yield pa.Table.from_batches(held)


ARRAYS = "part long, counts binary"


def array_row(part: int, counts: np.ndarray) -> pa.RecordBatch:
    """An array of longs as a row of ``ARRAYS``."""
    return pa.RecordBatch.from_arrays([pa.array([part]), pa.array([counts.astype(np.int64).tobytes()], pa.binary())], ["part", "counts"])


def array_sums(rows: DataFrame, tasks: int = 16) -> dict[int, np.ndarray]:
    """Adds up the arrays of each part; tasks do the adding, and hold one sum for
    each of their parts."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                values = np.frombuffer(counts.as_buffer(), np.int64)
                if part in sums:
                    sums[part] += values
                else:
                    sums[part] = values.copy()
        for part, values in sums.items():
            yield array_row(part, values)

    summed = rows.repartition(tasks, "part").mapInArrow(add, ARRAYS)
    return {row.part: np.frombuffer(row.counts, np.int64) for row in summed.collect()}
