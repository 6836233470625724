"""Compares the members of many buckets without a bucket having to fit a task.

A bucket of at most ``block`` members is one unit of work. A larger one is cut
into blocks, and every two of its blocks meet in a unit of their own, so each
pair of members is compared exactly once, a unit's size is bounded, and the
units of a huge bucket spread over all tasks. Buckets of one member are
dropped before their rows move.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitflow.llm.common import sorted_groups, stored, to_join

BLOCK = 512


def comparison_units(rows: DataFrame, bucket: str, member: str, block: int = BLOCK) -> DataFrame:
    """The rows of each unit; ``dealt_out`` then brings them together.

    ``bucket`` is a long; ``member`` tells a bucket's rows apart. Adds ``unit``
    and ``side``: rows on side 0 are compared with those on side 1, or in a
    unit without sides (-1) all with each other.
    """
    sizes = stored(rows.groupBy(bucket).agg(F.count("*").alias("members")).where("members > 1"), "bucket-sizes")
    blocks = F.ceil(F.col("members") / block).cast("int")
    own = F.pmod(F.xxhash64(F.col(member), F.lit(5)), blocks).cast("int")
    meet = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.struct(
            F.xxhash64(F.col(bucket), F.least("own", other), F.greatest("own", other)).alias("unit"),
            F.when(F.col("own") < other, 0).when(F.col("own") > other, 1).otherwise(-1).alias("side"),
        ),
    )
    return (
        rows.join(to_join(sizes, sizes.count()), bucket)
        .withColumns({"blocks": blocks, "own": own})
        .select(*rows.columns, F.inline(meet))
    )


def dealt_out(units: DataFrame) -> DataFrame:
    """Brings the rows of each unit together, one after the other."""
    return units.repartition("unit").sortWithinPartitions("unit")


class Unit:
    """The rows of one unit."""

    def __init__(self, table: pa.Table) -> None:
        self.table = table
        self.side = table.column("side").to_numpy()

    def column(self, name: str) -> pa.ChunkedArray:
        return self.table.column(name)

    def sides(self) -> tuple[np.ndarray, np.ndarray]:
        """The rows to compare with each other; twice the same array where
        all rows of the unit are to be compared."""
        if self.side[0] < 0:
            every = np.arange(len(self.side))
            return every, every
        return np.flatnonzero(self.side == 0), np.flatnonzero(self.side == 1)


def in_units(batches: Iterator[pa.RecordBatch]) -> Iterator[Unit]:
    for table in sorted_groups(batches, "unit"):
        if table.num_rows > 1:
            yield Unit(table)


def joining_links(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """The links among ``(a[i], b[i])`` that are needed to hold together what
    all of them do: fewer than ``size``, the number of rows."""
    root, found = np.arange(size), []
    order = np.argsort(a, kind="stable")
    starts = np.flatnonzero(np.diff(a[order], prepend=-1))
    for at, row in enumerate(a[order][starts]):
        others = b[order][starts[at] : starts[at + 1] if at + 1 < len(starts) else None]
        groups, first = np.unique(root[others], return_index=True)
        new = groups != root[row]
        found += [(row, other) for other in others[first[new]]]
        root[np.isin(root, groups[new])] = root[row]
    return np.array(found, np.int64).reshape(-1, 2)
