"""Vector columns as matrices inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orbitflow.llm.common import stored


def usable(column: str) -> Column:
    """True for vectors that have components, all of them finite numbers."""
    bad = F.exists(column, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(column) > 0) & ~bad, F.lit(False))


def one_row_each(vectors: DataFrame, *columns: str) -> DataFrame:
    """The columns named, stored, with one row for each ``vec_id``."""
    return stored(vectors.select("vec_id", *columns).dropDuplicates(["vec_id"]), "vectors")


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """The vectors as rows of doubles. Shorter ones are filled up with zeros,
    which changes neither inner products nor lengths."""
    whole = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = whole.value_lengths().to_numpy()
    values = whole.flatten().to_numpy(zero_copy_only=False).astype(float)
    if len(sizes) and (sizes == sizes[0]).all():
        return values.reshape(len(sizes), -1)
    out = np.zeros((len(sizes), int(sizes.max(initial=0))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = values
    return out
