"""Helpers for tables with a vector in every row."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite(vector: str) -> Column:
    """True where the vector is not null, not empty and holds only finite numbers."""
    v = F.col(vector)
    fine = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(v) > 0) & fine, F.lit(False))


def usual_length(df: DataFrame, vector: str) -> int:
    """The most frequent length of the vectors (the smaller one in a tie), 0 for no rows."""
    sizes = df.groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), "size").first()
    return sizes["size"] if sizes else 0


def matrix(column: pa.Array, dtype=np.float64) -> np.ndarray:
    """Rows x dimensions of an Arrow column of lists of one length."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1).astype(dtype, copy=False)
