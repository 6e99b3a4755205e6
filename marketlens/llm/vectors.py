"""Vectors held in an array column."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """Whether a vector has components and none is null, NaN or infinite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def dimensions(vectors: DataFrame, column: str) -> int:
    """The one length of all vectors, 0 without any; different lengths are an error."""
    size = F.size(column)
    least, most = vectors.agg(F.min(size), F.max(size)).first()
    if least != most:
        raise ValueError(f"vectors of {least} to {most} components; all must have the same number")
    return least or 0


def matrix(column: pa.Array) -> np.ndarray:
    """The vectors of a batch as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
