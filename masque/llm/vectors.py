"""Vectors as whole numbers, so that distances and means are exact wherever they are computed."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Larger components are cut off here; up to it, double precision holds every squared distance exactly.
LARGEST = 1 << 23


def whole_vectors(vectors: DataFrame, factor: int, id: str = "vec_id", vector: str = "embedding", *more: str) -> DataFrame:
    """``id``, ``more`` columns and ``v``, each component x of the vector as floor(factor * x).

    Rows whose vector is null, or holds null, NaN or infinite components, are left out.
    """
    def odd(x):
        return x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))

    def whole(x):
        return F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(x.cast("double") * factor))).cast("int")

    return vectors.where(F.col(vector).isNotNull() & ~F.exists(vector, odd)).select(
        F.col(id).alias("id"), *more, F.transform(vector, whole).alias("v"))


def rows_of(column: pa.ListArray, width: int) -> np.ndarray:
    """A column of lists, all ``width`` long, as one array of that many columns."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def lists_of(rows: np.ndarray, kind: pa.DataType) -> pa.Array:
    """The reverse of ``rows_of``."""
    ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(rows.ravel(), kind))


def sums_by(groups: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """The sum of ``values``' rows for each of the ``n`` groups."""
    return np.stack([np.bincount(groups, column, n) for column in values.T], axis=1).astype(np.int64)
