"""Vectors inside tasks: an Arrow column of number lists as rows of a matrix."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def integer_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """(vec_id, v): floor(scale * x) of each component; vectors that are null or have a null or non-finite component are left out."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * F.lit(float(scale))))
    return vectors.where(F.col("embedding").isNotNull() & usable).select("vec_id", whole.alias("v"))


def matrix(column: pa.Array, width: int, kind: type = np.float64) -> np.ndarray:
    """Vectors as rows of at least `width` numbers, filled up with zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(lengths), max(width, int(lengths.max(initial=0)))), kind)
    out[np.arange(out.shape[1]) < lengths[:, None]] = column.flatten().to_numpy()
    return out
