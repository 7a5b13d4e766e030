"""Vectors with whole-number components, so that products and distances are exact on any machine."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# With sums of squares below this, inner products are exact in double precision and distances in 64 bits.
LONGEST = 2.0**52


def whole_vectors(rows: DataFrame, column: str, scale: float, size: int | None = None) -> DataFrame:
    """``rows`` with ``column`` as ``array<long>``: each component x becomes floor(scale * x), x as double.

    Rows are left out whose vector is null or empty, has a component that is null or not finite, has another
    length than ``size`` (if given), or is so long that its products would not be exact."""

    def scaled(x: Column) -> Column:
        return F.floor(x.cast("double") * F.lit(float(scale)))

    def fits(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * scale) < LONGEST)

    length = F.size(column) > 0 if size is None else F.size(column) == size
    whole = rows.where(F.col(column).isNotNull() & length & F.forall(column, fits)).withColumn(column, F.transform(column, scaled))
    squares = F.aggregate(column, F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    return whole.where(squares < LONGEST)


def matrix(vectors: pa.Array, dtype=np.float64, width: int | None = None) -> np.ndarray:
    """A list array as one row of numbers for each vector. Those shorter than ``width`` (by default the longest) end in zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(sizes), int(sizes.max(initial=0)) if width is None else width), dtype)
    out[np.arange(out.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out
