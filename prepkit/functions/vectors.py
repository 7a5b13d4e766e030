"""Vector helpers: stored sparse vectors to dense arrays, and class probabilities."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column
from pyspark.sql import functions as F


# Largest size for which the dense array is built from a fixed list of expressions.
UNROLL_LIMIT = 512


def sparse_to_dense(size: Column, indices: Column, values: Column, dtype: str = "float",
                    max_size: int | None = None) -> Column:
    """Dense array of ``size`` elements from 0-based ``indices`` and their ``values``.

    Slots not listed are 0. The result is NULL when either list is NULL, the lists differ in
    length, an index lies outside 0..size-1 or an index repeats. Each element is cast to
    ``dtype`` (single precision by default).

    With ``max_size`` (an upper bound of ``size``, at most ``UNROLL_LIMIT``) the array is built
    from a fixed list of per-slot expressions, which Spark code-generates; otherwise a
    per-slot array lambda is used, which Spark interprets element by element.
    """
    n = F.size(indices)
    valid = (
        size.isNotNull()
        & (size >= 0)
        & indices.isNotNull()
        & values.isNotNull()
        & (n == F.size(values))
        & (F.size(F.array_distinct(indices)) == n)
        & F.forall(indices, lambda i: i.isNotNull() & (i >= 0) & (i < size))
    )

    def slot(i):
        return F.coalesce(F.get(values, F.array_position(indices, i).cast("int") - 1), F.lit(0.0)).cast(dtype)

    lambda_dense = F.transform(F.sequence(F.lit(0), size - 1), slot)
    empty = F.array().cast(f"array<{dtype}>")
    if max_size is not None and 0 < max_size <= UNROLL_LIMIT:
        unrolled = F.slice(F.array(*[slot(F.lit(i)) for i in range(max_size)]), 1, size)
        dense = F.when(size <= max_size, unrolled).otherwise(lambda_dense)
    else:
        dense = lambda_dense
    return F.when(valid & (size == 0), empty).when(valid, dense)


def vector_to_dense(vec: Column, dtype: str = "float32") -> Column:
    """An MLlib vector (sparse or dense) as a plain array."""
    return vector_to_array(vec, dtype)


def probability_of(probability: Column, label_index: int = 1) -> Column:
    """The probability of one class from an MLlib probability vector, in double precision."""
    return vector_to_array(probability, "float64")[label_index]
