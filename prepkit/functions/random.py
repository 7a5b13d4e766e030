"""Reproducible pseudo-random draws from a row key.

A seeded ``rand()`` depends on how rows are partitioned, so a recomputed or repartitioned plan
would draw differently. Hashing a stable key instead gives the same draw for the same key on any
run, partitioning or executor, which is what splits, folds, subsamples and permutations need.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_53 = float(2**53)


def uniform_draw(purpose: str, seed: int, *parts) -> Column:
    """A uniform double in [0, 1) hashed from ``purpose``, ``seed`` and the given columns.

    ``purpose`` keeps draws for different uses (split, fold, subsample, shuffle) independent.
    The 53 high bits of a 64-bit xxhash fill the mantissa of the double exactly.
    """
    cols = [F.lit(purpose), F.lit(int(seed))]
    for part in parts:
        cols.append(part if isinstance(part, Column) else F.col(part))
    bits = F.shiftrightunsigned(F.xxhash64(*cols), 11)
    return bits.cast("double") / F.lit(_TWO_POW_53)
