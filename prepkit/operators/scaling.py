"""Column scaling fitted on complete rows: standardization and min-max rescaling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prepkit.operators.correlation import complete_rows
from prepkit.operators.ordered import attach_row


def _complete(df: DataFrame, cols):
    from prepkit.functions.missing import is_missing

    cond = F.lit(True)
    for c in cols:
        cond = cond & ~is_missing(df, c)
    return cond


def standardize(df: DataFrame, cols, keep=()) -> DataFrame:
    """``(x - mean) / sample stddev`` per column, fitted on rows complete in all ``cols``.

    A constant column becomes 0; a row missing any column gets NULL in all of them. Output
    ``(keep..., cols...)`` as doubles, one row per input row.
    """
    cols = list(cols)
    stats = complete_rows(df, cols).agg(
        *[F.avg(F.col(c).cast("double")).alias(f"__m{i}") for i, c in enumerate(cols)],
        *[F.stddev_samp(F.col(c).cast("double")).alias(f"__s{i}") for i, c in enumerate(cols)],
    )
    joined = attach_row(df.withColumn("__ok", _complete(df, cols)), stats, "left")
    out = []
    for i, c in enumerate(cols):
        s = F.col(f"__s{i}")
        z = F.when(s.isNull() | (s == 0), F.lit(0.0)).otherwise((F.col(c).cast("double") - F.col(f"__m{i}")) / s)
        out.append(F.when(F.col("__ok"), z).alias(c))
    return joined.select(*keep, *out)


def minmax_scale(df: DataFrame, cols, keep=()) -> DataFrame:
    """``(x - min) / (max - min)`` per column, fitted on rows complete in all ``cols``.

    A constant column becomes 0.5; a row missing any column gets NULL in all of them.
    """
    cols = list(cols)
    stats = complete_rows(df, cols).agg(
        *[F.min(F.col(c).cast("double")).alias(f"__lo{i}") for i, c in enumerate(cols)],
        *[F.max(F.col(c).cast("double")).alias(f"__hi{i}") for i, c in enumerate(cols)],
    )
    joined = attach_row(df.withColumn("__ok", _complete(df, cols)), stats, "left")
    out = []
    for i, c in enumerate(cols):
        lo, hi = F.col(f"__lo{i}"), F.col(f"__hi{i}")
        z = F.when(hi == lo, F.lit(0.5)).otherwise((F.col(c).cast("double") - lo) / (hi - lo))
        out.append(F.when(F.col("__ok"), z).alias(c))
    return joined.select(*keep, *out)
