"""Cleaning: clipping to quantile bounds (winsorization) and group-mean imputation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prepkit.functions.missing import is_float_type, is_missing, missing_to_null
from prepkit.operators.joins import lookup_join
from prepkit.operators.ordered import attach_row, quantiles, small_table
from prepkit.operators.profile import long_values


def quantile_bounds(df: DataFrame, cols, tail: float = 0.005, rel_error: float = 1e-4) -> DataFrame:
    """``(column_name, low, high)``: the ``tail`` and ``1 - tail`` quantiles of each column.

    Bounds are observed non-missing values, exact at sorted position ceil(q * n) when
    ``rel_error`` is 0 and otherwise within ``rel_error * n`` ranks of it.
    """
    if not 0 <= tail < 0.5:
        raise ValueError("tail must lie in [0, 0.5)")
    if rel_error > 0 and tail > 0 and rel_error >= tail:
        # With an error as large as the tail, the sketch may return the minimum and maximum,
        # so nothing would be clipped.
        raise ValueError("rel_error must be smaller than tail")
    long = long_values(df, cols)
    q = quantiles(long, "value", [tail, 1.0 - tail], ["column_name"], rel_error)
    return q.select("column_name", F.col("quantiles")[0].alias("low"), F.col("quantiles")[1].alias("high"))


def apply_bounds(df: DataFrame, bounds: DataFrame, cols) -> DataFrame:
    """Clip ``cols`` to per-column ``(column_name, low, high)`` bounds; all other columns and
    the column order are kept. NULL and NaN stay as they are; clipped columns become doubles.
    A column with no bounds row (it had no values) is left unchanged."""
    cols = list(cols)
    wide = bounds.groupBy().agg(
        *[F.max(F.when(F.col("column_name") == c, F.col("low"))).alias(f"__lo{i}") for i, c in enumerate(cols)],
        *[F.max(F.when(F.col("column_name") == c, F.col("high"))).alias(f"__hi{i}") for i, c in enumerate(cols)],
    )
    # One row of bounds, attached as literals.
    joined = attach_row(df, wide, "left")
    clipped = {}
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        lo, hi = F.col(f"__lo{i}"), F.col(f"__hi{i}")
        keep = x.isNull() | (F.isnan(x) if is_float_type(df.schema[c].dataType) else F.lit(False))
        clipped[c] = F.when(keep, x).when(x < lo, lo).when(x > hi, hi).otherwise(x)
    return joined.withColumns(clipped).select(*df.columns)


def winsorize(df: DataFrame, cols, tail: float = 0.005, rel_error: float = 1e-4):
    """Clip each column to its ``tail`` and ``1 - tail`` quantiles, keeping every row.

    All bounds come from the unclipped input, in one aggregate over all columns. Returns
    ``(clipped_table, bounds)`` where bounds is ``(column_name, low, high)``.
    """
    bounds = small_table(quantile_bounds(df, cols, tail, rel_error), label="clip-bounds")
    return apply_bounds(df, bounds, cols), bounds


def impute_group_mean(df: DataFrame, cols, by) -> DataFrame:
    """Fill missing values (NULL, or NaN in doubles) with the mean of the row's group.

    Means skip missing values. A NULL key is a group of its own, so no row is dropped, and a
    group with no observed value stays NULL. Filled columns become doubles; the column order
    is kept. The means are a small aggregate, joined back by broadcast when their row count is
    small (checked), otherwise by a shuffle join with hot groups salted.
    """
    cols = list(cols)
    by = [by] if isinstance(by, str) else list(by)
    means = df.groupBy(*by).agg(*[F.avg(missing_to_null(df, c)).alias(f"__mean{i}") for i, c in enumerate(cols)])
    joined = lookup_join(df, small_table(means, label="group-means"), by, "left")
    filled = {
        c: F.when(is_missing(df, c), F.col(f"__mean{i}")).otherwise(F.col(c).cast("double"))
        for i, c in enumerate(cols)
    }
    return joined.withColumns(filled).select(*df.columns)
