"""Missing-value tests.

A value is missing when it is NULL, or NaN in a float or double column. NaN is only tested on
floating columns: ``isnan`` on dates, timestamps or booleans fails analysis, and on strings it
raises under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def is_float_type(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.FloatType, T.DoubleType))


def _dtype(df: DataFrame, name: str) -> T.DataType:
    return df.schema[name].dataType


def is_missing(df: DataFrame, name: str) -> Column:
    """True when ``name`` is NULL, or NaN for a float/double column; never NULL."""
    col = F.col(name)
    if is_float_type(_dtype(df, name)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def missing_to_null(df: DataFrame, name: str) -> Column:
    """The column as a double, with NaN mapped to NULL (the input to every statistic)."""
    col = F.col(name)
    if is_float_type(_dtype(df, name)):
        return F.when(~F.isnan(col), col.cast("double"))
    return col.cast("double")
