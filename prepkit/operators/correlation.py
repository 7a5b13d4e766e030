"""Correlation matrices as long tables, and each feature's strongly correlated partners."""

from __future__ import annotations

import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from prepkit.functions.missing import is_missing


def complete_rows(df: DataFrame, cols) -> DataFrame:
    """Rows with no missing value (NULL, or NaN in float/double) in any of ``cols``."""
    cond = None
    for c in cols:
        term = ~is_missing(df, c)
        cond = term if cond is None else cond & term
    return df.where(cond)


def correlation_matrix(
    df: DataFrame,
    cols,
    method: str = "pearson",
    names=None,
    name_type: T.DataType = T.StringType(),
    a_col: str = "feature_a",
    b_col: str = "feature_b",
) -> DataFrame:
    """Pearson or Spearman correlation of every ordered pair of ``cols``, diagonal included.

    Rows missing any column are dropped first. Spearman is Pearson on average ranks, which
    :func:`average_ranks` computes without sorting whole tie groups in one task. MLlib then
    computes the Pearson matrix with a tree aggregate; only the d x d matrix reaches the
    driver. A constant column gives NULL correlations (never NaN).
    Output ``(feature_a, feature_b, corr)``.
    """
    cols = list(cols)
    names = list(names) if names is not None else cols
    kept = complete_rows(df, cols).select(*[F.col(c).cast("double").alias(f"__c{i}") for i, c in enumerate(cols)])
    inner = [f"__c{i}" for i in range(len(cols))]
    if method == "spearman":
        kept, distinct = average_ranks(kept, inner, with_distinct=True)
        varying = [distinct.get(c, 0) > 1 for c in inner]
        method = "pearson"
    else:
        spread = kept.agg(*[(F.min(c) < F.max(c)).alias(c) for c in inner]).head()
        varying = [bool(spread[c]) for c in inner]
    vec = VectorAssembler(inputCols=inner, outputCol="__vec").transform(kept)
    row = Correlation.corr(vec, "__vec", method).head() if any(varying) else None
    return matrix_to_long(df.sparkSession, row, names, name_type, a_col, b_col, varying)


def average_ranks(df: DataFrame, cols, with_distinct: bool = False):
    """Replace each of ``cols`` (non-missing doubles) by its average rank: tied values share the
    mean of the ranks they occupy.

    One pass counts every (column, value); running totals over those counts give each value's
    rank (``cum - (n - 1) / 2``), slice by slice, so a tie group of any size is one row. Each
    column then looks its ranks up in a join that broadcasts small rank tables and salts hot
    values in large ones. With ``with_distinct``, the number of distinct values of each
    column is returned as well.
    """
    from prepkit.operators.joins import lookup_join, splits_from_counts
    from prepkit.operators.ordered import running_totals, value_table, work_table
    from prepkit.operators.profile import long_values

    cols = list(cols)
    values = value_table(long_values(df, cols), "value", ["column_name"])
    ranks = running_totals(values, "__v", ["__n"], ["column_name"], materialized=True)
    ranks = work_table(
        ranks.select("column_name", "__v", "__n", "total___n", (F.col("cum___n") - (F.col("__n") - 1) / 2.0).alias("__rank")),
        "average-ranks",
    )
    out = df
    for c in cols:
        mine = ranks.where(F.col("column_name") == c)
        table = mine.select(F.col("__v").alias(c), F.col("__rank").alias(f"__rank_{c}"))
        # Exact counts per value are at hand, so hot values need no extra pass over the rows.
        splits = splits_from_counts(mine, "__v", "__n", "total___n")
        out = lookup_join(out, table, [c], "inner", splits=splits)
    ranked = out.select(*[F.col(f"__rank_{c}").alias(c) if c in cols else F.col(c) for c in df.columns])
    if not with_distinct:
        return ranked
    distinct = {r.column_name: r["count"] for r in ranks.groupBy("column_name").count().collect()}
    return ranked, distinct


def matrix_to_long(spark, row, names, name_type, a_col, b_col, varying=None) -> DataFrame:
    """A d x d correlation matrix as ``(a, b, corr)`` rows; NaN, and every entry of a column
    listed as not varying, become NULL."""
    schema = T.StructType(
        [T.StructField(a_col, name_type, False), T.StructField(b_col, name_type, False), T.StructField("corr", T.DoubleType(), True)]
    )
    d = len(names)
    if row is None:
        values = [[None] * d for _ in range(d)]
    else:
        values = row[0].toArray().tolist()
    rows = []
    for i in range(d):
        for j in range(d):
            v = values[i][j]
            if varying is not None and not (varying[i] and varying[j]):
                v = None
            rows.append((names[i], names[j], None if v is None or math.isnan(v) else float(v)))
    return spark.createDataFrame(rows, schema)


def correlated_features(corr: DataFrame, upper: float = 0.75, lower: float = -0.75) -> DataFrame:
    """Each feature's partners with corr >= ``upper`` or <= ``lower`` (inclusive).

    Self-pairs are removed and a NULL correlation never qualifies. Partners are ranked by
    descending |corr|, positive first on ties, then by name. A feature without partners keeps
    one row with NULL partner, corr and rank. Output ``(feature, partner, corr, rank)``.
    """
    pairs = corr.where(
        (F.col("feature_a") != F.col("feature_b"))
        & F.col("corr").isNotNull()
        & ((F.col("corr") >= upper) | (F.col("corr") <= lower))
    )
    order = Window.partitionBy("feature_a").orderBy(
        F.abs("corr").desc(), F.col("corr").desc(), F.col("feature_b")
    )
    ranked = pairs.select(
        F.col("feature_a").alias("feature"),
        F.col("feature_b").alias("partner"),
        "corr",
        F.row_number().over(order).cast("int").alias("rank"),
    )
    features = corr.select(F.col("feature_a").alias("feature")).distinct()
    return features.join(ranked, "feature", "left").select("feature", "partner", "corr", "rank")


def screen_correlations(df: DataFrame, cols, method: str = "spearman", upper: float = 0.75, lower: float = -0.75) -> DataFrame:
    """Correlate ``cols`` and list each column's strongly correlated partners, ranked."""
    return correlated_features(correlation_matrix(df, cols, method), upper, lower)
