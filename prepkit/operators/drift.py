"""Drift of a score's distribution from its own beginning."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prepkit.operators.joins import lookup_join
from prepkit.operators.ordered import count_below, exact_quantiles

# A bin's share counts as at least this much, so that an empty bin doesn't make the index infinite.
LEAST_SHARE = 1e-4


def stability_index(df: DataFrame, score: str, group: str, period: str, bins: int = 10) -> DataFrame:
    """``(group, period, n, psi)``: the population stability index of each period against its group's first.

    The first period's exact quantiles cut the scores into ``bins`` parts; a score lies in the part given by the
    number of edges strictly below it, so equal edges act as one. With a and b the shares of a part in the period
    and in the first one, each at least ``LEAST_SHARE``, the index is the sum of (a - b) * ln(a / b): 0 in the first
    period and never negative. Rows with a NULL or NaN score, or a NULL period, are left out.
    """
    rows = df.where(F.col(score).isNotNull() & ~F.isnan(score) & F.col(period).isNotNull()).select(group, period, score)
    first = rows.groupBy(group).agg(F.min(period).alias("__first"))
    edges = exact_quantiles(
        lookup_join(rows, first, [group]).where(F.col(period) == F.col("__first")), score, [k / bins for k in range(1, bins)], [group])
    binned = lookup_join(rows, edges.drop("n"), [group]).withColumn("__bin", count_below(F.col("quantiles"), F.col(score), bins - 1))
    counts = binned.groupBy(group, period).agg(F.count("*").alias("n"), F.array(*[F.count_if(F.col("__bin") == k) for k in range(bins)]).alias("__n"))
    shares = F.transform("__n", lambda x: F.greatest(x / F.col("n"), F.lit(LEAST_SHARE)))
    begun = F.first("__share").over(Window.partitionBy(group).orderBy(period))
    terms = F.zip_with("__share", "__begun", lambda a, b: (a - b) * F.ln(a / b))
    return counts.withColumn("__share", shares).withColumn("__begun", begun).select(
        group, period, "n", F.aggregate(terms, F.lit(0.0), lambda total, x: total + x).alias("psi"))
