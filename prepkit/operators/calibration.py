"""Calibration of scores: the rate at which their label occurs, as a curve that never falls.

The curve is the isotonic least-squares fit. Neighbouring scores whose rates fall are pooled until none
do. The order of pooling doesn't matter, so slices of the scores are pooled side by side first, and then what is
left of them. Labels are 0 or 1, so n of them leave at most about n^(2/3) pools: rising rates need ever larger pools.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prepkit.operators.joins import lookup_join
from prepkit.operators.ordered import running_totals, work_table


def pool_falling(pools, out: list[list]) -> None:
    """Append ``(low, high, n, positives)``, in ascending order, to the pools in ``out``, and merge neighbours until rates rise strictly."""
    for low, high, n, positives in pools:
        while out and out[-1][3] * n >= positives * out[-1][2]:
            low, _, before, more = out.pop()
            n, positives = n + before, positives + more
        out.append([low, high, n, positives])


def calibration_curve(df: DataFrame, score: str, label: str, group: str) -> DataFrame:
    """``(group, piece, low, high, n, rate)``: each group's curve as pieces numbered from 1, with one rate from score ``low`` to ``high``.

    Rows with a NULL label, or a NULL or NaN score, are left out; all others weigh the same, and label 1 is what is counted.
    """
    rows = df.where(F.col(label).isNotNull() & F.col(group).isNotNull() & F.col(score).isNotNull() & ~F.isnan(score))
    counts = rows.groupBy(group, F.col(score).alias("low")).agg(F.col("low").alias("high"), F.count("*").alias("n"), F.count_if(F.col(label) == 1).alias("positives"))
    columns = ["low", "high", "n", "positives"]
    schema = f"`{group}` {df.schema[group].dataType.simpleString()}, low double, high double, n long, positives long"

    def pool(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pools: dict = {}
        for batch in batches:
            for name, part in batch.groupby(group, sort=False):
                pool_falling(zip(*(part[c].tolist() for c in columns)), pools.setdefault(name, []))
        for name, found in pools.items():
            yield pd.DataFrame([(name, *p) for p in found], columns=[group, *columns])

    slices = counts.repartitionByRange(group, "low").sortWithinPartitions(group, "low").mapInPandas(pool, schema)
    pools = slices.repartition(group).sortWithinPartitions(group, "low").mapInPandas(pool, schema)
    piece = F.row_number().over(Window.partitionBy(group).orderBy("low"))
    return pools.select(group, piece.cast("long").alias("piece"), "low", "high", "n", (F.col("positives") / F.col("n")).alias("rate"))


def calibrate(df: DataFrame, curve: DataFrame, score: str, group: str, out: str = "calibrated") -> DataFrame:
    """``df`` with the rate that its group's ``curve`` (see :func:`calibration_curve`) gives its score.

    Between two pieces the rate rises in a straight line; beyond the ends it stays. NULL without a curve or for a NULL or NaN score.
    Each different score is looked up once: the number of pieces that begin at or below it is a running total, which no task computes for a whole group.
    """
    known = df.where(F.col(group).isNotNull() & F.col(score).isNotNull() & ~F.isnan(score)).select(group, F.col(score).alias("__score"), F.lit(0).alias("__begins"))
    begins = curve.select(group, F.col("low").alias("__score"), F.lit(1).alias("__begins"))
    points = work_table(known.union(begins).groupBy(group, "__score").agg(F.max("__begins").alias("__begins")), "scores")
    placed = running_totals(points, "__score", ["__begins"], [group], materialized=True).select(
        group, "__score", F.greatest("cum___begins", F.lit(1)).cast("long").alias("piece"))
    following = Window.partitionBy(group).orderBy("piece")
    pieces = curve.select(group, "piece", "high", "rate", F.lead("low").over(following).alias("__next"), F.lead("rate").over(following).alias("__next_rate"))
    at, high, rate, up = F.col("__score"), F.col("high"), F.col("rate"), F.col("__next_rate")
    between = F.least(up, rate + (up - rate) * ((at - high) / (F.col("__next") - high)))
    rates = work_table(lookup_join(placed, pieces, [group, "piece"]).select(group, at.alias(score), F.when((at > high) & up.isNotNull(), between).otherwise(rate).alias(out)), "rates")
    return lookup_join(df, rates, [group, score])
