"""Statistics of a growing table from one stored summary per day.

A day's summary holds counts, moments and a mergeable quantile sketch. Summaries add up, so the
statistics of all rows up to any day need no row of an earlier day, and a day that is delivered again replaces its summary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prepkit.functions.missing import missing_to_null

# Size of the sketches. Ranks read from a merged sketch are off by about 0.04 % of the rows.
SKETCH_SIZE = 8192


def add_days(df: DataFrame, day: Column, value: str, store: str) -> None:
    """Summarise ``value`` for every ``day`` in ``df`` and put the summaries into ``store``, a folder with one partition per day.

    ``df`` holds the new days, each whole; days stored before and not in ``df`` stay as they are."""
    rows = df.select(day.alias("day"), missing_to_null(df, value).alias("x"))
    summaries = rows.groupBy("day").agg(
        F.count("*").alias("n_rows"), F.count("x").alias("n"), F.avg("x").alias("mean"), F.var_pop("x").alias("variance"),
        F.min("x").alias("min"), F.max("x").alias("max"), F.kll_sketch_agg_double("x", F.lit(SKETCH_SIZE)).alias("sketch"))
    summaries.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(store)


def profile_by_day(spark: SparkSession, store: str, quantiles: dict[str, float]) -> DataFrame:
    """``(day, n_rows, n_missing, mean, stddev, min, max)`` and the named ``quantiles`` over all rows up to each stored day.

    Counts, moments and extremes are exact; quantiles are observed values. ``stddev`` is the sample's. Without any value all are NULL.
    The window holds one row per day, not the data."""
    upto = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    every = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    days = spark.read.parquet(store)
    # Squares are taken around a value near the mean, so that large means cost no precision.
    days = days.withColumn("near", F.first("mean", ignorenulls=True).over(every)).withColumn("off", F.col("mean") - F.col("near"))
    merged = days.select(
        "day", "near", F.sum("n_rows").over(upto).alias("n_rows"), F.sum("n").over(upto).alias("n"), F.min("min").over(upto).alias("min"), F.max("max").over(upto).alias("max"),
        F.sum(F.col("n") * F.col("off")).over(upto).alias("offs"), F.sum(F.col("n") * (F.col("variance") + F.col("off") ** 2)).over(upto).alias("squares"),
        F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).over(upto).alias("sketch"))
    off = F.try_divide("offs", "n")
    variance = F.try_divide(F.greatest(F.col("squares") - F.col("n") * off**2, F.lit(0.0)), F.col("n") - 1)
    found = F.when(F.col("n") > 0, F.kll_sketch_get_quantile_double("sketch", F.array(*[F.lit(float(q)) for q in quantiles.values()])))
    return merged.withColumn("found", found).select(
        "day", "n_rows", (F.col("n_rows") - F.col("n")).alias("n_missing"), (F.col("near") + off).alias("mean"), F.sqrt(F.when(F.col("n") > 1, variance)).alias("stddev"),
        "min", "max", *[F.get("found", F.lit(i)).alias(name) for i, name in enumerate(quantiles)])
