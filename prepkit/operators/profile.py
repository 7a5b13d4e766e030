"""Column profiling: missing values, summary statistics, outliers, intervals and densities.

Each operator is one or two aggregates over the table; results are small typed DataFrames.
Several numeric columns are profiled together in long form ``(column_name, value)`` so one
job covers all of them, and an optional ``group_cols`` repeats the profile per group.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from prepkit.functions.missing import is_missing, missing_to_null
from prepkit.functions.random import uniform_draw
from prepkit.operators.ordered import (
    attach_row,
    exact_quantiles,
    null_safe_join,
    quantiles,
    small_table,
)

QUARTILES = (0.25, 0.5, 0.75)


def long_values(df: DataFrame, cols, group_cols=()) -> DataFrame:
    """``(group..., column_name, value)`` with one row per input row and column.

    ``value`` is a double with NaN mapped to NULL, so every statistic skips it.
    """
    cols = list(cols)
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), missing_to_null(df, c).alias("value")) for c in cols]
    )
    return df.select(*group_cols, F.inline(pairs))


def _position(cols) -> Column:
    mapping = F.create_map(*[x for i, c in enumerate(cols) for x in (F.lit(c), F.lit(i))])
    return mapping[F.col("column_name")]


def _every_column(stats: DataFrame, cols, group_cols=()) -> DataFrame:
    """Statistics with a row for every column, NULL where an empty table gave none. With groups,
    an empty table has no group and stays without rows."""
    if group_cols:
        return stats
    names = stats.sparkSession.range(1).select(F.explode(F.array(*[F.lit(c) for c in cols])).alias("column_name"))
    return null_safe_join(names, F.broadcast(stats), ["column_name"], "left")  # stats: one row per column


def _grid_near(value: Column, start: Column, step: Column, h: Column, points: int) -> Column:
    """The numbers of the grid points whose kernel at ``value`` is not 0: beyond 38.6 bandwidths
    exp(-z * z / 2) is 0 in double precision."""
    first = F.floor((value - 39 * h - start) / step) + 1
    last = F.ceil((value + 39 * h - start) / step) + 1
    return F.sequence(F.greatest(first, F.lit(1)).cast("int"), F.least(last, F.lit(points)).cast("int"))


def null_profile(df: DataFrame, cols=None) -> DataFrame:
    """Missing share per column, highest first.

    One aggregate counts NULLs (and NaNs in float/double columns) for every column at once.
    Output ``(column_name, n_missing, n_rows, fraction, rank)``; ``fraction`` is NULL on an empty
    table and ``rank`` breaks equal fractions by column position.
    """
    cols = list(cols) if cols is not None else list(df.columns)
    counts = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(is_missing(df, c)).alias(f"__m{i}") for i, c in enumerate(cols)],
    )
    rows = counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.lit(i).alias("position"),
                        F.col(f"__m{i}").cast("long").alias("n_missing"),
                        F.col("__rows").cast("long").alias("n_rows"),
                    )
                    for i, c in enumerate(cols)
                ]
            )
        )
    ).withColumn("fraction", F.try_divide(F.col("n_missing").cast("double"), F.col("n_rows")))
    # The profile has one row per column, so this window sorts a handful of rows.
    order = Window.orderBy(F.col("fraction").desc_nulls_last(), F.col("position"))
    return rows.select(
        "column_name", "n_missing", "n_rows", "fraction", F.row_number().over(order).cast("int").alias("rank")
    )


def summary_stats(df: DataFrame, cols, rel_error: float = 0.01, group_cols=()) -> DataFrame:
    """Count, mean, sample standard deviation, min, quartiles and max per column (and group).

    Statistics skip NULL and NaN. Quartiles are observed values: exact at sorted position
    ceil(q * count) when ``rel_error`` is 0, else within ``rel_error * count`` ranks of it.
    Output ``(group..., column_name, count, mean, stddev, min, q1, median, q3, max)``.
    """
    group_cols = list(group_cols)
    keys = group_cols + ["column_name"]
    long = long_values(df, cols, group_cols)
    moments = [
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    ]
    if rel_error > 0:
        # The sketch merges like the moments, so one aggregate pass computes everything.
        accuracy = max(1, int(round(1.0 / rel_error)))
        out = long.groupBy(*keys).agg(*moments, F.percentile_approx("value", list(QUARTILES), accuracy).alias("__q"))
    else:
        quart = exact_quantiles(long, "value", QUARTILES, keys).select(*keys, F.col("quantiles").alias("__q"))
        out = null_safe_join(long.groupBy(*keys).agg(*moments), quart, keys, "left")
    return _every_column(out, cols, group_cols).select(
        *keys,
        F.coalesce("count", F.lit(0)).cast("long").alias("count"),
        "mean",
        "stddev",
        "min",
        F.col("__q")[0].alias("q1"),
        F.col("__q")[1].alias("median"),
        F.col("__q")[2].alias("q3"),
        "max",
    ).orderBy(*group_cols, _position(list(cols)))


def outlier_report(df: DataFrame, cols, k: float = 1.5, rel_error: float = 0.01, group_cols=()) -> DataFrame:
    """Quartiles, Tukey fences and counts of values strictly outside them, per column (and group).

    Fences are q1 - k*IQR and q3 + k*IQR. Percentages are 100 * count / all rows of the group,
    missing values included in the divisor; missing values are never outliers. Output
    ``(group..., column_name, n_rows, n, q1, median, q3, low_fence, high_fence, n_low, n_high,
    pct_low, pct_high)``.
    """
    group_cols = list(group_cols)
    keys = group_cols + ["column_name"]
    long = long_values(df, cols, group_cols)
    quart = quantiles(long, "value", QUARTILES, keys, rel_error)
    quart = quart.select(
        *keys,
        F.col("quantiles")[0].alias("q1"),
        F.col("quantiles")[1].alias("median"),
        F.col("quantiles")[2].alias("q3"),
    )
    iqr = F.col("q3") - F.col("q1")
    fences = small_table(
        quart.withColumn("low_fence", F.col("q1") - F.lit(k) * iqr).withColumn(
            "high_fence", F.col("q3") + F.lit(k) * iqr
        ),
        label="fences",
    )
    counted = null_safe_join(long, fences.select(*keys, "low_fence", "high_fence"), keys, "left")
    counts = counted.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("value").alias("n"),
        F.count_if(F.col("value") < F.col("low_fence")).alias("n_low"),
        F.count_if(F.col("value") > F.col("high_fence")).alias("n_high"),
    )
    out = _every_column(null_safe_join(counts, fences, keys, "left"), cols, group_cols).fillna(0, ["n_rows", "n", "n_low", "n_high"])
    return out.select(
        *keys,
        F.col("n_rows").cast("long").alias("n_rows"),
        F.col("n").cast("long").alias("n"),
        "q1",
        "median",
        "q3",
        "low_fence",
        "high_fence",
        F.col("n_low").cast("long").alias("n_low"),
        F.col("n_high").cast("long").alias("n_high"),
        F.try_divide(F.col("n_low") * 100.0, F.col("n_rows")).alias("pct_low"),
        F.try_divide(F.col("n_high") * 100.0, F.col("n_rows")).alias("pct_high"),
    )


def quality_report(df: DataFrame, k: float = 1.5, rel_error: float = 0.01) -> DataFrame:
    """Missing counts of every column and Tukey outlier counts of its numeric columns.

    Two passes: one aggregate over a long form of every column gives row and missing counts
    and quartile sketches of the numeric columns together; the second counts values outside
    the fences. Output ``(column_name, n_rows, n_missing, fraction, q1, median, q3, low_fence,
    high_fence, n_low, n_high, pct_low, pct_high)`` in table column order; the outlier columns
    are NULL for non-numeric columns.
    """
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]
    cells = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                is_missing(df, c).alias("missing"),
                (missing_to_null(df, c) if c in numeric else F.lit(None).cast("double")).alias("value"),
            )
            for c in df.columns
        ]
    )
    long = df.select(F.inline(cells))
    accuracy = max(1, int(round(1.0 / rel_error)))
    stats = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if("missing").alias("n_missing"),
        F.percentile_approx("value", list(QUARTILES), accuracy).alias("__q"),
    )
    iqr = F.col("__q")[2] - F.col("__q")[0]
    stats = small_table(
        _every_column(stats, df.columns).fillna(0, ["n_rows", "n_missing"]).select(
            "column_name",
            F.col("n_rows").cast("long").alias("n_rows"),
            F.col("n_missing").cast("long").alias("n_missing"),
            F.try_divide(F.col("n_missing").cast("double"), F.col("n_rows")).alias("fraction"),
            F.col("__q")[0].alias("q1"),
            F.col("__q")[1].alias("median"),
            F.col("__q")[2].alias("q3"),
            (F.col("__q")[0] - F.lit(k) * iqr).alias("low_fence"),
            (F.col("__q")[2] + F.lit(k) * iqr).alias("high_fence"),
        ),
        label="quality-stats",
    )
    fences = stats.where(F.col("q1").isNotNull()).select("column_name", "low_fence", "high_fence")
    outside = null_safe_join(long.where(F.col("value").isNotNull()), fences, ["column_name"], "inner").groupBy("column_name").agg(
        F.count_if(F.col("value") < F.col("low_fence")).alias("n_low"),
        F.count_if(F.col("value") > F.col("high_fence")).alias("n_high"),
    )
    report = null_safe_join(stats, small_table(outside, label="outside"), ["column_name"], "left")
    has_fences = F.col("q1").isNotNull()
    n_low = F.when(has_fences, F.coalesce(F.col("n_low"), F.lit(0))).cast("long")
    n_high = F.when(has_fences, F.coalesce(F.col("n_high"), F.lit(0))).cast("long")
    return report.orderBy(_position(df.columns)).select(
        "column_name", "n_rows", "n_missing", "fraction", "q1", "median", "q3", "low_fence", "high_fence",
        n_low.alias("n_low"),
        n_high.alias("n_high"),
        F.try_divide(n_low * 100.0, F.col("n_rows")).alias("pct_low"),
        F.try_divide(n_high * 100.0, F.col("n_rows")).alias("pct_high"),
    )


def bootstrap_mean_ci(
    df: DataFrame,
    col: str,
    key: str | None = None,
    fraction: float = 0.1,
    samples: int = 50,
    confidence: float = 0.95,
    seed: int = 0,
    group_cols=(),
) -> DataFrame:
    """Percentile interval of subsample means (subsampling without replacement).

    Replicate r keeps each row with probability ``fraction``. With a ``key`` the draw is a hash
    of (seed, r, key), so results repeat on any partitioning (rows sharing a key are drawn
    together); without one Spark's seeded ``rand`` is used. Empty replicates are skipped.
    ``mean`` is the average of the replicate means; ``lower``/``upper`` are their linearly
    interpolated (1 -+ confidence)/2 quantiles. The interval describes the mean of a
    ``fraction`` sample, so it is about 1/sqrt(fraction) times wider than one for the full mean.

    All replicates come from one pass: each row is tested against every replicate inside the
    scan stage and partial averages are combined map-side, so only groups x samples partial
    rows are shuffled. Output ``(group..., replicates, lower, mean, upper)``: one row per group
    with a value (without groups, exactly one row); bounds are NULL with no non-empty replicate.
    """
    group_cols = list(group_cols)
    value = missing_to_null(df, col)
    base = df.select(*group_cols, value.alias("__v"), *([F.col(key).alias("__key")] if key else []))
    base = base.where(F.col("__v").isNotNull())
    # Replicate -1 keeps every row: it marks each group as present, so a group whose
    # replicates all came out empty still gets a row (with NULL bounds) from the same pass.
    reps = base.select("*", F.explode(F.sequence(F.lit(-1), F.lit(samples - 1))).alias("__rep"))
    if key:
        draw = uniform_draw("subsample", seed, F.col("__rep"), F.col("__key"))
    else:
        draw = F.rand(seed)
    kept = reps.where((F.col("__rep") < 0) | (draw < F.lit(fraction)))
    means = kept.groupBy(*group_cols, "__rep").agg(F.avg("__v").alias("__mean"))
    replicate = F.when(F.col("__rep") >= 0, F.col("__mean"))
    lo, hi = (1.0 - confidence) / 2.0, (1.0 + confidence) / 2.0
    return means.groupBy(*group_cols).agg(
        F.count(replicate).cast("int").alias("replicates"),
        F.percentile(replicate, F.lit(lo)).alias("lower"),
        F.avg(replicate).alias("mean"),
        F.percentile(replicate, F.lit(hi)).alias("upper"),
    )


def _range_stats(df: DataFrame, col: str, group_cols) -> DataFrame:
    value = missing_to_null(df, col)
    return df.select(*group_cols, value.alias("__v")).groupBy(*group_cols).agg(
        F.count("__v").alias("__n"),
        F.min("__v").alias("__min"),
        F.max("__v").alias("__max"),
        F.stddev_samp("__v").alias("__sd"),
    )


def density_histogram(df: DataFrame, col: str, bins: int = 10, group_cols=()) -> DataFrame:
    """Equal-width histogram over [min, max] scaled to unit area.

    Bin b (1..bins) covers [lo, hi), the last also holds max; a constant column is widened to
    [v - 0.5, v + 0.5]. Empty bins are listed with n 0. density = n_bin / (n * width).
    Output ``(group..., bin, lo, hi, n, density)``.
    """
    group_cols = list(group_cols)
    stats = _range_stats(df, col, group_cols).where(F.col("__n") > 0)
    same = F.col("__min") == F.col("__max")
    stats = stats.select(
        *group_cols,
        "__n",
        F.when(same, F.col("__min") - 0.5).otherwise(F.col("__min")).alias("__lo"),
        F.when(same, F.col("__max") + 0.5).otherwise(F.col("__max")).alias("__hi"),
    ).withColumn("__w", (F.col("__hi") - F.col("__lo")) / F.lit(bins))
    stats = small_table(stats, label="histogram-range")
    value = missing_to_null(df, col)
    vals = df.select(*group_cols, value.alias("__v")).where(F.col("__v").isNotNull())
    binned = null_safe_join(vals, stats, group_cols, "inner").select(
        *group_cols,
        F.least(F.floor((F.col("__v") - F.col("__lo")) / F.col("__w")) + 1, F.lit(bins)).cast("int").alias("bin"),
    )
    counts = binned.groupBy(*group_cols, "bin").agg(F.count(F.lit(1)).alias("n"))
    grid = stats.select("*", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = null_safe_join(grid, counts, group_cols + ["bin"], "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    return out.select(
        *group_cols,
        "bin",
        (F.col("__lo") + (F.col("bin") - 1) * F.col("__w")).alias("lo"),
        F.when(F.col("bin") == bins, F.col("__hi")).otherwise(F.col("__lo") + F.col("bin") * F.col("__w")).alias("hi"),
        n.alias("n"),
        (n / (F.col("__n") * F.col("__w"))).alias("density"),
    )


def kernel_density(df: DataFrame, col: str, points: int = 100, group_cols=()) -> DataFrame:
    """Gaussian kernel density on an even grid, with Scott's bandwidth h = s * n^(-1/5).

    The grid has ``points`` points from min - 3h to max + 3h inclusive, numbered from 1.
    density(x) = sum over values v of exp(-((x - v)/h)^2 / 2) / (n * h * sqrt(2 pi)). Groups
    where h is 0 or NULL give no rows. Each value is spread over the grid near it inside the scan stage
    and summed map-side, so only groups x points partial sums are shuffled.
    Output ``(group..., point, x, density)``.
    """
    group_cols = list(group_cols)
    stats = _range_stats(df, col, group_cols)
    h = F.col("__sd") * F.pow(F.col("__n").cast("double"), F.lit(-0.2))
    stats = stats.select(*group_cols, "__n", "__min", "__max", h.alias("__h")).where(
        F.col("__h").isNotNull() & (F.col("__h") > 0)
    )
    stats = stats.withColumn("__start", F.col("__min") - 3 * F.col("__h")).withColumn(
        "__step", (F.col("__max") - F.col("__min") + 6 * F.col("__h")) / F.lit(points - 1)
    )
    stats = small_table(stats, label="density-grid")
    value = missing_to_null(df, col)
    vals = df.select(*group_cols, value.alias("__v")).where(F.col("__v").isNotNull())
    spread = null_safe_join(vals, stats, group_cols, "inner").select(
        *group_cols,
        "__v",
        "__h",
        "__start",
        "__step",
        F.explode(_grid_near(F.col("__v"), F.col("__start"), F.col("__step"), F.col("__h"), points)).alias("point"),
    )
    x = F.col("__start") + (F.col("point") - 1) * F.col("__step")
    z = (x - F.col("__v")) / F.col("__h")
    sums = spread.groupBy(*group_cols, "point").agg(F.sum(F.exp(-0.5 * z * z)).alias("__s"))
    grid = stats.select("*", F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point"))
    out = null_safe_join(grid, sums, group_cols + ["point"], "left")
    norm = F.col("__n") * F.col("__h") * F.lit(math.sqrt(2 * math.pi))
    return out.select(
        *group_cols,
        F.col("point").cast("int").alias("point"),
        (F.col("__start") + (F.col("point") - 1) * F.col("__step")).alias("x"),
        (F.coalesce("__s", F.lit(0.0)) / norm).alias("density"),
    )


def distribution_profile(
    df: DataFrame,
    col: str,
    key: str | None = None,
    x_min: float | None = None,
    x_max: float | None = None,
    bins: int = 10,
    points: int = 100,
    rel_error: float = 0.01,
    confidence: float | None = None,
    samples: int = 50,
    fraction: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """The numbers behind a distribution plot, as one long table ``(series, label, x, y)``.

    * ``summary``: count, mean, stddev, min, q1, median, q3, max in ``y``.
    * ``histogram``: labels '1'..bins, ``x`` the bin's lower edge and ``y`` its density
      (as :func:`density_histogram`).
    * ``density``: labels '1'..points, the kernel density curve (as :func:`kernel_density`).
    * ``interval``: lower, mean, upper in ``x``, only when ``confidence`` is given
      (as :func:`bootstrap_mean_ci`).
    * ``range``: low and high of the display range, only when ``x_min`` or ``x_max`` is given.

    The display range only crops the view; bins and grid always span the whole data. The
    column is read twice: one aggregate gives the statistics row, and one pass spreads each
    value over its histogram bin, every grid point and the replicates that draw it. These are
    summed map-side, so only (series, index) partial sums are shuffled.
    """
    stats = small_table(summary_stats(df, [col], rel_error=rel_error), max_rows=1, label="profile-stats")
    labels = ["count", "mean", "stddev", "min", "q1", "median", "q3", "max"]
    summary = stats.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit("summary").alias("series"),
                        F.lit(name).alias("label"),
                        F.lit(None).cast("double").alias("x"),
                        F.col(name).cast("double").alias("y"),
                    )
                    for name in labels
                ]
            )
        )
    )
    same = F.col("min") == F.col("max")
    h = F.col("stddev") * F.pow(F.col("count").cast("double"), F.lit(-0.2))
    shape = stats.where(F.col("count") > 0).select(
        F.col("count").alias("__n"),
        F.when(same, F.col("min") - 0.5).otherwise(F.col("min")).alias("__lo"),
        F.when(same, F.col("max") + 0.5).otherwise(F.col("max")).alias("__hi"),
        h.alias("__h"),
        (F.col("min") - 3 * h).alias("__start"),
        ((F.col("max") - F.col("min") + 6 * h) / F.lit(points - 1)).alias("__step"),
    ).withColumn("__w", (F.col("__hi") - F.col("__lo")) / F.lit(bins))

    base = df.select(missing_to_null(df, col).alias("__v"), *([F.col(key).alias("__key")] if key else [])).where(
        F.col("__v").isNotNull()
    )
    spread = attach_row(base, shape, "inner")
    # One generated index j per output cell: 0 is the value's histogram bin, 1..points the
    # density grid (only points near the value), then one per replicate. Plain CASE expressions on j stay inside
    # whole-stage code generation (array lambdas would be interpreted per element).
    reps = samples if confidence is not None else 0
    j = F.col("__j")
    v = F.col("__v")
    valid_h = F.col("__h").isNotNull() & (F.col("__h") > 0)
    rep = j - (points + 1)
    if key:
        drawn = uniform_draw("subsample", seed, rep, F.col("__key")) < F.lit(fraction)
    else:
        drawn = F.rand(seed) < F.lit(fraction)
    near = F.when(valid_h, _grid_near(v, F.col("__start"), F.col("__step"), F.col("__h"), points)).otherwise(F.array().cast("array<int>"))
    draws = [F.sequence(F.lit(points + 1), F.lit(points + reps))] if reps else []
    cells = spread.select("*", F.explode(F.concat(F.array(F.lit(0)), near, *draws)).alias("__j")).where((j <= points) | drawn)
    x = F.col("__start") + (j - 1) * F.col("__step")
    sums = cells.select(
        F.when(j == 0, "histogram").when(j <= points, "density").otherwise("interval").alias("series"),
        F.when(j == 0, F.least(F.floor((v - F.col("__lo")) / F.col("__w")) + 1, F.lit(bins)))
        .when(j <= points, j)
        .otherwise(rep)
        .cast("int")
        .alias("idx"),
        F.when(j == 0, F.lit(1.0)).when(j <= points, F.exp(-0.5 * ((x - v) / F.col("__h")) * ((x - v) / F.col("__h")))).otherwise(v).alias("w"),
    ).groupBy("series", "idx").agg(F.sum("w").alias("w"), F.count(F.lit(1)).cast("double").alias("c"))
    sums = small_table(sums, label="profile-sums")
    indexes = shape.select(
        F.inline(
            F.concat(
                F.transform(F.sequence(F.lit(1), F.lit(bins)), lambda b: F.struct(F.lit("histogram").alias("series"), b.alias("idx"))),
                F.when(valid_h, F.transform(F.sequence(F.lit(1), F.lit(points)), lambda p: F.struct(F.lit("density").alias("series"), p.alias("idx")))).otherwise(
                    F.array().cast("array<struct<series:string,idx:int>>")
                ),
            )
        ),
        "*",
    )
    cells = null_safe_join(indexes, sums, ["series", "idx"], "left")
    n = F.col("__n").cast("double")
    hist_rows = cells.where(F.col("series") == "histogram").select(
        "series",
        F.col("idx").cast("string").alias("label"),
        (F.col("__lo") + (F.col("idx") - 1) * F.col("__w")).alias("x"),
        (F.coalesce(F.col("w"), F.lit(0.0)) / (n * F.col("__w"))).alias("y"),
    )
    dens_rows = cells.where(F.col("series") == "density").select(
        "series",
        F.col("idx").cast("string").alias("label"),
        (F.col("__start") + (F.col("idx") - 1) * F.col("__step")).alias("x"),
        (F.coalesce(F.col("w"), F.lit(0.0)) / (n * F.col("__h") * F.lit(math.sqrt(2 * math.pi)))).alias("y"),
    )
    out = summary.unionByName(hist_rows).unionByName(dens_rows)
    if confidence is not None:
        lo, hi = (1.0 - confidence) / 2.0, (1.0 + confidence) / 2.0
        means = sums.where(F.col("series") == "interval").select((F.col("w") / F.col("c")).alias("__mean"))
        ci = means.agg(
            F.percentile("__mean", F.lit(lo)).alias("lower"),
            F.avg("__mean").alias("mean"),
            F.percentile("__mean", F.lit(hi)).alias("upper"),
        )
        out = out.unionByName(
            ci.select(
                F.inline(
                    F.array(
                        *[
                            F.struct(
                                F.lit("interval").alias("series"),
                                F.lit(name).alias("label"),
                                F.col(name).alias("x"),
                                F.lit(None).cast("double").alias("y"),
                            )
                            for name in ("lower", "mean", "upper")
                        ]
                    )
                )
            )
        )
    if x_min is not None or x_max is not None:
        lo_x = F.col("min") if x_min is None else F.greatest(F.lit(float(x_min)), F.col("min"))
        hi_x = F.col("max") if x_max is None else F.least(F.lit(float(x_max)), F.col("max"))
        out = out.unionByName(
            stats.select(
                F.inline(
                    F.array(
                        F.struct(F.lit("range").alias("series"), F.lit("low").alias("label"), lo_x.alias("x"), F.lit(None).cast("double").alias("y")),
                        F.struct(F.lit("range").alias("series"), F.lit("high").alias("label"), hi_x.alias("x"), F.lit(None).cast("double").alias("y")),
                    )
                )
            )
        )
    return out
