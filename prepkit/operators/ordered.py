"""Ordered computations without a global sort into one task.

Exact quantiles and exact ROC/PR curve areas both need running totals over values in sorted
order. A window ordered over a whole table (or over one large group) runs in a single task, so
the running totals here are computed in two levels instead:

1. Cut each group's value range into ``buckets`` slices at approximate quantiles of the
   values, so the slices hold about equal numbers of rows.
2. Total each slice (a small table: groups x buckets rows) and turn those totals into offsets
   with a window over the slices only.
3. Run the window inside each (group, slice) and add the slice's offset.

No task ever holds more than one slice, so the work spreads over the cluster however large a
group is. Inputs are first reduced to one row per distinct (group, value), which is where
repeated values collapse before any shuffle of raw rows.
"""

from __future__ import annotations

import decimal
import uuid

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prepkit.functions.missing import missing_to_null
from prepkit.session import checkpoint_root
from prepkit.sources.sinks import remove_at_exit, write_table

# Up to this many rows, a small result table is held on the driver and joined by broadcast.
SMALL_TABLE_ROWS = 10_000
# Running totals cut a table into slices of about this many rows.
SLICE_ROWS = 100_000
# Accuracy of the sketch that brackets exact quantiles: its ranks are off by at most 1 / accuracy of the rows.
BRACKET_ACCURACY = 10_000


def work_table(df: DataFrame, label: str = "work") -> DataFrame:
    """Write an intermediate table under the checkpoint folder and read it back.

    Used where a plan would otherwise be computed more than once; it also cuts the lineage,
    so a lost executor costs a re-read rather than a re-run of the upstream stages. The table is
    removed when the application ends.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/prepkit-work/{label}-{uuid.uuid4().hex[:12]}"
    table = write_table(df, path)
    remove_at_exit(spark, path)
    return table


def small_table(df: DataFrame, max_rows: int = SMALL_TABLE_ROWS, label: str = "lookup") -> DataFrame:
    """Compute a result expected to be small (an aggregate, a model-sized table) exactly once.

    If it has at most ``max_rows`` rows it comes back as a local table with a broadcast hint:
    its size is then checked, not assumed. A larger result is written to the checkpoint folder
    and joined by shuffle instead, where adaptive execution splits skewed keys. What the check has
    computed is kept until then.
    """
    kept = df.persist() if df.storageLevel == StorageLevel.NONE else None
    try:
        rows = df.limit(max_rows + 1).collect()
        if len(rows) <= max_rows:
            return F.broadcast(df.sparkSession.createDataFrame(rows, df.schema))
        return work_table(df, label)
    finally:
        if kept is not None:
            kept.unpersist()


def attach_row(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Add the columns of a one-row table (a global statistic) to every row as literals.

    The row is fetched once; Catalyst folds the literals into the expressions that use them.
    With no row, an inner attach gives no rows and a left attach gives NULLs.
    """
    rows = right.limit(2).collect()
    if len(rows) > 1:
        raise ValueError("attach_row expects a table of at most one row")
    if not rows:
        nulls = {f.name: F.lit(None).cast(f.dataType) for f in right.schema.fields}
        out = left.withColumns(nulls)
        return out if how == "left" else out.where(F.lit(False))
    row = rows[0]
    return left.withColumns({f.name: F.lit(row[f.name]).cast(f.dataType) for f in right.schema.fields})


def null_safe_join(left: DataFrame, right: DataFrame, keys, how: str = "left") -> DataFrame:
    """Join on ``keys`` with NULL matching NULL; keeps the left columns in order, then the right's.

    Without keys the right side must be a one-row table, attached as literals."""
    keys = list(keys)
    if not keys:
        return attach_row(left, right, how)
    renamed = right.select(
        *[F.col(k).alias(f"__rk_{i}") for i, k in enumerate(keys)],
        *[F.col(c) for c in right.columns if c not in keys],
    )
    cond = None
    for i, k in enumerate(keys):
        term = F.col(k).eqNullSafe(F.col(f"__rk_{i}"))
        cond = term if cond is None else cond & term
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"__rk_{i}" for i in range(len(keys))])


def exact_rank(q: float, n: Column) -> Column:
    """max(1, ceil(q * n)) computed in exact decimal arithmetic."""
    qd = F.lit(decimal.Decimal(repr(float(q))))
    return F.greatest(F.ceil(qd * n.cast("decimal(38,0)")).cast("long"), F.lit(1).cast("long"))


def count_below(sorted_array: Column, value: Column, size: int) -> Column:
    """How many of the first ``size`` elements of an ascending array are below ``value``.

    A binary search written as nested CASE expressions: each row takes one path of about
    log2(size) comparisons, and the whole search is code-generated (an array lambda would be
    interpreted element by element).
    """

    def search(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(F.get(sorted_array, F.lit(mid)) < value, search(mid + 1, hi)).otherwise(search(lo, mid))

    return search(0, size)


def running_totals(
    df: DataFrame,
    order_col: str,
    value_cols,
    group_cols=(),
    descending: bool = False,
    buckets: int | None = None,
    accuracy: int = 10_000,
    materialized: bool = False,
) -> DataFrame:
    """Add ``cum_<c>`` and ``total_<c>`` for every ``c`` in ``value_cols``.

    ``cum_<c>`` sums ``c`` over the rows of the same group whose ``order_col`` comes at or
    before this row's (ascending, or descending when asked); ``total_<c>`` sums the whole
    group. ``order_col`` must be numeric, non-NULL and unique within a group (aggregate by it
    first); NaN counts as the highest value, as in Spark's comparisons. ``buckets`` sets how many slices each group is cut into
    (default: one per ``SLICE_ROWS`` rows of the table, two at least). Pass
    ``materialized=True`` when ``df`` was just read from storage, so it is not written again.
    """
    group_cols = list(group_cols)
    value_cols = list(value_cols)
    key = F.col(order_col).cast("double")
    if descending:
        key = F.when(F.isnan(key), float("-inf")).otherwise(-key)
    base = df.withColumn("__key", key)
    if not materialized:
        base = work_table(base, "sorted-values")
    if buckets is None:
        buckets = max(2, -(-base.count() // SLICE_ROWS))
    probs = [i / buckets for i in range(1, buckets)]
    bounds = base.groupBy(*group_cols).agg(
        F.percentile_approx("__key", probs, accuracy).alias("__bounds")
    )
    bounds = small_table(bounds, label="slice-bounds")
    sliced = null_safe_join(base, bounds, group_cols, "inner").withColumn(
        "__slice", count_below(F.col("__bounds"), F.col("__key"), buckets - 1)
    ).drop("__bounds")

    totals = sliced.groupBy(*group_cols, "__slice").agg(
        *[F.sum(c).alias(f"__t_{c}") for c in value_cols]
    )
    before = Window.partitionBy(*group_cols).orderBy("__slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    whole = Window.partitionBy(*group_cols)
    offsets = totals.select(
        *group_cols,
        "__slice",
        *[F.coalesce(F.sum(f"__t_{c}").over(before), F.lit(0)).alias(f"__o_{c}") for c in value_cols],
        *[F.sum(f"__t_{c}").over(whole).alias(f"total_{c}") for c in value_cols],
    )
    offsets = small_table(offsets, max_rows=SMALL_TABLE_ROWS * 10, label="slice-offsets")

    within = Window.partitionBy(*group_cols, "__slice").orderBy("__key").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    joined = null_safe_join(sliced, offsets, group_cols + ["__slice"], "inner")
    return joined.select(
        *df.columns,
        *[(F.col(f"__o_{c}") + F.sum(c).over(within)).alias(f"cum_{c}") for c in value_cols],
        *[F.col(f"total_{c}") for c in value_cols],
    )


def numbered(df: DataFrame, group: str, order, name: str) -> DataFrame:
    """Number the rows of each ``group`` from 0 in the given ``order``, as the column ``name`` (a long).

    Rows are dealt by ranges of (group, order) and sorted within them, so no task holds a whole group. Only how many rows
    of a group each range has is gathered, to know where its numbers begin."""
    by = [F.col(group), *order]
    rows = work_table(df.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("__at", F.monotonically_increasing_id()), "sorted-rows")
    # The id counts a range's rows from a start that ascends with the ranges.
    rows = rows.withColumn("__range", F.shiftright("__at", 33))
    ranges = rows.groupBy(group, "__range").agg(F.count("*").alias("__rows"), F.min("__at").alias("__first"))
    before = Window.partitionBy(group).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("__start", F.coalesce(F.sum("__rows").over(before), F.lit(0)) - F.col("__first")).drop("__rows", "__first")
    joined = null_safe_join(rows, small_table(ranges, label="range-starts"), [group, "__range"], "inner")
    return joined.withColumn(name, F.col("__at") + F.col("__start")).drop("__at", "__range", "__start")


def value_table(df: DataFrame, value_col: str, group_cols=()) -> DataFrame:
    """One row per group and distinct non-missing value ``__v`` with its count ``__n``, written once.

    Repeated values collapse in the map-side partial aggregation."""
    vals = df.select(*group_cols, missing_to_null(df, value_col).alias("__v")).where(F.col("__v").isNotNull())
    return work_table(vals.groupBy(*group_cols, "__v").agg(F.count(F.lit(1)).alias("__n")), "value-counts")


def bracket_edges(probs, margin: float) -> list[float]:
    """The ends of intervals that reach ``margin`` to both sides of each probability; overlapping ones are merged."""
    spans: list[list[float]] = []
    for q in sorted(probs):
        low, high = max(0.0, q - margin), min(1.0, q + margin)
        if spans and low <= spans[-1][1]:
            spans[-1][1] = high
        else:
            spans.append([low, high])
    return [edge for span in spans for edge in span]


def values_near_quantiles(df: DataFrame, value_col: str, probs, group_cols, margin: float) -> DataFrame:
    """A :func:`value_table` in which only values near the quantiles stand for themselves.

    A sketch brackets each quantile. Values outside the brackets are rounded up to the next edge,
    which changes no running count at a value that is kept, so that only the few values inside
    brackets are shuffled. ``__lower`` counts the rows of ``__n`` that were rounded up."""
    vals = df.select(*group_cols, missing_to_null(df, value_col).alias("__v")).where(F.col("__v").isNotNull())
    ends = bracket_edges(probs, margin)
    sketched = F.percentile_approx("__v", ends, BRACKET_ACCURACY)
    edges = small_table(vals.groupBy(*group_cols).agg(F.array_append(sketched, F.max("__v")).alias("__edges")), label="brackets")
    # An odd number of edges below a value puts it inside a bracket.
    below = count_below(F.col("__edges"), F.col("__v"), len(ends))
    rounded = null_safe_join(vals, edges, group_cols, "inner").withColumn("__below", below).withColumn(
        "__to", F.when(F.col("__below") % 2 == 1, F.col("__v")).otherwise(F.get("__edges", F.col("__below")))
    )
    counts = rounded.groupBy(*group_cols, "__to").agg(
        F.count(F.lit(1)).alias("__n"), F.count_if(F.col("__v") < F.col("__to")).alias("__lower")
    )
    return work_table(counts.withColumnRenamed("__to", "__v"), "values-near-quantiles")


def exact_quantiles(df: DataFrame, value_col: str, probs, group_cols=(), buckets: int | None = None,
                    margin: float = 2.0 / BRACKET_ACCURACY) -> DataFrame:
    """Exact quantiles as observed values, per group; NULL and NaN skipped.

    For each ``q`` the result is the value at sorted position max(1, ceil(q * n)) among the
    group's n non-missing values, never interpolated. Returns one row per group with at least
    one value: the group columns, ``n`` and ``quantiles`` (an array in the order of ``probs``).

    Two passes read the rows: one sketches brackets ``margin`` to both sides of each quantile, one
    counts the values inside them. Should a quantile lie outside its bracket, all values are counted.
    """
    group_cols = list(group_cols)
    probs = [float(q) for q in probs]
    near = values_near_quantiles(df, value_col, probs, group_cols, margin)
    found = small_table(_quantiles_from_values(near, probs, group_cols, buckets), label="quantiles")
    if not found.where("__outside").isEmpty():
        values = value_table(df, value_col, group_cols).withColumn("__lower", F.lit(0))
        found = _quantiles_from_values(values, probs, group_cols, buckets)
    return found.drop("__outside")


def _quantiles_from_values(values: DataFrame, probs: list[float], group_cols: list[str], buckets: int | None) -> DataFrame:
    cum = running_totals(values, "__v", ["__n"], group_cols, buckets=buckets, materialized=True)
    ranks = F.array(*[exact_rank(q, F.col("total___n")) for q in probs])
    # A value answers a quantile when its run of sorted positions covers the target rank.
    before = F.col("cum___n") - F.col("__n")
    hit = cum.select("*", F.posexplode(ranks).alias("__i", "__rank")).where((F.col("__rank") > before) & (F.col("__rank") <= F.col("cum___n")))
    return hit.groupBy(*group_cols).agg(
        F.first("total___n").alias("n"),
        F.array(*[F.max(F.when(F.col("__i") == i, F.col("__v"))) for i in range(len(probs))]).alias("quantiles"),
        F.max(F.col("__rank") <= before + F.col("__lower")).alias("__outside"),
    )


def approx_quantiles(df: DataFrame, value_col: str, probs, group_cols=(), rel_error: float = 0.01) -> DataFrame:
    """Quantiles from Spark's mergeable sketch: observed values whose rank is within
    ``rel_error * n`` of the exact rank. Same output shape as :func:`exact_quantiles`."""
    group_cols = list(group_cols)
    accuracy = max(1, int(round(1.0 / rel_error)))
    vals = df.select(*group_cols, missing_to_null(df, value_col).alias("__v"))
    return vals.groupBy(*group_cols).agg(
        F.count("__v").alias("n"),
        F.percentile_approx("__v", [float(q) for q in probs], accuracy).alias("quantiles"),
    ).where(F.col("n") > 0)


def quantiles(df: DataFrame, value_col: str, probs, group_cols=(), rel_error: float = 0.01) -> DataFrame:
    """Exact quantiles when ``rel_error`` is 0, else the sketch."""
    if rel_error == 0:
        return exact_quantiles(df, value_col, probs, group_cols)
    return approx_quantiles(df, value_col, probs, group_cols, rel_error)
