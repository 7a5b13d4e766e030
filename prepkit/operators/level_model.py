"""Logistic regression on categories with any number of levels.

MLlib's estimators hold every coefficient on the driver, many times over, and describe every slot in the
schema. With a payer as a category, that is as large as the customer base. Here the category with the most levels is
fitted where its rows are: given all other weights, the best weight of a level depends on its own rows only. What is left
for the driver are the other categories' weights, found by their gradient over all rows.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prepkit.operators.categories import LevelEncoder
from prepkit.operators.joins import lookup_join
from prepkit.operators.ordered import work_table

# Rows that a task holds at a time.
BLOCK_ROWS = 100_000
# The search for the weights ends when a further step would lower the mean loss by less than this.
TOLERANCE = 1e-12
MAX_STEPS = 100
# Steps that the search remembers.
MEMORY = 10


def _probability(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margin)


def _fit_levels(margin: np.ndarray, label: np.ndarray, level: np.ndarray, penalty: float):
    """The distinct levels, each row's position among them, and each level's best weight on top of the ``margin``; negative levels get 0.

    The steps are Newton's, shortened so that none overshoots, however far the start is from the best weight."""
    levels, at = np.unique(level, return_inverse=True)
    weights = np.zeros(len(levels))
    for _ in range(MAX_STEPS):
        p = _probability(margin + weights[at])
        step = (np.bincount(at, p - label) + penalty * weights) / (np.bincount(at, p * (1 - p)) + penalty)
        step[levels < 0] = 0
        weights -= np.sign(step) * np.log1p(np.abs(step))
        if np.abs(step).max() < 1e-10:
            break
    return levels, at, weights


def _blocks(batches, shared: np.ndarray):
    """The columns of every block of rows, with the margin that the ``shared`` weights give."""
    for batch in batches:
        for block in batch.column(0):
            label, number, level, *slots = (x.to_numpy(zero_copy_only=False) for x in block.values.flatten())
            yield label, number, level, slots, shared[0] + shared[1] * number + sum(shared[s] for s in slots)


def _slopes(shared: np.ndarray, penalty: float) -> Callable:
    """Slope and curvature of the loss by each shared weight; the loss itself comes as the slot after the last."""
    def run(batches):
        slope, curvature = np.zeros((2, len(shared) + 1))
        for label, number, level, slots, margin in _blocks(batches, shared):
            _, at, weights = _fit_levels(margin, label, level, penalty)
            margin = margin + weights[at]
            p = _probability(margin)
            off, bend = p - label, p * (1 - p)
            slope[:2] += off.sum(), off @ number
            curvature[:2] += bend.sum(), bend @ number**2
            for s in slots:
                slope += np.bincount(s, off, len(slope))
                curvature += np.bincount(s, bend, len(slope))
            slope[-1] += (np.logaddexp(0, margin) - label * margin).sum() + penalty / 2 * (weights @ weights)
        used = np.flatnonzero((slope != 0) | (curvature != 0))
        yield pa.RecordBatch.from_pydict({"slot": used, "slope": slope[used], "curvature": curvature[used]})
    return run


def _own_weights(shared: np.ndarray, penalty: float) -> Callable:
    def run(batches):
        for label, _, level, _, margin in _blocks(batches, shared):
            levels, _, weights = _fit_levels(margin, label, level, penalty)
            yield pa.RecordBatch.from_pydict({"level_index": pa.array(levels[levels >= 0], pa.int32()), "weight": weights[levels >= 0]})
    return run


def _minimize(measure: Callable, x: np.ndarray) -> np.ndarray:
    """The minimum of a smooth convex function by L-BFGS. ``measure`` gives value, slope and curvature at a point."""
    value, slope, curvature = measure(x)
    steps: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(MAX_STEPS):
        way, taken = slope.copy(), []
        for s, y in reversed(steps):
            taken.append((s @ way) / (s @ y))
            way -= taken[-1] * y
        way /= curvature
        if steps:
            s, y = steps[-1]
            way *= (s @ y) / (y @ (y / curvature))
        for (s, y), a in zip(steps, reversed(taken)):
            way += (a - (y @ way) / (s @ y)) * s
        gain, size = way @ slope, 1.0
        if gain < TOLERANCE:
            break
        while (found := measure(x - size * way))[0] > value - 1e-4 * size * gain:
            size /= 2
            if size < 1e-4:  # what is left is rounding
                return x
        steps = [*steps, (-size * way, found[1] - slope)][-MEMORY:]
        x, value, slope = x - size * way, found[0], found[1]
    return x


class LevelRegression:
    """A binary logistic regression on one number and the categories of a :class:`LevelEncoder`, with an L2 ``penalty`` above 0.

    It minimizes the mean log loss plus ``penalty`` / 2 times the sum of squared weights, the intercept's left out: what MLlib's estimator does
    without standardization. ``rows`` hold ``label`` (0 or 1), ``number`` (never missing) and the encoder's index columns. ``weights``
    is a table ``(column_name, level_index, weight)``. The driver holds a few numbers per level of every category but the largest.
    """

    def __init__(self, rows: DataFrame, label: str, number: str, encoder: LevelEncoder, penalty: float):
        self.number, self.encoder = number, encoder
        spark = rows.sparkSession
        counts = {r[label]: r["count"] for r in rows.groupBy(label).count().collect()}
        n = sum(counts.values())
        if len(counts) < 2:
            raise ValueError("a logistic regression needs rows of both labels")
        largest = max(encoder.cols, key=encoder.counts.get)
        # Levels are numbered from the most frequent on. Those too frequent for one task are shared, like the other categories.
        frequent = encoder.levels.where((F.col("column_name") == largest) & (F.col("n") > BLOCK_ROWS // 4)).count()
        held = {c: encoder.counts[c] for c in encoder.cols if c != largest} | {largest: frequent}
        starts, end = {}, 2
        for c, levels in held.items():
            starts[c], end = end, end + levels
        # The last slot always weighs nothing. It is for levels that are not shared.
        own = F.col(encoder.index_of(largest))
        slots = [(F.col(encoder.index_of(c)) + starts[c]).alias(c) for c in held if c != largest]
        slots.append(F.when(own < frequent, own + starts[largest]).otherwise(end).alias(largest))
        blocks = -(-n // BLOCK_ROWS)
        dealt = rows.select(F.struct(F.col(label).cast("int"), F.col(number), F.when(own < frequent, -1).otherwise(own).alias("__level"), *slots).alias("row"))
        block = F.when(F.col("row.__level") < 0, F.monotonically_increasing_id()).otherwise(F.xxhash64("row.__level"))
        dealt = dealt.withColumn("__block", F.pmod(block, F.lit(blocks))).repartition(blocks, "__block")
        packed = work_table(dealt.groupBy("__block").agg(F.collect_list("row").alias("rows")).select("rows"), "blocks")

        def measure(x: np.ndarray):
            sums = np.zeros((2, end + 2))
            parts = packed.mapInArrow(_slopes(np.append(x, 0.0), penalty * n), "slot long, slope double, curvature double")
            for r in parts.groupBy("slot").agg(F.sum("slope").alias("slope"), F.sum("curvature").alias("curvature")).collect():
                sums[:, r.slot] = r.slope, r.curvature
            sums /= n
            shrunk = np.where(np.arange(end) > 0, penalty, 0.0)
            return sums[0, -1] + shrunk @ x**2 / 2, sums[0, :end] + shrunk * x, sums[1, :end] + shrunk

        x = np.zeros(end)
        x[0] = np.log(counts[1] / counts[0])
        x = _minimize(measure, x)
        self.intercept, self.number_weight = float(x[0]), float(x[1])
        shared = [(c, i, float(x[starts[c] + i])) for c, levels in held.items() for i in range(levels)]
        fitted = packed.mapInArrow(_own_weights(np.append(x, 0.0), penalty * n), "level_index int, weight double").select(F.lit(largest).alias("column_name"), "level_index", "weight")
        self.weights = work_table(fitted.union(spark.createDataFrame(shared, "column_name string, level_index int, weight double")), "level-weights")

    def score(self, df: DataFrame, name: str = "probability") -> DataFrame:
        """``df``, which has the number and the index columns, with the probability of label 1. A level without an index adds nothing."""
        margin: Column = F.lit(self.intercept) + F.lit(self.number_weight) * F.col(self.number)
        out = df
        for i, c in enumerate(self.encoder.cols):
            key = self.encoder.index_of(c)
            table = self.weights.where(F.col("column_name") == c).select(F.col("level_index").alias(key), F.col("weight").alias(f"__weight_{i}"))
            out = lookup_join(out, table, [key])
            margin = margin + F.coalesce(f"__weight_{i}", F.lit(0.0))
        return out.withColumn(name, 1 / (1 + F.exp(-margin))).drop(*[f"__weight_{i}" for i in range(len(self.encoder.cols))])
