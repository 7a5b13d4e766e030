"""Hard negatives: for an anchor and a row like it, the unlike rows that score nearly as high.

Scores are inner products. Every vector is stored with a summary of its segments (stretches of
components): their means and their deviations from them. The inner product of two segments lies within
the product of the deviations of the product of the means, so a few numbers bound the score of a pair.
Pairs that can't be among the best in the wanted range are dropped at the coarsest segments, those left
at finer ones, and only the rest are scored exactly.

The anchors are taken in blocks of a fixed size. Each block is sent to the tasks, and every task
searches its own vectors, so that vectors are never shuffled and a hot label is spread like any
other. A task returns at most the wanted number of rows for an anchor and range; a grouped sort finds
the best of them all.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prepkit.llm.vectors import matrix, whole_vectors
from prepkit.operators.ordered import work_table

# Segments per vector, from the coarsest summary to the finest.
LEVELS = (4, 16)
# Anchors sent to the tasks at a time.
BLOCK = 20_000
# Anchors and vectors compared at a time.
ANCHORS, VECTORS = 500, 2000


def summaries(vectors: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and deviation of each segment, both times the root of its length: the product of two means
    is then their share of the inner product, and that of two deviations bounds the rest."""
    means, deviations = [], []
    for part in np.array_split(vectors.astype(np.float64), segments, axis=1):
        length = max(1, part.shape[1])
        mean = part.sum(axis=1) / length
        means.append(mean * length**0.5)
        deviations.append(np.sqrt(((part - mean[:, None]) ** 2).sum(axis=1)))
    return np.stack(means, axis=1), np.stack(deviations, axis=1)


def _summarise(width: int):
    """Add ``summary``, the segments' means and deviations at every level; the segments are those of ``width`` components."""

    def run(batches):
        for batch in batches:
            vectors = matrix(batch.column("vector"), width=width)
            levels = [np.concatenate(summaries(vectors, segments), axis=1) for segments in LEVELS]
            summary = pa.array(np.concatenate(levels, axis=1).tolist(), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, summary], names=[*batch.schema.names, "summary"])

    return run


def _levels(summary: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Means and deviations of each level."""
    parts = np.split(summary, np.cumsum(np.repeat(LEVELS, 2))[:-1], axis=1)
    return list(zip(parts[::2], parts[1::2]))


class _Anchors:
    """Anchors that are compared together, and the best vectors found so far for each of their ranges of scores."""

    def __init__(self, block: dict, these: slice, wanted: int, same: bool):
        self.ids, self.labels, self.vectors, self.low, self.high = (block[k][these] for k in ("anchor", "label", "vector", "low", "high"))
        self.levels = _levels(block["summary"][these])
        self.wanted, self.same = wanted, same
        self.found = np.zeros((0, 3), np.int64)  # slot (anchor and range), score, vector
        self.least = self.low.copy()  # a lower score is out of range, or not among the best

    def _possible(self, alive: np.ndarray, levels) -> tuple[np.ndarray, np.ndarray]:
        """The vectors left when every level has dropped what its bounds keep out of all ranges, and the pairs left with them."""
        left = np.arange(alive.shape[1])
        for (means, deviations), (own_means, own_deviations) in zip(levels, self.levels):
            middle, spread = own_means @ means[left].T, own_deviations @ deviations[left].T
            spread += 1 + 1e-12 * (np.abs(middle) + spread)  # far above the rounding errors of these sums
            upper, lower = middle + spread, middle - spread
            alive &= np.logical_or.reduce([(upper >= least[:, None]) & (lower <= high[:, None]) for least, high in zip(self.least.T, self.high.T)])
            stay = alive.any(axis=0)
            left, alive = left[stay], alive[:, stay]
        return left, alive

    def compare(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, levels) -> None:
        left, alive = self._possible(((self.labels[:, None] == labels) == self.same) & (self.ids[:, None] != ids), levels)
        score = (self.vectors @ vectors[left].T).astype(np.int64)
        rows = [self.found]
        for r in range(self.low.shape[1]):
            a, v = np.nonzero(alive & (score >= self.least[:, r, None]) & (score <= self.high[:, r, None]))
            rows.append(np.stack([a * self.low.shape[1] + r, score[a, v], ids[left[v]]], axis=1))
        found = np.concatenate(rows)
        found = found[np.lexsort((found[:, 2], -found[:, 1], found[:, 0]))]
        place = np.arange(len(found)) - np.searchsorted(found[:, 0], found[:, 0])
        self.found = found[place < self.wanted]
        last = found[place == self.wanted - 1]
        self.least.reshape(-1)[last[:, 0]] = last[:, 1]


def _search(block: dict, wanted: int, same: bool):
    """For each anchor of ``block`` and each of its score ranges, the best vectors of this task whose label
    is the anchor's (``same``) or another."""
    size, ranges = block["low"].shape

    def run(batches):
        starts = range(0, size, ANCHORS)
        groups = [_Anchors(block, slice(first, first + ANCHORS), wanted, same) for first in starts]
        for batch in batches:
            for start in range(0, batch.num_rows, VECTORS):
                part = batch.slice(start, VECTORS)
                ids, labels = (part.column(c).to_numpy() for c in ("vec_id", "label"))
                vectors, levels = matrix(part.column("vector"), width=block["vector"].shape[1]), _levels(matrix(part.column("summary")))
                for group in groups:
                    group.compare(ids, labels, vectors, levels)
        for first, group in zip(starts, groups):
            slot, score, vector = group.found.T
            yield pa.RecordBatch.from_arrays(
                [pa.array(first + slot // ranges, pa.int32()), pa.array(slot % ranges, pa.int32()), pa.array(vector), pa.array(score)],
                names=["place", "range", "vec_id", "score"])

    return run


def _ranked(found: DataFrame, wanted: int) -> DataFrame:
    """The best ``wanted`` rows of every anchor and range over all tasks, numbered from 1."""
    order = Window.partitionBy("place", "range").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted)


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, percent: tuple[int, int] = (30, 90),
                   scale: float = 256, block: int = BLOCK) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` for ``rows (vec_id, label, embedding)``.

    Anchors are the rows where ``is_anchor`` is true. Their positives are the ``positives`` best other rows
    of the same label. For each, the negatives are the best ``negatives`` rows of other labels whose score
    lies between the two percentages of the positive's. Scores are inner products of the vectors
    in whole numbers (:func:`~prepkit.llm.vectors.whole_vectors`); equal scores go by the smaller id.

    Rows without an id, a label or a usable vector take no part. Vectors of different lengths are compared as if
    the shorter ended in zeros. Rows that repeat an id each count, but never as a positive of their own id.
    Without anchors, positives or negatives in range there are no rows. Other columns are ignored.
    """
    spark = rows.sparkSession
    picked = rows.where("vec_id is not null and label is not null").select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), F.col("embedding").alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    schema = "vec_id long, label long, vector array<long>, is_anchor boolean, summary array<double>"
    width = max(1, picked.agg(F.max(F.size("vector"))).head()[0] or 1)
    vectors = work_table(whole_vectors(picked, "vector", scale).mapInArrow(_summarise(width), schema), "summarised-vectors")
    searched = vectors.select("vec_id", "label", "vector", "summary")
    found_schema = "place int, range int, vec_id long, score long"

    # Anchors are dealt in numbered blocks, so that the driver and the tasks hold one block at a time.
    total = vectors.where("is_anchor").count()
    blocks = -(-total // block)
    dealt = vectors.where("is_anchor").withColumn("block", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(max(1, blocks))))
    results = []
    for number in range(blocks):
        anchors = dealt.where(F.col("block") == number).select("vec_id", "label", "vector", "summary").toArrow()
        if not anchors.num_rows:
            continue
        ids = anchors["vec_id"].to_numpy()
        wide = np.iinfo(np.int64).max
        held = {"anchor": ids, "label": anchors["label"].to_numpy(), "vector": matrix(anchors["vector"], width=width), "summary": matrix(anchors["summary"]),
                "low": np.full((len(ids), 1), -wide), "high": np.full((len(ids), 1), wide)}
        best = _ranked(searched.mapInArrow(_search(held, positives, True), found_schema), positives).select("place", "rank", "vec_id", "score").toArrow()

        place, rank, score = (best[c].to_numpy() for c in ("place", "rank", "score"))
        none = np.zeros((len(ids), positives), np.int64)
        held["low"], held["high"] = none + 1, none  # an empty range where there is no positive
        held["low"][place, rank - 1] = -(-percent[0] * score // 100)
        held["high"][place, rank - 1] = percent[1] * score // 100
        pairs = spark.createDataFrame(pa.table({
            "place": pa.array(place, pa.int32()), "range": pa.array(rank - 1, pa.int32()), "anchor_id": ids[place], "positive_id": best["vec_id"], "positive_score": best["score"]}))
        near = _ranked(searched.mapInArrow(_search(held, negatives, False), found_schema), negatives)
        results.append(work_table(near.join(F.broadcast(pairs), ["place", "range"]).selectExpr(
            "anchor_id", "positive_id", "rank", "vec_id as negative_id", "positive_score", "score as negative_score"), "hard-negatives"))
    out = spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    for part in results:
        out = out.union(part)
    return out
