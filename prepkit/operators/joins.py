"""Joining a large table to a lookup table without letting a hot key overload one task.

A shuffle join sends every row of a key to one task. When one key (a settlement account, a
dominant channel) holds a large share of the rows, that task does most of the work. Adaptive
execution splits such partitions in batch queries, but not in streaming micro-batches, and
only after the shuffle. :func:`lookup_join` therefore handles hot keys explicitly:

1. A lookup table whose size is checked to be small is broadcast, so no shuffle happens.
2. Otherwise one pass over the join keys finds frequent keys (``freqItems``), a second pass
   counts them exactly, and each hot key's rows are spread over as many salted splits as its
   share of the rows needs. Only that key's lookup rows are replicated, once per split.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prepkit.operators import ordered
from prepkit.operators.ordered import null_safe_join


def _key_hash(keys):
    return F.xxhash64(*[F.col(k) for k in keys])


def hot_key_splits(big: DataFrame, keys, partitions: int | None = None, min_share: float = 1e-4) -> dict[int, int]:
    """Hashes of keys holding more rows than one partition's share, with the number of splits
    each needs (rows of the key / rows per partition, rounded up)."""
    keys = list(keys)
    spark = big.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    share = max(min_share, 1.0 / max(parts, 1))
    hashed = big.select(_key_hash(keys).alias("__kh"))
    candidates = hashed.stat.freqItems(["__kh"], share).head()[0]
    if not candidates:
        return {}
    counts = (
        hashed.select(F.when(F.col("__kh").isin(list(candidates)), F.col("__kh")).alias("__hot"))
        .groupBy("__hot")
        .count()
        .collect()
    )
    total = sum(r["count"] for r in counts)
    per_partition = max(1.0, total / float(parts))
    return {
        int(r["__hot"]): int(math.ceil(r["count"] / per_partition))
        for r in counts
        if r["__hot"] is not None and r["count"] > per_partition
    }


def splits_from_counts(counts: DataFrame, key_col: str, count_col: str, total_col: str,
                       partitions: int | None = None) -> dict[int, int]:
    """Split counts for keys whose exact row count (from an aggregate already at hand) exceeds
    one partition's share; keys are hashed as :func:`skew_join` hashes them."""
    parts = partitions or int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    per_partition = F.greatest(F.lit(1.0), F.col(total_col) / F.lit(float(parts)))
    hot = counts.where(F.col(count_col) > per_partition).select(
        F.xxhash64(F.col(key_col)).alias("h"), F.ceil(F.col(count_col) / per_partition).cast("int").alias("s")
    )
    return {int(r.h): int(r.s) for r in hot.collect()}


def skew_join(big: DataFrame, lookup: DataFrame, keys, how: str = "left", partitions: int | None = None,
              splits: dict[int, int] | None = None) -> DataFrame:
    """Shuffle join of ``big`` to ``lookup`` on ``keys`` (NULL matching NULL) with hot keys
    salted. ``splits`` maps key hashes to split counts (default: :func:`hot_key_splits`)."""
    keys = list(keys)
    splits = hot_key_splits(big, keys, partitions) if splits is None else splits
    if not splits:
        return null_safe_join(big, lookup, keys, how)
    table = F.create_map(*[x for h, s in splits.items() for x in (F.lit(h), F.lit(s))])
    n_splits = F.coalesce(table[_key_hash(keys)], F.lit(1))
    # Rows are dealt in turn, so identical rows spread too; a recomputed task numbers them alike.
    salted = big.withColumn("__salt", F.pmod(F.monotonically_increasing_id(), n_splits.cast("long")).cast("int"))
    copies = lookup.withColumn("__salt", F.explode(F.sequence(F.lit(0), n_splits - 1)))
    return null_safe_join(salted, copies, keys + ["__salt"], how).drop("__salt")


def lookup_join(big: DataFrame, lookup: DataFrame, keys, how: str = "left",
                max_broadcast_rows: int | None = None, partitions: int | None = None,
                splits: dict[int, int] | None = None) -> DataFrame:
    """Join ``big`` to ``lookup`` on ``keys`` (NULL matching NULL), hot keys handled.

    The lookup is broadcast when it has at most ``max_broadcast_rows`` rows (default
    ``SMALL_TABLE_ROWS``; checked by fetching at most that many plus one); otherwise :func:`skew_join` salts the hot keys,
    found by scanning the keys unless ``splits`` already names them.
    """
    keys = list(keys)
    if max_broadcast_rows is None:
        max_broadcast_rows = ordered.SMALL_TABLE_ROWS
    rows = lookup.limit(max_broadcast_rows + 1).collect()
    if len(rows) <= max_broadcast_rows:
        small = F.broadcast(lookup.sparkSession.createDataFrame(rows, lookup.schema))
        return null_safe_join(big, small, keys, how)
    return skew_join(big, lookup, keys, how, partitions, splits)
