"""The hot-key-aware lookup join gives the plain join's rows, with the hot key spread out."""

from __future__ import annotations

from pyspark.sql import functions as F

from prepkit.operators.joins import hot_key_splits, lookup_join, skew_join


def _tables(spark):
    # A third of the rows belong to key 0; key NULL and keys missing from the lookup also occur.
    big = spark.range(0, 30000).select(
        F.col("id").alias("row"),
        F.when(F.col("id") % 3 == 0, F.lit(0)).when(F.col("id") % 97 == 1, F.lit(None)).otherwise(F.col("id") % 5000).cast("long").alias("key"),
    )
    lookup = spark.range(0, 4000).select(F.col("id").alias("key"), (F.col("id") * 10).alias("value"))
    return big, lookup


def test_hot_key_is_found_and_split(spark):
    big, _ = _tables(spark)
    splits = hot_key_splits(big, ["key"], partitions=8)
    assert len(splits) == 1 and list(splits.values())[0] >= 2


def test_skew_join_matches_plain_join(spark):
    big, lookup = _tables(spark)
    expected = big.join(lookup, "key", "left").select("row", "key", "value")
    for joined in (
        skew_join(big, lookup, ["key"], "left", partitions=8).select("row", "key", "value"),
        lookup_join(big, lookup, ["key"], "left", max_broadcast_rows=100, partitions=8).select("row", "key", "value"),
        lookup_join(big, lookup, ["key"], "left").select("row", "key", "value"),
    ):
        assert joined.count() == big.count()
        assert joined.exceptAll(expected).count() == 0 and expected.exceptAll(joined).count() == 0


def test_skew_join_matches_null_keys(spark):
    big = spark.createDataFrame([(1, None), (2, "a"), (3, None)], "row long, g string")
    lookup = spark.createDataFrame([(None, 7.0), ("a", 1.0)], "g string, m double")
    out = {r.row: r.m for r in skew_join(big, lookup, ["g"], "left", splits={}).collect()}
    assert out == {1: 7.0, 2: 1.0, 3: 7.0}
