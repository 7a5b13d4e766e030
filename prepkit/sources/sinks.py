"""Writing result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by=None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the written table, read back lazily.

    Reading the written files back cuts the lineage: later steps start from stable storage
    rather than recomputing the plan, and a lost executor costs a re-read, not a re-run.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def remove_at_exit(spark: SparkSession, path: str) -> None:
    """Have the folder at ``path``, which the caller has just made under a new name, deleted when the application ends.

    Lazy results may read it until then. An application that is killed leaves it behind."""
    sc = spark.sparkContext
    folder = sc._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(sc._jsc.hadoopConfiguration()).deleteOnExit(folder)
