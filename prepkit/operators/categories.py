"""Category levels indexed by frequency, and one-hot arrays, as plain DataFrame operations.

These match the ordering of MLlib's frequency-ordered string indexer (descending count, ties
by level text) but treat NULL as "no level" rather than as an error, so they can report on and
encode raw columns that still hold NULLs.
"""

from __future__ import annotations

from pyspark.ml.feature import OneHotEncoder
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prepkit.operators.joins import lookup_join
from prepkit.operators.ordered import null_safe_join, numbered, small_table, work_table


def category_index(df: DataFrame, cols) -> DataFrame:
    """``(column_name, level, n, level_index)`` for every non-NULL level of each column.

    Levels are the exact stored texts; index 0 is the most frequent, ties by level text.
    All columns are counted in one pass (long form), and the levels are numbered in ranges, so a
    column may have any number of them.
    """
    cols = list(cols)
    long = df.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("level")) for c in cols]))
    ).where(F.col("level").isNotNull())
    counts = long.groupBy("column_name", "level").agg(F.count(F.lit(1)).alias("n"))
    found = numbered(counts, "column_name", [F.desc("n"), F.col("level")], "level_index")
    return found.withColumn("level_index", F.col("level_index").cast("int"))


class LevelEncoder:
    """One-hot slots for categories with any number of levels, fitted on the rows given.

    Levels are looked up in a join instead of a list that every task holds. NULL is a level of its
    own; a level not seen when fitting has no slot and gives zeros. Levels are compared as text.
    """

    def __init__(self, rows: DataFrame, cols):
        self.cols = list(cols)
        self.levels = work_table(category_index(self._as_text(rows), self.cols), "levels")
        found = {r.column_name: r["count"] for r in self.levels.groupBy("column_name").count().collect()}
        self.counts = {c: found.get(c, 0) for c in self.cols}

    @staticmethod
    def index_of(col: str) -> str:
        """The column in which :meth:`index` puts the level indexes of ``col``."""
        return f"__index_{col}"

    @property
    def vectors(self) -> list[str]:
        """The columns that :meth:`encode` adds."""
        return [f"{c}_levels" for c in self.cols]

    def _as_text(self, df: DataFrame) -> DataFrame:
        # A mark before every text keeps NULL apart from whatever is stored.
        return df.select(*[F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("")).alias(c) for c in self.cols])

    def index(self, df: DataFrame) -> DataFrame:
        """``df`` with each category's level index, 0 for the most frequent; NULL for a level not seen. Hot levels are spread over tasks."""
        out = df
        for c in self.cols:
            table = self.levels.where(F.col("column_name") == c).select(F.col("level").alias("__level"), F.col("level_index").alias(self.index_of(c)))
            text = F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit(""))
            out = lookup_join(out.withColumn("__level", text), table, ["__level"]).drop("__level")
        return out

    def encode(self, df: DataFrame) -> DataFrame:
        """``df`` with a sparse vector for each category.

        MLlib describes every slot of a vector in the schema, on the driver. For a column with very many levels, use :meth:`index`."""
        # The slot after the last level is for those not seen, and the encoder drops it.
        unseen = {self.index_of(c): float(max(1, n)) for c, n in self.counts.items()}
        most = df.sparkSession.createDataFrame([tuple(unseen.values())], list(unseen))
        encoder = OneHotEncoder(inputCols=most.columns, outputCols=self.vectors, dropLast=True).fit(most)
        indexed = self.index(df).withColumns({i: F.coalesce(F.col(i).cast("double"), F.lit(x)) for i, x in unseen.items()})
        return encoder.transform(indexed).drop(*unseen)


def one_hot(df: DataFrame, col: str, index: DataFrame, out_col: str | None = None) -> DataFrame:
    """Add an indicator array for ``col``: L - 1 doubles for L levels, the last level dropped.

    ``index`` is a :func:`category_index` table. NULL gives NULL; a level missing from the
    index also gives NULL. The level table is size-checked and broadcast when small.
    """
    out_col = out_col or f"{col}_onehot"
    levels = index.where(F.col("column_name") == col).select(
        F.col("level").alias("__level"), F.col("level_index").alias("__index")
    )
    levels = small_table(levels, label="levels")
    width = index.where(F.col("column_name") == col).count() - 1
    joined = null_safe_join(df.withColumn("__level", F.col(col).cast("string")), levels, ["__level"], "left")
    if 0 < width <= 256:
        # A fixed array of CASE expressions is code-generated.
        arr = F.array(*[F.when(F.col("__index") == i, 1.0).otherwise(0.0) for i in range(width)])
    elif width > 256:
        arr = F.transform(F.sequence(F.lit(0), F.lit(width - 1)), lambda i: F.when(F.col("__index") == i, 1.0).otherwise(0.0))
    else:
        arr = F.array().cast("array<double>")
    return joined.withColumn(out_col, F.when(F.col("__index").isNotNull(), arr)).drop("__level", "__index")
