"""prepkit: distributed profiling, cleaning, feature encoding and classifier evaluation on Spark.

Every operator takes and returns Spark DataFrames and stays inside the JVM (built-in
expressions and MLlib); nothing pulls a table column to the Python driver.

Subpackages:

* ``prepkit.functions`` -- Column expressions (missing values, text ratios, birthday weeks,
  dense vectors, reproducible hash draws).
* ``prepkit.operators`` -- DataFrame operators (profiling, cleaning, encoding, evaluation,
  importance) and the distributed running-sum and exact-quantile helpers they share.
* ``prepkit.sources`` -- declared table schemas, readers and table writers.
* ``prepkit.plans`` -- end-to-end batch jobs over the bank-churn tables.
* ``prepkit.streaming`` -- the same jobs as Structured Streaming queries.
"""

__version__ = "0.1.0"
