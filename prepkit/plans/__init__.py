"""End-to-end jobs over the bank-churn tables.

Each job takes ``(spark, data_dir)``, reads the tables it needs from ``data_dir`` with their
declared schemas and returns its result as a DataFrame. Jobs that persist results also take
``out_dir``; without it they write under the session's checkpoint folder.
"""
