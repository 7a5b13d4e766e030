"""From raw documents to training tokens, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame; all but the last return the
columns of ``docs``. Between stages the documents are written as Parquet and read again, so a lost
executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepkit.llm.decontamination import without_leaks
from prepkit.llm.near_duplicates import distinct_documents
from prepkit.llm.personal_data import personal_data, redact
from prepkit.llm.quality import good_documents
from prepkit.llm.tokens import default_vocabulary, encode
from prepkit.session import run_folder
from prepkit.sources.sinks import write_table
from prepkit.sources.tables import read_table


def _measured(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """``changed`` with the columns of ``docs`` and the length of its own texts."""
    return changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove boilerplate lines, and drop documents that repeat themselves, are too short or have little else."""
    return _measured(good_documents(docs), docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    return distinct_documents(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return without_leaks(docs, read_table(spark, data_dir, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return _measured(redact(personal_data(docs)), docs)


def to_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every document left, and their number."""
    return encode(docs, default_vocabulary()).withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each),
    ("benchmark leaks", drop_leaks),
    ("personal data", hide_personal_data),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``, each written under the checkpoint folder."""
    folder = run_folder(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, data_dir), f"{folder}/{number}")
    return docs
