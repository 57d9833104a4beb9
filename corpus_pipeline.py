"""Turn a raw document table into packed training sequences.

Each stage reads the Parquet table that the one before it has written, so a lost
executor costs at most the work of its own stage. All stages but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleflake.llm import jobs
from saleflake.llm.decontaminate import without_test_passages
from saleflake.llm.near_duplicates import without_near_duplicates
from saleflake.llm.packing import packed_sequences
from saleflake.llm.secret_scan import without_secrets
from saleflake.llm.tables import stored
from saleflake.llm.toxicity import without_toxic


def _counted(documents: DataFrame) -> DataFrame:
    return documents.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    return without_toxic(docs, jobs.toxicity_model(docs, jobs.table(spark, sf_dir, "labels")), jobs.TOXIC)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, which share at least 80 percent of their word runs."""
    return without_near_duplicates(docs, similarity=80)


def cut_test_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that they share with the benchmark."""
    return _counted(without_test_passages(docs, jobs.table(spark, sf_dir, "benchmark")))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with credentials replaced by a mark."""
    return _counted(without_secrets(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of token ids."""
    return packed_sequences(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", cut_test_passages),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``, each on what the one before it has kept."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
