"""One function per text job, taking (spark, source_dir) and reading ``<source_dir>/<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleflake.llm import (
    decontaminate, graded_quality as grading, near_duplicates as near, packing, quality_rules as rules,
    repeated_bytes as byte_repeats, repeated_passages as passages, secret_scan, toxicity as toxic, url_rules,
)

# A document with at least this score counts as toxic.
TOXIC = 0.7

# The addresses that are let in or kept out.
URL_RULES = """
select * from values
    ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
    ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
    as rules(host, path, verdict)
"""


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def held_out() -> F.Column:
    """Whether a document's label is kept for measuring and never learned from."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def toxicity_model(documents: DataFrame, labels: DataFrame) -> toxic.ToxicityModel:
    return toxic.fit(documents, labels.where(~held_out()))


def benchmark_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and how much of them."""
    return decontaminate.contamination(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))


def packing_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """The place of every piece of every document in training sequences of 1024 tokens."""
    return packing.packing_plan(table(spark, source_dir, "documents"))


def secret_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credentials in documents."""
    return secret_scan.secret_report(table(spark, source_dir, "documents"))


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The rule and verdict for every page's address."""
    return url_rules.judge_urls(table(spark, source_dir, "pages"), spark.sql(URL_RULES))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each document repeats passages of earlier documents, and a digest of the rest."""
    return passages.repeated_passages(table(spark, source_dir, "documents"))


def repeated_bytes(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many bytes of each document repeat earlier strings of 100 bytes, and a digest of the rest."""
    return byte_repeats.repeated_bytes(table(spark, source_dir, "documents"))


def graded_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected quality grade of every document, and whether it is likely good enough to train on."""
    documents, labels = table(spark, source_dir, "documents"), table(spark, source_dir, "labels")
    model = grading.fit(documents, labels.where(~held_out()).select("doc_id", F.col("quality").alias("grade")))
    return grading.graded_quality(documents, model, wanted=1)


def toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score of every document; ``held_out`` marks those whose labels the model has not seen."""
    documents = table(spark, source_dir, "documents")
    scores = toxic.toxicity(documents, toxicity_model(documents, table(spark, source_dir, "labels")))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of near-duplicate documents, and the one document of each group that stays."""
    return near.near_duplicates(table(spark, source_dir, "documents"), similarity=85)


def quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule counts and language model ratio of every document, and whether it passes."""
    trusted = table(spark, source_dir, "labels").where("quality = 1").select("doc_id")
    return rules.quality_rules(table(spark, source_dir, "documents"), trusted)
