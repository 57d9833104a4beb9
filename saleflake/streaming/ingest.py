"""Topic to staging: a Structured Streaming job with a checkpoint.

Each micro-batch is decoded once, kept for the batch, and written twice:
conforming rows to the staging table and refused messages, with their
payload and reason, to the rejects table beside it. Both writes replace only
the micro-batch's own ``batch_id`` partition, so a batch that is replayed
after a crash (``foreachBatch`` is at-least-once) leaves no duplicates.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saleflake.schemas import REJECT_SCHEMA, SALE_FIELD_NAMES, STAGING_SCHEMA
from saleflake.sources.topic import decode_messages, rejected_rows

# Staging rows keep the message time: it is the arrival time of the sale.
STAGING_TABLE_SCHEMA = T.StructType(
    list(STAGING_SCHEMA.fields)
    + [T.StructField("msg_timestamp", T.TimestampNTZType()), T.StructField("batch_id", T.LongType())]
)
REJECT_TABLE_SCHEMA = T.StructType(list(REJECT_SCHEMA.fields) + [T.StructField("batch_id", T.LongType())])


@dataclass(frozen=True)
class StagingPaths:
    staging: str
    rejects: str
    checkpoint: str


def write_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Replace the ``batch_id`` partition of the table at ``path`` with ``df``."""
    (df.withColumn("batch_id", F.lit(batch_id).cast("long"))
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy("batch_id").parquet(path))


def kept_batch(messages: DataFrame) -> DataFrame:
    """The decoded batch, persisted. Only refused messages keep their payload, which is most of a message's size."""
    refused = F.when(F.col("reason").isNotNull(), F.col("payload"))
    return decode_messages(messages).withColumn("payload", refused).persist(StorageLevel.MEMORY_AND_DISK)


def stage_batch(messages: DataFrame, batch_id: int, paths: StagingPaths) -> DataFrame:
    """Decode one micro-batch into staging and rejects; returns the decoded batch, persisted."""
    decoded = kept_batch(messages)
    staged = decoded.where(F.col("reason").isNull()).select("_seq", *SALE_FIELD_NAMES, "msg_timestamp")
    write_partition(staged, paths.staging, batch_id)
    write_partition(rejected_rows(decoded), paths.rejects, batch_id)
    return decoded


def read_staging(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(STAGING_TABLE_SCHEMA).parquet(path)


def read_rejects(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(REJECT_TABLE_SCHEMA).parquet(path)


def run_staging_stream(messages: DataFrame, paths: StagingPaths, available_now: bool = True):
    """Start the topic-to-staging stream; with ``available_now`` it drains what is there and stops."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        decoded = stage_batch(batch, batch_id, paths)
        decoded.unpersist()

    writer = messages.writeStream.foreachBatch(each_batch).option("checkpointLocation", paths.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
