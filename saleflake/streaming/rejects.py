"""Count refused messages per day and reason while the topic streams in.

Each micro-batch writes its counts into its own partition, so the table is current
after every batch, and a batch that is replayed counts once. There is no watermark: a
late message counts on its own day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleflake.sources.topic import decode_messages
from saleflake.streaming.ingest import write_partition

COUNTS_SCHEMA = "arrival_date date, reason string, messages long, batch_id long"


def reject_counts(messages: DataFrame) -> DataFrame:
    """(arrival_date, reason, messages): per failing field or 'payload', and all messages under a NULL reason."""
    days = decode_messages(messages).select(F.to_date("msg_timestamp").alias("arrival_date"), "reason")
    faults = F.transform(F.split("reason", "; "), lambda one: F.when(
        one.startswith("payload is"), F.lit("payload")).otherwise(F.substring_index(one, ":", 1)))
    reasons = F.concat(F.array(F.lit(None).cast("string")), F.coalesce(F.array_distinct(faults), F.array().cast("array<string>")))
    return days.select("arrival_date", F.explode(reasons).alias("reason")).groupBy("arrival_date", "reason").agg(
        F.count(F.lit(1)).alias("messages"))


def count_rejects(messages: DataFrame, path: str, checkpoint: str):
    """Start the stream that keeps the counts at ``path``; it loads what has arrived and stops."""
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        write_partition(reject_counts(batch), path, batch_id)

    return (messages.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def rejects_summary(spark: SparkSession, path: str) -> DataFrame:
    """Per day and reason: rejected messages, all messages of the day, and their share."""
    counts = spark.read.schema(COUNTS_SCHEMA).parquet(path).groupBy("arrival_date", "reason").agg(F.sum("messages").alias("messages"))
    totals = counts.where("reason is null").select("arrival_date", F.col("messages").alias("total_messages"))
    return counts.where("reason is not null").join(totals, "arrival_date").select(
        "arrival_date", "reason", F.col("messages").alias("rejected_messages"), "total_messages",
        (F.col("messages") / F.col("total_messages")).alias("rejected_share"))
