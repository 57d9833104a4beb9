"""When each topic partition was active, kept while messages stream in.

Each micro-batch writes the first and last message time per partition and day, into a
partition of its own, so a batch that is replayed counts once. Two messages of one day are less
than a day apart: these times show every silence of a day or more, whatever the
order in which messages arrive. A late message shortens, splits or ends a silence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleflake.plans.topic_health import silences
from saleflake.streaming.ingest import write_partition

ACTIVITY_SCHEMA = "msg_partition int, day date, first_at timestamp_ntz, last_at timestamp_ntz, batch_id long"
SHORTEST_LIMIT = 24


def keep_activity(messages: DataFrame, path: str, checkpoint: str):
    """Start the stream that keeps the times at ``path``; it reads what has arrived and stops."""
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        times = batch.groupBy("msg_partition", F.to_date("msg_timestamp").alias("day")).agg(
            F.min("msg_timestamp").alias("first_at"), F.max("msg_timestamp").alias("last_at"))
        write_partition(times, path, batch_id)

    return (messages.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def silent_partitions(spark: SparkSession, path: str, limit_hours: int = SHORTEST_LIMIT) -> DataFrame:
    """The silences so far, also those that still last."""
    if limit_hours < SHORTEST_LIMIT:
        raise ValueError(f"silences of less than {SHORTEST_LIMIT} hours are not kept")
    return silences(spark.read.schema(ACTIVITY_SCHEMA).parquet(path), limit_hours)
