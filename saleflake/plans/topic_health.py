"""Signs of trouble in the topic: offsets that gave no sale, and partitions that fell silent."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Offsets are compared in ranges of this many, so that no task sorts a whole partition.
OFFSET_RANGE = 1 << 20


def _missing(offsets: DataFrame) -> DataFrame:
    """Ranges without a message between a partition's first and last one."""
    inside = Window.partitionBy("msg_partition", "range").orderBy("msg_offset")
    before = F.lag("msg_offset").over(inside)
    inner = offsets.select("msg_partition", (before + 1).alias("first_offset"), (F.col("msg_offset") - 1).alias("last_offset"))
    # One row per range: what is missing between its first message and the last one of the range before.
    edges = offsets.groupBy("msg_partition", "range").agg(F.min("msg_offset").alias("low"), F.max("msg_offset").alias("high"))
    over = F.lag("high").over(Window.partitionBy("msg_partition").orderBy("range"))
    between = edges.select("msg_partition", (over + 1).alias("first_offset"), (F.col("low") - 1).alias("last_offset"))
    return inner.unionByName(between).where("first_offset <= last_offset")


def _runs(offsets: DataFrame, size: int) -> DataFrame:
    """Unbroken runs of the given offsets."""
    inside = Window.partitionBy("msg_partition", "range").orderBy("msg_offset")
    runs = offsets.withColumn("run", F.col("msg_offset") - F.row_number().over(inside)).groupBy("msg_partition", "range", "run").agg(
        F.min("msg_offset").alias("first_offset"), F.max("msg_offset").alias("last_offset"))
    # At most two runs of a range touch its ends; only these can go on in the next one.
    at_end = (F.col("first_offset") == F.col("range") * size) | (F.col("last_offset") == (F.col("range") + 1) * size - 1)
    along = Window.partitionBy("msg_partition").orderBy("first_offset")
    fresh = F.coalesce(F.col("first_offset") != F.lag("last_offset").over(along) + 1, F.lit(True)).cast("int")
    joined = (runs.where(at_end).withColumn("fresh", fresh).withColumn("run", F.sum("fresh").over(along))
              .groupBy("msg_partition", "run").agg(F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset")))
    columns = ["msg_partition", "first_offset", "last_offset"]
    return runs.where(~at_end).select(*columns).unionByName(joined.select(*columns))


def offset_gaps(messages: DataFrame, rejects: DataFrame, range_size: int = OFFSET_RANGE) -> DataFrame:
    """Longest ranges of offsets that gave no staged row: 'missing' from the topic, or 'rejected'.

    Offsets outside a partition's first and last message are unknown and do not count.
    ``range_size`` changes how the work is dealt out, not the result.
    """
    def ranged(rows: DataFrame) -> DataFrame:
        offsets = rows.select("msg_partition", F.col("msg_offset").cast("long").alias("msg_offset")).distinct()
        return offsets.withColumn("range", F.floor(F.col("msg_offset") / range_size))

    lost = (_missing(ranged(messages)).withColumn("cause", F.lit("missing"))
            .unionByName(_runs(ranged(rejects), range_size).withColumn("cause", F.lit("rejected"))))
    return lost.select("msg_partition", "first_offset", "last_offset", (F.col("last_offset") - F.col("first_offset") + 1).alias("offsets"), "cause")


def silences(activity: DataFrame, limit_hours: int) -> DataFrame:
    """Stretches of more than ``limit_hours`` in which a partition received nothing.

    ``activity`` has msg_partition, day, first_at and last_at. Days may occur several times. A
    silence that lasts until the topic's latest message has no end yet.
    """
    days = activity.groupBy("msg_partition", "day").agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
    until = F.lead("first_at").over(Window.partitionBy("msg_partition").orderBy("day"))
    latest = days.agg(F.max("last_at").alias("latest"))
    hours = F.expr("timestampdiff(MICROSECOND, silent_from, coalesce(silent_until, latest))") / 3_600_000_000
    # One row, so every day can have it beside it.
    return (days.select("msg_partition", F.col("last_at").alias("silent_from"), until.alias("silent_until")).join(F.broadcast(latest))
            .select("msg_partition", "silent_from", "silent_until", hours.alias("silent_hours")).where(F.col("silent_hours") > limit_hours))
