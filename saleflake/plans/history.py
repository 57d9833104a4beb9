"""How each customer's details changed over time, since the warehouse keeps only first values."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DETAILS = ("first_name", "last_name", "age", "country", "postal_code")
# A customer's sales are compared in ranges of this many arrival positions, so that no task
# sorts all sales of a frequent buyer.
SEQ_RANGE = 1 << 22


def customer_history(staged: DataFrame, range_size: int = SEQ_RANGE) -> DataFrame:
    """One row per person and version of their details, with the sales made while it held.

    A person is an e-mail without letter case and outer spaces; rows without one are left
    out. A version begins where a detail differs from the person's sale before, so details
    that return begin another one. It holds from ``from_seq`` up to, not including, ``until_seq``.
    ``range_size`` changes how the work is dealt out, not the result.
    """
    rows = staged.select(
        F.lower(F.trim("customer_email")).alias("email"), F.floor(F.col("_seq") / range_size).alias("range"), "_seq",
        F.struct(*[F.col(f"customer_{name}").alias(name) for name in DETAILS]).alias("details")).where("email <> ''")
    inside = Window.partitionBy("email", "range").orderBy("_seq")
    changed = ~F.col("details").eqNullSafe(F.lag("details").over(inside))
    stretches = (rows.withColumn("changed", changed.cast("long")).withColumn("stretch", F.sum("changed").over(inside))
                 .groupBy("email", "range", "stretch")
                 .agg(F.min("_seq").alias("from_seq"), F.count(F.lit(1)).alias("sales"), F.first("details").alias("details")))

    # One row per range: how many versions there were before it, and whether the last of them goes on.
    along = Window.partitionBy("email").orderBy("range")
    ranges = stretches.groupBy("email", "range").agg(
        F.max("stretch").alias("stretches"), F.min_by("details", "stretch").alias("first"), F.max_by("details", "stretch").alias("last"))
    goes_on = F.col("first").eqNullSafe(F.lag("last").over(along)).cast("long")
    before = (ranges.withColumn("added", F.col("stretches") - goes_on)
              .select("email", "range", (F.sum("added").over(along) - F.col("stretches")).alias("before")))

    versions = (stretches.join(before, ["email", "range"]).withColumn("version", F.col("before") + F.col("stretch"))
                .groupBy("email", "version")
                .agg(F.min("from_seq").alias("from_seq"), F.sum("sales").alias("sales"), F.first("details").alias("details")))
    following = versions.select("email", (F.col("version") - 1).alias("version"), F.col("from_seq").alias("until_seq"))
    return versions.join(following, ["email", "version"], "left").select("email", "version", "from_seq", "until_seq", "details.*", "sales")
