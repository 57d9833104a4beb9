"""Publishing the reports once the warehouse holds enough sales.

* :func:`running_count` - the position of every row in key order, computed
  without moving all rows into one task: keys fall into buckets of
  ``BUCKET_KEYS`` consecutive values, rows are numbered within their bucket,
  and a running sum over the bucket counts gives where each bucket starts.
* :func:`threshold_gate` - fires once, when the fact count reaches ``n`` and
  the execution log has no entry for (name, n).
* :func:`publish_reports` - creates or replaces the nineteen report views,
  then appends the log entry. Views first and log second: a crash between
  the two leaves views without a log row, and the next run re-creates the
  views and logs once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from saleflake.plans.reports import REPORT_NAMES, Warehouse, report_view_text

PUBLICATION_SCRIPT = "10000_rows_script"
PUBLICATION_THRESHOLD = 10000

# Consecutive key values that are numbered in one task.
BUCKET_KEYS = 1_000_000


def running_count(df: DataFrame, key: str, name: str = "running_total") -> DataFrame:
    """``key`` (unique whole numbers) and the number of rows with a key at most this row's."""
    rows = df.select(key, F.floor(F.col(key) / F.lit(BUCKET_KEYS)).alias("_bucket"))
    before = (F.sum("_rows").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow))
              - F.col("_rows"))
    # One row per bucket, so one task can sum them.
    starts = rows.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_rows")).select("_bucket", before.alias("_before"))
    place = F.row_number().over(Window.partitionBy("_bucket").orderBy(key))
    return rows.withColumn("_place", place).join(starts, "_bucket").select(
        key, (F.col("_before") + F.col("_place")).cast("long").alias(name))


def threshold_gate(facts: DataFrame, log: DataFrame, name: str = PUBLICATION_SCRIPT,
                   n: int = PUBLICATION_THRESHOLD) -> DataFrame:
    """One row (script_name, rows_count, crossing_sale_id) if the gate fires, else none."""
    # Each task keeps its n smallest ids at most.
    nth = facts.select("sale_id").orderBy("sale_id").offset(n - 1).limit(1).select(
        F.lit(name).alias("script_name"), F.lit(n).cast("int").alias("rows_count"),
        F.col("sale_id").alias("crossing_sale_id"),
    )
    logged = log.where((F.col("script_name") == F.lit(name)) & (F.col("rows_count") == F.lit(n))).select(
        F.col("script_name").alias("_logged_name")
    )
    return nth.join(logged, nth["script_name"] == logged["_logged_name"], "left_anti")


def create_report_views(wh: Warehouse, database: str | None = None) -> list[str]:
    """Create or replace one catalog view per report; each re-reads the tables when queried."""
    spark = wh.spark
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    names = []
    for report_name in REPORT_NAMES:
        qualified = f"{database}.{report_name}" if database else report_name
        spark.sql(f"CREATE OR REPLACE VIEW {qualified} AS {report_view_text(wh, report_name)}")
        names.append(qualified)
    return names


def log_entry(spark: SparkSession, log: DataFrame, name: str, n: int) -> DataFrame:
    """The new log row: next unused log_id, the script name, now, and the threshold."""
    return log.agg(F.coalesce(F.max("log_id"), F.lit(0)).alias("_last")).select(
        (F.col("_last") + 1).cast("long").alias("log_id"),
        F.lit(name).alias("script_name"),
        F.localtimestamp().alias("executed_at"),
        F.lit(n).cast("int").alias("rows_count"),
    )


def publish_reports(wh: Warehouse, log: DataFrame, append_log, name: str = PUBLICATION_SCRIPT,
                    n: int = PUBLICATION_THRESHOLD, database: str | None = None,
                    fact_total: int | None = None) -> bool:
    """Publish the views and log once if the gate fires; returns whether it fired.

    ``append_log`` writes the new log row (a callable taking a DataFrame).
    ``fact_total``, when the caller already knows it (a stream sums its
    per-batch counts), skips the gate's running count below the threshold.
    """
    if fact_total is not None and fact_total < n:
        return False
    logged = log.where((F.col("script_name") == F.lit(name)) & (F.col("rows_count") == F.lit(n)))
    if logged.limit(1).count() > 0:
        return False
    fired = threshold_gate(wh["fact_sales"], log, name, n).limit(1).count() > 0
    if not fired:
        return False
    create_report_views(wh, database)
    append_log(log_entry(wh.spark, log, name, n))
    return True
