"""Profiling and data-quality checks over staged rows.

All of them are aggregates that Spark runs with map-side partial
aggregation: a distinct count or a duplicate-group count shuffles at most
one row per distinct value per task, never whole groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleflake.operators.skew import row_digest
from saleflake.schemas import SALE_FIELD_NAMES

# Default labels of the two duplicate checks; callers may pass their own.
FULL_DUPLICATE_LABEL = "mock_data - полные дубликаты"
CUSTOMER_KEY_DUPLICATE_LABEL = "dim_customers - дубликаты ключам"

SOURCE_KEY_COLUMNS = ("sale_customer_id", "sale_seller_id", "sale_product_id")
CUSTOMER_KEY_COLUMNS = (
    "customer_first_name", "customer_last_name", "customer_email", "customer_age",
    "customer_country", "customer_postal_code",
)


def profile_row_count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def profile_distinct_ids(df: DataFrame, column: str = "id") -> DataFrame:
    return df.agg(F.count_distinct(F.col(column)).alias("distinct_ids"))


def profile_key_cardinality(df: DataFrame, columns: tuple[str, ...] = SOURCE_KEY_COLUMNS) -> DataFrame:
    """Exact distinct counts of several columns in one pass."""
    names = {"sale_customer_id": "distinct_customer_ids", "sale_seller_id": "distinct_seller_ids",
             "sale_product_id": "distinct_product_ids"}
    return df.agg(*[F.count_distinct(F.col(c)).alias(names.get(c, f"distinct_{c}")) for c in columns])


def profile_key_lookup(df: DataFrame, column: str = "sale_customer_id", value=1,
                       show: tuple[str, ...] = ("customer_last_name",)) -> DataFrame:
    """Rows whose ``column`` equals ``value``; repeats kept, NULL never matches."""
    return df.where(F.col(column) == F.lit(value)).select("_seq", *show)


def profile_distinct_values(df: DataFrame, column: str = "pet_category") -> DataFrame:
    return df.select(column).distinct()


def profile_preview(df: DataFrame, columns: tuple[str, ...] = ("sale_date",), n: int = 10) -> DataFrame:
    """The ``n`` earliest rows by arrival (a top-k, not a sort of the table)."""
    return df.select("_seq", *columns).orderBy(F.col("_seq").asc()).limit(n)


def duplicate_groups(df: DataFrame, columns: tuple[str, ...], label: str) -> DataFrame:
    """Number of groups of two or more rows equal on ``columns`` (NULLs equal here).

    Rows are compared by a digest, so that long texts are not shuffled.
    """
    groups = df.groupBy(row_digest(*columns).alias("_digest")).agg(F.count(F.lit(1)).alias("_rows"))
    return groups.where(F.col("_rows") > 1).agg(
        F.lit(label).alias("check_type"), F.count(F.lit(1)).alias("duplicate_count")
    )


def duplicate_rows(df: DataFrame, label: str = FULL_DUPLICATE_LABEL, ignore: tuple[str, ...] = ("id",)) -> DataFrame:
    columns = tuple(c for c in SALE_FIELD_NAMES if c not in ignore)
    return duplicate_groups(df, columns, label)


def duplicate_keys(df: DataFrame, label: str = CUSTOMER_KEY_DUPLICATE_LABEL,
                   columns: tuple[str, ...] = CUSTOMER_KEY_COLUMNS) -> DataFrame:
    return duplicate_groups(df, columns, label)


def staging_profile_summary(df: DataFrame) -> DataFrame:
    """Every profile count as (metric, value) rows, for a dashboard.

    The five distinct counts come from one aggregate; the two duplicate
    checks add one grouping each.
    """
    counts = df.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("id").alias("distinct_ids"),
        F.count_distinct("sale_customer_id").alias("distinct_customer_ids"),
        F.count_distinct("sale_seller_id").alias("distinct_seller_ids"),
        F.count_distinct("sale_product_id").alias("distinct_product_ids"),
    )
    metrics = counts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("metric"), F.col(c).cast("long").alias("value"))
        for c in ("row_count", "distinct_ids", "distinct_customer_ids", "distinct_seller_ids",
                  "distinct_product_ids")
    ])).alias("m")).select("m.*")
    full = duplicate_rows(df).select(F.lit("full_duplicate_groups").alias("metric"),
                                     F.col("duplicate_count").alias("value"))
    keys = duplicate_keys(df).select(F.lit("customer_key_duplicate_groups").alias("metric"),
                                     F.col("duplicate_count").alias("value"))
    return metrics.unionByName(full).unionByName(keys)


# HyperLogLog sketch size (log2 of buckets): about 0.8% relative standard error.
SKETCH_LG_K = 14


def distinct_estimate(column: str, lg_k: int = SKETCH_LG_K):
    """Estimated distinct non-NULL values from a mergeable HyperLogLog sketch.

    Each task folds its rows into one compact binary sketch; only sketches
    cross the network, whatever the number of distinct values.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(column), lg_k)).cast("double")


def profile_distinct_approx(df: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Sketch-based estimates of key cardinalities in one pass, with no exact-distinct shuffle."""
    cols = {"approx_ids": "id", "approx_customer_ids": "sale_customer_id",
            "approx_seller_ids": "sale_seller_id", "approx_product_ids": "sale_product_id",
            "approx_customer_emails": "customer_email"}
    return df.agg(*[distinct_estimate(c, lg_k).alias(name) for name, c in cols.items()])
