"""Sums per member that a stream keeps, so that reports need not read the facts again.

Each load batch adds its own sums for every product, customer, store, supplier and month it
sells to. All nineteen reports can be read from them: where a report's text groups facts by
member, the kept sums of that member take their place. Sums of several batches are added up when
they are read, and for good when batches are merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saleflake.plans import reports

TOTALS_SCHEMA = T.StructType([
    T.StructField("level", T.StringType()), T.StructField("member_id", T.LongType()), T.StructField("product_id", T.LongType()),
    T.StructField("month", T.DateType()), T.StructField("orders", T.LongType()), T.StructField("priced", T.LongType()),
    T.StructField("counted", T.LongType()), T.StructField("quantity", T.LongType()), T.StructField("revenue", T.DecimalType(20, 2)),
    T.StructField("least", T.DecimalType(10, 2)), T.StructField("most", T.DecimalType(10, 2)), T.StructField("last_date", T.DateType()),
])
_KEYS = ("level", "member_id", "product_id", "month")

# All levels in one pass over a batch's facts. Suppliers are kept per product, because their reports use list prices.
_TOTALS = """
WITH facts AS (SELECT *, trunc(sale_date, 'MM') AS month FROM {fact})
SELECT CASE WHEN grouping(supplier_id) = 0 THEN 'supplier' WHEN grouping(product_id) = 0 THEN 'product'
            WHEN grouping(customer_id) = 0 THEN 'customer' WHEN grouping(store_id) = 0 THEN 'store' ELSE 'month' END AS level,
       CASE WHEN grouping(supplier_id) = 0 THEN supplier_id WHEN grouping(product_id) = 0 THEN product_id
            WHEN grouping(customer_id) = 0 THEN customer_id WHEN grouping(store_id) = 0 THEN store_id END AS member_id,
       CASE WHEN grouping(supplier_id) = 0 THEN product_id END AS product_id, month,
       COUNT(*) AS orders, COUNT(total_price) AS priced, COUNT(quantity) AS counted, SUM(quantity) AS quantity,
       SUM(total_price) AS revenue, MIN(total_price) AS least, MAX(total_price) AS most, MAX(sale_date) AS last_date
FROM facts
GROUP BY GROUPING SETS ((product_id), (customer_id), (store_id), (supplier_id, product_id), (month))"""

_REVENUE = "CAST(SUM(revenue) AS DECIMAL(20,2)) AS rev"

# What the reports group facts by, and the same columns from kept sums.
_KEPT = {
    reports.PER_PRODUCT: f"""
  SELECT member_id AS product_id, SUM(quantity) AS qty, {_REVENUE}, SUM(orders) AS n
  FROM {{totals}} WHERE level = 'product' GROUP BY member_id""",
    reports.PER_CUSTOMER: f"""
  SELECT member_id AS customer_id, {_REVENUE}, SUM(orders) AS n, SUM(priced) AS priced, MAX(last_date) AS last_date
  FROM {{totals}} WHERE level = 'customer' GROUP BY member_id""",
    reports.PER_STORE: f"""
  SELECT member_id AS store_id, {_REVENUE}, SUM(quantity) AS qty, SUM(orders) AS n,
         SUM(priced) AS priced, MIN(least) AS min_tp, MAX(most) AS max_tp
  FROM {{totals}} WHERE level = 'store' GROUP BY member_id""",
    reports.PER_SUPPLIER_AND_PRODUCT: f"""
    SELECT member_id AS supplier_id, product_id, {_REVENUE}, SUM(quantity) AS qty, SUM(orders) AS n
    FROM {{totals}} WHERE level = 'supplier' GROUP BY member_id, product_id""",
    reports.SUPPLIER_SALES: f"""
  SELECT member_id AS supplier_id, {_REVENUE}, SUM(quantity) AS qty
  FROM {{totals}} WHERE level = 'supplier' GROUP BY member_id""",
    reports.MONTHLY: f"""
  SELECT month, {_REVENUE}, SUM(quantity) AS qty, SUM(orders) AS n, SUM(priced) AS priced, SUM(counted) AS counted
  FROM {{totals}} WHERE level = 'month' GROUP BY month""",
}


def batch_totals(facts: DataFrame) -> DataFrame:
    """The sums of one batch of facts, on every level."""
    return facts.sparkSession.sql(_TOTALS, fact=facts)


def added_up(totals: DataFrame) -> DataFrame:
    """One row per member from the sums of several batches."""
    sums = [F.sum(name).cast(TOTALS_SCHEMA[name].dataType).alias(name) for name in ("orders", "priced", "counted", "quantity", "revenue")]
    return totals.groupBy(*_KEYS).agg(*sums, F.min("least").alias("least"), F.max("most").alias("most"), F.max("last_date").alias("last_date"))


def from_totals(report_text: str) -> str:
    """A report's text with kept sums in place of the facts."""
    for of_facts, kept in _KEPT.items():
        report_text = report_text.replace(of_facts, kept)
    return report_text


def report_totals(totals: DataFrame) -> DataFrame:
    """The kept sums as a table for readers: one row per level and member.

    ``member`` is the member's id, for months the year and month, NULL for undated sales.
    """
    member = F.when(F.col("level") == "month", F.date_format("month", "yyyy-MM")).otherwise(F.col("member_id").cast("string"))
    return totals.groupBy("level", member.alias("member")).agg(
        F.sum("orders").alias("total_orders"), F.sum("priced").alias("priced_orders"), F.sum("quantity").alias("total_quantity"),
        F.sum("revenue").cast("decimal(20,2)").alias("total_revenue"), F.min("least").alias("min_order_value"),
        F.max("most").alias("max_order_value"), F.max("last_date").alias("last_sale_date"))
