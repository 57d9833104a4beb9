"""Cross-report checks and measures over the warehouse.

* :func:`revenue_reconciliation` - every grouped revenue report must add up
  to the fact table's revenue.
* :func:`late_sales_by_month` - how much of a month's revenue arrived after
  the month closed (restatements caused by late messages).
* :func:`customer_count_by_country_approx` - distinct customers per country,
  with exact revenue.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from saleflake.functions.conform import parse_date_text
from saleflake.plans.reports import Warehouse, report

# Grouped reports whose revenue column covers every fact exactly once.
RECONCILED_REPORTS: dict[str, str] = {
    "product_category_revenue": "total_revenue",
    "customer_distribution_by_country": "total_revenue",
    "sales_time_trends": "monthly_revenue",
    "sales_monthly_comparison": "revenue",
    "store_sales_by_location": "total_revenue",
    "supplier_sales_by_country": "total_revenue",
}


def revenue_reconciliation(wh: Warehouse) -> DataFrame:
    """One row per source: its total revenue and whether it equals the fact table's."""
    fact_total = wh["fact_sales"].agg(
        F.lit("fact_sales").alias("source"), F.sum("total_price").cast("decimal(20,2)").alias("total_revenue")
    )
    totals = [fact_total] + [
        report(wh, name).agg(
            F.lit(name).alias("source"), F.sum(column).cast("decimal(20,2)").alias("total_revenue")
        )
        for name, column in RECONCILED_REPORTS.items()
    ]
    stacked = reduce(DataFrame.unionByName, totals)
    # Seven one-row totals: a window over them carries the fact total to every row.
    reference = F.max(F.when(F.col("source") == "fact_sales", F.col("total_revenue"))).over(
        Window.partitionBy(F.lit(1))
    )
    return stacked.select(
        "source", "total_revenue",
        F.coalesce(F.col("total_revenue") == reference,
                   F.col("total_revenue").isNull() & reference.isNull()).alias("matches"),
    )


def late_sales_by_month(staged: DataFrame, grace_days: int = 0) -> DataFrame:
    """Per sale month: sales and revenue that arrived after the month (plus grace) closed.

    Every staged row is one sale and has its date, price and message time, so
    neither the facts nor a join are needed.
    """
    rows = staged.select(parse_date_text(F.col("sale_date")).alias("sale_date"), F.col("sale_total_price").alias("total_price"),
                         F.col("msg_timestamp").alias("arrival")).where("sale_date is not null")
    late = F.to_date(F.col("arrival")) > F.date_add(F.last_day(F.col("sale_date")), grace_days)
    return rows.groupBy(F.trunc(F.col("sale_date"), "MM").alias("sale_month")).agg(
        F.count(F.when(late, F.lit(1))).alias("late_sales"),
        F.sum(F.when(late, F.col("total_price"))).alias("late_revenue"),
        F.count(F.lit(1)).alias("total_sales"),
    ).select(
        "sale_month", "late_sales", "late_revenue", "total_sales",
        (F.col("late_sales") / F.col("total_sales")).cast("double").alias("late_share"),
    ).orderBy("sale_month")


def customer_count_by_country_approx(wh: Warehouse) -> DataFrame:
    """Distinct customers with facts per country, and exact revenue.

    Facts are first summed per customer (combined map-side, so a customer
    with a third of all sales costs one row per task), then meet the
    customer dimension to learn the country. One row per customer is left,
    so counting rows is exact and cheaper than an estimate.
    """
    facts = wh["fact_sales"].groupBy("customer_id").agg(F.sum("total_price").alias("total_price"))
    customers = wh["dim_customers"].select("customer_id", "country")
    return facts.join(customers, "customer_id").groupBy("country").agg(
        F.count(F.lit(1)).cast("double").alias("customer_count_est"),
        F.sum("total_price").cast("decimal(20,2)").alias("total_revenue"),
    )
