"""Units that each store will sell per product category, for restocking.

Most stores sell a category only now and then, so a store's own mean is noisy. The
forecast moves it towards the mean of all stores and categories, by as much as the
months of one store scatter more than the stores differ (a credibility estimate).
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleflake.plans.reports import Warehouse

HISTORY_MONTHS = 12
TESTED_MONTHS = 3
FUTURE_MONTHS = 3


def _history(start: Column, name: str) -> list[Column]:
    """Sums over the months of history before ``start``, and whether anything was sold before it."""
    inside = (F.col("month") < start) & (F.col("month") >= F.add_months(start, -HISTORY_MONTHS))
    units = F.when(inside, F.col("units").cast("double")).otherwise(0.0)
    return [F.sum(units).alias(f"{name}_sum"), F.sum(units * units).alias(f"{name}_squares"),
            F.max(F.col("month") < start).alias(f"{name}_known")]


def _credibility(sales: DataFrame, name: str) -> tuple[float, float]:
    """The mean of all stores and categories known by then, and the weight of a store's own mean."""
    mean = F.col(f"{name}_sum") / HISTORY_MONTHS
    scatter = (F.col(f"{name}_squares") - HISTORY_MONTHS * mean * mean) / (HISTORY_MONTHS - 1)
    row = sales.where(f"{name}_known").agg(F.avg(mean), F.var_pop(mean), F.avg(scatter)).first()
    overall, spread, noise = (x or 0.0 for x in row)
    noise /= HISTORY_MONTHS
    return overall, max(0.0, spread - noise) / spread if spread > 0 else 1.0


def store_demand_forecast(wh: Warehouse, latest: datetime.datetime | None) -> DataFrame:
    """Forecast and actual units per store, category and month.

    ``latest`` lies in the last complete month. Its month and the two before are
    forecast from earlier sales only and stand beside what was sold; the three months
    after it have no actual quantity yet. Sales without a date, or dated later, are left
    out; without a quantity they count 0. A NULL category is a category.
    """
    last = F.trunc(F.lit(latest.date() if latest else None).cast("date"), "MM")
    starts = {"tested": F.add_months(last, 1 - TESTED_MONTHS), "future": F.add_months(last, 1)}
    units = wh["fact_sales"].groupBy("store_id", "product_id", F.trunc("sale_date", "MM").alias("month")) \
        .agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("units")).where(F.col("month") <= last)
    monthly = units.join(wh["dim_products"].select("product_id", "category"), "product_id", "left") \
        .groupBy("store_id", "category", "month").agg(F.sum("units").alias("units"))
    tested = [F.add_months(starts["tested"], i) for i in range(TESTED_MONTHS)]
    sales = monthly.groupBy("store_id", "category").agg(
        *(column for name, start in starts.items() for column in _history(start, name)),
        *(F.sum(F.when(F.col("month") == month, F.col("units")).otherwise(0)).alias(f"sold_{i}") for i, month in enumerate(tested)))

    forecast = {}
    for name in starts:
        overall, weight = _credibility(sales, name)
        own = F.col(f"{name}_sum") / HISTORY_MONTHS
        forecast[name] = F.greatest(F.lit(0.0), weight * own + (1 - weight) * overall)
    months = [(month, forecast["tested"], F.col(f"sold_{i}")) for i, month in enumerate(tested)]
    months += [(F.add_months(starts["future"], i), forecast["future"], F.lit(None)) for i in range(FUTURE_MONTHS)]
    rows = F.array(*(F.struct(month.alias("sale_month"), units.alias("forecast_quantity"), sold.cast("long").alias("actual_quantity"))
                     for month, units, sold in months))
    return sales.select("store_id", "category", F.inline(rows))
