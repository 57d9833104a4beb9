"""Months in which a category's revenue moved to a lasting new level.

The months of a category are cut into stretches so that the squared differences from each
stretch's mean, plus a price for every cut, are smallest. The price follows the usual
ups and downs from one month to the next, so steady series stay whole.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleflake.plans.reports import Warehouse

SHORTEST = 3
PRICE = 3


def stretches(values: np.ndarray) -> list[tuple[int, int]]:
    """First and last position of each stretch. Fewer cuts win a tie, then earlier ones."""
    count = len(values)
    if count < 2 * SHORTEST:
        return [(0, count - 1)]
    price = PRICE * np.square(np.diff(values)).sum() / (2 * (count - 1)) * np.log(count)
    centred = values - values.mean()
    sums, squares = (np.concatenate([[0], np.cumsum(x)]) for x in (centred, centred ** 2))
    slack = 1e-9 * (squares[-1] + price)
    # best[end]: cost, cuts and places of the cuts for the months before ``end``.
    best: list[tuple[float, int, tuple[int, ...]] | None] = [(-price, -1, ())] + [None] * count
    for end in range(SHORTEST, count + 1):
        for start in range(end - SHORTEST + 1):
            if best[start] is None:
                continue
            spread = squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
            cost, cuts, places = best[start][0] + max(spread, 0.0) + price, best[start][1] + 1, best[start][2] + ((start,) if start else ())
            old = best[end]
            if old is None or cost < old[0] - slack or (cost <= old[0] + slack and (cuts, places) < old[1:]):
                best[end] = (cost, cuts, places)
    edges = [0, *best[count][2], count]
    return [(low, high - 1) for low, high in zip(edges[:-1], edges[1:], strict=True)]


def _levels(months: pd.DataFrame) -> pd.DataFrame:
    months = months.sort_values("month")
    values, out, before = months["revenue"].to_numpy(float), [], None
    for low, high in stretches(values):
        mean = float(values[low:high + 1].mean())
        change = None if not before else 100 * (mean - before) / before
        out.append((months["category"].iloc[0], months["month"].iloc[low], months["month"].iloc[high], mean, change))
        before = mean
    return pd.DataFrame(out, columns=["category", "first_month", "last_month", "mean_revenue", "change_percent"])


def category_revenue_levels(wh: Warehouse) -> DataFrame:
    """Per category and stretch: its months, mean monthly revenue and change from the stretch before."""
    sales = wh["fact_sales"].where("sale_date is not null and total_price is not null").groupBy("product_id", F.trunc("sale_date", "MM").alias("month")).agg(
        F.sum("total_price").alias("revenue"))
    months = sales.join(wh["dim_products"].select("product_id", "category"), "product_id").groupBy("category", "month").agg(
        F.sum("revenue").cast("double").alias("revenue"))
    # A group has one row per month.
    return months.groupBy("category").applyInPandas(
        _levels, "category string, first_month date, last_month date, mean_revenue double, change_percent double")
