"""Dimension growth and the demand forecast, with rows worked out by hand."""

from __future__ import annotations

import datetime

import pytest
from helpers import messages, record
from pyspark.sql import functions as F

from saleflake.operators.warehouse import load_batch
from saleflake.plans.forecast import store_demand_forecast
from saleflake.plans.growth import dimension_growth
from saleflake.sources.topic import decode_messages


def test_dimension_growth(spark):
    """Made-up sales, two a day: Ann, Ann | ANN with a space, a row without a last name | Bo, known Cy in capitals."""
    people = [("Ann", "Lee"), ("Ann", "Lee"), ("ANN ", "Lee"), ("Ann", None), ("Bo", "Lee"), ("CY", "Lee")]
    sent = messages(spark, [record(customer_first_name=a, customer_last_name=b) for a, b in people]) \
        .withColumn("msg_timestamp", F.expr("timestamp_ntz'2021-01-01 10:00:00' + make_dt_interval(cast(msg_offset div 2 as int))"))
    staged = decode_messages(sent).where("reason is null").persist()
    prior = {"dim_customers": spark.createDataFrame(
        [(-1, "Cy", "Lee", 30, "ann@example.com", "x_customer_country", None), (-2, None, "Lee", 30, "ann@example.com", "x", None)],
        "customer_id long, first_name string, last_name string, age int, email string, country string, postal_code string")}
    facts = load_batch(staged, prior).facts
    got = {(row.load_date.day, row.dimension): tuple(row)[2:] for row in dimension_growth(staged, facts, prior).collect()}
    assert len(got) == 3 * 6
    # staged rows, new members, with a NULL key part, respelled, total
    assert [got[day, "dim_customers"] for day in (1, 2, 3)] == [(2, 1, 0, 0, 3), (2, 2, 1, 1, 5), (2, 2, 0, 1, 7)]
    assert [got[day, "dim_pets"] for day in (1, 2, 3)] == [(2, 1, 0, 0, 1), (2, 2, 0, 0, 3), (2, 2, 0, 0, 5)]
    assert [got[day, "dim_stores"] for day in (1, 2, 3)] == [(2, 1, 0, 0, 1), (2, 0, 0, 0, 1), (2, 0, 0, 0, 1)]


def forecast(spark, sales: list[tuple]) -> dict[tuple, tuple]:
    """Forecast at the end of June 2022 from (store, product, year, month, quantity)."""
    facts = [(store, product, datetime.date(year, month, 9) if year else None, units) for store, product, year, month, units in sales]
    tables = {"fact_sales": spark.createDataFrame(facts, "store_id long, product_id long, sale_date date, quantity int"),
              "dim_products": spark.createDataFrame([(1, "cat"), (2, "cat"), (3, None)], "product_id long, category string")}
    rows = store_demand_forecast(tables, datetime.datetime(2022, 6, 30, 12)).collect()
    return {(row.store_id, row.category, row.sale_month.month): (row.forecast_quantity, row.actual_quantity) for row in rows}


# Store 7 sells 12 cat items each month, store 8 sells 24.
STEADY = [(store, 1 + month % 2, 2021 + month // 12, 1 + month % 12, units)
          for store, units in ((7, 12), (8, 24)) for month in range(3, 15)]


def test_steady_sales_are_forecast_as_they_were(spark):
    got = forecast(spark, [*STEADY, (7, 1, 2022, 5, 3), (7, 2, 2022, 5, None), (8, 1, 2022, 7, 99), (8, 3, None, None, 5), (9, 3, 2022, 7, 1)])
    assert set(got) == {(store, "cat", month) for store in (7, 8) for month in range(4, 10)}
    assert [got[7, "cat", month] for month in (4, 5, 6)] == [(pytest.approx(12), 0), (pytest.approx(12), 3), (pytest.approx(12), 0)]
    assert got[8, "cat", 4] == (pytest.approx(24), 0)
    assert all(got[7, "cat", month][1] is None for month in (7, 8, 9))


def test_later_sales_leave_tested_forecasts_unchanged(spark):
    late = [(7, 3, 2022, 4, 500), (8, 1, 2022, 6, 700)]
    before, after = forecast(spark, STEADY), forecast(spark, [*STEADY, *late])
    assert all(after[key][0] == value for key, (value, _) in before.items() if key[2] in (4, 5, 6))
    assert after[7, None, 4] == (pytest.approx(0), 500)


def test_forecast_without_sales(spark):
    assert forecast(spark, []) == {}
