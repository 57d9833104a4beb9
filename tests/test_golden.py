"""Six hand-made sales whose warehouse and reports are worked out by hand.

They exercise NULL key parts (own member), first-arrival attributes,
arrival-order ids with gaps, zero quantities, NULL prices and dates, the
rounding of means and ratios, NULL-first descending sorts and month gaps.
"""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest
from helpers import messages, record

from saleflake.operators import quality
from saleflake.operators.warehouse import load_batch
from saleflake.plans.reports import Warehouse, report
from saleflake.schemas import MESSAGE_SCHEMA
from saleflake.sources.topic import decode_messages, staged_rows

# (first, last, age, postal, pet type, product, category, rating, reviews, date, quantity, total)
GOLDEN = [
    ("Ann", "Lee", 30, "01000", "cat", "Kibble", "Food", 4.5, 4, "1/5/2021", 3, 10.00),
    ("Ann", "Lee", 30, "99999", "dog", "Kibble", "Food", 4.5, 4, "01/20/2021", 2, 0.05),
    ("Ann", "Lee", None, "01000", "cat", "Kibble", "Food", 4.5, 4, "3/1/2021", 0, 20.00),
    ("Ann", "Lee", None, "01000", "cat", "Kibble", "Food", 4.5, 4, "3/1/2021", 0, 20.00),
    ("Ann", None, 30, "01000", "cat", "Ball", "Toy", 0.0, 0, "5/9/2021", 1, 30.00),
    ("Bo", "Ray", 41, "02000", "cat", "Hutch", "Cage", None, 2, None, None, None),
]
# Arrival positions 1..6: _seq = offset * 4 + partition.
COORDS = [(0, 1), (0, 2), (0, 3), (1, 0), (1, 1), (1, 2)]


@pytest.fixture(scope="module")
def golden(spark):
    rows = []
    for (offset, partition), g, seq in zip(COORDS, GOLDEN, range(1, 7)):
        payload = record(
            id=seq, customer_first_name=g[0], customer_last_name=g[1], customer_age=g[2],
            customer_postal_code=g[3], customer_pet_type=g[4], product_name=g[5], product_category=g[6],
            product_rating=g[7], product_reviews=g[8], sale_date=g[9], sale_quantity=g[10],
            sale_total_price=g[11],
        )
        rows.append(messages(spark, [payload], start_offset=offset, partition=partition).first())
    msgs = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    staged = staged_rows(decode_messages(msgs)).checkpoint()
    assert staged.count() == 6
    load = load_batch(staged, {})
    tables = {t: df.checkpoint() for t, df in load.new_members.items()}
    tables["fact_sales"] = load.facts.checkpoint()
    return staged, Warehouse(tables)


def ids(df, col):
    return sorted(r[col] for r in df.collect())


def test_member_ids(golden):
    _, wh = golden
    assert ids(wh["dim_customers"], "customer_id") == [1, 3, 4, 5, 6]
    assert ids(wh["dim_pets"], "pet_id") == [1, 3, 4, 5, 6]
    assert ids(wh["dim_products"], "product_id") == [1, 5, 6]
    for table, col in (("dim_sellers", "seller_id"), ("dim_stores", "store_id"), ("dim_suppliers", "supplier_id")):
        assert ids(wh[table], col) == [1]


def test_first_arrival_wins(golden):
    _, wh = golden
    assert wh["dim_customers"].where("customer_id = 1").first()["postal_code"] == "01000"
    assert wh["dim_pets"].where("pet_id = 1").first()["pet_type"] == "cat"


def test_facts(golden):
    _, wh = golden
    facts = {r["sale_id"]: r for r in wh["fact_sales"].collect()}
    assert [facts[i]["customer_id"] for i in range(1, 7)] == [1, 1, 3, 4, 5, 6]
    assert [facts[i]["unit_price"] for i in range(1, 7)] == [
        Decimal("3.33"), Decimal("0.03"), None, None, Decimal("30.00"), None]
    assert facts[2]["sale_date"] == datetime.date(2021, 1, 20)


def test_top_spenders_put_null_first_and_keep_the_space(golden):
    _, wh = golden
    rows = report(wh, "customer_top_10_spenders").collect()
    assert [r["customer_id"] for r in rows] == [6, 5, 3, 4, 1]
    assert rows[1]["customer_name"] == "Ann "


def test_time_trends(golden):
    _, wh = golden
    rows = [(r["year_month"], r["monthly_revenue"], r["prev_month_revenue"], r["revenue_growth_percent"])
            for r in report(wh, "sales_time_trends").collect()]
    assert rows == [
        ("2021-01", Decimal("10.05"), None, None),
        ("2021-03", Decimal("40.00"), Decimal("10.05"), Decimal("298.01")),
        ("2021-05", Decimal("30.00"), Decimal("40.00"), Decimal("-25.00")),
        (None, None, Decimal("30.00"), None),
    ]


def test_month_name_is_padded(golden):
    _, wh = golden
    names = {r["sale_month"]: r["month_name"] for r in report(wh, "sales_monthly_comparison").collect()}
    assert names[5] == "May      "


def test_store_ratio_and_mean_differ(golden):
    _, wh = golden
    assert report(wh, "store_top_5_revenue").first()["avg_sale_value"] == Decimal("13.34")
    assert report(wh, "store_avg_order_value").first()["avg_order_value"] == Decimal("16.01")


def test_rating_reports(golden):
    _, wh = golden
    assert [r["product_id"] for r in report(wh, "product_rating_high").collect()] == [1, 5]
    assert [r["product_id"] for r in report(wh, "product_rating_low").collect()] == [1]
    most = {r["product_id"]: r["sales_per_review"] for r in report(wh, "product_most_reviews").collect()}
    assert most == {1: Decimal("1.00"), 6: None}


def test_duplicate_checks(golden):
    staged, _ = golden
    assert quality.duplicate_rows(staged).first()["duplicate_count"] == 1
    assert quality.duplicate_keys(staged).first()["duplicate_count"] == 1


def test_mean_is_exact_before_rounding(spark):
    """10,000 sales of 0.01 and 10,001 of 0.00 average 0.00, not 0.01."""
    facts = spark.range(20001).selectExpr(
        "id AS sale_id", "1L AS customer_id", "1L AS seller_id", "1L AS product_id", "1L AS store_id",
        "1L AS supplier_id", "DATE'2021-01-01' AS sale_date", "1 AS quantity",
        "CAST(IF(id < 10000, 0.01, 0.00) AS DECIMAL(10,2)) AS total_price",
        "CAST(NULL AS DECIMAL(10,2)) AS unit_price")
    stores = spark.createDataFrame([(1, "s", "l", "c", "st", "co", "p", "e")],
                                   "store_id long, name string, location string, city string, state string, "
                                   "country string, phone string, email string")
    wh = Warehouse({"fact_sales": facts, "dim_stores": stores})
    assert report(wh, "store_avg_order_value").first()["avg_order_value"] == Decimal("0.00")


def test_zero_quantity_category_and_month_after_zero_revenue(spark):
    facts = spark.createDataFrame(
        [(1, 1, 1, 1, 1, 1, datetime.date(2021, 1, 3), 0, Decimal("0.00"), None),
         (2, 1, 1, 1, 1, 1, datetime.date(2021, 2, 3), 2, Decimal("5.00"), None)],
        "sale_id long, customer_id long, seller_id long, product_id long, store_id long, supplier_id long, "
        "sale_date date, quantity int, total_price decimal(10,2), unit_price decimal(10,2)")
    products = spark.createDataFrame(
        [(1, "n", "c", Decimal("1.00"), None, None, None, None, None, None, None, None, None, None, None)],
        "product_id long, name string, category string, price decimal(10,2), weight decimal(10,2), "
        "color string, size string, brand string, material string, description string, "
        "rating decimal(3,1), reviews int, release_date date, expiry_date date, pet_category string")
    wh = Warehouse({"fact_sales": facts.where("sale_id = 1"), "dim_products": products})
    assert report(wh, "product_category_revenue").first()["avg_price_per_item"] is None
    wh = Warehouse({"fact_sales": facts, "dim_products": products})
    trend = report(wh, "sales_time_trends").collect()
    assert trend[1]["prev_month_revenue"] == Decimal("0.00") and trend[1]["revenue_growth_percent"] is None
