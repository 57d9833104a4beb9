"""Small builders for hand-made sale records used by several tests."""

from __future__ import annotations

import datetime
import decimal
import json
from collections import Counter

from pyspark.sql import DataFrame, SparkSession

from saleflake.schemas import MESSAGE_SCHEMA, SALE_FIELD_NAMES

# A complete, valid sale record; tests override single fields. All values
# are made up for the tests.
BASE_RECORD: dict = {name: f"x_{name}" for name in SALE_FIELD_NAMES}
BASE_RECORD.update({
    "id": 1, "customer_age": 30, "customer_email": "ann@example.com", "customer_postal_code": "01000",
    "customer_pet_type": "cat", "product_price": 9.99, "product_quantity": 5, "sale_date": "1/5/2021",
    "sale_customer_id": 1, "sale_seller_id": 1, "sale_product_id": 1, "sale_quantity": 1,
    "sale_total_price": 9.99, "product_weight": 1.5, "product_rating": 4.5, "product_reviews": 4,
    "product_release_date": "1/1/2020", "product_expiry_date": "1/1/2030",
})


def record(**overrides) -> dict:
    out = dict(BASE_RECORD)
    out.update(overrides)
    return out


def messages(spark: SparkSession, payloads: list, start_offset: int = 0, partition: int = 0) -> DataFrame:
    """A message table: one row per payload (dict → JSON text, str kept, None → NULL)."""
    rows = []
    for i, p in enumerate(payloads):
        text = json.dumps(p) if isinstance(p, dict) else p
        stamp = datetime.datetime(2021, 1, 1) + datetime.timedelta(hours=i)
        rows.append((start_offset + i, partition, stamp, text))
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def norm(value):
    if isinstance(value, decimal.Decimal):
        return ("dec", str(value.normalize()))
    if isinstance(value, float):
        return ("float", round(value, 9))
    return value


def bag(rows) -> Counter:
    """Rows as a multiset of normalised tuples."""
    return Counter(tuple(norm(v) for v in row) for row in rows)
