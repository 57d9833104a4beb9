"""Versions of customer details against plain Python, and previews of deliveries worked out by hand."""

from __future__ import annotations

import random

import pytest
from helpers import messages, record
from pyspark.sql import functions as F

from saleflake.operators.warehouse import load_batch
from saleflake.plans.delivery import delivery_preview
from saleflake.plans.history import DETAILS, customer_history
from saleflake.sources.topic import decode_messages, staged_rows


def versions(rows: list[tuple]) -> set[tuple]:
    people: dict[str, list] = {}
    for seq, email, *details in sorted(rows, key=lambda row: row[0]):
        if email is None or not email.strip(" "):
            continue
        known = people.setdefault(email.strip(" ").lower(), [])
        if not known or known[-1][1] != details:
            known.append([seq, details, 0])
        known[-1][2] += 1
    return {(email, number, start, known[number][0] if number < len(known) else None, *details, sales)
            for email, known in people.items() for number, (start, details, sales) in enumerate(known, 1)}


@pytest.mark.parametrize("range_size", [1, 7, 64, 1 << 22])
def test_customer_history(spark, range_size):
    chance = random.Random(4)
    rows = [(seq, chance.choice(["a@example.com", " A@Example.com ", "a@example.com", "b@example.com", " ", "", None]),
             chance.choice(["Ann", "Ann", "ann", None]), "Lee", chance.choice([30, 30, 30, None]), "Chile", "01")
            for seq in chance.sample(range(1000), 300)]
    columns = ", ".join(f"customer_{name} {'int' if name == 'age' else 'string'}" for name in DETAILS)
    found = customer_history(spark.createDataFrame(rows, f"_seq long, customer_email string, {columns}"), range_size).collect()
    assert len(found) == len(versions(rows)) and set(map(tuple, found)) == versions(rows)


def test_delivery_preview(spark):
    loaded = [record(), record(customer_first_name="Bo", customer_pet_name=None), record(product_price=5)]
    new = [record(customer_first_name="Cy"), record(customer_first_name="Cy"), record(store_city="Lima", supplier_email=None),
           record(store_city="Lima", supplier_email=None, product_release_date="01/01/2020")]

    def staged(payloads: list[dict]):
        return staged_rows(decode_messages(messages(spark, payloads)))

    tables = load_batch(staged(loaded), {}).new_members
    files = staged(loaded).withColumn("file_name", F.lit("old.csv")).unionByName(staged(new).withColumn("file_name", F.lit("new.csv")))
    found = {(row.file_name, row.dimension): tuple(row[2:]) for row in delivery_preview(files, tables).collect()}
    # staged, known, without a whole key, new members
    assert found == {
        ("old.csv", "dim_customers"): (3, 3, 0, 0), ("old.csv", "dim_pets"): (3, 2, 1, 1), ("old.csv", "dim_sellers"): (3, 3, 0, 0),
        ("old.csv", "dim_products"): (3, 3, 0, 0), ("old.csv", "dim_stores"): (3, 3, 0, 0), ("old.csv", "dim_suppliers"): (3, 3, 0, 0),
        ("new.csv", "dim_customers"): (4, 2, 0, 1), ("new.csv", "dim_pets"): (4, 2, 0, 1), ("new.csv", "dim_sellers"): (4, 4, 0, 0),
        ("new.csv", "dim_products"): (4, 4, 0, 0), ("new.csv", "dim_stores"): (4, 2, 0, 1), ("new.csv", "dim_suppliers"): (4, 2, 2, 2)}
