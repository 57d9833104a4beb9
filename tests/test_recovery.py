"""Refused sales are mended and loaded once, also after a stop half way."""

from __future__ import annotations

import datetime

import pytest
from helpers import bag, messages, record

from saleflake.sources.store import WarehouseStore
from saleflake.streaming import recovery
from saleflake.streaming.loader import StreamSettings, load_micro_batch


def test_recovery(spark, scratch, monkeypatch):
    store = WarehouseStore(spark, scratch)
    store.create()
    sent = [record(), record(sale_date="2022-05-04"), record(sale_date="31/12/2022", customer_first_name="Bo"),
            record(sale_date="2/30/2022", sale_quantity="two", product_price="9.99"), record(customer_age=30.5, store_phone="1" * 51),
            record(product_release_date="2020-13-01", product_expiry_date="2030-1-1", sale_total_price=19.98, sale_quantity=2),
            "no object", None]
    load_micro_batch(store, messages(spark, sent), 0, StreamSettings(f"{scratch}/unused", publish=False))
    assert store.table("rejects").count() == 7

    def stop(*_):
        raise RuntimeError("stopped before the list of recovered sales was written")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(recovery, "keep_sums", stop)
        recovery.recover_rejects(store)
    recovery.recover_rejects(store)
    found = {row.sale_id: tuple(map(str, row[1:])) for row in recovery.recovered_sales(store).collect()}
    assert found == {
        4: ("sale_date", "", "2022-05-04", "1", "9.99", "9.99"), 8: ("sale_date", "", "2022-12-31", "1", "9.99", "9.99"),
        12: ("", "sale_date,sale_quantity", "None", "None", "9.99", "None"), 16: ("", "customer_age,store_phone", "2021-01-05", "1", "9.99", "9.99"),
        20: ("product_expiry_date", "product_release_date", "2021-01-05", "2", "19.98", "9.99")}
    # The known customer, Bo, and the one whose age was cleared.
    assert sorted(row.customer_id for row in store.table("dim_customers").collect()) == [0, 8, 16]
    assert {row.payload for row in recovery.quarantine(store).collect()} == {"no object", None}
    assert store.read("load_log").agg({"facts": "sum"}).first()[0] == 6

    before = bag(store.read("fact_sales").collect())
    recovery.recover_rejects(store)
    assert bag(store.read("fact_sales").collect()) == before and datetime.date(2022, 5, 4) in {row.sale_date for row in store.table("fact_sales").collect()}
