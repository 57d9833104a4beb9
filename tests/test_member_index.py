"""A batch reads only the folders of its own keys, and the tables stay those of a single load."""

from __future__ import annotations

import pytest
from helpers import bag, messages, record

from saleflake.operators.warehouse import DIMENSIONS
from saleflake.sources import member_index
from saleflake.sources.store import WarehouseStore
from saleflake.streaming.loader import StreamSettings, load_micro_batch


def people(*numbers: int) -> list[dict]:
    return [record(customer_first_name=f"first{n}", customer_pet_name=None if n % 5 == 0 else f"pet{n % 3}", store_name=f"store{n % 7}",
                   product_price=n / 4, supplier_contact=None if n == 3 else "sam") for n in numbers]


@pytest.fixture()
def small_folders(monkeypatch):
    monkeypatch.setattr(member_index, "FOLDER_MEMBERS", 3)


def test_any_split_gives_the_same_members(spark, scratch, small_folders):
    sent = people(*range(40), *range(0, 40, 3), 41)
    prior = spark.createDataFrame([(-1, "first7", "x_customer_last_name", 30, "ann@example.com", "x_customer_country", "1")],
                                  "customer_id long, first_name string, last_name string, age int, email string, country string, postal_code string")
    stores = []
    for name, cuts in (("whole", [0, 55]), ("split", [0, 30, 42, 55])):
        store = WarehouseStore(spark, f"{scratch}/{name}")
        store.create(seeds={"dim_customers": prior})
        for batch, (low, high) in enumerate(zip(cuts, cuts[1:], strict=False)):
            load_micro_batch(store, messages(spark, sent[low:high], start_offset=low), batch, StreamSettings(f"{scratch}/unused", publish=False))
            store.merge_finished_batches()
        stores.append(store)
    whole, split = stores
    assert split.merges() == [0, 1]
    for table in ("fact_sales", *(spec.table for spec in DIMENSIONS)):
        assert bag(whole.table(table).collect()) == bag(split.table(table).collect()), table
    assert split.table("dim_customers").where("first_name = 'first7'").count() == 1


def test_few_files_are_read(spark, scratch, small_folders):
    store = WarehouseStore(spark, scratch)
    store.create()
    settings = StreamSettings(f"{scratch}/unused", publish=False)
    load_micro_batch(store, messages(spark, people(*range(60))), 0, settings)
    load_micro_batch(store, messages(spark, people(60), start_offset=60), 1, settings)
    store.merge_finished_batches()
    staged = store.read("staging").where("batch_id = 1")
    found = store.members_for(staged, 2)["dim_customers"]
    filed = spark.read.parquet(store.path("members/dim_customers"))
    assert filed.count() == 60 and filed.select("folder").distinct().count() > 8
    # One file of filed members, beside the batch that is not merged yet.
    assert sum("/members/" in name for name in found.inputFiles()) == 1 and found.count() < 20
    assert found.where("first_name = 'first60'").count() == 1


def test_members_in_one_folder_are_found_without_reading_the_rows(spark, scratch, monkeypatch):
    store = WarehouseStore(spark, scratch)
    store.create()
    settings = StreamSettings(f"{scratch}/unused", publish=False)
    for batch in (0, 1):
        load_micro_batch(store, messages(spark, people(batch), start_offset=batch), batch, settings)
    store.merge_finished_batches()
    monkeypatch.setattr("saleflake.sources.store.places_of", lambda _: pytest.fail("all rows were read"))
    found = store.members_for(store.read("staging").where("batch_id = 1"), 2)
    assert sorted(row["first_name"] for row in found["dim_customers"].collect()) == ["first0", "first1"]
