"""The message stream keeps the warehouse current, survives restarts and publishes once.

Six hand-made sales arrive as three message files of two; the publication
threshold is 3 facts. Each step starts the stream from its checkpoint and
lets it drain what has arrived.
"""

from __future__ import annotations

import datetime
import json
import os
import time
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from helpers import record

from saleflake.plans.reports import REPORT_NAMES
from saleflake.sources.store import WarehouseStore
from saleflake.sources.topic import stream_messages
from saleflake.streaming.loader import StreamSettings, load_micro_batch, start_warehouse_stream

SALES = [
    dict(customer_first_name="Ann", customer_last_name="Lee", customer_age=30, sale_date="1/5/2021",
         sale_quantity=3, sale_total_price=10.00),
    dict(customer_first_name="Ann", customer_last_name="Lee", customer_age=30, sale_date="01/20/2021",
         sale_quantity=2, sale_total_price=0.05),
    dict(customer_first_name="Ann", customer_last_name="Lee", customer_age=None, sale_date="3/1/2021",
         sale_quantity=0, sale_total_price=20.00),
    dict(customer_first_name="Ann", customer_last_name="Lee", customer_age=None, sale_date="3/1/2021",
         sale_quantity=0, sale_total_price=20.00),
    dict(customer_first_name="Ann", customer_last_name=None, customer_age=30, sale_date="5/9/2021",
         sale_quantity=1, sale_total_price=30.00),
    dict(customer_first_name="Bo", customer_last_name="Ray", customer_age=41, sale_date=None,
         sale_quantity=None, sale_total_price=None),
]
DATABASE = "stream_test_reports"


class StoppedBeforeFacts(WarehouseStore):
    """A store whose process stops between the dimension and fact writes."""

    def write(self, table, df, batch_id):
        if table == "fact_sales":
            raise RuntimeError("stopped between the dimension and fact writes")
        super().write(table, df, batch_id)


def write_message_file(folder: str, name: str, sales: list[tuple[int, dict]], stamp: float) -> None:
    """A Parquet message file; each sale is (offset, fields) on partition 0."""
    table = pa.table({
        "msg_offset": pa.array([o for o, _ in sales], pa.int64()),
        "msg_partition": pa.array([0] * len(sales), pa.int32()),
        "msg_timestamp": pa.array([datetime.datetime(2021, 6, 1)] * len(sales), pa.timestamp("us")),
        "payload": pa.array([json.dumps(record(id=o, **s)) for o, s in sales], pa.string()),
    })
    path = os.path.join(folder, name)
    pq.write_table(table, path)
    os.utime(path, (stamp, stamp))


def facts(store):
    return {r["sale_id"]: r for r in store.table("fact_sales").collect()}


def log_rows(store):
    return store.read_execution_log().collect()


@pytest.fixture(scope="module")
def stream_env(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("stream")
    inbox = str(root / "inbox")
    os.makedirs(inbox)
    store = WarehouseStore(spark, str(root / "warehouse"))
    store.create()
    settings = StreamSettings(checkpoint=str(root / "checkpoint"), threshold=3, database=DATABASE)

    def drain():
        query = start_warehouse_stream(stream_messages(spark, inbox, max_files_per_trigger=1), store, settings)
        query.awaitTermination()

    return inbox, store, drain


def views(spark):
    if not spark.catalog.databaseExists(DATABASE):
        return set()
    return {t.name for t in spark.catalog.listTables(DATABASE)}


def test_stream_steps(spark, stream_env):
    inbox, store, drain = stream_env
    base = time.time() - 1000
    offsets = [(i, s) for i, s in enumerate(SALES)]

    write_message_file(inbox, "m1.parquet", offsets[0:2], base)
    drain()
    assert len(facts(store)) == 2
    assert not views(spark) & set(REPORT_NAMES)
    assert log_rows(store) == []

    write_message_file(inbox, "m2.parquet", offsets[2:4], base + 10)
    drain()
    assert len(facts(store)) == 4
    assert set(REPORT_NAMES) <= views(spark)
    logged = log_rows(store)
    assert len(logged) == 1 and logged[0]["rows_count"] == 3

    write_message_file(inbox, "m3.parquet", offsets[4:6], base + 20)
    drain()
    now = facts(store)
    assert len(now) == 6
    # The views are live: they already see the third file's sales.
    total = spark.table(f"{DATABASE}.customer_avg_order_value").agg({"total_orders": "sum"}).first()[0]
    assert total == 6
    assert len(log_rows(store)) == 1
    customer_ids = sorted(r["customer_id"] for r in store.table("dim_customers").collect())
    assert customer_ids == [0, 8, 12, 16, 20]
    assert [now[4 * i]["customer_id"] for i in range(6)] == [0, 0, 8, 12, 16, 20]

    # A restart with nothing new changes nothing.
    drain()
    assert facts(store) == now and len(log_rows(store)) == 1

    # The first sale sent again, late: a seventh fact, no new member.
    write_message_file(inbox, "m4.parquet", [(6, SALES[0])], base + 30)
    drain()
    after = facts(store)
    assert len(after) == 7 and after[24]["customer_id"] == 0
    assert sorted(r["customer_id"] for r in store.table("dim_customers").collect()) == customer_ids
    january = [r for r in spark.table(f"{DATABASE}.sales_time_trends").collect() if r["year_month"] == "2021-01"]
    assert january[0]["monthly_revenue"] == Decimal("20.05")


def test_crash_between_dimension_and_fact_writes_then_replay(spark, tmp_path):
    clean = WarehouseStore(spark, str(tmp_path / "clean"))
    crashed = WarehouseStore(spark, str(tmp_path / "crashed"))
    settings = StreamSettings(checkpoint=str(tmp_path / "unused"), publish=False)
    batch = spark.createDataFrame(
        [(i, 0, datetime.datetime(2021, 6, 1), json.dumps(record(id=i, **s))) for i, s in enumerate(SALES)],
        "msg_offset long, msg_partition int, msg_timestamp timestamp_ntz, payload string",
    )
    for store in (clean, crashed):
        store.create()
    load_micro_batch(clean, batch, 0, settings)
    with pytest.raises(RuntimeError):
        load_micro_batch(StoppedBeforeFacts(spark, crashed.root), batch, 0, settings)
    load_micro_batch(crashed, batch, 0, settings)
    for table in ("dim_customers", "dim_pets", "dim_products", "fact_sales"):
        assert sorted(clean.table(table).collect()) == sorted(crashed.table(table).collect()), table


def test_views_skip_a_batch_without_a_log_row(spark, tmp_path):
    store = WarehouseStore(spark, str(tmp_path / "wh"))
    store.create()
    settings = StreamSettings(checkpoint=str(tmp_path / "unused"), threshold=1, database="logged_views_test")
    batch = spark.createDataFrame(
        [(i, 0, datetime.datetime(2021, 6, 1), json.dumps(record(id=i, **s))) for i, s in enumerate(SALES)],
        "msg_offset long, msg_partition int, msg_timestamp timestamp_ntz, payload string",
    )
    load_micro_batch(store, batch.where("msg_offset < 3"), 0, settings)
    orders = "SELECT SUM(total_orders) FROM logged_views_test.store_avg_order_value"
    assert spark.sql(orders).first()[0] == 3
    with pytest.raises(RuntimeError):
        load_micro_batch(StoppedBeforeFacts(spark, store.root), batch.where("msg_offset >= 3"), 1, settings)
    assert spark.sql(orders).first()[0] == 3
    load_micro_batch(store, batch.where("msg_offset >= 3"), 1, settings)
    assert spark.sql(orders).first()[0] == 6
