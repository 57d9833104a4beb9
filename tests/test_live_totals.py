"""Reports served from sums that the stream keeps equal those over all facts, after every batch."""

from __future__ import annotations

import random

from helpers import bag, messages, record

from saleflake.plans.publication import create_report_views
from saleflake.plans.reports import REPORT_NAMES, REPORT_SQL, report
from saleflake.plans.totals import from_totals, report_totals
from saleflake.sources.store import WarehouseStore
from saleflake.streaming.loader import StreamSettings, load_micro_batch, warehouse_view


def test_no_report_needs_facts():
    assert not [name for name in REPORT_NAMES if "{fact}" in from_totals(REPORT_SQL[name])]


def test_reports_from_kept_totals(spark, scratch):
    store, chance = WarehouseStore(spark, scratch), random.Random(4)
    store.create()

    def load(batch: int) -> None:
        chance.seed(batch)
        sales = [record(id=i, customer_first_name=chance.choice("AB"), product_name=chance.choice("CD"), store_name=chance.choice("EF"),
                        supplier_name=chance.choice("GH"), sale_date=chance.choice(["1/5/2021", "2/7/2022", None]),
                        sale_quantity=chance.choice([1, 3, 0, None]), sale_total_price=chance.choice([9.99, 0.01, None])) for i in range(12)]
        load_micro_batch(store, messages(spark, [*sales, "no object"], start_offset=100 * batch), batch,
                         StreamSettings(checkpoint=f"{scratch}/unused", publish=False))

    def check(names) -> None:
        kept, facts = warehouse_view(store, kept_totals=True), warehouse_view(store)
        for name in names:
            mine, right = report(kept, name), report(facts, name)
            assert mine.dtypes == right.dtypes and bag(mine.collect()) == bag(right.collect()), name

    load(0)
    check(REPORT_NAMES[::4])
    load(1)
    load(1)  # a replay counts once
    load(2)
    check(REPORT_NAMES)
    before = bag(report_totals(store.read("report_totals")).collect())
    assert store.merge_finished_batches() == 1
    assert bag(report_totals(store.read("report_totals")).collect()) == before
    orders = report_totals(store.read("report_totals")).groupBy("level").sum("total_orders").collect()
    assert sorted(map(tuple, orders)) == [(level, 36) for level in ("customer", "month", "product", "store", "supplier")]

    spark.sql("CREATE DATABASE IF NOT EXISTS kept_totals_test")
    create_report_views(warehouse_view(store, kept_totals=True), "kept_totals_test")
    view = spark.sql("SELECT * FROM kept_totals_test.store_avg_order_value")
    assert bag(view.collect()) == bag(report(warehouse_view(store), "store_avg_order_value").collect())
    assert "fact_sales" not in view._jdf.queryExecution().optimizedPlan().toString()
