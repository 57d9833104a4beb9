"""Merging finished batches changes no row, survives a stop half way, and loading goes on afterwards."""

from __future__ import annotations

import pytest
from helpers import messages, record

from saleflake.operators.warehouse import TABLES
from saleflake.plans.publication import create_report_views
from saleflake.sources.store import WarehouseStore
from saleflake.streaming.loader import StreamSettings, load_micro_batch, warehouse_view


class StoppedBeforeTheMark(WarehouseStore):
    """A store whose process stops when all merged rows are written but do not count yet."""

    def _mkdirs(self, table):
        if table.startswith("merges/"):
            raise RuntimeError("stopped before the merge was marked as complete")
        super()._mkdirs(table)


def rows(store: WarehouseStore) -> dict[str, list]:
    return {table: sorted(store.table(table).collect(), key=str) for table in TABLES + ("staging", "rejects", "monthly_sales")}


def test_merging(spark, scratch):
    store = WarehouseStore(spark, scratch)
    store.create()
    settings = StreamSettings(checkpoint=f"{scratch}/unused", publish=False)

    def load(batch: int, *people: str) -> None:
        sent = [record(id=i, customer_first_name=name) for i, name in enumerate(people)]
        load_micro_batch(store, messages(spark, [*sent, "no object"], start_offset=10 * batch), batch, settings)

    assert store.merge_finished_batches() is None
    load(0, "Ann", "Bo")
    assert store.merge_finished_batches() is None
    load(1, "Ann", "Cy")
    load(2, "Di")
    before, files = rows(store), store.files("fact_sales").count()

    with pytest.raises(RuntimeError):
        StoppedBeforeTheMark(spark, scratch).merge_finished_batches()
    assert rows(store) == before and store.files("fact_sales").count() == files

    assert store.merge_finished_batches() == 1 and store.merge_finished_batches() is None
    assert rows(store) == before and store.files("fact_sales").count() < files

    # The newest batch may come again after a restart; then a known customer buys.
    load(2, "Di")
    assert rows(store) == before
    load(3, "Bo", "Ed")
    assert store.merge_finished_batches() == 2
    after = rows(store)
    assert len(after["fact_sales"]) == 7 and len(after["dim_customers"]) == 5 and len(after["rejects"]) == 4
    assert set(before["dim_customers"]) < set(after["dim_customers"])

    spark.sql("CREATE DATABASE IF NOT EXISTS merged_reports_test")
    create_report_views(warehouse_view(store), "merged_reports_test")
    assert spark.sql("SELECT SUM(total_orders) FROM merged_reports_test.customer_avg_order_value").first()[0] == 7
