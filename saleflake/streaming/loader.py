"""Keep the warehouse current from the message stream.

One ``foreachBatch`` callback per micro-batch:

1. decode the batch once (kept for the batch) and write staging and rejects;
2. resolve the staged rows against members of *earlier* batches (prior
   members are seeded as batch -1) and write each dimension's new members;
3. write the batch's facts and the sums that reports need of them, then its
   load-log row (fact count);
4. if the publication gate fires, create the report views, then log once.
   The views read only batches that have a load-log row, so a batch that
   is still being written (or failed half way) never shows in a report.

Every write replaces only the batch's own partition, so a batch replayed
after a crash (the sink is at-least-once) rewrites the same rows: each
message gives at most one fact. Restarting from the checkpoint with no new
messages runs no batch and changes nothing. There is no watermark: a sale
that arrives months late still loads, into its own month.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleflake.operators.warehouse import TABLES, load_batch
from saleflake.plans.publication import PUBLICATION_SCRIPT, PUBLICATION_THRESHOLD, publish_reports
from saleflake.plans.reports import Warehouse, monthly_totals
from saleflake.plans.totals import batch_totals
from saleflake.schemas import SALE_FIELD_NAMES
from saleflake.sources.store import WarehouseStore
from saleflake.sources.topic import rejected_rows
from saleflake.streaming.ingest import kept_batch


@dataclass
class StreamSettings:
    checkpoint: str
    publish: bool = True
    script_name: str = PUBLICATION_SCRIPT
    threshold: int = PUBLICATION_THRESHOLD
    database: str | None = None
    available_now: bool = True
    processing_time: str = "10 seconds"


def warehouse_view(store: WarehouseStore, kept_totals: bool = False) -> Warehouse:
    """The store's seven tables, with their paths, for reports and views.

    With ``kept_totals`` reports read the sums that the stream keeps, not the facts.
    Only a store that a stream has loaded from its first batch on has them.
    """
    names = (*TABLES, "report_totals") if kept_totals else TABLES
    merged = {t: f"merged/{t}" for t in names if store.merges() and store.has_batches(f"merged/{t}")}
    return Warehouse({t: store.table(t) for t in names}, {t: store.path(t) for t in names}, log_path=store.path("load_log"),
                     merges=store.merges(), merged_paths={t: store.path(folder) for t, folder in merged.items()})


def keep_sums(store: WarehouseStore, batch_id: int) -> None:
    """Write the sums that reports need of a batch's facts, then the batch's load-log row."""
    written = store.read("fact_sales").where(F.col("batch_id") == F.lit(batch_id))
    store.write("monthly_sales", monthly_totals(written), batch_id)
    store.write("report_totals", batch_totals(written), batch_id)
    store.write("load_log", written.agg(
        F.count(F.lit(1)).alias("facts"), F.max("sale_id").alias("max_sale_id")
    ), batch_id)


def load_micro_batch(store: WarehouseStore, batch: DataFrame, batch_id: int, settings: StreamSettings) -> None:
    """Load one micro-batch of messages into the store (the ``foreachBatch`` body)."""
    decoded = kept_batch(batch)
    try:
        staged = decoded.where(F.col("reason").isNull()).select("_seq", *SALE_FIELD_NAMES, "msg_timestamp")
        store.write("staging", staged, batch_id)
        store.write("rejects", rejected_rows(decoded), batch_id)
    finally:
        # Released before the load, which needs the memory for its own rows.
        decoded.unpersist()

    staged_table = store.read("staging").where(F.col("batch_id") == F.lit(batch_id))
    load = load_batch(staged_table, store.members_for(staged_table, batch_id), persist=True)
    try:
        store.write_load(load, batch_id)
    finally:
        load.release()
    keep_sums(store, batch_id)

    if settings.publish:
        total = store.read("load_log").agg(F.sum("facts")).first()[0] or 0
        publish_reports(
            warehouse_view(store, kept_totals=True), store.read_execution_log(), store.append_execution_log,
            settings.script_name, settings.threshold, settings.database, fact_total=int(total),
        )


def start_warehouse_stream(messages: DataFrame, store: WarehouseStore, settings: StreamSettings):
    """Start the stream; with ``available_now`` it loads what has arrived and stops."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        load_micro_batch(store, batch, batch_id, settings)

    writer = messages.writeStream.foreachBatch(each_batch).option("checkpointLocation", settings.checkpoint)
    if settings.available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=settings.processing_time)
    return writer.start()
