"""Runnable jobs over a folder of source tables.

The folder holds one Parquet table per source: ``sale_messages`` (the
topic), ``prior_customers`` and ``prior_products`` (members loaded before),
``script_log`` (the publication log) and ``csv_files``. Every job takes the
session and that folder and returns a DataFrame.

Jobs share two materialised steps per session and folder, written under the
session's checkpoint folder so later jobs start from files rather than from
the whole lineage:

* **staging** - the topic read as a stream (``availableNow``) into the
  staging and rejects tables;
* **warehouse** - the staged rows loaded as one batch against the prior
  members into the seven warehouse tables.

Reports, profiles and audits are then plain queries over those tables.
"""

from __future__ import annotations

import threading
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleflake.operators import audit, key_discovery, misspellings, quality
from saleflake.operators.dimensions import key_complete
from saleflake.operators.warehouse import DIMENSIONS, load_batch
from saleflake.plans import checks, forecast, growth, history, insights, levels, publication, sketches, topic_health, totals
from saleflake.plans.reports import Warehouse, report, trend_from_monthly
from saleflake.schemas import SALE_FIELD_NAMES
from saleflake.session import new_folder
from saleflake.sources.store import WarehouseStore
from saleflake.sources.topic import stream_messages
from saleflake.streaming import activity, recovery, rejects
from saleflake.streaming.ingest import StagingPaths, run_staging_stream
from saleflake.streaming.loader import StreamSettings, start_warehouse_stream, warehouse_view

_LOCK = threading.Lock()
_MEMO: dict[tuple, object] = {}


def source_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def source_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(source_path(source_dir, table))


# Message files per micro-batch: bounds what one batch decodes and keeps.
FILES_PER_TRIGGER = 256


def message_stream(spark: SparkSession, source_dir: str,
                   max_files_per_trigger: int | None = FILES_PER_TRIGGER) -> DataFrame:
    """The topic table of the folder, read as a stream in bounded micro-batches.

    The table is one Parquet file or a folder of part files. Written as a
    pattern, its path stands for either.
    """
    return stream_messages(spark, source_path(source_dir, "sale_messages")[:-1] + "[t]",
                           max_files_per_trigger=max_files_per_trigger)


def _message_files(spark: SparkSession, source_dir: str) -> tuple:
    """What the topic table consists of now: number of files, bytes and latest change."""
    files = spark.read.format("binaryFile").load(source_path(source_dir, "sale_messages"))
    return tuple(files.agg(F.count("path"), F.sum("length"), F.max("modificationTime").cast("string")).first())


def _memo(spark: SparkSession, source_dir: str, what: str, build):
    """What ``build`` gives, kept until messages are added to the folder's topic."""
    key = (spark.sparkContext.applicationId, source_dir.rstrip("/"), what, _message_files(spark, source_dir))
    with _LOCK:
        if key not in _MEMO:
            _MEMO[key] = build()
        return _MEMO[key]


def prior_members(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {
        "dim_customers": source_table(spark, source_dir, "prior_customers"),
        "dim_products": source_table(spark, source_dir, "prior_products"),
    }


@dataclass
class LoadedWarehouse:
    store: WarehouseStore
    warehouse: Warehouse
    staged: DataFrame
    rejects: DataFrame


def _load_warehouse(spark: SparkSession, source_dir: str) -> LoadedWarehouse:
    store = WarehouseStore(spark, new_folder(spark, "warehouse"))
    store.create(seeds=prior_members(spark, source_dir))
    # Topic -> staging and rejects, as a stream that drains what is there.
    paths = StagingPaths(store.path("staging"), store.path("rejects"), store.path("_staging_checkpoint"))
    query = run_staging_stream(message_stream(spark, source_dir), paths)
    query.awaitTermination()
    staged = store.read("staging")
    # Staging -> warehouse, as one batch against the prior members.
    batch_id = 0
    existing = {spec.table: store.existing(spec.table, batch_id) for spec in DIMENSIONS}
    load = load_batch(staged.drop("batch_id"), existing, persist=True)
    try:
        store.write_load(load, batch_id)
    finally:
        load.release()
    return LoadedWarehouse(store, warehouse_view(store), store.table("staging"), store.table("rejects"))


def loaded(spark: SparkSession, source_dir: str) -> LoadedWarehouse:
    """Staging and the warehouse for this folder, built once per session."""
    return _memo(spark, source_dir, "warehouse", lambda: _load_warehouse(spark, source_dir))


def staged(spark: SparkSession, source_dir: str) -> DataFrame:
    return loaded(spark, source_dir).staged


def warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    return loaded(spark, source_dir).warehouse


# -- staging ---------------------------------------------------------------

def messages_to_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed staging rows decoded from the topic; refused messages left out."""
    return staged(spark, source_dir).select("_seq", *SALE_FIELD_NAMES)


def staging_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Messages that could not be staged, with payload and reason."""
    return loaded(spark, source_dir).rejects.select("_seq", "msg_partition", "msg_offset", "payload", "reason")


def resend_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Messages repeating an earlier payload byte for byte (a file sent twice)."""
    return audit.resend_audit(source_table(spark, source_dir, "sale_messages"))


# -- profiling -------------------------------------------------------------

def profile_row_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of staged rows."""
    return quality.profile_row_count(staged(spark, source_dir))


def profile_distinct_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct source ids; compare with the row count, as ids restart in every source file."""
    return quality.profile_distinct_ids(staged(spark, source_dir))


def profile_key_cardinality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct values of the three per-file sale_*_id columns."""
    return quality.profile_key_cardinality(staged(spark, source_dir))


def profile_key_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer last names of the staged rows whose sale_customer_id is 1, repeats kept."""
    return quality.profile_key_lookup(staged(spark, source_dir))


def profile_distinct_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """The distinct pet_category values, NULL included."""
    return quality.profile_distinct_values(staged(spark, source_dir))


def profile_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw sale_date text of the ten earliest staged rows."""
    return quality.profile_preview(staged(spark, source_dir))


def duplicate_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of staged rows equal on every column but id."""
    return quality.duplicate_rows(staged(spark, source_dir))


def duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of staged rows equal on the customer key plus postal code."""
    return quality.duplicate_keys(staged(spark, source_dir))


def staging_profile_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """All staging profile counts as (metric, value) rows for a dashboard."""
    return quality.staging_profile_summary(staged(spark, source_dir))


def profile_distinct_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sketch-based distinct counts of key columns, for fast profiling at scale."""
    return quality.profile_distinct_approx(staged(spark, source_dir))


# -- warehouse -------------------------------------------------------------

def warehouse_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact table of the snowflake warehouse (dimensions written first)."""
    return warehouse(spark, source_dir)["fact_sales"]


def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer members: prior members plus one per new five-part key."""
    return warehouse(spark, source_dir)["dim_customers"]


def dim_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seller members, one per four-part key."""
    return warehouse(spark, source_dir)["dim_sellers"]


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product members: prior members plus one per new thirteen-part key."""
    return warehouse(spark, source_dir)["dim_products"]


def dim_stores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store members, one per name, location, city and country."""
    return warehouse(spark, source_dir)["dim_stores"]


def dim_suppliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Supplier members, one per name, contact and email."""
    return warehouse(spark, source_dir)["dim_suppliers"]


def dim_pets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pet members, keyed on the resolved customer, pet name and breed."""
    return warehouse(spark, source_dir)["dim_pets"]


def integrity_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violations of the warehouse's primary, natural and foreign keys."""
    return audit.integrity_audit(warehouse(spark, source_dir).tables)


def key_attribute_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """New members whose rows disagree on a non-key attribute (first arrival kept)."""
    lw = loaded(spark, source_dir)
    return audit.key_attribute_conflicts(lw.staged, lw.warehouse.tables, prior_members(spark, source_dir))


# -- reports ---------------------------------------------------------------

def _report(name):
    def run(spark: SparkSession, source_dir: str) -> DataFrame:
        return report(warehouse(spark, source_dir), name)

    run.__name__ = name
    run.__doc__ = f"The {name} report over the warehouse."
    return run


product_top_10_sales = _report("product_top_10_sales")
product_category_revenue = _report("product_category_revenue")
product_ratings_reviews = _report("product_ratings_reviews")
customer_top_10_spenders = _report("customer_top_10_spenders")
customer_distribution_by_country = _report("customer_distribution_by_country")
customer_avg_order_value = _report("customer_avg_order_value")
sales_time_trends = _report("sales_time_trends")
sales_monthly_comparison = _report("sales_monthly_comparison")
avg_order_size_monthly = _report("avg_order_size_monthly")
store_top_5_revenue = _report("store_top_5_revenue")
store_sales_by_location = _report("store_sales_by_location")
store_avg_order_value = _report("store_avg_order_value")
supplier_top_5_revenue = _report("supplier_top_5_revenue")
supplier_avg_prices = _report("supplier_avg_prices")
supplier_sales_by_country = _report("supplier_sales_by_country")
product_rating_high = _report("product_rating_high")
product_rating_low = _report("product_rating_low")
product_rating_sales_correlation = _report("product_rating_sales_correlation")
product_most_reviews = _report("product_most_reviews")


def revenue_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each grouped revenue report's total against the fact table's revenue."""
    return checks.revenue_reconciliation(warehouse(spark, source_dir))


def customer_count_by_country_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct customers per country with exact revenue."""
    return checks.customer_count_by_country_approx(warehouse(spark, source_dir))


def late_sales_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per sale month, the sales and revenue that arrived after the month closed."""
    return checks.late_sales_by_month(staged(spark, source_dir))


def product_price_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every list price a product has had, with its sales."""
    return insights.product_price_history(warehouse(spark, source_dir))


def customer_merge_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer members that are probably one person."""
    return insights.customer_merge_candidates(warehouse(spark, source_dir))


def revenue_without_resends(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue with and without messages that were sent twice."""
    return insights.revenue_without_resends(warehouse(spark, source_dir), resend_audit(spark, source_dir))


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many first-time buyers of each month come back."""
    return insights.customer_cohort_retention(warehouse(spark, source_dir))


def customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of each customer's details, with the sales made while it held."""
    return history.customer_history(staged(spark, source_dir))


def seller_discounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far each seller's prices lie below list price."""
    return insights.seller_discounts(warehouse(spark, source_dir))


def dimension_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """New members per dimension and load date, respelled ones counted apart."""
    lw = loaded(spark, source_dir)
    return growth.dimension_growth(lw.staged, lw.warehouse["fact_sales"], prior_members(spark, source_dir))


def store_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units each store will sell per category, with the forecasts of the last three months beside what was sold."""
    latest = source_table(spark, source_dir, "sale_messages").agg(F.max("msg_timestamp")).first()[0]
    return forecast.store_demand_forecast(warehouse(spark, source_dir), latest)


def dimension_key_discovery(spark: SparkSession, source_dir: str) -> DataFrame:
    """The smallest column sets that identify each dimension's members."""
    wh = warehouse(spark, source_dir)
    return key_discovery.dimension_keys({
        spec.table: (wh[spec.table].where(key_complete(spec)), [c for c in wh[spec.table].columns if c != spec.id_col]) for spec in DIMENSIONS})


def misspelled_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store and supplier names and places that differ by one character."""
    return misspellings.misspelled_members(warehouse(spark, source_dir).tables)


def category_revenue_levels(spark: SparkSession, source_dir: str) -> DataFrame:
    """The months in which a category's revenue moved to a lasting new level."""
    return levels.category_revenue_levels(warehouse(spark, source_dir))


def store_ticket_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median and 90th percentile sale value per store."""
    store = loaded(spark, source_dir).store
    sketches.keep_ticket_sketches(store)
    return sketches.store_ticket_quantiles(store)


def store_country_shared_buyers(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many buyers each two store countries share, about."""
    return sketches.store_country_shared_buyers(warehouse(spark, source_dir))


def offset_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Offset ranges of the topic that never became sales."""
    return topic_health.offset_gaps(source_table(spark, source_dir, "sale_messages"), loaded(spark, source_dir).rejects)


# -- publication -----------------------------------------------------------

def running_fact_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each fact with the number of facts up to it in sale_id order."""
    return publication.running_count(warehouse(spark, source_dir)["fact_sales"], "sale_id")


def threshold_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """The publication gate: one row if the fact count reaches 10,000 and nothing is logged."""
    return publication.threshold_gate(
        warehouse(spark, source_dir)["fact_sales"], source_table(spark, source_dir, "script_log")
    )


# -- streaming -------------------------------------------------------------

@dataclass
class StreamedWarehouse:
    store: WarehouseStore


def stream_into(spark: SparkSession, source_dir: str, folder: str, messages: DataFrame | None = None,
                publish: bool = True) -> StreamedWarehouse:
    """Load the messages that the warehouse in ``folder`` does not have yet.

    The folder keeps the tables and the stream's checkpoint, so a later session
    goes on where this one stopped. A new folder starts with the prior members.
    ``messages`` is the stream to load, by default the topic table in ``source_dir``.
    """
    store = WarehouseStore(spark, folder)
    started = store.exists("execution_log")
    store.create(seeds=prior_members(spark, source_dir))
    if not started:
        store.append_execution_log(source_table(spark, source_dir, "script_log"))
    settings = StreamSettings(checkpoint=store.path("_checkpoint"), publish=publish)
    messages = message_stream(spark, source_dir) if messages is None else messages
    start_warehouse_stream(messages, store, settings).awaitTermination()
    return StreamedWarehouse(store)


def streamed(spark: SparkSession, source_dir: str) -> StreamedWarehouse:
    return _memo(spark, source_dir, "stream", lambda: stream_into(spark, source_dir, new_folder(spark, "stream-warehouse")))


def stream_warehouse_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact table kept by the message stream (checkpointed, replay-safe)."""
    return streamed(spark, source_dir).store.table("fact_sales")


def stream_rejects_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refused messages per day and reason, counted as the topic streams in."""
    def count() -> str:
        folder = new_folder(spark, "reject-counts")
        rejects.count_rejects(message_stream(spark, source_dir), f"{folder}/counts", f"{folder}/checkpoint").awaitTermination()
        return f"{folder}/counts"

    return rejects.rejects_summary(spark, _memo(spark, source_dir, "reject counts", count))


def rejects_recovery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales won back from refused messages, in a warehouse of their own beside all others."""
    def recover() -> WarehouseStore:
        store = stream_into(spark, source_dir, new_folder(spark, "recovery-warehouse"), publish=False).store
        recovery.recover_rejects(store)
        return store

    return recovery.recovered_sales(_memo(spark, source_dir, "recovery", recover))


def silent_partitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stretches of more than a day in which a topic partition received nothing."""
    def keep() -> str:
        folder = new_folder(spark, "topic-activity")
        activity.keep_activity(message_stream(spark, source_dir), f"{folder}/times", f"{folder}/checkpoint").awaitTermination()
        return f"{folder}/times"

    return activity.silent_partitions(spark, _memo(spark, source_dir, "activity", keep))


def live_sales_time_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    """The monthly trend from the stream's per-batch monthly totals."""
    return trend_from_monthly(streamed(spark, source_dir).store.read("monthly_sales"))


def live_report_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sums behind all reports, kept by the message stream."""
    return totals.report_totals(streamed(spark, source_dir).store.read("report_totals"))


def report_publication(spark: SparkSession, source_dir: str) -> DataFrame:
    """The execution log after the stream: prior entries plus one publication at most."""
    return streamed(spark, source_dir).store.read_execution_log()


