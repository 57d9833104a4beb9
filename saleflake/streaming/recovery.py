"""Win back sales that were refused for a bad field: mend or clear the field, then load the sale.

Every recovery is a batch of its own, numbered downwards from below the prior members, so it
never meets the numbers of the stream. The list of recovered sales is written last. A run that
stops half way has no such list, so the next one takes the same number and replaces what it wrote.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleflake.functions.conform import failed, text_column, typed_value
from saleflake.operators.warehouse import load_batch
from saleflake.schemas import DATE_TEXT_FORMAT, SALE_FIELD_NAMES, SALE_FIELDS
from saleflake.sources.store import SEED_BATCH, WarehouseStore
from saleflake.sources.topic import payload_object
from saleflake.streaming.ingest import write_partition
from saleflake.streaming.loader import keep_sums

MENDED, RECOVERED = "mended_rows", "recovered_sales"
# Dates that other systems write: the form, and how its text looks.
OTHER_DATES = (("yyyy-M-d", r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"), ("d/M/yyyy", r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"))


def _mended_date(text: Column) -> Column:
    days = [F.when(text.rlike(pattern), F.try_to_date(text, form)) for form, pattern in OTHER_DATES]
    return F.date_format(F.coalesce(*days), DATE_TEXT_FORMAT)


def mended_rows(rejects: DataFrame) -> DataFrame:
    """Staging rows of the refused messages that are JSON objects, with the fields that were mended or cleared.

    A date in another form is mended; any other failing value becomes NULL. Values that conform stay.
    """
    texts = rejects.select("_seq", payload_object(F.col("payload")).alias("_j")).where("_j is not null").select(
        "_seq", *[F.col(f"_j.{name}").alias(text_column(name)) for name in SALE_FIELD_NAMES])
    typed = texts.select("*", *[typed_value(f, F.col(text_column(f.name))).cast(f.spark_type).alias(f.name) for f in SALE_FIELDS])
    bad = {f.name: failed(f, F.col(text_column(f.name)), F.col(f.name)) for f in SALE_FIELDS}
    other = {f.name: _mended_date(F.col(text_column(f.name))) if f.kind == "date" else F.lit(None) for f in SALE_FIELDS}

    def named(which) -> Column:
        return F.array_join(F.array_compact(F.array(*[F.when(bad[name] & which(other[name]), F.lit(name)) for name in SALE_FIELD_NAMES])), ",")

    return typed.select(
        "_seq", *[F.when(bad[f.name], other[f.name].cast(f.spark_type)).otherwise(F.col(f.name)).alias(f.name) for f in SALE_FIELDS],
        named(Column.isNotNull).alias("mended_fields"), named(Column.isNull).alias("cleared_fields"))


def _recovered(store: WarehouseStore) -> DataFrame:
    schema = "sale_id long, mended_fields string, cleared_fields string, batch_id long"
    if not store.has_batches(RECOVERED):
        return store.spark.createDataFrame([], schema)
    return store.spark.read.schema(schema).parquet(store.path(RECOVERED))


def recover_rejects(store: WarehouseStore) -> None:
    """Load the refused sales that can be mended and are not in the warehouse yet. No stream may be loading meanwhile."""
    batch = min([SEED_BATCH, *store.batches(RECOVERED)]) - 1
    fresh = store.read("rejects").join(_recovered(store).select(F.col("sale_id").alias("_seq")), "_seq", "left_anti")
    write_partition(mended_rows(fresh), store.path(MENDED), batch)
    if not store.has_partition(MENDED, batch):
        return
    rows = store.spark.read.parquet(store.path(MENDED)).where(F.col("batch_id") == batch).drop("batch_id")
    newest = max(store.batches("load_log"), default=SEED_BATCH)
    load = load_batch(rows, store.members_for(rows, newest + 1, without=batch), persist=True)
    try:
        store.write_load(load, batch)
    finally:
        load.release()
    keep_sums(store, batch)
    write_partition(rows.select(F.col("_seq").alias("sale_id"), "mended_fields", "cleared_fields"), store.path(RECOVERED), batch)


def recovered_sales(store: WarehouseStore) -> DataFrame:
    """The facts won back, with the fields that were mended and cleared."""
    facts = store.table("fact_sales").select("sale_id", "sale_date", "quantity", "total_price", "unit_price")
    return _recovered(store).drop("batch_id").join(facts, "sale_id")


def quarantine(store: WarehouseStore) -> DataFrame:
    """The refused messages that no recovery has loaded."""
    return store.table("rejects").join(_recovered(store).select(F.col("sale_id").alias("_seq")), "_seq", "left_anti")
