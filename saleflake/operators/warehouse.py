"""The snowflake warehouse: six insert-only dimensions and one fact table.

``load_batch`` turns staged rows (with their ``_seq``) into the new members
of every dimension and one fact row per staged row. A full load is one batch
against the prior members; a stream calls it once per micro-batch against
the members of earlier batches. Because a key's id is the smallest ``_seq``
of its rows and an existing member always wins, loading consecutive
``_seq`` ranges one after another gives the same tables as a single load.

Pets hang off customers: their key holds the *resolved* customer id, so
the customer assignment carries the pet columns along instead of joining
back to staging.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleflake.functions.conform import parse_date_text
from saleflake.operators.dimensions import DimensionSpec, Resolution, key_digest, resolve_members
from saleflake.schemas import WAREHOUSE_SCHEMAS

CUSTOMERS = DimensionSpec(
    "dim_customers", "customer_id",
    ("first_name", "last_name", "age", "email", "country"), ("postal_code",),
)
PETS = DimensionSpec("dim_pets", "pet_id", ("customer_id", "pet_name", "pet_breed"), ("pet_type",), ("pet_name", "pet_breed"))
SELLERS = DimensionSpec(
    "dim_sellers", "seller_id", ("first_name", "last_name", "email", "country"), ("postal_code",),
)
PRODUCTS = DimensionSpec(
    "dim_products", "product_id",
    ("name", "category", "price", "weight", "color", "size", "brand", "material", "description",
     "rating", "reviews", "release_date", "expiry_date"),
    ("pet_category",),
)
STORES = DimensionSpec(
    "dim_stores", "store_id", ("name", "location", "city", "country"), ("state", "phone", "email"),
)
SUPPLIERS = DimensionSpec(
    "dim_suppliers", "supplier_id", ("name", "contact", "email"), ("phone", "address", "city", "country"),
)

DIMENSIONS: tuple[DimensionSpec, ...] = (CUSTOMERS, PETS, SELLERS, PRODUCTS, STORES, SUPPLIERS)
DIMENSION_BY_TABLE = {d.table: d for d in DIMENSIONS}
TABLES: tuple[str, ...] = tuple(d.table for d in DIMENSIONS) + ("fact_sales",)

# Member columns read from a staging column of the same name after a prefix.
_PREFIX = {"dim_customers": "customer_", "dim_sellers": "seller_", "dim_stores": "store_",
           "dim_suppliers": "supplier_", "dim_products": "product_"}


def member_source(table: str, column: str) -> Column:
    """The staging expression that feeds a dimension column."""
    if table == "dim_products":
        if column == "pet_category":
            return F.col("pet_category")
        if column in ("release_date", "expiry_date"):
            return parse_date_text(F.col(f"product_{column}"))
    if table == "dim_pets":
        return F.col(f"customer_{column}")
    return F.col(_PREFIX[table] + column)


def member_rows(staged: DataFrame, spec: DimensionSpec) -> DataFrame:
    cols = [member_source(spec.table, c).alias(c) for c in spec.keys + spec.attrs]
    return staged.select("_seq", *cols)


def unit_price(total: Column, quantity: Column) -> Column:
    """total / quantity rounded half away from zero to cents; NULL at quantity 0 or NULL."""
    return F.round(F.try_divide(total, F.nullif(quantity, F.lit(0))), 2).cast("decimal(10,2)")


def in_table_order(df: DataFrame, table: str) -> DataFrame:
    schema = WAREHOUSE_SCHEMAS[table]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


@dataclass
class BatchLoad:
    """New members per dimension and the batch's facts."""

    new_members: dict[str, DataFrame]
    facts: DataFrame
    resolutions: dict[str, Resolution] = field(default_factory=dict)
    kept: tuple[DataFrame, ...] = ()

    def count_keys(self, table: str) -> None:
        """Fill a dimension's kept key map, so that what reads it is planned by its true size."""
        if self.resolutions[table].kept:
            self.resolutions[table].keymap.count()

    def release(self) -> None:
        for r in self.resolutions.values():
            r.release()
        for one in self.kept:
            one.unpersist()


def load_batch(staged: DataFrame, existing: dict[str, DataFrame | None], persist: bool = False) -> BatchLoad:
    """Resolve one batch of staged rows against existing members.

    ``existing`` maps a table name to its members loaded earlier (or None).
    With ``persist`` the rows' key digests and each dimension's key map are kept
    until :meth:`BatchLoad.release`, so the member writes and the fact write
    share them instead of recomputing them.
    """
    specs = (CUSTOMERS, SELLERS, PRODUCTS, STORES, SUPPLIERS)
    kept = []

    def shared(df: DataFrame) -> DataFrame:
        if persist:
            kept.append(df.persist(StorageLevel.MEMORY_AND_DISK))
        return df

    # The rows, narrowed to what facts and pets need, with a digest in place of each natural key.
    pet_columns = [F.col(f"customer_{name}").alias(name) for name in ("pet_name", "pet_breed", "pet_type")]
    sales = shared(staged.select(
        "_seq",
        parse_date_text(F.col("sale_date")).alias("sale_date"),
        F.col("sale_quantity").alias("quantity"),
        F.col("sale_total_price").alias("total_price"),
        *pet_columns,
        *[key_digest(spec, lambda part, table=spec.table: member_source(table, part)).alias(f"_{spec.table}") for spec in specs],
    ))
    resolved = {
        spec.table: resolve_members(member_rows(staged, spec), existing.get(spec.table), spec, persist=persist,
                                    keys=sales.select("_seq", F.col(f"_{spec.table}").alias("_key")))
        for spec in specs
    }
    pet_rows = shared(resolved["dim_customers"].look_up(
        sales.select("_seq", "_dim_customers", "pet_name", "pet_breed", "pet_type"), "_dim_customers"))
    resolved["dim_pets"] = resolve_members(pet_rows, existing.get("dim_pets"), PETS, persist=persist)

    # One pass: the rows collect one member id after another.
    facts = sales.drop("pet_name", "pet_breed", "pet_type").withColumn("unit_price", unit_price(F.col("total_price"), F.col("quantity")))
    for spec in specs:
        facts = resolved[spec.table].look_up(facts, f"_{spec.table}")

    return BatchLoad(
        new_members={t: in_table_order(r.new_members, t) for t, r in resolved.items()},
        facts=in_table_order(facts.withColumnRenamed("_seq", "sale_id"), "fact_sales"),
        resolutions=resolved,
        kept=tuple(kept),
    )
