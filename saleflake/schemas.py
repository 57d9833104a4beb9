"""Column layouts of the sale record, the staging table and the warehouse.

The wide sale record has fifty fields. Each field has a kind that decides
how its text is typed when it is staged:

* ``text``     - kept verbatim; refused above ``limit`` characters (None = no limit)
* ``int``      - integers and integral decimals (``34.0`` is 34)
* ``decimal``  - rounded half away from zero to the column's scale
* ``date``     - stays text, but must be empty or month/day/4-digit-year
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class Field:
    name: str
    kind: str
    limit: int | None = None
    precision: int = 0
    scale: int = 0

    @property
    def spark_type(self) -> T.DataType:
        if self.kind == "int":
            return T.IntegerType()
        if self.kind == "decimal":
            return T.DecimalType(self.precision, self.scale)
        return T.StringType()


def _text(name: str, limit: int | None) -> Field:
    return Field(name, "text", limit)


def _money(name: str) -> Field:
    return Field(name, "decimal", precision=10, scale=2)


# The fifty staging fields in record order, with the length limits of the
# staging table: e-mails 150; postal codes and dates 20; pet types,
# pet_category, colour, size and phones 50; product, store and supplier
# names 200; description and supplier address unbounded; others 100.
SALE_FIELDS: tuple[Field, ...] = (
    Field("id", "int"),
    _text("customer_first_name", 100),
    _text("customer_last_name", 100),
    Field("customer_age", "int"),
    _text("customer_email", 150),
    _text("customer_country", 100),
    _text("customer_postal_code", 20),
    _text("customer_pet_type", 50),
    _text("customer_pet_name", 100),
    _text("customer_pet_breed", 100),
    _text("seller_first_name", 100),
    _text("seller_last_name", 100),
    _text("seller_email", 150),
    _text("seller_country", 100),
    _text("seller_postal_code", 20),
    _text("product_name", 200),
    _text("product_category", 100),
    _money("product_price"),
    Field("product_quantity", "int"),
    Field("sale_date", "date", 20),
    Field("sale_customer_id", "int"),
    Field("sale_seller_id", "int"),
    Field("sale_product_id", "int"),
    Field("sale_quantity", "int"),
    _money("sale_total_price"),
    _text("store_name", 200),
    _text("store_location", 100),
    _text("store_city", 100),
    _text("store_state", 100),
    _text("store_country", 100),
    _text("store_phone", 50),
    _text("store_email", 150),
    _text("pet_category", 50),
    _money("product_weight"),
    _text("product_color", 50),
    _text("product_size", 50),
    _text("product_brand", 100),
    _text("product_material", 100),
    _text("product_description", None),
    Field("product_rating", "decimal", precision=3, scale=1),
    Field("product_reviews", "int"),
    Field("product_release_date", "date", 20),
    Field("product_expiry_date", "date", 20),
    _text("supplier_name", 200),
    _text("supplier_contact", 100),
    _text("supplier_email", 150),
    _text("supplier_phone", 50),
    _text("supplier_address", None),
    _text("supplier_city", 100),
    _text("supplier_country", 100),
)

SALE_FIELD_NAMES: tuple[str, ...] = tuple(f.name for f in SALE_FIELDS)

# Every field read as text: the decode schema of a message payload.
SALE_TEXT_SCHEMA = T.StructType([T.StructField(f.name, T.StringType()) for f in SALE_FIELDS])

# Typed staging rows, keyed by their arrival position ``_seq``.
STAGING_SCHEMA = T.StructType(
    [T.StructField("_seq", T.LongType())] + [T.StructField(f.name, f.spark_type) for f in SALE_FIELDS]
)

# Raw messages as a topic delivers them.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("msg_timestamp", T.TimestampNTZType()),
        T.StructField("payload", T.StringType()),
    ]
)

REJECT_SCHEMA = T.StructType(
    [
        T.StructField("_seq", T.LongType()),
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("payload", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)

# Month/day/year with optional leading zeros and a four-digit year.
DATE_TEXT_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
DATE_TEXT_FORMAT = "M/d/yyyy"

# Warehouse tables: the id column first, then the columns in table order.
_S, _L, _I, _D = T.StringType(), T.LongType(), T.IntegerType(), T.DateType()
_MONEY = T.DecimalType(10, 2)

WAREHOUSE_SCHEMAS: dict[str, T.StructType] = {
    "dim_customers": T.StructType(
        [T.StructField("customer_id", _L), T.StructField("first_name", _S), T.StructField("last_name", _S),
         T.StructField("age", _I), T.StructField("email", _S), T.StructField("country", _S),
         T.StructField("postal_code", _S)]
    ),
    "dim_pets": T.StructType(
        [T.StructField("pet_id", _L), T.StructField("customer_id", _L), T.StructField("pet_type", _S),
         T.StructField("pet_name", _S), T.StructField("pet_breed", _S)]
    ),
    "dim_sellers": T.StructType(
        [T.StructField("seller_id", _L), T.StructField("first_name", _S), T.StructField("last_name", _S),
         T.StructField("email", _S), T.StructField("country", _S), T.StructField("postal_code", _S)]
    ),
    "dim_products": T.StructType(
        [T.StructField("product_id", _L), T.StructField("name", _S), T.StructField("category", _S),
         T.StructField("price", _MONEY), T.StructField("weight", _MONEY), T.StructField("color", _S),
         T.StructField("size", _S), T.StructField("brand", _S), T.StructField("material", _S),
         T.StructField("description", _S), T.StructField("rating", T.DecimalType(3, 1)),
         T.StructField("reviews", _I), T.StructField("release_date", _D), T.StructField("expiry_date", _D),
         T.StructField("pet_category", _S)]
    ),
    "dim_stores": T.StructType(
        [T.StructField("store_id", _L), T.StructField("name", _S), T.StructField("location", _S),
         T.StructField("city", _S), T.StructField("state", _S), T.StructField("country", _S),
         T.StructField("phone", _S), T.StructField("email", _S)]
    ),
    "dim_suppliers": T.StructType(
        [T.StructField("supplier_id", _L), T.StructField("name", _S), T.StructField("contact", _S),
         T.StructField("email", _S), T.StructField("phone", _S), T.StructField("address", _S),
         T.StructField("city", _S), T.StructField("country", _S)]
    ),
    "fact_sales": T.StructType(
        [T.StructField("sale_id", _L), T.StructField("customer_id", _L), T.StructField("seller_id", _L),
         T.StructField("product_id", _L), T.StructField("store_id", _L), T.StructField("supplier_id", _L),
         T.StructField("sale_date", _D), T.StructField("quantity", _I), T.StructField("total_price", _MONEY),
         T.StructField("unit_price", _MONEY)]
    ),
}

EXECUTION_LOG_SCHEMA = T.StructType(
    [
        T.StructField("log_id", T.LongType()),
        T.StructField("script_name", T.StringType()),
        T.StructField("executed_at", T.TimestampNTZType()),
        T.StructField("rows_count", T.IntegerType()),
    ]
)
