"""What source files would add to the warehouse, counted before they are loaded."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleflake.operators.skew import row_digest
from saleflake.operators.warehouse import CUSTOMERS, DIMENSIONS, PETS, member_source
from saleflake.schemas import WAREHOUSE_SCHEMAS

# The table and column of every key part. Rows that are not loaded have no customer id yet, so a
# pet's key holds its customer's key instead.
KEY_PARTS = {spec.table: [(spec.table, part) for part in spec.keys] for spec in DIMENSIONS}
KEY_PARTS[PETS.table] = KEY_PARTS[CUSTOMERS.table] + [(PETS.table, "pet_name"), (PETS.table, "pet_breed")]


def _key(dimension: str, source: Callable[[str, str], Column]) -> Column:
    """A digest of the key, NULL if a part is NULL."""
    parts = [source(table, part).cast(WAREHOUSE_SCHEMAS[table][part].dataType).alias(part) for table, part in KEY_PARTS[dimension]]
    return F.when(reduce(lambda a, b: a & b, [part.isNotNull() for part in parts]), row_digest(*parts))


def _known(dimension: str, tables: dict[str, DataFrame]) -> DataFrame:
    members = tables[dimension]
    if dimension == PETS.table:
        members = members.select("customer_id", "pet_name", "pet_breed").join(tables[CUSTOMERS.table], CUSTOMERS.id_col)
    return members.select(F.lit(dimension).alias("dimension"), _key(dimension, lambda _, part: F.col(part)).alias("key"))


def delivery_preview(rows: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Per file and dimension: its rows, those that meet a known member, and the members that the file would add.

    ``rows`` are typed sale rows with their ``file_name``; ``tables`` are the warehouse's dimensions, which
    are only read. A row with a NULL in its key always adds a member. Each file is judged by itself.
    """
    keys = F.array(*[F.struct(F.lit(dimension).alias("dimension"), _key(dimension, member_source).alias("key")) for dimension in KEY_PARTS])
    # Rows are counted per key before anything is joined, so a frequent key costs one row per file.
    counted = (rows.select("file_name", F.inline(keys)).groupBy("file_name", "dimension", "key").agg(F.count(F.lit(1)).alias("rows")))
    known = reduce(DataFrame.unionByName, [_known(dimension, tables) for dimension in KEY_PARTS]).where("key is not null").distinct()
    judged = counted.join(known.withColumn("known", F.lit(True)), ["dimension", "key"], "left")
    return judged.groupBy("file_name", "dimension").agg(
        F.sum("rows").alias("staged_rows"),
        F.sum(F.when(F.col("known"), F.col("rows")).otherwise(0)).alias("known_rows"),
        F.sum(F.when(F.col("key").isNull(), F.col("rows")).otherwise(0)).alias("null_key_rows"),
        F.sum(F.when(F.col("key").isNull(), F.col("rows")).when(F.col("known"), 0).otherwise(1)).alias("new_members"))
