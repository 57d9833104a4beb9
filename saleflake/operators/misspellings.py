"""Pairs of texts that are one edit apart, without comparing all pairs.

Every text is listed under itself and under what is left when one of its characters is taken
out. Two texts of equal length differ in one character if they leave the same rest at the same
place. If one is a character longer, it leaves the other as its rest.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleflake.operators.dimensions import DimensionSpec
from saleflake.operators.warehouse import STORES, SUPPLIERS

FIELDS: dict[DimensionSpec, tuple[str, ...]] = {STORES: ("name", "location", "city"), SUPPLIERS: ("name", "contact", "city")}


def one_edit_apart(texts: DataFrame, by: list[str], text: str) -> DataFrame:
    """(*by, value_a, value_b): distinct texts with equal ``by`` that one inserted, deleted or replaced character turns into each other."""
    value = F.col(text)
    places = F.when(F.length(value) > 0, F.sequence(F.lit(1), F.length(value))).otherwise(F.array().cast("array<int>"))
    rests = texts.where(value.isNotNull()).select(*by, value.alias("value")).distinct().select(
        *by, "value", F.explode(places).alias("place")).withColumn(
        "rest", F.concat(F.expr("substring(value, 1, place - 1)"), F.expr("substring(value, place + 1)")))
    whole = texts.where(value.isNotNull()).select(*by, value.alias("rest")).distinct()
    other = rests.select(*by, "rest", "place", F.col("value").alias("other"))
    replaced = rests.join(other, [*by, "rest", "place"]).where("value < other").select(*by, F.col("value").alias("value_a"), F.col("other").alias("value_b"))
    # A rest is shorter than its text, so the two always differ.
    longer = rests.join(whole, [*by, "rest"]).select(*by, F.least("value", "rest").alias("value_a"), F.greatest("value", "rest").alias("value_b"))
    return replaced.unionByName(longer).distinct()


def misspelled_members(tables: dict[str, DataFrame]) -> DataFrame:
    """Store and supplier values one edit apart, with the members, sales and revenue of each."""
    parts = []
    for spec, fields in FIELDS.items():
        sales = tables["fact_sales"].groupBy(spec.id_col).agg(F.count(F.lit(1)).alias("sales"), F.sum("total_price").alias("revenue"))
        listed = F.explode(F.array(*[F.struct(F.lit(name).alias("field"), F.col(name).alias("value")) for name in fields])).alias("one")
        members = tables[spec.table].join(sales, spec.id_col, "left")
        parts.append(members.select(F.lit(spec.table).alias("dimension"), listed, "sales", "revenue").select("dimension", "one.*", "sales", "revenue"))
    by = ["dimension", "field"]
    values = reduce(DataFrame.unionByName, parts).where("value is not null").groupBy(*by, "value").agg(
        F.count(F.lit(1)).alias("members"), F.coalesce(F.sum("sales"), F.lit(0)).alias("sales"), F.sum("revenue").cast("decimal(20,2)").alias("revenue"))
    pairs = one_edit_apart(values, by, "value")
    for side in ("a", "b"):
        own = values.select(*by, F.col("value").alias(f"value_{side}"), *(F.col(x).alias(f"{x}_{side}") for x in ("members", "sales", "revenue")))
        pairs = pairs.join(own, [*by, f"value_{side}"])
    return pairs.select(*by, "value_a", "value_b", "members_a", "members_b", "sales_a", "sales_b", "revenue_a", "revenue_b")
