"""Warehouse audits: key constraints, attribute conflicts and resent messages.

Spark tables on Parquet enforce no primary, unique or foreign key, so these
checks are run as queries after a load. Each is a grouping or an anti-join;
none collects rows to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleflake.operators.dimensions import key_complete
from saleflake.operators.skew import salted_join
from saleflake.operators.warehouse import (
    CUSTOMERS, DIMENSIONS, PETS, PRODUCTS, SELLERS, STORES, SUPPLIERS, member_rows,
)
from saleflake.sources.topic import arrival_seq

def _surplus_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows beyond the first in each group of ``columns``; 0 when none."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n")).agg(
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("violations")
    )


def _primary_key(df: DataFrame, table: str, id_col: str) -> DataFrame:
    """NULL ids and surplus rows of repeated ids, from one grouping on the id."""
    groups = df.groupBy(id_col).agg(F.count(F.lit(1)).alias("_n"))
    surplus = F.when(F.col(id_col).isNull(), F.col("_n")).otherwise(F.col("_n") - 1)
    return groups.agg(F.coalesce(F.sum(surplus), F.lit(0)).cast("long").alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit("primary_key").alias("constraint_name"), "violations"
    )


def _natural_key(df: DataFrame, spec) -> DataFrame:
    return _surplus_rows(df.where(key_complete(spec)), list(spec.keys)).select(
        F.lit(spec.table).alias("table_name"), F.lit("natural_key").alias("constraint_name"), "violations"
    )


def _foreign_key(child: DataFrame, table: str, column: str, parent: DataFrame, parent_id: str,
                 name: str) -> DataFrame:
    """References with no member. References are counted per key first, so
    a key referenced by a third of all rows reaches the anti-join as one row."""
    refs = child.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("_ref")).agg(
        F.count(F.lit(1)).alias("_n"))
    orphans = refs.join(parent.select(F.col(parent_id).alias("_ref")), "_ref", "left_anti")
    return orphans.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit(name).alias("constraint_name"), "violations"
    )


def integrity_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Violations per (table, constraint): 7 primary, 6 natural and 6 foreign keys."""
    parts = [_primary_key(tables[s.table], s.table, s.id_col) for s in DIMENSIONS]
    parts.append(_primary_key(tables["fact_sales"], "fact_sales", "sale_id"))
    parts += [_natural_key(tables[s.table], s) for s in DIMENSIONS]
    parts.append(_foreign_key(tables["dim_pets"], "dim_pets", "customer_id",
                              tables["dim_customers"], "customer_id", "customer_fk"))
    fact = tables["fact_sales"]
    for spec, name in ((CUSTOMERS, "customer_fk"), (SELLERS, "seller_fk"), (PRODUCTS, "product_fk"),
                       (STORES, "store_fk"), (SUPPLIERS, "supplier_fk")):
        parts.append(_foreign_key(fact, "fact_sales", spec.id_col, tables[spec.table], spec.id_col, name))
    return reduce(DataFrame.unionByName, parts)


def key_attribute_conflicts(staged: DataFrame, tables: dict[str, DataFrame],
                            prior: dict[str, DataFrame] | None = None) -> DataFrame:
    """Members whose rows disagree on a non-key attribute (NULL counts as a value).

    Only new members whose key has no NULL part: members listed in ``prior``
    were loaded earlier and took nothing from these rows. All attributes of a
    dimension are counted in one aggregate per key (distinct values combine
    map-side, so a hot key costs one row per task and value), which then meets
    its member.
    """
    prior = prior or {}
    fact = tables["fact_sales"].select(F.col("sale_id").alias("_seq"), "customer_id")
    parts = []
    for spec in DIMENSIONS:
        if spec is PETS:
            rows = staged.select(
                "_seq", F.col("customer_pet_name").alias("pet_name"),
                F.col("customer_pet_breed").alias("pet_breed"), F.col("customer_pet_type").alias("pet_type"),
            ).join(fact, "_seq")
        else:
            rows = member_rows(staged, spec)
        members = tables[spec.table].where(key_complete(spec))
        if spec.table in prior:
            members = members.join(prior[spec.table].select(spec.id_col), spec.id_col, "left_anti")
        members = members.select(*spec.keys, spec.id_col, *[F.col(a).alias(f"_kept_{a}") for a in spec.attrs])
        # One row per key is left to meet the members.
        counts = rows.where(key_complete(spec)).groupBy(*spec.keys).agg(*[
            (F.count_distinct(F.col(a)) + F.max(F.col(a).isNull().cast("int"))).alias(f"_n_{a}")
            for a in spec.attrs
        ]).join(members, list(spec.keys))
        per_attr = F.explode(F.array(*[
            F.struct(F.lit(a).alias("attribute"), F.col(f"_n_{a}").cast("long").alias("distinct_values"),
                     F.col(f"_kept_{a}").cast("string").alias("kept_value"))
            for a in spec.attrs
        ])).alias("_a")
        parts.append(counts.select(
            F.lit(spec.table).alias("dimension"), F.col(spec.id_col).cast("long").alias("member_id"), per_attr
        ).select("dimension", "member_id", "_a.*").where(F.col("distinct_values") >= 2))
    return reduce(DataFrame.unionByName, parts)


def resend_audit(messages: DataFrame) -> DataFrame:
    """Messages whose payload repeats an earlier message byte for byte.

    Payloads are compared through their SHA-256 digest of the UTF-8 bytes,
    so the groupings and the join move 32-byte keys instead of whole
    payloads. For each repeated payload, the first arrival and the number of
    copies come from a map-side-combined aggregate, and only later copies
    are listed. A payload sent very often is combined per task before the
    shuffle, and its copies are split over several join tasks.
    """
    digests = messages.where(F.col("payload").isNotNull()).select(
        arrival_seq(F.col("msg_offset"), F.col("msg_partition")).alias("_seq"),
        F.unhex(F.sha2(F.col("payload"), 256)).alias("_digest"),
    )
    groups = digests.groupBy("_digest").agg(
        F.min("_seq").alias("first_seq"), F.count(F.lit(1)).alias("copies")
    ).where(F.col("copies") > 1)
    # A payload sent a great many times is split over several join tasks.
    joined = salted_join(digests, groups, ["_digest"], "copies", "_seq")
    return joined.where(F.col("_seq") > F.col("first_seq")).select(
        "_seq", "first_seq", F.col("copies").cast("long").alias("copies")
    )
