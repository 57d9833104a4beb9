"""New members per dimension and load date, to spot a key that has started to vary."""

from __future__ import annotations

import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from saleflake.operators.dimensions import DimensionSpec, key_complete
from saleflake.operators.warehouse import DIMENSIONS, in_table_order, member_source
from saleflake.schemas import WAREHOUSE_SCHEMAS

# Stands for "before the first load" and sorts in front of every load date.
_BEFORE = datetime.date(1000, 1, 1)
_COUNTS = ("staged_rows", "keyed", "spellings", "null_key_members", "prior")


def _plain(table: str, key: str) -> Column:
    """A key part without letter case and outer spaces, if it is text."""
    return F.lower(F.trim(key)) if WAREHOUSE_SCHEMAS[table][key].dataType.typeName() == "string" else F.col(key)


def _key_rows(dated: DataFrame, facts: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Load date and natural key of every staged row."""
    if spec.table == "dim_pets":  # their key holds the resolved customer
        dated = dated.join(facts.select(F.col("sale_id").alias("_seq"), "customer_id"), "_seq")
        return dated.select("load_date", "customer_id", *(member_source(spec.table, k).alias(k) for k in spec.keys[1:]))
    return dated.select("load_date", *(member_source(spec.table, k).alias(k) for k in spec.keys))


def _counted(frame: DataFrame, dimension: str, **counts: Column) -> DataFrame:
    return frame.groupBy("load_date").agg(*(F.coalesce(counts.get(name, F.lit(0)), F.lit(0)).cast("long").alias(name) for name in _COUNTS)) \
        .withColumn("dimension", F.lit(dimension))


def _growth(dated: DataFrame, facts: DataFrame, prior: DataFrame | None, spec: DimensionSpec) -> list[DataFrame]:
    rows = _key_rows(dated, facts, spec)
    keys = rows.where(key_complete(spec)).groupBy(*spec.keys).agg(F.min("load_date").alias("load_date"))
    out = [_counted(dated, spec.table, staged_rows=F.count(F.lit(1))),
           _counted(rows.where(~key_complete(spec)), spec.table, null_key_members=F.count(F.lit(1)))]
    if prior is not None:
        prior = in_table_order(prior, spec.table).withColumn("load_date", F.lit(_BEFORE))
        out.append(_counted(prior, spec.table, prior=F.count(F.lit(1))))
        keys = keys.unionByName(prior.where(key_complete(spec)).select(*spec.keys, "load_date")) \
            .groupBy(*spec.keys).agg(F.min("load_date").alias("load_date"))
    # One row per spelling-free key and date is left, so the window stays small.
    plain = [_plain(spec.table, k).alias(k) for k in spec.keys]
    spelled = keys.groupBy(*plain, "load_date").agg(F.count(F.lit(1)).alias("n")) \
        .withColumn("first", F.min("load_date").over(Window.partitionBy(*spec.keys)))
    return [*out, _counted(spelled.where(F.col("load_date") > _BEFORE), spec.table, keyed=F.sum("n"),
                           spellings=F.count_if(F.col("load_date") == F.col("first")))]


def dimension_growth(staged: DataFrame, facts: DataFrame, prior: dict[str, DataFrame]) -> DataFrame:
    """Per load date and dimension: staged rows, new members, and how many of these look like respellings.

    A load date is the calendar date of ``msg_timestamp``; a member belongs to the
    earliest date that has its key. Every row with a NULL key part makes a member of its
    own (``null_key_members``). ``respelled_members`` are new members whose key differs
    from an earlier, prior or same-day one only by letter case or outer spaces.
    ``total_members`` counts the members after that date, prior ones included.
    """
    dated = staged.withColumn("load_date", F.to_date("msg_timestamp"))
    parts = [part for spec in DIMENSIONS for part in _growth(dated, facts, prior.get(spec.table), spec)]
    sums = reduce(DataFrame.unionByName, parts).groupBy("load_date", "dimension").agg(*(F.sum(name).alias(name) for name in _COUNTS))
    new = F.col("keyed") + F.col("null_key_members")
    so_far = Window.partitionBy("dimension").orderBy("load_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (sums.withColumn("total_members", F.sum(new + F.col("prior")).over(so_far)).where("staged_rows > 0")
            .select("load_date", "dimension", "staged_rows", new.alias("new_members"), "null_key_members",
                    (F.col("keyed") - F.col("spellings")).alias("respelled_members"), "total_members"))
