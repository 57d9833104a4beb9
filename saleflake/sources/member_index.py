"""Members filed by their natural key, so that a small batch reads only few of them.

Beside its dimension table, a warehouse keeps the ids and keys of finished batches in
folders by a hash of the key. A batch reads the folders in which its own keys can be.
Members loaded since the last merge are not filed yet and are read whole; merging
finished batches files them. The number of folders follows the number of members.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saleflake.operators.dimensions import DimensionSpec
from saleflake.operators.warehouse import DIMENSIONS, member_source
from saleflake.schemas import WAREHOUSE_SCHEMAS

# Keys have one of this many places. It is a power of two, as is every number of folders,
# so a key's folder follows from its place.
PLACES = 4096
FOLDER_MEMBERS = 1_000_000


def place(spec: DimensionSpec, source: Callable[[str], Column] = F.col) -> Column:
    """The place of a row's key, NULL without a complete one; ``source`` gives the column for a key part."""
    types = WAREHOUSE_SCHEMAS[spec.table]
    parts = [source(k).cast(types[k].dataType) for k in spec.filed_by]
    complete = reduce(lambda a, b: a & b, [one.isNotNull() for one in parts])
    return F.when(complete, F.pmod(F.xxhash64(*parts), F.lit(PLACES)).cast("int"))


def places_of(staged: DataFrame) -> dict[str, list[int]]:
    """The places of all keys in the staged rows, per dimension: at most PLACES numbers each."""
    found = staged.agg(*[
        F.collect_set(place(spec, lambda part, table=spec.table: member_source(table, part))).alias(spec.table) for spec in DIMENSIONS])
    return found.first().asDict()


def file_members(members: DataFrame, spec: DimensionSpec, path: str, batch_id: int) -> None:
    """File a batch's members (in table layout) in folders below ``path``; doing it again replaces them."""
    count, folders = members.count(), 1
    while folders < PLACES and folders * FOLDER_MEMBERS < count:
        folders *= 2
    filed = members.select(spec.id_col, *spec.keys, F.lit(batch_id).alias("batch_id"), F.lit(folders).alias("folders"),
                           (place(spec) % folders).alias("folder")).where("folder is not null")
    # Rebalancing writes few files per folder and splits a folder that has far more members than others.
    (filed.hint("rebalance", F.col("folder")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id", "folders", "folder").parquet(path))


def folders_for(places: Iterable[int], folders: int) -> set[int]:
    """The folders that hold the given places."""
    return {one % folders for one in places}


def filed_schema(spec: DimensionSpec) -> T.StructType:
    types = WAREHOUSE_SCHEMAS[spec.table]
    return T.StructType([types[name] for name in (spec.id_col, *spec.keys)])
