"""Insert-only dimensions with surrogate ids from arrival order.

A dimension is described by a :class:`DimensionSpec`: its id column, its
natural-key columns and its other columns. Resolving a batch of rows against
the members that already exist gives

* the **new members**: one per unseen natural key, whose id is the smallest
  ``_seq`` of the rows carrying the key and whose other columns come from
  that first row (NULLs included); plus one member per row that has a NULL
  key part, with id = that row's ``_seq`` (NULL never equals NULL in a key);
* a **look-up** that gives every row the id of its member, whether new or
  already present.

Plan shape: rows are counted per digest of their key, with numbers only as results, so that Spark
combines each key in a hash table before the shuffle. A hot key (one customer may own a third of all
rows) costs one row per task, and neither long texts nor wide keys are sorted or shuffled. Only
the first row of each new key is then fetched for its texts. Members known before are looked up by digest, too.
The look-up of ids is a broadcast where the batch has few members. Rows of
a hot key (at least ``hot_rows`` rows) are spread over ``salt_buckets`` join tasks.
Rows with a NULL key part get a digest of their own, so they match nothing and do
not pile up in one task.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleflake.operators.skew import HOT_ROWS, SALT_BUCKETS, row_digest, salted_join


@dataclass(frozen=True)
class DimensionSpec:
    table: str
    id_col: str
    keys: tuple[str, ...]
    attrs: tuple[str, ...]
    # Key parts that are known before other dimensions are resolved; all of them, if none are named.
    known_first: tuple[str, ...] = ()

    @property
    def filed_by(self) -> tuple[str, ...]:
        return self.known_first or self.keys

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.id_col,) + self.keys + self.attrs


def key_complete(spec: DimensionSpec) -> Column:
    """True when no natural-key part is NULL."""
    return reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in spec.keys])


def key_digest(spec: DimensionSpec, source: Callable[[str], Column] = F.col) -> Column:
    """What a row's natural key is looked up by, NULL without a complete one; ``source`` gives the row's column for a key part."""
    parts = [source(k).alias(k) for k in spec.keys]
    complete = reduce(lambda a, b: a & b, [source(k).isNotNull() for k in spec.keys])
    return F.when(complete, row_digest(*parts))


@dataclass
class Resolution:
    new_members: DataFrame
    keymap: DataFrame
    spec: DimensionSpec
    hot_rows: int = HOT_ROWS
    salt_buckets: int = SALT_BUCKETS
    kept: tuple[DataFrame, ...] = ()

    def look_up(self, rows: DataFrame, digest: str) -> DataFrame:
        """``rows`` (with ``_seq``) and their member's id in place of the ``digest`` column."""
        ids = self.keymap.select(F.col("_key").alias(digest), "_member_id", "_rows")
        own = F.encode(F.concat(F.lit("row "), F.col("_seq")), "UTF-8")
        rows = rows.withColumn(digest, F.coalesce(digest, own))
        found = salted_join(rows, ids, [digest], "_rows", "_seq", how="left", hot_rows=self.hot_rows, buckets=self.salt_buckets)
        kept = [c for c in rows.columns if c != digest]
        return found.select(*kept, F.coalesce("_member_id", "_seq").alias(self.spec.id_col))

    def release(self) -> None:
        for one in self.kept:
            one.unpersist()


def resolve_members(rows: DataFrame, existing: DataFrame | None, spec: DimensionSpec,
                    persist: bool = False, keys: DataFrame | None = None,
                    hot_rows: int = HOT_ROWS, salt_buckets: int = SALT_BUCKETS) -> Resolution:
    """Resolve ``rows`` (``_seq`` plus the spec's key and other columns).

    ``existing`` holds members loaded earlier, in the dimension's layout; a
    key equal to one of theirs takes their id and makes no new member.
    With ``persist`` the per-key map (one row per distinct key) is kept for
    the caller, so writing the new members and assigning the rows share one
    aggregation; call :meth:`Resolution.release` when both are written.
    ``keys`` (``_seq``, ``_key``) are the rows' key digests, if the caller has them.
    """
    complete = key_complete(spec)
    keyed = rows.where(complete)
    open_rows = rows.where(~complete)
    kept = []

    def shared(df: DataFrame) -> DataFrame:
        if persist:
            kept.append(df.persist(StorageLevel.MEMORY_AND_DISK))
        return df

    keys = rows.select("_seq", key_digest(spec).alias("_key")) if keys is None else keys
    firsts = shared(keys.where("_key is not null").groupBy("_key").agg(
        F.min("_seq").alias("_first_seq"), F.count(F.lit(1)).alias("_rows")))
    if existing is not None:
        # Only members whose key occurs in this batch matter. The semi-join
        # lets the planner stream the (possibly huge) dimension past the
        # batch's distinct keys instead of shuffling all of it for the
        # lookup; the left join then sees the matching members only.
        known = (
            existing.where(complete)
            .select(row_digest(*[F.col(k).cast(rows.schema[k].dataType) for k in spec.keys]).alias("_key"),
                    F.col(spec.id_col).alias("_known_id"))
            .join(firsts.select("_key"), "_key", "left_semi")
        )
        keymap = shared(firsts.join(known, "_key", "left").select(
            "_key", "_first_seq", "_rows", F.coalesce("_known_id", "_first_seq").alias("_member_id"), F.col("_known_id").isNull().alias("_is_new")))
    else:
        keymap = firsts.select("*", F.col("_first_seq").alias("_member_id"), F.lit(True).alias("_is_new"))

    # Each new key's first row, found by its position. A position that occurs twice still gives one member.
    columns = [*spec.keys, *spec.attrs]
    new = keymap.where("_is_new").select("_key", "_first_seq")
    first_row = F.when(row_digest(*spec.keys) == F.col("_key"), F.struct(*columns))
    new_keyed = keyed.join(new, keyed["_seq"].eqNullSafe(new["_first_seq"])).groupBy("_key", "_first_seq").agg(
        F.min(first_row).alias("_first")).select(F.col("_first_seq").alias(spec.id_col), *[F.col(f"_first.{c}").alias(c) for c in columns])
    new_open = open_rows.select(F.col("_seq").alias(spec.id_col), *columns)
    return Resolution(new_keyed.unionByName(new_open), keymap, spec, hot_rows, salt_buckets, tuple(kept))
