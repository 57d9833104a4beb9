"""Equi-joins that stay balanced when one key holds a large share of the rows.

A row-level table joined to a per-key table puts every row of a key into
one join task. When a key is hot (at least ``hot_rows`` rows, as counted by
the per-key table) its rows are given a salt from a spreading column
(a hash of it modulo ``buckets``) and the per-key row is repeated once per salt,
so the hot key's rows are split over ``buckets`` tasks. The hot-key list is
broadcast: it holds at most rows / ``hot_rows`` keys, a bound that follows
from the data size. Cold keys keep salt 0 and join as usual.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A key with at least this many rows is hot; hot keys are split over SALT_BUCKETS tasks.
HOT_ROWS = 1_000_000
SALT_BUCKETS = 64


def row_digest(*columns: str | Column) -> Column:
    """A SHA-256 digest of the columns' values; NULL differs from every text."""
    texts = F.array(*[(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns])
    # With all lengths before the texts, no text can pass for two others. Spelled out per column, this
    # would become a method too long for the JVM to compile.
    lengths = F.array_join(F.transform(texts, lambda one: F.length(one).cast("string")), ",", "-")
    return F.unhex(F.sha2(F.concat(lengths, F.lit(":"), F.array_join(texts, "")), 256))


def salted_join(rows: DataFrame, per_key: DataFrame, keys: list[str], rows_per_key: str, spread: str,
                how: str = "inner", hot_rows: int = HOT_ROWS, buckets: int = SALT_BUCKETS) -> DataFrame:
    """Join ``rows`` to ``per_key`` on ``keys``, splitting hot keys.

    ``per_key`` has one row per key and the key's row count in
    ``rows_per_key``; ``spread`` is a column of ``rows`` that varies within
    a key (an arrival position, say).
    """
    is_hot = F.col(rows_per_key) >= F.lit(hot_rows)
    hot = per_key.where(is_hot).select(*keys, F.lit(True).alias("_hot"))
    salted = rows.join(F.broadcast(hot), keys, "left").select(
        *rows.columns,
        F.when(F.col("_hot"), F.pmod(F.xxhash64(spread), F.lit(buckets)).cast("int")).otherwise(F.lit(0)).alias("_salt"),
    )
    repeated = per_key.select(
        "*", F.explode(F.when(is_hot, F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0))))
        .alias("_salt"),
    )
    return salted.join(repeated, keys + ["_salt"], how).drop("_salt")
