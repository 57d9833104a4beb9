"""Find the smallest column sets that tell all rows of a table apart.

Most column sets fail on a small part of the rows, so a bounded sample rules them out first: two
sampled rows that agree are two rows that agree. The rest are tried on all rows, level by
level, leaving out sets that contain a key found before.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE = 20_000
# Column sets tried in one pass over the table; each repeats a row once, as three numbers.
AT_ONCE = 64


def _ambiguous(values: DataFrame, sets: list[tuple[int, ...]]) -> set[tuple[int, ...]]:
    """Those of the column sets on which at least two rows agree."""
    out = set()
    for at in range(0, len(sets), AT_ONCE):
        some = sets[at:at + AT_ONCE]
        keys = [F.struct(F.lit(n).alias("tried"), F.xxhash64(*[F.col(f"{h}{i}") for i in one for h in "ab"]).alias("k"),
                         F.xxhash64(F.lit(7), *[F.col(f"{h}{i}") for i in one for h in "ba"]).alias("l")) for n, one in enumerate(some)]
        repeated = values.select(F.inline(F.array(*keys))).groupBy("tried", "k", "l").count().where("count > 1").select("tried").distinct()
        out |= {some[row["tried"]] for row in repeated.collect()}
    return out


def _agree(sample: np.ndarray, mixed: np.ndarray, one: tuple[int, ...]) -> bool:
    """Whether two sampled rows have equal hashes in all columns of the set."""
    key = np.bitwise_xor.reduce(mixed[:, one], axis=1)
    order = np.argsort(key)
    alike = np.flatnonzero(key[order[1:]] == key[order[:-1]])
    return bool((sample[order[alike + 1]][:, one] == sample[order[alike]][:, one]).all(axis=(1, 2)).any())


def smallest_keys(table: DataFrame, columns: list[str], max_columns: int) -> list[tuple[str, ...]]:
    """All sets of one to ``max_columns`` columns without two equal rows that contain no smaller such set.

    NULL equals NULL. Values are compared by 96-bit hashes, and sets of them by 128 bits, so a wrong
    answer needs two rows that share such a hash by chance.
    """
    values = table.select(*[one for i, c in enumerate(columns) for one in (
        F.xxhash64(F.col(c).isNull(), F.col(c)).alias(f"a{i}"), F.hash(F.lit(7), F.col(c).isNull(), F.col(c)).alias(f"b{i}"))]).persist()
    try:
        every = [one for size in range(1, max_columns + 1) for one in combinations(range(len(columns)), size)]
        # A few rows on the driver are enough to rule out most sets.
        sample = np.array([tuple(row) for row in values.limit(SAMPLE).collect()], dtype=np.int64).reshape(-1, len(columns), 2)
        # Each column's hashes are mixed in its own way, so that equal values of two columns do not cancel out.
        mixed = sample[:, :, 0] * (2 * np.arange(len(columns)) + 0x9E3779B97F4A7C1) + sample[:, :, 1]
        left = [one for one in every if not _agree(sample, mixed, one)]
        keys: list[tuple[int, ...]] = []
        for size in range(1, max_columns + 1):
            level = [one for one in left if len(one) == size and not any(set(key) <= set(one) for key in keys)]
            failed = _ambiguous(values, level) if level else set()
            keys += [one for one in level if one not in failed]
    finally:
        values.unpersist()
    return [tuple(columns[i] for i in key) for key in keys]


def dimension_keys(tables: dict[str, tuple[DataFrame, list[str]]], max_columns: int = 4) -> DataFrame:
    """(dimension, key_columns, column_count) for tables given with their candidate columns."""
    rows = [(name, ",".join(key), len(key)) for name, (table, columns) in tables.items() for key in smallest_keys(table, columns, max_columns)]
    some_table = next(iter(tables.values()))[0]
    return some_table.sparkSession.createDataFrame(rows, "dimension string, key_columns string, column_count int")
