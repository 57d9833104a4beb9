"""Loading consecutive arrival ranges one after another gives the same warehouse as one load."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from saleflake.operators.warehouse import DIMENSIONS, TABLES, load_batch
from saleflake.plans.publication import running_count
from saleflake.sources.store import WarehouseStore
from saleflake.sources.topic import decode_messages, read_messages, staged_rows


def _load(spark, root, staged, priors, bounds):
    store = WarehouseStore(spark, root)
    store.create(seeds=priors)
    for batch_id, (lo, hi) in enumerate(bounds):
        rows = staged.where((F.col("_seq") >= lo) & (F.col("_seq") < hi))
        existing = {spec.table: store.existing(spec.table, batch_id) for spec in DIMENSIONS}
        load = load_batch(rows, existing, persist=True)
        try:
            store.write_load(load, batch_id)
        finally:
            load.release()
    return store


def test_any_split_into_consecutive_batches_gives_the_same_tables(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    staged = staged_rows(decode_messages(read_messages(spark, f"{folder}/sale_messages.parquet"))).checkpoint()
    priors = {"dim_customers": spark.read.parquet(f"{folder}/prior_customers.parquet"),
              "dim_products": spark.read.parquet(f"{folder}/prior_products.parquet")}
    seqs = sorted(r["_seq"] for r in staged.select("_seq").collect())
    cut1, cut2 = seqs[len(seqs) // 3], seqs[2 * len(seqs) // 3]
    whole = _load(spark, str(tmp_path / "one"), staged, priors, [(0, seqs[-1] + 1)])
    split = _load(spark, str(tmp_path / "three"), staged, priors,
                  [(0, cut1), (cut1, cut2), (cut2, seqs[-1] + 1)])
    for table in TABLES:
        assert sorted(whole.table(table).collect()) == sorted(split.table(table).collect()), table


def test_running_count_matches_positions(spark):
    keys = spark.range(0, 5000, 3).select((F.col("id") * 7 + 11).alias("k")).repartition(7)
    got = {r["k"]: r["running_total"] for r in running_count(keys, "k").collect()}
    expected = {k: i + 1 for i, k in enumerate(sorted(got))}
    assert got == expected and len(got) == len(range(0, 5000, 3))


def test_salting_hot_keys_changes_nothing(spark, data_dir):
    from saleflake.operators.dimensions import key_digest, resolve_members
    from saleflake.operators.warehouse import CUSTOMERS, STORES, member_rows

    folder = os.path.join(data_dir, "sf0.001")
    staged = staged_rows(decode_messages(read_messages(spark, f"{folder}/sale_messages.parquet"))).checkpoint()
    for spec in (CUSTOMERS, STORES):
        rows = member_rows(staged, spec)
        plain = resolve_members(rows, None, spec)
        salted = resolve_members(rows, None, spec, hot_rows=2, salt_buckets=4)
        assert rows.groupBy(*spec.keys).count().where("count >= 2").count() > 0
        keyed = rows.select("_seq", key_digest(spec).alias("_key"))
        assert sorted(plain.look_up(keyed, "_key").collect()) == sorted(salted.look_up(keyed, "_key").collect())
        assert sorted(plain.new_members.collect()) == sorted(salted.new_members.collect())


def test_keys_are_counted_without_sorting_their_texts(spark):
    from saleflake.operators.dimensions import resolve_members
    from saleflake.operators.warehouse import SELLERS

    rows = spark.createDataFrame([(4, "a", "bc", "e", "c", "1"), (8, "ab", "c", "e", "c", "2"), (0, "ab", "c", "e", "c", None), (12, "a", None, "e", "c", "3")],
                                 "_seq long, first_name string, last_name string, email string, country string, postal_code string")
    found = resolve_members(rows, None, SELLERS)
    plan = found.keymap._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan
    # A position that comes twice gives its member once.
    twice = resolve_members(rows.unionByName(rows.where("_seq = 4")), None, SELLERS)
    for one in (found, twice):
        assert sorted(tuple(row)[:3] + tuple(row)[5:] for row in one.new_members.collect()) == [
            (0, "ab", "c", None), (4, "a", "bc", "1"), (12, "a", None, "3")]


def test_small_dimensions_need_no_shuffle_of_facts(spark, data_dir):
    from saleflake.operators.warehouse import load_batch

    folder = os.path.join(data_dir, "sf0.001")
    staged = staged_rows(decode_messages(read_messages(spark, f"{folder}/sale_messages.parquet"))).checkpoint()
    load = load_batch(staged, {}, persist=True)
    for members in load.new_members.values():
        members.count()
    plan = load.facts._jdf.queryExecution().executedPlan().toString().split("InMemoryRelation")[0]
    load.release()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_key_digests_are_computed_once_per_batch(spark):
    from helpers import messages, record

    staged = staged_rows(decode_messages(messages(spark, [record(), record(store_name="other")])))
    load = load_batch(staged, {}, persist=True)
    try:
        plan = load.facts._jdf.queryExecution().optimizedPlan().toString().split("InMemoryRelation")[0]
        assert "sha2" not in plan and load.facts.count() == 2
    finally:
        load.release()


def test_digests_tell_rows_apart_by_column(spark):
    from saleflake.operators.skew import row_digest

    rows = [("a", "bc"), ("ab", "c"), ("abc", ""), ("", "abc"), ("abc", None), (None, "abc"), (None, None), ("", ""), ("3", ",-:")]
    found = spark.createDataFrame(rows, "a string, b string").select(row_digest("a", "b").alias("digest"))
    assert found.distinct().count() == len(rows)


def test_running_count_without_exchange_reuse(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        count = running_count(spark.range(0, 6_000_000, 3).repartition(5), "id")
        assert count.where("running_total <> id / 3 + 1").count() == 0
        assert count.count() == 2_000_000
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
