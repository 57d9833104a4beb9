"""Whole-job invariants on the sample tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from saleflake import jobs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is absent")
    return path


def test_staged_and_rejected_cover_every_message_once(spark, folder):
    messages = jobs.source_table(spark, folder, "sale_messages").select(
        (F.col("msg_offset") * 4 + F.col("msg_partition")).alias("_seq"))
    staged = jobs.messages_to_staging(spark, folder).select("_seq")
    rejected = jobs.staging_rejects(spark, folder)
    assert rejected.where(F.col("reason").isNull() | (F.length("reason") == 0)).count() == 0
    both = staged.unionByName(rejected.select("_seq"))
    assert both.count() == messages.count()
    assert both.distinct().count() == messages.count()
    assert both.join(messages, "_seq", "left_anti").count() == 0


def test_one_fact_per_staged_row_and_running_count_ends_at_the_total(spark, folder):
    facts = jobs.warehouse_load(spark, folder)
    assert facts.count() == jobs.messages_to_staging(spark, folder).count()
    assert jobs.running_fact_count(spark, folder).agg(F.max("running_total")).first()[0] == facts.count()


def test_integrity_audit_is_clean_and_revenue_reconciles(spark, folder):
    assert jobs.integrity_audit(spark, folder).where("violations <> 0").count() == 0
    assert all(r["matches"] for r in jobs.revenue_reconciliation(spark, folder).collect())
