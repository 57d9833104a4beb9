"""Physical plans stay on the JVM and avoid all-pairs joins; scans are pruned."""

from __future__ import annotations

import os

import pytest

from saleflake import jobs
from saleflake.plans.reports import REPORT_NAMES

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize("name", sorted(REPORT_NAMES) + ["integrity_audit", "key_attribute_conflicts",
                                                       "resend_audit", "running_fact_count",
                                                       "late_sales_by_month", "staging_profile_summary"])
def test_no_python_and_no_all_pairs(spark, folder, name):
    text = plan_text(getattr(jobs, name)(spark, folder))
    for word in FORBIDDEN:
        assert word not in text, (name, word)


def test_report_scan_reads_only_needed_columns(spark, folder):
    df = jobs.product_top_10_sales(spark, folder)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in text
    # The fact scan reads the columns the report needs, not the whole row.
    assert "unit_price" not in text and "customer_id" not in text


def test_profile_filter_reaches_the_scan(spark, folder):
    text = plan_text(jobs.profile_key_lookup(spark, folder))
    assert "PushedFilters: [IsNotNull(sale_customer_id), EqualTo(sale_customer_id,1)]" in text


MONEY = {"total_revenue", "total_spent", "revenue", "monthly_revenue", "prev_month_revenue", "avg_order_value",
         "avg_price_per_item", "avg_customer_value", "avg_items_per_order", "revenue_growth_percent",
         "avg_sale_value", "avg_product_price", "sales_per_review", "late_revenue"}


@pytest.mark.parametrize("name", sorted(REPORT_NAMES) + ["revenue_reconciliation", "late_sales_by_month",
                                                       "customer_count_by_country_approx"])
def test_money_columns_are_cents_with_twenty_digits(spark, folder, name):
    for field in getattr(jobs, name)(spark, folder).schema.fields:
        if field.name in MONEY:
            assert field.dataType.simpleString() == "decimal(20,2)", (name, field.name, field.dataType)
