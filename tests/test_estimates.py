"""Approximate distinct counts stay within 5% of the exact counts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from saleflake import jobs


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def close(estimate, exact) -> bool:
    return abs(estimate - exact) <= 0.05 * exact


def test_profile_estimates(spark, folder):
    staged = jobs.staged(spark, folder)
    est = jobs.profile_distinct_approx(spark, folder).first()
    exact = staged.agg(*[F.count_distinct(c).alias(c) for c in
                         ("id", "sale_customer_id", "sale_seller_id", "sale_product_id", "customer_email")]).first()
    pairs = {"approx_ids": "id", "approx_customer_ids": "sale_customer_id", "approx_seller_ids": "sale_seller_id",
             "approx_product_ids": "sale_product_id", "approx_customer_emails": "customer_email"}
    for name, column in pairs.items():
        assert close(est[name], exact[column]), (name, est[name], exact[column])


def test_customers_per_country_estimate(spark, folder):
    est = {r["country"]: r for r in jobs.customer_count_by_country_approx(spark, folder).collect()}
    exact = {r["country"]: r for r in jobs.customer_distribution_by_country(spark, folder).collect()}
    assert set(est) == set(exact)
    for country, row in exact.items():
        assert close(est[country]["customer_count_est"], row["customer_count"]), country
        assert est[country]["total_revenue"] == row["total_revenue"], country
