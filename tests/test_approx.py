"""Approximate reports stay within 5% of the exact answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from strata.plans import approx, reports
from strata.plans.common import current_orders, with_order_year
from strata.sources import tables


@pytest.fixture(scope="module")
def mid_dir(data_root):
    return f"{data_root}/sf0.01"


def _exact_orders(spark, data_dir):
    return with_order_year(current_orders(tables.read_table(spark, data_dir, tables.ORDERS)))


def test_distinct_buyers_by_month(spark, mid_dir):
    got = {r["month"]: r["approx_buyers"] for r in approx.approx_distinct_buyers_by_month(spark, mid_dir).collect()}
    orders = _exact_orders(spark, mid_dir)
    from strata.functions import month_start, parse_order_time

    exact = {
        r["month"]: r["n"]
        for r in orders.select("customer_id", month_start(parse_order_time("order_date")).alias("month"))
        .filter("month IS NOT NULL AND customer_id IS NOT NULL")
        .groupBy("month").agg(F.countDistinct("customer_id").alias("n")).collect()
    }
    assert set(got) == set(exact)
    assert all(abs(got[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_distinct_customers_by_domain(spark, mid_dir):
    got = {r["domains"]: r["approx_customers"] for r in approx.approx_distinct_customers_by_domain(spark, mid_dir).collect()}
    raw = tables.read_table(spark, mid_dir, tables.CUSTOMERS)
    exact = {
        r["d"]: r["n"]
        for r in raw.groupBy(F.get(F.split("email", "@"), 1).alias("d")).agg(F.countDistinct("customer_id").alias("n")).collect()
    }
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_amount_quantiles(spark, mid_dir):
    got = {r["years"]: r for r in approx.approx_order_amount_quantiles(spark, mid_dir).collect()}
    exact = {r["years"]: r for r in reports.order_amount_percentiles_by_year(spark, mid_dir).collect()}
    assert set(got) == set(exact)
    for y, e in exact.items():
        assert abs(got[y]["approx_p50"] - e["p50"]) <= 0.05 * e["p50"]
        assert abs(got[y]["approx_p90"] - e["p90"]) <= 0.05 * e["p90"]


def test_top_customers(spark, mid_dir):
    got = {r["customer_id"]: r["approx_orders"] for r in approx.approx_top_customers(spark, mid_dir).collect()}
    orders = _exact_orders(spark, mid_dir).filter("customer_id IS NOT NULL")
    n = orders.count()
    exact = {r["customer_id"]: r["count"] for r in orders.groupBy("customer_id").count().collect()}
    for c, k in exact.items():
        if k >= 0.01 * n:
            assert c in got and abs(got[c] - k) <= 0.05 * k
        if k < 0.009 * n:
            assert c not in got
