"""Physical-plan checks: the jobs stay in the JVM and keep work spread out."""

from __future__ import annotations

import contextlib
import io

import pytest

from strata.config import utc
from strata.operators.scd import type1_rows
from strata.plans import customers, orders, reports, silver
from strata.plans.common import current_orders, latest_customers
from strata.sources import tables


def plan(df, mode: str = "formatted") -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode=mode)
    return buf.getvalue()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


@pytest.mark.parametrize("job", [
    silver.clean_orders, silver.clean_customers, silver.clean_regions,
])
def test_silver_cleaning_has_no_python(spark, small_dir, job):
    name = {silver.clean_orders: tables.ORDERS, silver.clean_customers: tables.CUSTOMERS,
            silver.clean_regions: tables.REGIONS}[job]
    text = plan(job(tables.read_table(spark, small_dir, name)))
    assert not any(node in text for node in PYTHON_NODES)
    assert "Exchange" not in text  # cleaning never shuffles


def test_products_cleaning_inlines_the_sql_function(spark, small_dir):
    text = plan(silver.clean_products(tables.read_table(spark, small_dir, tables.PRODUCTS)))
    assert not any(node in text for node in PYTHON_NODES)
    assert "0.9" in text


def test_reports_have_no_python_and_prune_columns(spark, small_dir):
    text = plan(reports.sales_by_year_domain(spark, small_dir))
    assert not any(node in text for node in PYTHON_NODES)
    assert "ReadSchema: struct<customer_id:bigint,email:string,change_seq:bigint>" in text


def test_rankings_do_not_window_whole_years(spark, small_dir):
    text = plan(orders.order_rankings_by_year(spark, small_dir), "simple")
    assert "SinglePartition" not in text
    windows = [line for line in text.splitlines() if "Window [" in line]
    # The only windows run over the per-partition summary, never over order rows.
    assert windows and all("__count" in line for line in windows)


def test_top_k_limits_before_the_shuffle(spark, small_dir):
    text = plan(reports.top_customers_per_year(spark, small_dir))
    assert text.count("WindowGroupLimit") >= 2


def test_current_orders_is_one_aggregation(spark, small_dir):
    text = plan(current_orders(tables.read_table(spark, small_dir, tables.ORDERS), ["customer_id"]), "simple")
    assert text.count("Exchange hashpartitioning") == 1
    assert "Window" not in text


def test_region_lookup_is_broadcast(spark, small_dir):
    text = plan(customers.customers_with_regions(spark, small_dir))
    assert "BroadcastHashJoin" in text


def test_customer_load_is_worked_out_once(spark, small_dir):
    """Known and new customers are both taken from the stored load."""
    load = latest_customers(tables.read_table(spark, small_dir, tables.CUSTOMERS)).select("customer_id", "email")
    known = load.first()["customer_id"]
    dim = spark.createDataFrame(
        [(8, known, None, utc(2023, 1, 1), utc(2023, 1, 1))],
        "DimCustomerKey long, customer_id long, email string, start_date timestamp, update_date timestamp",
    )
    rows = type1_rows(dim, load, "customer_id", "DimCustomerKey", utc(2024, 1, 1))
    assert "shop_customers" not in plan(rows)
    assert rows.count() == load.count() and rows.where("DimCustomerKey = 8").first()["customer_id"] == known
