"""Approximate reports: sketches that trade exactness for one cheap pass.

* distinct counts use HyperLogLog++ (``approx_count_distinct``) with a 1%
  target error, far inside the 5% the reports promise;
* quantiles use Greenwald-Khanna summaries (``percentile_approx``) with a rank
  error of 1/10000;
* the largest customers are counted exactly, since a partial count per
  customer shrinks their rows before the shuffle.

All are partial aggregates: each task summarises its rows and only the small
summaries are shuffled, however skewed the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import email_domain, month_start, parse_order_time
from strata.plans.common import current_orders, with_order_year
from strata.session import materialize
from strata.sources import tables

RELATIVE_SD = 0.01
QUANTILE_ACCURACY = 10_000
TOP_SHARE = 0.01


def _orders(spark: SparkSession, data_dir: str, columns) -> DataFrame:
    raw = tables.read_table(spark, data_dir, tables.ORDERS)
    return with_order_year(current_orders(raw, ["order_date", *columns]))


def approx_distinct_buyers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct buying customers per order month."""
    orders = _orders(spark, data_dir, ["customer_id"])
    monthly = orders.select("customer_id", month_start(parse_order_time("order_date")).alias("month")).filter(
        F.col("month").isNotNull() & F.col("customer_id").isNotNull()
    )
    return monthly.groupBy("month").agg(
        F.approx_count_distinct("customer_id", RELATIVE_SD).cast("double").alias("approx_buyers")
    )


def approx_distinct_customers_by_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers per email domain (NULL domain is a group)."""
    raw = tables.read_table(spark, data_dir, tables.CUSTOMERS)
    return raw.groupBy(email_domain("email").alias("domains")).agg(
        F.approx_count_distinct("customer_id", RELATIVE_SD).cast("double").alias("approx_customers")
    )


def approx_order_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of order amounts per order year."""
    orders = _orders(spark, data_dir, ["total_amount"]).filter(
        F.col("years").isNotNull() & F.col("total_amount").isNotNull()
    )
    q = F.percentile_approx("total_amount", [0.5, 0.9], QUANTILE_ACCURACY)
    return orders.groupBy("years").agg(q.alias("q")).select(
        "years", F.col("q")[0].alias("approx_p50"), F.col("q")[1].alias("approx_p90")
    )


def approx_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers holding at least 1% of orders, with their order counts, in one pass over the orders."""
    orders = _orders(spark, data_dir, ["customer_id"]).filter(F.col("customer_id").isNotNull())
    counts = materialize(orders.groupBy("customer_id").count())
    total = counts.agg(F.sum("count").alias("total"))
    held = counts.join(F.broadcast(total), F.col("count") >= F.col("total") * TOP_SHARE)
    return held.select("customer_id", F.col("count").cast("double").alias("approx_orders"))
