"""A customer dimension in which every customer of an order has a row and a key.

A customer known only from orders gets a placeholder: a row with a key but no
attributes.  The first record of the customer that lands fills it, under the
same key and start date, so facts loaded before need no repair.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.config import LakeConfig
from strata.plans.dimensions import (
    CUSTOMER_KEY,
    CUSTOMER_LOADS_BACKFILL_SQL,
    apply_customer_load,
    customer_dimension_table,
    customer_load,
    landed_between,
    quarter_loads,
)
from strata.plans.facts import fact_rows, fact_table, upsert_fact
from strata.plans.silver import clean_customers, clean_orders
from strata.session import store
from strata.sources import tables
from strata.sources.lake import PartitionedTable


def load_with_placeholders(table: PartitionedTable, customers: DataFrame, orders: DataFrame, as_of: datetime) -> DataFrame:
    """Apply one load: the newest record of each customer, and a placeholder for each one seen only in ``orders``.

    Applying the newest load again changes nothing.
    """
    records, stored = customers.withColumn("is_placeholder", F.lit(False)), table.read()
    unknown = orders.select("customer_id").dropna().distinct().join(records, "customer_id", "left_anti")
    if stored is not None:
        unknown = unknown.join(stored.select("customer_id"), "customer_id", "left_anti")
    load = records.unionByName(unknown.withColumn("is_placeholder", F.lit(True)), allowMissingColumns=True)
    return apply_customer_load(table, load, as_of)


def first_orders(orders: DataFrame) -> DataFrame:
    """When the first order of each customer landed; a later load finds the customer in the dimension.

    The orders are read once for all loads.
    """
    return store(orders.groupBy("customer_id").agg(F.min("landed_at").alias("landed_at")), "first_orders")


def dim_customers_placeholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer dimension after one load per landing quarter of customers and orders; the fact is loaded with its keys."""
    config = LakeConfig.fresh(spark, "dim_customers_placeholders")
    customers = clean_customers(tables.read_table(spark, data_dir, tables.CUSTOMERS))
    orders = tables.read_table(spark, data_dir, tables.ORDERS)
    buyers = first_orders(orders)
    table = customer_dimension_table(spark, config)
    for since, before, as_of in quarter_loads(spark, customers.select("landed_at").union(buyers.select("landed_at"))):
        load_with_placeholders(table, customer_load(customers, since, before), landed_between(buyers, since, before), as_of)
    upsert_fact(fact_table(spark, config), fact_rows(clean_orders(orders), table.read(), None))
    return table.read().select(CUSTOMER_KEY, *customers.columns, "start_date", "update_date", "is_placeholder")


# Reference SQL (DuckDB).
DIM_CUSTOMERS_PLACEHOLDERS_SQL = f"""
WITH b AS ({CUSTOMER_LOADS_BACKFILL_SQL}),
a AS (SELECT customer_id, CAST(date_trunc('quarter', timezone('UTC', min(landed_at))) AS DATE) AS q
      FROM (SELECT customer_id, landed_at FROM shop_customers UNION ALL SELECT customer_id, landed_at FROM shop_orders)
      WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT row_number() OVER (ORDER BY a.q, a.customer_id) AS "DimCustomerKey", a.customer_id, b.email, b.region_id, b.change_seq,
       b.source_file, b.landed_at, b.domains, b.full_name, timezone('UTC', CAST(a.q + INTERVAL 3 MONTH AS TIMESTAMP)) AS start_date,
       coalesce(b.update_date, timezone('UTC', CAST(a.q + INTERVAL 3 MONTH AS TIMESTAMP))) AS update_date, b.customer_id IS NULL AS is_placeholder
FROM a LEFT JOIN b USING (customer_id)
"""
