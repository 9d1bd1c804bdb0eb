"""Withdraw faulty order files: every table ends as if they had never arrived.

Withdrawn files are listed for good, so later loads leave them out.  The fact
row of an order names the file of its latest record, so the rows to repair are
found in the fact itself: a withdrawal stopped midway is finished by running it
again, and repeating a finished one changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.config import LakeConfig
from strata.functions import utc_date
from strata.operators.joins import are_few
from strata.plans.dimensions import run_customer_loads
from strata.plans.facts import FACT_COLUMNS, FACT_ORDERS_SQL, LANDING_MONTH, fact_rows, fact_table, landing_month, product_dimension_table, upsert_fact
from strata.plans.products import product_history
from strata.plans.silver import clean_customers, clean_orders, clean_products
from strata.session import store
from strata.sources import tables
from strata.sources.lake import PartitionedTable, VersionedTable, ensure_schema

FILE = "source_file"


class OrderTables:
    """Raw orders, silver orders and the order fact of one lake, with the list of withdrawn files."""

    def __init__(self, spark: SparkSession, config: LakeConfig, dim_customers: DataFrame, dim_products: DataFrame):
        ensure_schema(spark, config.bronze_schema)
        ensure_schema(spark, config.silver_schema)
        month = (LANDING_MONTH, landing_month())
        self.raw = PartitionedTable(spark, config.bronze("orders"), None, *month, config.bronze_table("orders"))
        self.silver = PartitionedTable(spark, config.silver("orders"), None, *month, config.silver_table("orders"))
        self.fact = fact_table(spark, config)
        self.withdrawn = VersionedTable(spark, config.bronze("withdrawn_order_files"))
        self.dimensions = dim_customers, dim_products

    def load(self, records: DataFrame) -> None:
        """Add records to all tables, but for those of withdrawn files.  A file loaded again replaces its rows."""
        withdrawn = self.withdrawn.read()
        new = records if withdrawn is None else records.join(withdrawn, FILE, "left_anti").select(*records.columns)
        first = not self.fact.exists()
        self.raw.replace(new, [FILE])
        self.silver.follow(self.raw, clean_orders)
        landed = self.silver.read()
        if not first:
            landed = landed.join(new.select("order_id").distinct(), "order_id", "left_semi")
        upsert_fact(self.fact, fact_rows(landed, *self.dimensions))

    def withdraw(self, files: DataFrame) -> None:
        """Remove the rows of ``files`` (column ``source_file``), and give their orders the latest record that remains.

        Only landing months that hold rows of these files or such records are rewritten.
        """
        known = self.withdrawn.read()
        new = files.select(FILE).distinct() if known is None else files.select(FILE).distinct().join(known, FILE, "left_anti")
        if known is None or new.limit(1).count():
            self.withdrawn.commit(new if known is None else known.unionByName(new))
        withdrawn = self.withdrawn.read()
        self.raw.replace(self.raw.read().limit(0), [FILE], withdrawn)
        self.silver.follow(self.raw, clean_orders)

        stale = self.fact.read().join(withdrawn, FILE, "left_semi")
        # Few orders have other records, so these orders are found by their ids alone.
        orders = store(self.silver.read().select("order_id").join(stale.select("order_id"), "order_id", "left_semi").distinct(), "withdrawal")
        left = self.silver.read().join(F.broadcast(orders) if are_few(orders) else orders, "order_id", "left_semi")
        remaining = fact_rows(left, *self.dimensions)
        # The stale rows are those of withdrawn files.
        self.fact.replace(remaining, [FILE], withdrawn)


def withdraw_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order fact after all files that landed rows on a Sunday (UTC) were loaded and then withdrawn."""
    config = LakeConfig.fresh(spark, "withdraw_order_files")
    orders, customers, products = (tables.read_table(spark, data_dir, t) for t in (tables.ORDERS, tables.CUSTOMERS, tables.PRODUCTS))
    dim_products = product_dimension_table(spark, config)
    dim_products.commit(product_history(clean_products(products)))
    stored = OrderTables(spark, config, run_customer_loads(spark, clean_customers(customers), config), dim_products.read())
    stored.load(orders)
    stored.withdraw(orders.where(F.dayofweek(utc_date("landed_at")) == 1).select(FILE))
    return stored.fact.read().select(*FACT_COLUMNS)


# Reference SQL (DuckDB): the fact built from the remaining rows alone.
WITHDRAW_ORDER_FILES_SQL = f"""
WITH all_orders AS (SELECT * FROM shop_orders),
other_files AS (SELECT * FROM all_orders WHERE source_file NOT IN (SELECT source_file FROM all_orders WHERE dayofweek(timezone('UTC', landed_at)) = 0))
SELECT * FROM ({FACT_ORDERS_SQL.replace("FROM shop_orders", "FROM other_files")})
"""
