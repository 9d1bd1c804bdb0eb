"""Reading the shop's source tables from a data folder (one Parquet file each)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ORDERS = "shop_orders"
CUSTOMERS = "shop_customers"
PRODUCTS = "shop_products"
REGIONS = "shop_regions"
LANDING_LINES = "landing_lines"
REMOVALS = "shop_customer_removals"
DELIVERIES = "order_deliveries"
PRODUCT_UPDATES = "shop_product_updates"

# Dataset name used inside the lake for each source table.
DATASET_OF = {ORDERS: "orders", CUSTOMERS: "customers", PRODUCTS: "products", REGIONS: "regions"}


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one source table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(data_dir, table))
