"""Silver layer: clean the raw (bronze) tables and publish them.

Silver keeps every raw row -- versions, repeats and corrections included --
and only fixes types and derives columns.  Each table is rewritten whole on
every run, so reruns give the same table.  None of these steps shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.config import LakeConfig
from strata.functions import email_domain, full_name, name_token, parse_order_time, utc_year
from strata.functions.udfs import register_discount_function
from strata.sources import tables
from strata.sources.lake import ensure_schema, publish_overwrite

RESCUE_COLUMN = "_rescued_data"


def clean_orders(raw: DataFrame) -> DataFrame:
    """Drop the rescue column, parse ``order_date`` to a UTC timestamp, add ``years``."""
    return (
        raw.drop(RESCUE_COLUMN)
        .withColumn("order_date", parse_order_time("order_date"))
        .withColumn("years", utc_year("order_date"))
    )


def clean_customers(raw: DataFrame) -> DataFrame:
    """Add ``domains`` and ``full_name``; drop the name parts and the rescue column."""
    return (
        raw.withColumn("domains", email_domain("email"))
        .withColumn("full_name", full_name("first_name", "last_name"))
        .drop(RESCUE_COLUMN, "first_name", "last_name")
    )


def clean_products(raw: DataFrame) -> DataFrame:
    """Add the second word of the name and the discounted price (via the SQL function)."""
    discount = register_discount_function(raw.sparkSession)
    return (
        raw.drop(RESCUE_COLUMN)
        .withColumn("product_name_last", name_token("product_name", 1))
        .withColumn("discounted_price", F.expr(f"{discount}(price)"))
    )


def clean_regions(raw: DataFrame) -> DataFrame:
    return raw.drop(RESCUE_COLUMN)


CLEANERS = {
    "orders": clean_orders,
    "customers": clean_customers,
    "products": clean_products,
    "regions": clean_regions,
}


def publish_silver(raw: DataFrame, config: LakeConfig, dataset: str) -> DataFrame:
    """Clean ``raw`` for ``dataset``, overwrite its silver folder, register it, read it back."""
    spark = raw.sparkSession
    ensure_schema(spark, config.silver_schema)
    publish_overwrite(CLEANERS[dataset](raw), config.silver(dataset), config.silver_table(dataset))
    return spark.read.table(config.silver_table(dataset))


def _silver_job(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    dataset = tables.DATASET_OF[table]
    config = LakeConfig.fresh(spark, f"silver_{dataset}")
    return publish_silver(tables.read_table(spark, data_dir, table), config, dataset)


def silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish silver orders: every raw order row with a parsed date and its year."""
    return _silver_job(spark, data_dir, tables.ORDERS)


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish silver customers: every raw row with email domain and full name."""
    return _silver_job(spark, data_dir, tables.CUSTOMERS)


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish silver products with the second name word and the 10% discounted price."""
    return _silver_job(spark, data_dir, tables.PRODUCTS)


def silver_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish silver regions (the raw regions without the rescue column)."""
    return _silver_job(spark, data_dir, tables.REGIONS)


# Reference SQL (DuckDB) stating what each silver job returns.
# Order-date text -> wall-clock UTC timestamp (DuckDB TIMESTAMP), NULL if unparseable.
ORDER_TS_SQL = (
    "CASE WHEN regexp_matches(trim(order_date), "
    "'^\\d{4}-\\d{2}-\\d{2}([ T]\\d{2}:\\d{2}:[0-5]\\d)?$') "
    "THEN try_strptime(replace(trim(order_date), 'T', ' '), "
    "['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) END"
)
ORDER_TIME_SQL = f"timezone('UTC', {ORDER_TS_SQL})"
DOMAIN_SQL = "CASE WHEN strpos(email, '@') > 0 THEN split_part(email, '@', 2) END"
FULL_NAME_SQL = "first_name || ' ' || last_name"

SILVER_ORDERS_SQL = f"""
SELECT order_id, customer_id, product_id, timezone('UTC', order_ts) AS order_date, total_amount,
       quantity, channel, source_file, landed_at, CAST(year(order_ts) AS INTEGER) AS years
FROM (SELECT *, {ORDER_TS_SQL} AS order_ts FROM shop_orders)
"""

SILVER_CUSTOMERS_SQL = f"""
SELECT customer_id, email, region_id, change_seq, source_file, landed_at,
       {DOMAIN_SQL} AS domains, {FULL_NAME_SQL} AS full_name
FROM shop_customers
"""

SILVER_PRODUCTS_SQL = """
SELECT product_id, product_name, brand, price, change_seq, source_file, landed_at,
       CASE WHEN len(string_split(product_name, ' ')) >= 2
            THEN string_split(product_name, ' ')[2] END AS product_name_last,
       price * 0.90 AS discounted_price
FROM shop_products
"""

SILVER_REGIONS_SQL = "SELECT region_id, region_name FROM shop_regions"
