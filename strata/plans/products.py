"""Product jobs: SQL-callable functions, quality rules and the type 2 product dimension."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.udfs import register_discount_function, register_upper_function
from strata.operators.quality import expect_all_or_drop, failure_counts
from strata.operators.scd import scd_type2
from strata.plans.common import PRODUCT_RULES, PRODUCT_TRACKED
from strata.plans.silver import clean_products
from strata.sources import tables

PRODUCT_DIM_COLUMNS = (
    "product_id", "product_name", "brand", "price", "product_name_last", "discounted_price",
    "valid_from", "valid_to", "is_current",
)


def _view(df: DataFrame, prefix: str) -> str:
    name = f"{prefix}_{uuid.uuid4().hex[:8]}"
    df.createOrReplaceTempView(name)
    return name


def discounted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product row's price after the named 10% discount function, called from SQL."""
    fn = register_discount_function(spark)
    view = _view(tables.read_table(spark, data_dir, tables.PRODUCTS), "products")
    return spark.sql(f"SELECT product_id, {fn}(price) AS discounted_price FROM {view}")


def upper_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product row's brand upper-cased by a registered Python function called from SQL."""
    fn = register_upper_function(spark)
    view = _view(tables.read_table(spark, data_dir, tables.PRODUCTS), "products")
    return spark.sql(f"SELECT product_id, product_name, {fn}(brand) AS uprr_brand FROM {view}")


def product_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw product rows failing each quality rule, plus the rows kept."""
    return failure_counts(tables.read_table(spark, data_dir, tables.PRODUCTS), PRODUCT_RULES)


def product_history(silver_products: DataFrame) -> DataFrame:
    """Type 2 product dimension from silver product rows (quality rules applied here)."""
    valid = expect_all_or_drop(silver_products, PRODUCT_RULES)
    changes = valid.select(
        "product_id", "change_seq", *PRODUCT_TRACKED, "product_name_last", "discounted_price"
    )
    return scd_type2(changes, ["product_id"], "change_seq", PRODUCT_TRACKED).select(*PRODUCT_DIM_COLUMNS)


def product_dimension_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product dimension computed in one batch over all raw product rows."""
    return product_history(clean_products(tables.read_table(spark, data_dir, tables.PRODUCTS)))


def current_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current version of every product in the type 2 dimension."""
    dim = product_dimension_batch(spark, data_dir)
    return dim.filter("is_current").select(
        "product_id", "product_name", "brand", "price", "discounted_price", "valid_from"
    )


def product_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every price change between consecutive versions of a product."""
    dim = product_dimension_batch(spark, data_dir).select("product_id", "valid_from", "price")
    w = Window.partitionBy("product_id").orderBy("valid_from")
    with_prev = dim.select(
        "product_id", F.col("valid_from").alias("change_seq"), F.lag("price").over(w).alias("old_price"),
        F.col("price").alias("new_price"), (F.row_number().over(w) > 1).alias("has_prev"),
    )
    changed = with_prev.filter(F.col("has_prev") & ~F.col("old_price").eqNullSafe(F.col("new_price")))
    pct = F.when(F.col("old_price") != 0, (F.col("new_price") - F.col("old_price")) / F.col("old_price"))
    return changed.select("product_id", "change_seq", "old_price", "new_price", pct.alias("pct_change"))


# Reference SQL (DuckDB).
DISCOUNTED_PRICES_SQL = "SELECT product_id, price * 0.90 AS discounted_price FROM shop_products"

PRODUCT_QUALITY_COUNTS_SQL = """
SELECT 'rule1' AS rule, CAST(count_if(product_id IS NULL) AS BIGINT) AS failed_rows FROM shop_products
UNION ALL SELECT 'rule2', CAST(count_if(product_name IS NULL) AS BIGINT) FROM shop_products
UNION ALL SELECT 'kept', CAST(count_if(product_id IS NOT NULL AND product_name IS NOT NULL) AS BIGINT)
FROM shop_products
"""

PRODUCT_VERSIONS_CTE = """
v AS (SELECT * FROM (SELECT DISTINCT product_id, change_seq, product_name, brand, price FROM shop_products
                     WHERE product_id IS NOT NULL AND product_name IS NOT NULL)
      QUALIFY count(*) OVER (PARTITION BY product_id, change_seq) = 1),
k AS (SELECT *, lag(struct_pack(product_name, brand, price)) OVER w AS prev,
             row_number() OVER w AS rn
      FROM v WINDOW w AS (PARTITION BY product_id ORDER BY change_seq)),
kept AS (SELECT product_id, change_seq, product_name, brand, price FROM k
         WHERE rn = 1 OR prev IS DISTINCT FROM struct_pack(product_name, brand, price)),
dim AS (SELECT *, lead(change_seq) OVER (PARTITION BY product_id ORDER BY change_seq) AS valid_to
        FROM kept)"""

DIM_PRODUCTS_SQL = f"""
WITH {PRODUCT_VERSIONS_CTE.strip()}
SELECT product_id, product_name, brand, price,
       CASE WHEN len(string_split(product_name, ' ')) >= 2 THEN string_split(product_name, ' ')[2] END
         AS product_name_last,
       price * 0.90 AS discounted_price, change_seq AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM dim
"""

CURRENT_PRODUCTS_SQL = f"""
WITH {PRODUCT_VERSIONS_CTE.strip()}
SELECT product_id, product_name, brand, price, price * 0.90 AS discounted_price, change_seq AS valid_from
FROM dim WHERE valid_to IS NULL
"""

PRODUCT_PRICE_CHANGES_SQL = f"""
WITH {PRODUCT_VERSIONS_CTE.strip()},
p AS (SELECT product_id, change_seq, lag(price) OVER w AS old_price, price AS new_price,
             row_number() OVER w AS rn
      FROM dim WINDOW w AS (PARTITION BY product_id ORDER BY change_seq))
SELECT product_id, change_seq, old_price, new_price,
       CASE WHEN old_price <> 0 THEN (new_price - old_price) / old_price END AS pct_change
FROM p WHERE rn > 1 AND old_price IS DISTINCT FROM new_price
"""

# DuckDB's upper keeps a capital sharp s where full Unicode case mapping writes "SS".
UPPER_BRANDS_SQL = """
SELECT product_id, product_name, replace(upper(brand), 'ẞ', 'SS') AS uprr_brand FROM shop_products
"""
