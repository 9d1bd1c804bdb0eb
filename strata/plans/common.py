"""Definitions shared by many jobs: current orders, latest customers, products.

* **current order** -- per ``order_id`` the record that landed last; ties go to
  the greater ``source_file``, then ``total_amount``, then ``quantity`` (NULL
  lowest).  Corrections replace earlier records; re-deliveries collapse.
* **latest customer** -- per ``customer_id`` the version with the greatest
  ``change_seq`` (rows equal on both are copies of each other).
* **current product** -- the last version of each product that passes the
  product quality rules.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import email_domain, order_year, parse_order_time
from strata.operators.latest import earliest_per_key, latest_per_key
from strata.operators.scd import one_row_per_version

ORDER_COLUMNS = (
    "order_id", "customer_id", "product_id", "order_date", "total_amount",
    "quantity", "channel", "source_file", "landed_at",
)
ORDER_RECENCY = ("landed_at", "source_file", "total_amount", "quantity")
# Records tying on every recency column but differing elsewhere are resolved by
# the remaining columns, NULL lowest, so every job picks the same record.
ORDER_TIEBREAK = (*ORDER_RECENCY, "customer_id", "product_id", "channel", "order_date")

CUSTOMER_TRACKED = ("first_name", "last_name", "email", "region_id")
PRODUCT_TRACKED = ("product_name", "brand", "price")

# Quality rules of the product dimension: name -> SQL predicate.
PRODUCT_RULES = {
    "rule1": "product_id IS NOT NULL",
    "rule2": "product_name IS NOT NULL",
}


def current_orders(raw_orders: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Current record per order_id, keeping ``columns`` (default: all) plus the keys."""
    keep = list(dict.fromkeys(["order_id", *ORDER_TIEBREAK, *(columns or raw_orders.columns)]))
    keep = [c for c in keep if c in raw_orders.columns]
    return latest_per_key(raw_orders.select(*keep), ["order_id"], ORDER_TIEBREAK)


def with_order_year(df: DataFrame, text: str = "order_date") -> DataFrame:
    """Add ``years``: calendar year (UTC) of the order-date text, NULL if unparseable."""
    return df.withColumn("years", order_year(text))


def with_order_time(df: DataFrame, text: str = "order_date", out: str = "order_time") -> DataFrame:
    return df.withColumn(out, parse_order_time(text))


def latest_customers(customers: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Latest version per customer_id (greatest change_seq)."""
    keep = list(dict.fromkeys(["customer_id", "change_seq", *(columns or customers.columns)]))
    return latest_per_key(customers.select(*keep), ["customer_id"], ["change_seq"])


def customer_domains(customers: DataFrame) -> DataFrame:
    """customer_id -> domains of the latest version."""
    latest = latest_customers(customers, ["email"])
    return latest.select("customer_id", email_domain("email").alias("domains"))


def passes_rules(rules: dict[str, str]) -> F.Column:
    """True only when every rule is true (a NULL rule result fails)."""
    cond = F.lit(True)
    for predicate in rules.values():
        cond = cond & F.coalesce(F.expr(predicate), F.lit(False))
    return cond


def current_products(products: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Greatest-change_seq row per product among rows passing the product rules.

    Versions whose rows contradict each other do not count.
    """
    keep = list(dict.fromkeys(["product_id", "change_seq", *PRODUCT_TRACKED, *(columns or products.columns)]))
    valid = products.filter(passes_rules(PRODUCT_RULES)).select(*keep)
    return latest_per_key(one_row_per_version(valid, ["product_id"], "change_seq", PRODUCT_TRACKED), ["product_id"], ["change_seq"])


def agreed_product_records(valid: DataFrame) -> DataFrame:
    """First record of each product version, without versions whose records contradict each other.

    A version counts as known from its first landing on.
    """
    order = ["landed_at", "source_file"]
    first = earliest_per_key(valid, ["product_id", "change_seq"], [c for c in order if c in valid.columns])
    agreed = one_row_per_version(valid.select("product_id", "change_seq", *PRODUCT_TRACKED), ["product_id"], "change_seq", PRODUCT_TRACKED)
    return first.join(agreed.select("product_id", "change_seq"), ["product_id", "change_seq"], "left_semi").select(*valid.columns)


# Reference SQL (DuckDB) fragments shared by the reference queries of the jobs.
# ``cur_orders``: current order rows; ``orders_y``: the same with ``order_ts``
# (wall-clock UTC) and ``years``; ``latest_cust``: latest customer versions.
ORDER_TIEBREAK_SQL = (
    "landed_at DESC NULLS LAST, source_file DESC NULLS LAST, total_amount DESC NULLS LAST, "
    "quantity DESC NULLS LAST, customer_id DESC NULLS LAST, product_id DESC NULLS LAST, "
    "channel DESC NULLS LAST, {order_date} DESC NULLS LAST"
)
ORDER_TS_SQL = (
    "CASE WHEN regexp_matches(trim(order_date), "
    "'^\\d{4}-\\d{2}-\\d{2}([ T]\\d{2}:\\d{2}:[0-5]\\d)?$') "
    "THEN try_strptime(replace(trim(order_date), 'T', ' '), "
    "['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) END"
)
DOMAIN_SQL = "CASE WHEN strpos(email, '@') > 0 THEN split_part(email, '@', 2) END"
CURRENT_ORDERS_CTE = f"""
cur_orders AS (
  SELECT * FROM shop_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY {ORDER_TIEBREAK_SQL.format(order_date="order_date")}) = 1
),
orders_y AS (
  SELECT *, CAST(year(order_ts) AS INTEGER) AS years
  FROM (SELECT *, {ORDER_TS_SQL} AS order_ts FROM cur_orders)
),
latest_cust AS (
  SELECT * FROM shop_customers
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY change_seq DESC) = 1
)"""
