"""Order jobs over silver orders: current records, cleaning rules, rankings, audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import lateness_days, month_start, parse_order_time
from strata.operators.latest import latest_per_key
from strata.operators.ranking import DENSE, RANK, ROW_NUMBER, rank_within
from strata.plans.common import ORDER_COLUMNS, ORDER_TIEBREAK, ORDER_TIEBREAK_SQL, ORDER_TS_SQL
from strata.plans.silver import clean_orders
from strata.sources import tables

# Business rule: an order is a test order when its trimmed, case-folded channel is 'test'.
TEST_ORDER_RULE = "lower(trim(channel)) = 'test'"
REQUIRED_ORDER_COLUMNS = ("customer_id", "order_date", "total_amount")
ORDER_DEFAULTS = {"channel": "unknown", "quantity": 0}
RANK_OUTPUT = ("order_id", "landed_at", "years", "total_amount")


def _silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_orders(tables.read_table(spark, data_dir, tables.ORDERS))


def current_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """One silver row per order_id: the record that landed last (corrections win)."""
    silver = _silver_orders(spark, data_dir)
    return latest_per_key(silver, ["order_id"], ORDER_TIEBREAK)


def drop_matching(df: DataFrame, rule: str) -> DataFrame:
    """Remove rows for which ``rule`` is true; a NULL rule result keeps the row."""
    return df.filter(~F.coalesce(F.expr(rule), F.lit(False)))


def filter_test_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver orders without test orders (by the channel rule); NULL channels stay."""
    return drop_matching(_silver_orders(spark, data_dir), TEST_ORDER_RULE)


def handle_nulls(df: DataFrame, required, defaults: dict) -> DataFrame:
    """Drop rows lacking any required value, then fill defaults for optional columns."""
    return df.na.drop(how="any", subset=list(required)).na.fill(defaults)


def handle_order_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver orders with customer, parsed date and amount present; channel/quantity defaulted."""
    return handle_nulls(_silver_orders(spark, data_dir), REQUIRED_ORDER_COLUMNS, ORDER_DEFAULTS)


def _ranked(spark: SparkSession, data_dir: str, methods: dict[str, str]) -> DataFrame:
    silver = _silver_orders(spark, data_dir).select(*RANK_OUTPUT)
    return rank_within(
        silver, ["years"], "total_amount", methods, descending=True, tiebreak=["order_id", "landed_at"]
    )


def order_rank_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense rank of each silver order by amount within its year (ties share, no gaps)."""
    return _ranked(spark, data_dir, {"flags": DENSE})


def order_rank_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank of each silver order by amount within its year (ties share, gaps follow)."""
    return _ranked(spark, data_dir, {"rank_flags": RANK})


def order_row_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row number by amount within year, ties ordered by order_id then landed_at."""
    return _ranked(spark, data_dir, {"row_numbers": ROW_NUMBER})


def order_rankings_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense rank, rank and row number side by side."""
    return _ranked(spark, data_dir, {"flags": DENSE, "rank_flags": RANK, "row_numbers": ROW_NUMBER})


def duplicate_orders_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order ids delivered more than once: exact re-deliveries versus conflicting versions."""
    raw = tables.read_table(spark, data_dir, tables.ORDERS).select(*ORDER_COLUMNS)
    distinct_rows = raw.groupBy(*ORDER_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    per_order = distinct_rows.groupBy("order_id").agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("versions")
    )
    return per_order.filter(F.col("rows") > 1).select(
        "order_id",
        F.col("rows").cast("bigint").alias("rows"),
        F.col("versions").cast("bigint").alias("versions"),
        F.when(F.col("versions") == 1, "exact_repeat").otherwise("conflict").alias("kind"),
    )


def late_orders_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order records by lateness bucket: on_time (<= 2 days), late (3-60), very_late (> 60)."""
    raw = tables.read_table(spark, data_dir, tables.ORDERS).select("order_date", "landed_at")
    days = lateness_days(parse_order_time("order_date"), "landed_at")
    late = raw.select(days.alias("days")).filter(F.col("days").isNotNull())
    bucket = F.when(F.col("days") <= 2, "on_time").when(F.col("days") <= 60, "late").otherwise("very_late")
    return late.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("rows"), F.max("days").cast("bigint").alias("max_days")
    )


def unparseable_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw order-date texts that do not parse (NULL included), with counts and first landing."""
    raw = tables.read_table(spark, data_dir, tables.ORDERS).select("order_date", "landed_at")
    bad = raw.filter(parse_order_time("order_date").isNull())
    return bad.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("rows"), F.min("landed_at").alias("first_landed")
    )


def test_orders_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test orders per landing month (UTC) and channel spelling."""
    raw = tables.read_table(spark, data_dir, tables.ORDERS).select("channel", "landed_at")
    tests = raw.filter(F.coalesce(F.expr(TEST_ORDER_RULE), F.lit(False)))
    return tests.groupBy(month_start("landed_at").alias("month"), "channel").agg(
        F.count(F.lit(1)).alias("rows")
    )


# Reference SQL (DuckDB).
_SILVER = f"""(SELECT order_id, customer_id, product_id, timezone('UTC', order_ts) AS order_date,
       total_amount, quantity, channel, source_file, landed_at,
       CAST(year(order_ts) AS INTEGER) AS years
  FROM (SELECT *, {ORDER_TS_SQL} AS order_ts FROM shop_orders))"""

CURRENT_ORDERS_SQL = f"""
SELECT * FROM {_SILVER}
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY {ORDER_TIEBREAK_SQL.format(order_date="order_date")}) = 1
"""

FILTER_TEST_ORDERS_SQL = f"""
SELECT * FROM {_SILVER} WHERE NOT coalesce(lower(trim(channel)) = 'test', false)
"""

HANDLE_ORDER_NULLS_SQL = f"""
SELECT order_id, customer_id, product_id, order_date, total_amount,
       coalesce(quantity, 0) AS quantity, coalesce(channel, 'unknown') AS channel,
       source_file, landed_at, years
FROM {_SILVER}
WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND total_amount IS NOT NULL
"""

_RANK_WINDOW = "PARTITION BY years ORDER BY total_amount DESC NULLS LAST"

ORDER_RANK_DENSE_SQL = f"""
SELECT order_id, landed_at, years, total_amount,
       CAST(dense_rank() OVER ({_RANK_WINDOW}) AS INTEGER) AS flags
FROM {_SILVER}
"""

ORDER_RANK_GAPS_SQL = f"""
SELECT order_id, landed_at, years, total_amount,
       CAST(rank() OVER ({_RANK_WINDOW}) AS INTEGER) AS rank_flags
FROM {_SILVER}
"""

ORDER_ROW_NUMBER_SQL = f"""
SELECT order_id, landed_at, years, total_amount,
       CAST(row_number() OVER ({_RANK_WINDOW}, order_id, landed_at) AS INTEGER) AS row_numbers
FROM {_SILVER}
"""

ORDER_RANKINGS_BY_YEAR_SQL = f"""
SELECT order_id, landed_at, years, total_amount,
       CAST(dense_rank() OVER ({_RANK_WINDOW}) AS INTEGER) AS flags,
       CAST(rank() OVER ({_RANK_WINDOW}) AS INTEGER) AS rank_flags,
       CAST(row_number() OVER ({_RANK_WINDOW}, order_id, landed_at) AS INTEGER) AS row_numbers
FROM {_SILVER}
"""

DUPLICATE_ORDERS_REPORT_SQL = """
WITH d AS (SELECT order_id, customer_id, product_id, order_date, total_amount, quantity, channel,
                  source_file, landed_at, count(*) AS copies FROM shop_orders GROUP BY ALL)
SELECT order_id, CAST(sum(copies) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS versions,
       CASE WHEN count(*) = 1 THEN 'exact_repeat' ELSE 'conflict' END AS kind
FROM d GROUP BY order_id HAVING sum(copies) > 1
"""

LATE_ORDERS_REPORT_SQL = f"""
WITH l AS (
  SELECT CAST(floor((epoch_us(landed_at) - epoch_us(timezone('UTC', order_ts))) / 86400000000.0)
              AS BIGINT) AS days
  FROM (SELECT *, {ORDER_TS_SQL} AS order_ts FROM shop_orders) WHERE order_ts IS NOT NULL)
SELECT CASE WHEN days <= 2 THEN 'on_time' WHEN days <= 60 THEN 'late' ELSE 'very_late' END AS bucket,
       count(*) AS rows, max(days) AS max_days
FROM l GROUP BY 1
"""

UNPARSEABLE_ORDER_DATES_SQL = f"""
SELECT order_date, count(*) AS rows, min(landed_at) AS first_landed
FROM shop_orders WHERE ({ORDER_TS_SQL}) IS NULL GROUP BY order_date
"""

TEST_ORDERS_REPORT_SQL = """
SELECT CAST(date_trunc('month', timezone('UTC', landed_at)) AS DATE) AS month, channel,
       count(*) AS rows
FROM shop_orders WHERE lower(trim(channel)) = 'test' GROUP BY ALL
"""
