"""Quarterly closes of the sales books, and how later records restate them.

A close holds orders and sales per quarter of the order date, counting each
order by the latest record landed by then.  Every close is a table of its own
and is never written again.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.config import LakeConfig
from strata.functions import to_money, utc_date
from strata.operators.latest import latest_per_key
from strata.plans.common import ORDER_TIEBREAK, ORDER_TIEBREAK_SQL, ORDER_TS_SQL
from strata.plans.silver import clean_orders
from strata.session import store
from strata.sources import tables
from strata.sources.lake import create_table, ensure_schema


def booked_changes(orders: DataFrame) -> DataFrame:
    """What each landing quarter adds to or takes from the orders and sales of each sales quarter.

    Takes silver orders.  A correction takes back what the record before it
    added, also from another sales quarter.  An order has at most one record
    per landing quarter left when its records are lined up.
    """
    dated = orders.select(
        "order_id", *ORDER_TIEBREAK, F.trunc(utc_date("landed_at"), "quarter").alias("booked_quarter")
    )
    newest = latest_per_key(dated, ["order_id", "booked_quarter"], ORDER_TIEBREAK)
    amount = F.coalesce(to_money("total_amount"), F.lit(0).cast("decimal(18,2)"))
    sale = F.struct(F.trunc(utc_date("order_date"), "quarter").alias("sales_quarter"), amount.alias("amount"))
    records = newest.select("order_id", "booked_quarter", sale.alias("new"))
    replaced = F.lag("new").over(Window.partitionBy("order_id").orderBy("booked_quarter"))
    signed = F.array(F.struct(F.lit(1).alias("n"), F.col("new").alias("sale")), F.struct(F.lit(-1).alias("n"), F.col("old").alias("sale")))
    entries = records.withColumn("old", replaced).select("booked_quarter", F.inline(signed)).where("sale IS NOT NULL")
    return entries.groupBy("booked_quarter", "sale.sales_quarter").agg(
        F.sum("n").alias("orders"), F.sum(F.col("n") * F.col("sale.amount")).cast("decimal(38,2)").alias("sales")
    )


def close_name(quarter: date) -> str:
    """Name of the close made at the end of the quarter that starts on ``quarter``."""
    return f"sales_close_{quarter.year}_q{(quarter.month + 2) // 3}"


def close_books(config: LakeConfig, changes: DataFrame, quarter: date) -> None:
    """Create the close of a quarter from the changes booked by its end; fails if it exists."""
    booked = changes.where(F.col("booked_quarter") <= F.lit(quarter))
    sums = booked.groupBy("sales_quarter").agg(F.sum("orders").alias("orders"), F.sum("sales").cast("decimal(38,2)").alias("sales"))
    name = close_name(quarter)
    create_table(sums.where("orders > 0").coalesce(1), config.gold(name), config.gold_table(name))


def restatements(spark: SparkSession, config: LakeConfig, quarters: list[date]) -> DataFrame:
    """Differences between each stored close and the one before it, per sales quarter."""
    entries = []
    for i, quarter in enumerate(quarters):
        close = spark.read.table(config.gold_table(close_name(quarter)))
        entries.append(close.withColumn("booked_quarter", F.lit(quarter)))
        if i + 1 < len(quarters):
            taken = close.select("sales_quarter", (-F.col("orders")).alias("orders"), (-F.col("sales")).alias("sales"))
            entries.append(taken.withColumn("booked_quarter", F.lit(quarters[i + 1])))
    together = entries[0]
    for more in entries[1:]:
        together = together.unionByName(more)
    change = together.groupBy("sales_quarter", "booked_quarter").agg(F.sum("orders").alias("orders_change"), F.sum("sales").alias("sales"))
    return change.where("orders_change <> 0 OR sales <> 0").select(
        "sales_quarter", "booked_quarter", "orders_change", F.col("sales").cast("double").alias("sales_change")
    )


def quarter_close_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close the books after every landing quarter; return what each close changed.

    The orders are read once for all closes.  Only the landing quarters, a
    handful of dates, reach the driver.
    """
    config = LakeConfig.fresh(spark, "quarter_close_restatements")
    ensure_schema(spark, config.gold_schema)
    orders = tables.read_table(spark, data_dir, tables.ORDERS)
    changes = store(booked_changes(clean_orders(orders)), "booked_changes")
    landed = orders.select(F.trunc(utc_date("landed_at"), "quarter").alias("quarter")).distinct()
    quarters = sorted(row["quarter"] for row in landed.collect())
    if not quarters:
        return changes.select("sales_quarter", "booked_quarter", F.col("orders").alias("orders_change"), F.col("sales").cast("double").alias("sales_change"))
    for quarter in quarters:
        close_books(config, changes, quarter)
    return restatements(spark, config, quarters)


# Reference SQL (DuckDB): every close counted anew from all records landed by then.
QUARTER_CLOSE_RESTATEMENTS_SQL = f"""
WITH o AS (SELECT *, {ORDER_TS_SQL} AS order_ts, CAST(date_trunc('quarter', timezone('UTC', landed_at)) AS DATE) AS lq FROM shop_orders),
q AS (SELECT DISTINCT lq AS booked_quarter FROM o),
cur AS (SELECT booked_quarter, CAST(date_trunc('quarter', order_ts) AS DATE) AS sales_quarter, total_amount
        FROM q JOIN o ON o.lq <= q.booked_quarter
        QUALIFY row_number() OVER (PARTITION BY booked_quarter, order_id ORDER BY {ORDER_TIEBREAK_SQL.format(order_date="order_ts")}) = 1),
c AS (SELECT booked_quarter, sales_quarter, count(*) AS orders, sum(CAST(coalesce(total_amount, 0) AS DECIMAL(18, 2))) AS sales FROM cur GROUP BY ALL),
g AS (SELECT q.booked_quarter, s.sales_quarter, coalesce(c.orders, 0) AS orders, coalesce(c.sales, 0) AS sales
      FROM q CROSS JOIN (SELECT DISTINCT sales_quarter FROM c) s
           LEFT JOIN c ON c.booked_quarter = q.booked_quarter AND c.sales_quarter IS NOT DISTINCT FROM s.sales_quarter),
d AS (SELECT sales_quarter, booked_quarter, orders - coalesce(lag(orders) OVER w, 0) AS orders_change, sales - coalesce(lag(sales) OVER w, 0) AS sales_change
      FROM g WINDOW w AS (PARTITION BY sales_quarter ORDER BY booked_quarter))
SELECT sales_quarter, booked_quarter, CAST(orders_change AS BIGINT) AS orders_change, CAST(sales_change AS DOUBLE) AS sales_change
FROM d WHERE orders_change <> 0 OR sales_change <> 0
"""
