"""Jobs for marketing: customer value segments and what customers order next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions import parse_order_time, to_money
from strata.operators.numbering import number_rows
from strata.plans.common import CURRENT_ORDERS_CTE, current_orders
from strata.session import store
from strata.sources import tables

# Lower than any measure, so rows without a value score lowest.
_LOWEST = "CAST(-1e30 AS DECIMAL(38, 2))"


def share_scores(rows: DataFrame, row_id: str, measures: dict[str, Column], steps: int = 5) -> DataFrame:
    """Add a score from 1 to ``steps`` per measure: 1 + the whole part of ``steps`` * (share of rows with a smaller value).

    A row scores above k where its value exceeds the value at position
    ceil(k * rows / steps) in ascending order.  So all measures are sorted
    together once, ties spread by ``row_id``, and only those few values are
    broadcast.  NULL counts as the smallest value.
    """
    value = {out: F.coalesce(c.cast("decimal(38,2)"), F.expr(_LOWEST)) for out, c in measures.items()}
    pairs = F.array(*[F.struct(F.lit(out).alias("measure"), v.alias("value")) for out, v in value.items()])
    placed = number_rows(rows.select(row_id, F.inline(pairs)), ["measure"], [F.col("value"), F.col(row_id)], "place")
    total = F.broadcast(rows.agg(F.count(F.lit(1)).alias("total")))
    above = F.filter(F.sequence(F.lit(1), F.lit(steps - 1)), lambda k: F.ceil(k * F.col("total") / steps) == F.col("place"))
    bounds = placed.crossJoin(total).select("measure", "value", F.explode(above))
    bounds = bounds.groupBy("measure").agg(F.collect_list("value").alias("bounds"))
    bounds = bounds.agg(F.map_from_entries(F.collect_list(F.struct("measure", "bounds"))).alias("bounds"))

    def score(out: str) -> Column:
        passed = F.filter(F.col("bounds")[out], lambda bound: value[out] > bound)
        return (1 + F.size(passed)).cast("int").alias(out)

    return rows.crossJoin(F.broadcast(bounds)).select(*rows.columns, *[score(out) for out in measures])


def customer_value_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ordering customer's last order, order count and sales, each scored from 1 to 5 among all customers."""
    orders = current_orders(tables.read_table(spark, data_dir, tables.ORDERS), ["customer_id", "order_date", "total_amount"])
    customers = orders.where("customer_id IS NOT NULL").groupBy("customer_id").agg(
        F.max(parse_order_time("order_date")).alias("last_order"),
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum(to_money("total_amount")), F.lit(0)).alias("sales"),
    )
    measures = {"recency_score": F.unix_micros("last_order"), "frequency_score": F.col("orders"), "sales_score": F.col("sales")}
    scored = share_scores(store(customers, "customer_value"), "customer_id", measures)
    return scored.select("customer_id", "last_order", "orders", F.col("sales").cast("double").alias("total_sales"), *measures)


def next_products(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """The products most often ordered next after each product, by the same customer.

    Orders are numbered across all customers in one distributed sort and joined
    with their successors on that number, so a customer with very many orders is
    no task of its own.
    """
    orders = current_orders(tables.read_table(spark, data_dir, tables.ORDERS), ["customer_id", "product_id", "order_date"])
    complete = orders.select("customer_id", parse_order_time("order_date").alias("at"), "order_id", "product_id").dropna()
    line = number_rows(complete, [], [F.col("customer_id"), F.col("at"), F.col("order_id")], "place")
    following = line.select((F.col("place") - 1).alias("place"), F.col("customer_id").alias("buyer"), F.col("product_id").alias("next_product_id"))
    pairs = line.join(following, "place").where("customer_id = buyer").groupBy("product_id", "next_product_id").agg(F.count(F.lit(1)).alias("follow_ups"))
    best = Window.partitionBy("product_id").orderBy(F.desc("follow_ups"), "next_product_id")
    ranked = pairs.withColumn("place", F.row_number().over(best)).where(F.col("place") <= top)
    return ranked.select("product_id", "place", "next_product_id", "follow_ups")


# Reference SQL (DuckDB).
CUSTOMER_VALUE_SEGMENTS_SQL = f"""
WITH {CURRENT_ORDERS_CTE.strip()},
c AS (SELECT customer_id, max(order_ts) AS last_order, count(*) AS orders, coalesce(sum(CAST(total_amount AS DECIMAL(18, 2))), 0) AS sales
      FROM orders_y WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT customer_id, timezone('UTC', last_order) AS last_order, orders, CAST(sales AS DOUBLE) AS total_sales,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_order NULLS FIRST) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY sales) - 1) // count(*) OVER () AS INTEGER) AS sales_score
FROM c
"""

NEXT_PRODUCTS_SQL = f"""
WITH {CURRENT_ORDERS_CTE.strip()},
n AS (SELECT product_id, lead(product_id) OVER (PARTITION BY customer_id ORDER BY order_ts, order_id) AS next_product_id
      FROM orders_y WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND order_ts IS NOT NULL),
f AS (SELECT product_id, next_product_id, count(*) AS follow_ups FROM n WHERE next_product_id IS NOT NULL GROUP BY ALL)
SELECT product_id, CAST(row_number() OVER (PARTITION BY product_id ORDER BY follow_ups DESC, next_product_id) AS INTEGER) AS place,
       next_product_id, follow_ups
FROM f QUALIFY place <= 5
"""
