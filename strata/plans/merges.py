"""Customers whose accounts were merged at the source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.money import to_money
from strata.operators.components import components
from strata.plans.common import current_orders
from strata.session import store
from strata.sources import tables


def account_survivors(removals: DataFrame) -> DataFrame:
    """``account``, ``survivor_id`` and ``accounts`` (size of the group) for every account in a merge.

    Accounts linked by merges, directly or through others, form a group.  Its
    survivor is the smallest id that was never merged away, or in a loop, where
    all were, the smallest id.
    """
    merges = removals.where("merged_into <> customer_id").select(F.col("customer_id").alias("a"), F.col("merged_into").alias("b"))
    members = components(merges)
    gone = merges.select(F.col("a").alias("node")).distinct().withColumn("gone", F.lit(True))
    members = members.join(gone, "node", "left")
    groups = members.groupBy("component").agg(
        F.coalesce(F.min(F.when(F.col("gone").isNull(), F.col("node"))), F.min("node")).alias("survivor_id"),
        F.count(F.lit(1)).alias("accounts"),
    )
    return members.join(groups, "component").select(F.col("node").alias("account"), "survivor_id", "accounts")


def customer_sales_after_merges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and sales per surviving customer; orders are added up per account before they meet the merges."""
    survivors = store(account_survivors(tables.read_table(spark, data_dir, tables.REMOVALS)), "account-survivors")
    orders = current_orders(tables.read_table(spark, data_dir, tables.ORDERS), ["customer_id", "total_amount"])
    per_account = orders.where("customer_id IS NOT NULL").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum(to_money("total_amount")).alias("sales")
    )
    joined = per_account.join(survivors, F.col("customer_id") == F.col("account"), "left")
    return joined.groupBy(F.coalesce("survivor_id", "customer_id").alias("survivor_id")).agg(
        F.coalesce(F.max("accounts"), F.lit(1)).cast("bigint").alias("accounts"),
        F.sum("orders").cast("bigint").alias("orders"),
        F.sum("sales").cast("double").alias("total_sales"),
    )
