"""The customer dimension with customers removed at the source marked, never deleted."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.config import LakeConfig
from strata.operators.scd import scd_type1
from strata.plans.dimensions import CUSTOMER_KEY, DIM_CUSTOMERS_INCREMENTAL_SQL, customer_dimension_table, customer_load, landed_between
from strata.plans.silver import clean_customers
from strata.sources import tables
from strata.sources.lake import PartitionedTable, VersionedTable


def newest_by_customer(customers: DataFrame, removals: DataFrame) -> DataFrame:
    """``customer_id``, its greatest ``version``, and its greatest ``notice`` (version and time of removal)."""
    versions = customers.select("customer_id", F.col("change_seq").alias("version"))
    notices = removals.select("customer_id", F.struct("last_change_seq", "removed_at").alias("notice"))
    both = versions.unionByName(notices, allowMissingColumns=True)
    return both.groupBy("customer_id").agg(F.max("version").alias("version"), F.max("notice").alias("notice"))


def apply_load_with_removals(
    dimension: PartitionedTable, seen: VersionedTable, customers: DataFrame, removals: DataFrame, load: DataFrame, as_of: datetime
) -> None:
    """Apply one load of customer records and removal notices.

    ``seen`` keeps the newest version and notice of every customer, also of
    those that have not landed yet.  A customer is removed while no version is
    newer than the last notice.  Applying a load again changes nothing.
    """
    news = newest_by_customer(customers, removals)
    known = news if seen.read() is None else seen.read().unionByName(news)
    seen.commit(known.groupBy("customer_id").agg(F.max("version").alias("version"), F.max("notice").alias("notice")))

    stored = dimension.read()
    flags = ("is_removed", "removed_at")
    loaded = scd_type1(None if stored is None else stored.drop(*flags), load, "customer_id", CUSTOMER_KEY, as_of)
    touched = news.where("notice IS NOT NULL").select("customer_id", F.lit(True).alias("noticed"))
    removed = F.coalesce(F.col("notice.last_change_seq") >= F.col("version"), F.lit(False))
    marked = loaded.join(seen.read(), "customer_id", "left").join(touched, "customer_id", "left")
    stamp = F.when(F.col("noticed"), F.lit(as_of).cast("timestamp")).otherwise(F.col("update_date"))
    dimension.commit(
        marked.withColumns({"update_date": stamp, "is_removed": removed, "removed_at": F.when(removed, F.col("notice.removed_at"))})
        .select(*loaded.columns, *flags)
    )


def customer_dimension_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer dimension after both loads, with customers removed at the source marked."""
    config = LakeConfig.fresh(spark, "customer_dimension_deletes")
    customers = clean_customers(tables.read_table(spark, data_dir, tables.CUSTOMERS))
    removals = tables.read_table(spark, data_dir, tables.REMOVALS)
    dimension = customer_dimension_table(spark, config)
    seen, since = VersionedTable(spark, config.gold("customers_seen")), None
    for before, as_of in config.customer_loads:
        records, notices = (landed_between(rows, since, before) for rows in (customers, removals))
        apply_load_with_removals(dimension, seen, records, notices, customer_load(customers, since, before), as_of)
        since = before
    return dimension.read()


# Reference SQL (DuckDB).
CUSTOMER_DIMENSION_DELETES_SQL = f"""
WITH d AS ({DIM_CUSTOMERS_INCREMENTAL_SQL}),
v AS (SELECT customer_id, max(change_seq) AS version FROM shop_customers GROUP BY 1),
n AS (
  SELECT customer_id, last_change_seq, max(removed_at) AS removed_at FROM shop_customer_removals GROUP BY customer_id, last_change_seq
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY last_change_seq DESC) = 1),
l AS (SELECT customer_id, max(landed_at) AS landed FROM shop_customer_removals GROUP BY 1)
SELECT d.* REPLACE (greatest(update_date, CASE WHEN landed >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
                             THEN TIMESTAMPTZ '2025-03-01 00:00:00+00' END) AS update_date),
       coalesce(last_change_seq >= version, false) AS is_removed,
       CASE WHEN last_change_seq >= version THEN removed_at END AS removed_at
FROM d JOIN v USING (customer_id) LEFT JOIN n USING (customer_id) LEFT JOIN l USING (customer_id)
"""
