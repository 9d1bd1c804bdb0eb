"""Erase the personal data of customers who asked for it, from every table that holds it.

A request covers a customer's records up to a version, whenever they land.
Covered records keep their ids, keys and dates and lose name and email.  The
requests stand: each load applies all of them, so a covered record that lands
late never reaches a table with its values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.config import LakeConfig
from strata.operators.scd import scd_type2
from strata.plans.common import CUSTOMER_TRACKED
from strata.plans.dimensions import CUSTOMER_KEY, apply_customer_load, customer_dimension_table, customer_load, landed_between
from strata.plans.silver import clean_customers
from strata.sources import tables
from strata.sources.lake import VersionedTable, ensure_schema

# What tells who a customer is, in any of the tables.
PERSONAL = ("first_name", "last_name", "email", "domains", "full_name")


def erasure_requests(removals: DataFrame) -> DataFrame:
    """``customer_id`` and the last version that a request for erasure covers."""
    asked = removals.where(F.lower(F.trim("reason")) == "erasure")
    return asked.groupBy("customer_id").agg(F.max("last_change_seq").alias("erased_to"))


def erase(records: DataFrame, requests: DataFrame, version: str = "change_seq") -> DataFrame:
    """``records`` with the personal columns of covered ones set to NULL."""
    covered = F.coalesce(F.col(version) <= F.col("erased_to"), F.lit(False))
    columns = [F.when(~covered, F.col(c)).alias(c) if c in PERSONAL else F.col(c) for c in records.columns]
    return records.join(requests, "customer_id", "left").select(*columns)


def holds_erased(records: DataFrame, requests: DataFrame, version: str = "change_seq") -> bool:
    """Whether a covered record still has a personal value."""
    some = F.coalesce(*[F.col(c).cast("string") for c in PERSONAL if c in records.columns])
    covered = records.join(requests, "customer_id").where(F.col(version) <= F.col("erased_to"))
    return covered.where(some.isNotNull()).limit(1).count() > 0


class CustomerTables:
    """Raw customers, silver customers, customer dimension and customer history of one lake."""

    def __init__(self, spark: SparkSession, config: LakeConfig):
        ensure_schema(spark, config.bronze_schema)
        ensure_schema(spark, config.silver_schema)
        self.raw = VersionedTable(spark, config.bronze("customers"), config.bronze_table("customers"))
        self.silver = VersionedTable(spark, config.silver("customers"), config.silver_table("customers"))
        self.dimension = customer_dimension_table(spark, config)
        self.history = VersionedTable(spark, config.gold("customers_history"), config.gold_table("customers_history"))

    def load(self, records: DataFrame, requests: DataFrame, as_of) -> None:
        """Add records to all tables, those that a request covers without personal values."""
        new = erase(records, requests)
        stored = self.raw.read()
        self.raw.commit(new if stored is None else stored.unionByName(new))
        self.silver.commit(clean_customers(self.raw.read()))
        apply_customer_load(self.dimension, customer_load(clean_customers(new), None, None), as_of)
        self._rebuild_history()

    def _rebuild_history(self) -> None:
        changes = self.raw.read().select("customer_id", "change_seq", *CUSTOMER_TRACKED)
        self.history.commit(scd_type2(changes, ["customer_id"], "change_seq", CUSTOMER_TRACKED))

    def apply_requests(self, requests: DataFrame) -> None:
        """Erase covered values from what is stored, older versions of the tables included.

        Surrogate keys and dates stay, and so do the facts that refer to them.
        Where nothing is left to erase, nothing is written.
        """
        for table in (self.raw, self.silver, self.dimension):
            if holds_erased(table.read(), requests):
                table.commit(erase(table.read(), requests))
        if holds_erased(self.history.read(), requests, "valid_from"):
            self._rebuild_history()
        for table in (self.raw, self.silver, self.dimension, self.history):
            table.empty_old_versions()


def erase_customer_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw customers after both customer loads, with the requests known by then applied after each."""
    config = LakeConfig.fresh(spark, "erase_customer_data")
    customers, removals = (tables.read_table(spark, data_dir, t) for t in (tables.CUSTOMERS, tables.REMOVALS))
    stored, since = CustomerTables(spark, config), None
    for before, as_of in config.customer_loads:
        requests = erasure_requests(landed_between(removals, None, before))
        stored.load(landed_between(customers, since, before), requests, as_of)
        stored.apply_requests(requests)
        since = before
    return stored.raw.read()


# Reference SQL (DuckDB).
ERASE_CUSTOMER_DATA_SQL = """
WITH r AS (SELECT customer_id, max(last_change_seq) AS erased_to FROM shop_customer_removals
           WHERE lower(trim(reason)) = 'erasure' GROUP BY 1)
SELECT c.customer_id, CASE WHEN change_seq <= erased_to THEN NULL ELSE first_name END AS first_name,
       CASE WHEN change_seq <= erased_to THEN NULL ELSE last_name END AS last_name,
       CASE WHEN change_seq <= erased_to THEN NULL ELSE email END AS email,
       region_id, change_seq, source_file, landed_at
FROM shop_customers c LEFT JOIN r USING (customer_id)
"""
