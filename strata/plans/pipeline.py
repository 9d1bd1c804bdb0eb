"""The whole medallion run: landing files -> bronze -> silver -> gold star schema.

One ``LakeConfig`` names every folder and table.  The run is safe to repeat:
ingest only reads files no earlier run committed, customer loads already
applied are skipped, the product dimension only changes when new product rows
arrive, and fact upserts replace rows with identical ones.

Two modes:

* full (default) -- silver tables are rewritten whole and the fact is upserted
  from all silver orders, as the silver jobs specify;
* incremental -- silver tables are appended to by streams over bronze, the
  fact is upserted only from order rows that arrived since the last run (only
  their landing months and the months of replaced records are rewritten), and
  fact rows still missing a dimension key are re-resolved once the dimension
  has it.  A daily run then reads only the day's files end to end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.config import LakeConfig
from strata.operators.joins import null_safe_condition
from strata.plans.dimensions import CUSTOMER_KEY, customer_dimension_table, run_customer_loads
from strata.plans.facts import FACT_COLUMNS, PRODUCT_KEY, fact_rows, fact_table, upsert_fact
from strata.plans.silver import CLEANERS, publish_silver
from strata.sources.lake import VersionedTable, ensure_schema, register_table
from strata.streaming import jobs
from strata.streaming.ingest import ingest_all
from strata.streaming.sources import run_until_drained, stream_parquet


def stream_silver(spark: SparkSession, config: LakeConfig, dataset: str) -> DataFrame:
    """Append the bronze rows no earlier run cleaned to the silver table (row-wise, no shuffle).

    The stream has a folder of its own, so a full run, which overwrites silver,
    leaves its log alone and the modes can follow each other in any order.
    """
    path = config.silver(f"streamed/{dataset}")
    bronze = stream_parquet(spark, config.bronze(dataset), spark.read.parquet(config.bronze(dataset)).schema)
    query = (
        CLEANERS[dataset](bronze).writeStream.format("parquet").outputMode("append")
        .option("path", path)
        .option("checkpointLocation", config.checkpoint(f"silver_{dataset}"))
        .trigger(availableNow=True)
        .start()
    )
    run_until_drained(query)
    ensure_schema(spark, config.silver_schema)
    register_table(spark, config.silver_table(dataset), path)
    return spark.read.table(config.silver_table(dataset))


def repair_fact_keys(spark: SparkSession, config: LakeConfig, silver_orders: DataFrame,
                     dim_customers: DataFrame, dim_products: DataFrame) -> None:
    """Re-resolve fact rows whose customer or product key is still NULL.

    Only those orders are looked up again (their silver rows are found with a
    semi join on the few missing order ids), and only rows whose keys changed
    are upserted.
    """
    table = fact_table(spark, config)
    fact = table.read()
    if fact is None:
        return
    missing = fact.filter(F.col(CUSTOMER_KEY).isNull() | F.col(PRODUCT_KEY).isNull()).select("order_id")
    again = fact_rows(silver_orders.join(missing, "order_id", "left_semi"), dim_customers, dim_products)
    changed = again.join(fact, null_safe_condition(again, fact, list(FACT_COLUMNS)), "left_anti")
    if changed.limit(1).count():
        upsert_fact(table, changed)


def run_medallion(spark: SparkSession, config: LakeConfig, incremental: bool = False) -> DataFrame:
    """Ingest, clean and model every dataset of ``config``; returns the order fact."""
    ingest_all(spark, config)
    bronze = {ds: spark.read.table(config.bronze_table(ds)) for ds in config.datasets}
    if incremental:
        silver = {ds: stream_silver(spark, config, ds) for ds in config.datasets}
    else:
        silver = {ds: publish_silver(bronze[ds], config, ds) for ds in config.datasets}

    dim_customers = run_customer_loads(spark, silver["customers"], config)
    raw_products = stream_parquet(spark, config.bronze("products"), bronze["products"].schema)
    dim_products = jobs.product_dimension_stream(raw_products.drop("_rescued_data"), config)

    if not incremental:
        return upsert_fact(fact_table(spark, config), fact_rows(silver["orders"], dim_customers, dim_products))
    new_orders = stream_parquet(spark, config.bronze("orders"), bronze["orders"].schema).drop("_rescued_data")
    jobs.fact_order_stream(new_orders, config, dim_customers, dim_products)
    repair_fact_keys(spark, config, silver["orders"], dim_customers, dim_products)
    return fact_table(spark, config).read().select(*FACT_COLUMNS)


def reconcile(spark: SparkSession, config: LakeConfig) -> DataFrame:
    """Row counts of bronze, silver and gold per dataset after a run.

    Gold rows are the fact for orders, the customer and product dimensions for
    customers and products, and silver regions (there is no gold region table).
    """
    gold = {
        "orders": fact_table(spark, config).read(),
        "customers": customer_dimension_table(spark, config).read(),
        "products": VersionedTable(spark, config.gold("dim_products")).read(),
        "regions": spark.read.table(config.silver_table("regions")),
    }
    parts = []
    for ds in config.datasets:
        def count(df: DataFrame, name: str) -> DataFrame:
            return df.agg(F.count(F.lit(1)).alias(name))

        one = (
            count(spark.read.table(config.bronze_table(ds)), "raw_rows")
            .crossJoin(count(spark.read.table(config.silver_table(ds)), "silver_rows"))
            .crossJoin(count(gold[ds], "gold_rows"))
        )
        parts.append(one.select(F.lit(ds).alias("dataset"), "raw_rows", "silver_rows", "gold_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
