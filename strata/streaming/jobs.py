"""Streaming jobs that keep tables current as raw rows arrive.

Each job reads a stream, runs until the backlog is drained and returns the
resulting table.  Per-batch table maintenance goes through ``foreachBatch``
with writes that are idempotent per batch (whole new table versions, or one
folder per batch id overwritten on replay), so a batch that is replayed after
a failure cannot apply twice.  Running aggregates keep their state in the
checkpoint, so a restart resumes the counts without double counting.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.config import LakeConfig
from strata.functions import email_domain, lateness_days, order_year, parse_order_time, to_money, utc_date
from strata.operators.keys import assign_keys, assign_keys_above
from strata.operators.latest import latest_per_key
from strata.operators.merge import merge_latest, merge_upsert
from strata.operators.quality import KEPT, expect_all_or_drop
from strata.operators.scd import conflicting_versions, touched_history
from strata.plans.common import ORDER_COLUMNS, ORDER_TIEBREAK, PRODUCT_RULES, PRODUCT_TRACKED, passes_rules
from strata.plans.dimensions import CUSTOMER_KEY
from strata.plans.facts import FACT_COLUMNS, LANDING_MONTH, fact_rows, fact_table, landing_month
from strata.plans.products import product_history
from strata.plans.silver import clean_orders, clean_products
from strata.sources.lake import BatchTable, PartitionedTable, VersionedTable, ensure_schema
from strata.streaming.sources import run_until_drained

LATE_ALERT_DAYS = 60
_MICROS_PER_DAY = 86_400_000_000


def _run(stream: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None], mode: str = "append") -> None:
    query = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handler)
        .trigger(availableNow=True)
        .start()
    )
    run_until_drained(query)


def _append_sink(stream: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    query = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    return run_until_drained(query)


def _complete_into(table: VersionedTable, stream: DataFrame, checkpoint: str) -> DataFrame:
    """Maintain a streaming aggregate; each batch writes the full current result."""
    _run(stream, checkpoint, lambda df, _batch_id: table.commit(df), mode="complete")
    return table.read()


# ------------------------------------------------------------ running aggregates


def running_orders_by_year(stream: DataFrame, config: LakeConfig) -> DataFrame:
    """Order rows and exact sales per order year (NULL year a group), every row counted."""
    agg = stream.groupBy(order_year("order_date").alias("years")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(to_money("total_amount")).alias("total_amount")
    )
    out = agg.select("years", "rows", F.col("total_amount").cast("double").alias("total_amount"))
    table = VersionedTable(stream.sparkSession, config.gold("orders_by_year"))
    return _complete_into(table, out, config.checkpoint("orders_by_year"))


def running_customers_per_domain(stream: DataFrame, config: LakeConfig) -> DataFrame:
    """Arrived customer rows with a customer id per email domain (NULL domain a group)."""
    agg = stream.groupBy(email_domain("email").alias("domains")).agg(F.count("customer_id").alias("count_domains"))
    table = VersionedTable(stream.sparkSession, config.gold("customers_per_domain"))
    return _complete_into(table, agg, config.checkpoint("customers_per_domain"))


# ------------------------------------------------------------ append streams


def dedup_order_stream(stream: DataFrame, config: LakeConfig) -> DataFrame:
    """Drop exact re-deliveries (equal in all columns) and append the rest to a table.

    The state keeps every distinct row, so the result is exact for any arrival
    order; use a RocksDB state store for large streams.
    """
    deduped = stream.dropDuplicates(list(ORDER_COLUMNS)).select(*ORDER_COLUMNS)
    path = config.bronze("orders_deduplicated")
    _append_sink(deduped, path, config.checkpoint("dedup_orders"))
    return stream.sparkSession.read.parquet(path)


def late_order_alerts(stream: DataFrame, config: LakeConfig, days: int = LATE_ALERT_DAYS) -> DataFrame:
    """Rows landing more than ``days`` x 24 hours after their parsed order time."""
    order_time = parse_order_time("order_date")
    gap = F.unix_micros("landed_at") - F.unix_micros(order_time)
    alerts = stream.filter(order_time.isNotNull() & (gap > F.lit(days * _MICROS_PER_DAY))).select(
        "order_id", "customer_id", order_time.alias("order_time"), "landed_at",
        lateness_days(order_time, "landed_at").alias("lateness_days"),
    )
    path = config.gold("late_order_alerts")
    _append_sink(alerts, path, config.checkpoint("late_order_alerts"))
    return stream.sparkSession.read.parquet(path)


# ------------------------------------------------------------ per-batch upserts


def current_order_stream(stream: DataFrame, config: LakeConfig) -> DataFrame:
    """Keep the latest record per order_id; a stored row is replaced only by a later one."""
    table = PartitionedTable(
        stream.sparkSession, config.silver("current_orders"), list(ORDER_COLUMNS), LANDING_MONTH, landing_month()
    )

    def apply(batch: DataFrame, _batch_id: int) -> None:
        table.upsert(
            batch.select(*ORDER_COLUMNS), ["order_id"],
            lambda stored, new: merge_latest(stored, new, ["order_id"], ORDER_TIEBREAK),
        )

    _run(stream, config.checkpoint("current_orders"), apply)
    return table.read()


def daily_product_sales_stream(stream: DataFrame, config: LakeConfig) -> DataFrame:
    """Orders, sales and quantity per order day and product, each order counted by its latest record.

    A batch looks up the records that its orders had before, takes back what they
    added and adds the new ones, so a correction may move an order to another
    group; groups without orders go.  NULL days and products are groups.
    """
    latest = BatchTable(stream.sparkSession, config.silver("latest_order_records"))
    totals = BatchTable(stream.sparkSession, config.gold("daily_product_sales"))
    group, sums = ["order_day", "product_id"], ["orders", "amounts", "total_sales", "quantities", "total_quantity"]

    def signed(records: DataFrame, sign: int) -> DataFrame:
        amount, known = to_money("total_amount"), lambda c: F.when(F.col(c).isNotNull(), sign).otherwise(0)
        return records.select(
            utc_date(parse_order_time("order_date")).alias("order_day"), "product_id", F.lit(sign).alias("orders"),
            known("total_amount").alias("amounts"), F.coalesce(amount * sign, F.lit(0)).alias("total_sales"),
            known("quantity").alias("quantities"), F.coalesce(F.col("quantity") * sign, F.lit(0)).alias("total_quantity"),
        )

    def apply(batch: DataFrame, batch_id: int) -> None:
        new = latest_per_key(batch.select(*ORDER_COLUMNS), ["order_id"], ORDER_TIEBREAK)
        log, old = latest.before(batch_id), None
        if log is not None:
            stored = log.select(*ORDER_COLUMNS).join(new.select("order_id"), "order_id", "left_semi")
            old = latest_per_key(stored, ["order_id"], ORDER_TIEBREAK)
        latest.write(batch_id, merge_latest(old, new, ["order_id"], ORDER_TIEBREAK))
        changes = signed(latest.before().where(F.col("batch") == batch_id), 1)
        if old is not None:
            changes = changes.union(signed(old, -1))
        before = totals.last_before(batch_id)
        if before is not None:
            changes = changes.union(before.select(*changes.columns))
        summed = changes.groupBy(*group).agg(*[F.sum(c).cast("decimal(38,2)" if c == "total_sales" else "bigint").alias(c) for c in sums])
        totals.write(batch_id, summed.where("orders > 0"))

    _run(stream, config.checkpoint("daily_product_sales"), apply)
    return totals.last_before().select(
        *group, "orders",
        F.when(F.col("amounts") > 0, F.col("total_sales").cast("double")).alias("total_sales"),
        F.when(F.col("quantities") > 0, F.col("total_quantity")).alias("total_quantity"),
    )


def fact_order_stream(stream: DataFrame, config: LakeConfig, dim_customers: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Upsert the order fact per batch against dimensions built beforehand."""
    table = fact_table(stream.sparkSession, config)

    def apply(batch: DataFrame, _batch_id: int) -> None:
        rows = fact_rows(clean_orders(batch), dim_customers, dim_products)
        table.upsert(rows, ["order_id"], lambda stored, new: merge_latest(stored, new, ["order_id"], ORDER_TIEBREAK), unique=True)

    _run(stream, config.checkpoint("fact_orders"), apply)
    return table.read().select(*FACT_COLUMNS)


def customer_dimension_stream(stream: DataFrame, config: LakeConfig) -> DataFrame:
    """Type 1 customer dimension from the change stream; an older version never wins.

    New customers get keys above the stored maximum in customer_id order of
    their batch; a key, once issued, never changes.
    """
    table = VersionedTable(stream.sparkSession, config.gold("dim_customers_stream"))
    cols = ["customer_id", "email", "region_id", "change_seq"]

    def apply(batch: DataFrame, _batch_id: int) -> None:
        newest = latest_per_key(batch.select(*cols), ["customer_id"], ["change_seq"])
        newest = newest.withColumn("domains", email_domain("email"))
        stored = table.read()
        if stored is None:
            table.commit(assign_keys(newest, ["customer_id"], CUSTOMER_KEY).select(CUSTOMER_KEY, *newest.columns))
            return
        old = stored.select("customer_id", F.col(CUSTOMER_KEY).alias("__key"), F.col("change_seq").alias("__seq"))
        joined = newest.join(old, "customer_id", "left")
        newer = joined.filter(F.col("__key").isNotNull() & (F.col("change_seq") > F.col("__seq"))).select(
            F.col("__key").alias(CUSTOMER_KEY), *newest.columns
        )
        fresh = assign_keys_above(
            joined.filter(F.col("__key").isNull()).select(*newest.columns), ["customer_id"], CUSTOMER_KEY,
            stored, CUSTOMER_KEY,
        ).select(CUSTOMER_KEY, *newest.columns)
        table.commit(merge_upsert(stored, newer.unionByName(fresh), ["customer_id"], check=False))

    _run(stream, config.checkpoint("dim_customers_stream"), apply)
    return table.read()


# ------------------------------------------------------------ product quality gate and history


def quality_gate_stream(stream: DataFrame, config: LakeConfig, rules: dict[str, str] = PRODUCT_RULES) -> str:
    """Stage rows passing every rule; record failures per rule for each batch.

    Passing rows go to ``staging/batch=<id>`` and counts to ``metrics/batch=<id>``,
    both overwritten if a batch is replayed.  Returns the staging folder, which
    later steps read as a stream.
    """
    spark = stream.sparkSession
    staging = config.silver("products_staging")
    metrics = config.silver("products_quality_metrics")

    def apply(batch: DataFrame, batch_id: int) -> None:
        seen = Observation(f"quality_{batch_id}")
        expect_all_or_drop(batch, rules, seen).write.mode("overwrite").parquet(f"{staging}/batch={batch_id:08d}")
        counts = seen.get
        rows = [(batch_id, name, int(counts.get(name, 0))) for name in [*rules, KEPT]]
        spark.createDataFrame(rows, "batch_id long, rule string, failed_rows long").coalesce(1).write.mode(
            "overwrite"
        ).parquet(f"{metrics}/batch={batch_id:08d}")

    _run(stream, config.checkpoint("products_quality_gate"), apply)
    return staging


def stage_appended_products(spark: SparkSession, table: str, config: LakeConfig) -> tuple[int, int, int]:
    """Append the valid rows that a named table gained since the last run to a staging table.

    Returns the rows read, the rows staged, and the rows in staging.
    """
    path = config.silver("appended_products")
    valid = passes_rules(PRODUCT_RULES)
    stream = spark.readStream.table(table).observe("appended", F.count(F.lit(1)).alias("read"), F.count_if(valid).alias("staged"))
    query = _append_sink(stream.where(valid), path, config.checkpoint("appended_products"))
    seen = [p.observedMetrics["appended"] for p in query.recentProgress if "appended" in p.observedMetrics]
    return sum(s["read"] for s in seen), sum(s["staged"] for s in seen), spark.read.parquet(path).count()


def read_staged(spark: SparkSession, staging: str, streaming: bool, schema=None) -> DataFrame:
    reader = spark.readStream.schema(schema) if streaming else spark.read
    return reader.option("recursiveFileLookup", "true").parquet(staging)


def apply_product_changes(changes: VersionedTable, dimension: VersionedTable, batch: DataFrame, batch_id: int) -> None:
    """Add one batch of product rows to the change log and rebuild the touched products.

    The raw change log is kept (one folder per batch id), so a late row that
    falls between two collapsed versions brings the later one back, and one that
    contradicts a loaded version withdraws it.  The contradicting rows of each
    batch's products are stored beside the log, in a folder named as it is with ``_quarantine`` added.
    """
    spark = batch.sparkSession
    folder = f"{changes.path}/batch={batch_id:08d}"
    batch.write.mode("overwrite").parquet(folder)
    log = spark.read.option("recursiveFileLookup", "true").parquet(changes.path)
    touched = spark.read.parquet(folder).select("product_id").filter(F.col("product_id").isNotNull()).distinct()
    rows = log.join(touched, "product_id", "left_semi")
    valid = rows.where(passes_rules(PRODUCT_RULES))
    conflicts = conflicting_versions(valid, ["product_id"], "change_seq", PRODUCT_TRACKED)
    conflicts.write.mode("overwrite").parquet(f"{changes.path}_quarantine/batch={batch_id:08d}")
    dimension.commit(touched_history(dimension.read(), product_history(clean_products(rows)), touched, ["product_id"]))


def product_dimension_stream(stream: DataFrame, config: LakeConfig) -> DataFrame:
    """Raw products -> quality gate -> staged table -> type 2 dimension, batch by batch."""
    spark = stream.sparkSession
    raw_schema = stream.schema
    staging = quality_gate_stream(stream, config)
    ensure_schema(spark, config.gold_schema)
    changes = VersionedTable(spark, config.silver("products_change_log"))
    dimension = VersionedTable(spark, config.gold("dim_products"), config.gold_table("dim_products"))
    staged = read_staged(spark, staging, streaming=True, schema=raw_schema)
    _run(staged, config.checkpoint("dim_products"), lambda b, i: apply_product_changes(changes, dimension, b, i))
    return dimension.read()


def quality_metrics(spark: SparkSession, config: LakeConfig) -> DataFrame:
    return read_staged(spark, config.silver("products_quality_metrics"), streaming=False)
