"""Incremental ingest and streaming jobs: reruns, restarts and batch boundaries."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from strata.config import LakeConfig
from strata.operators.latest import latest_per_key
from strata.plans.common import ORDER_TIEBREAK
from strata.plans.pipeline import reconcile, run_medallion
from strata.plans.silver import clean_products
from strata.session import work_root
from strata.sources import tables
from strata.streaming import jobs
from strata.streaming.ingest import ingest_dataset
from strata.streaming.sources import stream_parquet, stream_table


@pytest.fixture
def lake(spark):
    return LakeConfig(root=f"{work_root(spark)}/test-lakes/{uuid.uuid4().hex[:10]}")


def _rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def _land(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{folder}/{uuid.uuid4().hex[:8]}")


def test_ingest_reruns_add_nothing_and_new_files_are_picked_up(spark, lake):
    # Made-up landing files of a few rows each.
    schema = "order_id long, total_amount double"
    _land(spark, [(1, 1.0), (2, 2.0), (3, 3.0)], schema, lake.landing("orders"))
    first = ingest_dataset(spark, lake, "orders")
    again = ingest_dataset(spark, lake, "orders")
    _land(spark, [(4, 4.0), (5, 5.0)], schema, lake.landing("orders"))
    third = ingest_dataset(spark, lake, "orders")
    assert (first.rows_added, first.raw_rows) == (3, 3)
    assert (again.rows_added, again.raw_rows) == (0, 3)
    assert (third.rows_added, third.raw_rows) == (2, 5)


def test_ingest_rescues_new_columns_after_schema_is_fixed(spark, lake):
    _land(spark, [(1, 1.5)], "order_id long, price double", lake.landing("products"))
    ingest_dataset(spark, lake, "products")
    _land(spark, [(2, 2.0, "red")], "order_id long, price double, colour string", lake.landing("products"))
    ingest_dataset(spark, lake, "products")
    got = _rows(spark.read.table(lake.bronze_table("products")), "order_id", "price", "_rescued_data")
    assert got == [(1, 1.5, None), (2, 2.0, '{"colour":"red"}')]


def _stage_by_landing(spark, df, folder, parts):
    """Split a small table into ``parts`` landing files by landing time, oldest first."""
    ranked = df.withColumn("__part", F.ntile(parts).over(Window.orderBy("landed_at", "source_file")))
    for i in range(1, parts + 1):
        ranked.filter(F.col("__part") == i).drop("__part").coalesce(1).write.parquet(f"{folder}/part-{i:03d}")


def test_current_orders_do_not_depend_on_batches(spark, odd_dir, lake):
    raw = tables.read_table(spark, odd_dir, tables.ORDERS)
    folder = lake.landing("orders")
    _stage_by_landing(spark, raw, folder, 4)
    stream = stream_parquet(spark, folder, raw.schema, max_files_per_trigger=1, recursive=True)
    got = jobs.current_order_stream(stream, lake)
    want = latest_per_key(raw, ["order_id"], ORDER_TIEBREAK)
    assert _rows(got, *raw.columns) == _rows(want, *raw.columns)


def test_running_counts_resume_after_restart(spark, odd_dir, lake):
    raw = tables.read_table(spark, odd_dir, tables.CUSTOMERS)
    folder = lake.landing("customers")
    _stage_by_landing(spark, raw, folder, 3)
    jobs.running_customers_per_domain(
        stream_parquet(spark, folder, raw.schema, max_files_per_trigger=1, recursive=True), lake
    )
    _stage_by_landing(spark, raw, f"{folder}/again", 1)
    again = jobs.running_customers_per_domain(stream_parquet(spark, folder, raw.schema, recursive=True), lake)
    twice = raw.unionByName(raw)
    want = twice.groupBy(F.get(F.split("email", "@"), 1).alias("domains")).agg(
        F.count("customer_id").alias("count_domains")
    )
    assert _rows(again, "domains", "count_domains") == _rows(want, "domains", "count_domains")


def test_streamed_customer_keys_never_change(spark, odd_dir, lake):
    raw = tables.read_table(spark, odd_dir, tables.CUSTOMERS)
    folder = lake.landing("customers")
    _stage_by_landing(spark, raw, folder, 3)
    stream = stream_parquet(spark, folder, raw.schema, max_files_per_trigger=1, recursive=True)
    dim = jobs.customer_dimension_stream(stream, lake)
    keys = [r["DimCustomerKey"] for r in dim.collect()]
    assert len(keys) == len(set(keys)) and min(keys) >= 1
    newest = raw.groupBy("customer_id").agg(F.max("change_seq").alias("change_seq"))
    assert _rows(dim, "customer_id", "change_seq") == _rows(newest, "customer_id", "change_seq")
    history = spark.read.parquet(f"{lake.gold('dim_customers_stream')}/version-00000001")
    first_keys = dict(_rows(history, "customer_id", "DimCustomerKey"))
    final_keys = dict(_rows(dim, "customer_id", "DimCustomerKey"))
    assert all(final_keys[c] == k for c, k in first_keys.items())


def test_pipeline_rerun_changes_no_table(spark, small_dir, lake):
    for table in (tables.ORDERS, tables.CUSTOMERS, tables.PRODUCTS, tables.REGIONS):
        tables.read_table(spark, small_dir, table).write.parquet(f"{lake.landing(tables.DATASET_OF[table])}/all")
    first = run_medallion(spark, lake)
    snapshot = _rows(first, *first.columns)
    counts = _rows(reconcile(spark, lake), "dataset", "raw_rows", "silver_rows", "gold_rows")
    second = run_medallion(spark, lake)
    assert _rows(second, *second.columns) == snapshot
    assert _rows(reconcile(spark, lake), "dataset", "raw_rows", "silver_rows", "gold_rows") == counts
    dim = spark.read.table(lake.gold_table("dim_customers"))
    assert dim.filter(F.col("update_date") == F.lit(dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc))).count() > 0


def _write_text(folder, name, text):
    import os

    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w", encoding="utf-8") as fh:
        fh.write(text)


def test_incremental_pipeline_matches_full_run(spark, small_dir, lake):
    cutoff = F.lit(dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)).cast("timestamp")

    def land(config, wave):
        for table in (tables.ORDERS, tables.CUSTOMERS, tables.PRODUCTS, tables.REGIONS):
            df = tables.read_table(spark, small_dir, table)
            if table != tables.REGIONS:
                df = df.filter(F.col("landed_at") < cutoff) if wave == 1 else df.filter(F.col("landed_at") >= cutoff)
            elif wave == 2:
                continue
            df.write.parquet(f"{config.landing(tables.DATASET_OF[table])}/wave{wave}")

    land(lake, 1)
    run_medallion(spark, lake, incremental=True)
    land(lake, 2)
    incremental = run_medallion(spark, lake, incremental=True)
    unchanged = run_medallion(spark, lake, incremental=True)

    full_lake = LakeConfig(root=f"{lake.root}-full")
    land(full_lake, 1)
    land(full_lake, 2)
    full = run_medallion(spark, full_lake)

    cols = full.columns
    assert _rows(incremental, *cols) == _rows(full, *cols)
    assert _rows(unchanged, *cols) == _rows(full, *cols)
    dim_inc = spark.read.table(lake.gold_table("dim_customers"))
    assert dim_inc.count() == tables.read_table(spark, small_dir, tables.CUSTOMERS).select("customer_id").distinct().count()


def test_full_and_incremental_runs_can_follow_each_other(spark, small_dir, lake):
    def land(wave):
        for table, dataset in tables.DATASET_OF.items():
            rows = tables.read_table(spark, small_dir, table)
            key = rows.columns[0]
            rows.where(F.pmod(F.xxhash64(key), F.lit(2)) == wave).write.parquet(f"{lake.landing(dataset)}/wave{wave}")

    land(0)
    run_medallion(spark, lake, incremental=True)
    run_medallion(spark, lake)
    land(1)
    mixed = run_medallion(spark, lake, incremental=True)
    want = _rows(mixed, *mixed.columns)
    assert len(want) == tables.read_table(spark, small_dir, tables.ORDERS).select("order_id").distinct().count()
    assert _rows(run_medallion(spark, lake), *mixed.columns) == want


def test_tied_fact_records_do_not_depend_on_batches(spark, lake):
    # Made-up records that differ in their customer alone; the higher customer has the lower key.
    order = "order_id long, customer_id long, product_id long, order_date string, total_amount double, quantity long, channel string, source_file string, landed_at timestamp"
    landed = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
    for customer in (2, 1):
        _land(spark, [(7, customer, None, "2024-04-30", 1.0, 1, "web", "f", landed)], order, lake.landing("orders"))
    customers = spark.createDataFrame([(1, 5), (2, 1)], "customer_id long, DimCustomerKey long")
    products = spark.createDataFrame([], "product_id long, is_current boolean")
    raw = spark.read.option("recursiveFileLookup", "true").parquet(lake.landing("orders"))
    for files in (1, 10):
        config = LakeConfig(root=f"{lake.root}/by-{files}")
        stream = stream_parquet(spark, lake.landing("orders"), raw.schema, max_files_per_trigger=files, recursive=True)
        assert _rows(jobs.fact_order_stream(stream, config, customers, products), "order_id", "DimCustomerKey") == [(7, 1)]


def test_files_with_other_types_do_not_block_an_ingest(spark, lake):
    from strata.streaming.ingest import ingest_changing_files

    schema = "id long, amount double"
    # Made-up deliveries: a number, then text in its place, in folders of different depth.
    _land(spark, [(1, 1.5)], "id long, amount double", lake.landing("orders"))
    _land(spark, [(2, "many")], "id long, amount string", f"{lake.landing('orders')}/2024/05")
    want = [(1, 1.5, None), (2, None, '{"amount":"many"}')]
    for _ in range(2):
        assert _rows(ingest_changing_files(spark, lake, "orders", schema), "id", "amount", "_rescued_data") == want
    _land(spark, [(3, 4)], "id long, amount long", lake.landing("orders"))
    assert _rows(ingest_changing_files(spark, lake, "orders", schema), "id", "amount", "_rescued_data") == [*want, (3, 4.0, None)]


def test_files_of_one_layout_are_asked_for_their_schema_once(spark, lake, monkeypatch):
    from pyspark.sql import DataFrameReader
    from strata.streaming.ingest import ingest_changing_files

    # Made-up deliveries: twelve files of two layouts.
    for kind in ("double", "string"):
        rows = spark.range(600).select("id", F.col("id").cast(kind).alias("amount"))
        rows.repartition(6).write.mode("append").parquet(lake.landing("orders"))
    opened, parquet = [], DataFrameReader.parquet
    monkeypatch.setattr(DataFrameReader, "parquet", lambda self, *paths, **options: opened.append(paths) or parquet(self, *paths, **options))
    found = ingest_changing_files(spark, lake, "orders", "id long, amount double")
    assert found.where("amount = id").count() == found.where("_rescued_data IS NOT NULL").count() == 600
    assert len(opened) == 4


def test_first_batch_of_the_fact_is_stored_without_a_merge(spark, lake, small_dir, monkeypatch):
    merges, merge = [], jobs.merge_latest
    monkeypatch.setattr(jobs, "merge_latest", lambda *args: merges.append(args) or merge(*args))
    customers = spark.createDataFrame([(1, 5)], "customer_id long, DimCustomerKey long")
    products = spark.createDataFrame([], "product_id long, is_current boolean")
    orders = tables.read_table(spark, small_dir, tables.ORDERS)
    fact = jobs.fact_order_stream(stream_table(spark, small_dir, tables.ORDERS), lake, customers, products)
    assert fact.count() == fact.select("order_id").distinct().count() == orders.select("order_id").distinct().count()
    assert not merges
