"""Tables that later rows correct: daily sales, versioned facts, erased customers, rewritten files."""

from __future__ import annotations

import dataclasses
import datetime as dt
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from strata.config import LakeConfig
from strata.plans import withdrawals
from strata.plans.closes import close_books
from strata.plans.dimensions import apply_customer_load, customer_dimension_table, customer_load
from strata.plans.erasure import CustomerTables, erasure_requests
from strata.plans.placeholders import load_with_placeholders
from strata.plans.silver import clean_customers, clean_orders
from strata.plans.withdrawals import OrderTables
from strata.session import work_root
from strata.sources import tables
from strata.sources.lake import  ensure_schema
from strata.streaming import jobs
from strata.streaming.ingest import compact_raw, ingest_dataset
from strata.streaming.sources import stream_parquet


@pytest.fixture
def lake(spark):
    run = uuid.uuid4().hex[:10]
    return LakeConfig(root=f"{work_root(spark)}/test-lakes/{run}", bronze_schema=f"b{run}", silver_schema=f"s{run}", gold_schema=f"g{run}")


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_daily_sales_drop_empty_groups_and_survive_replays(spark, lake):
    """Made-up order records: the second moves the order to another product, the third repeats it."""
    schema = "order_id long, customer_id long, product_id long, order_date string, total_amount double, quantity long, channel string, source_file string, landed_at timestamp"
    at = lambda day: dt.datetime(2024, 1, day, tzinfo=dt.timezone.utc)
    for i, row in enumerate([(1, 1, 7, "2024-01-01", 5.0, 2, "web", "a", at(2)), (1, 1, 8, "2024-01-01", None, 3, "web", "b", at(3)), (1, 1, 8, "2024-01-01", None, 3, "web", "b", at(3))]):
        spark.createDataFrame([row], schema).coalesce(1).write.parquet(f"{lake.landing('orders')}/{i}")
        stream = stream_parquet(spark, lake.landing("orders"), spark.createDataFrame([], schema).schema, recursive=True)
        got = jobs.daily_product_sales_stream(stream, lake)
        assert _rows(got) == [(dt.date(2024, 1, 1), 7, 1, 5.0, 2) if i == 0 else (dt.date(2024, 1, 1), 8, 1, None, 3)]


def test_compacting_leaves_readers_ingest_and_streams_alone(spark, small_dir, lake):
    raw = tables.read_table(spark, small_dir, tables.ORDERS)
    follow = lambda: jobs.late_order_alerts(stream_parquet(spark, lake.bronze("orders"), spark.read.parquet(lake.bronze("orders")).schema), lake, days=-100_000)
    dated = raw.where(F.col("order_date").rlike(r"^\d{4}-\d\d-\d\d$") & (F.col("order_date") != "2023-02-30")).count()
    for part in range(2):
        raw.where(F.pmod(F.xxhash64("order_id"), F.lit(2)) == part).repartition(6).write.parquet(f"{lake.landing('orders')}/{part}")
        ingest_dataset(spark, lake, "orders")
        follow()
        table = compact_raw(spark, lake, "orders")
        assert len(table.inputFiles()) == part + 1 < len(spark.read.parquet(lake.bronze("orders")).inputFiles())
    assert _rows(table.select(*raw.columns)) == _rows(raw)
    assert dated <= follow().count() <= raw.count()
    assert len(compact_raw(spark, lake, "orders").inputFiles()) == 2


def test_no_file_holds_erased_values(spark, small_dir, lake):
    customers, removals = (tables.read_table(spark, small_dir, t) for t in (tables.CUSTOMERS, tables.REMOVALS))
    requests, none = erasure_requests(removals), erasure_requests(removals.limit(0))
    stored, when = CustomerTables(spark, lake), dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    late = F.pmod(F.xxhash64("customer_id", "change_seq"), F.lit(3)) == 0
    stored.load(customers.where(~late), none, when)
    keys = _rows(stored.dimension.read().select("DimCustomerKey", "customer_id", "start_date"))
    stored.apply_requests(requests)
    assert _rows(stored.dimension.read().select("DimCustomerKey", "customer_id", "start_date")) == keys
    stored.load(customers.where(late), requests, when)
    stored.apply_requests(requests)
    covered = customers.join(requests, "customer_id").where("change_seq <= erased_to AND email IS NOT NULL").select("customer_id", "change_seq", F.col("email").alias("was"))
    assert covered.count() > 0
    for table, version in ((stored.raw, "change_seq"), (stored.silver, "change_seq"), (stored.dimension, "change_seq"), (stored.history, "valid_from")):
        for number in range(1, table.current_version() + 1):
            rows = spark.read.parquet(table.data_path(number)).select("customer_id", F.col(version).alias("change_seq"), "email")
            assert rows.join(covered, ["customer_id", "change_seq"]).where("email IS NOT NULL").count() == 0
    versions = [t.current_version() for t in (stored.raw, stored.silver, stored.dimension, stored.history)]
    stored.apply_requests(requests)
    assert [t.current_version() for t in (stored.raw, stored.silver, stored.dimension, stored.history)] == versions


def test_a_small_customer_load_leaves_most_buckets_alone(spark, small_dir, lake):
    silver = clean_customers(tables.read_table(spark, small_dir, tables.CUSTOMERS))
    table, when = customer_dimension_table(spark, lake), dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    before = apply_customer_load(table, customer_load(silver, None, None), when)
    files, keys = set(before.inputFiles()), _rows(before.select("customer_id", "DimCustomerKey", "start_date"))
    ten = customer_load(silver, None, None).orderBy("customer_id").limit(10)
    after = apply_customer_load(table, ten, when + dt.timedelta(days=1))
    assert len(files - set(after.inputFiles())) <= 10 < len(files)
    assert _rows(after.select("customer_id", "DimCustomerKey", "start_date")) == keys
    assert after.where(F.col("update_date") > F.lit(when)).count() == 10


def test_withdrawn_files_stay_out_and_stopped_withdrawals_finish(spark, odd_dir, lake, monkeypatch):
    orders = tables.read_table(spark, odd_dir, tables.ORDERS)
    customers = spark.createDataFrame([(1, 999999001)], "DimCustomerKey long, customer_id long")
    products = orders.select("product_id").dropna().distinct().withColumn("is_current", F.lit(True))
    faulty = F.pmod(F.xxhash64("source_file"), F.lit(3)) == 0
    clean = OrderTables(spark, dataclasses.replace(lake, root=f"{lake.root}/clean", bronze_schema=f"c{lake.bronze_schema}"), customers, products)
    clean.load(orders.where(~faulty))
    want = _rows(clean.fact.read())

    stored = OrderTables(spark, lake, customers, products)
    stored.load(orders)
    assert _rows(stored.fact.read()) != want
    # The first withdrawal stops after the raw and silver orders were rewritten.
    with monkeypatch.context() as stopped:
        stopped.setattr(withdrawals, "fact_rows", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            stored.withdraw(orders.where(faulty))
    stored.withdraw(orders.where(faulty))
    assert _rows(stored.fact.read()) == want
    assert _rows(stored.raw.read()) == _rows(orders.where(~faulty))
    assert stored.silver.read().where(faulty).count() == 0

    versions = [t.current_version() for t in (stored.raw, stored.silver, stored.fact, stored.withdrawn)]
    stored.withdraw(orders.where(faulty))
    stored.load(orders.where(faulty))
    assert [t.current_version() for t in (stored.raw, stored.silver, stored.fact, stored.withdrawn)] == versions


def test_a_close_is_never_written_again(spark, lake):
    ensure_schema(spark, lake.gold_schema)
    changes = spark.createDataFrame([(dt.date(2024, 1, 1), dt.date(2024, 1, 1), 2, Decimal("5.10"))], "booked_quarter date, sales_quarter date, orders long, sales decimal(38,2)")
    close_books(lake, changes, dt.date(2024, 1, 1))
    with pytest.raises(FileExistsError):
        close_books(lake, changes.withColumn("orders", F.lit(9)), dt.date(2024, 1, 1))
    assert _rows(spark.table(lake.gold_table("sales_close_2024_q1"))) == [(dt.date(2024, 1, 1), 2, Decimal("5.10"))]


def test_placeholders_are_filled_under_their_key(spark, small_dir, lake):
    silver = customer_load(clean_customers(tables.read_table(spark, small_dir, tables.CUSTOMERS)), None, None)
    table, when = customer_dimension_table(spark, lake), dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    ids = silver.select("customer_id").union(spark.createDataFrame([(-1,), (None,)], "customer_id long"))
    first = load_with_placeholders(table, silver.limit(0), ids, when)
    keys = _rows(first.select("customer_id", "DimCustomerKey", "start_date"))
    assert len(keys) == silver.count() + 1 and first.where("NOT is_placeholder").count() == 0
    for _ in range(2):
        filled = load_with_placeholders(table, silver, ids, when + dt.timedelta(days=90))
        assert _rows(filled.select("customer_id", "DimCustomerKey", "start_date")) == keys
        assert [r[0] for r in filled.where("is_placeholder").select("customer_id").collect()] == [-1]
