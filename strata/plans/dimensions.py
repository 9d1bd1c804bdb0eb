"""Customer dimension jobs: type 1 loads with surrogate keys, load diffs, history.

A load takes the silver customer rows landed in a window of time, keeps the
newest version of each customer and applies it to the stored dimension with
the type 1 rule (``strata.operators.scd``).  The dimension is stored in hash
buckets of ``customer_id``: a load rewrites only the buckets of its customers
and commits them together, so a failed load never leaves a half-written
dimension behind.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from strata.config import FIRST_LOAD_CUTOFF, LakeConfig, utc
from strata.functions import utc_date
from strata.operators.merge import merge_upsert
from strata.operators.scd import scd_type2, type1_rows
from strata.plans.common import CUSTOMER_TRACKED, latest_customers
from strata.plans.silver import clean_customers
from strata.sources import tables
from strata.sources.lake import PartitionedTable, ensure_schema

CUSTOMER_KEY = "DimCustomerKey"
DIM_CUSTOMERS = "dim_customers"
CUSTOMER_BUCKETS = 32


def customer_dimension_table(spark: SparkSession, config: LakeConfig, register: bool = True) -> PartitionedTable:
    """The customer dimension; ``register=False`` defers catalog registration (replays)."""
    ensure_schema(spark, config.gold_schema)
    bucket = F.pmod(F.xxhash64("customer_id"), F.lit(CUSTOMER_BUCKETS))
    name = config.gold_table(DIM_CUSTOMERS) if register else None
    return PartitionedTable(spark, config.gold(DIM_CUSTOMERS), None, "bucket", bucket, name, by_key=True)


def landed_between(df: DataFrame, since: datetime | None, before: datetime | None) -> DataFrame:
    cond = F.lit(True)
    if since is not None:
        cond = cond & (F.col("landed_at") >= F.lit(since).cast("timestamp"))
    if before is not None:
        cond = cond & (F.col("landed_at") < F.lit(before).cast("timestamp"))
    return df.filter(cond)


def customer_load(silver: DataFrame, since: datetime | None, before: datetime | None) -> DataFrame:
    """One row per customer: the newest version among rows landed in [since, before)."""
    return latest_customers(landed_between(silver, since, before)).select(*silver.columns)


def apply_customer_load(table: PartitionedTable, load: DataFrame, as_of: datetime) -> DataFrame:
    """Upsert one load into the stored dimension (created on the first load)."""
    rows = type1_rows(table.read(), load, "customer_id", CUSTOMER_KEY, as_of)
    table.upsert(rows, ["customer_id"], lambda stored, new: merge_upsert(stored, new, [CUSTOMER_KEY], check=False))
    return table.read()


def applied_loads(spark: SparkSession, ledger: str) -> dict[datetime, int]:
    """Load time -> silver rows it covered, for loads already applied (a handful of rows)."""
    try:
        rows = spark.read.parquet(ledger).collect()
    except AnalysisException:
        return {}
    done: dict[datetime, int] = {}
    for r in rows:
        as_of = r["as_of"].astimezone(timezone.utc)
        done[as_of] = max(done.get(as_of, 0), r["rows"])
    return done


def record_load(spark: SparkSession, ledger: str, as_of: datetime, rows: int) -> None:
    spark.range(1).select(
        F.lit(as_of).cast("timestamp").alias("as_of"), F.lit(rows).cast("bigint").alias("rows")
    ).write.mode("append").parquet(ledger)


def run_customer_loads(spark: SparkSession, silver: DataFrame, config: LakeConfig) -> DataFrame:
    """Apply the configured sequence of loads; returns the dimension after the last.

    A ledger next to the dimension records each applied load and the silver
    rows its window held.  The newest load is applied on every run, so corrected
    values arrive even where the row count stays; on unchanged data it changes
    nothing.  Earlier loads are applied once: replaying them would move
    customers back to older versions.
    """
    table = customer_dimension_table(spark, config)
    ledger = config.gold(f"{DIM_CUSTOMERS}_loads")
    done = applied_loads(spark, ledger)
    since = None
    last = len(config.customer_loads) - 1
    for i, (before, as_of) in enumerate(config.customer_loads):
        window = landed_between(silver, since, before)
        if as_of not in done or i == last:
            apply_customer_load(table, customer_load(silver, since, before), as_of)
            record_load(spark, ledger, as_of, window.count())
        since = before
    return table.read()


def _silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_customers(tables.read_table(spark, data_dir, tables.CUSTOMERS))


def dim_customers_initial(spark: SparkSession, data_dir: str) -> DataFrame:
    """First load: customers landed before the cutoff, keyed from 1 in customer_id order."""
    config = LakeConfig.fresh(spark, "dim_customers_initial")
    table = customer_dimension_table(spark, config)
    load = customer_load(_silver(spark, data_dir), None, FIRST_LOAD_CUTOFF)
    return apply_customer_load(table, load, FIRST_LOAD_CUTOFF)


def newest_customer_keys(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` rows issued by the initial load, by surrogate key."""
    dim = dim_customers_initial(spark, data_dir)
    return dim.orderBy(CUSTOMER_KEY).limit(n).select(CUSTOMER_KEY, "customer_id", "email", "region_id")


def dim_customers_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initial load, then a second load of customers landed from the cutoff on."""
    config = LakeConfig.fresh(spark, "dim_customers_incremental")
    return run_customer_loads(spark, _silver(spark, data_dir), config)


def customer_load_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers of the second load classified against the stored first load."""
    raw = tables.read_table(spark, data_dir, tables.CUSTOMERS)
    cols = ["customer_id", *CUSTOMER_TRACKED]
    stored = latest_customers(landed_between(raw, None, FIRST_LOAD_CUTOFF), CUSTOMER_TRACKED).select(*cols)
    load = latest_customers(landed_between(raw, FIRST_LOAD_CUTOFF, None), CUSTOMER_TRACKED).select(*cols)
    s, l = stored.alias("s"), load.alias("l")
    same = F.lit(True)
    for c in CUSTOMER_TRACKED:
        same = same & F.col(f"s.{c}").eqNullSafe(F.col(f"l.{c}"))
    status = (
        F.when(F.col("s.customer_id").isNull(), "new")
        .when(F.col("l.customer_id").isNull(), "absent")
        .when(same, "unchanged")
        .otherwise("changed")
    )
    joined = s.join(l, F.col("s.customer_id") == F.col("l.customer_id"), "full")
    return joined.groupBy(status.alias("status")).agg(F.count(F.lit(1)).alias("customers"))


def quarter_loads(spark: SparkSession, silver: DataFrame) -> list[tuple[datetime, datetime, datetime]]:
    """(since, before, as_of) per calendar quarter of landed_at that holds rows, oldest first.

    Only the distinct quarters -- a handful of values -- reach the driver.
    """
    starts = (
        silver.select(F.trunc(utc_date("landed_at"), "quarter").alias("start")).distinct().orderBy("start").collect()
    )
    loads = []
    for row in starts:
        start = row["start"]
        month = start.month + 3
        nxt = utc(start.year + (month - 1) // 12, (month - 1) % 12 + 1, 1)
        loads.append((utc(start.year, start.month, 1), nxt, nxt))
    return loads


def customer_loads_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay one type 1 load per landing quarter, oldest first, to rebuild the dimension."""
    config = LakeConfig.fresh(spark, "customer_loads_backfill")
    silver = _silver(spark, data_dir)
    table = customer_dimension_table(spark, config, register=False)
    for since, before, as_of in quarter_loads(spark, silver):
        apply_customer_load(table, customer_load(silver, since, before), as_of)
    table.register(config.gold_table(DIM_CUSTOMERS))
    return spark.read.table(config.gold_table(DIM_CUSTOMERS))


def dim_customers_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type 2 customer dimension: every distinct version with its validity range."""
    raw = tables.read_table(spark, data_dir, tables.CUSTOMERS).select("customer_id", "change_seq", *CUSTOMER_TRACKED)
    return scd_type2(raw, ["customer_id"], "change_seq", CUSTOMER_TRACKED).select(
        "customer_id", *CUSTOMER_TRACKED, "valid_from", "valid_to", "is_current"
    )


# Reference SQL (DuckDB).
_SILVER_LATEST = """
  SELECT customer_id, email, region_id, change_seq, source_file, landed_at,
         CASE WHEN strpos(email, '@') > 0 THEN split_part(email, '@', 2) END AS domains,
         first_name || ' ' || last_name AS full_name
  FROM shop_customers WHERE {where}
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY change_seq DESC) = 1"""

DIM_CUSTOMERS_INITIAL_SQL = f"""
SELECT row_number() OVER (ORDER BY customer_id) AS "DimCustomerKey", *,
       TIMESTAMPTZ '2024-01-01 00:00:00+00' AS start_date, TIMESTAMPTZ '2024-01-01 00:00:00+00' AS update_date
FROM ({_SILVER_LATEST.format(where="landed_at < TIMESTAMPTZ '2024-01-01 00:00:00+00'")})
"""

NEWEST_CUSTOMER_KEYS_SQL = f"""
SELECT "DimCustomerKey", customer_id, email, region_id FROM ({DIM_CUSTOMERS_INITIAL_SQL})
ORDER BY "DimCustomerKey" LIMIT 10
"""

DIM_CUSTOMERS_INCREMENTAL_SQL = f"""
WITH d1 AS ({DIM_CUSTOMERS_INITIAL_SQL}),
l AS ({_SILVER_LATEST.format(where="landed_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00'")}),
known AS (SELECT d1."DimCustomerKey", l.*, d1.start_date, TIMESTAMPTZ '2025-03-01 00:00:00+00' AS update_date
          FROM l JOIN d1 USING (customer_id)),
fresh AS (SELECT (SELECT max("DimCustomerKey") FROM d1) + row_number() OVER (ORDER BY l.customer_id)
                 AS "DimCustomerKey", l.*,
                 TIMESTAMPTZ '2025-03-01 00:00:00+00' AS start_date, TIMESTAMPTZ '2025-03-01 00:00:00+00' AS update_date
          FROM l WHERE customer_id NOT IN (SELECT customer_id FROM d1))
SELECT * FROM d1 WHERE customer_id NOT IN (SELECT customer_id FROM l)
UNION ALL SELECT * FROM known UNION ALL SELECT * FROM fresh
"""

CUSTOMER_LOAD_DIFF_SQL = """
WITH s AS (SELECT * FROM shop_customers WHERE landed_at < TIMESTAMPTZ '2024-01-01 00:00:00+00'
           QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY change_seq DESC) = 1),
l AS (SELECT * FROM shop_customers WHERE landed_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
      QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY change_seq DESC) = 1)
SELECT CASE WHEN s.customer_id IS NULL THEN 'new' WHEN l.customer_id IS NULL THEN 'absent'
            WHEN s.first_name IS NOT DISTINCT FROM l.first_name AND s.last_name IS NOT DISTINCT FROM l.last_name
             AND s.email IS NOT DISTINCT FROM l.email AND s.region_id IS NOT DISTINCT FROM l.region_id
            THEN 'unchanged' ELSE 'changed' END AS status,
       count(*) AS customers
FROM s FULL OUTER JOIN l ON s.customer_id = l.customer_id GROUP BY 1
"""

DIM_CUSTOMERS_HISTORY_SQL = """
WITH v AS (SELECT DISTINCT customer_id, change_seq, first_name, last_name, email, region_id FROM shop_customers),
k AS (SELECT *, lag(struct_pack(first_name, last_name, email, region_id)) OVER w AS prev, row_number() OVER w AS rn
      FROM v WINDOW w AS (PARTITION BY customer_id ORDER BY change_seq)),
kept AS (SELECT * FROM k WHERE rn = 1 OR prev IS DISTINCT FROM struct_pack(first_name, last_name, email, region_id))
SELECT customer_id, first_name, last_name, email, region_id, change_seq AS valid_from,
       lead(change_seq) OVER (PARTITION BY customer_id ORDER BY change_seq) AS valid_to,
       lead(change_seq) OVER (PARTITION BY customer_id ORDER BY change_seq) IS NULL AS is_current
FROM kept
"""

CUSTOMER_LOADS_BACKFILL_SQL = """
WITH s AS (
  SELECT customer_id, email, region_id, change_seq, source_file, landed_at,
         CASE WHEN strpos(email, '@') > 0 THEN split_part(email, '@', 2) END AS domains,
         first_name || ' ' || last_name AS full_name,
         CAST(date_trunc('quarter', timezone('UTC', landed_at)) AS DATE) AS q
  FROM shop_customers),
l AS (SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY customer_id, q ORDER BY change_seq DESC) = 1),
f AS (SELECT customer_id, min(q) AS first_q, max(q) AS last_q FROM l GROUP BY customer_id)
SELECT row_number() OVER (ORDER BY f.first_q, f.customer_id) AS "DimCustomerKey",
       l.customer_id, l.email, l.region_id, l.change_seq, l.source_file, l.landed_at, l.domains, l.full_name,
       timezone('UTC', CAST(f.first_q + INTERVAL 3 MONTH AS TIMESTAMP)) AS start_date,
       timezone('UTC', CAST(f.last_q + INTERVAL 3 MONTH AS TIMESTAMP)) AS update_date
FROM f JOIN l ON l.customer_id = f.customer_id AND l.q = f.last_q
"""
