"""Sales reports over current orders and the latest customer and product versions.

Plans pre-aggregate orders per (customer, year) or (product, year) before they
meet a dimension, so the join sees one row per key and year instead of every
order: a hot account holding a large share of the orders collapses to a few
rows map-side, before any shuffle.  Money is summed as two-decimal numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions import email_domain, lateness_days, month_start, normalized_label, parse_order_time, to_money
from strata.operators.asof import asof_join
from strata.operators.skew import salted_lookup
from strata.plans.common import (
    agreed_product_records,
    CURRENT_ORDERS_CTE,
    DOMAIN_SQL,
    PRODUCT_RULES,
    current_orders,
    current_products,
    latest_customers,
    passes_rules,
    with_order_year,
)
from strata.sources import tables


def _orders(spark: SparkSession, data_dir: str, columns) -> DataFrame:
    raw = tables.read_table(spark, data_dir, tables.ORDERS)
    return with_order_year(current_orders(raw, ["order_date", *columns]))


def _money_sum(c: str, out: str) -> F.Column:
    return F.sum(to_money(c)).alias(out)


def _per_customer_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """(customer_id, years) -> orders, exact sales (decimal), quantity."""
    orders = _orders(spark, data_dir, ["customer_id", "total_amount", "quantity"])
    return orders.groupBy("customer_id", "years").agg(
        F.count(F.lit(1)).alias("orders"),
        _money_sum("total_amount", "sales"),
        F.sum("quantity").alias("quantity"),
    )


def _finish(df: DataFrame, keys, with_quantity: bool) -> DataFrame:
    aggs = [F.sum("orders").cast("bigint").alias("orders"), F.sum("sales").cast("double").alias("total_sales")]
    if with_quantity:
        aggs.append(F.sum("quantity").cast("bigint").alias("total_quantity"))
    return df.groupBy(*keys).agg(*aggs)


def sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, sales and quantity by order year and customer region (NULL when unknown)."""
    per = _per_customer_year(spark, data_dir)
    cust = latest_customers(tables.read_table(spark, data_dir, tables.CUSTOMERS), ["region_id"])
    regions = tables.read_table(spark, data_dir, tables.REGIONS).select("region_id", "region_name")
    named = cust.select("customer_id", "region_id").join(regions, "region_id", "left")
    joined = per.join(named.select("customer_id", "region_name"), "customer_id", "left")
    return _finish(joined, ["years", "region_name"], True)


def _per_year_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    per = _per_customer_year(spark, data_dir)
    cust = latest_customers(tables.read_table(spark, data_dir, tables.CUSTOMERS), ["email"])
    domains = cust.select("customer_id", email_domain("email").alias("domains"))
    return per.join(domains, "customer_id", "left")


def sales_by_year_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and sales by order year and the customer's email domain."""
    return _finish(_per_year_domain(spark, data_dir), ["years", "domains"], False)


def domain_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each domain's share of its year's sales (years with a parsed date only)."""
    per = _per_year_domain(spark, data_dir).filter(F.col("years").isNotNull())
    by = per.groupBy("years", "domains").agg(F.sum("sales").alias("sales"))
    year_total = F.sum("sales").over(Window.partitionBy("years"))
    share = F.when(year_total != 0, F.col("sales").cast("double") / year_total.cast("double"))
    return by.select(
        "years", "domains", F.col("sales").cast("double").alias("total_sales"), share.alias("share")
    )


def sales_by_brand_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, sales and units by product brand (current version) and order year."""
    orders = _orders(spark, data_dir, ["product_id", "total_amount", "quantity"])
    per = orders.groupBy("product_id", "years").agg(
        F.count(F.lit(1)).alias("orders"), _money_sum("total_amount", "sales"), F.sum("quantity").alias("quantity")
    )
    products = current_products(tables.read_table(spark, data_dir, tables.PRODUCTS), ["brand"])
    joined = per.join(products.select("product_id", "brand"), "product_id", "left")
    return _finish(joined, ["years", "brand"], True).select(
        "years", "brand", "orders", "total_sales", "total_quantity"
    )


def monthly_sales_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and sales per order month with the running total of sales."""
    orders = _orders(spark, data_dir, ["total_amount"])
    monthly = (
        orders.withColumn("month", month_start(parse_order_time("order_date")))
        .filter(F.col("month").isNotNull())
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("orders"), _money_sum("total_amount", "sales"))
    )
    # One row per calendar month: a single ordered window over this table is tiny.
    running = F.sum("sales").over(Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0))
    return monthly.select(
        "month", "orders", F.col("sales").cast("double").alias("total_sales"), running.cast("double").alias("running_sales")
    )


def region_growth_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per region and year with the previous year's sales and the growth rate."""
    summary = sales_summary(spark, data_dir).filter(F.col("years").isNotNull())
    cur = summary.select("region_name", "years", "total_sales").alias("c")
    prev = summary.select(
        F.col("region_name").alias("p_region"), (F.col("years") + 1).alias("p_years"),
        F.col("total_sales").alias("prev_sales"),
    )
    joined = cur.join(
        prev, F.col("c.region_name").eqNullSafe(F.col("p_region")) & (F.col("c.years") == F.col("p_years")), "left"
    )
    growth = F.when(F.col("prev_sales") != 0, (F.col("total_sales") - F.col("prev_sales")) / F.col("prev_sales"))
    return joined.select("c.region_name", "c.years", "c.total_sales", "prev_sales", growth.alias("growth"))


def _top_per_year(per: DataFrame, value: str, rank_col: str, k: int) -> DataFrame:
    # rank() <= k lets Catalyst insert a partial group limit before the shuffle,
    # so each task ships at most k rows (plus ties) per year.
    w = Window.partitionBy("years").orderBy(F.desc(value))
    return per.withColumn(rank_col, F.rank().over(w)).filter(F.col(rank_col) <= k)


def top_customers_per_year(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k biggest customers by sales per order year, ties included."""
    orders = _orders(spark, data_dir, ["customer_id", "total_amount"]).filter(
        F.col("customer_id").isNotNull() & F.col("years").isNotNull()
    )
    per = orders.groupBy("years", "customer_id").agg(
        F.coalesce(F.sum(to_money("total_amount")), F.lit(0)).cast("double").alias("total_sales"),
        F.count(F.lit(1)).alias("orders"),
    )
    return _top_per_year(per, "total_sales", "sales_rank", k)


def top_products_per_year(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k products with most units sold per order year, ties included."""
    orders = _orders(spark, data_dir, ["product_id", "quantity"]).filter(
        F.col("product_id").isNotNull() & F.col("years").isNotNull()
    )
    per = orders.groupBy("years", "product_id").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"),
        F.count(F.lit(1)).alias("orders"),
    )
    return _top_per_year(per, "units", "units_rank", k)


def customer_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime orders, sales, first/last order time and active years per customer."""
    orders = _orders(spark, data_dir, ["customer_id", "total_amount"]).filter(F.col("customer_id").isNotNull())
    orders = orders.withColumn("order_time", parse_order_time("order_date"))
    # Two partial aggregates instead of a distinct count: (customer, year) first,
    # so the year count is a plain count of non-NULL years per customer.
    per_year = orders.groupBy("customer_id", "years").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(to_money("total_amount")).alias("sales"),
        F.min("order_time").alias("first_order"),
        F.max("order_time").alias("last_order"),
    )
    return per_year.groupBy("customer_id").agg(
        F.sum("n").alias("orders"),
        F.sum("sales").cast("double").alias("total_sales"),
        F.min("first_order").alias("first_order"),
        F.max("last_order").alias("last_order"),
        F.count("years").alias("active_years"),
    )


def repeat_buyers_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers, buyers with two or more orders, and their share, per order year."""
    orders = _orders(spark, data_dir, ["customer_id"]).filter(
        F.col("customer_id").isNotNull() & F.col("years").isNotNull()
    )
    per = orders.groupBy("years", "customer_id").agg(F.count(F.lit(1)).alias("n"))
    out = per.groupBy("years").agg(
        F.count(F.lit(1)).alias("buyers"), F.count_if(F.col("n") >= 2).alias("repeat_buyers")
    )
    return out.select(
        "years", "buyers", F.col("repeat_buyers").cast("bigint").alias("repeat_buyers"),
        (F.col("repeat_buyers") / F.col("buyers")).alias("repeat_share"),
    )


def channel_mix_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per normalised channel and order month, with the channel's share of the month."""
    orders = _orders(spark, data_dir, ["channel"])
    per = (
        orders.withColumn("month", month_start(parse_order_time("order_date")))
        .filter(F.col("month").isNotNull())
        .groupBy("month", normalized_label("channel").alias("channel"))
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    month_total = F.sum("orders").over(Window.partitionBy("month"))
    return per.select("month", "channel", "orders", (F.col("orders") / month_total).alias("share"))


def order_amount_percentiles_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median and 90th percentile (smallest amount covering X% of the year) per year.

    Works on the distinct amounts of each year with their counts, so the
    window runs over distinct values, not rows; integer arithmetic decides
    "at least X%" exactly.
    """
    orders = _orders(spark, data_dir, ["total_amount"]).filter(
        F.col("years").isNotNull() & F.col("total_amount").isNotNull()
    )
    counts = orders.groupBy("years", "total_amount").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("years")
    cum = counts.select(
        "years", "total_amount", "n",
        F.sum("n").over(w.orderBy("total_amount").rowsBetween(Window.unboundedPreceding, 0)).alias("cum"),
        F.sum("n").over(w).alias("total"),
    )

    def first_at(pct: int) -> F.Column:
        return F.min(F.when(F.col("cum") * 100 >= F.col("total") * pct, F.col("total_amount")))

    return cum.groupBy("years").agg(
        F.sum("n").alias("orders"),
        first_at(50).alias("p50"),
        first_at(90).alias("p90"),
        F.max("total_amount").alias("max_amount"),
    )


def customer_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year: orders, distinct customers and the single largest customer's share."""
    orders = _orders(spark, data_dir, ["customer_id"]).filter(
        F.col("customer_id").isNotNull() & F.col("years").isNotNull()
    )
    per = orders.groupBy("years", "customer_id").agg(F.count(F.lit(1)).alias("n"))
    # Most orders wins; ties go to the smallest id (largest negated id).
    top = F.max(F.struct(F.col("n"), (-F.col("customer_id")).alias("neg_id")))
    out = per.groupBy("years").agg(
        F.sum("n").alias("orders"), F.count(F.lit(1)).alias("customers"), top.alias("top")
    )
    return out.select(
        "years", F.col("orders").cast("bigint").alias("orders"), "customers",
        (-F.col("top.neg_id")).alias("top_customer_id"), F.col("top.n").alias("top_orders"),
        (F.col("top.n") / F.col("orders")).alias("top_share"),
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers active in each month after their first-order month, per cohort."""
    orders = _orders(spark, data_dir, ["customer_id"]).filter(F.col("customer_id").isNotNull())
    months = (
        orders.select("customer_id", month_start(parse_order_time("order_date")).alias("month"))
        .filter(F.col("month").isNotNull())
        .distinct()
    )
    cohorts = months.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    active = months.join(cohorts, "customer_id")
    months_after = (
        (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    ).cast("int")
    # ``months`` is distinct per (customer, month), so a row count is a distinct count.
    counts = active.groupBy("cohort", months_after.alias("months_after")).agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    return counts.join(sizes, "cohort").select("cohort", "months_after", "active_customers", "cohort_size")


def orphan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current orders whose customer or product is NULL or unknown to the source tables."""
    orders = current_orders(tables.read_table(spark, data_dir, tables.ORDERS), ["customer_id", "product_id"])
    known_c = tables.read_table(spark, data_dir, tables.CUSTOMERS).select("customer_id").distinct()
    known_p = (
        tables.read_table(spark, data_dir, tables.PRODUCTS).select("product_id")
        .filter(F.col("product_id").isNotNull()).distinct()
    )
    with_customer = salted_lookup(orders, known_c.withColumn("c_ok", F.lit(True)), "customer_id", "order_id")
    flagged = salted_lookup(with_customer, known_p.withColumn("p_ok", F.lit(True)), "product_id", "order_id", detect_from=orders)

    def status(key: str, ok: str) -> F.Column:
        return F.when(F.col(key).isNull(), "null").when(F.col(ok).isNull(), "unknown").otherwise("ok")

    out = flagged.select(
        "order_id", "customer_id", "product_id",
        status("customer_id", "c_ok").alias("customer_status"),
        status("product_id", "p_ok").alias("product_status"),
    )
    return out.filter((F.col("customer_status") != "ok") | (F.col("product_status") != "ok"))


# Reference SQL (DuckDB).
_WITH = f"WITH {CURRENT_ORDERS_CTE.strip()}"
_MONEY = "CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE)"

SALES_SUMMARY_SQL = f"""{_WITH}
SELECT o.years, r.region_name, count(*) AS orders, {_MONEY.replace('total_amount', 'o.total_amount')} AS total_sales,
       CAST(sum(o.quantity) AS BIGINT) AS total_quantity
FROM orders_y o LEFT JOIN latest_cust c ON o.customer_id = c.customer_id
     LEFT JOIN shop_regions r ON c.region_id = r.region_id
GROUP BY ALL
"""

SALES_BY_YEAR_DOMAIN_SQL = f"""{_WITH}
SELECT o.years, {DOMAIN_SQL.replace('email', 'c.email')} AS domains, count(*) AS orders,
       {_MONEY.replace('total_amount', 'o.total_amount')} AS total_sales
FROM orders_y o LEFT JOIN latest_cust c ON o.customer_id = c.customer_id
GROUP BY ALL
"""

DOMAIN_SHARE_BY_YEAR_SQL = f"""{_WITH},
s AS (SELECT o.years, {DOMAIN_SQL.replace('email', 'c.email')} AS domains,
             sum(CAST(o.total_amount AS DECIMAL(18,2))) AS sales
      FROM orders_y o LEFT JOIN latest_cust c ON o.customer_id = c.customer_id
      WHERE o.years IS NOT NULL GROUP BY ALL)
SELECT years, domains, CAST(sales AS DOUBLE) AS total_sales,
       CAST(CASE WHEN sum(sales) OVER (PARTITION BY years) <> 0
            THEN sales / sum(sales) OVER (PARTITION BY years) END AS DOUBLE) AS share
FROM s
"""

SALES_BY_BRAND_YEAR_SQL = f"""{_WITH},
agreed AS (SELECT * FROM (SELECT DISTINCT product_id, change_seq, product_name, brand, price FROM shop_products
                          WHERE product_id IS NOT NULL AND product_name IS NOT NULL)
           QUALIFY count(*) OVER (PARTITION BY product_id, change_seq) = 1),
cur_prod AS (SELECT * FROM agreed QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY change_seq DESC) = 1)
SELECT o.years, p.brand, count(*) AS orders, {_MONEY.replace('total_amount', 'o.total_amount')} AS total_sales,
       CAST(sum(o.quantity) AS BIGINT) AS total_quantity
FROM orders_y o LEFT JOIN cur_prod p ON o.product_id = p.product_id
GROUP BY ALL
"""

MONTHLY_SALES_RUNNING_TOTAL_SQL = f"""{_WITH},
m AS (SELECT CAST(date_trunc('month', order_ts) AS DATE) AS month, count(*) AS orders,
             sum(CAST(total_amount AS DECIMAL(18,2))) AS sales
      FROM orders_y WHERE order_ts IS NOT NULL GROUP BY 1)
SELECT month, orders, CAST(sales AS DOUBLE) AS total_sales,
       CAST(sum(sales) OVER (ORDER BY month) AS DOUBLE) AS running_sales
FROM m
"""

REGION_GROWTH_BY_YEAR_SQL = f"""{_WITH},
s AS (SELECT r.region_name, o.years, {_MONEY.replace('total_amount', 'o.total_amount')} AS total_sales
      FROM orders_y o LEFT JOIN latest_cust c ON o.customer_id = c.customer_id
           LEFT JOIN shop_regions r ON c.region_id = r.region_id
      WHERE o.years IS NOT NULL GROUP BY ALL)
SELECT a.region_name, a.years, a.total_sales, b.total_sales AS prev_sales,
       CASE WHEN b.total_sales <> 0 THEN (a.total_sales - b.total_sales) / b.total_sales END AS growth
FROM s a LEFT JOIN s b ON a.region_name IS NOT DISTINCT FROM b.region_name AND b.years = a.years - 1
"""

TOP_CUSTOMERS_PER_YEAR_SQL = f"""{_WITH},
p AS (SELECT years, customer_id,
             CAST(coalesce(sum(CAST(total_amount AS DECIMAL(18,2))), 0) AS DOUBLE) AS total_sales,
             count(*) AS orders
      FROM orders_y WHERE customer_id IS NOT NULL AND years IS NOT NULL GROUP BY ALL)
SELECT * FROM (SELECT *, CAST(rank() OVER (PARTITION BY years ORDER BY total_sales DESC) AS INTEGER) AS sales_rank FROM p)
WHERE sales_rank <= 10
"""

TOP_PRODUCTS_PER_YEAR_SQL = f"""{_WITH},
p AS (SELECT years, product_id, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units, count(*) AS orders
      FROM orders_y WHERE product_id IS NOT NULL AND years IS NOT NULL GROUP BY ALL)
SELECT * FROM (SELECT *, CAST(rank() OVER (PARTITION BY years ORDER BY units DESC) AS INTEGER) AS units_rank FROM p)
WHERE units_rank <= 10
"""

CUSTOMER_ORDER_SUMMARY_SQL = f"""{_WITH}
SELECT customer_id, count(*) AS orders, {_MONEY} AS total_sales,
       timezone('UTC', min(order_ts)) AS first_order, timezone('UTC', max(order_ts)) AS last_order,
       count(DISTINCT years) AS active_years
FROM orders_y WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

REPEAT_BUYERS_PER_YEAR_SQL = f"""{_WITH},
p AS (SELECT years, customer_id, count(*) AS n FROM orders_y
      WHERE customer_id IS NOT NULL AND years IS NOT NULL GROUP BY ALL)
SELECT years, count(*) AS buyers, CAST(count_if(n >= 2) AS BIGINT) AS repeat_buyers,
       count_if(n >= 2) / count(*) AS repeat_share
FROM p GROUP BY years
"""

CHANNEL_MIX_BY_MONTH_SQL = f"""{_WITH},
p AS (SELECT CAST(date_trunc('month', order_ts) AS DATE) AS month,
             CASE WHEN channel IS NULL OR trim(channel) = '' THEN 'unknown' ELSE lower(trim(channel)) END AS channel,
             count(*) AS orders
      FROM orders_y WHERE order_ts IS NOT NULL GROUP BY ALL)
SELECT month, channel, orders, orders / sum(orders) OVER (PARTITION BY month) AS share FROM p
"""

ORDER_AMOUNT_PERCENTILES_BY_YEAR_SQL = f"""{_WITH}
SELECT years, count(*) AS orders,
       quantile_disc(total_amount, 0.5) AS p50, quantile_disc(total_amount, 0.9) AS p90,
       max(total_amount) AS max_amount
FROM orders_y WHERE years IS NOT NULL AND total_amount IS NOT NULL GROUP BY years
"""

CUSTOMER_CONCENTRATION_SQL = f"""{_WITH},
p AS (SELECT years, customer_id, count(*) AS n FROM orders_y
      WHERE customer_id IS NOT NULL AND years IS NOT NULL GROUP BY ALL)
SELECT years, CAST(sum(n) AS BIGINT) AS orders, count(*) AS customers,
       arg_max(customer_id, (n, -customer_id)) AS top_customer_id, max(n) AS top_orders,
       max(n) / sum(n) AS top_share
FROM p GROUP BY years
"""

COHORT_RETENTION_SQL = f"""{_WITH},
m AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_ts) AS DATE) AS month
      FROM orders_y WHERE customer_id IS NOT NULL AND order_ts IS NOT NULL),
c AS (SELECT customer_id, min(month) AS cohort FROM m GROUP BY customer_id),
s AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY cohort)
SELECT c.cohort, CAST(date_diff('month', c.cohort, m.month) AS INTEGER) AS months_after,
       count(DISTINCT m.customer_id) AS active_customers, any_value(s.cohort_size) AS cohort_size
FROM m JOIN c USING (customer_id) JOIN s USING (cohort) GROUP BY 1, 2
"""

ORPHAN_ORDERS_SQL = f"""{_WITH},
f AS (SELECT order_id, customer_id, product_id,
        CASE WHEN customer_id IS NULL THEN 'null'
             WHEN customer_id NOT IN (SELECT customer_id FROM shop_customers) THEN 'unknown'
             ELSE 'ok' END AS customer_status,
        CASE WHEN product_id IS NULL THEN 'null'
             WHEN product_id NOT IN (SELECT product_id FROM shop_products WHERE product_id IS NOT NULL)
             THEN 'unknown' ELSE 'ok' END AS product_status
      FROM cur_orders)
SELECT * FROM f WHERE customer_status <> 'ok' OR product_status <> 'ok'
"""


def orders_with_customer_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current order with the customer version known when the order landed."""
    orders = current_orders(tables.read_table(spark, data_dir, tables.ORDERS), ["customer_id"]).select(
        "order_id", "customer_id", "landed_at"
    )
    versions = tables.read_table(spark, data_dir, tables.CUSTOMERS).select(
        "customer_id", "landed_at", "change_seq", "email", "region_id"
    )
    return asof_join(
        orders, versions, key="customer_id", left_time="landed_at", right_time="landed_at",
        order_by="change_seq", values=["email", "region_id"], left_id="order_id",
    )


ORDERS_WITH_CUSTOMER_AS_OF_SQL = f"""{_WITH},
m AS (SELECT o.order_id, max(struct_pack(change_seq := c.change_seq, email := c.email, region_id := c.region_id)) AS v
      FROM cur_orders o JOIN shop_customers c ON o.customer_id = c.customer_id AND c.landed_at <= o.landed_at
      GROUP BY o.order_id)
SELECT o.order_id, o.customer_id, o.landed_at, m.v.change_seq AS change_seq, m.v.email AS email,
       m.v.region_id AS region_id
FROM cur_orders o LEFT JOIN m USING (order_id)
"""


def late_customer_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order year: orders that landed before their customer first did, and by how much.

    These are the orders a load sees without a customer key; the incremental
    pipeline's repair step gives them their key once the customer arrives.
    ``unresolved_orders`` name a customer that never lands at all.
    """
    orders = _orders(spark, data_dir, ["customer_id"]).filter(F.col("customer_id").isNotNull())
    raw = tables.read_table(spark, data_dir, tables.CUSTOMERS)
    first_seen = raw.groupBy("customer_id").agg(F.min("landed_at").alias("customer_landed"))
    joined = salted_lookup(orders, first_seen, "customer_id", "order_id")
    late = F.col("customer_landed") > F.col("landed_at")
    delay = F.when(late, lateness_days("landed_at", "customer_landed"))
    return joined.groupBy("years").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(late).cast("bigint").alias("late_customer_orders"),
        F.count_if(F.col("customer_landed").isNull()).cast("bigint").alias("unresolved_orders"),
        F.max(delay).alias("max_delay_days"),
        F.avg(delay).alias("avg_delay_days"),
    )


LATE_CUSTOMER_ORDERS_SQL = f"""{_WITH},
f AS (SELECT customer_id, min(landed_at) AS customer_landed FROM shop_customers GROUP BY customer_id),
j AS (SELECT o.years, o.landed_at, f.customer_landed,
             CASE WHEN f.customer_landed > o.landed_at
                  THEN CAST(floor((epoch_us(f.customer_landed) - epoch_us(o.landed_at)) / 86400000000.0) AS BIGINT)
             END AS delay
      FROM orders_y o LEFT JOIN f ON o.customer_id = f.customer_id WHERE o.customer_id IS NOT NULL)
SELECT years, count(*) AS orders, CAST(count_if(customer_landed > landed_at) AS BIGINT) AS late_customer_orders,
       CAST(count_if(customer_landed IS NULL) AS BIGINT) AS unresolved_orders,
       max(delay) AS max_delay_days, avg(delay) AS avg_delay_days
FROM j GROUP BY years
"""


def orders_with_product_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current order with the product version known when the order landed.

    Product versions are the rows passing the product quality rules; the one
    with the greatest change_seq among those landed by the order's landing
    time is attached (NULL when the product is NULL or no version qualifies).
    """
    orders = current_orders(tables.read_table(spark, data_dir, tables.ORDERS), ["product_id"]).select(
        "order_id", "product_id", "landed_at"
    )
    records = tables.read_table(spark, data_dir, tables.PRODUCTS).filter(passes_rules(PRODUCT_RULES))
    versions = agreed_product_records(records).select("product_id", "landed_at", "change_seq", "product_name", "brand", "price")
    return asof_join(
        orders, versions, key="product_id", left_time="landed_at", right_time="landed_at",
        order_by="change_seq", values=["product_name", "brand", "price"], left_id="order_id",
    )


ORDERS_WITH_PRODUCT_AS_OF_SQL = f"""{_WITH},
r AS (SELECT * FROM shop_products WHERE product_id IS NOT NULL AND product_name IS NOT NULL),
v AS (SELECT * FROM r JOIN (SELECT product_id, change_seq FROM (SELECT DISTINCT product_id, change_seq, product_name, brand, price FROM r)
                            GROUP BY ALL HAVING count(*) = 1) USING (product_id, change_seq)),
m AS (SELECT o.order_id,
             max(struct_pack(change_seq := v.change_seq, product_name := v.product_name, brand := v.brand,
                             price := v.price)) AS best
      FROM cur_orders o JOIN v ON o.product_id = v.product_id AND v.landed_at <= o.landed_at
      GROUP BY o.order_id)
SELECT o.order_id, o.product_id, o.landed_at, m.best.change_seq AS change_seq, m.best.product_name AS product_name,
       m.best.brand AS brand, m.best.price AS price
FROM cur_orders o LEFT JOIN m USING (order_id)
"""
