"""Customer jobs over silver customers: domains, latest versions, regions, email checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import email_local_part
from strata.plans.common import CURRENT_ORDERS_CTE, DOMAIN_SQL, latest_customers as _latest
from strata.plans.silver import clean_customers, clean_regions
from strata.sources import tables

DEFAULT_DOMAIN = "mailhub.example"


def _silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_customers(tables.read_table(spark, data_dir, tables.CUSTOMERS))


def count_by_domain(silver: DataFrame) -> DataFrame:
    """Non-NULL customer ids per domain (NULL domain is a group), largest first."""
    return (
        silver.groupBy("domains")
        .agg(F.count("customer_id").alias("count_domains"))
        .orderBy(F.desc("count_domains"))
    )


def customers_per_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer rows per email domain (every version and repeat counts), largest first."""
    return count_by_domain(_silver_customers(spark, data_dir))


def customers_of_domain(spark: SparkSession, data_dir: str, domain: str = DEFAULT_DOMAIN) -> DataFrame:
    """Silver customer rows whose domain equals ``domain`` exactly (case-sensitive)."""
    silver = _silver_customers(spark, data_dir)
    return silver.filter(F.col("domains") == F.lit(domain)).select(
        "customer_id", "email", "region_id", "change_seq", "landed_at", "domains"
    )


def email_local_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer row with ``Hosts``, the text before the first '@' of its email."""
    raw = tables.read_table(spark, data_dir, tables.CUSTOMERS)
    return raw.select("customer_id", "change_seq", "email", email_local_part("email").alias("Hosts"))


def latest_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One silver row per customer: the version with the greatest change_seq."""
    silver = _silver_customers(spark, data_dir)
    return _latest(silver).select(*silver.columns)


def customers_with_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every silver customer row plus the name of its region (NULL when unknown)."""
    silver = _silver_customers(spark, data_dir)
    regions = clean_regions(tables.read_table(spark, data_dir, tables.REGIONS))
    regions = regions.select("region_id", "region_name")
    return silver.join(regions, "region_id", "left").select(*silver.columns, "region_name")


def invalid_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current customers whose email is missing or not one clean address, with the issue."""
    raw = tables.read_table(spark, data_dir, tables.CUSTOMERS)
    cur = _latest(raw, ["email"])
    email = F.col("email")
    after_at = F.substring_index(email, "@", -1)
    issue = (
        F.when(email.isNull(), "missing")
        .when(email != F.trim(email), "padded")
        .when(~email.contains("@"), "no_at")
        .when(F.size(F.split(email, "@")) > 2, "many_at")
        .when(after_at == "", "empty_domain")
        .when(after_at != F.lower(after_at), "upper_domain")
    )
    return cur.select("customer_id", "email", issue.alias("issue")).filter(F.col("issue").isNotNull())


def region_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current customers per region, including unknown and missing regions and empty ones."""
    raw = tables.read_table(spark, data_dir, tables.CUSTOMERS)
    counts = _latest(raw, ["region_id"]).groupBy("region_id").agg(F.count(F.lit(1)).alias("customers"))
    regions = tables.read_table(spark, data_dir, tables.REGIONS).select("region_id", "region_name")
    joined = counts.join(regions, counts["region_id"].eqNullSafe(regions["region_id"]), "full")
    return joined.select(
        F.coalesce(counts["region_id"], regions["region_id"]).alias("region_id"),
        regions["region_name"],
        F.coalesce(F.col("customers"), F.lit(0)).cast("bigint").alias("customers"),
    )


# Reference SQL (DuckDB).
_SILVER_CUST = f"(SELECT *, {DOMAIN_SQL} AS domains FROM shop_customers)"

CUSTOMERS_PER_DOMAIN_SQL = f"""
SELECT domains, count(customer_id) AS count_domains FROM {_SILVER_CUST} GROUP BY domains
"""

CUSTOMERS_OF_DOMAIN_SQL = f"""
SELECT customer_id, email, region_id, change_seq, landed_at, domains
FROM {_SILVER_CUST} WHERE domains = '{DEFAULT_DOMAIN}'
"""

EMAIL_LOCAL_PARTS_SQL = """
SELECT customer_id, change_seq, email, split_part(email, '@', 1) AS "Hosts" FROM shop_customers
"""

LATEST_CUSTOMERS_SQL = f"""
WITH {CURRENT_ORDERS_CTE.strip()}
SELECT customer_id, email, region_id, change_seq, source_file, landed_at,
       {DOMAIN_SQL} AS domains, first_name || ' ' || last_name AS full_name
FROM latest_cust
"""

CUSTOMERS_WITH_REGIONS_SQL = f"""
SELECT c.customer_id, c.email, c.region_id, c.change_seq, c.source_file, c.landed_at,
       {DOMAIN_SQL.replace('email', 'c.email')} AS domains,
       c.first_name || ' ' || c.last_name AS full_name, r.region_name
FROM shop_customers c LEFT JOIN shop_regions r ON c.region_id = r.region_id
"""

INVALID_EMAILS_SQL = f"""
WITH {CURRENT_ORDERS_CTE.strip()}
SELECT * FROM (
  SELECT customer_id, email,
    CASE WHEN email IS NULL THEN 'missing'
         WHEN email <> trim(email) THEN 'padded'
         WHEN strpos(email, '@') = 0 THEN 'no_at'
         WHEN len(string_split(email, '@')) > 2 THEN 'many_at'
         WHEN split_part(email, '@', 2) = '' THEN 'empty_domain'
         WHEN split_part(email, '@', 2) <> lower(split_part(email, '@', 2)) THEN 'upper_domain'
    END AS issue
  FROM latest_cust) WHERE issue IS NOT NULL
"""

REGION_COVERAGE_SQL = f"""
WITH {CURRENT_ORDERS_CTE.strip()},
counts AS (SELECT region_id, count(*) AS customers FROM latest_cust GROUP BY region_id)
SELECT coalesce(c.region_id, r.region_id) AS region_id, r.region_name,
       CAST(coalesce(c.customers, 0) AS BIGINT) AS customers
FROM counts c FULL OUTER JOIN shop_regions r ON c.region_id IS NOT DISTINCT FROM r.region_id
"""
