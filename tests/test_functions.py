"""Column expressions on hand-made edge cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from strata.functions import (
    email_domain,
    email_local_part,
    full_name,
    name_token,
    order_year,
    parse_order_time,
    utc_year,
)
from strata.functions.udfs import register_discount_function, register_upper_function


def _col(spark, values, fn, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_email_parts(spark):
    emails = ["a@x.org", "a@b@c", "a@", "plain", None, "@lead"]
    assert _col(spark, emails, email_domain) == ["x.org", "b", "", None, None, "lead"]
    assert _col(spark, emails, email_local_part) == ["a", "a", "a", "plain", None, ""]


def test_name_token_second_word(spark):
    names = ["red bolt", "big red bolt", "bolt", "red  bolt", None]
    assert _col(spark, names, lambda c: name_token(c, 1)) == ["bolt", "red", None, "", None]


def test_full_name_propagates_null(spark):
    df = spark.createDataFrame([("Ana", "Li"), ("Ana", None)], "a string, b string")
    assert [r[0] for r in df.select(full_name("a", "b")).collect()] == ["Ana Li", None]


def test_order_time_forms_and_junk(spark):
    texts = [" 2024-02-29 ", "2023-12-31 23:59:59", "2023-12-31T23:59:59", "soon", "2023-02-30",
             "31/12/2023", "", None, "2023-01-01 24:00:00", "2023-01-01 10:00:60", "2023-01-01\n"]
    years = _col(spark, texts, order_year)
    assert years == [2024, 2023, 2023] + [None] * 8
    times = _col(spark, texts[:3], parse_order_time)
    assert times[0] == dt.datetime(2024, 2, 29)
    assert times[1] == times[2] == dt.datetime(2023, 12, 31, 23, 59, 59)


def test_parsing_ignores_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([("2024-01-01",)], "t string")
        row = df.select(
            F.unix_micros(parse_order_time("t")).alias("us"), utc_year(parse_order_time("t")).alias("y")
        ).first()
        assert row["us"] == int(dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
        assert row["y"] == 2024
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_discount_function_from_sql_and_dataframe(spark):
    fn = register_discount_function(spark)
    df = spark.createDataFrame([(10.0,), (None,)], "price double")
    assert [r[0] for r in df.select(F.expr(f"{fn}(price)")).collect()] == [9.0, None]
    assert spark.sql(f"SELECT {fn}(CAST(20.0 AS DOUBLE))").first()[0] == 18.0


def test_upper_function_full_unicode(spark):
    fn = register_upper_function(spark)
    df = spark.createDataFrame([("acme",), ("straße",), (None,), ("Ørsted",)], "brand string")
    df.createOrReplaceTempView("brands_for_upper")
    got = [r[0] for r in spark.sql(f"SELECT {fn}(brand) FROM brands_for_upper").collect()]
    assert got == ["ACME", "STRASSE", None, "ØRSTED"]
