"""Operators against hand-worked expectations and brute-force equivalents."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from strata.operators.keys import assign_keys, max_key
from strata.operators.latest import latest_per_key
from strata.operators.merge import DuplicateKeyError, merge_latest, merge_upsert
from strata.operators.numbering import number_rows
from strata.operators.ranking import DENSE, RANK, ROW_NUMBER, rank_within
from strata.operators.rescue import fit_exactly, rescue_to_schema
from strata.operators.scd import conflicting_versions, scd_type1, scd_type2

UTC = dt.timezone.utc


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_latest_per_key_ties_and_nulls(spark):
    df = spark.createDataFrame(
        [(1, 5, "a", None), (1, 5, "b", None), (1, 4, "z", 9), (2, None, "x", 1), (2, 3, None, 1), (3, 1, "q", 1), (3, 1, "q", 1)],
        "k int, t int, s string, n int",
    )
    got = rows(latest_per_key(df, ["k"], ["t", "s"]), "k", "t", "s", "n")
    assert got == [(1, 5, "b", None), (2, 3, None, 1), (3, 1, "q", 1)]


def test_number_rows_equals_window_row_number(spark):
    random.seed(7)
    data = [(random.choice([None, 2022, 2023, 2024]), random.choice([None, 1.0, 2.0, 3.5]), i) for i in range(3000)]
    df = spark.createDataFrame(data, "g int, v double, id long").repartition(5)
    order = [F.col("v").desc_nulls_last(), F.col("id").asc()]
    mine = number_rows(df, ["g"], order, "rn")
    window = df.withColumn("rn", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert rows(mine, "id", "rn") == rows(window, "id", "rn")
    whole = number_rows(df, [], [F.col("id").asc()], "rn", start=11)
    assert rows(whole, "id", "rn") == [(i, i + 11) for i in range(3000)]


def test_rankings_with_ties_and_null(spark):
    df = spark.createDataFrame([(1, 2024, 30.0), (2, 2024, 30.0), (3, 2024, 10.0), (4, 2024, None)], "id int, y int, a double")
    out = rank_within(df, ["y"], "a", {"d": DENSE, "r": RANK, "n": ROW_NUMBER}, tiebreak=["id"])
    assert rows(out, "id", "d", "r", "n") == [(1, 1, 1, 1), (2, 1, 1, 2), (3, 2, 3, 3), (4, 3, 4, 4)]


def test_rankings_match_windows_on_random_data(spark):
    random.seed(3)
    data = [(i, random.choice([None, 1, 2]), random.choice([None, 5.0, 6.0, 7.0, 8.0])) for i in range(2000)]
    df = spark.createDataFrame(data, "id int, y int, a double")
    out = rank_within(df, ["y"], "a", {"d": DENSE, "r": RANK, "n": ROW_NUMBER}, tiebreak=["id"])
    w = Window.partitionBy("y").orderBy(F.col("a").desc_nulls_last())
    ref = df.select(
        "id", F.dense_rank().over(w).alias("d"), F.rank().over(w).alias("r"),
        F.row_number().over(Window.partitionBy("y").orderBy(F.col("a").desc_nulls_last(), "id")).alias("n"),
    )
    assert rows(out, "id", "d", "r", "n") == rows(ref, "id", "d", "r", "n")


def test_surrogate_keys_continue_after_stored_maximum(spark):
    new = spark.createDataFrame([(30,), (10,), (20,)], "c long")
    dim = spark.createDataFrame([(7,)], "k long")
    assert rows(assign_keys(new, ["c"], "k", max_key(dim, "k")), "c", "k") == [(10, 8), (20, 9), (30, 10)]
    empty = spark.createDataFrame([], "k long")
    assert rows(assign_keys(new, ["c"], "k", max_key(empty, "k")), "c", "k") == [(10, 1), (20, 2), (30, 3)]


def test_merge_upsert_replaces_inserts_and_keeps(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    source = spark.createDataFrame([(2, "B"), (3, "c")], "k int, v string")
    assert rows(merge_upsert(target, source, ["k"]), "k", "v") == [(1, "a"), (2, "B"), (3, "c")]
    dupes = spark.createDataFrame([(2, "x"), (2, "y")], "k int, v string")
    with pytest.raises(DuplicateKeyError):
        merge_upsert(target, dupes, ["k"])


def test_merge_with_null_key_is_idempotent(spark):
    src = spark.createDataFrame([(1, None, "x")], "o int, p int, v string")
    once = merge_upsert(None, src, ["o", "p"])
    twice = merge_upsert(once, src, ["o", "p"])
    assert twice.count() == 1


def test_merge_latest_never_moves_back(spark):
    target = spark.createDataFrame([(1, 5, "new")], "k int, t int, v string")
    late = spark.createDataFrame([(1, 3, "old"), (2, 1, "x")], "k int, t int, v string")
    assert rows(merge_latest(target, late, ["k"], ["t"]), "k", "v") == [(1, "new"), (2, "x")]


def test_scd_type1_keeps_keys_and_start_dates(spark):
    t1 = dt.datetime(2024, 1, 1, tzinfo=UTC)
    t2 = dt.datetime(2024, 2, 1, tzinfo=UTC)
    first = spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string")
    dim = scd_type1(None, first, "id", "key", t1)
    second = spark.createDataFrame([(2, "B"), (3, "c")], "id long, v string")
    dim2 = scd_type1(dim, second, "id", "key", t2)
    got = {r["id"]: r for r in dim2.collect()}
    assert (got[1]["key"], got[1]["v"], got[1]["update_date"].date()) == (1, "a", dt.date(2024, 1, 1))
    assert (got[2]["key"], got[2]["v"], got[2]["start_date"].date(), got[2]["update_date"].date()) == (
        2, "B", dt.date(2024, 1, 1), dt.date(2024, 2, 1))
    assert (got[3]["key"], got[3]["start_date"].date()) == (3, dt.date(2024, 2, 1))


def test_scd_type2_collapses_repeats_and_late_rows_bring_back(spark):
    a1_a3 = spark.createDataFrame([(1, 1, "A"), (1, 3, "A")], "k int, s long, v string")
    assert rows(scd_type2(a1_a3, ["k"], "s", ["v"]), "v", "valid_from", "valid_to") == [("A", 1, None)]
    with_late = a1_a3.union(spark.createDataFrame([(1, 2, "B")], "k int, s long, v string"))
    got = rows(scd_type2(with_late, ["k"], "s", ["v"]), "valid_from", "v", "valid_to")
    assert got == [(1, "A", 2), (2, "B", 3), (3, "A", None)]


def test_scd_type2_null_equals_null_and_conflicts_are_left_out(spark):
    df = spark.createDataFrame([(1, 1, None), (1, 2, None), (1, 2, None)], "k int, s long, v string")
    assert scd_type2(df, ["k"], "s", ["v"]).count() == 1
    changes = [(1, 1, "x"), (1, 2, "y"), (1, 2, None), (1, 3, "x"), (2, 1, "a"), (2, 1, "b"), (3, 1, "c"), (3, 1, "c")]
    df = spark.createDataFrame(changes, "k int, s long, v string")
    assert rows(scd_type2(df, ["k"], "s", ["v"]), "k", "v", "valid_from", "valid_to") == [(1, "x", 1, None), (3, "c", 1, None)]
    assert sorted(map(tuple, conflicting_versions(df, ["k"], "s", ["v"]).collect()), key=repr) == sorted([changes[i] for i in (1, 2, 4, 5)], key=repr)


def test_rescue_moves_misfits_to_json(spark):
    schema = StructType.fromDDL("price double")
    df = spark.createDataFrame([("1.5", None), ("n/a", None), ("2", "red")], "price string, colour string")
    got = [(r["price"], r["_rescued_data"]) for r in rescue_to_schema(df, schema).collect()]
    assert got == [(1.5, None), (None, '{"price":"n/a"}'), (2.0, '{"colour":"red"}')]


def test_salted_lookup_equals_plain_left_join(spark):
    from strata.operators.skew import salted_lookup

    random.seed(9)
    left = [(i, random.choice([1, 1, 1, 1, 1, 2, 3, 4, None])) for i in range(3000)]
    right = [(1, "one"), (2, "two"), (3, "three")]
    ldf = spark.createDataFrame(left, "id long, k long")
    rdf = spark.createDataFrame(right, "k long, name string")
    got = salted_lookup(ldf, rdf, "k", "id", share=0.2, salts=8)
    want = ldf.join(rdf, "k", "left")
    assert rows(got, "id", "k", "name") == rows(want, "id", "k", "name")


def test_keys_above_a_stored_dimension_stay_lazy(spark):
    from strata.operators.keys import assign_keys_above

    new = spark.createDataFrame([(30,), (10,)], "c long")
    dim = spark.createDataFrame([(5,), (7,)], "k long")
    assert rows(assign_keys_above(new, ["c"], "k", dim, "k"), "c", "k") == [(10, 8), (30, 9)]
    empty = spark.createDataFrame([], "k long")
    assert rows(assign_keys_above(new, ["c"], "k", empty, "k"), "c", "k") == [(10, 1), (30, 2)]


def test_salted_lookup_spreads_rows_without_a_key(spark):
    from strata.operators.skew import salted_lookup

    left = spark.range(4000).select("id", F.when(F.col("id") % 4 == 0, F.col("id") % 100).alias("k"))
    right = spark.range(100).select(F.col("id").alias("k"), F.lit(1).alias("found"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = salted_lookup(left, right.hint("merge"), "k", "id")
        rows = joined.select("k", "found", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert len(rows) == 4000 and all((r["k"] is None) == (r["found"] is None) for r in rows)
    assert len({r["task"] for r in rows if r["k"] is None}) > 4


def test_values_fit_another_type_only_if_nothing_changes(spark):
    from pyspark.sql.types import StructType

    schema = StructType.fromDDL("id int, day string, amount double, quantity bigint")
    # Made-up values around the limits of whole numbers and doubles.
    rows = [(1, 3, 3.0), (2, 2**53 + 1, 2.5), (3, 2**63 - 1, 2.0**63), (4, None, float("nan")), (5, -(2**60), -1e30)]
    got = fit_exactly(spark.createDataFrame(rows, "id int, amount bigint, quantity double"), schema)
    assert [r["amount"] for r in got.collect()] == [3.0, None, None, None, -(2.0**60)]
    assert [r["quantity"] for r in got.collect()] == [3, None, None, None, None]
    assert got.collect()[1]["_rescued_data"] == '{"amount":9007199254740993,"quantity":2.5}'
    assert got.collect()[0]["_rescued_data"] is None

    texts = spark.sql("SELECT 1 id, DATE '2024-02-03' day, '3' quantity, 'x' coupon UNION ALL SELECT 2, NULL, NULL, NULL")
    assert [tuple(r) for r in fit_exactly(texts, schema).collect()] == [
        (1, None, None, None, '{"coupon":"x","day":"2024-02-03","quantity":"3"}'), (2, None, None, None, None),
    ]
