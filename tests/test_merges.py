"""Groups of merged accounts against a plain walk over the links."""

from __future__ import annotations

import random
from collections import defaultdict

from strata.operators.components import components
from strata.plans.merges import account_survivors, customer_sales_after_merges
from strata.sources import tables


def _groups(links):
    near = defaultdict(set)
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    left, groups = set(near), []
    while left:
        todo, group = [left.pop()], set()
        while todo:
            node = todo.pop()
            group.add(node)
            todo += near[node] & left
            left -= near[node]
        groups.append(group)
    return groups


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(8)
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(200, 201), (201, 202), (202, 200), (7, 7)]
    links += [(rng.randint(300, 500), rng.randint(300, 500)) for _ in range(80)]
    got = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {n: min(g) for g in _groups([x for x in links if x[0] != x[1]]) for n in g}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_survivors_and_sales(spark, small_dir):
    removals = tables.read_table(spark, small_dir, "shop_customer_removals")
    links = {(r["customer_id"], r["merged_into"]) for r in removals.where("merged_into <> customer_id").collect()}
    gone = {a for a, _ in links}
    want = {n: (min(g - gone or g), len(g)) for g in _groups(links) for n in g}
    assert {r["account"]: (r["survivor_id"], r["accounts"]) for r in account_survivors(removals).collect()} == want
    rows = customer_sales_after_merges(spark, small_dir).collect()
    assert len({r["survivor_id"] for r in rows}) == len(rows)
    assert all(want.get(r["survivor_id"], (r["survivor_id"], 1)) == (r["survivor_id"], r["accounts"]) for r in rows)
