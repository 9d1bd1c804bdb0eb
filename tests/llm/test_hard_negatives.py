"""Hard negatives against scores of all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import hard_negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int, score double, ids string"


def from_all_pairs(rows: list[tuple], every: int) -> list[tuple]:
    rows = [(i, np.floor(256 * np.array(v, "f8")).astype("i8"), label) for i, v, label in rows if v and label is not None and None not in v and np.isfinite(v).all()]
    made = []
    for anchor, vector, label in rows:
        if anchor % every:
            continue
        scored = sorted((-int(vector @ other), i, of) for i, other, of in rows if i != anchor)
        for score, positive, of in [s for s in scored if s[2] == label][:5]:
            hard = [(i, -s) for s, i, of in scored if of != label and 30 * -score <= 100 * -s <= 90 * -score][:10]
            made += [(anchor, positive, rank, i, -score, s) for rank, (i, s) in enumerate(hard, start=1)]
    return sorted(made)


@pytest.mark.parametrize(("n", "width", "spread"), [(700, 8, 0.3), (500, 1, 1.0), (300, 5, 0.0)])
def test_equals_scores_of_all_pairs(spark, monkeypatch, n, width, spread):
    """Made-up vectors around a few centres, in many small blocks; without spread, all ties."""
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 100)
    rng = np.random.default_rng(n)
    centres = rng.normal(size=(6, width))
    rows = [(i, (centres[c := int(rng.integers(6))] + spread * rng.normal(size=width)).astype("f4").tolist(), (c + (i % 7 == 0)) % 6) for i in range(n)]
    rows += [(10_000, None, 1), (10_010, rows[0][1], None), (10_020, [float("nan")] * width, 1), (10_030, [None] * width, 1), (10_040, [float("inf")] * width, 2), (10_050, [], 1)]
    vectors = spark.createDataFrame([(*row, 0.5, "own") for row in rows], SCHEMA).repartition(3)
    got = hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == from_all_pairs(rows, 10)


def test_empty_and_lonely(spark):
    vectors = spark.createDataFrame([(0, [1.0], 1, 0.0, ""), (1, [1.0], 2, 0.0, "")], SCHEMA)
    assert hard_negatives.mine_hard_negatives(vectors, F.lit(True)).count() == 0
    assert hard_negatives.mine_hard_negatives(vectors.limit(0), F.lit(True)).count() == 0


def test_multi_sequence_visits_every_pair_by_descending_sum():
    first, second = np.array([9.0, 4.0, 1.0]), np.array([5.0, 5.0, 0.0, -2.0])
    visited = list(hard_negatives.multi_sequence(first, second))
    assert sorted((i, j) for _, i, j in visited) == [(i, j) for i in range(3) for j in range(4)]
    assert [total for total, *_ in visited] == sorted((a + b for a in first for b in second), reverse=True)
