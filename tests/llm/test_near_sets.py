"""Near duplicates by shingle sets against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from strata.llm import near_sets

SCHEMA = "doc_id bigint, text string, id string, place int, digest int"


def all_components(rows: list[tuple], size: int) -> dict:
    """Least id reachable over pairs of similar sets, from all pairs."""
    def shingles(text):
        words = (text or "").encode().lower().split()
        return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()

    sets = [shingles(text) for _, text in rows]
    of = {i: i for i, _ in rows}
    changed = True
    while changed:
        changed = False
        for (a, _), x in zip(rows, sets):
            for (b, _), y in zip(rows, sets):
                if of[a] > of[b] and 100 * len(x & y) >= 80 * len(x | y) > 0:
                    of[a], changed = of[b], True
    return {i: (len(s), of[i]) for (i, _), s in zip(rows, sets)}


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up texts in groups: around one text, in a chain of small changes, copies, and odd ones."""
    rng, words = random.Random(5), [f"w{i}" for i in range(3000)]
    def changed(text, n):
        text = list(text)
        for i in rng.sample(range(len(text)), n):
            text[i] = rng.choice(words)
        return text

    texts = []
    for _ in range(6):
        base = rng.choices(words, k=100)
        texts += [base, *[changed(base, rng.randint(1, 8)) for _ in range(25)]]
        for _ in range(8):
            texts.append(base := changed(base, 4))
    texts = [" ".join(t) for t in texts] + [" ".join(rng.choices(words, k=60)) for _ in range(30)]
    texts += [None, None, "", " \n", "a", "A", "a b", "a b a b", "b a", texts[3].upper(), texts[3], "x " * 20_000, "x x"]
    rng.shuffle(texts)
    return list(enumerate(texts, start=3))


@pytest.mark.parametrize("size", [2, 5])
def test_classes_equal_a_comparison_of_all_pairs(spark, rows, size):
    docs = spark.createDataFrame([(i, t, "own", 1, 2) for i, t in rows], SCHEMA).repartition(4)
    got = near_sets.near_duplicate_sets(docs, size).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == all_components(rows, size)
    assert len(got) == len(rows) and all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in got)


def test_rows_without_or_with_repeated_ids(spark):
    text, other = "one two three four five six", "quite another text of seven words indeed"
    docs = spark.createDataFrame([(5, text), (5, text), (None, text), (None, other), (None, other), (9, None)], "doc_id bigint, text string")
    got = sorted(((r["doc_id"], r["component_id"], r["kept"]) for r in near_sets.near_duplicate_sets(docs).collect()), key=repr)
    assert got == sorted([(5, 5, True), (5, 5, True), (None, 5, False), (None, None, True), (None, None, True), (9, 9, True)], key=repr)
    assert near_sets.near_duplicate_sets(docs.limit(0)).count() == 0


def test_similar_sets_meet_in_a_table():
    """Sets at the limit share a key of either collection as often as stated."""
    rng, missed = np.random.default_rng(2), 0
    for _ in range(3000):
        common, rest = rng.integers(1 << 62, size=80, dtype="u8"), rng.integers(1 << 62, size=20, dtype="u8")
        a, b = near_sets.table_keys(np.append(common, rest[:10])), near_sets.table_keys(np.append(common, rest[10:]))
        missed += not (a == b).any(axis=1).all()
    assert missed <= 3


def test_texts_with_only_a_passage_in_common_are_not_compared_in_full(spark, monkeypatch):
    """Made-up texts around one long passage: pairs grow with the square of such a group, so sketches must rule them out."""
    rng, words = random.Random(7), [f"w{i}" for i in range(5000)]
    passage, compared = rng.choices(words, k=200), []
    texts = [" ".join(passage + rng.choices(words, k=80)) for _ in range(60)] + [" ".join(passage)] * 2
    texts += [texts[0] + " and more", texts[1] + " and more"]
    confirmed = near_sets._confirmed

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return confirmed(pairs, *rest)

    monkeypatch.setattr(near_sets, "_confirmed", counted)
    rows = list(enumerate(texts))
    got = near_sets.near_duplicate_sets(spark.createDataFrame(rows, "doc_id bigint, text string"), 2).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == all_components(rows, 2)
    assert sum(compared) <= len(texts)


@pytest.mark.parametrize("size", [1, 40, 3000])
def test_sketches_never_differ_in_more_bits_than_sets_in_shingles(size):
    rng = np.random.default_rng(size)
    for apart in (0, 1, size // 3):
        common, more = rng.integers(1 << 62, size=size, dtype="u8"), rng.integers(1 << 62, size=apart, dtype="u8")
        bits = np.unpackbits((near_sets.sketch(common) ^ near_sets.sketch(np.append(common, more))).view("u1")).sum()
        assert bits <= apart and (bits > 0) == (apart > 0)
