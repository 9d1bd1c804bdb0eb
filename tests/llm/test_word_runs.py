"""Runs of words against a search of all periods."""

from __future__ import annotations

import hashlib
import random

from strata.llm import word_runs


def all_runs(words: list, least: int) -> list[tuple[int, int, int]]:
    """Every run, by comparing the words at all distances."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        start = None
        for i in range(len(words) - period + 1):
            if i + period < len(words) and words[i] == words[i + period]:
                start = i if start is None else start
            elif start is not None:
                if i + period - start >= max(least, 2 * period):
                    found.setdefault((start, i + period), period)
                start = None
    return sorted(((s, e, p) for (s, e), p in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_equal_a_search_of_all_periods():
    rng = random.Random(1)
    for _ in range(1500):
        words = [rng.randrange(rng.choice([1, 2, 3, 5, 20])) for _ in range(rng.randint(0, 80))]
        if words and rng.random() < 0.6:
            at = rng.randrange(len(words))
            period = 1 + (len(words) - at) // rng.randint(2, 9)
            words = words[:at] + [words[at + i % period] for i in range(len(words) - at)] + words[: rng.randint(0, at)]
        least = rng.choice([2, 3, 5, 12, 13])
        assert word_runs.runs_of(words, least) == all_runs(words, least)


def test_long_and_tangled_texts():
    fibonacci = ["a"], ["a", "b"]
    while len(fibonacci[1]) < 1000:
        fibonacci = fibonacci[1], fibonacci[1] + fibonacci[0]
    assert word_runs.runs_of(fibonacci[1]) == all_runs(fibonacci[1], 12)
    assert word_runs.runs_of(["x"] * 100_000) == [(0, 100_000, 1)]
    period = [str(i) for i in range(30_000)]
    assert word_runs.runs_of(["start"] + period * 4 + ["end"]) == [(1, 120_001, 30_000)]


def test_report(spark):
    cycle = "one two three four five six"
    texts = {
        1: None, 2: "", 3: " \t\n", 4: "no word comes again here at all , not one of these twelve",
        5: f"so {cycle} {cycle}\n{cycle} One", 6: "a " * 11, 7: "a " * 12, 8: f"{'b ' * 12}- {'c ' * 12}", 9: "漢 é " * 6 + "\x1c",
    }
    docs = spark.createDataFrame([(i, t, i, "own") for i, t in [*texts.items(), (7, texts[7]), (None, texts[5])]], "doc_id bigint, text string, start int, runs string")
    rows = word_runs.run_report(docs).collect()
    assert len(rows) == 11 and len({r for r in rows if r["doc_id"] == 7}) == 1
    got = {r["doc_id"]: r for r in rows}
    found = {i: (r["n_runs"], r["start"], r["length"], r["period"], r["exponent_milli"]) for i, r in got.items()}
    nothing = (0, None, None, None, None)
    assert found == {
        1: nothing, 2: nothing, 3: nothing, 4: nothing, 5: (1, 1, 18, 6, 3000), 6: nothing, 7: (1, 0, 12, 1, 12000),
        8: (2, 0, 12, 1, 12000), 9: (1, 0, 12, 2, 6000), None: (1, 1, 18, 6, 3000),
    }
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert (got[5]["runs_sha256"], got[5]["collapsed_sha256"]) == (sha("1,18,6\n"), sha(f"so {cycle} One"))
    assert (got[8]["runs_sha256"], got[8]["collapsed_sha256"]) == (sha("0,12,1\n13,12,1\n"), sha("b - c"))
    assert (got[1]["runs_sha256"], got[1]["collapsed_sha256"]) == (sha(""), sha(""))
    assert word_runs.run_report(docs.limit(0)).count() == 0
