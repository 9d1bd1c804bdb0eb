"""Near-duplicate documents by SimHash fingerprints and a vantage-point tree.

A fingerprint has a bit set where over half of a text's shingle hashes have it.
Fingerprints at a small Hamming distance are found exactly: a tree of balls
around vantage points cuts the distinct fingerprints into shards.  By the
triangle inequality, a partner of a fingerprint inside a ball lies at most the
linking distance beyond its surface; fingerprints in that shell go to both
sides, and no other pair can cross.  Each shard is then searched on its own, by
further balls and direct comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice, repeat
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.texts import map_texts
from strata.operators.components import components
from strata.session import materialize

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
# The tree is fitted to a sample of distinct fingerprints; all are then sorted into its shards.
SHARD_SIZE = 5_000
SAMPLE_PER_SHARD = 32
MAX_SHARDS = 4_096
_DIRECT = 1_024


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint, signed; 0 for a text without words."""
    words = text.encode().lower().split()  # for bytes, both know ASCII letters and white space only
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) >= shingle_words else iter([b" ".join(words)] * bool(words))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(SEED))
    total, counts = 0, np.zeros(64, "i8")
    while len(some := np.fromiter(islice(hashes, 1 << 14), "<u8")):
        total += len(some)
        counts += np.unpackbits(some.view("u1").reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype="u4")
    return int(np.packbits(counts * 2 > total, bitorder="little").view("<i8")[0])


class Ball(NamedTuple):
    """Fingerprints within ``radius`` bits of ``centre``, the rest, and what further divides them."""

    centre: int
    radius: int
    inside: Ball | int
    outside: Ball | int


def _distance(values: np.ndarray, centre: int) -> np.ndarray:
    return np.bitwise_count(values ^ np.uint64(centre))


def _best_ball(values: np.ndarray, overlap: int) -> tuple[int, int, float]:
    """Centre and radius that leave the least to compare, and that as a share of all pairs."""
    best = (0, 0, 1.0)
    for centre in values[:: max(1, len(values) // 8)][:8]:
        within = np.cumsum(np.bincount(_distance(values, centre), minlength=65 + overlap)) / len(values)
        cost = within[overlap:] ** 2 + (1 - within[: len(within) - overlap]) ** 2
        if cost.min() < best[2]:
            best = int(centre), int(cost.argmin()), float(cost.min())
    return best


def fit_tree(sample: np.ndarray, shards: int, overlap: int) -> Ball | int:
    """A tree with at most ``shards`` leaves, numbered from 0."""
    leaves = iter(range(shards))

    def grow(values: np.ndarray, left: int) -> Ball | int:
        centre, radius, cost = _best_ball(values, overlap) if left > 1 and len(values) > 1 else (0, 0, 1.0)
        if cost > 0.9:
            return next(leaves)
        far = _distance(values, centre)
        return Ball(centre, radius, grow(values[far <= radius + overlap], (left + 1) // 2), grow(values[far > radius], left // 2))

    return grow(sample, shards)


def shards_of(values: np.ndarray, tree: Ball | int, overlap: int) -> Iterator[tuple[int, np.ndarray]]:
    """The leaves that hold some of ``values``, and the positions of those."""
    todo = [(tree, np.arange(len(values)))]
    while todo:
        node, rows = todo.pop()
        if isinstance(node, int):
            yield node, rows
        elif len(rows):
            far = _distance(values[rows], node.centre)
            todo += [(node.inside, rows[far <= node.radius + overlap]), (node.outside, rows[far > node.radius])]


def _least_linked(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` positions, the least one that the links ``a`` to ``b`` lead to."""
    least = np.arange(n)
    while True:
        lower, new = np.minimum(least[a], least[b]), least.copy()
        np.minimum.at(new, a, lower)
        np.minimum.at(new, b, lower)
        new = new[new]
        if (new == least).all():
            return least
        least = new


def links(values: np.ndarray, names: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of names that connect all distinct values within ``max_bits`` of each other, at most one a value."""
    if len(values) <= _DIRECT:
        a, b = np.nonzero(np.bitwise_count(values[:, None] ^ values[None, :]) <= max_bits)
        a, b = a[a < b], b[a < b]
    else:
        centre, radius, cost = _best_ball(values, max_bits)
        if cost < 0.7:
            far = _distance(values, centre)
            for some in (far <= radius + max_bits, far > radius):
                yield from links(values[some], names[some], max_bits)
            return
        # A dense cluster, which no ball divides: partners meet half way, in a value a few flipped bits from both.
        flips = [sum(1 << i for i in bits) for n in range((max_bits + 1) // 2 + 1) for bits in combinations(range(64), n)]
        met = (values[None, :] ^ np.array(flips, "u8")[:, None]).ravel()
        order = np.argsort(met, kind="stable")
        equal = met[order][1:] == met[order][:-1]
        same = np.flatnonzero(equal)
        a, b = order[same], order[same + 1]
        if max_bits % 2:
            # Half ways differ by a bit: all link to the value with the fewest flips, which sorts first, if it has the shorter way.
            firsts = np.flatnonzero(np.append(True, ~equal))
            a = order[firsts[np.searchsorted(firsts, same, side="right") - 1]]
            short = a < len(values) * sum(flip.bit_count() <= max_bits // 2 for flip in flips)
            a, b = a[short], b[short]
        a, b = a % len(values), b % len(values)
    least = _least_linked(len(values), a, b)
    linked = np.flatnonzero(least != np.arange(len(values)))
    yield names[linked], names[least[linked]]


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row.

    Fingerprints at most ``max_bits`` apart are linked; ``component_id`` is the
    smallest ``doc_id`` that links lead to, the row's own included.  Null and
    empty texts have fingerprint 0, linked like any other; repeated rows stay.
    Rows without a ``doc_id`` get a fingerprint and the component of its other
    rows, null if there are none.
    """
    marked = materialize(map_texts(docs, lambda: lambda text: (fingerprint(text, shingle_words),), "fingerprint bigint"))
    points = materialize(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")))

    shards = min(MAX_SHARDS, -(-points.count() // SHARD_SIZE))
    sample = points.orderBy(F.xxhash64("fingerprint")).limit(max(1, shards) * SAMPLE_PER_SHARD).select("fingerprint").toPandas()
    tree = fit_tree(sample["fingerprint"].to_numpy("i8").view("u8"), max(1, shards), max_bits)

    def sort_in(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for shard, some in shards_of(rows["fingerprint"].to_numpy("i8").view("u8"), tree, max_bits):
                yield rows.iloc[some].assign(shard=shard)

    def search(shard: pd.DataFrame) -> pd.DataFrame:
        found = list(links(shard["fingerprint"].to_numpy("i8").view("u8"), shard["first_doc"].to_numpy("i8"), max_bits))
        return pd.DataFrame({"a": np.concatenate([a for a, _ in found]), "b": np.concatenate([b for _, b in found])})

    named = points.where("first_doc IS NOT NULL").select("fingerprint", F.col("first_doc").cast("bigint"))
    pairs = named.mapInPandas(sort_in, "fingerprint bigint, first_doc bigint, shard int").groupBy("shard").applyInPandas(search, "a bigint, b bigint")
    joined = points.join(components(pairs), F.col("first_doc") == F.col("node"), "left")
    classes = joined.select("fingerprint", F.coalesce("component", "first_doc").alias("component_id"))
    return marked.join(classes, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of each group of near duplicates, all columns: the one with the smallest ``doc_id``.

    Rows without a ``doc_id`` come after all others.  Of equal texts with the same
    id, or all without one, one row stays.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    late = F.shiftrightunsigned(F.xxhash64(text), 2) + F.lit(1 << 62)
    rows = docs.withColumns({"_row": F.coalesce(F.col("doc_id").cast("bigint"), late), "_text": F.xxhash64(text)})
    classes = near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"), shingle_words, max_bits)
    others = classes.where("doc_id <> component_id").select(F.col("doc_id").alias("_row")).distinct()
    return rows.join(others, "_row", "left_anti").dropDuplicates(["_row", "_text"]).select(*docs.columns)
