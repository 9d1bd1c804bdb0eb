"""Near-duplicate documents by the Jaccard similarity of their shingle sets, with MinHash tables.

Each set has one key of five minhashes in each of 24 tables.  Two sets at the
limit of 0.8 meet in at least one table in 9,999 of 10,000 cases.

Equal sets count once.  Where sets meet, no pairs within a group are formed:
each set is checked against the group's most central one, the set that meets
most others.  Only sets that this leaves apart from the others they met are
then checked against all of those.

A short sketch of each set tells at least how many shingles two sets do not
share.  It rules out most pairs that only have a passage in common; the others
are confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.texts import Memo, map_texts
from strata.operators.components import components
from strata.operators.skew import salted_lookup
from strata.session import store

SHINGLE_WORDS = 5
MIN_PERCENT = 80
# Tables, and minhashes in the key of each.
KEYS = 24
MINHASHES = 5
SKETCH_BITS = 1024
_CHUNK = 1 << 10


def shingler(shingle_words: int) -> Callable[[str], np.ndarray]:
    """A function from a text to the sorted 64-bit hashes of its distinct shingles.

    Words are parted by ASCII white space and A-Z are lower-cased.  A text with
    fewer words than a shingle is one shingle; without words it has none.
    """
    hashes, odd = Memo(lambda word: xxhash.xxh3_64_intdigest(word)), np.uint64(0x9E3779B97F4A7C15)

    def of(text: str) -> np.ndarray:
        words = text.encode().lower().split()
        codes = np.fromiter(map(hashes.__getitem__, words), "u8", len(words))
        size = min(shingle_words, len(codes))
        mixed = np.zeros(len(codes) - size + 1 if size else 0, "u8")
        for i in range(size):
            mixed = (mixed ^ (mixed >> np.uint64(29))) * odd + codes[i : len(codes) - size + 1 + i]
        mixed = (mixed ^ (mixed >> np.uint64(32))) * odd
        return np.unique(mixed ^ (mixed >> np.uint64(29)))

    return of


def table_keys(shingles: np.ndarray, keys: int = KEYS, minhashes: int = MINHASHES) -> np.ndarray:
    """The keys of a set that is not empty, one for each table, as one row."""
    odd = np.random.default_rng(1).integers(1 << 63, size=keys * minhashes, dtype="u8") * np.uint64(2) + np.uint64(1)
    short, factors = (shingles >> np.uint64(32)).astype("u4"), (odd >> np.uint64(32)).astype("u4") | np.uint32(1)
    least = np.full(len(odd), np.iinfo("u4").max, "u4")
    for at in range(0, len(short), _CHUNK):
        least = np.minimum(least, (short[at : at + _CHUNK, None] * factors).min(axis=0))
    return (least * odd).reshape(1, keys, minhashes).sum(axis=2, dtype="u8").view("i8")


def sketch(shingles: np.ndarray) -> np.ndarray:
    """One bit for each group of shingles, set if the set has an odd number of them.

    Shingles that two sets share change the same bits in both, so their sketches
    differ in at most as many bits as there are shingles in only one of them.
    """
    odd = np.bincount((shingles % np.uint64(SKETCH_BITS)).view("i8"), minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype("u1")).view("i8")


def _signatures(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Per row: size and 128-bit hash of the set, its keys and its sketch; nulls for an empty set."""

    def start():
        shingles_of = shingler(shingle_words)

        def of(text: str) -> tuple:
            shingles = shingles_of(text)
            if not len(shingles):
                return 0, None, None, None
            return len(shingles), xxhash.xxh3_128_digest(shingles), table_keys(shingles)[0], sketch(shingles)

        return of

    return map_texts(docs, start, "n_shingles bigint, digest binary, keys array<bigint>, sketch array<bigint>")


def _meetings(sets: DataFrame) -> DataFrame:
    """``place`` and ``id`` of the sets that meet another one there."""
    places = sets.select(F.explode("keys").alias("place"), "id")
    shared = places.groupBy("place").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least < most")
    return store(places.join(store(shared.select("place"), "shared-places"), "place"), "set-meetings")


def _may_link(a: str, b: str, min_percent: int) -> Column:
    """False where the sizes and sketches of two sets prove that they are not similar enough."""
    sizes = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    bits = sum(F.bit_count(F.col(f"{a}.sketch")[i].bitwiseXOR(F.col(f"{b}.sketch")[i])) for i in range(SKETCH_BITS // 64))
    return (100 + min_percent) * F.greatest(bits, F.abs(sizes[0] - sizes[1])) <= (100 - min_percent) * (sizes[0] + sizes[1])


def _with_both(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` with ``of_a`` and ``of_b`` from ``values``, an id and a value; ``b`` may be in very many pairs."""
    return salted_lookup(pairs.join(values.toDF("a", "of_a"), "a"), values.toDF("b", "of_b"), "b", "a", how="inner", detect_from=pairs)


def _confirmed(pairs: DataFrame, docs: DataFrame, shingle_words: int, min_percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose full sets are similar enough."""

    def start():
        shingles_of = shingler(shingle_words)
        return lambda text: (shingles_of(text).view("i8"),)

    pairs = store(pairs, "likely-links")
    texts = docs.join(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "doc_id", "left_semi")
    both = _with_both(pairs, store(map_texts(texts, start, "shingles array<bigint>"), "full-sets"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    return store(both.where(100 * common >= min_percent * (F.size("of_a") + F.size("of_b") - common)).select("a", "b"), "set-links")


def _links(docs: DataFrame, sets: DataFrame, shingle_words: int, min_percent: int) -> DataFrame:
    """Pairs of sets that connect all sets which similar pairs connect."""
    meetings = _meetings(sets)
    sketches = sets.select("id", F.struct("n_shingles", "sketch").alias("set"))

    met = meetings.groupBy("place").agg(F.count(F.lit(1)).alias("met"))
    central = meetings.join(meetings.join(met, "place").groupBy("id").agg(F.sum("met").alias("weight")), "id")
    centres = central.groupBy("place").agg(F.max(F.struct("weight", "id")).alias("centre")).select("place", F.col("centre.id").alias("b"))
    tried = meetings.join(centres, "place").where("id <> b").groupBy(F.col("id").alias("a"), "b").agg(F.count(F.lit(1)).alias("times"))
    nearest = tried.groupBy("a").agg(F.max(F.struct("times", "b")).alias("centre")).select("a", F.col("centre.b").alias("b"))
    likely = _with_both(store(nearest, "nearest-centres"), sketches).where(_may_link("of_a", "of_b", min_percent)).select("a", "b")
    groups = components(_confirmed(likely, docs, shingle_words, min_percent))

    grouped = meetings.join(groups, F.col("id") == F.col("node"), "left").select("place", "id", F.coalesce("component", "id").alias("in"))
    main = grouped.groupBy("place", "in").agg(F.count(F.lit(1)).alias("n")).groupBy("place").agg(F.max(F.struct("n", "in")).alias("main"), F.count(F.lit(1)).alias("groups"))
    mixed = store(grouped.join(main.where("groups > 1"), "place").join(sketches, "id").select("place", "id", "in", "set", F.col("main.in").alias("main")), "mixed-places")
    apart = mixed.where("in <> main").select("place", F.col("id").alias("a"), F.col("in").alias("a_in"), F.col("set").alias("a_set"))
    rest = apart.join(mixed, "place").where((F.col("a_in") != F.col("in")) & _may_link("a_set", "set", min_percent))
    rest = rest.select(F.least("a", "id").alias("a"), F.greatest("a", "id").alias("b")).distinct()
    return groups.union(_confirmed(rest, docs, shingle_words, min_percent))


def near_duplicate_sets(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every row.

    Documents link if their shingle sets have at least ``min_percent`` percent of
    their union in common; ``component_id`` is the least ``doc_id`` reachable over
    links, and the document that has it is kept.  Null, empty and wordless texts
    link with nothing.  Rows are compared by text: rows without a ``doc_id`` get
    that of the group they fall into, or none, and a text found only in such rows
    links with its copies alone.
    """
    rows = store(_signatures(docs, shingle_words), "set-signatures")
    sets = rows.where("digest IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("id"), *[F.min(c).alias(c) for c in ("n_shingles", "keys", "sketch")])
    sets = store(sets, "distinct-sets")
    groups = components(_links(docs, sets.where("id IS NOT NULL"), shingle_words, min_percent))
    least = sets.select("digest", "id").join(groups, F.col("id") == F.col("node"), "left").select("digest", F.coalesce("component", "id").alias("least"))
    marked = rows.select("doc_id", "n_shingles", "digest").join(least, "digest", "left")
    component = F.when(F.col("digest").isNull(), F.col("doc_id")).otherwise(F.col("least"))
    return marked.select("doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))
