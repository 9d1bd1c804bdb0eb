"""Hard negatives for contrastive training, found exactly with an inverted multi-index.

An anchor's positives are the nearest other vectors with its label; a hard
negative has another label and scores nearly as high as a positive, but not so
high that its label may be wrong.

Vectors are cut into halves, each with a codebook of its own, and every pair of
codes is a cell.  For an anchor, each code bounds the half score of all vectors
that have it: the score of the code itself and of its radius.  A heap walks the
cells by descending sum of both bounds.  It stops when every wanted window of
scores is certified: full, with nothing left that could rank higher, or out of
reach of what is left.

The vectors lie in blocks of neighbouring cells, and anchors are searched for
chunk by chunk in each block.  What a task has found for an anchor narrows its
search of the next block, so many blocks end at their first bound.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.latest import earliest_per_key
from strata.session import materialize, store

SCALE = 256
POSITIVES = 5
NEGATIVES = 10
# A hard negative's score as percentages of its positive's.
WINDOW = (30, 90)
# The codebooks are fitted to at most this many vectors, chosen by hash; all vectors are then indexed.
MAX_FITTED = 20_000
CODES = 16
BLOCK_ROWS = 4_096
CHUNK_ROWS = 512
_FIRST_ROWS = 256


def fit_codes(points: np.ndarray, codes: int = CODES, steps: int = 8) -> np.ndarray:
    """At most ``codes`` centres of the points, by k-means."""
    centres = np.unique(points, axis=0)
    centres = centres[:: max(1, -(-len(centres) // codes))].astype("f8")
    for _ in range(steps):
        nearest = nearest_code(points, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        sizes = np.bincount(nearest, minlength=len(centres))[:, None]
        centres = np.where(sizes > 0, sums / np.maximum(sizes, 1), centres)
    return centres


def nearest_code(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(axis=1) - 2 * points @ centres.T, axis=1)


def multi_sequence(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[float, int, int]]:
    """Pairs of positions in two descending lists, by descending sum."""
    heap = [(-first[0] - second[0], 0, 0)]
    while heap:
        total, i, j = heappop(heap)
        yield -total, i, j
        if j + 1 < len(second):
            heappush(heap, (-first[i] - second[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(first):
            heappush(heap, (-first[i + 1] - second[0], i + 1, 0))


class Block:
    """Vectors with their ids and labels, sorted by cell."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, codebooks: tuple[np.ndarray, np.ndarray]):
        self.half = codebooks[0].shape[1]
        halves = vectors[:, : self.half], vectors[:, self.half :]
        codes = [nearest_code(points, centres) for points, centres in zip(halves, codebooks)]
        order = np.lexsort((codes[1], codes[0]))
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        cells, starts = np.unique(codes[0][order] * len(codebooks[1]) + codes[1][order], return_index=True)
        self.cells = dict(zip([divmod(c, len(codebooks[1])) for c in cells.tolist()], zip(starts.tolist(), [*starts[1:].tolist(), len(ids)])))
        self.books = []
        for points, centres, of in zip(halves, codebooks, codes):
            radii = np.zeros(len(centres))
            np.maximum.at(radii, of, np.linalg.norm(points - centres[of], axis=1))
            used = np.unique(of)
            self.books.append((used, centres[used], radii[used]))

    def cells_for(self, vector: np.ndarray) -> Iterator[tuple[float, range]]:
        """The cells' rows, by descending bound on their scores with ``vector``."""
        bounds, codes = [], []
        for part, (used, centres, radii) in zip((vector[: self.half], vector[self.half :]), self.books):
            bound = centres @ part + radii * np.linalg.norm(part)
            order = np.argsort(-bound)
            # Scores are whole numbers, so half a point covers the rounding of both bounds.
            bounds.append(bound[order] + 0.25)
            codes.append(used[order].tolist())
        for bound, i, j in multi_sequence(*bounds):
            if cell := self.cells.get((codes[0][i], codes[1][j])):
                yield bound, range(*cell)


class Found(NamedTuple):
    """Rows found for an anchor so far."""

    scores: np.ndarray
    ids: np.ndarray

    def best(self, low: float, high: float, count: int) -> np.ndarray:
        """Positions of the first ``count`` rows with scores from ``low`` to ``high``; of equal ones, smaller ids first."""
        inside = np.flatnonzero((self.scores >= low) & (self.scores <= high))
        return inside[np.lexsort((self.ids[inside], -self.scores[inside]))[:count]]

    def certified(self, low: float, high: float, count: int, bound: float) -> bool:
        """Whether rows that score ``bound`` at most cannot change the best."""
        if bound < low:
            return True
        inside = self.scores[(self.scores >= low) & (self.scores <= high)]
        return len(inside) >= count and np.partition(inside, -count)[-count] > bound


def search(block: Block, vector: np.ndarray, eligible: np.ndarray, windows: list[tuple[float, float]], count: int, found: Found) -> Found:
    """``found`` with the eligible rows of a block that are among the first ``count`` of a window."""
    waiting, held, due, before = [], 0, 0, found
    for bound, rows in chain(block.cells_for(vector), [(-np.inf, range(0))]):
        if held >= due or bound == -np.inf:
            if held:
                at = np.concatenate(waiting)
                at = at[eligible[at]]
                found = Found(np.append(found.scores, block.vectors[at] @ vector), np.append(found.ids, block.ids[at]))
            if all(found.certified(*window, count, bound) for window in windows):
                break
            waiting, held, due = [], 0, max(_FIRST_ROWS, 2 * due)
        waiting.append(np.arange(rows.start, rows.stop))
        held += len(rows)
    if found is before:
        return found
    best = np.unique(np.concatenate([found.best(*window, count) for window in windows]))
    return Found(found.scores[best], found.ids[best])


def _by_cell(rows: DataFrame, codebooks: tuple[np.ndarray, np.ndarray], blocks: int) -> DataFrame:
    """The rows dealt out to ``blocks`` partitions, each with neighbouring cells."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column(2).flatten().to_numpy().reshape(batch.num_rows, -1)
            half = codebooks[0].shape[1]
            first, second = nearest_code(vectors[:, :half], codebooks[0]), nearest_code(vectors[:, half:], codebooks[1])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(first * len(codebooks[1]) + second)], names=[*batch.schema.names, "cell"])

    placed = rows.select("vec_id", "label", "vector").mapInArrow(place, "vec_id bigint, label int, vector array<bigint>, cell bigint")
    return placed.repartitionByRange(blocks, "cell", F.xxhash64("vec_id")).drop("cell")


def _packed(rows: DataFrame, size: int, more: str = "") -> DataFrame:
    """Rows of ``vec_id``, ``label``, ``vector`` and what ``more`` names, put together by up to ``size``."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, size):
                some = batch.slice(at, size)
                vectors = some.column(2).flatten().to_numpy().astype("<f8").tobytes()
                lists = [pa.array([some.column(i).to_pylist()], pa.list_(some.schema[i].type)) for i in range(some.num_columns) if i != 2]
                yield pa.RecordBatch.from_arrays([*lists, pa.array([vectors], pa.binary())], names=names)

    kinds = ["ids array<bigint>", "labels array<int>", *([more] if more else []), "vectors binary"]
    names = [kind.split()[0] for kind in kinds]
    return rows.mapInArrow(pack, ", ".join(kinds))


def _nearest(blocks: DataFrame, chunks: DataFrame, codebooks: tuple[np.ndarray, np.ndarray], count: int, window: tuple[int, int] | None) -> DataFrame:
    """The first ``count`` rows for each anchor and aim: ``anchor_id``, ``aim``, ``score``, ``vec_id``, ``rank``.

    Without a window, an anchor's one aim is its own label; with one, each of its
    ``aims`` is a positive's score, and other labels count whose scores lie from
    ``window[0]`` to ``window[1]`` percent of it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, tuple[list, Found]] = {}
        for batch in batches:
            for row in range(batch.num_rows):
                ids, labels, vectors, anchor_ids, anchor_labels, aims, anchors = (column[row] for column in batch.columns)
                ids, labels, anchor_ids, anchor_labels = (x.values.to_numpy() for x in (ids, labels, anchor_ids, anchor_labels))
                block = Block(ids, labels, np.frombuffer(vectors.as_buffer(), "<f8").reshape(len(ids), -1), codebooks)
                alike = {label: block.labels == label for label in set(anchor_labels.tolist())}
                points = np.frombuffer(anchors.as_buffer(), "<f8").reshape(len(anchor_ids), -1)
                for anchor, label, vector, scores in zip(anchor_ids.tolist(), anchor_labels.tolist(), points, aims.as_py()):
                    if window:
                        windows = [(-(-window[0] * s // 100), window[1] * s // 100) for s in scores]
                        eligible = ~alike[label]
                    else:
                        windows, eligible = [(-np.inf, np.inf)], alike[label] & (block.ids != anchor)
                    known = found.get(anchor, (None, Found(np.zeros(0), np.zeros(0, "i8"))))[1]
                    found[anchor] = windows, search(block, vector, eligible, windows, count, known)
        for anchor, (windows, rows) in found.items():
            for aim, some in enumerate(windows):
                if len(best := rows.best(*some, count)):
                    yield pa.RecordBatch.from_pydict({"anchor_id": np.full(len(best), anchor), "aim": np.full(len(best), aim, "i4"), "score": rows.scores[best].astype("i8"), "vec_id": rows.ids[best]})

    pairs = blocks.crossJoin(chunks.toDF("anchor_ids", "anchor_labels", "aims", "anchors"))
    rows = pairs.mapInArrow(run, "anchor_id bigint, aim int, score bigint, vec_id bigint")
    order = Window.partitionBy("anchor_id", "aim").orderBy(F.desc("score"), "vec_id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def usable(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id``, ``label`` and ``vector`` (components times ``scale``, rounded down) of the rows that take part."""
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & whole)
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return rows.select(F.col("vec_id").cast("bigint"), F.col("label").cast("int"), scaled.alias("vector"))


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES, window: tuple[int, int] = WINDOW
) -> DataFrame:
    """Hard negatives of each anchor and positive, from rows of ``vec_id``, ``embedding`` and ``label``.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.  Scores are inner products of the
    scaled components; of equal ones, the smaller ``vec_id`` comes first.  Rows
    without an id, a label or components, or with a null or non-finite one, take no
    part; shorter vectors count as ending in zeros.  Of anchor rows with the same
    id, the least counts; as candidates, repeated rows are repeated.
    """
    rows = usable(vectors)
    width, total = rows.agg(F.coalesce(F.max(F.size("vector")), F.lit(0)), F.count(F.lit(1))).first()
    names = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
    if not width:
        return vectors.sparkSession.createDataFrame([], names)
    padded = F.slice(F.concat("vector", F.array_repeat(F.lit(0).cast("bigint"), width)), 1, width)
    rows = store(rows.withColumn("vector", padded), "scaled-vectors")
    sample = np.array([row[0] for row in rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(MAX_FITTED).select("vector").collect()], "f8")
    codebooks = fit_codes(sample[:, : width // 2]), fit_codes(sample[:, width // 2 :])

    blocks = materialize(_packed(_by_cell(rows, codebooks, -(-total // BLOCK_ROWS)), 2 * BLOCK_ROWS))
    anchors = store(earliest_per_key(rows.where(is_anchor), ["vec_id"], ["label", "vector"]), "anchor-vectors")
    chunks = _packed(anchors.select("vec_id", "label", "vector", F.array().cast("array<bigint>").alias("aims")), CHUNK_ROWS, "aims array<array<bigint>>")
    near = store(_nearest(blocks, chunks, codebooks, positives, None), "positives")

    aims = near.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", "score"))).score.alias("aims"))  # few for each anchor
    aimed = anchors.join(aims, F.col("vec_id") == F.col("anchor_id")).select("vec_id", "label", "vector", "aims")
    hard = _nearest(blocks, _packed(aimed, CHUNK_ROWS, "aims array<array<bigint>>"), codebooks, negatives, window)
    pairs = near.select("anchor_id", (F.col("rank") - 1).alias("aim"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    hard = hard.select("anchor_id", "aim", "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    return hard.join(pairs, ["anchor_id", "aim"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
