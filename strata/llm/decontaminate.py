"""Benchmark passages in documents, verbatim or reworded, by latent semantic retrieval.

Benchmark items are cut into passages and weighted by TF-IDF, with document
frequencies from the whole corpus.  A randomised singular value decomposition,
computed in two distributed passes over the passages, gives a latent space in
which passages are told apart.  Windows of every document are folded into it and
compared by cosine with the passages of about their own length, so that the text
around a short item does not hide it; most windows are ruled out before, as they
hold too little of the weight that any passage needs.  Each candidate is then
checked word by word: the longest common subsequence must cover most of the
item, and most of its last sentence, which holds the answer.  So is each place
that has one of an item's rarest words, so no verbatim copy is ever missed.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.texts import Memo, drop_keyed, keyed

WINDOW = 32
STRIDE = 8
LATENT = 128
MIN_COSINE = 0.5
# Wherever one of this many rarest words of an item occurs, the item is looked for without regard to cosines.
ANCHORS = 3
MIN_WEIGHT_SHARE = 0.4
MIN_ITEM_SHARE = 0.6
MIN_ANSWER_SHARE = 0.6
# Items searched for in one pass over the documents; more take more passes.
ITEMS_PER_PASS = 20_000
_EDGES = string.punctuation + "«»“”„‘’¿¡…–—"
# Ids of words that no item holds, and of punctuation by itself, which is no word.
_UNKNOWN, _NO_WORD = -1, -2


def words_of(text: str) -> list[str]:
    return [bare for word in text.lower().split() if (bare := word.strip(_EDGES))]


def spans(n: int) -> list[tuple[int, int]]:
    """Windows over ``n`` words; the last ends with them."""
    return [(s, min(s + WINDOW, n)) for s in range(0, max(n - WINDOW, 0) + STRIDE, STRIDE) if s < n and (s == 0 or s + WINDOW - STRIDE < n)]


def common_share(item: np.ndarray, words: np.ndarray) -> float:
    """The longest common subsequence of two id sequences, as a share of ``item``; ids below 0 match nothing.

    One bit per item word: a bit that turns 0 marks a word that is matched.
    """
    masks: dict[int, int] = {}
    for i, word in enumerate(item.tolist()):
        masks[word] = masks.get(word, 0) | 1 << i
    full = (1 << len(item)) - 1
    row = full
    for word in words.tolist():
        if hit := row & masks.get(word, 0) if word >= 0 else 0:
            row = (row + hit | row - hit) & full
    return 1 - row.bit_count() / len(item)


class Group(NamedTuple):
    """Passages of about one length, compared with windows of ``width`` words."""

    width: int
    items: np.ndarray
    latent: np.ndarray
    lengths: np.ndarray
    least_energy: float


class Index:
    """What a task needs to search its documents: vocabulary, weights, latent passages, items."""

    def __init__(self, items: list[tuple]):
        self.item_ids = [item for item, _ in items]
        split = [words_of(text) for _, text in items]
        self.vocabulary = {word: i for i, word in enumerate(dict.fromkeys(w for words in split for w in words))}
        self.items = [np.array([self.vocabulary[w] for w in words], "i4") for words in split]
        # The answer: the words of the last sentence.
        self.answers = [ids[-max(1, len(words_of(re.split(r"[.!?\n]+\s*(?=\S)", text.strip())[-1]))) :] for ids, (_, text) in zip(self.items, items)]
        self.passages = [(i, ids[a:b]) for i, ids in enumerate(self.items) for a, b in spans(len(ids))]

    def ids(self) -> Memo:
        """Word to id, or one of the two ids below 0."""
        return Memo(lambda word: self.vocabulary.get(bare, _UNKNOWN) if (bare := word.strip(_EDGES)) else _NO_WORD)

    def weigh(self, frequencies: np.ndarray, documents: int) -> None:
        # Squared, so that a few rare words outweigh many common ones; the last entry is for id -1.
        self.weights = np.append(np.log((documents + 1) / (frequencies + 1)) ** 2, 0.0).astype("f4")

    def place(self, axes: np.ndarray) -> None:
        """Fold the passages into the latent space."""
        self.axes = np.vstack([axes * self.weights[:-1, None], np.zeros(axes.shape[1])]).astype("f4")
        latent = np.array([self.axes[ids].sum(axis=0) for _, ids in self.passages], "f4")
        lengths = np.linalg.norm(latent, axis=1) + 1e-9
        # A document with the whole item holds its weightiest passage, so a window needs a share of that.
        weightiest: dict[int, float] = {}
        for item, ids in self.passages:
            weightiest[item] = max(weightiest.get(item, 0.0), float((self.weights[ids] ** 2).sum()))
        widths = np.array([-(-len(ids) // STRIDE) * STRIDE for _, ids in self.passages])
        self.groups = []
        for width in np.unique(widths).tolist():
            rows = np.flatnonzero(widths == width)
            items = np.array([self.passages[row][0] for row in rows])
            self.groups.append(Group(width, items, latent[rows], lengths[rows], MIN_WEIGHT_SHARE * min(weightiest[i] for i in items.tolist())))
        self.anchors: dict[int, list[int]] = {}
        for item, ids in enumerate(self.items):
            words = np.unique(ids)
            for word in words[np.argsort(-self.weights[words], kind="stable")[:ANCHORS]].tolist():
                self.anchors.setdefault(word, []).append(item)
        self.anchored = np.zeros(len(self.weights), bool)
        self.anchored[list(self.anchors)] = True

    def candidates(self, ids: np.ndarray) -> Iterator[tuple[int, int]]:
        """Places in a document, and the items that may be there."""
        for place in np.flatnonzero(self.anchored[ids]).tolist():
            for item in self.anchors[int(ids[place])]:
                yield place, item
        energy = np.concatenate([[0.0], np.cumsum(self.weights[ids].astype("f8") ** 2)])
        padded = np.append(ids, np.full(WINDOW, _UNKNOWN, ids.dtype))
        for width, items, latent, lengths, least_energy in self.groups:
            step = width * STRIDE // WINDOW
            starts = np.arange(0, max(len(ids) - width, 0) + step, step)
            starts = starts[(starts == 0) | (starts < len(ids))]
            starts = starts[energy[np.minimum(starts + width, len(ids))] - energy[starts] >= least_energy]
            if len(starts):
                points = self.axes[padded[starts[:, None] + np.arange(width)]].sum(axis=1)
                near = points @ latent.T
                hits = (near >= MIN_COSINE * np.linalg.norm(points, axis=1)[:, None] * lengths) & (near >= MIN_WEIGHT_SHARE * lengths**2)
                windows, passages = np.nonzero(hits)
                yield from zip(starts[windows].tolist(), items[passages].tolist())

    def search(self, ids: np.ndarray) -> Iterator[tuple]:
        """(item id, share of the item, share of the answer) for the items that a document holds."""
        if not len(ids):
            return
        found: dict[int, tuple[float, float]] = {}
        for start, item in self.candidates(ids):
            if item not in found:
                wanted = self.items[item]
                around = ids[max(0, start - len(wanted)) : start + WINDOW + len(wanted)]
                share = common_share(wanted, around)
                if share >= MIN_ITEM_SHARE and (answer := common_share(self.answers[item], around)) >= MIN_ANSWER_SHARE:
                    found[item] = share, answer
        for item, (share, answer) in found.items():
            yield self.item_ids[item], share, answer


def _latent_axes(index: Index, docs: DataFrame) -> np.ndarray:
    """The leading right singular vectors of the passages' TF-IDF matrix."""
    context = docs.sparkSession.sparkContext
    size = len(index.vocabulary)
    width = min(LATENT + 16, size, len(index.passages))
    rows = context.parallelize([ids for _, ids in index.passages], max(1, len(index.passages) // 10_000))
    weights = index.weights

    def total(basis: np.ndarray, back: bool) -> np.ndarray:
        """Sum over passages x of x' (x basis), or of (x basis)' (x basis)."""
        shared = context.broadcast(basis)

        def part(some: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
            made = np.zeros((size if back else width, width))
            for ids in some:
                point = weights[ids] @ shared.value[ids]
                if back:
                    np.add.at(made, ids, weights[ids, None] * point)
                else:
                    made += np.outer(point, point)
            yield made

        return rows.mapPartitions(part).treeReduce(np.add)

    basis = np.random.default_rng(0).standard_normal((size, width))
    for _ in range(2):
        basis = np.linalg.qr(total(basis, back=True))[0]
    strengths, turn = np.linalg.eigh(total(basis, back=False))
    return basis @ turn[:, np.argsort(-strengths)[:LATENT]]


def _document_frequencies(docs: DataFrame, index: Index) -> tuple[np.ndarray, int]:
    """In how many documents each vocabulary word occurs, and the number of documents."""
    size = len(index.vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, counts = index.ids(), np.zeros(size + 1, "i8")
        for batch in batches:
            for text in batch.column(0):
                seen = set(map(ids.__getitem__, (text.as_py() or "").lower().split()))
                seen -= {_UNKNOWN, _NO_WORD}
                counts[list(seen)] += 1
                counts[size] += 1
        yield pa.RecordBatch.from_pydict({"word": np.flatnonzero(counts), "n": counts[counts > 0]})

    table = docs.select(F.col("text").cast("string")).mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n")).toPandas()
    frequencies = np.zeros(size + 1, "i8")
    frequencies[table["word"]] = table["n"]
    return frequencies[:-1], int(frequencies[-1])


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id``, ``item_share`` and ``answer_share`` of documents that hold a benchmark item.

    ``benchmark`` has ``item_id`` and ``text``.  It is a stated set of questions
    and is searched for in passes of ``ITEMS_PER_PASS``.  Null, empty and
    wordless texts and items match nothing; repeated rows are each reported.
    """
    spark = docs.sparkSession
    items = benchmark.select("item_id", F.col("text").cast("string").alias("text")).where("text IS NOT NULL")
    passes = max(1, -(-items.count() // ITEMS_PER_PASS))
    ids = docs.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()
    schema = f"doc_id {ids[0]}, item_id {ids[1]}, item_share double, answer_share double"
    found = []
    for part in range(passes):
        some = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == part).toPandas()
        index = Index([(i, text) for i, text in zip(some["item_id"].tolist(), some["text"]) if words_of(text)])
        if not index.items:
            continue
        index.weigh(*_document_frequencies(docs, index))
        index.place(_latent_axes(index, docs))
        found.append(docs.select("doc_id", F.col("text").cast("string")).mapInArrow(_searcher(spark.sparkContext.broadcast(index)), schema))
    return reduce(DataFrame.union, found) if found else spark.createDataFrame([], schema)


def _searcher(shared):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        ids = index.ids()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = np.array(list(map(ids.__getitem__, (text.as_py() or "").lower().split())), "i4")
                rows += [(doc_id, *hit) for hit in index.search(words[words != _NO_WORD])]
            if rows:
                yield pa.RecordBatch.from_pydict(dict(zip(("doc_id", "item_id", "item_share", "answer_share"), map(list, zip(*rows)))))

    return search


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, whose text holds no benchmark item; ids do not matter."""
    return drop_keyed(docs, find_leaks(keyed(docs), benchmark))
