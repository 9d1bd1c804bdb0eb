"""Importance resampling: draw documents as likely under target text as under raw text.

Words and word pairs are hashed into buckets.  Two bag-of-buckets models are
counted, one over labelled good documents, one over the whole corpus.  A
document's weight is the log of the ratio of its likelihoods; adding Gumbel
noise and taking the largest keys draws documents without replacement, in
proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.texts import Memo, map_texts
from strata.operators.numbering import number_rows

BUCKETS = 1 << 14
SHARE = 0.8
# The target model is fitted to at most this many labelled good documents, chosen by hash.
MAX_TARGET_DOCUMENTS = 50_000


def _word_hashes() -> Memo:
    return Memo(lambda word: crc32(word.encode()))


def buckets(text: str, hashes: Memo) -> np.ndarray:
    """The buckets of a text's words and word pairs, repeats included."""
    words = np.array(list(map(hashes.__getitem__, text.lower().split())), "u8")
    pairs = words[:-1] * np.uint64(0x9E3779B1) + words[1:]
    return (np.concatenate([words, pairs ^ (pairs >> np.uint64(29))]) % np.uint64(BUCKETS)).astype("i8")


def count_buckets(docs: DataFrame, good: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Bucket counts over ``good`` documents and over all ``docs``."""
    marked = docs.join(F.broadcast(good.select("doc_id").withColumn("good", F.lit(True))), "doc_id", "left")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, counts = _word_hashes(), np.zeros((2, BUCKETS), "i8")
        for batch in batches:
            for text, is_good in zip(batch.column(0), batch.column(1).to_pylist()):
                found = np.bincount(buckets(text.as_py() or "", hashes), minlength=BUCKETS)
                counts[1] += found
                if is_good:
                    counts[0] += found
        yield pa.RecordBatch.from_pydict({"bucket": np.arange(BUCKETS), "good": counts[0], "total": counts[1]})

    rows = marked.select(F.col("text").cast("string"), "good").mapInArrow(count, "bucket bigint, good bigint, total bigint")
    table = rows.groupBy("bucket").agg(F.sum("good").alias("good"), F.sum("total").alias("total")).toPandas().set_index("bucket")
    table = table.reindex(range(BUCKETS), fill_value=0)
    return table["good"].to_numpy("f8"), table["total"].to_numpy("f8")


def log_weights(docs: DataFrame, good: DataFrame) -> DataFrame:
    """``doc_id`` and ``log_weight`` of every row; texts without words weigh 0."""
    target, raw = (np.log((counts + 1) / (counts + 1).sum()) for counts in count_buckets(docs, good))
    ratio = target - raw

    def start():
        hashes = _word_hashes()
        return lambda text: (float(ratio[buckets(text, hashes)].sum()),)

    return map_texts(docs, start, "log_weight double")


def resample(docs: DataFrame, labels: DataFrame, share: float = SHARE, seed: int = 0) -> DataFrame:
    """Draw ``share`` of the rows: ``doc_id``, ``log_weight``, ``sample_key`` and ``sample_rank`` from 1.

    ``labels`` has ``doc_id`` and ``quality`` (1: good).  The noise is a hash of
    ``doc_id`` and ``seed``, so a lost task draws the same again.  Ties go to
    smaller ids; rows that repeat an id are drawn or left each for itself.
    """
    good = labels.where("quality = 1").select("doc_id").distinct().orderBy(F.xxhash64("doc_id")).limit(MAX_TARGET_DOCUMENTS)
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) + 0.5) / float(1 << 53)
    keyed = log_weights(docs, good).withColumn("sample_key", F.col("log_weight") - F.log(-F.log(uniform)))
    ranked = number_rows(keyed, [], [F.col("sample_key").desc(), F.col("doc_id").asc_nulls_last()], "sample_rank")
    size = ranked.agg(F.ceil(F.count(F.lit(1)) * share).alias("size"))
    return ranked.join(F.broadcast(size), F.col("sample_rank") <= F.col("size")).drop("size")
