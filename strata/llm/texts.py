"""Shared plumbing: run a Python function over every text of a table, task by task."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema


class Memo(dict):
    """Remembers ``make(key)`` for recent keys.

    Holds two generations of up to ``limit`` keys: when the younger is full it
    becomes the older, and keys met again move to the younger.  Memory stays
    bounded while frequent keys are never lost.
    """

    def __init__(self, make: Callable, limit: int = 400_000):
        super().__init__()
        self.make, self.limit, self.older = make, limit, {}

    def __missing__(self, key):
        value = self.older[key] if key in self.older else self.make(key)
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


def _row_key() -> Column:
    """The row's id, if it has one, and a digest of its text: copies have keys of their own, so none is hot."""
    return F.concat_ws(":", F.col("doc_id").cast("string"), F.sha2(F.coalesce(F.col("text").cast("string"), F.lit("")), 256))


def keyed(docs: DataFrame) -> DataFrame:
    """The texts with a key as ``doc_id`` that rows without ids and rows with the same id have too."""
    return docs.select(_row_key().alias("doc_id"), "text")


def drop_keyed(docs: DataFrame, bad: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, whose key is not in ``bad.doc_id``."""
    keys = bad.select(F.col("doc_id").alias("_key")).distinct()
    return docs.withColumn("_key", _row_key()).join(keys, "_key", "left_anti").select(*docs.columns)


def map_texts(docs: DataFrame, start: Callable[[], Callable[[str], tuple]], fields: str) -> DataFrame:
    """Return ``doc_id`` and ``fields`` for each row: ``start()`` gives a task its function of one text.

    Texts are passed whole, null as empty.  Only ``doc_id`` and ``text`` leave the scan.
    """
    schema = T.StructType([docs.schema["doc_id"], *T.StructType.fromDDL(fields).fields])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = start()
        for batch in batches:
            columns = list(zip(*[of(text.as_py() or "") for text in batch.column(1)])) or [[] for _ in arrow.names[1:]]
            made = [pa.array(c, f.type) for c, f in zip(columns, list(arrow)[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), *made], schema=arrow)

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(run, schema)
