"""Lines that many documents share, dropped from all but one of them.

Every long enough line becomes a 128-bit hash of its key with its document and
position.  The hashes are range-partitioned and sorted by document and position,
so each (line, document) pair is met once, at its first occurrence, and even a
line that a third of all documents hold is spread over many partitions.  What
leaves the operator is a small bitmap per document, not text: bit ``i % 64`` of
entry ``i div 64`` tells whether line ``i`` stays, and entries whose 64 lines
all stay are left out.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import store

MIN_CHARS = 20
MIN_DOCUMENTS = 3
_SPACE = " \t\n\x0b\x0c\r"


def lines_of(text: Column) -> Column:
    """The lines of a text; null and empty texts have one empty line."""
    return F.split(F.coalesce(text.cast("string"), F.lit("")), "\n")


def line_key(line: Column) -> Column:
    """The line without white space at its ends and with A-Z in lower case."""
    bare = F.btrim(line, F.lit(_SPACE))
    ascii_only = F.octet_length(bare) == F.char_length(bare)
    return F.when(ascii_only, F.lower(bare)).otherwise(F.translate(bare, string.ascii_uppercase, string.ascii_lowercase))


def keep_bitmaps(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``doc_id``, ``keep`` (map of bitmaps) and ``n_dropped`` of the documents that lose lines.

    A line goes if its key has ``min_chars`` characters or more, at least
    ``min_documents`` documents hold it, and another of them has a larger
    ``doc_id``.  Rows with the same ``doc_id`` count as one document; rows
    without one count as one document below all others.
    """
    lines = docs.select("doc_id", F.posexplode(lines_of(F.col("text"))).alias("at", "line")).select("doc_id", "at", line_key(F.col("line")).alias("key"))
    hashes = lines.where(F.char_length("key") >= min_chars).select(F.xxhash64("key").alias("h"), F.xxhash64(F.lit(1), "key").alias("g"), "doc_id", "at")
    hashed = store(hashes, "line-hashes")
    order = ["h", "g", "doc_id"]
    # Ranges hold whole (line, document) pairs, so numbering them by position takes a sort and no further shuffle.
    nth = F.row_number().over(Window.partitionBy(*order).orderBy("at"))
    firsts = hashed.repartitionByRange(*order).withColumn("nth", nth).where("nth = 1").drop("nth")
    shared = firsts.groupBy("h", "g").agg(F.count(F.lit(1)).alias("documents"), F.max("doc_id").alias("keeper")).where(F.col("documents") >= min_documents)
    # Stored, so that both sides of the join come straight from a shuffle and a hot line's rows can be split.
    shared = store(shared, "shared-lines")
    dropped = hashed.join(shared, ["h", "g"]).where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
    entries = dropped.groupBy("doc_id", F.expr("at div 64").cast("int").alias("entry")).agg(F.expr("~bit_or(shiftleft(1L, at % 64))").alias("bits"))
    return entries.groupBy("doc_id").agg(F.map_from_entries(F.collect_list(F.struct("entry", "bits"))).alias("keep"), F.sum(64 - F.bit_count("bits")).cast("bigint").alias("n_dropped"))


def kept_text(text: Column, keep: Column) -> Column:
    """The lines that a bitmap keeps, joined again; the whole text without a bitmap."""

    def stays(_: Column, at: Column) -> Column:
        bits = F.coalesce(F.element_at(keep, F.floor(at / 64).cast("int")), F.lit(-1).cast("bigint"))
        return F.getbit(bits, at % 64) == 1

    return F.when(keep.isNull(), text).otherwise(F.array_join(F.filter(lines_of(text), stays), "\n"))


def with_bitmaps(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``docs`` and, as one struct column ``_bitmap``, what :func:`keep_bitmaps` says of each row."""
    maps = keep_bitmaps(docs, min_chars, min_documents).select(F.col("doc_id").alias("_of"), F.struct("keep", "n_dropped").alias("_bitmap"))
    return docs.join(maps, F.col("doc_id").eqNullSafe(F.col("_of")), "left").drop("_of")


def drop_shared_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with the shared lines taken out of ``text``; all columns and rows stay."""
    marked = with_bitmaps(docs)
    return marked.withColumn("text", kept_text(F.col("text"), F.col("_bitmap.keep"))).select(*docs.columns)


def line_report(docs: DataFrame) -> DataFrame:
    """Per row: ``doc_id``, ``n_lines``, ``n_dropped`` and ``kept_sha256`` of the text that stays."""
    kept = F.coalesce(kept_text(F.col("text"), F.col("_bitmap.keep")), F.lit(""))
    return with_bitmaps(docs).select(
        "doc_id",
        F.size(lines_of(F.col("text"))).cast("bigint").alias("n_lines"),
        F.coalesce("_bitmap.n_dropped", F.lit(0).cast("bigint")).alias("n_dropped"),
        F.sha2(kept, 256).alias("kept_sha256"),
    )
