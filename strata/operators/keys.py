"""Surrogate keys: dense, reproducible integers above the stored maximum."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.numbering import number_rows


def max_key(dim: DataFrame | None, key: str) -> int:
    """Highest key issued so far; 0 for a missing or empty dimension."""
    if dim is None:
        return 0
    value = dim.agg(F.max(key)).first()[0]
    return int(value) if value is not None else 0


def assign_keys_above(df: DataFrame, order_by: Sequence[str], out: str, dim: DataFrame | None, key: str) -> DataFrame:
    """Like ``assign_keys`` with the offset taken from ``dim``'s highest ``key``.

    The maximum stays a one-row aggregate broadcast to the numbered rows, so it
    never travels through the driver.
    """
    numbered = assign_keys(df, order_by, out, 0)
    if dim is None:
        return numbered
    top = dim.agg(F.coalesce(F.max(key), F.lit(0)).cast("bigint").alias("__top"))
    return numbered.crossJoin(F.broadcast(top)).withColumn(out, F.col(out) + F.col("__top")).drop("__top")


def assign_keys(df: DataFrame, order_by: Sequence[str], out: str, offset: int = 0) -> DataFrame:
    """Add ``out`` = offset + 1-based position of the row in ``order_by`` order.

    Positions come from ``number_rows``, which never sends all rows to one
    task, so issuing keys for a very large first load stays parallel.
    """
    return number_rows(df, [], [F.col(c).asc_nulls_first() for c in order_by], out, start=offset + 1)
