"""Keep one row per business key: the greatest by an ordering.

Implemented as ``max(struct(order..., payload...))`` per key rather than a
``row_number`` window: the aggregate combines map-side before the shuffle, so
repeated deliveries of a hot key shrink to one row per task before they move,
and no partition ever has to hold a whole key group.  Struct comparison puts
NULL fields lowest, which is the tie rule the jobs want.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PACK = "__latest"


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order_by`` tuple.

    Later columns of ``order_by`` break ties of earlier ones; NULL sorts lowest.
    Rows equal in every column collapse to one.  All columns are kept, in their
    original order.
    """
    keys = list(keys)
    order_by = list(order_by)
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    packed = F.max(F.struct(*[F.col(c) for c in order_by + rest])).alias(_PACK)
    best = df.groupBy(*keys).agg(packed)
    return best.select(*[F.col(k) for k in keys], *[F.col(f"{_PACK}.{c}").alias(c) for c in order_by + rest]).select(
        *df.columns
    )


def earliest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row with the smallest ``order_by`` tuple (NULL lowest)."""
    keys = list(keys)
    order_by = list(order_by)
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    packed = F.min(F.struct(*[F.col(c) for c in order_by + rest])).alias(_PACK)
    best = df.groupBy(*keys).agg(packed)
    return best.select(*[F.col(k) for k in keys], *[F.col(f"{_PACK}.{c}").alias(c) for c in order_by + rest]).select(
        *df.columns
    )
