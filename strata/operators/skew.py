"""Hot keys and salted lookups: keep one key's rows from landing in one task.

A *hot key* holds at least ``share`` of the rows of a column; there can be at
most ``1 / share`` of them, so the list is small enough to broadcast.  Finding
them costs one partial aggregate over the key column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_HOT_SHARE = 0.001
DEFAULT_SALTS = 64
SALT = "__salt"


def hot_keys(df: DataFrame, key: str, share: float = DEFAULT_HOT_SHARE) -> DataFrame:
    """Keys holding at least ``share`` of the non-NULL rows (at most 1/share keys)."""
    counts = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    total = counts.agg(F.sum("__n").alias("__total"))
    return counts.crossJoin(F.broadcast(total)).filter(F.col("__n") >= F.col("__total") * share).select(key)


def salted_lookup(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_id: str,
    how: str = "left",
    detect_from: DataFrame | None = None,
    share: float = DEFAULT_HOT_SHARE,
    salts: int = DEFAULT_SALTS,
) -> DataFrame:
    """Join many left rows to (at most one) right row per key, spreading hot keys.

    Left rows of a hot key go to one of ``salts`` buckets by a hash of
    ``left_id``; the right row of each hot key is copied into every bucket
    (at most ``salts / share`` extra rows in total).  Rows without a key match
    nothing and are spread over the buckets too.  Other keys use bucket 0,
    so the join is one shuffle on (key, bucket).  ``detect_from`` names a
    cheaper input to find hot keys in (e.g. the raw rows behind ``left``).
    """
    source = detect_from if detect_from is not None else left
    hot = F.broadcast(hot_keys(source, key, share).withColumn("__hot", F.lit(True)))
    lsalted = left.join(hot, key, "left").withColumn(
        SALT, F.when(F.col("__hot") | F.col(key).isNull(), F.pmod(F.xxhash64(left_id), F.lit(salts))).otherwise(F.lit(0)).cast("int")
    ).drop("__hot")
    rsalted = right.join(hot, key, "left").withColumn(
        SALT,
        F.explode(F.when(F.col("__hot"), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))),
    ).drop("__hot")
    return lsalted.join(rsalted, [key, SALT], how).drop(SALT)
