"""Slowly changing dimensions.

Type 1 (``scd_type1``): one row per business key.  A known key keeps its
surrogate key and ``start_date``; its other columns are overwritten and
``update_date`` becomes the load time even when nothing changed.  A new key
gets the next surrogate key (in business-key order) and both dates set to the
load time.  Keys missing from the load are left alone (no deletes).

Type 2 (``scd_type2``): one row per version.  Rows are ordered by a sequence
column per key; duplicates of a (key, sequence) collapse, and rows that
contradict each other there are left out, as nobody can tell which is right;
a row equal to the previous kept version in the tracked columns
(NULL equals NULL) is dropped.  Each kept version gets ``valid_from`` (its
sequence), ``valid_to`` (the next kept version's sequence, NULL while open) and
``is_current``.  The result depends only on the set of rows, never on the order
or batching in which they arrived.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.joins import null_safe_condition
from strata.operators.keys import assign_keys, assign_keys_above
from strata.operators.merge import merge_upsert
from strata.session import store


def type1_rows(
    dim: DataFrame | None,
    source: DataFrame,
    key: str,
    surrogate: str,
    as_of: datetime,
    start_col: str = "start_date",
    update_col: str = "update_date",
) -> DataFrame:
    """The dimension rows of one load (one row per ``key``), to be upserted into ``dim``."""
    stamp = F.lit(as_of).cast("timestamp")
    cols = source.columns
    if dim is None:
        new = assign_keys(source, [key], surrogate, 0)
        return new.select(surrogate, *cols, stamp.alias(start_col), stamp.alias(update_col))

    stored = dim.select(
        F.col(key).alias("__key"), F.col(surrogate).alias("__sk"), F.col(start_col).alias("__start")
    )
    # Numbering reads its input more than once, so the load is worked out and looked up only here.
    joined = store(source.join(stored, source[key].eqNullSafe(stored["__key"]), "left").drop("__key"), "type1")
    known = joined.filter(F.col("__sk").isNotNull()).select(
        F.col("__sk").alias(surrogate), *cols, F.col("__start").alias(start_col), stamp.alias(update_col)
    )
    fresh = joined.filter(F.col("__sk").isNull()).select(*cols)
    fresh = assign_keys_above(fresh, [key], surrogate, dim, surrogate).select(
        surrogate, *cols, stamp.alias(start_col), stamp.alias(update_col)
    )
    return known.unionByName(fresh).select(*dim.columns)


def scd_type1(dim: DataFrame | None, source: DataFrame, key: str, surrogate: str, as_of: datetime) -> DataFrame:
    """Apply one load (one row per ``key``) to a type 1 dimension; return the new dimension."""
    return merge_upsert(dim, type1_rows(dim, source, key, surrogate, as_of), [surrogate], check=False)


def one_row_per_version(changes: DataFrame, keys: Sequence[str], sequence: str, tracked: Sequence[str]) -> DataFrame:
    """One row per (keys, sequence) whose rows agree on ``tracked``, where NULL equals NULL; none for the others."""
    keys, tracked = list(keys), list(tracked)
    rest = [c for c in changes.columns if c not in keys and c != sequence]
    packed = F.struct(*[F.col(c) for c in tracked + [c for c in rest if c not in tracked]])
    grouped = changes.groupBy(*keys, sequence).agg(
        F.max(packed).alias("__hi"), F.min(F.struct(*tracked)).alias("__lo_t")
    )
    agreed = grouped.filter(F.struct(*[F.col(f"__hi.{c}") for c in tracked]).eqNullSafe(F.col("__lo_t")))
    return agreed.select(*keys, sequence, *[F.col(f"__hi.{c}").alias(c) for c in rest]).select(*changes.columns)


def with_version_start(changes: DataFrame, keys: Sequence[str], sequence: str, tracked: Sequence[str], out: str = "valid_from") -> DataFrame:
    """The rows of :func:`one_row_per_version`, each with the sequence at which the version that holds it starts."""
    versions = one_row_per_version(changes, keys, sequence, tracked)
    w = Window.partitionBy(*keys).orderBy(sequence)
    attrs = F.struct(*[F.col(c) for c in tracked])
    starts = (F.row_number().over(w) == 1) | ~F.lag(attrs).over(w).eqNullSafe(attrs)
    return versions.withColumn("__starts", starts).withColumn(out, F.max(F.when(F.col("__starts"), F.col(sequence))).over(w)).drop("__starts")


def conflicting_versions(changes: DataFrame, keys: Sequence[str], sequence: str, tracked: Sequence[str]) -> DataFrame:
    """The rows that :func:`one_row_per_version` leaves out."""
    same = [*keys, sequence]
    values = F.struct(*tracked)
    bad = changes.groupBy(*same).agg(F.min(values).alias("__lo"), F.max(values).alias("__hi")).filter(~F.col("__lo").eqNullSafe(F.col("__hi"))).select(*same)
    return changes.join(bad, null_safe_condition(changes, bad, same), "left_semi")


def scd_type2(
    changes: DataFrame,
    keys: Sequence[str],
    sequence: str,
    tracked: Sequence[str],
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
    current: str = "is_current",
) -> DataFrame:
    """Versions of each key with validity ranges, from a keyed change feed."""
    keys, tracked = list(keys), list(tracked)
    versions = one_row_per_version(changes, keys, sequence, tracked)
    w = Window.partitionBy(*keys).orderBy(sequence)
    attrs = F.struct(*[F.col(c) for c in tracked])
    prev = F.lag(attrs).over(w)
    first = F.row_number().over(w) == 1
    kept = versions.withColumn("__changed", first | ~prev.eqNullSafe(attrs)).filter("__changed").drop("__changed")
    nxt = F.lead(sequence).over(w)
    return kept.select(
        *[c for c in versions.columns if c != sequence],
        F.col(sequence).alias(valid_from),
        nxt.alias(valid_to),
        nxt.isNull().alias(current),
    )


def touched_history(history: DataFrame | None, rebuilt: DataFrame, touched: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace the versions of every key in ``touched``, which may have none left; keep the other keys."""
    if history is None:
        return rebuilt
    keys = list(keys)
    kept = history.join(touched, null_safe_condition(history, touched, keys), "left_anti")
    return kept.unionByName(rebuilt.select(*history.columns))
