"""Keyed upserts expressed as joins and unions (no transactional table format needed).

``merge_upsert``: the source replaces matched target rows whole and adds
unmatched ones; target rows without a match stay.  Keys compare null-safely, so
a NULL key matches itself and is never inserted twice.

``merge_latest``: a row replaces the stored one only if it is newer by an
ordering, so replaying a batch or receiving rows out of order cannot move a
key backwards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.joins import null_safe_condition
from strata.operators.latest import latest_per_key


class DuplicateKeyError(ValueError):
    """The source of an upsert holds two rows with one key."""


def assert_unique(df: DataFrame, keys: Sequence[str]) -> None:
    dupes = df.groupBy(*keys).count().filter(F.col("count") > 1)
    if dupes.limit(1).count():
        raise DuplicateKeyError(f"source rows are not unique on {list(keys)}")


def merge_upsert(target: DataFrame | None, source: DataFrame, keys: Sequence[str], check: bool = True) -> DataFrame:
    """Target rows not matched by the source, plus every source row."""
    keys = list(keys)
    if check:
        assert_unique(source, keys)
    if target is None:
        return source
    kept = target.join(source.select(*keys), null_safe_condition(target, source, keys), "left_anti")
    return kept.unionByName(source.select(*target.columns))


def merge_latest(target: DataFrame | None, source: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Per key keep the greatest row by ``order_by`` across target and source."""
    rows = source if target is None else target.unionByName(source.select(*target.columns))
    return latest_per_key(rows, keys, order_by)
