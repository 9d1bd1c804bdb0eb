"""Exact ``row_number`` without funnelling a window group into one task.

``Window.partitionBy(g).orderBy(o)`` sends every row of a group to a single
task.  When the groups are few (order years) or one group holds a large share
of the rows, that task holds a large share of the table.  Instead:

1. range-partition on ``(g, o)`` and sort inside each partition, so a large
   group is spread over many contiguous partitions;
2. tag each row with its partition and its position in that partition
   (``monotonically_increasing_id`` counts rows in partition order);
3. materialise, so sampled range bounds and generated ids survive recomputation;
4. aggregate per (partition, group) the first position and the row count -- a
   table bounded by (partitions + groups) rows -- and turn the counts into
   per-partition offsets with a window over that small table;
5. number = position within the partition slice + rows of the group in
   earlier partitions + start.

The result equals the global ``row_number`` over ``(g, o)`` when ``o`` is a
total order; rows that tie on every ordering column are numbered in an
arbitrary but consistent order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import materialize

_PID = "__pid"
_POS = "__pos"
_FIRST = "__first"
_COUNT = "__count"
_BEFORE = "__before"


def number_rows(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column],
    out: str,
    start: int = 1,
) -> DataFrame:
    """Add ``out`` = 1-based (or ``start``-based) row number within ``partition_by``.

    ``order_by`` holds sort expressions (``F.col(c).desc_nulls_last()`` etc.).
    The output is materialised in the session checkpoint folder.
    """
    partition_by = list(partition_by)
    sort_cols = [F.col(c).asc_nulls_first() for c in partition_by] + list(order_by)
    tagged = (
        df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_POS, F.monotonically_increasing_id() - F.shiftleft(F.col(_PID).cast("bigint"), 33))
    )
    tagged = materialize(tagged)

    summary = tagged.groupBy(_PID, *partition_by).agg(F.min(_POS).alias(_FIRST), F.count(F.lit(1)).alias(_COUNT))
    group_window = Window.partitionBy(*partition_by).orderBy(_PID) if partition_by else Window.orderBy(_PID)
    summary = summary.withColumn(
        _BEFORE,
        F.coalesce(
            F.sum(_COUNT).over(group_window.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).drop(_COUNT)
    # Without groups the summary has one row per partition, a proven bound;
    # with groups the planner decides by its size.
    if not partition_by:
        summary = F.broadcast(summary)

    s = summary.alias("s")
    t = tagged.alias("t")
    cond = F.col(f"t.{_PID}") == F.col(f"s.{_PID}")
    for c in partition_by:
        cond = cond & F.col(f"t.{c}").eqNullSafe(F.col(f"s.{c}"))
    joined = t.join(s, cond, "inner")
    number = F.col(f"t.{_POS}") - F.col(f"s.{_FIRST}") + F.col(f"s.{_BEFORE}") + F.lit(start)
    return joined.select(*[F.col(f"t.{c}") for c in df.columns], number.cast("bigint").alias(out))
