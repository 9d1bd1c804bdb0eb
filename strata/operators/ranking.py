"""Ranking within groups: dense rank, rank with gaps and row number.

All three are computed without a single-task window per group (see
``strata.operators.numbering``):

* row number -- ``number_rows`` over the rows, with a tiebreak;
* rank       -- the row number of the first row of each tie group, i.e.
  1 + rows with a strictly better value, joined back on the value;
* dense rank -- ``number_rows`` over the *distinct* values of each group,
  joined back on the value.

The ordering value is compared null-safely, so NULL values form one tie group
(placed last when ranking descending, as ``desc_nulls_last`` does).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.numbering import number_rows

DENSE = "dense_rank"
RANK = "rank"
ROW_NUMBER = "row_number"


def _value_order(value: str, descending: bool) -> Column:
    c = F.col(value)
    return c.desc_nulls_last() if descending else c.asc_nulls_last()


def _join_on_values(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    r = rows.alias("r")
    t = table.alias("t")
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(f"r.{k}").eqNullSafe(F.col(f"t.{k}"))
    extra = [c for c in table.columns if c not in keys]
    return r.join(t, cond, "left").select(*[F.col(f"r.{c}") for c in rows.columns], *[F.col(f"t.{c}") for c in extra])


def rank_within(
    df: DataFrame,
    partition_by: Sequence[str],
    value: str,
    methods: dict[str, str],
    descending: bool = True,
    tiebreak: Sequence[str] = (),
) -> DataFrame:
    """Add ranking columns; ``methods`` maps output column -> DENSE | RANK | ROW_NUMBER.

    ``tiebreak`` orders rows that tie on ``value``; it affects ROW_NUMBER only.
    Rank columns are ``int`` like Spark's ranking functions.
    """
    partition_by = list(partition_by)
    keys = partition_by + [value]
    wanted = set(methods.values())
    unknown = wanted - {DENSE, RANK, ROW_NUMBER}
    if unknown:
        raise ValueError(f"unknown ranking methods: {sorted(unknown)}")

    rows = df
    rn_col = next((o for o, m in methods.items() if m == ROW_NUMBER), "__row_number")
    if RANK in wanted or ROW_NUMBER in wanted:
        order = [_value_order(value, descending)] + [F.col(c).asc_nulls_first() for c in tiebreak]
        rows = number_rows(df, partition_by, order, rn_col)

    ties = None
    if RANK in wanted:
        ties = rows.groupBy(*keys).agg(F.min(rn_col).alias("__rank"))
    if DENSE in wanted:
        distinct_values = (ties.select(*keys) if ties is not None else df.select(*keys).distinct())
        dense = number_rows(distinct_values, partition_by, [_value_order(value, descending)], "__dense")
        ties = dense if ties is None else _join_on_values(ties, dense, keys)
    if ties is not None:
        rows = _join_on_values(rows, ties, keys)

    outputs = []
    for out, method in methods.items():
        src = {DENSE: "__dense", RANK: "__rank", ROW_NUMBER: rn_col}[method]
        outputs.append(F.col(src).cast("int").alias(out))
    return rows.select(*df.columns, *outputs)
