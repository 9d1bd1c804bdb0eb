"""Fit rows to a stored schema, rescuing what does not fit into ``_rescued_data``.

Columns of the schema are kept (missing ones become NULL).  A value whose type
differs is converted with ``try_cast``; when that fails the column is NULL and
the original value goes to the rescue column as text.  Columns outside the
schema are rescued the same way.  The rescue column is a JSON object of
``name -> text`` and NULL when nothing needed rescuing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

RESCUE_COLUMN = "_rescued_data"
_ENTRY = "struct<k:string,v:string>"


def rescue_to_schema(df: DataFrame, schema: StructType, rescue: str = RESCUE_COLUMN) -> DataFrame:
    cols, entries = [], []
    present = {f.name: f.dataType for f in df.schema.fields}
    for field in schema.fields:
        if field.name == rescue:
            continue
        if field.name not in present:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif present[field.name] == field.dataType:
            cols.append(F.col(field.name))
        else:
            src = F.col(field.name)
            fitted = src.try_cast(field.dataType)
            cols.append(fitted.alias(field.name))
            entries.append(
                F.when(src.isNotNull() & fitted.isNull(), F.struct(F.lit(field.name).alias("k"), src.cast("string").alias("v")))
            )
    declared = set(schema.fieldNames())
    for name in df.columns:
        if name not in declared and name != rescue:
            entries.append(
                F.when(F.col(name).isNotNull(), F.struct(F.lit(name).alias("k"), F.col(name).cast("string").alias("v")))
            )
    if entries:
        kept = F.filter(F.array(*entries), lambda e: e.isNotNull())
        rescued = F.when(F.size(kept) > 0, F.to_json(F.map_from_entries(kept)))
    else:
        rescued = F.lit(None).cast("string")
    return df.select(*cols, rescued.alias(rescue))


def fit_exactly(df: DataFrame, schema: StructType, rescue: str = RESCUE_COLUMN) -> DataFrame:
    """Fit rows to ``schema`` where no value changes: 3.0 fits a whole number, 2.5 and the text '3' do not.

    A value that does not fit becomes NULL in its column.  The rescue column
    holds these and the filled columns outside the schema as a JSON object,
    names in alphabetical order, numbers as numbers; NULL if there are none.
    """
    found = {f.name: f.dataType for f in df.schema.fields if f.name != rescue}
    columns, misfits = [], {name: F.col(name) for name in found if name not in schema.fieldNames()}
    for field in schema.fields:
        source, kind = F.col(field.name), found.get(field.name)
        if kind == field.dataType:
            columns.append(source)
        elif isinstance(kind, NumericType) and isinstance(field.dataType, NumericType):
            value = source.try_cast(field.dataType)
            # Casts to whole numbers stop at the largest one, so values that far out never count as equal.
            inside = F.greatest(F.abs(source.cast("double")), F.abs(value.cast("double"))) < 2.0**63
            fits = F.coalesce(inside & (value.try_cast(kind) == source), F.lit(False))
            columns.append(F.when(fits, value).alias(field.name))
            misfits[field.name] = F.when(~fits, source)
        else:
            columns.append(F.lit(None).cast(field.dataType).alias(field.name))
            if kind is not None:
                misfits[field.name] = source
    rescued = F.to_json(F.struct(*[misfits[name].alias(name) for name in sorted(misfits)])) if misfits else F.lit("{}")
    return df.select(*columns, F.nullif(rescued, F.lit("{}")).alias(rescue))
