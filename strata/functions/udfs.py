"""Named functions callable from SQL and from the DataFrame API.

The discount is a SQL function, so Catalyst inlines it into generated code.
The brand upper-caser is a Python function (full Unicode case mapping, where
one letter may become several: ``straße`` -> ``STRASSE``), vectorised through
Arrow so it runs on batches of rows rather than one row at a time.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

DISCOUNT_FUNCTION = "discount_price"
UPPER_FUNCTION = "upper_brand"

# Share of the list price a customer pays after the standard discount.
DISCOUNT_FACTOR = "0.90"


def register_discount_function(spark: SparkSession, name: str = DISCOUNT_FUNCTION) -> str:
    """Define ``name(price DOUBLE) -> DOUBLE`` = price * 0.90, unrounded, NULL-safe."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(p_price DOUBLE) "
        f"RETURNS DOUBLE RETURN p_price * {DISCOUNT_FACTOR}"
    )
    return name


@F.pandas_udf(StringType())
def _upper_batch(values: pd.Series) -> pd.Series:
    return values.str.upper()


def register_upper_function(spark: SparkSession, name: str = UPPER_FUNCTION) -> str:
    """Register the Arrow-batched Unicode upper-caser under ``name`` for SQL."""
    spark.udf.register(name, _upper_batch)
    return name
