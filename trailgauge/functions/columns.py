"""Small helpers for building expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def sum_or_zero(value: ColumnOrName) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))


def max_by_weight(value: ColumnOrName, weight: ColumnOrName) -> Column:
    """Aggregate to the value with the largest positive weight, or null if none. Ties go to the smallest value."""
    weight = as_column(weight)
    sort_key = F.struct((-weight).alias("weight"), as_column(value).alias("value"))
    return F.min(F.when(weight > 0, sort_key))["value"]


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    After ``withColumn``, Catalyst inlines an expression into every filter that references it, so a regular expression
    would run several times per row. Generator output is never inlined.
    """
    values = F.struct(*[column.alias(name) for name, column in columns.items()])
    return df.select("*", F.inline(F.array(values)))
