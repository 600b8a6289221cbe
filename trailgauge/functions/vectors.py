"""Vector operations on arrays of doubles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trailgauge.functions.columns import ColumnOrName


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def dot(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Return the dot product, which equals the cosine similarity for unit vectors."""
    return _array_sum(F.zip_with(a, b, lambda x, y: x * y))


def euclidean_distance(a: ColumnOrName, b: ColumnOrName) -> Column:
    return F.sqrt(_array_sum(F.zip_with(a, b, lambda x, y: F.pow(x - y, 2))))
