"""Array helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def explode_positions(df: DataFrame, array_col: Column, keep: list, pos: str = "p", value: str = "e") -> DataFrame:
    """Rows (keep..., pos, value) for each element of a computed array; null or empty arrays give none.

    ``posexplode_outer`` plus a filter on its own output keeps Spark from
    inferring a ``size(array) > 0`` filter and pushing it below the projection
    that computes the array, which would evaluate an expensive array (a parsed
    JSON body, a sample) a second time.
    """
    rows = df.select(*keep, F.posexplode_outer(array_col).alias(pos, value))
    return rows.filter(F.col(pos).isNotNull())
