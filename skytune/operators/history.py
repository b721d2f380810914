"""Tables as they were known at the end of a day.

A change feed is reduced to one version per key and day on which it changed,
with the span of days for which that version was the newest.  Rows then find
what was known on their own day by an equi-join on the key and a range test.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

SPAN = ["known_from", "known_to"]


def daily_versions(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The last row of each key and day by ``order``, whose first column is its time.

    ``known_from`` is the row's day and ``known_to`` the first later day with
    another one, or null.  Rows replaced on the same day are dropped map-side.
    """
    cols = [c for c in rows.columns if c not in keys]
    last = rows.groupBy(*keys, F.to_date(order[0]).alias("known_from")).agg(
        F.max_by(F.struct(*cols), F.struct(*order)).alias("w"))
    later = F.lead("known_from").over(Window.partitionBy(*keys).orderBy("known_from"))
    return last.withColumn("known_to", later).select(*keys, "w.*", *SPAN)


def known_on(day: Column) -> Column:
    """True where the version of ``daily_versions`` is the newest at the end of ``day``."""
    return (F.col("known_from") <= day) & (F.col("known_to").isNull() | (day < F.col("known_to")))
