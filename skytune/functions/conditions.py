"""Weather-code classification and day-part labelling as column expressions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from skytune.rules import CONDITION_CODES, NEUTRAL


def condition_of(code: Column) -> Column:
    """WMO code -> one of six conditions; null and unlisted codes are Neutral."""
    expr = None
    for name, codes in CONDITION_CODES.items():
        test = code.isin(codes)
        expr = F.when(test, F.lit(name)) if expr is None else expr.when(test, F.lit(name))
    return expr.otherwise(F.lit(NEUTRAL))


def day_part_of(hour: Column) -> Column:
    """Hour of day -> Morning (5-11), Day (12-17), Evening (19-22), else Night.

    Hour 18 lies between the Day and Evening ranges and therefore is Night.
    """
    return (F.when(hour.between(5, 11), F.lit("Morning"))
            .when(hour.between(12, 17), F.lit("Day"))
            .when(hour.between(19, 22), F.lit("Evening"))
            .otherwise(F.lit("Night")))
