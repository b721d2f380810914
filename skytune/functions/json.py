"""Strict parsing of JSON texts."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def parse_json(text: Column, schema: str) -> Column:
    """``text`` as ``schema``, or null if it is not exactly one valid JSON value.

    By itself the parser stops after the first value and accepts single quotes
    and NaN.  Inside brackets, whatever follows the first value either breaks
    the array or adds an element.
    """
    options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    values = F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<{schema}>", options)
    # A one-element transform names the parsed array, so it is parsed once.
    return F.get(F.transform(F.array(values), lambda v: F.when(F.size(v) == 1, F.get(v, 0))), 0)
