"""Text labels for weather and forecasts.

Numbers are rounded half to even from the exact binary value of the double
(``0.25`` -> ``0.2``, ``2.5`` -> ``2``, ``-0.4`` -> ``-0``), which is what the
pattern form of ``format_number`` does.  ``format_string('%.1f')`` rounds
differently and must not be used here.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def fixed(x: Column, decimals: int) -> Column:
    """Half-even rounding of the exact value to ``decimals`` places, as text."""
    pattern = "0" if decimals == 0 else "0." + "0" * decimals
    return F.call_function("format_number", x, F.lit(pattern))


def shortest(x: Column) -> Column:
    """Shortest round-trip decimal text of a double, with at least one decimal, never in powers of ten."""
    text = x.cast("string")
    plain = F.rtrim(text.try_cast("decimal(38,18)").cast("string"), F.lit("0"))
    plain = F.when(plain.endswith("."), F.concat(plain, F.lit("0"))).otherwise(plain)
    return F.when(text.contains("E"), F.coalesce(plain, text)).otherwise(text)


def weather_description(condition: Column, temperature: Column, wind: Column) -> Column:
    """'<condition> | <t>°C | Wind <w> km/h' with one decimal each."""
    return F.concat(condition, F.lit(" | "), fixed(temperature, 1), F.lit("°C | Wind "),
                    fixed(wind, 1), F.lit(" km/h"))


def temperature_label(temperature: Column) -> Column:
    """'<t>°' at whole degrees."""
    return F.concat(fixed(temperature, 0), F.lit("°"))


def wind_label(condition: Column, wind: Column, offline: Column) -> Column:
    """'<condition> | <wind> km/h' with the wind unrounded; the offline default prints '10'."""
    text = F.when(offline, F.lit("10")).otherwise(shortest(wind))
    return F.concat(condition, F.lit(" | "), text, F.lit(" km/h"))


def whole_or_zero(x: Column) -> Column:
    """Forecast temperature at whole degrees; a null or zero value (also -0.0) prints '0'."""
    return F.when(x.isNull() | (x == 0.0), F.lit("0")).otherwise(fixed(x, 0))


def forecast_temps(tmax: Column, tmin: Column) -> Column:
    """'<max>° / <min>°'."""
    return F.concat(whole_or_zero(tmax), F.lit("° / "), whole_or_zero(tmin), F.lit("°"))


def date_label(date_text: Column) -> Column:
    """'Fri 06 Feb' for an ISO date text, else the text unchanged."""
    parsed = F.try_to_date(date_text, "yyyy-MM-dd")
    return F.coalesce(F.date_format(parsed, "EEE dd MMM"), date_text)
