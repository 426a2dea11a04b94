"""Measures stored as text (height, mass) and their strict parsing.

A measure is missing when it is null or exactly ``'unknown'`` (case-sensitive). Mass
may carry thousands commas, which are removed before anything else; height never
loses its commas. Any other text must be a decimal number (optional sign, digits,
optional fraction and exponent, outer white space ignored); ``'NaN'``, ``'n/a'``,
``''``, ``'Unknown'`` or ``'180cm'`` fail the job instead of turning into nulls.
Values are read exactly, at six decimal places (half away from zero beyond that).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The sentinel meaning "not known" in stored text.
UNKNOWN = "unknown"

# A decimal number as accepted by the marts.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# Working type for parsed measures. Stored texts have at most 20 characters; it holds them
# exactly up to 20 digits before and 18 after the point. Numbers beyond that fail.
MEASURE_TYPE = "decimal(38,18)"


def known_text(text: Column, sentinel: str = UNKNOWN) -> Column:
    """True when the text is present and not the sentinel."""
    return text.isNotNull() & (text != F.lit(sentinel))


def strip_commas(text: Column) -> Column:
    """The text with every comma removed."""
    return F.regexp_replace(text, ",", "")


def known_mass_text(mass: Column) -> Column:
    """True when mass, commas removed, is present and not ``'unknown'``."""
    return known_text(strip_commas(mass))


def is_decimal_text(text: Column) -> Column:
    """True when the text reads as a decimal number that fits the working type."""
    return text.rlike(DECIMAL_TEXT) & text.try_cast(MEASURE_TYPE).isNotNull()


def strict_decimal(text: Column, what: str) -> Column:
    """Parse decimal text exactly; anything else raises an error naming the value."""
    return F.when(is_decimal_text(text), text.try_cast(MEASURE_TYPE)).otherwise(
        F.raise_error(F.concat(F.lit(f"{what} is not a decimal number: '"), text, F.lit("'"))))


def parse_measure(text: Column, what: str = "measure", strip: bool = False) -> Column:
    """Known measure text as an exact decimal; null when missing; error when bad."""
    if strip:
        text = strip_commas(text)
    return F.when(known_text(text), strict_decimal(text, what))


def parse_height(height: Column) -> Column:
    """Known height as an exact decimal; commas are not removed."""
    return parse_measure(height, "height")


def parse_mass(mass: Column) -> Column:
    """Known mass as an exact decimal, thousands commas removed first."""
    return parse_measure(mass, "mass", strip=True)


def bad_measure_text(text: Column, strip: bool = False) -> Column:
    """True for known measure text that would abort a mart build."""
    if strip:
        text = strip_commas(text)
    return known_text(text) & ~F.coalesce(is_decimal_text(text), F.lit(False))


def to_money(value: Column) -> Column:
    """Round half away from zero to 2 places and store as ``decimal(10,2)``.

    The cast is ANSI: a value beyond ``decimal(10,2)`` fails the job.
    """
    return F.round(value, 2).cast("decimal(10,2)")
