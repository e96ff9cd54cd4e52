"""Lenient text-to-number parsing for the sensor feeds.

The feeds arrive as text and carry every kind of dirt: padding, decimal
commas, ``NaN``, trailing letters, empty strings.  Spark's own casts are
too forgiving for them (``"1d"`` casts to 1.0 and ``"NaN"`` to NaN), so each
reader below accepts an explicit pattern first and only then casts.  All
of them are plain column expressions, so they stay inside whole-stage
codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits, optional decimal point followed by digits.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# Optional sign, digits with an optional decimal point, optional exponent.
SCIENTIFIC_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Coordinates: a decimal number once a comma has been turned into a point.
COORDINATE_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
# Signed whole numbers, used for codes and dates read from text.
WHOLE_NUMBER = r"^[+-]?[0-9]+$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


WHITE_SPACE = " \t\n\r\f\u000b"


def strip_blanks(c: str | Column) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.btrim(_col(c).cast("string"), F.lit(WHITE_SPACE))


def parse_reading(c: str | Column) -> Column:
    """Read a measurement value: `` 2 `` -> 2.0, ``00012`` -> 12.0, ``-1`` -> -1.0.

    ``1,5``, ``NaN``, ``1d``, empty text and null give null.
    """
    s = strip_blanks(c)
    return F.when(s.rlike(PLAIN_DECIMAL), s.try_cast("double"))


def parse_number(c: str | Column) -> Column:
    """Like :func:`parse_reading` but also accepting ``12.`` and exponents."""
    s = strip_blanks(c)
    return F.when(s.rlike(SCIENTIFIC_DECIMAL), s.try_cast("double"))


def parse_coordinate(c: str | Column) -> Column:
    """Read a coordinate written with a decimal comma or point: ``-3,7038`` -> -3.7038."""
    s = strip_blanks(F.translate(_col(c).cast("string"), ",", "."))
    return F.when(s.rlike(COORDINATE_DECIMAL), s.try_cast("double"))


def parse_int(c: str | Column, dtype: str = "int") -> Column:
    """Read a whole number from text after trimming; anything else is null."""
    s = strip_blanks(c)
    return F.when(s.rlike(WHOLE_NUMBER), s.try_cast(dtype))


def strip_replacement_chars(c: str | Column) -> Column:
    """Drop U+FFFD, which Spark's UTF-8 decoder puts where bytes were invalid."""
    return F.regexp_replace(_col(c), "�", "")
