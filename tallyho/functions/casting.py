"""Lenient numeric casts.

Raw quantity text is turned into a double without ever failing the job: text
that is not a number becomes NULL. Surrounding blanks are ignored; a decimal
number with optional sign, fraction, exponent and trailing d/D/f/F parses;
``NaN`` and ``Infinity`` parse; anything else ('1,000', '1_000', 'abc', 'inf',
'0x1p3', '') is NULL. Spark's ``try_cast`` would take more spellings, so the text
is matched first. A plain ``cast`` raises under ANSI mode instead, so it is
never used on raw text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUMBER = r"^[\x00-\x20]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[dDfF]?|NaN|Infinity)[\x00-\x20]*\z"


def lenient_double(column: str | Column, to: str = "double") -> Column:
    """``column`` as a number of type ``to``, NULL where it does not parse."""
    col = F.col(column) if isinstance(column, str) else column
    text = col.cast("string")
    return F.when(text.rlike(NUMBER), text.try_cast(to))


def lenient_cast(df: DataFrame, column: str, to: str = "double") -> DataFrame:
    """Replace ``column`` in place by its lenient numeric value."""
    return df.withColumn(column, lenient_double(column, to))
