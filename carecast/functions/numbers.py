"""Parsing of numbers typed into spreadsheet cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType

from carecast.functions.text import trim_ws

# Plain decimal notation: optional sign, digits, optional '.' followed by digits.
PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?$"
UNPADDED_NUMBER = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"


def parse_number(col: Column | str, data_type: DataType = DoubleType()) -> Column:
    """Trimmed plain-decimal text as ``data_type``; anything else gives null.

    Excess decimals round half up to the scale of a decimal type. NaN, exponents,
    currency signs and words never parse, so a double result is never NaN.
    """
    c = F.col(col) if isinstance(col, str) else col
    t = trim_ws(c)
    # Few cells need trimming, which takes longer than reading the number.
    return F.when(c.rlike(UNPADDED_NUMBER), c.try_cast(data_type)).when(t.rlike(PLAIN_NUMBER), t.try_cast(data_type))


def bad_number(col: Column | str, data_type: DataType = DoubleType()) -> Column:
    """True when the cell holds non-blank text that does not parse as a number."""
    return F.coalesce(parse_number(col, data_type).isNull() & (trim_ws(col) != ""), F.lit(False))
