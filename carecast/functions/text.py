"""String expressions: white-space trimming, the child key and display names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters: tab to carriage return, space, next line,
# no-break space, ogham space mark, en quad to hair space, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic space.
UNICODE_WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def trim_ws(col: Column | str) -> Column:
    """Strip leading and trailing Unicode white space; null stays null."""
    return F.btrim(_col(col), F.lit(UNICODE_WHITE_SPACE))


def ascii_letters(col: Column | str) -> Column:
    """Keep only the ASCII letters A-Z and a-z."""
    return F.regexp_replace(_col(col), "[^A-Za-z]+", "")


def child_key(first_name: Column | str, last_name: Column | str) -> Column:
    """Case-sensitive key that matches a child across the two spreadsheets.

    It is the ASCII letters of the first name followed by those of the last name, so
    digits, accents, spaces, hyphens and apostrophes are dropped. Null if either name is.
    """
    name = F.concat(_col(first_name), _col(last_name))
    # Most names hold letters only; testing for that takes half the time of a replacement.
    return F.when(name.rlike(r"\A[A-Za-z]*\z"), name).otherwise(ascii_letters(name))


def display_name(first_name: Column | str, last_name: Column | str) -> Column:
    """'first last'; null if either part is null."""
    return F.concat(_col(first_name), F.lit(" "), _col(last_name))


def is_blank(col: Column | str) -> Column:
    """True when the value is null or only white space."""
    c = _col(col)
    return c.isNull() | (trim_ws(c) == "")


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
