"""Text cleaning expressions shared by the reports and matchers.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The white space the jobs trim and test for: space, tab, carriage return and
# line feed.
WHITESPACE = " \t\r\n"
_WS_CLASS = "[ \\t\\r\\n]"


def col_(c) -> Column:
    """A column from a name or a column."""
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c) -> Column:
    """Remove white space from both ends; NULL stays NULL."""
    return F.btrim(col_(c), F.lit(WHITESPACE))


def is_blank(c) -> Column:
    """Non-empty text made only of white space."""
    c = col_(c)
    return (c != F.lit("")) & (trim_ws(c) == F.lit(""))


def is_padded(c) -> Column:
    """Text with visible content that starts or ends with white space."""
    c = col_(c)
    return (trim_ws(c) != F.lit("")) & c.rlike(f"^{_WS_CLASS}|{_WS_CLASS}\\z")


def has_non_ascii(c) -> Column:
    """True when some code point is above 127."""
    return col_(c).rlike("[^\\x00-\\x7F]")


def normalized_email(c) -> Column:
    """E-mail trimmed and lower-cased; NULL when NULL or empty after trimming."""
    e = F.lower(trim_ws(c))
    return F.when(e != F.lit(""), e)


def ascii_digits(c) -> Column:
    """Only the ASCII digits 0-9 of a text, in order; NULL stays NULL."""
    return F.regexp_replace(col_(c), "[^0-9]", "")


def code_point_length(c) -> Column:
    """Length of a text in code points."""
    return F.char_length(col_(c))


def name_key(first, last) -> Column:
    """First and last name trimmed, lower-cased, NULL as '', joined by a space."""
    def part(x):
        return F.coalesce(F.lower(trim_ws(x)), F.lit(""))
    return F.concat(part(first), F.lit(" "), part(last))
