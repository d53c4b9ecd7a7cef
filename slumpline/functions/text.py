"""Column expressions for text keys, blanks, flags and numbers in text.

Staging text compares like the source database did: case-insensitive and
ignoring surrounding spaces and non-breaking spaces, while the original
spelling is kept for output.  Sheet cells are trimmed of all white space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NBSP = "\u00a0"

# Leading or trailing spaces and U+00A0 (staging tables).
_EDGE_SPACES = r"^[ \u00a0]+|[ \u00a0]+$"
# Leading or trailing Unicode white space (sheet cells).
_EDGE_WHITE = r"(?U)^\s+|\s+$"
# A decimal number at the start of a text, optional sign.
LEADING_NUMBER = r"^([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))"
# A whole text that is a plain decimal number.
PLAIN_NUMBER = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)$"

TRUE_WORDS = ("yes", "y", "true", "1")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean(c) -> Column:
    """Trim spaces and U+00A0 from both ends; null stays null."""
    return F.regexp_replace(_col(c), _EDGE_SPACES, "")


def key(c) -> Column:
    """Comparison key for staging text: trimmed of spaces and U+00A0, lower-cased."""
    return F.lower(clean(c))


def blank(c) -> Column:
    """True when null, empty, or only spaces and U+00A0."""
    return F.coalesce(clean(c) == F.lit(""), F.lit(True))


def present(c) -> Column:
    return ~blank(c)


def key_or_null(c) -> Column:
    """Comparison key, or null when the text is blank (so blanks never match)."""
    k = key(c)
    return F.when(k != F.lit(""), k)


def cell_trim(c) -> Column:
    """Trim a sheet cell of white space on both ends."""
    return F.regexp_replace(_col(c), _EDGE_WHITE, "")


def cell_blank(c) -> Column:
    return F.coalesce(cell_trim(c) == F.lit(""), F.lit(True))


def truthy(c) -> Column:
    """Text flag: yes, y, true or 1 (trimmed, any case) is true; anything else false."""
    return F.coalesce(key(c).isin(*TRUE_WORDS), F.lit(False))


def leading_number(c) -> Column:
    """The decimal number that starts the text (after trimming), else null."""
    text = cell_trim(c)
    found = F.regexp_extract(text, LEADING_NUMBER, 1)
    return F.when(found != F.lit(""), found.try_cast("double"))


def plain_number(c) -> Column:
    """The text as a number when it is only a decimal number (after trimming), else null."""
    text = cell_trim(c)
    return F.when(text.rlike(PLAIN_NUMBER), text.try_cast("double"))


def round_half_up(c, places: int = 0) -> Column:
    """Round half away from zero to ``places`` decimals."""
    return F.round(_col(c), places)


def fixed_decimals(c, places: int) -> Column:
    """Print a number with exactly ``places`` decimals (half away from zero), no grouping."""
    return F.regexp_replace(F.format_number(F.round(_col(c), places), places), ",", "")
