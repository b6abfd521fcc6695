"""Text and time expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() sees it: Unicode White_Space plus the
# separators U+001C..U+001F.
WHITESPACE_CLASS = (
    r"[\t\n\x0b\f\r \x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)
STRIP_PATTERN = rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"

# The nine characters that are not allowed in file names, and their stand-in.
UNSAFE_CHARS = '\\/*?:"<>|'
SAFE_CHAR = "_"

# Decimal text forms of an epoch second.
_PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]*)?$"
_FRACTION_ONLY = r"^[+-]?\.[0-9]+$"
_EXPONENT_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)[eE][+-]?[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing white space, Unicode-aware."""
    return F.regexp_replace(_col(c), STRIP_PATTERN, "")


def created_seconds(c: Column | str) -> Column:
    """Epoch second from its text: a decimal number truncated toward zero.

    Integer and plain decimal text is cut at the point exactly, with no
    floating-point step; exponent forms (as JSON floats come back) go through
    a decimal cast. Anything else, and null, gives null.
    """
    s = _col(c)
    return (
        F.when(s.rlike(_PLAIN_NUMBER),
               F.regexp_extract(s, r"^([+-]?[0-9]+)", 1).try_cast("bigint"))
        .when(s.rlike(_FRACTION_ONLY), F.lit(0).cast("bigint"))
        .when(s.rlike(_EXPONENT_NUMBER),
              s.try_cast("decimal(38,9)").try_cast("bigint"))
    )


def safe_name(c: Column | str) -> Column:
    """Replace each character that file systems reject with an underscore."""
    return F.translate(_col(c), UNSAFE_CHARS, SAFE_CHAR * len(UNSAFE_CHARS))
