"""Key cleaning and value parsing as Column expressions.

Raw keys carry stray case, padding, tabs, newlines and no-break spaces.
Spark's ``trim`` removes only spaces, so white space here is the Unicode
White_Space property plus the separators U+001C to U+001F.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space plus the information separators U+001C..U+001F.
WHITE_SPACE = r"[\p{IsWhite_Space}\x{1C}-\x{1F}]"
_OUTER_SPACE = rf"^{WHITE_SPACE}+|{WHITE_SPACE}+$"

# A decimal number literal: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_LITERAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Official grade letters and their numeric level; anything else takes the middle default.
GRADE_LEVELS = {"A": 4, "B": 3, "C": 2, "D": 1}
GRADE_DEFAULT = 2

# Full English month names, matched ignoring letter case only.
MONTHS = (
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing white space (Unicode White_Space and U+001C..U+001F)."""
    return F.regexp_replace(_col(c), _OUTER_SPACE, "")


def clean_key(c: Column | str) -> Column:
    """Join key of a district: outer white space removed, then lower-cased; NULL stays NULL."""
    return F.lower(strip_space(c))


def is_malformed_key(clean: Column | str) -> Column:
    """A clean key holding a double quote is malformed; NULL is not."""
    return F.coalesce(F.instr(_col(clean), '"') > 0, F.lit(False))


def grade_code(c: Column | str, levels: Mapping[str, int] = GRADE_LEVELS, default: int = GRADE_DEFAULT) -> Column:
    """Exact grade letter to level; case and white space matter, NULL takes the default."""
    col = _col(c)
    expr = None
    for letter, level in levels.items():
        expr = (F.when(col == letter, F.lit(level)) if expr is None else expr.when(col == letter, F.lit(level)))
    return expr.otherwise(F.lit(default)).cast("int")


def parse_decimal(c: Column | str) -> Column:
    """Text to double when, without outer white space, it is a decimal literal; else NULL."""
    s = strip_space(c)
    return F.when(s.rlike(DECIMAL_LITERAL), s.try_cast("double"))


def month_number(c: Column | str) -> Column:
    """Full English month name (any letter case) to 1..12; padded or abbreviated names give NULL."""
    low = F.lower(_col(c))
    expr = None
    for i, name in enumerate(MONTHS, start=1):
        expr = F.when(low == name, F.lit(i)) if expr is None else expr.when(low == name, F.lit(i))
    return expr.cast("int")
