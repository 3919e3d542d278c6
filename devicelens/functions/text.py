"""Lenient parsing of raw capture text.

Capture exports hold numbers as text with junk tokens ('N/A', 'bad', '-', 'NaN', ...),
flags written as '1', '1.0', 'TRUE' or 'x', and blank cells. ANSI mode would fail on a
plain cast, so every parse goes through ``try_cast`` behind a strict decimal pattern.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign, fraction and exponent; nothing else
# (no 'inf', no 'NaN', no Java suffixes such as '1d').
DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
# Empty, or white space only (Unicode-aware, like Python's \s).
BLANK_PATTERN = r"(?U)^\s*$"
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column | str) -> Column:
    """Empty or all-white-space text becomes null; any other text is kept byte for byte."""
    c = _col(c)
    return F.when(~c.rlike(BLANK_PATTERN), c)


def nan_to_null(c: Column | str) -> Column:
    """Floating NaN becomes null (pandas treats both as missing, Spark does not)."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def parse_decimal(c: Column | str) -> Column:
    """Text to double: surrounding blanks ignored, anything not a decimal number is null."""
    c = _col(c)
    trimmed = F.regexp_replace(c.cast("string"), _EDGE_SPACE, "")
    return F.when(trimmed.rlike(DECIMAL_PATTERN), trimmed.try_cast("double"))


def coerce_flag(c: Column | str) -> Column:
    """Flag text to int: parsed number truncated toward zero; junk or missing gives 0."""
    return F.coalesce(parse_decimal(c).try_cast("int"), F.lit(0))


def canonical_version(c: Column | str, sentinel: float = -2.0) -> Column:
    """Number rendered with one decimal ('771' and '771.0' -> '771.0'); junk -> sentinel."""
    parsed = F.coalesce(parse_decimal(c), F.lit(float(sentinel)))
    return F.format_string("%.1f", parsed)
