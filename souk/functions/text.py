"""Text helpers: Unicode-aware trimming, word patterns, masking and tokens.

Everything here returns a Column of built-in expressions, so it stays inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading/trailing white space as Python's str.strip() sees it: the Unicode
# White_Space set plus the ASCII separators 0x1c-0x1f.
_STRIP_RE = r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+$"

# Maximal runs of Unicode letters, digits and underscore.
TOKEN_RE = r"[\p{L}\p{N}_]+"

# Where a token begins or ends.
_EDGE = r"(?:(?<=[\p{L}\p{N}_])(?![\p{L}\p{N}_])|(?<![\p{L}\p{N}_])(?=[\p{L}\p{N}_]))"


def ustrip(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (tabs, newlines too)."""
    return F.regexp_replace(_col(col), _STRIP_RE, "")


def is_blank(col: Column | str) -> Column:
    """True when null or only white space."""
    c = _col(col)
    return c.isNull() | (F.length(ustrip(c)) == 0)


def norm_key(col: Column | str) -> Column:
    """Dictionary key of a word: lower case, trimmed."""
    return F.lower(ustrip(col))


def quote_regex(col: Column) -> Column:
    """Literal regex for a text value (the \\Q...\\E quoting rule)."""
    return F.concat(F.lit("\\Q"), F.replace(col, F.lit("\\E"), F.lit("\\E\\\\E\\Q")), F.lit("\\E"))


def whole_word_pattern(col: Column) -> Column:
    """Case-blind Unicode pattern matching ``col`` between edges of tokens."""
    return F.concat(F.lit("(?iU)" + _EDGE), quote_regex(col), F.lit(_EDGE))


def substring_pattern(col: Column) -> Column:
    """Case-blind Unicode pattern matching ``col`` anywhere."""
    return F.concat(F.lit("(?iU)"), quote_regex(col))


def stars(length: Column) -> Column:
    return F.repeat(F.lit("*"), length)


def tokens(col: Column | str) -> Column:
    """Lower-cased word tokens of a text, in order (repeats kept)."""
    return F.regexp_extract_all(F.lower(_col(col)), F.lit(TOKEN_RE), 0)


def preview(col: Column, n: int = 100) -> Column:
    """First ``n`` characters, followed by '...' when the text is longer."""
    c = F.coalesce(col, F.lit(""))
    return F.concat(F.substring(c, 1, n), F.when(F.length(c) > n, F.lit("...")).otherwise(F.lit("")))


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
