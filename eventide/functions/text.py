"""Text helpers: control-character trimming, strict integer parsing, tokenizing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020 (controls, tab, space) count as padding.
_PAD = "[\\x00-\\x20]"
INTEGER = "^[+-]?[0-9]+\\z"


def strip_ctl(c: Column) -> Column:
    """Remove U+0000..U+0020 from both ends (Spark's trim only removes spaces)."""
    return F.regexp_replace(c, f"^{_PAD}+|{_PAD}+\\z", "")


def parse_int(c: Column, type_name: str = "int") -> Column:
    """Optional sign and decimal digits, in range for `type_name`; else null."""
    return F.when(c.rlike(INTEGER), c.try_cast(type_name))


def _regex_escape(ch: str) -> str:
    return "\\" + ch if ch in ".^$*+?()[]{}|\\" else ch


def split_tokens(line: Column, sep: str = " ") -> Column:
    """Split on one separator character, dropping trailing empty tokens.

    As in Java's String.split: '' gives one empty token, a line of only
    separators gives none, and empty tokens between separators are kept.
    """
    esc = _regex_escape(sep)
    trimmed = F.regexp_replace(line, f"{esc}+\\z", "")
    return (F.when(line == F.lit(""), F.array(F.lit("")))
            .when(trimmed == F.lit(""), F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, esc, -1)))
