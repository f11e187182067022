"""Text cleaning for code lists and delimited files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_blanks(c) -> Column:
    """Remove leading and trailing spaces and tabs (``trim`` keeps tabs)."""
    return F.regexp_replace(_col(c), r"^[ \t]+|[ \t]+$", "")


def unquote_label(c) -> Column:
    """Undo quote escaping (``''`` to ``'``) and strip spaces and tabs."""
    return strip_blanks(F.replace(_col(c), F.lit("''"), F.lit("'")))


def split_part(c, sep: str, index: int, limit: int = -1) -> Column:
    """Element ``index`` (from 0) of ``c`` split on the regex ``sep``.

    With ``limit`` the text splits at most ``limit - 1`` times. An index past
    the end gives null instead of an error.
    """
    return F.get(F.split(_col(c), sep, limit), index)
