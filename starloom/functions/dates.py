"""Date decoding for arrival records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.numbers import to_int_toward_zero


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def from_sas_days(c) -> Column:
    """Days since 1960-01-01 (a number) to a date; null stays null."""
    return F.date_add(F.lit("1960-01-01").cast("date"), to_int_toward_zero(c))


def parse_mdy(c) -> Column:
    """Month-day-year digits (``MMddyyyy``) to a date.

    ``D/S``, impossible dates such as 02302016 and any other text give null.
    """
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]{8}\z"), F.try_to_date(c, "MMddyyyy"))
