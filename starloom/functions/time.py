"""Epoch conversions and calendar parts.

Times are epoch milliseconds counted from the UTC epoch; the session runs
in UTC (see ``starloom.session.configure``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def from_epoch_ms(c, truncate: bool = False) -> Column:
    """Epoch milliseconds to a timestamp.

    Keeps the milliseconds, or with ``truncate`` cuts to the whole second
    (``ts div 1000`` seconds after the epoch).
    """
    c = _col(c)
    if truncate:
        whole = F.when(c >= 0, F.floor(c / 1000)).otherwise(F.ceil(c / 1000))
        return F.timestamp_seconds(whole)
    return F.timestamp_millis(c)


def weekday(c, style: str) -> Column:
    """Day of the week in one of three styles.

    ``monday0``: Monday 0 to Sunday 6. ``sunday0``: Sunday 0 to Saturday 6.
    ``name``: short English name (Mon, Tue, ...).
    """
    c = _col(c)
    if style == "monday0":
        return F.weekday(c)
    if style == "sunday0":
        return F.dayofweek(c) - 1
    if style == "name":
        return F.date_format(c, "E")
    raise ValueError(f"unknown weekday style {style!r}")


def calendar_parts(c, weekday_style: str = "monday0") -> dict[str, Column]:
    """Hour, day of month, ISO week, month, calendar year and weekday."""
    c = _col(c)
    return {
        "hour": F.hour(c),
        "day": F.dayofmonth(c),
        "week": F.weekofyear(c),
        "month": F.month(c),
        "year": F.year(c),
        "weekday": weekday(c, weekday_style),
    }
