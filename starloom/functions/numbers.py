"""Numeric conversions with the rounding rules the models need."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_whole(c) -> Column:
    """Round to a whole number, halves away from zero, as decimal(18,0).

    This is how a scale-0 numeric column stores a fractional value:
    218.5 becomes 219 and -0.5 becomes -1. Null stays null.
    """
    return F.round(_col(c).cast("double"), 0).cast("decimal(18,0)")


def to_int_toward_zero(c) -> Column:
    """A number, or numeric text, to int, dropping any fraction toward zero.

    Text that is not a number, and values out of int range, give null.
    """
    as_double = _col(c).try_cast("double")
    return F.when(
        as_double.between(-2147483648.0, 2147483647.0),
        as_double.try_cast("int"),
    )


def digits_to_int(c) -> Column:
    """Text of optional sign and decimal digits to int; anything else null."""
    c = _col(c)
    return F.when(c.rlike(r"^[+-]?[0-9]+\z"), c.try_cast("int"))


def percent_half_up(part, whole) -> Column:
    """``part / whole * 100`` rounded half up to two decimals, decimal(5,2).

    Computed in integer hundredths, so ties round exactly:
    one of three gives 33.33, three of four 75.00. A zero or null whole
    gives null.
    """
    part = _col(part).cast("long")
    whole = _col(whole).cast("long")
    hundredths = F.floor(
        (part.cast("decimal(38,0)") * 20000 + whole) / (whole.cast("decimal(38,0)") * 2)
    )
    return F.when(whole > 0, (hundredths.cast("decimal(20,0)") / 100).cast("decimal(5,2)"))
