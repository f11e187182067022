"""Scalar column functions, all built from Spark's JVM-side expressions."""

from starloom.functions.dates import from_sas_days, parse_mdy
from starloom.functions.numbers import (
    digits_to_int,
    percent_half_up,
    round_whole,
    to_int_toward_zero,
)
from starloom.functions.text import split_part, strip_blanks, unquote_label
from starloom.functions.time import (
    calendar_parts,
    from_epoch_ms,
    weekday,
)

__all__ = [
    "calendar_parts", "digits_to_int", "from_epoch_ms", "from_sas_days",
    "parse_mdy", "percent_half_up", "round_whole", "split_part",
    "strip_blanks", "to_int_toward_zero", "unquote_label", "weekday",
]
