"""Column expressions shared by the operators and jobs."""

from tidewater.functions.dates import (
    day_start,
    iso_day,
    parse_day,
    parse_day_param,
)
from tidewater.functions.text import fold_key, strip_blanks

__all__ = [
    "day_start",
    "fold_key",
    "iso_day",
    "parse_day",
    "parse_day_param",
    "strip_blanks",
]
