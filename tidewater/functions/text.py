"""Text keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_blanks(c) -> Column:
    """Remove surrounding white space: blanks, tabs and line breaks, not the wider Unicode spaces."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def fold_key(c) -> Column:
    """Grouping key that ignores case and surrounding blanks; null stays null."""
    return F.lower(strip_blanks(c))
