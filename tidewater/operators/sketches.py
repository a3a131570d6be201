"""Mergeable sketches: distinct counts, quantiles and heavy hitters.

All three aggregate partially on the executors and merge small summaries, so a
hot key costs one summary per task rather than one row per reading.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def approx_distinct(c, lg_k: int = 14) -> Column:
    """Distinct-count estimate from an HLL sketch (relative error about 0.8% at lg_k=14).

    The sketch stores exact coupons while it is small, so groups with a few
    hundred distinct values or fewer are counted exactly. Nulls are ignored.
    Values enter the sketch as 64-bit hashes: the sketch's own string update
    skips empty strings, which are real values here.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.when(c.isNotNull(), F.xxhash64(c)), lg_k))


def approx_quantiles(c, quantiles=(0.5, 0.95, 0.99), accuracy: int = 10000) -> Column:
    """Array of values from the data whose ranks are within ``n / accuracy`` of the targets."""
    c = F.col(c) if isinstance(c, str) else c
    return F.percentile_approx(c, list(quantiles), accuracy)


def heavy_hitters(c: str, top: int, tracked: int = 10_000) -> Column:
    """The ``top`` most frequent values of a column with approximate counts, as an array of (item, count).

    A sketch tracks up to ``tracked`` values; with no more different ones the counts
    are exact, else they are off by less than 4 / ``tracked`` of all rows.
    """
    return F.call_function("approx_top_k", F.col(c), F.lit(top), F.lit(tracked))
