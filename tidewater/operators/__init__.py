"""DataFrame-to-DataFrame transforms; none of them writes."""

from tidewater.operators.dedup import deduplicate_by_key, drop_redelivered
from tidewater.operators.filters import lookback_filter, run_date_filter, run_window
from tidewater.operators.ingest import split_by, typed_ingest
from tidewater.operators.merge import check_unambiguous, upsert_rows
from tidewater.operators.replay import replay_order_changes
from tidewater.operators.spine import date_list, date_spine
from tidewater.operators.stamping import add_run_metadata, stamp_load_time
from tidewater.operators.totals import category_totals, money_sum

__all__ = [
    "add_run_metadata",
    "category_totals",
    "check_unambiguous",
    "date_list",
    "date_spine",
    "drop_redelivered",
    "lookback_filter",
    "money_sum",
    "replay_order_changes",
    "run_date_filter",
    "run_window",
    "split_by",
    "stamp_load_time",
    "typed_ingest",
    "upsert_rows",
]
