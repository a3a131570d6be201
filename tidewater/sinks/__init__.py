"""Table writes."""

from tidewater.sinks.tables import (
    merge_upsert,
    overwrite_partitions,
    partition_columns,
    replace_where,
    table_append,
    write_external,
    write_managed,
)
from tidewater.sinks.history import HISTORY_SCHEMA, record_write, write_history

__all__ = [
    "HISTORY_SCHEMA",
    "merge_upsert",
    "overwrite_partitions",
    "partition_columns",
    "record_write",
    "replace_where",
    "table_append",
    "write_external",
    "write_history",
    "write_managed",
]
