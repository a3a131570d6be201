"""Reading source tables, catalog tables, JSON documents and partition folders."""

from tidewater.sources.tables import (
    json_document_scan,
    ordered_scan,
    partitioned_table_scan,
    read_source,
    table_scan,
)

__all__ = ["json_document_scan", "ordered_scan", "partitioned_table_scan", "read_source", "table_scan"]
