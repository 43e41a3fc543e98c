"""Readers of landed pages, the event table, the cursor log, requests and the archive."""

from eventlake.sources.tables import (
    read_archive,
    read_cursors,
    read_labels,
    read_pages,
    read_requests,
    read_table,
    table_path,
)

__all__ = ["read_archive", "read_cursors", "read_labels", "read_pages", "read_requests", "read_table", "table_path"]
