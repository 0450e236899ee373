"""Sources and sinks: stored tables, the API call log, CSV and versioned tables."""

from vidlytics.sources.api_log import (
    append_log_json,
    distinct_envelopes,
    raw_log_append,
    raw_log_read,
    read_log_json,
    route_items,
)
from vidlytics.sources.backup import read_backup, write_backup
from vidlytics.sources.csv import read_csv_typed, write_csv
from vidlytics.sources.store import TableStore
from vidlytics.sources.tables import read_jdbc, read_table, table_path

__all__ = [
    "TableStore", "append_log_json", "distinct_envelopes", "raw_log_append", "raw_log_read", "read_backup", "read_csv_typed",
    "read_jdbc", "read_log_json", "read_table", "route_items", "table_path", "write_backup", "write_csv",
]
