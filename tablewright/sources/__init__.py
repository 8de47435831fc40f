"""Reading tables, the session catalog, and the folder jobs write their tables to."""

from tablewright.sources.catalog import (
    create_table,
    create_view,
    drop_table,
    insert_select,
    temp_table,
)
from tablewright.sources.keyed import KeyedTable
from tablewright.sources.snapshots import VersionedTable
from tablewright.sources.tables import read_table, stream_table, table_path
from tablewright.sources.workspace import new_location, workspace

__all__ = [
    "KeyedTable",
    "VersionedTable",
    "create_table",
    "create_view",
    "drop_table",
    "insert_select",
    "new_location",
    "read_table",
    "stream_table",
    "table_path",
    "temp_table",
    "workspace",
]
