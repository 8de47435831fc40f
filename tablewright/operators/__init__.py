"""DataFrame-to-DataFrame building blocks used by the jobs."""

from tablewright.operators.keyed import first_per_key, latest_per_key, repeated_groups
from tablewright.operators.mutations import (
    add_columns,
    alter_column_type,
    append_named,
    append_rows,
    delete_where,
    drop_columns,
    fill_from_group,
    update_all,
    update_where,
)
from tablewright.operators.ranking import dense_top_values, rank_desc
from tablewright.operators.running import running_total, running_total_global

__all__ = [
    "add_columns",
    "alter_column_type",
    "append_named",
    "append_rows",
    "delete_where",
    "dense_top_values",
    "drop_columns",
    "fill_from_group",
    "first_per_key",
    "latest_per_key",
    "rank_desc",
    "repeated_groups",
    "running_total",
    "running_total_global",
    "update_all",
    "update_where",
]
