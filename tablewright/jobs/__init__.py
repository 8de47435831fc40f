"""Runnable jobs: each takes ``(spark, tables_dir)`` and returns the job's result DataFrame.

``tables_dir`` holds the raw tables as ``<name>.parquet``. Jobs that store
tables write them under the session's shared checkpoint folder (see
``tablewright.sources.workspace``), a fresh path per run. Each job package
also carries, beside its code, a DuckDB SQL statement per job stating the
same result over the raw tables; the test suite compares the two.
"""

from importlib import resources


def load_sql(package: str, name: str) -> str:
    """The SQL text stored as ``<name>.sql`` in a job package."""
    return resources.files(package).joinpath(f"{name}.sql").read_text()
