"""tablewright: table cleaning and analysis jobs written as Spark DataFrame plans.

Subpackages:

- ``functions``: column expressions for the value rules the jobs share (parsing
  counts, dates from parts, calendar weeks, safe percentages, whole-number means).
- ``operators``: DataFrame-to-DataFrame building blocks (bulk updates and
  deletes, keep-first and keep-latest per key, running totals, ranks, routing
  rows to a quarantine).
- ``sources``: reading tables, the session catalog, and the shared folder that
  jobs write their tables to.
- ``plans``: the analyses of four domains as functions of DataFrames.
- ``streaming``: Structured Streaming versions of the feed jobs.
- ``jobs``: one function per job taking ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
