"""Running a streaming query over everything currently in its feed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from tablewright.sources.snapshots import VersionedTable


def run_to_end(
    stream: DataFrame,
    handle_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    name: str | None = None,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Process all available input in micro-batches with ``handle_batch``, then stop.

    The checkpoint records committed batches; running again with the same
    checkpoint processes only input that arrived since. Each micro-batch is
    persisted while ``handle_batch`` runs, since the handlers read it several
    times; a lost executor recomputes its part from the feed. ``prepare`` turns
    the batch into what the handler works with, which is persisted instead.
    """

    def persisted(batch: DataFrame, batch_id: int) -> None:
        kept = (prepare(batch) if prepare else batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            handle_batch(kept, batch_id)
        finally:
            kept.unpersist()

    writer = stream.writeStream.foreachBatch(persisted).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


def state_before(table: VersionedTable, batch_id: int) -> tuple[int | None, DataFrame | None]:
    """The stored version a batch builds on: the latest one written by an earlier batch."""
    version = table.latest(at_most=batch_id)
    return version, (table.read(version) if version is not None else None)
