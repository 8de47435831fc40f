"""Add up bucket counts over all rows of a table."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tablewright.llm.workers import tidy

SLICES = 64
KIND = "slice long, counts binary"


def _slices(numbers, counts) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(numbers, pa.int64()), pa.array([c.astype(np.int64).tobytes() for c in counts], pa.binary())], ["slice", "counts"]
    )


def tally(rows: DataFrame, buckets: int, buckets_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]]) -> np.ndarray:
    """How often each bucket from 0 to ``buckets`` occurs in what ``buckets_of`` finds in all rows.

    Each task adds up its rows before it sends anything, and there are only a
    few tasks for each core, so what is sent does not grow with the rows.
    ``buckets`` is a multiple of 64, and small enough for one worker's memory.
    """

    @tidy
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for found in buckets_of(batch):
                np.add.at(counts, found, 1)
        yield _slices(range(SLICES), counts.reshape(SLICES, -1))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, counts in zip(batch["slice"].to_pylist(), batch["counts"].to_pylist()):
                sums[number] = sums.get(number, 0) + np.frombuffer(counts, np.int64)
        yield _slices(list(sums), sums.values())

    tasks = 2 * rows.sparkSession.sparkContext.defaultParallelism
    total = np.zeros((SLICES, buckets // SLICES), np.int64)
    for row in rows.coalesce(tasks).mapInArrow(count, KIND).repartition("slice").mapInArrow(add_up, KIND).collect():
        total[row["slice"]] = np.frombuffer(row["counts"], np.int64)
    return total.ravel()
