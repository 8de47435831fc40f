"""Memory of the Python worker processes that run functions over Arrow batches."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa

Batches = Iterator[pa.RecordBatch]


def free_unused_memory() -> None:
    """Give memory that was freed, but is held for later use, back to the system."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
    if trim:
        trim(0)


def tidy(function: Callable[[Batches], Batches]) -> Callable[[Batches], Batches]:
    """Let a function over batches leave no unused memory behind when its task ends.

    Workers stay for later tasks, and several of them share an executor's
    memory with its JVM. What one held at its peak would count until it ends.
    """

    @wraps(function)
    def run(batches: Batches) -> Batches:
        try:
            yield from function(batches)
        finally:
            free_unused_memory()

    return run
