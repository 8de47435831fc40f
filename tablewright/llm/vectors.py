"""What the operators over vectors share: which can be compared, and the Walsh-Hadamard transform."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: Column | str) -> Column:
    """True for a vector that is not null, not empty, and holds no null, NaN or infinity."""

    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))

    return F.coalesce((F.size(vector) > 0) & F.forall(vector, finite), F.lit(False))


def matrices(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The vectors of each length in a column without nulls: their rows and a matrix of doubles."""
    widths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    for width in np.unique(widths):
        rows = np.flatnonzero(widths == width)
        yield rows, vectors.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(rows), width)


def hadamard(rows: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform of every row, exact for integers; the width is a power of two.

    The transform of the result is each row times its width.
    """
    n, width = rows.shape
    step = 1
    while step < width:
        pairs = rows.reshape(n, width // (2 * step), 2, step)
        one, two = pairs[:, :, 0], pairs[:, :, 1]
        rows = np.stack([one + two, one - two], axis=2).reshape(n, width)
        step *= 2
    return rows
