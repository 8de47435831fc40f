"""Nearest vectors by counting collisions of single projections.

Every vector is projected on many random directions, and each direction keeps
its values sorted. Around a query's own value a window is opened in each
direction and widened step by step, without hashing again. A vector near the
query falls into most windows early: once it has been met in enough of them it
is verified, that is, compared exactly. Windows widen until enough vectors have
been verified.

Vectors are indexed in shards of bounded size, and queries meet every shard in
blocks, so neither has to fit into one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS, QUERY_ROWS = 8_192, 512
DIRECTIONS, THRESHOLD = 64, 0.7
VERIFIED = 0.08
#: Shards, or blocks of queries, that share a row or column when both are dealt out.
PARTS_A_SIDE = 4
WIDTHS = tuple(0.35 * 1.25**step for step in range(16))
FOUND = "query_id long, vec_id long, score double"


def matrix_of(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the vectors that can be compared, and these vectors in double precision."""
    rows = [None if v is None or None in v else np.array(v, float) for v in vectors.to_pylist()]
    good = [i for i, v in enumerate(rows) if v is not None and len(v) and np.isfinite(v).all() and v.any()]
    return np.array(good, np.int64), np.array([rows[i] for i in good])


class CollisionIndex:
    """Sorted projections of some vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, directions: int = DIRECTIONS) -> None:
        self.ids, self.vectors, self.norms = ids, vectors, np.sqrt((vectors * vectors).sum(axis=1))
        self.lines = np.random.default_rng(7).standard_normal((vectors.shape[1], directions))
        values = (vectors / self.norms[:, None]) @ self.lines
        self.order = np.argsort(values, axis=0, kind="stable").T.copy()
        self.values = np.take_along_axis(values.T, self.order, axis=1)

    def search(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Up to ``k`` nearest ids by cosine, with it; the query's own row is left out."""
        norm = np.sqrt((query * query).sum())
        at = (query / norm) @ self.lines
        enough = min(len(self.ids), 4 * k + int(VERIFIED * len(self.ids)))
        counts, low, high = np.zeros(len(self.ids), np.int64), None, None
        for width in WIDTHS:
            new_low = [np.searchsorted(v, x - width, "left") for v, x in zip(self.values, at)]
            new_high = [np.searchsorted(v, x + width, "right") for v, x in zip(self.values, at)]
            if low is None:
                met = [o[a:b] for o, a, b in zip(self.order, new_low, new_high)]
            else:  # only what the wider windows add
                met = [o[s] for o, *ends in zip(self.order, new_low, low, high, new_high) for s in (slice(*ends[:2]), slice(*ends[2:]))]
            counts += np.bincount(np.concatenate(met), minlength=len(counts))
            low, high = new_low, new_high
            near = np.flatnonzero(counts >= THRESHOLD * len(at))
            if len(near) >= enough:
                break
        else:
            near = np.arange(len(self.ids))
        near = near[self.ids[near] != query_id]
        # Summed row by row, so that equal vectors get equal scores.
        scores = (self.vectors[near] * query).sum(axis=1) / (self.norms[near] * norm)
        best = np.lexsort((self.ids[near], -scores))[:k]
        return self.ids[near][best], scores[best]


def _packed(vectors: DataFrame, rows: int, name: str) -> DataFrame:
    """Vectors that can be compared, ``rows`` at most in a row of the result."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, found, width = [], [], 0

        def block():
            columns = [pa.array([ids[0]]), pa.array([width], pa.int32())]
            columns += [pa.array([np.array(x).tobytes()], pa.binary()) for x in (ids, found)]
            return pa.RecordBatch.from_arrays(columns, [name, "width", f"{name}_ids", f"{name}_vectors"])

        for batch in batches:
            good, matrix = matrix_of(batch["embedding"])
            for vec_id, vector in zip(batch["vec_id"].take(pa.array(good)).to_pylist(), matrix):
                if len(ids) == rows or width != len(vector):
                    if ids:
                        yield block()
                    ids, found, width = [], [], len(vector)
                ids.append(vec_id)
                found.append(vector)
        if ids:
            yield block()

    return vectors.mapInArrow(run, f"{name} long, width int, {name}_ids binary, {name}_vectors binary")


def _search(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = index = None
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.frombuffer(row["shard_ids"], np.int64)
                if key != (row["shard"], len(ids)):
                    key, index = (row["shard"], len(ids)), CollisionIndex(ids, np.frombuffer(row["shard_vectors"]).reshape(len(ids), -1))
                query_ids = np.frombuffer(row["block_ids"], np.int64)
                queries = np.frombuffer(row["block_vectors"]).reshape(len(query_ids), -1)
                found = [index.search(i, q, k) for i, q in zip(query_ids, queries)]
                columns = [np.repeat(query_ids, [len(f[0]) for f in found]), *(np.concatenate(x) for x in zip(*found))]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])

    return run


def _grid_side(n: int) -> int:
    """Rows or columns of the grid for ``n`` parts, a few parts to each."""
    return -(-n // PARTS_A_SIDE)


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """For each query the ``k`` nearest other rows found: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    ``score`` is the cosine of the vectors as given, in double precision; equal
    ones are ordered by ``vec_id``. Vectors that are null, zero or hold a null or
    non-finite value take no part, nor do rows without ``vec_id``; vectors of
    different length are not compared. Rows that share a ``vec_id`` are not
    neighbours of each other.
    """
    vectors = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where("vec_id is not null")
    n = vectors.count()
    n_shards, n_blocks = n // SHARD_ROWS + 1, n // (32 * QUERY_ROWS) + 1
    shards = _packed(vectors.repartition(n_shards, "vec_id"), SHARD_ROWS, "shard")
    queries = vectors.where(is_query)
    blocks = _packed(queries.repartition(n_blocks, "vec_id"), QUERY_ROWS, "block")
    # Every block meets every shard. Each side is copied to its row or column of a grid, whose cells are the join's keys.
    rows, columns = _grid_side(n_shards), _grid_side(n_blocks)
    shards = shards.withColumns({"row": F.pmod(F.hash("shard"), F.lit(rows)), "column": F.explode(F.sequence(F.lit(0), F.lit(columns - 1)))})
    blocks = blocks.withColumns({"column": F.pmod(F.hash("block"), F.lit(columns)), "row": F.explode(F.sequence(F.lit(0), F.lit(rows - 1)))})
    # A few rows that take long: each pair is a task's work, however few bytes it has.
    pairs = shards.join(blocks, ["row", "column", "width"]).repartition(2 * n_shards * n_blocks, "shard", "block")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = pairs.mapInArrow(_search(k), FOUND).distinct()
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
