"""Cluster vectors around centroids in whole numbers, so that every run gives the same result.

The nearest centroid is searched in the Walsh-Hadamard transform of vectors and
centroids, which keeps distances up to a factor. Its coefficients are added up
from coarse to fine. The centroid that leads after the coarse ones is compared
in full at once, and every other one drops out as soon as what has been added up
for it exceeds that distance. What is left has been compared in all coefficients.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.vectors import hadamard, is_finite
from tablewright.llm.workers import tidy
from tablewright.sources.workspace import new_location

WIDTH, SCALE = 64, 64
#: Coefficients that are added up together, coarse ones first.
BANDS = ((0, 4), (4, 16), (16, WIDTH))
#: Squared distances between transformed vectors fit into 64 bits up to this size of a component.
LARGEST = 1 << 21
ROWS = 2_048
#: Coefficients in order of how often their pattern changes sign.
COARSE_FIRST = np.argsort((np.diff(hadamard(np.eye(WIDTH, dtype=np.int64))) != 0).sum(axis=1), kind="stable")


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each vector, the smallest if tied, and the squared distance."""
    rows, centres = (hadamard(x)[:, COARSE_FIRST] for x in (vectors, centroids))
    n, k = len(rows), len(centres)
    row, centre = np.repeat(np.arange(n), k), np.tile(np.arange(k), n)
    so_far, most = np.zeros(n * k, np.int64), None
    for low, high in BANDS:
        so_far = so_far + ((rows[row, low:high] - centres[centre, low:high]) ** 2).sum(axis=1)
        if most is None:
            leader = so_far.reshape(n, k).argmin(axis=1)
            most = ((rows - centres[leader]) ** 2).sum(axis=1)
        left = so_far <= most[row]
        row, centre, so_far = row[left], centre[left], so_far[left]
    order = np.lexsort((centre, so_far, row))
    first = order[np.searchsorted(row[order], np.arange(n))]
    return centre[first], so_far[first] // WIDTH


def _assigned(batch: pa.RecordBatch, centroids: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """First row, whole-number vectors, clusters and distances of each block of a batch."""
    for start in range(0, batch.num_rows, ROWS):
        vectors = batch["x"].slice(start, ROWS).flatten().to_numpy().astype(np.int64).reshape(-1, WIDTH)
        yield start, vectors, *nearest_centroids(vectors, centroids)


def _sums(centroids: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each cluster of a task, its vectors added up, with their number at the end."""

    @tidy
    def run(batches):
        sums = np.zeros((len(centroids), WIDTH + 1), np.int64)
        for batch in batches:
            for _, vectors, cluster, _ in _assigned(batch, centroids):
                np.add.at(sums, cluster, np.pad(vectors, ((0, 0), (0, 1)), constant_values=1))
        met = np.flatnonzero(sums[:, -1])
        yield pa.RecordBatch.from_arrays([pa.array(met, pa.int32()), pa.array(sums[met].tolist(), pa.list_(pa.int64()))], ["cluster", "sums"])

    return run


def _clusters(centroids: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    @tidy
    def run(batches):
        for batch in batches:
            for start, _, cluster, distance in _assigned(batch, centroids):
                columns = [batch["vec_id"].slice(start, ROWS), pa.array(cluster, pa.int32()), pa.array(distance)]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "cluster", "distance"])

    return run


def whole_numbers(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``x``, each component times 64 and rounded down, of the finite vectors of 64 components.

    A component of 32,768 or more fails the job: distances would not fit into 64 bits.
    """

    def rounded(v):
        return F.when(F.abs(v) * SCALE < LARGEST, F.floor(v * SCALE).cast("int")).otherwise(
            F.raise_error(F.lit(f"a component of {LARGEST // SCALE} or more is too large to cluster"))
        )

    embedding = F.col("embedding").cast("array<double>")
    vectors = vectors.select("vec_id", embedding.alias("embedding")).where((F.size("embedding") == WIDTH) & is_finite("embedding"))
    return vectors.select("vec_id", F.transform("embedding", rounded).alias("x"))


def cluster_vectors(vectors: DataFrame, k: int = 16, rounds: int = 3) -> DataFrame:
    """``vec_id``, ``cluster``, ``distance``, ``cluster_inertia``, ``inertia`` and ``centroid_sha256`` of each vector.

    Vectors are those of ``whole_numbers``; others have no row. The first
    centroids are the ``k`` vectors whose ids hash lowest, or all if there are
    fewer; a row without an id starts one only if there are too few others. Each
    round moves every centroid to the mean of its vectors, rounded down. Squared
    distances are summed over a vector's cluster and over all. An empty table
    gives no rows.
    """
    spark = vectors.sparkSession
    place = new_location(spark, "whole-number-vectors")
    whole_numbers(vectors).write.parquet(place)
    table = spark.read.schema("vec_id long, x array<int>").parquet(place)

    seed = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    seeds = table.orderBy(seed.asc_nulls_last(), "x").limit(k).collect()
    centroids = np.array([r["x"] for r in seeds], np.int64).reshape(-1, WIDTH)
    if not seeds:
        kind = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
        return spark.createDataFrame([], kind)
    for _ in range(rounds):
        sums = table.mapInArrow(_sums(centroids), "cluster int, sums array<long>").select("cluster", F.posexplode("sums").alias("at", "part"))
        totals = np.zeros((len(centroids), WIDTH + 1), np.int64)
        for r in sums.groupBy("cluster", "at").agg(F.sum("part").alias("total")).collect():  # 65 numbers for each centroid
            totals[r["cluster"], r["at"]] = r["total"]
        met = totals[:, -1] > 0
        centroids[met] = totals[met, :-1] // totals[met, -1:]

    place = new_location(spark, "clusters")
    table.mapInArrow(_clusters(centroids), "vec_id long, cluster int, distance long").write.parquet(place)
    found = spark.read.schema("vec_id long, cluster int, distance long").parquet(place)
    inertia = {r["cluster"]: r["inertia"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]

    def of_cluster(values, kind):
        return F.element_at(F.array(*map(F.lit, values)), F.col("cluster") + 1).cast(kind)

    return found.withColumns(
        {
            "cluster_inertia": of_cluster([inertia.get(c, 0) for c in range(len(centroids))], "long"),
            "inertia": F.lit(sum(inertia.values())).cast("long"),
            "centroid_sha256": of_cluster(digests, "string"),
        }
    )
