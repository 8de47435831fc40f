"""Link vectors that are nearly the same, found by cross-polytope hashing.

A vector is turned by random signs and fast Hadamard transforms, and its hash is
the axis that it then lies closest to. A bucket is named by several such hashes.
As a near copy may lie closest to another axis, every vector is put into the
buckets of the two closest axes of each hash. Vectors that meet in a bucket are
candidates if few signs of their turned components differ.

Candidates are joined into groups, and within a group all cosines are computed,
so links that no bucket has shown are counted too. Equal vectors are one vector
with a number of copies throughout. Large buckets and groups are cut into
blocks, and every pair of blocks is a piece of work of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.components import components
from tablewright.llm.vectors import hadamard, is_finite, matrices
from tablewright.llm.words import mix
from tablewright.llm.workers import tidy
from tablewright.sources.workspace import new_location

TABLES, TURNS, SIGNS = 2, 3, 64
#: Signs that may differ between candidates; of vectors with a cosine of 0.98, four do on average.
DIFFERENT_SIGNS = 14
BLOCK = 2_048
#: Up to so many vectors in a bucket, all buckets of a batch are looked through at once before any is taken up.
SMALL = 8
LINKS = "a long, b long, n long"
_NONE = np.iinfo(np.int64).max


@lru_cache(maxsize=64)
def _signs(width: int, number: int) -> np.ndarray:
    return np.random.default_rng([width, number]).choice([-1.0, 1.0], (TURNS, width))


def _turned(vectors: np.ndarray, number: int) -> np.ndarray:
    """The vectors, filled up with zeros to a power of two, after one of many random rotations."""
    width = max(SIGNS, 1 << (vectors.shape[1] - 1).bit_length())
    vectors = np.pad(vectors, ((0, 0), (0, width - vectors.shape[1])))
    for signs in _signs(width, number):
        vectors = hadamard(vectors * signs) / np.sqrt(width)
    return vectors


def buckets_of(vectors: np.ndarray, kinds: np.ndarray, hashes: int) -> np.ndarray:
    """The buckets of each vector; those of another kind have others."""
    found, row = [], np.arange(len(vectors))[:, None]
    for table in range(TABLES):
        choices = []
        for number in range(table * hashes, (table + 1) * hashes):
            turned = _turned(vectors, number)
            axis = np.argpartition(-np.abs(turned), 1, axis=1)[:, :2]
            choices.append((2 * axis + (turned[row, axis] < 0)).astype(np.uint64))
        for picks in product((0, 1), repeat=hashes):
            key = mix(kinds.view(np.uint64), 20 + table)
            for choice, pick in zip(choices, picks):
                key = mix(key ^ choice[:, pick], 22)
            found.append(key.view(np.int64))
    return np.stack(found, axis=1)


def sign_sketch(vectors: np.ndarray) -> np.ndarray:
    """The signs of 64 components of each vector after a rotation, as the bits of a number."""
    return np.packbits(_turned(vectors, TABLES * 64)[:, :SIGNS] > 0, axis=1).view(np.int64).ravel()


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length one; scaled first, so that squares neither vanish nor overflow."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def _hashed(hashes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    @tidy
    def run(batches):
        for batch in batches:
            for rows, vectors in matrices(batch["embedding"]):
                for start in range(0, len(rows), BLOCK):
                    some, vectors_here = pa.array(rows[start : start + BLOCK]), unit(vectors[start : start + BLOCK])
                    keys = buckets_of(vectors_here, batch["kind"].take(some).to_numpy(), hashes)
                    columns = [np.repeat(x, keys.shape[1]) for x in (batch["node"].take(some).to_numpy(), sign_sketch(vectors_here))]
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in (keys.ravel(), *columns)], ["key", "node", "sketch"])

    return run


def _tiles(rows: DataFrame, block: int) -> DataFrame:
    """Rows with ``key`` dealt to tiles (i, j); any two rows of a key meet in one tile, from the sides i and j."""
    large = rows.groupBy("key").agg(F.count("*").alias("size")).where(F.col("size") > block)
    blocks = F.coalesce(F.ceil(F.col("size") / block), F.lit(1)).cast("int")
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    tile = F.explode(F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda t: F.struct(F.least("own", t).alias("i"), F.greatest("own", t).alias("j"))))
    dealt = rows.join(large, "key", "left").withColumn("blocks", blocks).withColumn("own", own).withColumn("tile", tile)
    dealt = dealt.select(*rows.columns, "own", "tile.*")
    return dealt.repartition("key", "i", "j").sortWithinPartitions("key", "i", "j")


def _any_alike(sketches: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Whether any two sketches of each tile are alike; large tiles are not looked at and count as if so."""
    tile = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    found = np.zeros(len(tile), bool)
    for step in range(1, SMALL):
        found[step:] |= (tile[step:] == tile[:-step]) & (np.bitwise_count(sketches[step:] ^ sketches[:-step]) <= DIFFERENT_SIGNS)
    return np.logical_or.reduceat(found, starts[:-1]) | (np.diff(starts) > SMALL)


def _each_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each tile that may have links, from sorted rows."""
    held: list[pa.RecordBatch] = []
    for batch in chain(batches, [None]):
        parts = held if batch is None else [*held, batch]
        if not sum(p.num_rows for p in parts):
            continue
        rows = pa.Table.from_batches(parts).combine_chunks()
        new = np.logical_or.reduce([np.diff(rows[c].to_numpy()) != 0 for c in ("key", "i", "j")])
        starts = np.concatenate([[0], np.flatnonzero(new) + 1, [len(rows)]])
        if batch is not None:  # the last tile may go on
            held, starts = rows.slice(int(starts[-2])).to_batches(), starts[:-1]
        worth = np.diff(starts) > 1
        if worth.any() and "sketch" in rows.column_names:
            worth &= _any_alike(rows["sketch"].to_numpy().view(np.uint64)[: starts[-1]], starts)
        for at in np.flatnonzero(worth):
            yield rows.slice(int(starts[at]), int(starts[at + 1] - starts[at]))


def lowest_linked(near: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each node of two sides, the smallest that links lead to within the tile."""
    while True:
        new_a = np.minimum(a, np.where(near, b, _NONE).min(axis=1))
        new_b = np.minimum(b, np.where(near, new_a[:, None], _NONE).min(axis=0))
        if (new_a == a).all() and (new_b == b).all():
            return a, b
        a, b = new_a, new_b


def _alike(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    return np.bitwise_count(one[:, None] ^ other) <= DIFFERENT_SIGNS


def _linked(least: float | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each node of a tile with the smallest it is linked to, and how many vectors it is linked to directly.

    Nodes are compared by their sketches, or by their cosines if there is a ``least`` one.
    """

    @tidy
    def run(batches):
        for tile in _each_tile(batches):
            nodes, i, j, own = (tile[c].to_numpy() for c in ("node", "i", "j", "own"))
            if least is None:
                points, copies = tile["sketch"].to_numpy().view(np.uint64), np.ones(len(nodes), np.int64)
            else:
                points = unit(next(matrices(tile["embedding"].combine_chunks()))[1])
                copies = tile["copies"].to_numpy()
            sides = [np.flatnonzero(own == x) for x in (i[0], j[0])]
            if not all(map(len, sides)):
                continue
            one, other = (points[s] for s in sides)
            near = _alike(one, other) if least is None else one @ other.T >= least
            within = i[0] == j[0]  # then both sides are the same, and each node meets itself
            found = zip(sides, lowest_linked(near, *(nodes[s] for s in sides)), (near @ copies[sides[1]] - within, copies[sides[0]] @ near))
            for side, low, n in list(found)[: 1 if within else 2]:
                if least is None:
                    side, low, n = (x[low != nodes[side]] for x in (side, low, n))
                yield pa.RecordBatch.from_arrays([pa.array(nodes[side]), pa.array(low), pa.array(n)], ["a", "b", "n"])

    return run


def _stored(df: DataFrame, name: str) -> DataFrame:
    place = new_location(df.sparkSession, name)
    df.write.parquet(place)
    return df.sparkSession.read.schema(df.schema).parquet(place)


def link_close_vectors(vectors: DataFrame, least: float = 0.98) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every row.

    Two vectors of the same label and length are linked if their cosine is at
    least ``least``. ``n_links`` counts a vector's links, ``component_id`` is the
    smallest id that links lead to, and of each component the vector with that
    id is kept. A vector that is null, empty or zero, or holds a null or
    non-finite component, has no link, nor has a row without label or
    ``vec_id``. Repeated rows are linked like other equal vectors; different
    vectors under one ``vec_id`` are one node, with the links of all of them.
    """
    usable = is_finite("embedding") & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    same = ["kind", "digest", "digest_2"]
    hashes = [F.xxhash64("label", F.size("embedding")), F.xxhash64("embedding"), F.xxhash64("embedding", F.lit(1))]
    vectors = vectors.select("vec_id", "label", "embedding")
    rows = vectors.withColumns({name: F.when(usable, h) for name, h in zip(same, hashes)})
    nodes = rows.where("kind is not null").groupBy(*same).agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.any_value("embedding").alias("embedding")
    )
    nodes = _stored(nodes, "different-vectors")

    # The more vectors, the more hashes name a bucket, so that few others share it.
    largest = nodes.groupBy("kind").count().agg(F.max("count")).first()[0] or 0
    hashes = next((k for k in (1, 2, 3) if SIGNS**k >= 8 * largest), 4)
    keys = nodes.select("node", "kind", "embedding").mapInArrow(_hashed(hashes), "key long, node long, sketch long")
    candidates = _stored(_tiles(keys, BLOCK).mapInArrow(_linked(None), LINKS).select("a", "b").distinct(), "candidates")
    members = components(candidates).join(nodes, "node").select("node", "copies", "embedding", F.xxhash64("component", "kind").alias("key"))
    links = _stored(_tiles(members, BLOCK).mapInArrow(_linked(least), LINKS), "links")

    n_links = links.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n"))
    found = nodes.select("node", "copies", *same).join(n_links, "node", "left").join(components(links.select("a", "b")), "node", "left")
    found = found.select(*same, F.coalesce("n", F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    result = rows.select("vec_id", *same).join(found, same, "left")
    component = F.coalesce("component_id", "vec_id")
    return result.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )
