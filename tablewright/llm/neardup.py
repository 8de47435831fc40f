"""Group documents whose sets of word shingles are nearly the same.

The similarity of two documents is the size of the intersection of their
shingle sets by that of the union. Finding every pair above a threshold takes
three steps:

1. **Candidates.** Similar sets have most of their shingles in common, so each
   set only needs to be known by a few, and they are the rarest ones it has.
   Documents of similar size are brought together by those, unless coarse
   outlines of their sets already show that they can't be similar. A passage
   that documents share does not bring them together, unless they hold little
   else.
2. **Tiles.** Documents joined by common keys, one for each different set,
   meet in tiles of bounded size. There bit signatures bound the overlap of
   two sets from above, and what passes is decided by intersecting the sorted
   sets. Documents already known to be in one group are not compared again.
3. **Components** of the links that were found.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.components import components
from tablewright.llm.tallies import tally
from tablewright.llm.words import blocks, mix, range_hashes, split_words, spread
from tablewright.llm.workers import tidy
from tablewright.sources.workspace import new_location

TILE_SHINGLES = 2_000_000
#: Hash buckets in which shingles are counted; a power of two.
BUCKETS = 1 << 21
#: Counts in a set's outline.
OUTLINE = 128
#: Up to so many documents with a common key, their outlines are compared before they count as candidates.
SMALL_GROUP = 64
#: One part in so many of a block is in all blocks of its component.
SHARED_PART = 16


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, one text after the other, and where each begins.

    A text of fewer words is one shingle; one without words has none.
    """
    words = split_words(texts, lower=True)
    n = np.diff(words.offsets)
    counts = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    starts = spread(words.offsets[:-1], counts)
    hashes = range_hashes(words.hashes(), starts, starts + np.repeat(np.minimum(n, size), counts))
    offsets = np.concatenate([[0], np.cumsum(counts)])
    for a, b in zip(offsets[:-1], offsets[1:]):
        hashes[a:b].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    new[offsets[:-1][counts > 0]] = True
    return hashes[new], np.concatenate([[0], np.cumsum(new)])[offsets]


def shingle_levels(docs: DataFrame, size: int) -> np.ndarray:
    """How common the shingles of each hash bucket are in all documents, up to a highest level."""

    def buckets_of(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for _, texts in blocks(batch["text"]):
            yield (shingle_sets(texts, size)[0] & np.uint64(BUCKETS - 1)).astype(np.int64)

    return np.minimum(tally(docs.select("text"), BUCKETS, buckets_of), 0xFFFF).astype(np.uint16)


def size_bands(percent: int, largest: int = 1 << 40) -> np.ndarray:
    """Where bands of set sizes begin, so wide that similar sets lie in one band or in two adjacent ones."""
    edges = [1]
    while edges[-1] <= largest:
        edges.append(max(edges[-1] + 1, -(-edges[-1] * max(200, -(-10_000 // percent)) // 100)))
    return np.array(edges)


def rare_keys(sets: np.ndarray, offsets: np.ndarray, levels: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys for the rarest shingles of every set, and the number of the set each belongs to.

    Similar sets share at least ``percent`` of the shingles of each. So if one
    more than the others are taken from each, in the same order, they share a key.
    A set near a band's upper end has keys for the next band too.
    """
    n = np.diff(offsets)
    take = n + np.minimum(n, 1) - -(-n * percent // 100)
    place = levels[(sets & np.uint64(BUCKETS - 1)).astype(np.int64)].astype(np.uint64) << np.uint64(48) | sets >> np.uint64(16)
    chosen = [a + np.argsort(place[a:b], kind="stable")[:k] for a, b, k in zip(offsets[:-1], offsets[1:], take)]
    rows = np.repeat(np.arange(len(n)), take)
    shingles = sets[np.concatenate([np.empty(0, np.int64), *chosen])]
    edges = size_bands(percent)
    band = np.searchsorted(edges, n, "right") - 1
    also = ((n > 0) & (100 * n >= percent * edges[band + 1]))[rows]
    keys = [mix(shingles + mix(b.astype(np.uint64), 5), 6) for b in (band[rows], band[rows] + 1)]
    return np.concatenate([keys[0], keys[1][also]]), np.concatenate([rows, rows[also]])


def outline(sets: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many shingles of each set fall into each of a few hash buckets.

    The smaller counts of two sets add up to no less than their overlap. A set
    too large to be counted so gets the highest counts throughout, which say nothing.
    """
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    at = row * OUTLINE + (sets >> np.uint64(40)).astype(np.int64) % OUTLINE
    counts = np.bincount(at, minlength=(len(offsets) - 1) * OUTLINE).reshape(-1, OUTLINE)
    counts[counts.max(axis=1, initial=0) > 0xFFFF] = 0xFFFF
    return counts.astype("<u2")


def _features(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    @tidy
    def run(batches):
        for batch in batches:
            for i, texts in blocks(batch["text"]):
                sets, offsets = shingle_sets(texts, size)
                sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix(sets, salt))]) for salt in (7, 8)]
                digests = [pa.array((s[offsets[1:]] - s[offsets[:-1]]).view(np.int64)) for s in sums]
                outlines = pa.array([x.tobytes() for x in outline(sets, offsets)], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(i, len(texts)), pa.array(np.diff(offsets)), *digests, outlines],
                    ["doc_id", "n_shingles", "digest", "digest_2", "outline"],
                )

    return run


def _keys(size: int, percent: int, levels: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Keys of each document, as rows with ``a`` and ``b`` the same.

    Where many documents of a batch share a key, one goes on for all, without
    ``b``, and rows with another ``b`` link the others to it.
    """

    @tidy
    def run(batches):
        for batch in batches:
            batch = batch.filter(batch["doc_id"].is_valid())
            ids, found = batch["doc_id"].to_numpy(), []
            for i, texts in blocks(batch["text"]):
                keys, rows = rare_keys(*shingle_sets(texts, size), levels, percent)
                found.append((keys, ids[i + rows]))
            if not found:
                continue
            keys, docs = (np.concatenate(x) for x in zip(*found))
            order = np.lexsort((docs, keys))
            keys, docs = keys[order], docs[order]
            starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, np.int64)
            sizes = np.diff(starts, append=len(keys))
            large, first = np.repeat(sizes > SMALL_GROUP, sizes), np.repeat(starts, sizes)
            linked = large & (first != np.arange(len(keys)))
            pairs = np.unique(np.stack([docs[first[linked]], docs[linked]]), axis=1)
            spread_keys = mix((pairs[0] * 31 + pairs[1]).astype(np.uint64))
            keys, docs, large = keys[~linked], docs[~linked], large[~linked]
            order = np.argsort(docs, kind="stable")  # rows of one document in a row compress well in the shuffle
            keys, docs, large = keys[order], docs[order], large[order]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate([keys, spread_keys]).view(np.int64)),
                    pa.array(np.concatenate([docs, pairs[0]])),
                    pa.array(np.concatenate([docs, pairs[1]]), mask=np.concatenate([large, np.zeros(pairs.shape[1], bool)])),
                ],
                ["key", "a", "b"],
            )

    return run


@tidy
def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Groups of documents with a common key, from rows sorted by key.

    A small group gives a row for each member ``a``, with a number that equal
    groups share. The members of a large one are linked to its first.
    """
    held = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, bool)]  # a last group that may go on
    going_on = None  # key and first member of a large one
    for batch in chain(batches, [None]):
        links = [np.empty((2, 0), np.int64)]
        if batch is not None:
            large = batch["b"].is_null().to_numpy(zero_copy_only=False)
            key, a, b = (batch[c].fill_null(0).to_numpy() for c in ("key", "a", "b"))
            direct = ~large & (a != b)
            links.append(np.stack([a[direct], b[direct]]))
            held = [np.concatenate([x, y[~direct]]) for x, y in zip(held, (key, a, large))]
        key, a, large = held
        if going_on is not None and len(key):
            more = key == going_on[0]
            links.append(np.stack([np.full(int(more.sum()), going_on[1]), a[more]]))
            key, a, large = key[~more], a[~more], large[~more]
            going_on = None if len(key) else going_on
        starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.empty(0, np.int64)
        sizes = np.diff(starts, append=len(key))
        end = len(key)
        if batch is not None and len(sizes) and sizes[-1] <= SMALL_GROUP:
            end, starts, sizes = int(starts[-1]), starts[:-1], sizes[:-1]
        elif len(sizes):
            going_on = key[-1], a[starts[-1]]
        held = [key[end:], a[end:], large[end:]]
        members, numbers = np.empty(0, np.int64), np.empty(0, np.int64)
        if end:
            a = a[:end]
            as_large = np.repeat((sizes > SMALL_GROUP) | np.logical_or.reduceat(large[:end], starts), sizes)
            links.append(np.stack([a[np.repeat(starts, sizes)], a])[:, as_large])
            several = np.repeat(sizes > 1, sizes) & ~as_large
            members = a[several]
            numbers = np.repeat(np.add.reduceat(mix(a.astype(np.uint64), 10), starts).view(np.int64), sizes)[several]
        pairs = np.concatenate(links, axis=1)
        pairs = np.unique(pairs[:, pairs[0] != pairs[1]], axis=1)
        none = [None] * pairs.shape[1]
        yield pa.RecordBatch.from_arrays(
            [
                pa.concat_arrays([pa.array(numbers), pa.array(none, pa.int64())]),
                pa.array(np.concatenate([members, pairs[0]])),
                pa.concat_arrays([pa.nulls(len(members), pa.int64()), pa.array(pairs[1])]),
            ],
            ["number", "a", "b"],
        )


def possible_links(number: np.ndarray, ids: np.ndarray, n: np.ndarray, outlines: np.ndarray, percent: int) -> np.ndarray:
    """Links that connect the members of each group that may be similar by their outlines; rows come sorted by group."""
    stop = np.searchsorted(number, number, "right")
    full = outlines.min(axis=1, initial=0xFFFF) == 0xFFFF
    first, found = np.arange(len(ids)), []
    for low in range(0, len(ids), 256):
        i = np.arange(low, min(low + 256, len(ids)))
        count = stop[i] - i - 1
        i, j = np.repeat(i, count), spread(i + 1, count)
        most = np.minimum(outlines[i], outlines[j]).sum(axis=1, dtype=np.int64)
        smaller = np.minimum(n[i], n[j])
        may_be = _similar(np.where(full[i] | full[j], smaller, np.minimum(most, smaller)), n[i], n[j], percent)
        found.append(np.stack([i[may_be], j[may_be]]))
        np.minimum.at(first, j[may_be], i[may_be])
    i, j = np.concatenate([np.empty((2, 0), np.int64), *found], axis=1)
    needed = (first[j] == i) | (first[i] != first[j])  # two that are linked to the same one need no link
    return np.stack([ids[i[needed]], ids[j[needed]]])


def _sift(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    @tidy
    def run(batches):
        held = None
        for batch in chain(batches, [None]):
            if batch is not None:
                outlines = np.frombuffer(b"".join(batch["outline"].to_pylist()), "<u2").reshape(-1, OUTLINE)
                rows = [*(batch[c].to_numpy() for c in ("number", "a", "n_shingles")), outlines]
                held = rows if held is None else [np.concatenate(x) for x in zip(held, rows)]
            if held is None or not len(held[0]):
                continue
            end = len(held[0]) if batch is None else int(np.searchsorted(held[0], held[0][-1]))
            a, b = possible_links(*(x[:end] for x in held), percent)
            held = [x[end:] for x in held]
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return run


def _bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    """A bit signature for each set, about two bits wide for each shingle of the largest."""
    width = max(64, 1 << (2 * max(map(len, sets)) - 1).bit_length())
    bits = np.zeros((len(sets), width // 64), np.uint64)
    for row, values in zip(bits, sets):
        at = mix(values, 9) & np.uint64(width - 1)
        np.bitwise_or.at(row, (at >> np.uint64(6)).astype(np.int64), np.uint64(1) << (at & np.uint64(63)))
    return bits


def link_tile(ids: np.ndarray, sets: list[np.ndarray], percent: int, known: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect every group of similar sets in a tile; sets with the same ``known`` are connected already."""
    n = np.array([len(s) for s in sets])
    order = np.argsort(n, kind="stable")
    ids, sets, n = ids[order], [sets[i] for i in order], n[order]
    group, links = known[order], []
    stop = np.searchsorted(n * percent, 100 * n, "right")
    for low in range(0, len(ids), 512):  # signatures of one run of sizes at a time
        high = int(stop[min(low + 511, len(ids) - 1)])
        if high - low < 2:
            continue
        bits = _bitmaps(sets[low:high])
        for i in range(low, min(low + 512, len(ids))):
            others = np.arange(i + 1, stop[i])
            others = others[group[others] != group[i]]
            if not len(others):
                continue
            missing = np.bitwise_count(bits[i - low] & ~bits[others - low]).sum(axis=1, dtype=np.int64)
            others = others[_similar(n[i] - missing, n[i], n[others], percent)]
            for j in others:
                if group[j] == group[i]:
                    continue
                at = np.minimum(np.searchsorted(sets[j], sets[i]), n[j] - 1)
                if _similar(np.count_nonzero(sets[j][at] == sets[i]), n[i], n[j], percent):
                    links.append((int(ids[i]), int(ids[j])))
                    group[group == group[j]] = group[i]
    return links


def _similar(overlap, a, b, percent):
    return 100 * overlap >= percent * (a + b - overlap)


def _link(size: int, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links of each tile; rows come sorted by tile, and no tile is larger than two blocks."""

    def links_of(members):
        ids, known, sets = zip(*members) if len(members) > 1 else ((), (), ())
        return link_tile(np.array(ids), list(sets), percent, np.array(known)) if ids else []

    @tidy
    def run(batches):
        tile, members = None, []
        for batch in batches:
            found = []
            tiles = list(zip(*(batch[c].to_pylist() for c in ("component", "i", "j"))))
            ids, known = batch["doc_id"].to_pylist(), batch["known"].to_pylist()
            for start, texts in blocks(batch["text"]):
                sets, offsets = shingle_sets(texts, size)
                for row in range(len(texts)):
                    if tiles[start + row] != tile:
                        found += links_of(members)
                        tile, members = tiles[start + row], []
                    members.append((ids[start + row], known[start + row], sets[offsets[row] : offsets[row + 1]].copy()))
            yield _links_batch(found)
        yield _links_batch(links_of(members))

    return run


def _links_batch(found: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], ["a", "b"])


def _stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written and read again, so that its size is known when it is joined to the texts."""
    place = new_location(df.sparkSession, name)
    df.write.parquet(place)
    return df.sparkSession.read.schema(df.schema).parquet(place)


def _blocks(shingles: Column | str) -> Column:
    """How many blocks hold sets of so many shingles together."""
    return F.greatest(F.lit(1), F.ceil(F.col(shingles) / TILE_SHINGLES)).cast("int")


def _block_tiles(members: DataFrame) -> DataFrame:
    """A tile for each block of a component; a few members, the same ones, are in all of its blocks."""
    everywhere = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("blocks") * SHARED_PART) == 0
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    blocks_of = F.when(everywhere, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(block))
    return members.select("component", "doc_id", F.col("doc_id").alias("known"), F.explode(blocks_of).alias("i"), F.lit(0).alias("j"))


def _rest_tiles(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Tiles in which all members outside a component's largest group meet that group and each other.

    ``groups`` are those found so far. A component that is one group needs no tile.
    """
    groups = groups.select(F.col("node").alias("doc_id"), F.col("component").alias("known"))
    members = members.join(groups, "doc_id", "left").withColumn("known", F.coalesce("known", "doc_id"))
    sums = members.groupBy("component", "known").agg(F.sum("n_shingles").alias("size"))
    largest = sums.groupBy("component").agg(
        F.max_by("known", F.struct("size", "known")).alias("largest"), F.max("size").alias("inside"), F.sum("size").alias("all")
    )
    largest = largest.withColumn("outside", F.col("all") - F.col("inside")).where("outside > 0")
    largest = largest.select("component", "largest", _blocks("inside").alias("n_in"), _blocks("outside").alias("n_out"))
    members = members.join(largest, "component").withColumn("in", F.col("known") == F.col("largest"))
    block = F.pmod(F.xxhash64("doc_id"), F.when(F.col("in"), F.col("n_in")).otherwise(F.col("n_out"))).cast("int")
    members = members.withColumn("block", block)

    def tile(i: Column, j: Column) -> Column:
        return F.struct(i.cast("int").alias("i"), j.cast("int").alias("j"))

    own, n_in = F.col("block"), F.col("n_in")
    outside, inside = F.sequence(F.lit(0), F.col("n_out") - 1), F.sequence(F.lit(0), n_in - 1)
    with_largest = F.transform(inside, lambda j: tile(own, j))
    with_others = F.transform(F.filter(outside, lambda i: i != own), lambda i: tile(F.least(i, own), n_in + F.greatest(i, own)))
    tiles = F.when(F.col("in"), F.transform(outside, lambda i: tile(i, own))).otherwise(F.concat(with_largest, with_others))
    return members.select("component", "doc_id", "known", F.explode(tiles).alias("tile")).select("component", "doc_id", "known", "tile.*")


def similar_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Two documents are linked when their sets of ``size``-word shingles are at
    least ``percent`` per cent similar, A-Z and a-z being the same;
    ``component_id`` is the smallest id reachable by links. A null text or one
    without words has no shingle and no link. Rows without ``doc_id`` stay
    alone, with a null component. Rows that share a ``doc_id`` are one node.
    """
    docs = docs.select("doc_id", "text")
    sets = _stored(docs.mapInArrow(_features(size), "doc_id long, n_shingles long, digest long, digest_2 long, outline binary"), "shingle-sets")
    same = ["n_shingles", "digest", "digest_2"]
    first = sets.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first"))
    copies = sets.join(first, same).select("doc_id", "first").where("doc_id is not null")

    near = docs.mapInArrow(_keys(size, percent, shingle_levels(docs, size)), "key long, a long, b long")
    near = near.repartition("key").sortWithinPartitions("key", "a").mapInArrow(_meet, "number long, a long, b long")
    near = _stored(near, "common-keys")
    groups = near.where("number is not null").select("number", "a").distinct()
    groups = groups.join(sets, F.col("a") == F.col("doc_id")).select("number", "a", "n_shingles", "outline")
    groups = groups.repartition("number").sortWithinPartitions("number", "a").mapInArrow(_sift(percent), "a long, b long")
    near = components(groups.unionByName(near.where("number is null").select("a", "b")))
    # One document stands for all of the same set; the tiles see different sets only.
    members = near.join(sets, near.node == sets.doc_id).join(first, same).where("doc_id = first")
    members = members.select("component", "doc_id", "n_shingles")
    total = members.groupBy("component").agg(F.sum("n_shingles").alias("total"), F.count("*").alias("n")).where("n > 1")
    members = members.join(total, "component").withColumn("blocks", _blocks("total"))

    def compare(tiles: DataFrame) -> DataFrame:
        tiles = _stored(tiles, "tiles").join(docs, "doc_id").select("component", "i", "j", "doc_id", "known", "text")
        tiles = tiles.repartition("component", "i", "j").sortWithinPartitions("component", "i", "j")
        return _stored(tiles.mapInArrow(_link(size, percent), "a long, b long"), "similar-sets")

    links = compare(_block_tiles(members))
    links = links.unionByName(compare(_rest_tiles(members.where("blocks > 1"), components(links))))
    links = links.unionByName(copies.where("doc_id != first").select(F.col("first").alias("a"), F.col("doc_id").alias("b")))
    found = components(links)
    return sets.join(found, sets.doc_id == found.node, "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def keep_one_per_group(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The documents that are alone or have the smallest id of their group, with all their columns.

    Of rows with equal ``doc_id`` and text one stays, and so does one of equal
    texts without ``doc_id``, unless a document with an id has that text. Rows
    that share a ``doc_id`` but not the text stay or go together.
    """
    others = similar_groups(docs, size, percent).where("component_id != doc_id").select("doc_id")
    kept = _one_of_equal_rows(docs).join(_stored(others, "near-duplicates"), "doc_id", "left_anti")
    return kept.select(*docs.columns)


def _one_of_equal_rows(docs: DataFrame) -> DataFrame:
    """One row for each ``doc_id`` and text; none without an id whose text stands under an id too."""
    rows = docs.withColumn("__digest", F.sha2("text", 256))
    texts = rows.groupBy(F.col("doc_id").alias("__id"), F.col("__digest").alias("__text")).agg(F.count("*").alias("n"))
    texts = _stored(texts, "texts-by-id")
    named = texts.where("__id is not null").select("__text")
    spare = _stored(texts.where("__id is null").join(named, "__text", "left_semi").select("__id", "__text"), "copies-without-id")
    repeated = texts.where("n > 1").select("__id", "__text")

    def within(found: DataFrame) -> Column:
        return rows["doc_id"].eqNullSafe(found["__id"]) & rows["__digest"].eqNullSafe(found["__text"])

    if not spare.isEmpty():
        rows = rows.join(spare, within(spare), "left_anti")
    if not repeated.isEmpty():
        again = rows.join(repeated, within(repeated), "left_semi").dropDuplicates(["doc_id", "__digest"])
        rows = rows.join(repeated, within(repeated), "left_anti").unionByName(again)
    return rows.drop("__digest")
