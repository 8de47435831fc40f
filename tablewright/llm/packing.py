"""Pack token sequences of fixed length from whole documents.

Only the lengths matter for where a piece goes, and there are no more different
lengths than a sequence has tokens. So the plan is made from the number of
pieces of each length, for any number of documents, and then applied by Spark.

The plan fills gaps exactly where it can: for a piece it looks up one, then two,
then three others whose lengths add up to what is missing, and takes as many such
combinations as there are pieces. The rest go where they fit best. Exact
combinations can still use up short pieces that others need, so plans with
combinations of fewer pieces are made too, and are used if they need fewer
sequences.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.llm.tokens import piece_encoder
from tablewright.llm.workers import tidy
from tablewright.sources.workspace import new_location

Pattern = tuple[tuple[int, ...], int]
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
RANKED_ROWS = 200_000


def _complements(left: np.ndarray, gap: int, pieces: int) -> Iterator[tuple[int, ...]]:
    """So many lengths still there, up to three, that add up to ``gap``.

    Lengths close to each other come first, which saves the shortest pieces for
    where nothing is exact.
    """
    lengths = np.flatnonzero(left[: gap + 1])[::-1]
    if pieces == 1 and left[gap]:
        yield (gap,)
    if pieces == 2:
        for a in lengths[(2 * lengths >= gap) & (lengths < gap)][::-1]:
            if left[a] and left[gap - a]:
                yield int(a), int(gap - a)
    if pieces == 3:
        for a in lengths[(3 * lengths >= gap) & (lengths < gap - 1)][::-1]:
            rest = gap - a
            second = lengths[(lengths <= a) & (2 * lengths >= rest) & (lengths < rest)]
            for b in second[left[rest - second] > 0][::-1]:
                if left[a] and left[b] and left[rest - b]:
                    yield int(a), int(b), int(rest - b)


def _take(left: np.ndarray, lengths: tuple[int, ...]) -> int:
    """Remove as many combinations of these lengths as there are."""
    need = defaultdict(int)
    for n in lengths:
        need[n] += 1
    times = min(int(left[n]) // k for n, k in need.items())
    for n, k in need.items():
        left[n] -= times * k
    return times


def plan_packing(counts: dict[int, int], size: int) -> list[Pattern]:
    """Which lengths share a sequence, and how many sequences are filled so; uses every piece once."""
    plans = [_plan(counts, size, most) for most in (3, 2, 1, 0)]
    return min(plans, key=lambda plan: sum(times for _, times in plan))


def _plan(counts: dict[int, int], size: int, most: int) -> list[Pattern]:
    left = np.zeros(size + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    plan, open_ones = [((size,), int(left[size]))] if left[size] else [], defaultdict(list)
    left[size] = 0
    # Pairs and triples only fill what no single piece has filled.
    for pieces in range(1, most + 1):
        for length in np.flatnonzero(left)[::-1].tolist():
            for others in _complements(left, size - length, pieces) if left[length] else ():
                if times := _take(left, (length, *others)):
                    plan.append(((length, *others), times))
                if not left[length]:
                    break
    for length in np.flatnonzero(left)[::-1].tolist():
        n = int(left[length])
        while n and (gap := min((g for g, found in open_ones.items() if g >= length and found), default=0)):
            lengths, times = open_ones[gap].pop()
            fit = min(n, times)
            if times > fit:
                open_ones[gap].append((lengths, times - fit))
            open_ones[gap - length].append(((*lengths, length), fit))
            n -= fit
        each = size // length
        for many, times in ((each, n // each), (n % each, 1)):
            if many and times:
                open_ones[size - many * length].append(((length,) * many, times))
    return plan + [p for found in open_ones.values() for p in found]


def token_pieces(docs: DataFrame, tokenizer: str, end: int, size: int) -> DataFrame:
    """Each document's ids, with ``end`` after them, as one piece, or cut into full ones after a shorter first."""

    @tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(tokenizer)
        for batch in batches:
            ids, offsets = encoder.encode(batch["text"], end)
            ids, n = ids.astype("<u4"), np.diff(offsets)
            pieces = -(-n // size)
            row = np.repeat(np.arange(len(n)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            stop = n[row] - (pieces[row] - 1 - piece) * size
            start = np.maximum(stop - size, 0)
            at = offsets[row]
            crc = [zlib.crc32(ids[a:b]) for a, b in zip(at + start, at + stop)]
            columns = [pa.array(piece, pa.int32()), pa.array(start), pa.array(stop - start), pa.array(crc, pa.int64())]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(row)), *columns], ["doc_id", "piece", "start", "length", "ids_crc32"]
            )

    return docs.select("doc_id", "text").mapInArrow(run, PIECES)


def _numbered(pieces: DataFrame) -> DataFrame:
    """Number the pieces of each length from 0, a length that many pieces share over many tasks."""
    salts = pieces.count() // RANKED_ROWS + 1
    salted = pieces.withColumn("salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(salts)))
    sums = salted.groupBy("length", "salt").count()
    before = F.sum("count").over(Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1))
    firsts = sums.select("length", "salt", F.coalesce(before, F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("length", "salt").orderBy("doc_id", "piece", "ids_crc32"))
    ranked = salted.withColumn("rank", within - 1).join(firsts, ["length", "salt"])
    return ranked.withColumn("rank", F.col("rank") + F.col("before")).drop("salt", "before")


def pack_documents(docs: DataFrame, tokenizer: str, end: int = 0, size: int = 2048) -> DataFrame:
    """Per piece: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``.

    Every document is encoded whole and ends in the id ``end``; a null or empty
    text is that id alone. Only documents of more than ``size`` ids are cut.
    A sequence's pieces lie without gaps from offset 0. Rows that share a
    ``doc_id`` or have none are packed like others.
    """
    spark = docs.sparkSession
    place = new_location(spark, "token-pieces")
    token_pieces(docs, tokenizer, end, size).write.parquet(place)
    pieces = spark.read.schema(PIECES).parquet(place)
    # At most ``size`` rows, whatever the number of documents.
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}

    slots, sequence = [], 0
    for lengths, times in plan_packing(counts, size):
        for i, length in enumerate(lengths):
            slots.append((length, times, sequence, sum(lengths[:i])))
        sequence += times
    length, times, first, offset = (np.array(x, np.int64) for x in zip(*sorted(slots))) if slots else [np.empty(0, np.int64)] * 4
    begins = np.cumsum(times) - times
    of_length = np.searchsorted(length, np.arange(size + 2))

    @tidy
    def place_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = begins[of_length[batch["length"].to_numpy()]] + batch["rank"].to_numpy() if batch.num_rows else np.empty(0, int)
            slot = np.searchsorted(begins, at, "right") - 1
            found = [pa.array(first[slot] + at - begins[slot]), pa.array(offset[slot])]
            columns = [c for c in batch.schema.names if c != "rank"]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in columns), *found], [*columns, "sequence_id", "offset"])

    columns = [c.split()[0] for c in PIECES.split(", ")]
    return _numbered(pieces).select(*columns, "rank").mapInArrow(place_pieces, f"{PIECES}, sequence_id long, offset long")
