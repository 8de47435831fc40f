"""Token shards as wavelet matrices: one compact file that answers queries in place.

The ids are held as bit planes, highest bit first. Each plane lists one bit of
every id, in an order sorted stably by the bits of the planes before. The file
also holds the ones before every block of a plane. So the id at a place, the
occurrences of an id before a place and the place of its k-th occurrence take
one look into a block per plane, without decoding the rest.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.llm.tokens import piece_encoder
from tablewright.llm.workers import tidy
from tablewright.sources.workspace import new_location

MAGIC = b"WAVELET2"
BLOCK = 512
SHARD_BYTES = 16 << 20


class WaveletMatrix:
    """A sequence of non-negative ids below ``2 ** planes``."""

    def __init__(self, n: int, zeros: np.ndarray, bits: np.ndarray, ones: np.ndarray) -> None:
        """``zeros`` counts the zeros of each plane, ``ones`` the ones before each of its blocks and in all."""
        self.n, self.zeros, self.bits, self.ones = n, zeros, bits, ones

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        planes = max(1, int(ids.max(initial=0)).bit_length())
        width = (len(ids) // BLOCK + 1) * BLOCK // 8
        zeros, bits, rest = np.zeros(planes, np.int64), np.zeros((planes, width), np.uint8), ids
        for row in range(planes):
            bit = (rest >> np.uint32(planes - 1 - row) & np.uint32(1)).astype(bool)
            packed = np.packbits(bit)
            bits[row, : len(packed)] = packed
            low = rest[~bit]
            zeros[row], rest = len(low), np.concatenate([low, rest[bit]])
        ones = np.zeros((planes, width * 8 // BLOCK + 1), np.int64)
        np.cumsum(np.bitwise_count(bits.reshape(planes, -1, BLOCK // 8)).sum(axis=2, dtype=np.int64), axis=1, out=ones[:, 1:])
        return cls(len(ids), zeros, bits, ones)

    def _before(self, row: int, places: np.ndarray) -> np.ndarray:
        """Ones of a plane before each place: those before its block, and the bits of the block up to it."""
        block, words = places // BLOCK, self.bits[row].view(">u8")
        count = self.ones[row][block].astype(np.int64)
        for i in range(BLOCK // 64):
            # How many bits of the block's word i lie before the place.
            part = np.clip(places % BLOCK - 64 * i, 0, 64).astype(np.uint64)
            word = words[block * (BLOCK // 64) + i].astype(np.uint64)
            count += np.where(part > 0, np.bitwise_count(word >> (np.uint64(64) - np.maximum(part, 1))), 0)
        return count

    def _select(self, row: int, one: int, ranks: np.ndarray) -> np.ndarray:
        """Where the zeros or ones of a plane with these ranks lie, from a binary search for their blocks."""
        before = self.ones[row].astype(np.int64)
        if not one:
            before = np.arange(len(before)) * BLOCK - before
        places = np.empty_like(ranks)
        for at in range(0, len(ranks), 4096):
            rank = ranks[at : at + 4096]
            block = np.searchsorted(before, rank, "right") - 1
            bits = np.unpackbits(self.bits[row].reshape(-1, BLOCK // 8)[block], axis=1) == one
            inside = (np.cumsum(bits, axis=1) > (rank - before[block])[:, None]).argmax(axis=1)
            places[at : at + 4096] = block * BLOCK + inside
        return places

    def access(self, places) -> np.ndarray:
        """The ids at some places."""
        at, ids = np.asarray(places, np.int64), np.zeros(len(places), np.uint32)
        for row, zeros in enumerate(self.zeros):
            bit = (self.bits[row][at // 8] >> (7 - at % 8).astype(np.uint8)) & 1
            ones = self._before(row, at)
            at = np.where(bit, zeros + ones, at - ones)
            ids = ids << np.uint32(1) | bit
        return ids

    def _range(self, token: int, start: int, stop: int) -> tuple[int, int]:
        """Where the occurrences of an id between two places lie in the order after the last plane."""
        if token >> len(self.zeros):
            return 0, 0
        ends = np.array([start, stop], np.int64)
        for row, zeros in enumerate(self.zeros):
            ones = self._before(row, ends)
            ends = zeros + ones if token >> (len(self.zeros) - 1 - row) & 1 else ends - ones
        return int(ends[0]), int(ends[1])

    def count(self, token: int, start: int = 0, stop: int | None = None) -> int:
        """How often an id occurs from ``start`` to before ``stop``."""
        low, high = self._range(token, start, self.n if stop is None else stop)
        return high - low

    def occurrences(self, token: int, first: int = 0, last: int | None = None) -> np.ndarray:
        """The places of an id in ascending order, from its occurrence ``first`` to before ``last``."""
        low, high = self._range(token, 0, self.n)
        at = np.arange(low, high)[first:last]
        for row in reversed(range(len(self.zeros))):
            one = token >> (len(self.zeros) - 1 - row) & 1
            at = self._select(row, one, at - (self.zeros[row] if one else 0))
        return at

    def decode(self) -> np.ndarray:
        """All ids in their order."""
        ids = np.zeros(self.n, np.uint32)
        for row in reversed(range(len(self.zeros))):
            bit = np.unpackbits(self.bits[row], count=self.n).astype(bool)
            before = np.empty_like(ids)
            before[~bit], before[bit] = ids[: self.zeros[row]], ids[self.zeros[row] :]
            ids = before | bit.astype(np.uint32) << np.uint32(len(self.zeros) - 1 - row)
        return ids


def shard_bytes(doc_ids: pa.Array, offsets: np.ndarray, ids: np.ndarray) -> bytes:
    """A shard file: magic, four sizes, document ids with a mark for nulls, their starts, then the matrix with its block counts."""
    matrix = WaveletMatrix.of(ids)
    head = np.array([matrix.n, len(doc_ids), *matrix.bits.shape], "<i8")
    known = doc_ids.is_valid().to_numpy(zero_copy_only=False).astype(np.uint8)
    parts = [head, doc_ids.fill_null(0).to_numpy().astype("<i8"), known, offsets.astype("<i8"), matrix.zeros.astype("<i8")]
    return MAGIC + b"".join(p.tobytes() for p in [*parts, matrix.bits, matrix.ones.astype("<i8")])


def read_shard(raw: bytes) -> tuple[pa.Array, np.ndarray, WaveletMatrix]:
    """Document ids, where each one's ids begin, and the matrix of all ids of a shard file."""
    if raw[: len(MAGIC)] != MAGIC:
        raise ValueError("not a token shard")
    at = len(MAGIC)

    def take(kind: str, n: int) -> np.ndarray:
        nonlocal at
        found = np.frombuffer(raw, kind, n, at)
        at += found.nbytes
        return found

    n, docs, planes, width = (int(x) for x in take("<i8", 4))
    doc_ids, known = take("<i8", docs), take("u1", docs)
    offsets, zeros = take("<i8", docs + 1), take("<i8", planes)
    bits = take("u1", planes * width).reshape(planes, width)
    ones = take("<i8", planes * (width * 8 // BLOCK + 1)).reshape(planes, -1)
    return pa.array(doc_ids, mask=known == 0), offsets, WaveletMatrix(n, zeros, bits, ones)


def write_token_shards(docs: DataFrame, path: str, tokenizer: str, end: int, fold_case: bool = False) -> None:
    """Encode every text, ``end`` after each, and write the ids in ascending ``doc_id`` order, a file per shard.

    Spark's text writer puts the files in place, so that a lost task leaves no
    half of one, in whatever store ``path`` names; each ends in a line feed.
    A null text has only the end id. An empty table gives no shard.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    @tidy
    def shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, found = piece_encoder(tokenizer, fold_case), []
        for batch in batches:
            if batch.num_rows:
                found.append((batch["doc_id"], *encoder.encode(batch["text"], end)))
        if found:
            doc_ids, ids = pa.concat_arrays([f[0] for f in found]), np.concatenate([f[1] for f in found])
            counts = np.concatenate([np.diff(f[2]) for f in found])
            raw = shard_bytes(doc_ids, np.concatenate([[0], np.cumsum(counts)]), ids)
            yield pa.RecordBatch.from_arrays([pa.array([raw], pa.binary())], ["value"])

    ordered = docs.select("doc_id", "text").repartitionByRange(size // SHARD_BYTES + 1, "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(shard, "value binary").select(F.col("value").cast("string")).write.text(path)


@tidy
def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for raw in batch["content"]:
            doc_ids, offsets, matrix = read_shard(raw.as_buffer())
            ids = matrix.decode().astype("<u4")
            crc = [zlib.crc32(ids[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
            first = pa.array(np.full(len(doc_ids), doc_ids[-1].as_py() or 0))
            columns = [first, doc_ids, pa.array(offsets[:-1]), pa.array(np.diff(offsets)), pa.array(crc, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["shard", "doc_id", "start", "n_tokens", "ids_crc32"])


def read_token_index(spark, path: str) -> DataFrame:
    """Per document of a folder of shards, read back: ``start`` over all shards, ``n_tokens`` and ``ids_crc32``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).where("length > 0")
    kept = new_location(spark, "token-index")
    kind = "shard long, doc_id long, start long, n_tokens long, ids_crc32 long"
    files.select("content").mapInArrow(_documents, kind).write.parquet(kept)
    found = spark.read.schema(kind).parquet(kept)
    # One row per shard file: small enough to sum in order and to send to every task.
    totals = found.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    before = F.coalesce(F.sum("total").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return found.join(F.broadcast(totals.select("shard", before.alias("before"))), "shard").select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"
    )
