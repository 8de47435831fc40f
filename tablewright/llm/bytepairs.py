"""Byte-level BPE ids of whole texts, encoded in chunks.

A text is cut into chunks, and pre-tokens are read on both sides of each cut:
from the cut on, and in the chunk before it, past the cut. A chunk may begin
inside a pre-token, so its first boundaries can be wrong; from the first one
that both have, they agree. There the chunks are put together, and the pieces
between such places are encoded one by one. The pieces of a very long text are
encoded by several tasks.

Decoding puts the bytes of the ids together and needs no text boundaries.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Splits a text into contractions, letters, digits, marks and white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK, OVERLAP = 4_096, 128
#: Characters from which on a text's pieces are dealt to several tasks.
SPREAD = 1 << 20


@lru_cache(maxsize=2)
def encoding(ranks: str, pattern: str = PATTERN):
    """The encoding of a file of base64 tokens and ranks, one per worker process."""
    import tiktoken

    with open(ranks, "rb") as lines:
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(ranks, pat_str=pattern, mergeable_ranks=table, special_tokens={})


def meeting_place(text: str, at: int, pattern: str, overlap: int) -> int | None:
    """The first boundary after ``at`` on which pre-tokens read from ``at`` on agree with those of the chunk before.

    The chunk before is read from a place that is a boundary in any case: where
    white space follows something else. A boundary after white space is not
    used, as white space is split by what follows it. Without a common boundary
    within ``overlap`` characters the text is not cut here.
    """
    import regex

    sure = [m.end() for m in regex.finditer(r"\S(?=\s)", text, pos=max(at - overlap, 0), endpos=at + 1)]
    if not sure:
        return None
    end = min(at + overlap, len(text))

    def boundaries(start: int) -> set[int]:
        return {m.end() for m in regex.finditer(pattern, text, pos=start, endpos=end) if at < m.end() < end and not text[m.end() - 1].isspace()}

    return min(boundaries(sure[0]) & boundaries(at), default=None)


def cut_places(text: str, pattern: str, chunk: int, overlap: int) -> list[int]:
    """Where the text can be cut about every ``chunk`` characters so that its pieces have the ids of the whole."""
    found = (meeting_place(text, at, pattern, overlap) for at in range(chunk, len(text), chunk))
    return [0, *(place for place in found if place is not None), len(text)]


def encode_text(text: str, enc, chunk: int, overlap: int) -> bytes:
    """Ids of a text, from its pieces in order."""
    places = cut_places(text, enc._pat_str, chunk, overlap)
    return b"".join(np.array(enc.encode_ordinary(text[a:b]), "<u4").tobytes() for a, b in zip(places[:-1], places[1:]))


def encode_documents(docs: DataFrame, ranks: str, chunk: int = CHUNK, overlap: int = OVERLAP, spread: int = SPREAD) -> DataFrame:
    """``doc_id`` and ``ids``, the token ids as little-endian unsigned 32-bit integers, of every document.

    Texts of more than ``spread`` characters are cut into parts of about that
    length first, which several tasks encode. A null or empty text has no ids.
    Every row gives a row, also where ``doc_id`` is null or repeated.
    """

    @F.arrow_udf("binary")
    def encoded(texts: pa.Array) -> pa.Array:
        enc = encoding(ranks)
        return pa.array([encode_text(t.as_py(), enc, chunk, overlap) for t in texts], pa.binary())

    @F.arrow_udf("array<int>")
    def parts_of(texts: pa.Array) -> pa.Array:
        return pa.array([cut_places(t.as_py(), encoding(ranks)._pat_str, spread, overlap) for t in texts], pa.list_(pa.int32()))

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    short = texts.where(F.length("text") <= spread).select("doc_id", encoded("text").alias("ids"))
    long = texts.where(F.length("text") > spread).withColumns({"digest": F.sha2("text", 256), "places": parts_of("text")})
    parts = long.select("doc_id", "digest", "text", "places", F.explode(F.sequence(F.lit(0), F.size("places") - 2)).alias("part"))
    start, end = (F.get("places", F.col("part") + i) for i in (0, 1))
    parts = parts.withColumn("text", F.substring("text", start + 1, end - start)).repartition("doc_id", "digest", "part")
    parts = parts.select("doc_id", "digest", "part", encoded("text").alias("ids"))
    whole = parts.groupBy("doc_id", "digest").agg(
        F.array_sort(F.collect_set(F.struct("part", "ids"))).alias("parts"), F.count_if(F.col("part") == 0).alias("copies")
    )
    joined = F.aggregate("parts", F.lit(b""), lambda ids, part: F.concat(ids, part.ids))
    whole = whole.select("doc_id", joined.alias("ids"), F.explode(F.sequence(F.lit(1), "copies")))
    return short.unionByName(whole.drop("col"))


def decoded(ids: Column | str, ranks: str) -> Column:
    """The bytes that a column of ids stands for."""

    @F.arrow_udf("binary")
    def decode(column: pa.Array) -> pa.Array:
        enc = encoding(ranks)
        return pa.array([None if b is None else enc.decode_bytes(np.frombuffer(b, "<u4").tolist()) for b in column.to_pylist()], pa.binary())

    return decode(ids)
