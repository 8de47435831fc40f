"""Remove passages that already stand earlier in the corpus.

A passage is a window of ``length`` words. Its repeats are found level by
level: at the first level windows of a few words are compared, and only those
that occur again are extended to twice the length, up to ``length`` itself or
until none are left.

At a level of ``size`` words every window of ``length`` words is represented
by the one of its sub-windows of ``size`` words that has the smallest hash.
Equal passages choose the same one, so few sub-windows have to be compared,
and neighbouring windows that choose the same one travel as one row (a run).
A run whose whole word sequence stands earlier is settled at once; the next
level only sees first occurrences.

Runs are dealt out by hash and compared in sorted order, one row of memory per
task. Copies within one batch are settled before the shuffle, so a passage
that a large part of the corpus shares sends one row per batch, not one per
document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.words import blocks, range_hashes, split_words, spread
from tablewright.llm.workers import tidy

RUN = "key long, whole long, doc_id long, start int, count int, state int"
FOUND = "doc_id long, start int, count int, removed boolean"
KEPT = "text string, n_words long, n_removed long"

#: What is known of a run before the shuffle: nothing, that its key occurs
#: again, or that all of it stands earlier.
OPEN, TWIN, SETTLED = 0, 1, 2

_POSITION_BITS = np.uint64(24)


def levels(length: int, shortest: int = 5) -> list[int]:
    """Window sizes from a few words up to ``length``, each about twice the last."""
    sizes = [length]
    while sizes[0] >= 2 * shortest:
        sizes.insert(0, sizes[0] // 2)
    return sizes


def smallest_within(hashes: np.ndarray, width: int, stretch: int = 1 << 23) -> np.ndarray:
    """For each place, where the smallest of the next ``width`` hashes stands, the first of equal ones.

    Places take up the last bits of the hashes, so long texts are worked through
    in stretches that overlap by ``width``.
    """
    found = []
    for first in range(0, len(hashes), stretch):
        part = hashes[first : first + stretch + width - 1]
        low = (part >> _POSITION_BITS << _POSITION_BITS) | np.arange(len(part), dtype=np.uint64)
        done = 1
        while done < width:
            step = min(done, width - done)
            low[: len(low) - step] = np.minimum(low[: len(low) - step], low[step:])
            done += step
        found.append((low[:stretch] & np.uint64((1 << 24) - 1)).astype(np.int64) + first)
    return np.concatenate([np.empty(0, np.int64), *found])


def _runs(ids: np.ndarray, texts: pa.Array, alive: pa.Array | None, size: int, length: int) -> list[np.ndarray]:
    """Columns of RUN but the state, for a block of texts; with ``alive``, of the windows in those runs only."""
    words = split_words(texts)
    hashes, offsets = words.hashes(), words.offsets
    counts = np.maximum(np.diff(offsets) - length + 1, 0)
    windows = spread(offsets[:-1], counts)
    if alive is not None and len(windows):
        keep = np.zeros(len(hashes) + 1, np.int64)
        first, n, removed, owner = flat_runs(alive)
        first, n = (first + offsets[:-1][owner])[~removed], n[~removed]
        np.add.at(keep, np.minimum(first, len(hashes)), 1)
        np.add.at(keep, np.minimum(first + n, len(hashes)), -1)
        windows = windows[np.cumsum(keep)[windows] > 0]
    if not len(windows):
        return [np.empty(0, np.int64)] * 5
    starts = np.arange(len(hashes) - size + 1)
    small = range_hashes(hashes, starts, starts + size)
    chosen = smallest_within(small, length - size + 1)[windows]
    begins = np.flatnonzero(np.diff(chosen, prepend=-1) | (np.diff(windows, prepend=-2) != 1))
    n = np.diff(begins, append=len(windows))
    first = windows[begins]
    text = np.searchsorted(offsets, first, "right") - 1
    whole = range_hashes(hashes, first, first + n + length - 1)
    return [small[chosen[begins]].view(np.int64), whole.view(np.int64), ids[text], first - offsets[text], n]


def flat_runs(runs: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, count and removal flag of all runs in a column of lists, and the row of each."""
    owner = pa.compute.list_parent_indices(runs).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = runs.flatten()
    start, count, removed = (x.to_numpy(zero_copy_only=False) for x in flat.flatten())
    return start.astype(np.int64), count.astype(np.int64), removed.astype(bool), owner


def _candidates(size: int, length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    @tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.compute.and_(batch["doc_id"].is_valid(), batch[batch.num_columns - 1].is_valid()))
            ids, runs = batch["doc_id"].to_numpy(), batch["runs"] if "runs" in batch.schema.names else None
            parts = [
                _runs(ids[i : i + len(texts)], texts, runs and runs.slice(i, len(texts)), size, length)
                for i, texts in blocks(batch["text"])
            ]
            if parts:
                yield _settle(*(np.concatenate(column) for column in zip(*parts)))

    return run


def _settle(key, whole, doc, start, count) -> pa.RecordBatch:
    """Settle the runs that stand earlier in the same batch; their keys are replaced so that they spread evenly."""
    order = np.lexsort((start, doc, whole, key))
    key, whole, doc, start, count = (x[order] for x in (key, whole, doc, start, count))
    again = np.zeros(len(key), bool)
    again[1:] = (key[1:] == key[:-1]) & (whole[1:] == whole[:-1])
    group = np.maximum.accumulate(np.where(again, 0, np.arange(len(key))))
    later = again & ((doc != doc[group]) | (start != start[group]))
    state = np.where(later, SETTLED, OPEN)
    state[group[later]] = TWIN
    key = np.where(later, doc * 0x9E3779B1 + start, key)
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32())
    columns = [pa.array(x.astype(k.to_pandas_dtype())) for x, k in zip((key, whole, doc, start, count, state), kinds)]
    return pa.RecordBatch.from_arrays(columns, ["key", "whole", "doc_id", "start", "count", "state"])


@tidy
def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From runs sorted by key, whole sequence and place, those to remove and those whose key occurs again."""
    held = None  # the last row, while the next one can still show that its key occurs again
    before = first = None  # key of the row before; key, sequence and place that opened the last group
    for batch in batches:
        columns = [batch[i].to_numpy() for i in range(6)]
        if held is not None:
            columns = [np.concatenate([a, b]) for a, b in zip(held, columns)]
        if not len(columns[0]):
            continue
        found, held, before, first = _compare_rows(columns, before, first, last=False)
        yield found
    if held is not None:
        yield _compare_rows(held, before, first, last=True)[0]


def _compare_rows(columns, before, first, last):
    key, whole, doc, start, count, state = columns
    settled = state == SETTLED
    same = np.empty(len(key), bool)
    same[0] = before is not None and key[0] == before
    same[1:] = key[1:] == key[:-1]
    repeated = same | (state == TWIN)
    repeated[:-1] |= same[1:]
    again = same.copy()
    again[1:] &= whole[1:] == whole[:-1]
    again[0] &= first is not None and whole[0] == first[0]
    opened = np.maximum.accumulate(np.where(again, -1, np.arange(len(key))))
    at_doc, at_start = doc[opened], start[opened]
    if first is not None:
        at_doc, at_start = np.where(opened < 0, first[1], at_doc), np.where(opened < 0, first[2], at_start)
    removed = settled | again & ((doc != at_doc) | (start != at_start))
    keep = removed | repeated
    held = None
    if not last and not keep[-1]:
        held = [x[-1:] for x in columns]
        if len(key) > 1:
            before, first = key[-2], (whole[-2], at_doc[-2], at_start[-2])
    else:
        before, first = key[-1], (whole[-1], at_doc[-1], at_start[-1])
    found = [pa.array(x[keep]) for x in (doc, start, count, removed)]
    return pa.RecordBatch.from_arrays(found, ["doc_id", "start", "count", "removed"]), held, before, first


def repeated_runs(docs: DataFrame, length: int = 20) -> list[DataFrame]:
    """Per level, each document's runs of windows: those to remove, and those the next level looks at."""
    by_id = docs.select("doc_id", "text").repartition("doc_id")
    found: list[DataFrame] = []
    for size in levels(length):
        texts = by_id.join(found[-1].hint("shuffle_hash"), "doc_id", "left") if found else docs.select("doc_id", "text")
        runs = texts.mapInArrow(_candidates(size, length), RUN)
        compared = (
            runs.repartition("key").sortWithinPartitions("key", "whole", "doc_id", "start").mapInArrow(_compare, FOUND)
        )
        found.append(compared.groupBy("doc_id").agg(F.collect_list(F.struct("start", "count", "removed")).alias("runs")))
    return found


def _keep_words(length: int) -> Callable[..., Column]:
    @F.arrow_udf(KEPT)
    def kept(texts: pa.Array, *runs: pa.Array) -> pa.Array:
        out, totals, removals = [], [], []
        for i, block in blocks(texts):
            words = split_words(block)
            cover = np.zeros(len(words.starts) + 1, np.int64)
            for level in runs:
                start, count, removed, owner = flat_runs(level.slice(i, len(block)))
                start = (start + words.offsets[:-1][owner])[removed]
                np.add.at(cover, np.minimum(start, len(cover) - 1), 1)
                np.add.at(cover, np.minimum(start + count[removed] + length - 1, len(cover) - 1), -1)
            gone = np.cumsum(cover)[:-1] > 0
            before = np.concatenate([[0], np.cumsum(gone)])
            n_removed = np.diff(before[words.offsets])
            for text, n, row in zip(block, n_removed, range(len(block))):
                value = text.as_py()
                if n and value is not None:
                    a, b = words.offsets[row], words.offsets[row + 1]
                    value = b" ".join(np.array(value.encode().split(), object)[~gone[a:b]]).decode()
                out.append(value)
            totals.append(np.diff(words.offsets))
            removals.append(n_removed)
        n_words, n_removed = (np.concatenate([np.empty(0, np.int64), *x]) for x in (totals, removals))
        return pa.StructArray.from_arrays(
            [pa.array(out, pa.string()), pa.array(n_words), pa.array(n_removed)], ["text", "n_words", "n_removed"]
        )

    return kept


def remove_repeated_passages(docs: DataFrame, length: int = 20) -> DataFrame:
    """Documents without the words of any window of ``length`` words that also starts earlier.

    Earlier means in a document of smaller ``doc_id``, or in the same one before.
    Windows are judged on the texts as given. ``text`` is replaced: the words
    left are joined by one blank, and a text that loses none stays as it is.
    ``n_words`` and ``n_removed`` are added, in place of columns of these names.

    A null text stays null and has no words. A row without ``doc_id`` is
    returned as it is. Rows that share a ``doc_id`` count as one document: none
    is a repeat of the other, and what is removed from one is removed from all.
    """
    rest = [c for c in docs.columns if c.lower() not in ("n_words", "n_removed")]
    joined = docs.select(*rest).repartition("doc_id")
    levels_found = repeated_runs(docs, length)
    names = [f"__runs_{i}" for i in range(len(levels_found))]
    for name, found in zip(names, levels_found):
        joined = joined.join(found.withColumnRenamed("runs", name).hint("shuffle_hash"), "doc_id", "left")
    result = joined.withColumn("__kept", _keep_words(length)("text", *names))
    return result.select(
        *[F.col("__kept.text").alias(c) if c == "text" else F.col(f"`{c}`") for c in rest],
        F.col("__kept.n_words").alias("n_words"),
        F.col("__kept.n_removed").alias("n_removed"),
    )
