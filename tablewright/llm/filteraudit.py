"""How a chain of quality filters behaves in every order that its filters can be put in.

What a filter removes depends on what those before it have left. But a document
is fully described by which filters it fails, so the corpus is reduced to counts
of these combinations, and all orders are worked out from them. The step at
which a combination is removed is the smallest position of any filter that it
fails: a product of the matrix of combinations with that of positions, with
minimum in place of the sum. Counts are then added up by step.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.llm.words import blocks, split_words
from tablewright.llm.workers import tidy

#: Fewer than 100 words; under 80 % different words; over 10 % capitals; a symbol of code or markup; a copy of an earlier text.
FILTERS = "ABCDE"
LEAST_WORDS, LEAST_DISTINCT, MOST_CAPITALS, SYMBOLS = 100, 80, 10, b"#$%&*|"
COPY = 1 << FILTERS.index("E")
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
AUDIT = "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in COUNTS)

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))


def failures(texts: pa.Array) -> np.ndarray:
    """A bit for each of the first four filters that a text fails."""
    words = split_words(texts)
    hashes, n = words.hashes(), np.diff(words.offsets)
    for a, b in zip(words.offsets[:-1], words.offsets[1:]):
        hashes[a:b].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    new[words.offsets[:-1][n > 0]] = True

    def within(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])

    distinct, data = within(new, words.offsets), words.data
    capitals = within((data >= ord("A")) & (data <= ord("Z")), words.text_offsets)
    n_chars = within((data & 0xC0) != 0x80, words.text_offsets)  # every byte but those that continue a character
    fails = [
        n < LEAST_WORDS,
        100 * distinct < LEAST_DISTINCT * n,
        100 * capitals > MOST_CAPITALS * n_chars,
        within(_IS_SYMBOL[data], words.text_offsets) > 0,
    ]
    return sum(f.astype(np.int32) << i for i, f in enumerate(fails))


@tidy
def _judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, texts in blocks(batch["text"]):
            digests = [hashlib.sha256(t.as_buffer() if t.is_valid else b"").digest() for t in texts.cast(pa.binary())]
            columns = [batch[c].slice(start, len(texts)) for c in ("doc_id", "part")]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(failures(texts), pa.int32()), pa.array(digests, pa.binary())], ["doc_id", "part", "failures", "digest"]
            )


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per ``part`` and combination of ``failures``: how many documents, and how many of them are ``good`` or ``toxic``.

    Of equal texts only that with the smallest ``doc_id`` is no copy. Its
    repeated rows are none either, nor are rows without ``doc_id``.
    """
    part = F.coalesce("lang", F.lit("")).alias("part")
    judged = docs.select("doc_id", part, "text").mapInArrow(_judged, "doc_id long, part string, failures int, digest binary")
    flags = [F.max(F.coalesce(F.col(c) == 1, F.lit(False))).alias(name) for c, name in (("quality", "good"), ("toxic", "toxic"))]
    judged = judged.join(labels.groupBy("doc_id").agg(*flags), "doc_id", "left").fillna(False, ["good", "toxic"])
    # Copies are counted before any text's rows meet, so one with very many is no burden.
    alike = ["digest", "part", "failures", "good", "toxic"]
    by_document = judged.groupBy("doc_id", *alike).agg(F.count("*").alias("n"))
    named = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "n"))
    by_text = by_document.groupBy(*alike).agg(
        F.min(named).alias("first"), F.sum("n").alias("n"), F.sum(F.when(F.col("doc_id").isNull(), F.col("n")).otherwise(0)).alias("nameless")
    )
    first = F.min("first.doc_id").over(Window.partitionBy("digest"))
    originals = F.col("nameless") + F.when(F.col("first.doc_id") == F.col("lowest"), F.col("first.n")).otherwise(0)
    rows = by_text.withColumn("lowest", first).withColumn("originals", originals)
    either = F.explode(
        F.array(
            F.struct(F.col("failures"), F.col("originals").alias("n")),
            F.struct((F.col("failures") + COPY).alias("failures"), (F.col("n") - F.col("originals")).alias("n")),
        )
    )
    rows = rows.select("part", "good", "toxic", either.alias("one")).select("part", "good", "toxic", "one.*")
    sums = [F.sum(F.when(F.col(c), F.col("n")).otherwise(0)).alias(c) for c in ("good", "toxic")]
    return rows.groupBy("part", "failures").agg(F.sum("n").alias("n"), *sums)


def audit(weights: np.ndarray) -> list[tuple]:
    """Order, step and counts for every order of the filters, from documents, good and toxic ones by combination."""
    n = len(FILTERS)
    orders = np.array(list(permutations(range(n))))
    position = np.argsort(orders, axis=1) + 1
    fails = (np.arange(1 << n)[:, None] >> np.arange(n)) & 1 == 1
    removal = np.where(fails[:, None, :], position[None], n + 1).min(axis=2)  # by combination and order
    lost = np.zeros((len(orders), n + 2, weights.shape[1]), np.int64)
    np.add.at(lost, (np.arange(len(orders)), removal), weights[:, None, :])
    failing, alone = fails.T.astype(np.int64) @ weights[:, 0], weights[1 << np.arange(n), 0]
    shapley = np.take_along_axis(lost[:, :, 0], position, axis=1).sum(axis=0)
    kept = weights[:, 0].sum() - lost[:, :, 0].cumsum(axis=1)
    return [
        (
            "".join(FILTERS[f] for f in order), step,
            *map(int, (kept[p, step], lost[p, step, 0], failing[f] - lost[p, step, 0], alone[f], *lost[p, step, 1:], shapley[f])),
        )
        for p, order in enumerate(orders)
        for step, f in enumerate(order, 1)
    ]


@tidy
def _audited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in AUDIT.split(", ")]
    for batch in batches:
        for part, combinations in zip(*(batch[c].to_pylist() for c in ("part", "combinations"))):
            weights = np.zeros((1 << len(FILTERS), 3), np.int64)
            for c in combinations:
                weights[c["failures"]] = c["n"], c["good"], c["toxic"]
            order, step, *counts = zip(*audit(weights))
            columns = [pa.array([part] * len(order)), pa.array(order), pa.array(step, pa.int32()), *(pa.array(c, pa.int64()) for c in counts)]
            yield pa.RecordBatch.from_arrays(columns, names)


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """A row for each language, order of the filters and step, with what is kept, removed and lost there.

    ``removed`` documents go at this step; ``redundant`` ones fail its filter too
    but went earlier; ``unique_fails`` fail no other. ``good_lost`` and
    ``toxic_lost`` count removed documents by label, and ``shapley`` adds up what
    the filter removes in all orders. A null language counts as an empty one, a
    null text as empty. Of repeated labels any that applies counts. An empty
    table gives no rows.
    """
    counts = failure_counts(docs, labels)
    parts = counts.groupBy("part").agg(F.collect_list(F.struct("failures", "n", "good", "toxic")).alias("combinations"))  # 32 at most
    return parts.mapInArrow(_audited, AUDIT)
