"""Sample the documents that resemble good ones, by importance weights.

Two generative models describe a text as words and word pairs drawn from
hashed buckets: one fitted on documents labelled good, one on all documents. The
importance weight of a document is the ratio of its probabilities under the two,
as the geometric mean over its words and pairs: every word that the good ones
lack lowers the ratio a little, so that the plain product would drop long
documents whatever they say. The mean takes in some even ratios besides, so that
one odd word does not drop a short document. A sample without replacement takes
the highest weights after adding Gumbel noise to their logarithms.

Labelled documents that the models have not seen show how many documents are
worth keeping: as many as lie above the weight that best tells good from bad.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.words import blocks, mix, split_words
from tablewright.llm.workers import tidy
from tablewright.sources.workspace import new_location

BUCKETS, SLICES = 1 << 18, 64
#: Logs of ratios are whole numbers of this size, so that sums do not depend on their order.
UNIT = 1 << 20
#: So many words and pairs of equal probability under both models count as part of every text.
EVEN_WORDS = 200


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each text's words and word pairs, A-Z as a-z, and the number of the text of each."""
    words = split_words(texts, lower=True)
    hashes, text = words.hashes(), words.text_of()
    pair = text[1:] == text[:-1]
    pairs = mix(hashes[:-1] * np.uint64(3) + hashes[1:], 11)[pair]
    found = np.concatenate([hashes, pairs]) & np.uint64(BUCKETS - 1)
    return found.astype(np.int64), np.concatenate([text, text[1:][pair]])


@tidy
def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bucket counts of all documents and of the good ones, in slices, once per task."""
    counts = np.zeros((2, BUCKETS), np.int64)
    for batch in batches:
        good = batch["good"].is_valid().to_numpy(zero_copy_only=False)
        for start, texts in blocks(batch["text"]):
            found, text = features(texts)
            counts[0] += np.bincount(found, minlength=BUCKETS)
            counts[1] += np.bincount(found[good[start + text]], minlength=BUCKETS)
    parts = [pa.array([x.tobytes() for x in row.reshape(SLICES, -1)], pa.binary()) for row in counts]
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(SLICES)), *parts], ["slice", "all", "good"])


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, *counts in zip(*(batch[c].to_pylist() for c in ("slice", "all", "good"))):
            sums[part] = sums.get(part, 0) + np.stack([np.frombuffer(c, np.int64) for c in counts])
    columns = [pa.array([sums[k][i].tobytes() for k in sums], pa.binary()) for i in (0, 1)]
    yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int64()), *columns], ["slice", "all", "good"])


def fit_ratios(docs: DataFrame, good: DataFrame, prior: float = 2.0) -> np.ndarray:
    """Log ratio of the two models for every bucket, in UNITs.

    ``good`` holds the ``doc_id`` of good documents, few enough to send to every
    task. ``prior`` is added to the counts of both models, once the larger one
    is scaled down, so that rare words say little.
    """
    marked = docs.select("doc_id", "text").join(F.broadcast(good.select("doc_id", F.lit(1).alias("good"))), "doc_id", "left")
    kind = "slice long, all binary, good binary"
    sums = marked.select("text", "good").mapInArrow(_count, kind).repartition("slice").mapInArrow(_add_up, kind)
    counts = np.zeros((2, SLICES, BUCKETS // SLICES))
    for row in sums.collect():  # the size of the model, whatever the number of documents
        counts[0, row["slice"]], counts[1, row["slice"]] = (np.frombuffer(row[c], np.int64) for c in ("all", "good"))
    raw, target = counts.reshape(2, -1)
    expected = raw * (target.sum() / max(raw.sum(), 1))
    return np.rint(np.log((target + prior) / (expected + prior)) * UNIT).astype(np.int64)


def log_weight(text: Column | str, ratios: np.ndarray) -> Column:
    """``mean``, the log of a text's importance weight, and ``n``, how many words and pairs it is the mean of.

    ``n`` includes EVEN_WORDS. A null text or one without words has mean 0.
    """

    @F.arrow_udf("mean double, n long")
    def weigh(texts: pa.Array) -> pa.Array:
        total, n = np.zeros(len(texts), np.int64), np.full(len(texts), EVEN_WORDS)
        for start, block in blocks(texts):
            found, row = features(block)
            np.add.at(total, start + row, ratios[found])
            n[start : start + len(block)] += np.bincount(row, minlength=len(block))
        return pa.StructArray.from_arrays([pa.array(total / UNIT / n), pa.array(n)], ["mean", "n"])

    return weigh(text)


def best_cut(weights: np.ndarray, good: np.ndarray, loss: float = 3.0) -> float:
    """The weight from which on documents are taken for good, with the least sum of both error rates.

    Losing a good document counts ``loss`` times as much as keeping another.
    """
    if good.all() or not good.any():
        return -np.inf
    order = np.argsort(weights, kind="stable")
    weights, good = weights[order], good[order]
    lost = np.concatenate([[0], np.cumsum(good)]) / good.sum()
    passed = 1 - np.concatenate([[0], np.cumsum(~good)]) / (~good).sum()
    errors = loss * lost + passed
    errors[1:-1][weights[1:] == weights[:-1]] = np.inf
    at = int(np.argmin(errors))
    if at == 0:
        return -np.inf
    return float((weights[at - 1] + weights[at]) / 2) if at < len(weights) else np.inf


def kth_largest(values: DataFrame, k: int, bins: int = 2048) -> float:
    """The ``k``-th largest number of a one-column table, by counting in ever finer bins."""
    name = values.columns[0]
    low, high, n = values.agg(F.min(name), F.max(name), F.count(name)).first()
    if not n or k >= n:
        return -np.inf
    while low < high:
        width = (high - low) / bins
        bin_of = F.least(F.floor((F.col(name) - low) / width), F.lit(bins - 1))
        inside = values.where(F.col(name).between(low, high)).groupBy(bin_of.alias("bin"))
        above = 0
        for row in inside.agg(F.count("*").alias("n"), F.min(name).alias("low"), F.max(name).alias("high")).orderBy(F.desc("bin")).collect():
            if above + row["n"] >= k:
                k, low, high = k - above, row["low"], row["high"]
                break
            above += row["n"]
    return low


def sample_like_target(docs: DataFrame, labels: DataFrame, labelled: int = 20_000, noise: float = 0.1, seed: int = 1) -> DataFrame:
    """The sampled documents with all their columns and ``log_weight``.

    A document is good if ``labels`` gives it quality 1 and not toxic 1. At most
    ``labelled`` good ones fit the target model, and as many other labelled ones
    set the sample's size. ``noise`` scales the Gumbel noise, which is spread over
    a text's words and pairs like its weight; 0 takes the highest weights.

    Without both good and other labels everything is kept. Documents with equal
    weight and id are taken together. A column ``log_weight`` is replaced.
    """
    spark = docs.sparkSession
    good = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) != 1)
    labels = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min(good).alias("is_good"))
    labels = labels.withColumn("draw", F.xxhash64("doc_id", F.lit(seed)))
    fit = labels.where("is_good and pmod(draw, 4) > 0").orderBy("draw").limit(labelled)
    held = labels.where("pmod(draw, 4) = 0").orderBy("draw").limit(labelled)
    ratios = fit_ratios(docs, fit)

    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed + 1)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    key = F.col("__weight.mean") - noise * F.log(-F.log(uniform)) / F.col("__weight.n")
    weighed = docs.withColumn("__weight", log_weight("text", ratios))
    weighed = weighed.withColumns({"log_weight": F.col("__weight.mean"), "__key": key}).drop("__weight")
    place = new_location(spark, "weights")
    weighed.select("doc_id", "log_weight", "__key").write.parquet(place)
    weights = spark.read.parquet(place)
    rows = weights.join(F.broadcast(held), "doc_id").select("log_weight", "is_good").collect()
    cut = best_cut(np.array([r[0] for r in rows]), np.array([r[1] for r in rows], bool))
    size = weights.where(F.col("log_weight") >= float(cut)).count()
    return weighed.where(F.col("__key") >= float(kth_largest(weights.select("__key"), size))).drop("__key")
