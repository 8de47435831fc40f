"""Clusters of vectors, links between close vectors, and the audit of filters, against plain versions.

All rows are made up for the tests.
"""

import hashlib
import math
import re
from collections import defaultdict
from fractions import Fraction
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewright.llm import closevectors, clustering, filteraudit
from tablewright.llm.vectors import hadamard

ODD = [None, [], [0.0] * 64, [None, *[1.0] * 63], [math.nan, *[1.0] * 63], [math.inf, *[1.0] * 63], [1.0] * 32]
VECTORS = "vec_id long, embedding array<float>, label int, cluster string"


def vectors_of(spark, rows):
    return spark.createDataFrame([(i, v, label, "old") for i, v, label in rows], VECTORS).repartition(3)


def some_vectors(seed=3, n=400):
    rng = np.random.default_rng(seed)
    centres = rng.standard_normal((12, 64)) * 0.3
    found = (centres[rng.integers(0, 12, n)] + 0.05 * rng.standard_normal((n, 64))).astype(np.float32)
    found[n // 2 : n // 2 + 9] = found[7]
    return found.tolist()


def test_transform_keeps_distances():
    rows = np.random.default_rng(1).integers(-99, 99, (5, 64))
    assert (hadamard(hadamard(rows)) == 64 * rows).all()
    assert ((hadamard(rows) - hadamard(rows[:1])) ** 2).sum(axis=1).tolist() == (64 * ((rows - rows[0]) ** 2).sum(axis=1)).tolist()


def test_nearest_centroids_with_ties():
    rng = np.random.default_rng(2)
    vectors, centroids = rng.integers(-3, 4, (3000, 64)), rng.integers(-3, 4, (9, 64))
    centroids[5], vectors[0] = centroids[2], centroids[5]
    distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    cluster, distance = clustering.nearest_centroids(vectors, centroids)
    assert (cluster == distances.argmin(axis=1)).all() and (distance == distances.min(axis=1)).all()


def plain_clusters(rows, k=16, rounds=3):
    whole = {i: [math.floor(64 * x) for x in v] for i, v in rows}
    centroids = [whole[i] for i in sorted(whole, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        members = defaultdict(list)
        for v in whole.values():
            members[nearest(v)[1]].append(v)
        centroids = [[math.floor(Fraction(sum(x), len(x))) for x in zip(*members[n])] if members[n] else c for n, c in enumerate(centroids)]
    found = {i: nearest(v) for i, v in whole.items()}
    inertia = defaultdict(int)
    for distance, cluster in found.values():
        inertia[cluster] += distance
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return {i: (c, d, inertia[c], sum(inertia.values()), digests[c]) for i, (d, c) in found.items()}


@pytest.mark.parametrize("n", [400, 20])
def test_clusters_match_a_plain_version(spark, n):
    rows = list(enumerate(some_vectors(n=n)))
    table = vectors_of(spark, [(i, v, 0) for i, v in rows] + [(1000 + i, v, 0) for i, v in enumerate(ODD)])
    found = {r.vec_id: tuple(r)[1:] for r in clustering.cluster_vectors(table).collect()}
    assert found == plain_clusters([*rows, (1002, ODD[2])])


def test_clusters_of_few_and_repeated_rows(spark):
    same = [0.5] * 64
    found = clustering.cluster_vectors(vectors_of(spark, [(1, same, 0), (1, same, 0), (None, same, 0)])).collect()
    assert [(r.cluster, r.distance, r.inertia) for r in found] == [(0, 0, 0)] * 3
    none = clustering.cluster_vectors(vectors_of(spark, [(1, None, 0)]))
    assert none.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"] and none.count() == 0


def plain_links(rows, least):
    good = {i: (np.array(v, float), label) for i, v, label in rows if v and None not in v and np.isfinite(v).all() and any(v) and label is not None}
    links, group = defaultdict(set), {i: i for i, _, _ in rows}
    for a, (x, label) in good.items():
        for b, (y, other) in good.items():
            if a < b and label == other and len(x) == len(y) and x @ y / math.sqrt((x @ x) * (y @ y)) >= least:
                links[a].add(b)
                links[b].add(a)
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(links[i]), group[i], group[i] == i) for i in group}


@pytest.mark.parametrize("block", [2_048, 16])
def test_links_match_a_plain_version(spark, monkeypatch, block):
    monkeypatch.setattr(closevectors, "BLOCK", block)
    rng = np.random.default_rng(4)
    base = rng.standard_normal((60, 64)) * 0.2
    vectors = np.concatenate([base, base[rng.integers(0, 4, 90)] + 0.018 * rng.standard_normal((90, 64))]).astype(np.float32)
    vectors[100:120] = vectors[3]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors.tolist())]
    rows += [(200 + i, v, 0) for i, v in enumerate([*ODD, ODD[-1], [3 * x for x in vectors[0].tolist()]])] + [(300, vectors[0].tolist(), None)]
    found = {r.vec_id: tuple(r)[1:] for r in closevectors.link_close_vectors(vectors_of(spark, rows)).collect()}
    assert found == plain_links(rows, 0.98)


def test_links_of_repeated_rows_and_empty_tables(spark):
    table = vectors_of(spark, [(5, [1.0, 2.0], 1), (5, [1.0, 2.0], 1), (None, [1.0, 2.0], 1), (4, [2.0, 4.0], 1)])
    found = sorted(map(tuple, closevectors.link_close_vectors(table).collect()), key=str)
    assert found == [(4, 2, 4, True), (5, 2, 4, False), (5, 2, 4, False), (None, 0, None, True)]
    assert closevectors.link_close_vectors(table.limit(0)).count() == 0


def test_few_links_are_missed_at_the_threshold():
    rng = np.random.default_rng(6)
    one = closevectors.unit(rng.standard_normal((4000, 64)))
    aside = rng.standard_normal((4000, 64))
    aside = closevectors.unit(aside - (aside * one).sum(axis=1, keepdims=True) * one)
    other, kind = 0.98 * one + math.sqrt(1 - 0.98**2) * aside, np.zeros(4000, np.int64)
    for hashes in (1, 2, 3, 4):
        a, b = (closevectors.buckets_of(x, kind, hashes) for x in (one, other))
        meet = (a[:, :, None] == b[:, None, :]).any(axis=(1, 2))
        differ = np.bitwise_count((closevectors.sign_sketch(one) ^ closevectors.sign_sketch(other)).view(np.uint64))
        assert (meet & (differ <= closevectors.DIFFERENT_SIGNS)).mean() > 0.99


def plain_audit(docs, labels):
    flags = {i: (quality == 1, toxic == 1) for i, quality, toxic in labels}
    first, fails = {}, []
    for i, _, text in sorted(docs):
        first.setdefault(text or "", i)
    for i, lang, text in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)), "E": first[text] < i,
        }
        fails.append((lang or "", {f for f in failed if failed[f]}, *flags.get(i, (False, False))))
    rows = {}
    for part in {lang or "" for _, lang, _ in docs}:
        own, shapley = [f for f in fails if f[0] == part], defaultdict(int)
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, name in enumerate(order, 1):
                gone = [f for f in left if name in f[1]]
                left = [f for f in left if name not in f[1]]
                shapley[name] += len(gone)
                failing = sum(name in f[1] for f in own)
                alone = sum(f[1] == {name} for f in own)
                rows[part, order, step] = [len(left), len(gone), failing - len(gone), alone, sum(f[2] for f in gone), sum(f[3] for f in gone)]
        for (p, order, step), row in rows.items():
            if p == part:
                row.append(shapley[order[step - 1]])
    return {key: tuple(row) for key, row in rows.items()}


def test_filter_audit_matches_a_plain_version(spark):
    rng = np.random.default_rng(8)
    texts = [None, "", " ", "ÉÉÉ AB", "a $", "x" * 300_000]
    for _ in range(150):
        words = [f"w{x}" for x in rng.integers(0, rng.choice([60, 5000]), rng.choice([20, 99, 100, 150]))]
        texts.append(" ".join(words) + rng.choice(["", " #", " " + "CAPS" * 40, "\t漢字"]))
    texts += [texts[k] for k in rng.integers(0, len(texts), 60)]
    langs = rng.choice(["en", "fr", ""], len(texts)).tolist()
    docs = [(int(i), lang if lang or k % 2 else None, t) for k, (i, lang, t) in enumerate(zip(rng.permutation(len(texts)), langs, texts))]
    labels = [(i, int(i % 3 > 0), int(i % 7 == 0)) for i in range(0, len(texts), 2)]
    table = spark.createDataFrame([(*d, "old") for d in docs], "doc_id long, lang string, text string, part string").repartition(4)
    marks = spark.createDataFrame([*labels, (None, 1, 1)], "doc_id long, quality int, toxic int")
    found = filteraudit.audit_filters(table, marks)
    assert [f"{n} {t}".replace("bigint", "long") for n, t in found.dtypes] == filteraudit.AUDIT.split(", ")
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found.collect()} == plain_audit(docs, labels)


def test_filter_audit_of_odd_rows(spark):
    schema = "doc_id long, lang string, text string"
    labels = spark.createDataFrame([(1, 1, 0), (1, None, 1)], "doc_id long, quality int, toxic int")
    rows = [(1, "en", "a"), (1, "en", "a"), (None, "en", "a"), (2, "en", "a")]
    found = filteraudit.audit_filters(spark.createDataFrame(rows, schema), labels).where("filter_order = 'EABCD' and step = 1").first()
    assert (found.kept, found.removed, found.good_lost) == (3, 1, 0)  # repeated rows and one without an id are no copies
    assert filteraudit.audit_filters(spark.createDataFrame([], schema), labels).count() == 0
