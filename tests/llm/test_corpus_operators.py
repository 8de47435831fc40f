"""The corpus operators against plain versions, on small tables made up for the tests.

The tables hold nulls, empty and very long texts, repeated rows, ties and
columns whose names the operators use themselves. Passwords, keys and chat-like
texts in them are made up.
"""

import hashlib
import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tablewright.llm import bytepairs, fingerprints, neardup, nearest, packing, quality, queries, secretscan, substrings, warc, wavelet
from tablewright.llm.components import components
from tablewright.llm.tokens import PieceEncoder
from tablewright.llm.words import split_words

FOLDER = os.environ["TOKENIZER_DIR"]
RNG = np.random.default_rng(5)


def prose(n, vocabulary=5000):
    return " ".join(f"w{i}" for i in RNG.integers(0, vocabulary, n))


SHARED = prose(40)
BASE = prose(300)
TEXTS = [
    None, "", "   ", "one", "One  two", BASE, BASE, BASE.replace(BASE.split()[150], "other", 1), SHARED,
    f"{prose(30)}\n{SHARED} {prose(10)}", f"{SHARED}\t{SHARED}", "the " * 100, "the " * 60 + "end", f"é ß ñ 漢字 　 {prose(25)}",
    "don't  stop\r\n\r\n  it's <|endoftext|> 12,345.67 !!  \n", BASE.upper(), prose(9000), "x" * 5000,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(3 * i - 5, text, f"row {i}", i) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, spans string, n_words int").repartition(3)


@pytest.fixture(scope="module")
def no_docs(docs):
    return docs.limit(0)


def texts_of(docs):
    return {r.doc_id: r.text or "" for r in docs.select("doc_id", "text").collect()}


def test_words_are_split_as_bytes_are():
    texts = ["a b", "", None, " x y\v\fz ", "é\x1c\x85 q"]
    words = split_words(pa.array(texts))
    found = [bytes(words.data[a:b]) for a, b in zip(words.starts, words.ends)]
    assert found == [w for t in texts for w in (t or "").encode().split()]
    assert np.diff(words.offsets).tolist() == [len((t or "").encode().split()) for t in texts]


def test_passages_that_stand_earlier_are_removed(docs):
    seen, expected = set(), {}
    for i, text in sorted(texts_of(docs).items()):
        words = text.encode().split()
        gone = np.zeros(len(words), bool)
        for a in range(len(words) - 19):
            window = tuple(words[a : a + 20])
            gone[a : a + 20] |= window in seen
            seen.add(window)
        expected[i] = len(words), int(gone.sum()), [w.decode() for w, g in zip(words, gone) if not g]
    found = substrings.remove_repeated_passages(docs)
    assert found.columns == ["doc_id", "text", "spans", "n_words", "n_removed"]
    assert {r.doc_id: (r.n_words, r.n_removed, [w.decode() for w in (r.text or "").encode().split()]) for r in found.collect()} == expected


def test_smallest_hashes_of_long_texts():
    hashes = np.random.default_rng(3).integers(0, 1 << 63, 5_000, dtype=np.uint64)
    hashes[1000:1020] = hashes[2000:2020]
    for width in (1, 2, 11):
        places = [i + int(np.argmin(hashes[i : i + width] >> np.uint64(24))) for i in range(len(hashes))]
        for stretch in (64, 1 << 23):
            assert substrings.smallest_within(hashes, width, stretch).tolist() == places
    n = (1 << 24) + 1000  # more words than a place has bits for
    chosen = substrings.smallest_within(np.random.default_rng(4).integers(0, 1 << 63, n, dtype=np.uint64), 16)
    assert ((chosen >= np.arange(n)) & (chosen < np.arange(n) + 16)).all()


def test_full_outlines_rule_nothing_out():
    n = np.array([9_500_000, 9_600_000, 100])
    outlines = np.full((3, neardup.OUTLINE), 0xFFFF, np.uint16)
    outlines[2] = 1
    links = neardup.possible_links(np.zeros(3, np.int64), np.arange(3), n, outlines, 90)
    assert links.T.tolist() == [[0, 1]]


def test_repeated_rows_and_missing_ids_keep_their_passages(spark):
    rows = [(1, BASE), (1, BASE), (None, BASE), (2, BASE)]
    found = substrings.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in found) == [(0, 0), (1, 0), (1, 0), (2, 300)]


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80), (1, 50)])
def test_groups_of_similar_documents(spark, docs, size, percent):
    more = [(1000 + i, " ".join(np.where(RNG.random(300) < 0.02, "new", BASE.split()))) for i in range(40)]
    docs = docs.select("doc_id", "text").unionByName(spark.createDataFrame(more, "doc_id long, text string"))
    sets = {}
    for i, text in texts_of(docs).items():
        words = re.sub("[A-Z]", lambda m: m[0].lower(), text).encode().split()
        sets[i] = {tuple(words[a : a + size]) for a in range(max(1, len(words) - size + 1))} if words else set()
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in neardup.similar_groups(docs, size, percent).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in sets}


def test_one_of_repeated_rows_is_kept(spark):
    one, two, three, four = (prose(50) for _ in range(4))
    rows = [(1, one), (1, one), (2, one), (3, two), (3, three), (None, four), (None, four), (None, one), (4, None), (4, None), (None, None)]
    docs = spark.createDataFrame([(*row, i) for i, row in enumerate(rows)], "doc_id long, text string, n int").repartition(3)
    kept = neardup.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    found = sorted(((r.doc_id, r.text) for r in kept.collect()), key=str)
    assert found == sorted([(1, one), (3, two), (3, three), (None, four), (4, None), (None, None)], key=str)
    distinct = docs.where("n in (2, 3, 4)")
    assert sorted(r.n for r in neardup.keep_one_per_group(distinct).collect()) == [2, 3, 4]


def test_large_groups_are_cut_into_tiles(spark, monkeypatch):
    monkeypatch.setattr(neardup, "TILE_SHINGLES", 900)
    rows = [(i, " ".join([*BASE.split()[:100], f"tail{i}"])) for i in range(150)]
    found = neardup.similar_groups(spark.createDataFrame(rows, "doc_id long, text string"), 3, 90).collect()
    assert {r.component_id for r in found} == {0}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200) if i % 50 != 49] + [(7, 7), (None, 3)], "a long, b long")
    assert {r.node: r.component for r in components(links).collect()} == {i: i // 50 * 50 for i in range(200)}


@pytest.mark.parametrize("name, fold", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)])
def test_piecewise_encoding_equals_direct_encoding(name, fold):
    encoder = PieceEncoder(os.path.join(FOLDER, name), fold)
    odd = ["a   b", "x　 　y", "≠ ≮", "é, é.", "ΑΣ Σ.", "'s's'll x'", "\n\n\nThe\t\tend  ", "×, ÷. é,é", "a,b;c--d 1.2,3"]
    texts = [*TEXTS, *odd]
    ids, offsets = encoder.encode(pa.array(texts), end=2)
    for text, a, b in zip(texts, offsets[:-1], offsets[1:]):
        assert ids[a:b].tolist() == [*encoder.tokenizer.encode(text or "", add_special_tokens=False).ids, 2], text


def test_wavelet_matrix_answers_like_the_plain_ids():
    ids = RNG.integers(0, 40, 3000).astype(np.uint32)
    matrix = wavelet.WaveletMatrix.of(ids)
    assert (matrix.decode() == ids).all()
    places = RNG.integers(0, 3000, 200)
    assert (matrix.access(places) == ids[places]).all()
    for token in (0, 7, 39, 40, 1000):
        assert matrix.count(token) == (ids == token).sum()
        assert matrix.count(token, 100, 2049) == (ids[100:2049] == token).sum()
        assert (matrix.occurrences(token) == np.flatnonzero(ids == token)).all()
        assert (matrix.occurrences(token, 3, 5) == np.flatnonzero(ids == token)[3:5]).all()


def test_a_wavelet_lookup_reads_the_stored_counts_and_one_block():
    ids = RNG.integers(0, 50, 5000).astype(np.uint32)
    _, _, matrix = wavelet.read_shard(wavelet.shard_bytes(pa.array([1]), np.array([0, 5000]), ids))
    expected = (ids[:2600] == 7).sum(), ids[2600]
    bits = matrix.bits.copy()
    bits[0] ^= 255
    bits[0, 2560 // 8 : 3072 // 8] ^= 255  # only the block that holds place 2600 is left as it was
    matrix.bits = bits
    assert matrix._before(0, np.array([2600]))[0] == (ids[:2600] >= 32).sum()
    matrix.bits = np.ascontiguousarray(wavelet.WaveletMatrix.of(ids).bits)
    assert (matrix.count(7, 0, 2600), matrix.access([2600])[0]) == expected


def test_token_shards_are_read_back(spark, docs, no_docs, tmp_path, monkeypatch):
    monkeypatch.setattr(wavelet, "SHARD_BYTES", 20_000)
    path = os.path.join(FOLDER, "word_bpe_49k.json")
    wavelet.write_token_shards(docs, str(tmp_path / "shards"), path, end=2, fold_case=True)
    encoder, start, expected = PieceEncoder(path), 0, set()
    for i, text in sorted(texts_of(docs).items()):
        ids = np.array([*encoder.tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4")
        expected.add((i, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert {tuple(r) for r in wavelet.read_token_index(spark, str(tmp_path / "shards")).collect()} == expected
    wavelet.write_token_shards(no_docs, str(tmp_path / "none"), path, end=2)
    assert wavelet.read_token_index(spark, str(tmp_path / "none")).count() == 0


def test_chunks_meet_at_boundaries_of_the_whole_text():
    import regex

    texts = [*filter(None, TEXTS), "!!'store 'tis we're'll " * 40, "a\n \n b  c\t\td" * 60, "'s" * 300]
    for text in texts:
        ends = {m.end() for m in regex.finditer(bytepairs.PATTERN, text)} | {0}
        for chunk in (7, 50, 211):
            places = bytepairs.cut_places(text, bytepairs.PATTERN, chunk, 40)
            assert set(places) <= ends and places == sorted(set(places))
    assert len(bytepairs.cut_places(BASE, bytepairs.PATTERN, 50, 40)) > len(BASE) / 60


@pytest.mark.parametrize("chunk, overlap, spread", [(4_096, 128, 1 << 20), (700, 60, 3_000)])
def test_chunks_give_the_ids_of_the_whole_text(docs, chunk, overlap, spread):
    ranks = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
    enc = bytepairs.encoding(ranks)
    docs = docs.unionByName(docs.where("doc_id > 30"))  # repeated rows
    found = bytepairs.encode_documents(docs, ranks, chunk, overlap, spread)
    rows = found.select("doc_id", "ids", bytepairs.decoded("ids", ranks).alias("bytes")).collect()
    texts = texts_of(docs)
    assert len(rows) == docs.count()
    for row in rows:
        assert np.frombuffer(row.ids, "<u4").tolist() == enc.encode_ordinary(texts[row.doc_id])
        assert bytes(row.bytes).decode() == texts[row.doc_id]


def least_sequences(counts, size):
    """No plan needs fewer: pieces over half a sequence lie apart, and what the others exceed their gaps by needs more."""
    def bound(k):
        alone = sum(n for i, n in counts.items() if i > size - k)
        halves = {i: n for i, n in counts.items() if size / 2 < i <= size - k}
        rest = sum(i * n for i, n in counts.items() if k <= i <= size / 2) - sum((size - i) * n for i, n in halves.items())
        return alone + sum(halves.values()) + max(0, -(-rest // size))

    return max(map(bound, range(size // 2 + 1)))


@pytest.mark.parametrize("seed", range(8))
def test_the_plan_uses_every_piece_once_and_fills_gaps(seed):
    counts = {i: int(n) for i, n in enumerate(np.random.default_rng(seed).integers(0, 50, 101)) if i}
    plan = packing.plan_packing(counts, 100)
    used = defaultdict(int)
    for lengths, times in plan:
        assert sum(lengths) <= 100 and times > 0
        for length in lengths:
            used[length] += times
    assert dict(used) == {k: n for k, n in counts.items() if n}
    assert sum(times for _, times in plan) <= 1.02 * least_sequences(counts, 100)


def test_pairs_and_triples_fill_gaps():
    plan = packing.plan_packing({60: 3, 25: 2, 15: 2, 20: 1, 10: 2}, 100)
    assert sorted(tuple(sorted(lengths)) for lengths, n in plan for _ in range(n)) == [(10, 10, 20, 60), (15, 25, 60), (15, 25, 60)]


def test_packed_sequences_have_no_gaps(docs, no_docs):
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    rows = packing.pack_documents(docs, path, end=0, size=256).collect()
    encoder, sequences, lengths = PieceEncoder(path), defaultdict(list), defaultdict(int)
    ids = {i: np.array([*encoder.tokenizer.encode(t, add_special_tokens=False).ids, 0], "<u4") for i, t in texts_of(docs).items()}
    for r in rows:
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start : r.start + r.length])
        sequences[r.sequence_id].append((r.offset, r.length))
        lengths[r.doc_id] += r.length
    assert lengths == {i: len(x) for i, x in ids.items()}
    for pieces in sequences.values():
        pieces.sort()
        assert [o for o, _ in pieces] == [sum(n for _, n in pieces[:k]) for k in range(len(pieces))] and sum(pieces[-1]) <= 256
    assert packing.pack_documents(no_docs, path).count() == 0


def test_secrets_are_found_once_per_content(spark, tmp_path):
    key = "AKIA" + "B2" * 8  # made up, like all below
    texts = [f'API_key = "{"q1" * 6}" and {key}', "token=token:abcdefgh12", "f0" * 16, "ſecret: abcdefghij", "no secret: here", None, f"x {key}"]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate([*texts, texts[0]])], "doc_id long, text string, spans string")
    ledger = str(tmp_path / "ledger")
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in secretscan.find_secrets(docs, ledger).collect()}
    assert found[0] == found[7] == [(0, 0, 23), (29, 1, 49)]
    assert found[2] == [(0, 2, 32)] and found[6] == [(2, 1, 22)] and found[1] == found[3] == found[4] == found[5] == []
    scanned = lambda: secretscan._read_ledger(spark, ledger).count()
    assert scanned() == 7
    more = docs.unionByName(docs.select(F.lit(9).cast("long").alias("doc_id"), F.lit("new").alias("text"), "spans").limit(1))
    secretscan.find_secrets(more, ledger).count()
    assert scanned() == 8
    changed = (*secretscan.RULES[:-1], secretscan.Rule("web_token", 2, "new"))
    again = {r.doc_id: [tuple(s) for s in r.spans] for r in secretscan.find_secrets(more, ledger, changed).collect()}
    assert scanned() == 16 and again[9] == [(0, 4, 3)] and again[0] == found[0]
    rules_run = [r.rules for r in secretscan._read_ledger(spark, ledger).where("size(rules) < 5").collect()]
    assert rules_run == [["web_token@2"]] * 8
    first = {r.doc_id: r.spans for r in secretscan.find_secrets(more, ledger).collect()}
    assert first[9] == [] and scanned() == 16  # what another version found is not returned
    access = {r.doc_id: [tuple(s) for s in r.spans] for r in secretscan.find_secrets(more, ledger, secretscan.RULES[1:2]).collect()}
    assert access[0] == [(29, 0, 49)] and access[2] == []
    masked = {r.doc_id: r.text for r in secretscan.mask_secrets(secretscan.find_secrets(docs, ledger)).collect()}
    assert masked[0] == '[secret]" and [secret]' and masked[5] is None


def test_digest_of_secrets_matches_a_plain_version(spark, tmp_path):
    """Every kind searched by its plain pattern; all texts are random and made up."""
    rng = np.random.default_rng(11)
    parts = ["password", "API-KEY", "api_key", "Token", "'", '"', " ", "  ", ":", "=", "AKIA", "AKIA" + "Z9" * 7, "0a" * 15, "f", "x-1/+=.", "abcdefgh", "é", "\n"]
    texts = ["".join(rng.choice(parts, rng.integers(1, 40))) for _ in range(400)] + [None, "", "a" * 100_000]
    plain = {
        "assign": (r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
        "access": (r"AKIA[A-Z0-9]+", 0, 16), "hex": (r"[0-9a-f]+", 0, 32),
    }
    expected = {}
    for i, text in enumerate(texts):
        spans = []
        for n, (kind, (pattern, group, least)) in enumerate(plain.items()):
            flags = re.ASCII | (re.IGNORECASE if kind == "assign" else 0)
            spans += [(m.start(), n, kind, m.end()) for m in re.finditer(pattern, text or "", flags) if len(m[group]) >= least]
        counts = [sum(s[2] == kind for s in spans) for kind in plain]
        expected[i] = (*counts, hashlib.sha256(",".join(f"{k}:{a}:{b}" for a, _, k, b in sorted(spans)).encode()).hexdigest())
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = queries.secret_findings(spark, str(tmp_path)).collect()
    assert {r.doc_id: (r.n_assign, r.n_access, r.n_hex, r.base_sha256) for r in rows} == expected
    assert all(len(r.spans.split(",")) >= r.n_assign + r.n_access + r.n_hex for r in rows if r.spans)


def test_archives_round_trip(spark, tmp_path):
    long = "".join(f"<p>{i} é</p>\r\n\r\n" for i in range(9000))
    html = [None, "", "short", "short", long, long, "WARC/1.1\r\n\r\n" * 20, "y" * 99, "y" * 99, "z" * 100, "z" * 100]
    pages = spark.createDataFrame([(i, f"http://a.example/{i}\r\nx", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    warc.write_archives(pages.repartition(3), str(tmp_path / "warc"))
    rows = {r.page_id: r for r in warc.read_archives(spark, str(tmp_path / "warc")).collect()}
    assert {i: r.refers_to for i, r in rows.items() if r.record_type == "revisit"} == {5: 4, 10: 9}
    for i, h in enumerate(html):
        raw = (h or "").encode()
        assert rows[i].payload_bytes == len(raw)
        assert rows[i].payload is None if i in (5, 10) else bytes(rows[i].payload) == raw


def test_missing_or_short_segments_are_noticed():
    segments = [{"number": 2, "total": 5, "block": b"cde"}, {"number": 1, "total": None, "block": b"ab"}]
    assert warc.join_segments(segments) == b"abcde"
    with pytest.raises(ValueError):
        warc.join_segments(segments[:1])
    with pytest.raises(ValueError):
        warc.join_segments([segments[0] | {"total": 6}, segments[1]])


@pytest.mark.parametrize("shard_rows, query_rows", [(8_192, 512), (100, 4)])
def test_nearest_vectors_match_brute_force(spark, monkeypatch, shard_rows, query_rows):
    monkeypatch.setattr(nearest, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(nearest, "QUERY_ROWS", query_rows)
    centres = RNG.standard_normal((30, 16))
    vectors = centres[RNG.integers(0, 30, 1500)] + 0.4 * RNG.standard_normal((1500, 16))
    vectors[100:140] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(2000, None), (2050, [0.0] * 16), (2100, [None, *[1.0] * 15]), (2150, [float("nan"), *[1.0] * 15])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(4)
    found = defaultdict(list)
    for r in nearest.nearest_vectors(table, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.vec_id)
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    hits = 0
    for q in range(0, 1500, 50):
        scores = np.round(unit @ unit[q], 12)
        scores[q] = -2
        hits += len(set(np.lexsort((np.arange(1500), -scores))[:5]) & set(found[q]))
    assert set(found) == set(range(0, 1500, 50)) and hits >= 0.9 * 150
    assert found[50] == [100, 101, 102, 103, 104]


def test_fingerprints_recover_what_differs(spark):
    one = "\n".join(f"line {i} of the first version" for i in range(200))
    two = one.replace("line 7 of", "line seven of").replace("line 100 of", "")
    pairs = [(one, one), (one, two), (None, ""), ("a b", "c d"), ("same\nsame", "same"), (one, prose(300))]
    frame = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "i int, a string, b string")
    rows = [r.c for r in frame.select("i", fingerprints.compared("a", "b").alias("c")).orderBy("i").collect()]
    assert [rows[i].likeness for i in (0, 2, 3, 5)] == [1, 1, 0, 0] and 0.95 < rows[1].likeness < 1
    assert [r.fingerprint == r.other_fingerprint for r in rows] == [True, False, True, False, False, False]
    sides = [fingerprints.paragraph_digests(pa.array([t])) for t in (one, two)]
    digest, _, sign = fingerprints.differences(*sides, 1)
    stored = frame.select("i", fingerprints.compared("a", "b").alias("c")).select("i", "c.*")
    stored = stored.select("i", fingerprints.likeness("fingerprint", "other_fingerprint").alias("n")).orderBy("i").collect()
    assert [stored[i].n for i in (0, 1, 2, 4)] == [rows[i].likeness for i in (0, 1, 2, 4)] and stored[5].n in (None, 0)
    assert set(digest[sign == 1]) == set(sides[0][0]) - set(sides[1][0])
    assert set(digest[sign == -1]) == set(sides[1][0]) - set(sides[0][0])


def test_stored_fingerprints_are_compared_like_sets():
    """A quarter of each text is replaced by another; all texts are random."""
    texts = [prose(int(n)) for n in np.random.default_rng(12).integers(5, 2_000, 200)]
    edited = [t[: len(t) - len(t) // 4] + o[: len(t) // 4] for t, o in zip(texts, texts[1:] + texts[:1])]
    sides = [fingerprints.paragraph_digests(pa.array(x)) for x in (texts, edited)]
    found = fingerprints.stored_likeness(*(fingerprints.fingerprints(*side, len(texts)) for side in sides))
    assert np.isfinite(found).mean() > 0.9
    for i in np.flatnonzero(np.isfinite(found)):
        one, two = (set(digest[text == i].tolist()) for digest, text in sides)
        assert found[i] == 1 - len(one ^ two) / (len(one) + len(two))


def test_sampling_keeps_good_documents_and_drops_others(spark):
    rows = [(i, prose(60, 300) if i % 4 else " ".join(f"JUNK{x}!!" for x in RNG.integers(0, 300, 60))) for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.where("doc_id % 2 = 0").selectExpr("doc_id", "int(doc_id % 4 > 0) AS quality", "0 AS toxic")
    kept = {r.doc_id for r in quality.sample_like_target(docs, labels).collect()}
    good = {i for i, _ in rows if i % 4}
    assert len(kept & good) >= 0.98 * len(good) and len(kept - good) <= 4
    assert quality.sample_like_target(docs, labels.limit(0)).count() == 800


def test_sampling_judges_long_documents_by_what_they_say(spark):
    """Good texts of all lengths with some words of their own, and bad ones; all made up for the test."""
    def text(i, bad):
        n = 3000 if i % 10 == 0 else 100
        return " ".join(f"own{i}x{j}" if j % 5 == 0 else f"{'bad' if bad else 'good'}{w}" for j, w in enumerate(RNG.integers(0, 300, n)))

    docs = spark.createDataFrame([(i, text(i, i % 4 == 3)) for i in range(800)], "doc_id long, text string").repartition(4)
    labels = docs.where("doc_id % 3 = 0").selectExpr("doc_id", "int(doc_id % 4 < 3) AS quality", "0 AS toxic")
    kept = {r.doc_id for r in quality.sample_like_target(docs, labels).collect()}
    long_good = {i for i in range(0, 800, 10) if i % 4 < 3}
    assert len(kept & long_good) >= 0.95 * len(long_good)
    assert len([i for i in kept if i % 4 == 3]) <= 4


def test_kth_largest(spark):
    values = [float(x) for x in RNG.standard_normal(500)] + [9.0] * 5
    table = spark.createDataFrame([(v,) for v in values], "v double")
    for k in (1, 5, 6, 250, 504):
        assert quality.kth_largest(table, k) == sorted(values, reverse=True)[k - 1]
