"""The corpus pipeline, stage by stage, on documents made up for the test."""

import numpy as np

import corpus_pipeline

RNG = np.random.default_rng(21)


def prose(n):
    return " ".join(f"word{i}" for i in RNG.integers(0, 400, n))


def test_each_stage_does_its_part(spark, tmp_path):
    texts = {i: prose(120) for i in range(300)}
    for i in range(200, 300):
        texts[i] = " ".join(f"JUNK{x}!!" for x in RNG.integers(0, 300, 80))
    texts[151] = texts[150].replace(texts[150].split()[0], "other", 1)  # a near copy
    passage = prose(30)
    texts[10] += " " + passage
    texts[160] += " " + passage
    texts[170] += ' password = "q1q1q1q1q1q1"'  # made up
    rows = [(i, t, "en", "web", len(t)) for i, t in texts.items()] + [(400, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(3)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i < 200), 0) for i in range(0, 300, 2)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    kept, found = docs, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns, name
        kept.write.parquet(f"{tmp_path}/{name}")
        kept = spark.read.parquet(f"{tmp_path}/{name}")
        found[name] = {r.doc_id: r for r in kept.collect()}
        assert all(r.n_chars in (None, len(r.text or "")) for r in found[name].values()), name
    quality, near, passages, secrets = found.values()
    assert len(set(range(200)) - set(quality)) <= 4 and len([i for i in quality if 200 <= i < 300]) <= 4
    assert set(quality) - set(near) == {151}
    assert passages[10].text.endswith(passage) and passages[160].text == texts[160][: -len(passage)].rstrip()
    assert set(passages) == set(near) and "q1q1" in passages[170].text
    assert "q1q1" not in secrets[170].text and secrets[170].text.startswith(texts[170][:100])

    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == set(secrets)
    sequences = {}
    for r in packed:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in sequences.values():
        assert sum(n for _, n in pieces) <= 2048 and sorted(pieces)[0][0] == 0
