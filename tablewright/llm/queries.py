"""The corpus operators applied to whole tables: each takes (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm import bytepairs, closevectors, clustering, filteraudit, nearest, neardup, packing, quality, secretscan, substrings, warc, wavelet
from tablewright.sources.tables import read_table
from tablewright.sources.workspace import new_location

END_OF_DOCUMENT = 2


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A file of the tokenizer folder, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its words, those removed because their passage of 20 words stands earlier, and a digest of the rest."""
    kept = substrings.remove_repeated_passages(read_table(spark, tables_dir, "documents"), length=20)
    words = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.trim(words), 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the size of its set of 3-word shingles and the group linked by 90 % similarity."""
    return neardup.similar_groups(read_table(spark, tables_dir, "documents"), size=3, percent=90)


def token_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' token ids as wavelet shards, and list from the files what each document has there."""
    place = new_location(spark, "token-shards")
    docs = read_table(spark, tables_dir, "documents")
    wavelet.write_token_shards(docs, place, tokenizer_file("word_bpe_49k.json"), END_OF_DOCUMENT, fold_case=True)
    return wavelet.read_token_index(spark, place)


def byte_pair_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document, decode the ids, and return digests of both."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    ids = bytepairs.encode_documents(read_table(spark, tables_dir, "documents"), ranks)
    return ids.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(bytepairs.decoded("ids", ranks), 256).alias("decoded_sha256"),
    )


def sequence_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's tokens lie in packed sequences of 2048."""
    docs = read_table(spark, tables_dir, "documents")
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), end=0, size=2048)


def secret_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many secrets of each base kind it holds, and where all findings lie."""
    found = secretscan.find_secrets(read_table(spark, tables_dir, "documents"), new_location(spark, "secret-ledger"))
    names = F.array(*[F.lit(rule.kind) for rule in secretscan.RULES])
    base = F.filter("spans", lambda s: s.kind < len(secretscan.BASE_RULES))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s.kind], s.start, s.end)), ",")

    def number(kind):
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long")

    counts = [number(kind).alias(f"n_{rule.kind}") for kind, rule in enumerate(secretscan.BASE_RULES)]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to web archives, read them back, and list what each page's record says."""
    place = new_location(spark, "archives")
    warc.write_archives(read_table(spark, tables_dir, "pages"), place)
    found = warc.read_archives(spark, place)
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 nearest other vectors of every vector whose id is divisible by 50."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest.nearest_vectors(vectors, F.col("vec_id") % 50 == 0, k=5)


def quality_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents sampled for being like those labelled good, with the log of their importance weight."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    return quality.sample_like_target(docs.select("doc_id", "text"), labels).select("doc_id", "log_weight")


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every vector among 16, how far it is from the centroid, and how tight the clusters are."""
    return clustering.cluster_vectors(read_table(spark, tables_dir, "embeddings"), k=16, rounds=3)


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of five quality filters removes per language, at every step of every order of them."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    return filteraudit.audit_filters(docs, labels)


def close_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every vector, how many of its label are nearly the same, and which of each such group is kept."""
    return closevectors.link_close_vectors(read_table(spark, tables_dir, "embeddings"), least=0.98)
