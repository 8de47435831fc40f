"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, tables_dir) and works on all that the one before
kept. All but the last return documents with the columns that they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm import neardup, packing, quality, secretscan, substrings
from tablewright.llm.queries import tokenizer_file
from tablewright.sources.tables import read_table
from tablewright.sources.workspace import new_location


def _with_length(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that are unlike those labelled good."""
    return quality.sample_like_target(docs, read_table(spark, tables_dir, "labels")).select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return neardup.keep_one_per_group(docs, size=5, percent=80)


def remove_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove passages of 20 words and more that stand in an earlier document too."""
    return _with_length(substrings.remove_repeated_passages(docs, length=20).select(*docs.columns))


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace passwords, keys and tokens in the texts."""
    found = secretscan.find_secrets(docs, new_location(spark, "secret-ledger"))
    return _with_length(secretscan.mask_secrets(found).select(*docs.columns))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the documents and place them in sequences of 2048 tokens."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), end=0, size=2048)


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", remove_passages),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents; what each keeps is stored and read again by the next."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        place = new_location(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(place)
        docs = spark.read.parquet(place)
    return STAGES[-1][1](spark, docs, tables_dir)
