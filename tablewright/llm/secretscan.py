"""Find secrets in every version of every document, scanning each content once.

Contents are addressed by their SHA-256. A ledger, a folder of Parquet files,
records for each content which rules it has been scanned with, each rule under
its version, and what they found. A later run only scans contents that are new
and, of the others, with rules that are new or changed. Findings are joined
back to every document that holds the content.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.workers import tidy
from tablewright.sources.commits import commit, committed_folders

SPANS = "array<struct<start:int,kind:int,end:int>>"
LEDGER = "blob binary, rules array<string>, findings array<struct<start:int,rule:string,end:int>>"


@dataclass(frozen=True)
class Rule:
    """A kind of secret; matches shorter than ``least`` characters, in ``group``, are dropped after matching.

    ``hint`` is a text, in lower case, that every match holds; empty if there is none.
    """

    kind: str
    version: int
    pattern: str
    least: int = 0
    group: int = 0
    any_case: bool = False
    hint: str = ""

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


#: The order decides which of two findings with the same start comes first.
BASE_RULES = (
    Rule(
        "assign",
        1,
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        least=8,
        group=2,
        any_case=True,
    ),
    Rule("access", 1, r"AKIA[A-Z0-9]+", least=16, hint="akia"),
    Rule("hex", 1, r"[0-9a-f]+", least=32),
)
MORE_RULES = (
    Rule("private_key", 1, r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]*PRIVATE KEY-----)?", hint="private key-----"),
    Rule("web_token", 1, r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+", hint=".eyj"),
)
RULES = BASE_RULES + MORE_RULES


@lru_cache(maxsize=64)
def _compiled(rule: Rule) -> re.Pattern:
    if rule.kind == "hex":  # the same matches as runs of any length of which the short ones are dropped, but faster
        return re.compile(r"(?<![0-9a-f])[0-9a-f]{%d,}" % rule.least)
    return re.compile(rule.pattern, re.ASCII | re.IGNORECASE if rule.any_case else re.ASCII)


def scan(text: str, rules: tuple[Rule, ...] = RULES) -> list[tuple[int, int, int]]:
    """Start, number of the rule and end of every finding, in order; places are code points."""
    found, lower = [], text.lower() if any(r.hint for r in rules) else ""
    for kind, rule in enumerate(rules):
        if rule.hint in lower:
            found += [
                (m.start(), kind, m.end()) for m in _compiled(rule).finditer(text) if m.end(rule.group) - m.start(rule.group) >= rule.least
            ]
    return sorted(found)


def _addressed(docs: DataFrame) -> DataFrame:
    return docs.withColumn("blob", F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)))


def _read_ledger(spark, ledger: str) -> DataFrame:
    parts = committed_folders(spark, f"{ledger}/scan-*")  # a scan that was broken off is not read
    return spark.read.schema(LEDGER).parquet(*parts) if parts else spark.createDataFrame([], LEDGER)


def update_ledger(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> None:
    """Scan what the ledger lacks: contents it has not seen, and rule versions they were not scanned with."""
    spark, names = docs.sparkSession, [r.name for r in rules]
    seen = _read_ledger(spark, ledger).groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("seen"))
    versions = _addressed(docs.select("doc_id", "text"))
    missing = F.array_except(F.array(*map(F.lit, names)), F.coalesce("seen", F.array().cast("array<string>")))
    todo = versions.groupBy("blob").agg(F.min("doc_id").alias("doc_id")).join(seen, "blob", "left")
    todo = todo.select(F.col("doc_id").alias("at"), F.col("blob").alias("todo"), missing.alias("rules")).where(F.size("rules") > 0)

    by_name = {r.name: r for r in rules}

    @tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("rule", pa.string()), ("end", pa.int32())]))
        for batch in batches:
            findings = []
            for text, wanted in zip(batch["text"], batch["rules"].to_pylist()):
                found = scan(text.as_py() or "", tuple(by_name[name] for name in wanted))
                findings.append([{"start": a, "rule": wanted[n], "end": b} for a, n, b in found])
            yield pa.RecordBatch.from_arrays([batch["blob"], batch["rules"], pa.array(findings, kind)], ["blob", "rules", "findings"])

    # The text travels once, to its content's entry; rows without an id are found by content alone.
    same = F.col("doc_id").eqNullSafe(F.col("at")) & (F.col("blob") == F.col("todo"))
    texts = versions.join(todo.hint("shuffle_hash"), same).select("text", "blob", "rules")
    place = f"{ledger}/scan-{uuid.uuid4().hex}"
    texts.mapInArrow(run, LEDGER).write.parquet(place)
    commit(spark, place)


def find_secrets(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with ``spans``, a list of (start, kind, end) in order; ``kind`` is a rule's number in ``rules``.

    ``ledger`` is a folder that later calls may name again, with other rules or
    other versions of them too: only findings of the ``rules`` given are
    returned. A null text has no findings. A column named ``spans`` or ``blob``
    is replaced.
    """
    update_ledger(docs, ledger, rules)
    kind = F.array_position(F.array(*[F.lit(r.name) for r in rules]), F.col("one.rule")).cast("int") - 1
    hits = _read_ledger(docs.sparkSession, ledger).select("blob", F.explode("findings").alias("one")).withColumn("kind", kind)
    hits = hits.where("kind >= 0").groupBy("blob").agg(F.array_sort(F.collect_set(F.struct("one.start", "kind", "one.end"))).alias("spans"))
    kept = docs.drop("spans", "blob")
    return _addressed(kept).join(hits, "blob", "left").select(
        *[F.col(f"`{c}`") for c in kept.columns], F.coalesce("spans", F.array().cast(SPANS)).alias("spans")
    )


def mask_secrets(found: DataFrame, mask: str = "[secret]") -> DataFrame:
    """Texts with every finding replaced by ``mask``; findings that overlap are replaced together."""

    @F.arrow_udf("string")
    def masked(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, found in zip(texts.to_pylist(), spans.to_pylist()):
            if found:
                parts, at = [], 0
                for span in found:
                    if span["start"] >= at:
                        parts += [text[at : span["start"]], mask]
                    at = max(at, span["end"])
                text = "".join([*parts, text[at:]])
            out.append(text)
        return pa.array(out, pa.string())

    return found.withColumn("text", masked("text", "spans")).drop("spans")
