"""Incremental secret scans over every historical version of a set of files.

Each version's text is a blob, addressed by its content. A ledger keeps which rules have
scanned which blob, and what they found. Only pairs of blob and rule version that the ledger
lacks are scanned; findings are then joined back to every path that holds the blob.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.llm.corpus import read_corpus, stored

LEDGER = "blob binary, rules array<string>, findings array<struct<start:int, rank:int, kind:string, end:int>>"


@dataclass(frozen=True)
class Rule:
    """A secret's pattern; ``group`` must have ``length`` characters or more.

    ``hint`` is a cheap pattern that every text with a match contains. A change of the
    pattern needs a new ``version``, which makes the ledger scan all blobs for it again.
    """

    kind: str
    pattern: str
    hint: str
    group: int = 0
    length: int = 1
    version: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = (
    Rule(
        "assign",
        r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        r"(?i)password|passwd|secret|token|api_?key",
        group=2,
        length=8,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", r"AKIA[A-Z0-9]", length=16),
    Rule("hex", r"[0-9a-f]+", r"[0-9a-f]{32}", length=32),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[^-]*(?:-----END [A-Z ]*PRIVATE KEY-----)?", r"PRIVATE KEY-----"),
    Rule("web_token", r"\beyJ[\w-]+\.eyJ[\w-]+\.[\w-]+", r"eyJ[\w-]+\.eyJ"),
    Rule("code_host", r"\bgh[pousr]_[A-Za-z0-9]{36,}", r"gh[pousr]_"),
)


def scan_new_blobs(
    versions: DataFrame, text: str = "text", ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES
) -> DataFrame:
    """New ledger rows: every blob of ``versions`` under each rule that has not scanned it.

    Null counts as the empty text, which is a blob too. Repeated texts are scanned once.
    Blobs that all rules have scanned before give no row.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    blobs = versions.select(blob_id(body).alias("blob"), body.alias("text")).dropDuplicates(["blob"])
    names = F.array(*(F.lit(r.name) for r in rules))
    if ledger is None:
        open_rules = blobs.withColumn("rules", names)
    else:
        seen = ledger.groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_list("rules"))).alias("seen"))
        rest = F.array_except(names, F.coalesce("seen", F.array().cast("array<string>")))
        open_rules = blobs.join(seen, "blob", "left").select("blob", "text", rest.alias("rules")).where(F.size("rules") > 0)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = [(i, r, re.compile(r.pattern)) for i, r in enumerate(rules)]
        for batch in batches:
            texts, wanted = batch.column("text"), batch.column("rules").to_pylist()
            found: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            for rank, rule, pattern in patterns:
                for i in pc.indices_nonzero(pc.match_substring_regex(texts, rule.hint)).to_pylist():
                    if rule.name in wanted[i]:
                        found[i] += (
                            {"start": m.start(), "rank": rank, "kind": rule.kind, "end": m.end()}
                            for m in pattern.finditer(texts[i].as_py())
                            if len(m[rule.group]) >= rule.length
                        )
            spans = pa.array(found, pa.list_(pa.struct({"start": pa.int32(), "rank": pa.int32(), "kind": pa.string(), "end": pa.int32()})))
            yield pa.RecordBatch.from_arrays([batch.column("blob"), batch.column("rules"), spans], ["blob", "rules", "findings"])

    return open_rules.select("blob", "text", "rules").mapInArrow(scan, LEDGER)


def blob_id(body: Column) -> Column:
    return F.unhex(F.sha2(body, 256))


def findings_by_path(versions: DataFrame, ledger: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``versions`` with ``findings``: the ledger's spans under ``rules``, in order of start.

    A version without findings has an empty list. A column named like it is replaced.
    """
    current = F.create_map(*(F.lit(x) for r in rules for x in (r.kind, r.name)))
    # A ledger row may have been made under several rules, of which some have newer versions now.
    valid = F.filter("findings", lambda f: F.coalesce(F.array_contains("rules", current[f["kind"]]), F.lit(False)))
    found = (
        ledger.where(F.size("findings") > 0).withColumn("findings", valid).where(F.size("findings") > 0)
        .groupBy("blob").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("findings")))).alias("_found"))
    )
    rows = versions.drop("findings").withColumn("_blob", blob_id(F.coalesce(F.col(text), F.lit(""))))
    empty = F.array().cast("array<struct<start:int, rank:int, kind:string, end:int>>")
    return rows.join(found, F.col("_blob") == F.col("blob"), "left").select(
        *(c for c in versions.columns if c != "findings"), F.coalesce("_found", empty).alias("findings")
    )


def document_secrets(spark: SparkSession, folder: str, ledger: DataFrame | None = None) -> DataFrame:
    """For every document: how many secrets of each kind it holds, and where.

    Texts that an earlier ``ledger`` covers are not scanned again.
    """
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text")
    new = stored(scan_new_blobs(docs, ledger=ledger), "secret-ledger")
    rows = findings_by_path(docs, new if ledger is None else ledger.unionByName(new))
    kinds = {"n_assign": "assign", "n_access": "access", "n_hex": "hex"}

    def count(kind: str) -> Column:
        return F.coalesce(F.size(F.filter("findings", lambda f: f["kind"] == kind)), F.lit(0))

    def listed(spans: Column) -> Column:
        parts = F.transform(spans, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"]))
        return F.coalesce(F.array_join(parts, ","), F.lit(""))

    base = F.filter("findings", lambda f: f["kind"].isin(*kinds.values()))
    return rows.select(
        "doc_id",
        *(F.greatest(F.lit(0), count(kind)).cast("long").alias(name) for name, kind in kinds.items()),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("findings")).alias("spans"),
    )
