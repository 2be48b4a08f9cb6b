"""Scan every version of a text for secrets, each distinct content only once.

Texts are addressed by their SHA-256. A ledger table remembers which contents
have been scanned with which version of the rules and what was found, so a later
run scans only what is new and joins all findings back to the paths.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Sequence
from dataclasses import astuple, dataclass

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from depotline.session import run_folder

SPANS = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))
_ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    any_case: bool = False


RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8, True),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]+", 0, 32),
)


def rules_version(rules: Sequence[Rule]) -> str:
    return hashlib.sha256(repr([astuple(r) for r in rules]).encode()).hexdigest()[:16]


def find_spans(text: str, rules: Sequence[tuple[Rule, re.Pattern]]) -> list[dict]:
    """Matches in code points, end exclusive, by start and then in the order of the rules."""
    found = []
    for order, (rule, pattern) in enumerate(rules):
        for m in pattern.finditer(text):
            if m.end(rule.group) - m.start(rule.group) >= rule.least:
                found.append((m.start(), order, rule.kind, m.end()))
    return [{"kind": kind, "start": start, "end": end} for start, _, kind, end in sorted(found)]


def compiled(rules: Sequence[Rule]) -> list[tuple[Rule, re.Pattern]]:
    """A whole match that is too short can be skipped by the pattern itself, which is faster."""
    out = []
    for r in rules:
        long = r.group == 0 and re.fullmatch(r"\[[^\]]+\]\+", r.pattern)
        pattern = f"{r.pattern[:-1]}{{{r.least},}}" if long else r.pattern
        out.append((r, re.compile(pattern, re.ASCII | (re.IGNORECASE if r.any_case else 0))))
    return out


def _scanner(rules: Sequence[Rule]):
    def scan(column: pa.Array) -> pa.Array:
        ready = compiled(rules)
        return pa.array([find_spans(x.as_py() or "", ready) for x in column], _ARROW_SPANS)

    return F.arrow_udf(scan, SPANS).asNondeterministic()


def _ledger(spark, folder: str) -> DataFrame | None:
    try:
        return spark.read.parquet(folder)
    except AnalysisException:
        return None


def scan_versions(
    versions: DataFrame, ledger: str, *, path: str = "path", text: str = "text", into: str = "secrets",
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Add to every row of ``versions`` the array ``into`` of the secrets in its text.

    ``ledger`` is the folder of the ledger table, made by the first run. Only
    contents that it lacks for these rules are read by the scanner, one copy of
    each, however many paths or versions hold them. Null texts count as empty.
    """
    spark, version = versions.sparkSession, rules_version(rules)
    blob = F.sha2(F.coalesce(F.col(text), F.lit("")), 256)
    keyed = versions.select(blob.alias("blob"), F.xxhash64(path).alias("copy"), F.col(text).alias("body"))
    known = _ledger(spark, ledger)
    one = keyed.groupBy("blob").agg(F.min("copy").alias("copy"))
    if known is not None:
        one = one.join(known.where(F.col("rules") == version).select("blob"), "blob", "left_anti")
    unseen = keyed.join(one, ["blob", "copy"], "left_semi")
    (unseen.select("blob", F.lit(version).alias("rules"), _scanner(rules)("body").alias("spans"))
     .write.mode("append").parquet(ledger))
    # A path that repeats with the same text has its content scanned once for each repeat.
    found = (spark.read.parquet(ledger).where((F.col("rules") == version) & (F.size("spans") > 0))
             .select("blob", "spans").dropDuplicates(["blob"]))
    address = "blob"
    while address in versions.columns:
        address += "_"
    joined = (versions.drop(into).withColumn(address, blob)
              .join(found.select(F.col("blob").alias(address), F.col("spans").alias(into)), address, "left"))
    return joined.withColumn(into, F.coalesce(F.col(into), F.array().cast(SPANS))).drop(address)


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def secrets_report(docs: DataFrame) -> DataFrame:
    """One row per document with its secrets counted by kind and listed."""
    found = scan_versions(docs.select("doc_id", "text"), run_folder(docs.sparkSession, "secrets-ledger"), path="doc_id")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s.kind.isin("assign", "access", "hex"))
    return found.select("doc_id", *map(count, ("assign", "access", "hex")),
                        F.sha2(spans_text(base), 256).alias("base_sha256"), spans_text(F.col("secrets")).alias("spans"))
