"""Judge URLs by rules and, where no rule fits, by the links between hosts.

Trust spreads from hosts that the rules mostly allow to the hosts they link to;
distrust spreads from hosts that the rules mostly block back to those that link
to them. Both are personalised PageRanks over host edges, made of DataFrame
operations only.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotline.llm.columns import free_name
from depotline.session import run_folder

#: (verdict, host, path): a rule fits its host and all subdomains, and the paths that start with its own.
RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
#: An absolute link of a page; group 1 is its host.
_LINK = r"""(?i)\b(?:href|src)\s*=\s*["']?(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s>]+)"""


def lower_ascii(text: Column) -> Column:
    return F.translate(text, _UPPER, _LOWER)


def url_part(url: Column, part: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL, part), F.lit(""))


def rule_verdicts(pages: DataFrame, rules: Sequence[tuple[str, str, str]], url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, and ``rule`` and ``verdict`` of the longest rule that fits (else null)."""
    pages = pages.withColumns({"host": lower_ascii(url_part(F.col(url), 1)), "path": url_part(F.col(url), 2)})
    rule = verdict = F.lit(None).cast("string")
    for what, host, path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path)
        rule, verdict = F.when(fits, host + path).otherwise(rule), F.when(fits, what).otherwise(verdict)
    return pages.withColumns({"rule": rule, "verdict": verdict})


def host_edges(pages: DataFrame, html: str = "html") -> DataFrame:
    """Links between different hosts, counted: ``source``, ``target``, ``links``."""
    targets = F.regexp_extract_all(lower_ascii(F.col(html)), F.lit(_LINK), F.lit(1))
    return (pages.select(F.col("host").alias("source"), F.explode(targets).alias("target"))
            .where("source != '' and source != target").groupBy("source", "target").agg(F.count("*").alias("links")))


def seed_hosts(judged: DataFrame) -> DataFrame:
    """Hosts over nine tenths of whose pages a rule allows (``trust``) or blocks (``distrust``)."""
    share = judged.where("host != ''").groupBy("host").agg(
        *[F.avg(F.coalesce(F.col("verdict") == v, F.lit(False)).cast("double")).alias(v) for v in ("allow", "block")])
    return share.select("host", F.when(F.col("allow") > 0.9, "trust").when(F.col("block") > 0.9, "distrust").alias("kind")
                        ).where("kind is not null").withColumn("rank", F.lit(1.0))


def spread(edges: DataFrame, seeds: DataFrame, *, damping: float = 0.85, tolerance: float = 1e-6) -> DataFrame:
    """Trust and distrust of the hosts they reach: ``host``, ``kind``, ``rank``.

    ``edges`` and ``seeds`` must be written tables. Every round is written too,
    so a lost executor costs no more than the current one. It ends when a round
    reaches no further host and moves at most ``tolerance`` of the seeds' rank.
    """
    spark, folder = edges.sparkSession, run_folder(edges.sparkSession, "host-ranks")
    out = edges.groupBy(F.col("source").alias("host")).agg(F.sum("links").alias("all"))
    back = edges.groupBy(F.col("target").alias("host")).agg(F.sum("links").alias("all"))
    flows = [edges.join(total.withColumnRenamed("host", a), a).select(
        F.col(a).alias("host"), F.col(b).alias("to"), F.lit(kind).alias("kind"), (F.col("links") / F.col("all")).alias("share"))
        for total, a, b, kind in ((out, "source", "target", "trust"), (back, "target", "source", "distrust"))]
    flows[0].unionByName(flows[1]).write.parquet(f"{folder}/flows")
    flow, ranks, total = spark.read.parquet(f"{folder}/flows"), seeds, seeds.count()
    if not total or flow.isEmpty():
        return ranks
    for k in count():
        moved = flow.join(ranks, ["host", "kind"]).groupBy(F.col("to").alias("host"), "kind").agg(
            (damping * F.sum(F.col("share") * F.col("rank"))).alias("rank"))
        moved.unionByName(seeds.withColumn("rank", F.lit(1 - damping))).groupBy("host", "kind").agg(
            F.sum("rank").alias("rank")).write.parquet(f"{folder}/{k}")
        after = spark.read.parquet(f"{folder}/{k}")
        change, reached = after.join(ranks.withColumnRenamed("rank", "old"), ["host", "kind"], "left").agg(
            F.sum(F.abs(F.col("rank") - F.coalesce("old", F.lit(0.0)))), F.count_if(F.isnull("old"))).first()
        ranks = after
        if not reached and change <= tolerance * total:
            return ranks


def judge_urls(pages: DataFrame, *, rules: Sequence[tuple[str, str, str]] = RULES, threshold: float = 0.5) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to pages with ``url`` and ``html``.

    Where no rule fits, a page is blocked if distrust makes up more than
    ``threshold`` of what has reached its host, and allowed otherwise, as is a
    host that nothing has reached or a URL without ``://``. Columns of ``pages``
    with these names are replaced.
    """
    spark, folder = pages.sparkSession, run_folder(pages.sparkSession, "host-links")
    judged = rule_verdicts(pages, rules)
    host_edges(judged).write.parquet(f"{folder}/edges")
    seed_hosts(judged).write.parquet(f"{folder}/seeds")
    ranks = spread(spark.read.parquet(f"{folder}/edges"), spark.read.parquet(f"{folder}/seeds"))
    amount = {k: F.sum(F.when(F.col("kind") == k, F.col("rank")).otherwise(0.0)) for k in ("trust", "distrust")}
    bad = free_name(judged, "bad_host")
    blocked = ranks.groupBy(F.col("host").alias(bad)).agg(
        (amount["distrust"] / (amount["trust"] + amount["distrust"])).alias("share")).where(F.col("share") > threshold).select(bad)
    return judged.join(blocked, F.col("host") == F.col(bad), "left").withColumn(
        "verdict", F.coalesce("verdict", F.when(F.col(bad).isNotNull(), "block").otherwise("allow"))).drop(bad)


def url_report(pages: DataFrame) -> DataFrame:
    """One row per page with the parts of its URL, the rule that fits and the verdict."""
    return judge_urls(pages.select("page_id", "url", "html")).select("page_id", "host", "path", "rule", "verdict")
