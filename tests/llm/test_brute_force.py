"""Reports on training data against plain Python, and the pipeline's stages, on rows made up for the tests."""

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from depotline.llm import decontamination, links, secrets


def sha(items):
    return hashlib.sha256(",".join(items).encode()).hexdigest()


def texts_of(pieces, seed, count=120):
    """Random texts of the pieces, with a null, an empty and a very long one."""
    pick = random.Random(seed)
    texts = ["".join(pick.choices(pieces, k=pick.randrange(1, 60))) for _ in range(count)]
    return [None, "", "".join(pick.choices(pieces, k=60_000)), *texts, texts[0]]


def test_secrets_equal_plain_search(spark):
    # Made-up credentials, whole and broken.
    pieces = ["password", "Secret", "api_key", "TOKEN", "=", ": ", "\"", "'", " ", "\n", "abc.DEF/12", "short", "é", "ſecret", "AKIA",
              "AKIA" + "Q" * 14, "0123456789abcdef", "deadbeef", "K", "-", "_"]
    texts = texts_of(pieces, 1)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    word = r"[A-Za-z0-9+/_.=-]+"
    name = "|".join("".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in n) for n in ("password", "passwd", "secret", "token", "api_?key"))
    patterns = [("assign", rf"(?:{name})[\"']?\x20*[:=]\x20*[\"']?({word})", 8), ("access", r"(AKIA[A-Z0-9]+)", 16), ("hex", r"([0-9a-f]+)", 32)]
    for r in secrets.secrets_report(docs).collect():
        found = [(m.start(), k, m.end()) for k, (_, p, least) in enumerate(patterns)
                 for m in re.finditer(p, texts[r.doc_id] or "") if len(m[1]) >= least]
        number = Counter(k for _, k, _ in found)
        assert (r.n_assign, r.n_access, r.n_hex) == (number[0], number[1], number[2])
        assert r.base_sha256 == sha([f"{patterns[k][0]}:{a}:{b}" for a, k, b in sorted(found)])


def test_benchmark_overlap_equals_plain_search(spark):
    pieces = ["a ", "b ", "A-", "c\n", "é ", "Éa, ", "d2 ", "b"]
    texts, items = texts_of(pieces, 2, 60), texts_of(pieces, 3, 25)
    items = [t if t is None else t[:40] for t in items] + ["d2"]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = {}
    for i, w in enumerate(map(split, items)):
        for k in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[k:k + 10]), set()).add(str(i))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(str(i), t) for i, t in enumerate(items)], "item_id string, text string")
    for r in decontamination.contamination_report(docs, benchmark).collect():
        words, hit, found = split(texts[r.doc_id]), set(), set()
        for size in range(1, 11):
            for k in range(len(words) - size + 1):
                owners = windows.get(tuple(words[k:k + size]))
                if owners:
                    hit.update(range(k, k + size))
                    found |= owners
        assert (r.n_words, r.n_hit, r.n_items, r.contaminated) == (len(words), len(hit), len(found), bool(hit))
        assert r.items_sha256 == sha(sorted(found))


def test_url_rules_equal_plain_rules(spark):
    pick, urls = random.Random(4), [None, "", "no scheme/en/", "://", "x://NET", "http://a.example.net/en/x?://net/", "http://example.net/EN/"]
    for _ in range(300):
        host = pick.choice(["", "a.", "B.c.", "my"]) + pick.choice(["net", "example.net", "Example.com", "org", "planet", "com"])
        urls.append("http://" + host + pick.choice(["", "/", "/en/", "/de/a", "/fr/?q", "?/en/", "#/de/", "/en", "/fr/\n"]))
    pages = spark.createDataFrame([(i, u, None, "x") for i, u in enumerate(urls)], "page_id long, url string, html string, bad_host string")
    assert links.judge_urls(pages).where("bad_host = 'x'").count() == len(urls)
    for r in links.url_report(pages).collect():
        _, found, rest = (urls[r.page_id] or "").partition("://")
        host = re.split("[/?#]", rest)[0] if found else ""
        path = re.split("[?#]", rest[len(host):])[0] if found else ""
        host = host.lower()
        fits = [(len(h + p), h + p, what) for what, h, p in links.RULES if ("." + host).endswith("." + h) and path.startswith(p)]
        _, rule, verdict = max(fits, default=(0, None, None))
        assert (r.host, r.path, r.rule) == (host, path, rule) and r.verdict == (verdict or r.verdict)


PROSE = " ".join(f"sentence{i} about{i * 7 % 31} nothing" for i in range(60))


@pytest.mark.parametrize("stage, dropped", [
    (corpus_pipeline.one_of_similar, ["copy"]), (corpus_pipeline.without_benchmark, ["passage"]), (corpus_pipeline.without_secrets, ["secret"])])
def test_stages_keep_other_rows_and_clashing_columns(spark, tmp_path, stage, dropped):
    passage = " ".join(f"benchmark{i}" for i in range(12))
    rows = [(1, PROSE, "first"), (2, PROSE + " end", "copy"), (3, passage, "passage"), (3, "token = abcdefgh123", "secret"),  # made up
            (None, None, "null"), (None, "", "empty"), (5, "other words " * 20_000, "long")]
    names = ["row_key", "number", "found", "secrets", "blob", "component_id", "copy", "n_shingles"]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kind string").select("*", *[F.col("kind").alias(n) for n in names])
    spark.createDataFrame([("i", passage + " more")], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = stage(spark, docs, str(tmp_path))
    assert got.columns == docs.columns
    assert sorted(tuple(r[2:]) for r in got.collect()) == sorted((k,) * 9 for _, _, k in rows if k not in dropped)
    assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0


def test_quality_stage_keeps_good_rows_and_clashing_columns(spark, tmp_path):
    rows = [(i, (f"plain words about {i} things, told in order. " if i % 2 else f"BUY!! NOW!! {i}!! ") * 6, i % 2) for i in range(80)]
    spark.createDataFrame([(i, good) for i, _, good in rows], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.createDataFrame(rows + rows[:2] + [(None, rows[1][1], 1)], "doc_id long, text string, quality int").withColumn("score", F.lit("x"))
    got = corpus_pipeline.good_quality(spark, docs, str(tmp_path))
    assert got.columns == docs.columns
    assert sorted((r.doc_id or -1) for r in got.collect()) == sorted([-1, 1] + [i for i, _, good in rows if good])
