"""Texts rearranged around a gap, against a plain version and back."""

import hashlib
import re

import numpy as np

from depotline.llm import infill

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plain(doc, text):
    text = text or ""
    ends = [0, *(m.end() for m in TOKEN.finditer(text))]
    digest = hashlib.sha256(f"42:{'' if doc is None else doc}".encode()).hexdigest()
    one, two, keep, order = (int(digest[8 * k:8 * k + 8], 16) for k in range(4))
    a, b = sorted((ends[one % len(ends)], ends[two % len(ends)]))
    if not text or keep % 100 >= 50 or re.search("<[PSM]>", text):
        return doc, len(ends) - 1, "plain", None, None, text
    pre, mid, suf = "<P>" + text[:a], "<M>" + text[a:b], "<S>" + text[b:]
    return (doc, len(ends) - 1, *(("spm", a, b - a, suf + pre + mid) if order % 100 < 80 else ("psm", a, b - a, pre + suf + mid)))


def test_rearranged_texts_equal_a_plain_version_and_can_be_restored(spark):
    texts = ["one two", " lead", "trail \n", "ünï  слово\t😀 x", "a<", "<P", "S> <", "<S> inside", "", None, "  ", "word " * 300_000,
             "x" * 9000 + " y" * 9000 + "\x0b" * 7000, "é" * 3000 + " b\nc" * 50]
    rows = [(i, texts[i % len(texts)], "x") for i in range(20 * len(texts))] + [(None, "no id at all", "x"), (1, " lead", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, body string")
    out = infill.fill_in_middle(docs)
    got = out.select("*", infill.restored().alias("back")).collect()
    key = lambda r: (r[0] is None, r[0] or 0)
    assert sorted((tuple(r)[:6] for r in got), key=key) == sorted((plain(*r[:2]) for r in rows), key=key)
    assert sorted(r.back for r in got) == sorted(r[1] or "" for r in rows)
    assert {r.form for r in got} == {"plain", "psm", "spm"} and infill.fill_in_middle(docs.limit(0)).count() == 0


def test_rank_index_is_exact():
    draw = np.random.default_rng(4)
    lists = [np.cumsum(draw.integers(1, most, n)) for n, most in ((0, 2), (1, 9), (5000, 12), (9000, 4000), (3, 10**9), (0, 2))]
    count = np.array([len(x) for x in lists])
    index = infill.RankIndex(np.concatenate(lists), count)
    item, rank = np.repeat(np.arange(6), count + 1), np.concatenate([np.arange(n + 1) for n in count])
    assert (index.offset(item, rank) == np.concatenate([np.concatenate([[0], x]) for x in lists])).all()
    assert len(index.first) < count.sum() / 2
