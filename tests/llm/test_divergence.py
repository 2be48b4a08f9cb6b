"""Rules on repetition and on likeness to a language, on made-up texts."""

import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from depotline.llm import divergence

WORD = re.compile(r"[^\x20\x09-\x0D]+")
COMMON = "the of and to in a is that for it".split()


def plain(text):
    """Counts and verdict of the fixed rules, word by word."""
    text = text or ""
    words = WORD.findall(text)
    lines, again = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            again += line in lines
            lines.add(line)
    passages = Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
    repeated = {k + j for k in range(len(words) - 4) if passages[tuple(words[k:k + 5])] > 1 for j in range(5)}
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(repeated), failed


def prose(draw, n):
    rare = ["".join(draw.choice(list("abcdefghilmnorstu"), 6)) for _ in range(n)]
    return " ".join(str(draw.choice(COMMON)) if draw.random() < 0.5 else w for w in rare) + "."


def test_counts_and_verdicts(spark):
    draw = np.random.default_rng(2)
    good = [prose(draw, 60 + k) for k in range(60)]
    loud = [" ".join(w.upper() + "!!" for w in t.split()) for t in good[:5]]
    odd = [None, "", " \n\t ", "a", "x # y\nx # y\n\n\nx # y\r\nz", "ünï слово " * 8, "one two three four five six " * 3, "\n" * 50,
           good[0] + "\n" + good[0], prose(draw, 200_000)]
    rows = [(i, t, "en", "x") for i, t in enumerate(good + loud + odd)] + [(None, good[1], None, None), (3, good[2], "rare", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, found string")
    got = divergence.judge_texts(docs).collect()
    assert sorted(tuple(r)[1:7] for r in got) == sorted(plain(r[1]) for r in rows)
    kept = {r.doc_id: r.kept for r in got if r.doc_id is None or r.doc_id >= 4}
    assert all(kept[i] for i in range(4, 60)) and not any(kept[i] for i in range(60, 65)) and kept[None]
    assert kept[74] and not kept[65]
    assert divergence.judge_texts(docs.limit(0)).count() == 0
    alone = divergence.judge_texts(docs.where("doc_id < 65").withColumn("lang", F.lit(None).cast("string")))
    assert alone.where("kept").count() == 66  # without any reference only the fixed rules decide


def test_distance_of_histograms():
    p, q = np.array([[2.0, 2.0, 0.0], [1.0, 0.0, 0.0]]), np.array([1.0, 1.0, 0.0])
    assert np.allclose(divergence.distance(p, q), [0, np.sqrt(1.5 - 0.75 * np.log2(3))])
    assert divergence.distance(np.array([1.0, 0.0]), np.array([0.0, 1.0])) == 1
