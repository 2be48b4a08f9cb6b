"""Score documents for quality with a Bradley-Terry model of preferences.

A document of good quality is preferred to one of bad quality. The model gives
every text a strength, linear in features of its characters and words, such that
the odds of a preference are the exponent of the strengths' difference; it is
fitted by logistic loss on feature differences of pairs, in which every labelled
text takes part.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotline.llm.arrays import NOT_SPACE, Words, texts
from depotline.session import run_folder

#: Bytes by kind: 0 other signs, 1 lower case, 2 upper case, 3 digits, 4 beyond ASCII, 5 space, 6 line ends, then single signs.
_KIND = np.zeros(256, np.int64)
for _k, _bytes in enumerate((range(97, 123), range(65, 91), range(48, 58), range(128, 256), b" \t", b"\n\r",
                             b".", b",", b"!", b"?", b"'\"", b"-_", b"|", b"#*%&$@", b"()[]{}<>/\\=;:"), 1):
    _KIND[list(_bytes)] = _k
_KINDS = 16
N_FEATURES = _KINDS * _KINDS + 8


def features(column: pa.Array) -> np.ndarray:
    """A row per text: how often each kind of byte follows each other, and how words repeat."""
    out = np.zeros((len(column), N_FEATURES), np.float32)
    for i, j, data, offs in texts(column):
        n, size = j - i, np.diff(offs)
        kind = _KIND[data]
        owner = np.repeat(np.arange(n), size)
        same = owner[1:] == owner[:-1]
        pair = (owner[1:] * _KINDS + kind[1:]) * _KINDS + kind[:-1]
        share = np.bincount(pair[same], minlength=n * _KINDS**2).reshape(n, -1) / np.maximum(size - 1, 1)[:, None]
        out[i:j, : _KINDS**2] = np.sqrt(share)
        w = Words(data, offs, NOT_SPACE)
        words = np.maximum(w.count, 1)
        order = np.lexsort((w.hash, w.text))
        text, h = w.text[order], w.hash[order]
        first = np.ones(len(h), bool)
        first[1:] = (text[1:] != text[:-1]) | (h[1:] != h[:-1])
        begins = np.flatnonzero(first)
        times = np.diff([*begins, len(h)])
        distinct, most = np.bincount(text[begins], minlength=n), np.zeros(n)
        np.maximum.at(most, text[begins], times)
        again = np.bincount(w.text[1:][(w.hash[1:] == w.hash[:-1]) & (w.text[1:] == w.text[:-1])], minlength=n)
        length = np.bincount(w.text, (w.end - w.start), minlength=n) / words
        more = (distinct / words, most / words, again / words, np.log1p(length), np.log1p(w.count) / 10,
                np.log1p(w.count) ** 2 / 100, distinct / words * np.log1p(w.count) / 10, w.count == 0)
        out[i:j, _KINDS**2:] = np.stack(more, 1)
    return out


@dataclass
class Preferences:
    """Fitted weights; a text of the threshold's strength scores ``at``."""

    weights: np.ndarray
    threshold: float
    slope: float
    at: float

    def score(self, x: np.ndarray) -> np.ndarray:
        z = self.slope * (x @ self.weights - self.threshold) + np.log(self.at / (1 - self.at))
        return 1 / (1 + np.exp(-np.clip(z, -500, 500)))


def _logistic(rows: DataFrame, design, ridge: np.ndarray, weight: float = 1.0, steps: int = 12) -> np.ndarray:
    """Weights that minimise the logistic loss over all rows, by Newton steps whose sums the tasks add up.

    ``design`` turns a batch into its inputs and outcomes.
    """
    w = np.zeros(len(ridge))
    for _ in range(steps):
        def sums(batches, w=w):
            total = np.zeros((len(w) + 1, len(w)))
            for x, y in map(design, batches):
                p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
                total[0] += x.T @ (p - y)
                total[1:] += (x * (p * (1 - p))[:, None]).T @ x
            yield pa.RecordBatch.from_pydict({"sums": [total.tobytes()]})

        parts = rows.mapInArrow(sums, "sums binary").toArrow()["sums"]
        total = weight * sum(np.frombuffer(part.as_buffer()).reshape(-1, len(w)) for part in parts)
        step = np.linalg.solve(total[1:] + np.diag(ridge), total[0] + ridge * w)
        w = w - step
        if np.abs(step).max() < 1e-7 * max(1, np.abs(w).max()):
            break
    return w


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float32).reshape(-1, N_FEATURES)


def _compare(rare: int):
    """Feature differences of a good and a bad text, from rows that begin with the rarer kind.

    Every text is compared at least once: each of the other kind with the next of the rarer one.
    """
    def gaps(one: np.ndarray, other: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"gap": [g.tobytes() for g in (one - other if rare else other - one)]})

    def run(batches):
        few, used, most = [], 0, None
        for batch in batches:
            kind, x = np.asarray(batch.column(0)), _matrix(batch.column(1))
            few.append(x[kind == rare])
            x = x[kind != rare]
            if len(x):
                few, most = [np.concatenate(few)], x
                if len(few[0]):
                    yield gaps(few[0][(used + np.arange(len(x))) % len(few[0])], x)
                    used += len(x)
        if used and used < len(few[0]):
            rest = few[0][used:]
            yield gaps(rest, most[np.arange(len(rest)) % len(most)])

    return run


def _between(strengths: DataFrame, below: int, count: int) -> float:
    """The middle between the ``below``-th smallest strength and the next one."""
    q, error = below / count, 1e-3
    low, high = strengths.approxQuantile("strength", [max(0.0, q - 2 * error), min(1.0, q + 2 * error)], error)
    smaller = strengths.where(F.col("strength") < low).count()
    near = strengths.where(F.col("strength").between(low, high)).groupBy("strength").count().toArrow().sort_by("strength")
    rank, value = smaller + np.cumsum(near["count"].to_numpy()), near["strength"].to_numpy()
    return float(value[np.minimum(np.searchsorted(rank, [below, below + 1]), len(value) - 1)].mean())


def fit_preferences(rows: DataFrame, folder: str, *, weight: float = 40_000, at: float = 0.7, ridge: float = 1.0) -> Preferences:
    """Fit on comparisons of good and bad texts in which each text takes part; rejects as many texts as are bad.

    ``rows`` hold ``id``, ``good`` (0 or 1) and the features ``x``; comparisons are kept in ``folder``.
    Few comparisons count as much as ``weight`` of them. Without texts of both kinds
    nothing can be preferred: every text then scores ``at``.
    """
    counts = {r["good"]: (r["n"], r["ids"]) for r in rows.groupBy("good").agg(
        F.count("*").alias("n"), F.count_distinct("id").alias("ids")).collect()}
    if len(counts) < 2:
        return Preferences(np.zeros(N_FEATURES), 0.0, 1.0, at + 1e-9)
    total, rare = counts[0][0] + counts[1][0], min(counts, key=lambda k: counts[k][0])
    # With 50 ids of each kind to a group on average, no group lacks a kind.
    groups = max(1, min(total // 2000, counts[0][1] // 50, counts[1][1] // 50))
    order = F.xxhash64("id")
    dealt = rows.withColumn("group", F.pmod(order, F.lit(groups))).repartition(groups, "group")
    dealt = dealt.sortWithinPartitions(F.col("good") != rare, order)
    dealt.select("good", "x").mapInArrow(_compare(rare), "gap binary").write.parquet(folder)
    gaps = rows.sparkSession.read.parquet(folder)

    def compared(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        gap = _matrix(batch.column(0)).astype(float)
        return gap, np.ones(len(gap))

    weights = _logistic(gaps, compared, np.full(N_FEATURES, ridge), max(1.0, weight / gaps.count()))
    strength = F.arrow_udf(lambda x: pa.array(_matrix(x) @ weights, pa.float64()), "double")
    threshold = _between(rows.select(strength("x").alias("strength")), counts[0][0], total)

    def centred(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        z = _matrix(batch.column(1)) @ weights - threshold
        return np.stack([z, np.ones(len(z))], 1), np.asarray(batch.column(0)).astype(float)

    slope = _logistic(rows.select("good", "x"), centred, np.array([1e-2, 1e-2]))[0]
    return Preferences(weights, threshold, float(max(slope, 1e-3)), at)


def labelled_features(docs: DataFrame, labels: DataFrame, doc: str, text: str, label: str) -> DataFrame:
    """``id``, ``good`` and the features ``x`` of every text labelled 0 or 1.

    Labels meet the texts' features, which are a fraction of the texts' size.
    """
    known = labels.where(F.col(label).isin(0, 1)).select(F.col(doc), F.col(label).cast("int").alias("_good"))
    rows = docs.select(doc, _features_of(text).alias("x")).join(known, doc)
    return rows.select(F.col(doc).alias("id"), F.col("_good").alias("good"), "x")


def train(docs: DataFrame, labels: DataFrame, *, doc: str = "doc_id", text: str = "text", label: str = "quality") -> Preferences:
    """Fit on all labelled texts.

    Labels other than 0 and 1, and those of unknown documents, are ignored.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "preferences")
    labelled_features(docs, labels, doc, text, label).write.parquet(f"{folder}/texts")
    return fit_preferences(spark.read.parquet(f"{folder}/texts"), f"{folder}/gaps")


def _features_of(text: str) -> Column:
    def run(column: pa.Array) -> pa.Array:
        return pa.array([row.tobytes() for row in features(column)], pa.binary())

    return F.arrow_udf(run, "binary")(text)


def quality_score(model: Preferences, text: str = "text") -> Column:
    """Score of a text from 0 to 1; a null text scores like an empty one."""
    def run(column: pa.Array) -> pa.Array:
        return pa.array(model.score(features(column)), pa.float64())

    return F.arrow_udf(run, "double").asNondeterministic()(text)


def held_out(doc: str, folds: int, fold: int = 2) -> Column:
    """Whether the CRC-32 of an id as text falls into the fold that is kept from training."""
    return F.coalesce(F.crc32(F.col(doc).cast("string")) % folds == fold, F.lit(False))


def quality_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Quality score of every document; a quarter of the ids is held out from training."""
    model = train(docs, labels.where(~held_out("doc_id", 4)))
    scored = docs.select("doc_id", held_out("doc_id", 4).alias("held_out"), quality_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
