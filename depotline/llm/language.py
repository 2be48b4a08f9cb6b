"""Score texts with a hashed maximum-entropy language model.

The probability of a word is that of its class, given hashed features of the
words before it (the last one, the one before, and both together), times the
word's share of its class. The most frequent words are classes of their own,
other frequent words are classed by their last two bytes, and all rare words
make one class. Tasks train on their texts with gradient steps; the weights are
averaged after each round.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotline.llm.arrays import LOWER, NOT_SPACE, U64, Words, mix, texts
from depotline.llm.quality import held_out
from depotline.session import run_folder

END = U64(0x5EED)
_CLASSES, _OWN, _ROWS, _BATCH = 64, 32, 1 << 14, 8192


class Tokens:
    """Lower-cased words between white space, and an end after each text."""

    def __init__(self, data: np.ndarray, offs: np.ndarray):
        low = LOWER[data]
        w = Words(low, offs, NOT_SPACE)
        self.count = w.count + 1
        self.text = np.repeat(np.arange(len(self.count)), self.count)
        self.hash, self.ending = np.full(len(self.text), END), np.zeros(len(self.text), np.int64)
        place = np.arange(len(w.hash)) + w.text
        self.hash[place] = w.hash
        self.ending[place] = low[w.end - 1].astype(np.int64) << 8 | low[np.maximum(w.end - 2, 0)] * (w.end - w.start > 1)

    def features(self) -> np.ndarray:
        """Weight rows that each token's predecessors select."""
        before = [np.zeros(len(self.hash), U64), np.zeros(len(self.hash), U64)]
        for k, b in enumerate(before, 1):
            same = self.text[k:] == self.text[:-k]
            b[k:][same] = self.hash[:-k][same]
        keys = (before[0] + U64(1), before[1] * U64(3) + U64(2), before[0] * U64(5) + before[1] * U64(7) + U64(3))
        return np.stack([(mix(k) % U64(_ROWS)).astype(np.int64) for k in keys])


@dataclass
class Vocabulary:
    """Exact counts: of all training tokens, and of each frequent one (in the order of its hash)."""

    tokens: int
    distinct: int
    word: np.ndarray
    count: np.ndarray
    group: np.ndarray

    def __post_init__(self):
        rest, kinds = self.tokens - int(self.count.sum()), self.distinct - len(self.word)
        self.mass = np.bincount(self.group, self.count, _CLASSES)
        self.mass[-1] = rest
        #: What a rare token's count plus one is divided by; an unknown token is a rare one.
        self.rare = rest + kinds + 1
        share = (self.mass + 1) / (self.mass + 1).sum()
        self.bias = np.log(share).astype(np.float32)

    def find(self, h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each token is a frequent one, and its number there."""
        if not len(self.word):
            return np.zeros(len(h), bool), np.zeros(len(h), np.int64)
        at = np.minimum(np.searchsorted(self.word, h), len(self.word) - 1)
        return self.word[at] == h, at

    def classes(self, h: np.ndarray) -> np.ndarray:
        known, at = self.find(h)
        out = np.full(len(h), _CLASSES - 1)
        out[known] = self.group[at[known]]
        return out


def token_counts(docs: DataFrame, text: str) -> DataFrame:
    """``token``, ``ending`` and the exact number ``n`` of each token of the texts."""
    def run(batches):
        for batch in batches:
            for _, _, data, offs in texts(batch.column(0)):
                t = Tokens(data, offs)
                h, first, n = np.unique(t.hash, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(h.view(np.int64)), pa.array(t.ending[first]), pa.array(n)], names=["token", "ending", "n"])

    rows = docs.select(text).mapInArrow(run, "token long, ending long, n long")
    return rows.groupBy("token").agg(F.first("ending").alias("ending"), F.sum("n").alias("n"))


def frequent(counts: DataFrame, most: int) -> Vocabulary:
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    top = counts.orderBy(F.desc("n"), "token").limit(most).toArrow()
    word, n, ending = (top[c].to_numpy() for c in ("token", "n", "ending"))
    spread = mix(ending.astype(U64) + U64(1)) % U64(_CLASSES - _OWN - 1)
    group = np.where(np.arange(len(word)) < _OWN, np.arange(len(word)), _OWN + spread.astype(np.int64))
    order = np.argsort(word.view(U64))
    return Vocabulary(total.n, total.v, word.view(U64)[order], n[order], group[order])


def _strengths(weights: np.ndarray, bias: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Logarithms of the classes' odds, of which the greatest is 0."""
    z = weights[rows[0]]
    z += weights[rows[1]]
    z += weights[rows[2]]
    z += bias
    z -= z.max(1, keepdims=True)
    return z


def _log_classes(weights: np.ndarray, bias: np.ndarray, rows: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Log probability of each token's class."""
    z = _strengths(weights, bias, rows)
    own = z[np.arange(len(group)), group]
    return own - np.log(np.exp(z, out=z).sum(1))


def descend(weights: np.ndarray, bias: np.ndarray, rows: np.ndarray, group: np.ndarray, rate: float) -> None:
    """One gradient step of the logistic loss; a row moves by the mean over the tokens that select it."""
    slope = _strengths(weights, bias, rows)
    np.exp(slope, out=slope)
    slope /= slope.sum(1, keepdims=True)
    slope[np.arange(len(group)), group] -= 1
    flat, across = weights.reshape(-1), np.arange(_CLASSES)
    for r in rows:
        # Rows seen once in a while take smaller steps than their mean asks for.
        step = (rate / (np.bincount(r, minlength=len(weights))[r] + 4)).astype(np.float32)
        np.subtract.at(flat, (r[:, None] * _CLASSES + across).ravel(), (slope * step[:, None]).ravel())


def train(docs: DataFrame, text: str, vocabulary: Vocabulary, rounds: int = 2, rate: float = 0.5) -> np.ndarray:
    """Weights after one pass over all texts, a part of them in each round."""
    spark, weights = docs.sparkSession, np.zeros((_ROWS, _CLASSES), np.float32)
    known = spark.sparkContext.broadcast(vocabulary)
    for k in range(rounds):
        start = spark.sparkContext.broadcast(weights)

        def run(batches, start=start):
            own, seen = start.value.copy(), 0
            for batch in batches:
                for _, _, data, offs in texts(batch.column(0), 1 << 21):
                    t = Tokens(data, offs)
                    rows, group = t.features(), known.value.classes(t.hash)
                    for i in range(0, len(group), _BATCH):
                        descend(own, known.value.bias, rows[:, i: i + _BATCH], group[i: i + _BATCH], rate)
                    seen += len(group)
            if seen:
                yield pa.RecordBatch.from_arrays([pa.array([own.tobytes()], pa.binary()), pa.array([seen])], names=["weights", "seen"])

        part = docs.where(F.pmod(F.xxhash64(text), F.lit(rounds)) == k).select(text)
        each = part.mapInArrow(run, "weights binary, seen long").rdd.map(
            lambda r: (np.frombuffer(r.weights, np.float32) * np.float32(r.seen), r.seen))
        total, seen = each.treeAggregate((0.0, 0), lambda a, b: (a[0] + b[0], a[1] + b[1]), lambda a, b: (a[0] + b[0], a[1] + b[1]))
        if seen:
            weights = (total / seen).reshape(weights.shape).astype(np.float32)
    return weights


def _frequent_part(text: str, vocabulary, weights) -> Column:
    """What needs no rare token's count: tokens, those that are rare, and logarithms to base 10."""
    def run(column: pa.Array) -> pa.Array:
        v, out = vocabulary.value, []
        for _, _, data, offs in texts(column):
            t = Tokens(data, offs)
            known, at = v.find(t.hash)
            group, rows = v.classes(t.hash), t.features()
            log = np.concatenate([_log_classes(
                weights.value, v.bias, rows[:, i: i + _BATCH], group[i: i + _BATCH]) for i in range(0, len(group), _BATCH)]).astype(float)
            count = np.where(known, v.count[at] if len(v.count) else 0, 0)
            log += np.where(known, np.log(np.maximum(count, 1) / np.maximum(v.mass[group], 1)), -np.log(v.rare))
            n = len(offs) - 1
            out.append((t.count, np.bincount(t.text, ~known, n).astype(np.int64),
                        np.bincount(t.text, np.log10(count + 1), n), np.bincount(t.text, log, n) / np.log(10)))
        cols = [np.concatenate(x) for x in zip(*out)] if out else [np.zeros(0, k) for k in (int, int, float, float)]
        return pa.StructArray.from_arrays([pa.array(c) for c in cols], ["n", "rare", "base", "model"])

    return F.arrow_udf(run, "n long, rare long, base double, model double").asNondeterministic()(text)


def _rare_tokens(vocabulary):
    """Each document's tokens that aren't among the frequent ones, with their number."""
    def run(batches):
        for batch in batches:
            for i, _, data, offs in texts(batch.column(2)):
                t = Tokens(data, offs)
                other = ~vocabulary.value.find(t.hash)[0]
                h, text = t.hash[other], t.text[other]
                order = np.lexsort((h, text))
                h, text = h[order], text[order]
                if len(h):
                    begins = np.flatnonzero(np.concatenate([[True], (h[1:] != h[:-1]) | (text[1:] != text[:-1])]))
                    row = pa.array(i + text[begins])
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(row), batch.column(1).take(row), pa.array(h[begins].view(np.int64)),
                         pa.array(np.diff([*begins, len(h)]))], names=["doc", "copy", "token", "n"])

    return run


def score_texts(docs: DataFrame, training: DataFrame, *, doc: str = "doc_id", text: str = "text", most: int = 50_000) -> DataFrame:
    """One row per document with log10 probabilities of its whole text, learnt from ``training``.

    Returns ``doc``, ``n_tokens``, ``n_known`` (tokens that occur in training),
    ``train_tokens``, ``base_score`` (each token by its count plus one) and
    ``score`` (the model's). Counts cover all training texts; the ``most``
    frequent tokens are sent to every task, all others are joined. A null text
    is empty, and an empty one is just its end.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "language-model")
    token_counts(training, text).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    vocabulary = frequent(counts, most)
    weights = spark.sparkContext.broadcast(train(training, text, vocabulary))
    known = spark.sparkContext.broadcast(vocabulary)
    copy = F.xxhash64(text).alias("copy")
    rare = docs.select(F.col(doc).alias("doc"), copy, F.col(text)).mapInArrow(
        _rare_tokens(known), f"doc {docs.schema[doc].dataType.simpleString()}, copy long, token long, n long")
    seen = F.coalesce("c", F.lit(0))
    sums = rare.join(counts.select("token", F.col("n").alias("c")), "token", "left").groupBy("doc", "copy").agg(
        F.sum("n").alias("all"), F.sum(F.col("n") * F.log10(seen + 1)).alias("log"),
        F.sum(F.when(seen > 0, F.col("n")).otherwise(0)).alias("found"))
    own = docs.select(F.col(doc).alias("doc"), copy, _frequent_part(text, known, weights).alias("own"))
    # Rows that repeat a document with its text have added up; each gets its share.
    share = F.coalesce(F.col("own.rare") / F.col("all"), F.lit(0.0))
    log = F.coalesce("log", F.lit(0.0)) * share
    return own.join(sums, (own["doc"].eqNullSafe(sums["doc"])) & (own["copy"] == sums["copy"]), "left").select(
        own["doc"].alias(doc), F.col("own.n").alias("n_tokens"),
        (F.col("own.n") - F.col("own.rare") + F.round(F.coalesce("found", F.lit(0)) * share)).cast("long").alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("own.base") + log - F.col("own.n") * float(np.log10(vocabulary.tokens + vocabulary.distinct + 1))).alias("base_score"),
        (F.col("own.model") + log).alias("score"))


def language_report(docs: DataFrame) -> DataFrame:
    """Scores of all documents by a model that a seventh of the ids is held out from."""
    scored = score_texts(docs.select("doc_id", "text"), docs.where(~held_out("doc_id", 7)))
    return scored.withColumn("held_out", held_out("doc_id", 7))
