"""Rule out documents whose characters or words don't look like any language's.

Fixed rules come first: too few words, or too many in passages that repeat. The
documents that pass them give every language a reference: how often each class
of characters and each of its most common words occurs. A document stays if both
of its own histograms are near one language's, by Jensen-Shannon distance; one
too short to have a telling histogram stays too.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotline.llm.arrays import LOWER, NOT_SPACE, U64, Words, mix, running_hash, span_hash, texts
from depotline.session import run_folder

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
#: Character classes: 0 other signs, 1 lower case, 2 upper case, 3 digits, 4 beyond ASCII, 5 white space, 6 . and ,, 7 ! and ?, 8 symbols.
_CLASS = np.zeros(256, np.int64)
for _k, _bytes in enumerate((range(97, 123), range(65, 91), range(48, 58), range(128, 256), b" \t\n\v\f\r", b".,", b"!?", b"#*$%&|<>"), 1):
    _CLASS[list(_bytes)] = _k
_CLASSES = 9
_STATS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _again(key: np.ndarray, first: bool) -> np.ndarray:
    """Marks keys that occur more than once: all of them, or all but the ``first`` of each."""
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    out = np.zeros(len(key), bool)
    out[order[1:][same]] = True
    if first:
        out[order[:-1][same]] = True
    return out


class Texts:
    """Words, character classes and the counts of the fixed rules of some texts."""

    def __init__(self, data: np.ndarray, offs: np.ndarray, window: int = 5):
        n = len(offs) - 1
        self.words = w = Words(data, offs, NOT_SPACE)
        starts = (data & 0xC0) != 0x80
        owner = np.repeat(np.arange(n), np.diff(offs))
        count = lambda marked: np.bincount(owner[marked], minlength=n)
        line_end = np.flatnonzero(data == 10)
        begin = np.union1d(offs[:-1], line_end + 1)
        end = np.append(begin[1:], len(data))
        # A line's end isn't part of it; lines without a word don't count.
        end = end - np.isin(end - 1, line_end)
        full = np.searchsorted(w.start, begin) < np.searchsorted(w.start, end)
        begin, end = begin[full], end[full]
        text = np.searchsorted(offs, begin, "right") - 1
        line = mix(span_hash(running_hash(data), begin, end) + mix(text.astype(U64)))
        windows = max(0, len(w.hash) - window + 1)
        key = mix(w.text[:windows].astype(U64))
        for k in range(window):
            key = mix(key + w.hash[k: k + windows])
        whole = np.flatnonzero(w.text[:windows] == w.text[window - 1:])
        cover = np.zeros(len(w.hash) + 1, np.int64)
        found = whole[_again(key[whole], True)]
        np.add.at(cover, found, 1)
        np.add.at(cover, found + window, -1)
        repeated = np.cumsum(cover[:-1]) > 0
        self.stats = np.stack([w.count, count(NOT_SPACE[data] & starts), count(_SYMBOL[data]),
                               np.bincount(text[_again(line, False)], minlength=n), np.bincount(w.text[repeated], minlength=n)])
        self.classes = np.bincount(owner[starts] * _CLASSES + _CLASS[data[starts]], minlength=n * _CLASSES).reshape(n, _CLASSES)

    def failed(self) -> np.ndarray:
        """Texts that the fixed rules reject."""
        words, repeated = self.stats[0], self.stats[4]
        return (words < 10) | (100 * repeated > 20 * words)


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance, from 0 to 1, of histograms in the last axis."""
    p = p / np.maximum(p.sum(-1, keepdims=True), 1)
    q = q / np.maximum(q.sum(-1, keepdims=True), 1)
    middle = (p + q) / 2
    part = lambda x: np.where(x > 0, x * np.log2(np.where(x > 0, x, 1) / np.where(middle > 0, middle, 1)), 0).sum(-1)
    return np.sqrt(np.clip((part(p) + part(q)) / 2, 0, 1))


@dataclass
class Reference:
    """A language's histograms: of character classes, and of its common words with all others as one."""

    classes: np.ndarray
    words: np.ndarray
    counts: np.ndarray


def _counts(batches):
    """Character classes and lower-case words of each language, in the texts that pass the fixed rules."""
    for batch in batches:
        languages = batch.column(0).dictionary_encode()
        code, names = languages.indices.to_numpy(zero_copy_only=False), languages.dictionary
        for i, j, data, offs in texts(batch.column(1)):
            t = Texts(data, offs)
            own, good = code[i:j].astype(np.int64), ~t.failed()
            words = Words(LOWER[data], offs, NOT_SPACE)
            held = good[words.text]
            for language in np.unique(own[good]):
                word, n = np.unique(words.hash[held & (own == language)[words.text]], return_counts=True)
                classes = t.classes[good & (own == language)].sum(0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([names[language].as_py()] * (len(word) + _CLASSES), pa.string()),
                     pa.array(np.repeat([True, False], [len(word), _CLASSES])),
                     pa.array(np.concatenate([word.view(np.int64), np.arange(_CLASSES)])),
                     pa.array(np.concatenate([n, classes]))], names=["lang", "is_word", "key", "n"])


def language_references(docs: DataFrame, *, text: str = "text", lang: str = "lang", common: int = 64,
                        least: float = 0.01) -> dict[str, Reference]:
    """References of the languages that hold at least ``least`` of all words, which can't be more than 1 / ``least``."""
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "language-counts")
    (docs.where(F.col(lang).isNotNull()).select(F.col(lang).cast("string"), text)
     .mapInArrow(_counts, "lang string, is_word boolean, key long, n long")
     .groupBy("lang", "is_word", "key").agg(F.sum("n").alias("n")).write.parquet(folder))
    counted = spark.read.parquet(folder)
    words = counted.where("is_word").groupBy("lang").agg(F.sum("n").alias("all"))
    total = words.agg(F.sum("all")).collect()[0][0] or 0
    place = F.row_number().over(Window.partitionBy("lang", "is_word").orderBy(F.desc("n"), "key"))
    top = counted.withColumn("place", place).where(F.col("place") <= common).join(words.where(F.col("all") >= least * total), "lang")
    found: dict[str, list] = {}
    for row in top.orderBy("lang", "key").collect():
        found.setdefault(row["lang"], []).append(row)
    out = {}
    for name, rows in found.items():
        key, n = np.array([(r["key"], r["n"]) for r in rows if r["is_word"]]).T
        classes = np.zeros(_CLASSES)
        for r in rows:
            if not r["is_word"]:
                classes[r["key"]] = r["n"]
        out[name] = Reference(classes, key.view(U64), np.append(n, rows[0]["all"] - n.sum()))
    return out


def _judge(references: dict[str, Reference], limits: tuple[float, float], least: tuple[int, int]):
    """The counts of the fixed rules, what they say, and the distances from the nearest language."""
    every = np.unique(np.concatenate([r.words for r in references.values()])) if references else np.zeros(0, U64)

    def run(text: pa.Array, lang: pa.Array) -> pa.Array:
        out = np.zeros((len(_STATS), len(text)), np.int64)
        failed, near = np.zeros(len(text), bool), np.zeros((2, len(text)))
        for i, j, data, offs in texts(text):
            t = Texts(data, offs)
            out[:, i:j], failed[i:j] = t.stats, t.failed()
            if not references:
                continue
            words = Words(LOWER[data], offs, NOT_SPACE)
            at = np.minimum(np.searchsorted(every, words.hash), len(every) - 1)
            known = every[at] == words.hash
            times = np.bincount(words.text[known] * len(every) + at[known], minlength=(j - i) * len(every)).reshape(j - i, -1)
            apart = []
            for r in references.values():
                own = times[:, np.searchsorted(every, r.words)]
                own = np.column_stack([own, words.count - own.sum(1)])
                apart.append((distance(t.classes, r.classes), distance(own, r.counts)))
            # The nearest language is the one that exceeds its limits least.
            apart = np.array(apart)
            best = (apart / np.array(limits)[:, None]).max(1).argmin(0)
            near[:, i:j] = apart[best, :, np.arange(j - i)].T
        telling = (out[0] >= least[0]) & (out[1] >= least[1])
        unknown = [x is not None and x not in references for x in lang.to_pylist()]
        kept = ~failed & (~telling | np.array(unknown, bool) | (near <= np.array(limits)[:, None]).all(0))
        return pa.StructArray.from_arrays(
            [*map(pa.array, out), pa.array(failed), pa.array(near[0]), pa.array(near[1]), pa.array(kept)],
            [*_STATS, "base_failed", "class_distance", "word_distance", "kept"])

    schema = ", ".join(f"{s} long" for s in _STATS) + ", base_failed boolean, class_distance double, word_distance double, kept boolean"
    return F.arrow_udf(run, schema).asNondeterministic()


def judge_texts(docs: DataFrame, *, doc: str = "doc_id", text: str = "text", lang: str = "lang", limits: tuple[float, float] = (0.25, 0.5),
                least: tuple[int, int] = (30, 100)) -> DataFrame:
    """One row per document: ``doc``, the counts, ``base_failed``, both distances and ``kept``.

    A document fails the fixed rules with fewer than 10 words, or if more than a
    fifth of them lie in passages of five words that the text repeats. Of the
    others those stay whose character classes and common words are within
    ``limits`` of one language's. Texts under ``least`` (words, characters in
    them) aren't judged, nor are those of a language too rare for a reference; a
    text without a language may be near any. A null text is empty; every row is
    judged by itself, so ids may repeat or lack. Other columns are ignored.
    """
    found = _judge(language_references(docs, text=text, lang=lang), limits, least)(F.col(text), F.col(lang).cast("string"))
    return docs.select(F.col(doc), found.alias("found")).select(doc, "found.*")
