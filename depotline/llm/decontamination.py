"""Find benchmark passages in documents with a Wu-Manber search over words.

The test strings are the windows of ten consecutive words of every benchmark
item. A shift table, indexed by the hash of two adjacent words, tells how far
the search may jump without missing a string; where it says zero, the two words
select the strings that end with them, and a comparison of all words decides.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from depotline.llm.arrays import ALPHANUMERIC, LOWER, U64, Words, mix, texts

FOUND = T.StructType([
    T.StructField("n_words", T.LongType()), T.StructField("hits", T.ArrayType(T.LongType())),
    T.StructField("items", T.ArrayType(T.StringType())),
])
_STRIPE = 256


def words_of(data: np.ndarray, offs: np.ndarray) -> Words:
    """Lower-cased runs of letters, digits and characters beyond ASCII."""
    return Words(LOWER[data], offs, ALPHANUMERIC)


class _Length:
    """Shift table and suffix buckets of the test strings of one length in words."""

    def __init__(self, strings: np.ndarray, owners: list[np.ndarray]):
        self.size = m = strings.shape[1]
        self.block = b = min(2, m)
        ends = [self._hash(strings[:, j - b + 1: j + 1]) for j in range(b - 1, m)]
        order = np.argsort(ends[-1], kind="stable")
        self.strings, self.owners, self.suffix = strings[order], [owners[i] for i in order], ends[-1][order]
        self.bits = max(10, int(8 * len(strings) * m).bit_length())
        self.shift = np.full(1 << self.bits, m - b + 1, np.int64)
        for j, h in enumerate(ends):
            np.minimum.at(self.shift, h >> U64(64 - self.bits), m - b - j)

    @staticmethod
    def _hash(words: np.ndarray) -> np.ndarray:
        return mix(words[:, 0] * U64(3) + words[:, -1])

    def search(self, h: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Last word and string number of every occurrence that stays inside one text.

        The words are cut into stripes that are searched side by side.
        """
        n, m = len(h), self.size
        at = np.arange(m - 1, n, _STRIPE)
        stop = np.minimum(at + _STRIPE, n)
        maybe, key = [], []
        while len(at):
            k = self._hash(np.stack([h[at - self.block + 1], h[at]], 1))
            jump = self.shift[k >> U64(64 - self.bits)]
            maybe.append(at[jump == 0])
            key.append(k[jump == 0])
            at = at + np.maximum(jump, 1)
            going = at < stop
            at, stop = at[going], stop[going]
        if not maybe:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        ends, k = np.concatenate(maybe), np.concatenate(key)
        same = text[ends - m + 1] == text[ends]
        ends, k = ends[same], k[same]
        low, high = np.searchsorted(self.suffix, k), np.searchsorted(self.suffix, k, "right")
        out = []
        while len(ends):
            left = low < high
            ends, low, high = ends[left], low[left], high[left]
            if len(ends):
                alike = (self.strings[low] == h[ends[:, None] + np.arange(1 - m, 1)]).all(1)
                out.append((ends[alike], low[alike]))
                low = low + 1
        if not out:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return np.concatenate([x[0] for x in out]), np.concatenate([x[1] for x in out])


def _tables(items: list[tuple[str, str]], window: int) -> list[_Length]:
    """Search tables of a block of benchmark items, one for each length of test string."""
    by_size: dict[int, dict[bytes, set[str]]] = {}
    for name, text in items:
        raw = np.frombuffer(text.encode(), np.uint8)
        h = words_of(raw, np.array([0, len(raw)])).hash
        m = min(window, len(h))
        for i in range(len(h) - m + 1) if m else ():
            by_size.setdefault(m, {}).setdefault(h[i: i + m].tobytes(), set()).add(name)
    return [_Length(np.frombuffer(b"".join(found), U64).reshape(-1, m), [sorted(x) for x in found.values()])
            for m, found in sorted(by_size.items())]


def _search(tables: list[_Length], column: pa.Array, before: pa.Array | None) -> pa.Array:
    """``FOUND`` of each text; ``before`` holds what earlier blocks of items found."""
    counts, hits, items = [], [], []
    for _, _, data, offs in texts(column):
        w = words_of(data, offs)
        hit, found = np.zeros(len(w.hash) + 1, np.int64), [set() for _ in w.count]
        for table in tables:
            ends, which = table.search(w.hash, w.text)
            np.add.at(hit, ends - table.size + 1, 1)
            np.add.at(hit, ends + 1, -1)
            for pair in np.unique(w.text[ends] * len(table.owners) + which).tolist():
                text, string = divmod(pair, len(table.owners))
                found[text].update(table.owners[string])
        hit = np.cumsum(hit[:-1]) > 0
        begins = np.cumsum(w.count) - w.count
        marked = np.flatnonzero(hit)
        cuts = np.searchsorted(marked, [*begins, len(hit)])
        counts += w.count.tolist()
        hits += [marked[a:b] - c for a, b, c in zip(cuts, cuts[1:], begins)]
        items += found
    if before is not None:
        for i, old in enumerate(before.to_pylist()):
            hits[i], items[i] = np.union1d(hits[i], old["hits"]).astype(int), items[i] | set(old["items"])
    return pa.StructArray.from_arrays(
        [pa.array(counts, pa.int64()), pa.array(hits, pa.list_(pa.int64())),
         pa.array([sorted(x) for x in items], pa.list_(pa.string()))], ["n_words", "hits", "items"])


def item_blocks(benchmark: DataFrame, item: str, text: str, limit: int):
    """The benchmark in blocks of about ``limit`` characters, so that each one can be broadcast."""
    block, size = [], 0
    rows = benchmark.select(F.col(item).cast("string"), text).dropna()
    for name, words in rows.toLocalIterator():
        block.append((name, words))
        size += len(words)
        if size >= limit:
            yield block
            block, size = [], 0
    if block:
        yield block


def _searcher(docs: DataFrame, block: list[tuple[str, str]], window: int, again: bool = False):
    tables = docs.sparkSession.sparkContext.broadcast(_tables(block, window))

    def first(column: pa.Array) -> pa.Array:
        return _search(tables.value, column, None)

    def more(column: pa.Array, before: pa.Array) -> pa.Array:
        return _search(tables.value, column, before)

    return F.arrow_udf(more if again else first, FOUND).asNondeterministic()


def find_benchmark_words(
    docs: DataFrame, benchmark: DataFrame, into: str, *, text: str = "text", item: str = "item_id",
    item_text: str = "text", window: int = 10, block_chars: int = 8_000_000,
) -> DataFrame:
    """Add a struct ``into`` to ``docs``: ``n_words``, ``hits`` and ``items``.

    ``hits`` are the numbers (from 0) of the words that lie in an occurrence of
    a window of ``window`` consecutive words of an item; an item of fewer words
    is one window. ``items`` are the ids of the items with such an occurrence,
    sorted as strings. Items without an id or without words match nothing, and
    repeated items count once. A null or empty text has no words. The documents
    are searched where they lie, without a shuffle; a benchmark of more than
    ``block_chars`` characters is searched in as many passes as it has blocks.
    """
    blocks = item_blocks(benchmark, item, item_text, block_chars)
    docs = docs.withColumn(into, _searcher(docs, next(blocks, []), window)(text))
    for block in blocks:
        docs = docs.withColumn(into, _searcher(docs, block, window, again=True)(text, into))
    return docs


def digest(values: Column) -> Column:
    """SHA-256 of an array of strings joined by commas."""
    return F.sha2(F.array_join(values, ","), 256)


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document with its count of words, of hit words and of items found."""
    found = find_benchmark_words(docs.select("doc_id", "text"), benchmark, "found")
    return found.select(
        "doc_id", "found.n_words", F.size("found.hits").cast("long").alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"), digest(F.col("found.items")).alias("items_sha256"),
        (F.size("found.hits") > 0).alias("contaminated"))
