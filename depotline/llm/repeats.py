"""Remove long byte strings that also occur earlier in the corpus.

Every window of ``length`` bytes is filed under the smallest hash of the short
strings in it, so equal windows meet whichever document they are in. Stretches
of windows that are equal as a whole are settled by their hash. Equal windows
also agree before or behind the string that files them; stretches that do so
with another one go to an index for repetitive text: a run-compressed
Burrows-Wheeler transform. At the head of each of its runs the length of the
match with the preceding suffix is measured; streaming through the text, every
other length follows from the one before it. Long matches mark equal windows,
of which the earliest stays.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotline.llm.arrays import U64, mix, running_hash, span_hash, texts
from depotline.session import run_folder

_GRAM = 16
_STRETCH = 128
_NONE = -(1 << 63)


def _eights(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number, with zeros after the end."""
    k = np.concatenate([data, np.zeros(8, np.uint8)]).astype(U64)
    for step in (1, 2, 4):
        k = (k[:-step] << U64(8 * step)) | k[step:]
    return k[: len(data)]


def _grams(data: np.ndarray) -> np.ndarray:
    """Hash of the short string that begins at each position."""
    eight = np.concatenate([_eights(data), np.zeros(8, U64)])
    return mix(eight[:-8] * U64(0x9E3779B97F4A7C15) + mix(eight[8:]))


def stretches(data: np.ndarray, offs: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows filed together: text number, first window, number of windows, file, content hash
    and whether the string that files them occurs twice, so that windows may repeat inside the run."""
    n = len(data)
    none = tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, U64, U64, np.int64))
    if n < length:
        return none
    low = gram = _grams(data)
    width, reach = length - _GRAM + 1, 1
    while 2 * reach <= width:
        low = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    if reach < width:
        low = np.minimum(low[: reach - width], low[width - reach:])
    windows = np.maximum(np.diff(offs) - length + 1, 0)
    text = np.repeat(np.arange(len(windows)), windows)
    if not len(text):
        return none
    at = np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows) + offs[:-1][text]
    low = low[at]
    new = np.ones(len(text), bool)
    new[1:] = (low[1:] != low[:-1]) | (text[1:] != text[:-1])
    begins = np.flatnonzero(new)
    inside = np.arange(len(text)) - np.repeat(begins, np.diff([*begins, len(text)]))
    begins = np.flatnonzero(inside % _STRETCH == 0)
    count = np.diff([*begins, len(text)])
    start = at[begins]
    content = span_hash(running_hash(data), start, start + count + length - 1)
    across = np.arange(width)
    head = gram[start[:, None] + across].argmin(1)
    tail = gram[(start + count - 1)[:, None] + across[::-1]].argmin(1)
    twice = (start + head != start + count - 1 + width - 1 - tail).astype(np.int64)
    return text[begins], start - offs[:-1][text[begins]], count, low[begins], content, twice


def _file(length: int):
    """The earliest stretch of each content in every batch: ``file``, ``content``, ``doc``, ``span``, ``twice``.

    ``span`` holds the first window and, in its last eight bits, their number.
    """
    def run(batches):
        for batch in batches:
            ids, parts = np.asarray(batch.column(0)), []
            for i, _, data, offs in texts(batch.column(1), 1 << 16):
                text, start, count, file, content, twice = stretches(data, offs, length)
                parts.append((file.view(np.int64), content.view(np.int64), ids[i + text], start << 8 | count, twice))
            cols = [np.concatenate(x) for x in zip(*parts)]
            if parts and len(cols[0]):
                order = np.lexsort((cols[3], cols[2], cols[1], cols[0]))
                cols = [c[order] for c in cols]
                first = np.ones(len(order), bool)
                first[1:] = (cols[0][1:] != cols[0][:-1]) | (cols[1][1:] != cols[1][:-1])
                yield pa.RecordBatch.from_arrays([pa.array(c[first]) for c in cols], names=["file", "content", "doc", "span", "twice"])

    return run


def _ranked(key: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions in order of their keys, which have so many bits, and each one's rank; equal keys share it."""
    n = len(key)
    low = n.bit_length()
    if bits + low < 64:  # sorting numbers that hold their position is several times faster than sorting positions
        both = np.sort(key << low | np.arange(n))
        order, key = both & ((1 << low) - 1), both >> low
    else:
        order = np.argsort(key, kind="stable")
        key = key[order]
    rank = np.empty(n, np.int64)
    rank[order] = np.cumsum(np.concatenate([[False], key[1:] != key[:-1]]))
    return order, rank


class RunIndex:
    """Run-compressed Burrows-Wheeler transform of some short strings, with their match lengths."""

    def __init__(self, strings: list[bytes]):
        size = np.array([len(s) for s in strings])
        self.begins = np.cumsum(size) - size
        self.data = np.frombuffer(b"".join(strings), np.uint8)
        n = len(self.data)
        left = np.repeat(self.begins + size, size) - np.arange(n)
        self.left = left
        # Order the suffixes by their first 4, 8, 16 ... bytes; a string's end sorts first.
        padded = np.concatenate([self.data.astype(np.int64) + 1, np.zeros(3, np.int64)])
        key = np.zeros(n, np.int64)
        for k in range(4):
            key = key << 9 | np.where(left > k, padded[k: n + k], 0)
        self.suffixes, rank = _ranked(key, 36)
        known = 4
        while known < size.max():
            after = np.zeros(n, np.int64)
            far = np.flatnonzero(left > known)
            after[far] = rank[far + known] + 1
            bits = n.bit_length()
            self.suffixes, rank = _ranked(rank << bits | after, 2 * bits)
            known *= 2
        before = self.suffixes - 1
        last = np.where(np.isin(self.suffixes, self.begins), -1 - np.arange(n), self.data[before].astype(np.int64))
        #: Where the transform's runs begin; equal letters inside a run lead to neighbours again.
        self.heads = np.flatnonzero(np.concatenate([[True], last[1:] != last[:-1]]))

    def matches(self) -> np.ndarray:
        """For each position, how far its suffix agrees with the one before it in order."""
        n = len(self.data)
        a, b = self.suffixes[self.heads[self.heads > 0]], self.suffixes[self.heads[self.heads > 0] - 1]
        most = np.minimum(self.left[a], self.left[b])
        found, going = np.zeros(len(a), np.int64), np.arange(len(a))
        eight = _eights(self.data)
        while len(going):
            x = eight[np.minimum(a[going] + found[going], n - 1)] ^ eight[np.minimum(b[going] + found[going], n - 1)]
            same = np.zeros(len(going), np.int64)
            for k in range(8):
                same += x < U64(1 << 8 * k)
            found[going] += same
            going = going[(same == 8) & (found[going] < most[going])]
        found = np.minimum(found, most)
        # The letter before a head differs, so its length is measured; a position
        # whose successor isn't a head agrees one byte less far than the one before.
        sampled = np.full(n, -1, np.int64)
        sampled[self.suffixes[0]] = 0
        sampled[a] = found
        source = np.maximum.accumulate(np.where(sampled >= 0, np.arange(n), -1))
        return sampled[source] - (np.arange(n) - source)

    def first_windows(self, windows: np.ndarray, length: int) -> np.ndarray:
        """Marks the first of all equal windows; string i has ``windows[i]`` of them, in order of precedence."""
        is_window = np.zeros(len(self.data), bool)
        string = np.repeat(np.arange(len(windows)), windows)
        at = self.begins[string] + np.arange(len(string)) - np.repeat(np.cumsum(windows) - windows, windows)
        is_window[at] = True
        kind = np.cumsum(self.matches()[self.suffixes] < length)
        here = is_window[self.suffixes]
        kind, where = kind[here], self.suffixes[here]
        first = np.zeros(len(self.data), bool)
        first[np.minimum.reduceat(where, np.flatnonzero(np.concatenate([[True], kind[1:] != kind[:-1]])))] = True
        return first[at]


def may_share(file: np.ndarray, data: np.ndarray, offs: np.ndarray, length: int) -> np.ndarray:
    """Marks the strings that can hold a window equal to another one of their file.

    Equal windows hold the string that files them at the same place, so they
    agree in half a window before it or behind it. A string without it, as when
    windows are filed by their own hash, is marked if its file holds another.
    """
    before = (length - _GRAM + 1) // 2
    behind = length - _GRAM - before + 1
    row = np.repeat(np.arange(len(file)), np.diff(offs))
    name = mix(file.view(U64))
    at = np.flatnonzero(_grams(data) == file.view(U64)[row])
    at = at[at + _GRAM <= offs[row[at] + 1]]
    prefix = running_hash(data)
    left, right = at[at - before >= offs[row[at]]], at[at + _GRAM + behind <= offs[row[at] + 1]]
    lone = np.setdiff1d(np.arange(len(file)), row[at])
    owner = np.concatenate([row[left], row[right], lone])
    key = np.concatenate([mix(span_hash(prefix, left - before, left) + name[row[left]]),
                          mix(span_hash(prefix, right + _GRAM, right + _GRAM + behind) ^ name[row[right]]), name[lone]])
    _, kind, times = np.unique(key, return_inverse=True, return_counts=True)
    out = np.zeros(len(file), bool)
    out[owner[times[kind] > 1]] = True
    return out


def _settle(length: int, limit: int = 1 << 15):
    """First windows among the strings of each file, as spans of windows that stay."""
    def solve(rows: list[tuple]) -> pa.RecordBatch:
        rows.sort(key=lambda r: (r[0], r[1], r[2] >> 8))
        count = np.array([r[2] & 255 for r in rows])
        first = RunIndex([r[3] for r in rows]).first_windows(count, length)
        row = np.repeat(np.arange(len(rows)), count)
        window = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        begin = first.copy()
        begin[1:] &= ~(first[:-1] & (row[1:] == row[:-1]))
        end = first.copy()
        end[:-1] &= ~(first[1:] & (row[1:] == row[:-1]))
        a, b = np.flatnonzero(begin), np.flatnonzero(end)
        doc, start = np.array([r[1] for r in rows]), np.array([r[2] >> 8 for r in rows])
        return pa.RecordBatch.from_arrays(
            [pa.array(doc[row[a]]), pa.array((start[row[a]] + window[a]) << 8 | (window[b] - window[a] + 1))], names=["doc", "span"])

    def settled(parts: list[pa.RecordBatch]):
        """Spans of some whole files."""
        table = pa.Table.from_batches(parts).combine_chunks()
        file, body = np.asarray(table["file"]), table["body"].combine_chunks()
        share = np.concatenate([np.zeros(0, bool), *(may_share(file[i:j], data, offs, length)
                                                     for i, j, data, offs in texts(body, 1 << 62))])
        yield from table.filter(pa.array(~share)).select(["doc", "span"]).to_batches()
        held, size, last = [], 0, None
        for row in zip(*(c.to_pylist() for c in table.filter(pa.array(share)).columns)):
            if size >= limit and row[0] != last:
                yield solve(held)
                held, size = [], 0
            last = row[0]
            held.append(row)
            size += len(row[3])
        if held:
            yield solve(held)

    def run(batches):
        held = []
        for batch in batches:
            if not batch.num_rows:
                continue
            file = np.asarray(batch.column(0))
            # The last file may go on in the next batch.
            cut = int(np.flatnonzero(file != file[-1])[-1]) + 1 if file[0] != file[-1] else 0
            if held and (cut or held[-1].column(0)[-1].as_py() != file[0]):
                yield from settled([*held, batch.slice(0, cut)])
                held = []
            elif cut:
                yield from settled([batch.slice(0, cut)])
            held.append(batch.slice(cut))
        if held:
            yield from settled(held)

    return run


def _strings(length: int, large: int, most: int = 200_000):
    """Bytes of the stretches to settle; those of a large file go window by window, equal ones once per ``most`` windows."""
    names = ["file", "doc", "span", "body"]

    def single(found: list[tuple]) -> pa.RecordBatch:
        doc, start, count = (np.array(c, np.int64) for c in list(zip(*found))[:3])
        data = np.frombuffer(b"".join(f[3] for f in found), np.uint8)
        inside = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        size = count + length - 1
        at = np.repeat(np.cumsum(size) - size, count) + inside
        doc, span = np.repeat(doc, count), (np.repeat(start, count) + inside) << 8 | 1
        file = span_hash(running_hash(data), at, at + length).view(np.int64)
        order = np.lexsort((span, doc, file))
        order = order[np.concatenate([[True], np.diff(file[order]) != 0])]
        body = np.lib.stride_tricks.sliding_window_view(data, length)[at[order]]
        ends = pa.py_buffer(np.arange(len(order) + 1, dtype=np.int32) * np.int32(length))
        body = pa.Array.from_buffers(pa.binary(), len(order), [None, ends, pa.py_buffer(body.tobytes())])
        return pa.RecordBatch.from_arrays([pa.array(file[order]), pa.array(doc[order]), pa.array(span[order]), body], names=names)

    def run(batches):
        for batch in batches:
            rows, found, windows = [], [], 0
            for doc, text, asked in zip(*(c.to_pylist() for c in batch.columns)):
                data = text.encode()
                for item in asked:
                    start, count, file = item["span"] >> 8, item["span"] & 255, item["file"]
                    body = data[start: start + count + length - 1]
                    if item["many"] <= large:
                        rows.append((file, doc, item["span"], body))
                        continue
                    found.append((doc, start, count, body))
                    windows += count
                    if windows >= most:
                        yield single(found)
                        found, windows = [], 0
            if found:
                yield single(found)
            for i in range(0, len(rows), 50_000):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows[i: i + 50_000]), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                    names=names)

    return run


def keep_mask(size: int, spans: np.ndarray, length: int) -> np.ndarray:
    """Bytes of a text that no repeated window covers, given the spans of windows that are first."""
    windows = size - length + 1
    if windows <= 0:
        return np.ones(size, bool)
    edge = np.zeros(size + 2, np.int64)
    np.add.at(edge, spans >> 8, 1)
    np.add.at(edge, (spans >> 8) + (spans & 255), -1)
    again = np.flatnonzero(np.cumsum(edge[:windows]) == 0)
    cover = np.zeros(size + 1, np.int64)
    np.add.at(cover, again, 1)
    np.add.at(cover, again + length, -1)
    return np.cumsum(cover[:size]) == 0


def _cut(length: int):
    def run(text: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for value, own in zip(text, spans):
            data = (value.as_py() or "").encode()
            keep = keep_mask(len(data), np.asarray(own.values if own.is_valid else [], np.int64), length)
            gone = np.flatnonzero(np.diff(np.concatenate([[True], keep]).astype(np.int8)) == -1)
            out.append({"n_bytes": len(data), "n_removed": int((~keep).sum()), "n_spans": len(gone),
                        "kept": np.frombuffer(data, np.uint8)[keep].tobytes()})
        return pa.array(out, pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]))

    return F.arrow_udf(run, "n_bytes long, n_removed long, n_spans long, kept binary").asNondeterministic()


def _told_apart(own: DataFrame, folder: str) -> DataFrame:
    """Number the rows anew, in the order of their ids, if texts share an id (``doc``)."""
    spark, copy = own.sparkSession, F.xxhash64("text")
    own.select("doc", copy.alias("copy")).distinct().write.parquet(f"{folder}/ids")
    ids = spark.read.parquet(f"{folder}/ids")
    if ids.groupBy("doc").count().where("count > 1").isEmpty():
        return own
    (ids.repartitionByRange("doc", "copy").sortWithinPartitions("doc", "copy")
     .withColumn("number", F.monotonically_increasing_id()).write.parquet(f"{folder}/numbers"))
    return (own.withColumn("copy", copy).join(spark.read.parquet(f"{folder}/numbers"), ["doc", "copy"])
            .select("id", F.col("number").alias("doc"), "text"))


def without_repeats(docs: DataFrame, *, doc: str = "doc_id", text: str = "text", length: int = 100, large: int = 20_000) -> DataFrame:
    """One row per document: ``doc``, ``n_bytes``, ``n_removed``, ``n_spans`` and the bytes ``kept``.

    Removes each byte of a text in UTF-8 that lies in a string of ``length``
    bytes which starts earlier too: in a document with a smaller id, or further
    ahead in the same one. Ids are whole numbers; rows without one come first,
    different texts with one id follow each other, and rows that repeat an id
    with its text are treated alike. A null text is empty. Files of more than ``large``
    different stretches are settled window by window.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "repeats")
    own = _told_apart(docs.select(F.col(doc).alias("id"), F.coalesce(F.col(doc).cast("long"), F.lit(_NONE)).alias("doc"),
                                  F.coalesce(text, F.lit("")).alias("text")), folder)
    filed = own.select("doc", "text").mapInArrow(_file(length), "file long, content long, doc long, span long, twice long").repartition("file")
    first = filed.groupBy("file", "content").agg(F.min(F.struct("doc", "span", "twice")).alias("first"))
    many = first.select("file", "first.doc", "first.span", (
        F.count("*").over(Window.partitionBy("file")) + F.col("first.twice")).alias("many"))
    (many.groupBy("doc").agg(
        F.collect_list(F.when(F.col("many") == 1, F.col("span"))).alias("spans"),
        F.collect_list(F.when(F.col("many") > 1, F.struct("span", "file", "many"))).alias("asked"))
     .write.parquet(f"{folder}/filed"))
    filed = spark.read.parquet(f"{folder}/filed")
    (own.join(filed.where(F.size("asked") > 0).select("doc", "asked"), "doc").select("doc", "text", "asked")
     .mapInArrow(_strings(length, large), "file long, doc long, span long, body binary")
     .repartition("file").sortWithinPartitions("file")
     .mapInArrow(_settle(length), "doc long, span long").write.parquet(f"{folder}/settled"))
    settled = spark.read.parquet(f"{folder}/settled").groupBy("doc").agg(F.collect_list("span").alias("more"))
    empty = F.array().cast("array<long>")
    spans = filed.select("doc", "spans").join(settled, "doc", "left").select(
        "doc", F.concat("spans", F.coalesce("more", empty)).alias("spans"))
    return own.join(spans, "doc", "left").select(
        F.col("id").alias(doc), _cut(length)("text", "spans").alias("cut")).select(doc, "cut.*")


def repeats_report(docs: DataFrame) -> DataFrame:
    """One row per document with what was removed and a checksum of the rest."""
    return without_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
