"""Rearrange texts so that a model learns to fill in their middle.

A text is cut between two of its tokens into prefix, middle and suffix. Where
token n of a text ends is looked up in a learned rank index: straight lines
through the offsets, each as long as its largest error allows, predict the
offset, and a stored residual of one byte puts it right. So every boundary of a
text is at hand for the price of a byte, however often the text is cut.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotline.llm.arrays import NOT_SPACE, texts

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


def token_ends(data: np.ndarray, offs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where tokens end, in characters from the start of their text, and how many each text has.

    A token is a word with the white space before it; white space at the end is one more.
    """
    inside = NOT_SPACE[data]
    last = np.ones(len(data), bool)
    last[:-1] = inside[:-1] & ~inside[1:]
    last[offs[1:][offs[1:] > offs[:-1]] - 1] = True
    ends = np.flatnonzero(last) + 1
    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    count = np.diff(np.searchsorted(ends, offs, "right"))
    return characters[ends] - np.repeat(characters[offs[:-1]], count), count


class RankIndex:
    """Offsets of many lists, each rising from 0, as lines with residuals of one byte."""

    def __init__(self, offsets: np.ndarray, count: np.ndarray, longest: int = 4096, error: int = 127):
        self.begins = np.cumsum(count) - count
        n = len(offsets)
        # Every list is cut into lines of equal length; where one misses an offset by too much, its halves follow.
        self.first = np.zeros(0, np.int64)
        self.start, self.rise, self.run = (np.zeros(0, np.int64) for _ in range(3))
        self.residuals = np.zeros(n, np.int8)
        pieces = -(-count // longest)
        piece = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        first = np.repeat(self.begins, pieces) + piece * longest
        size = np.minimum(longest, np.repeat(self.begins + count, pieces) - first)
        while len(first):
            rank = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            at = np.repeat(first, size) + rank
            start, run = offsets[first], np.maximum(size - 1, 1)
            rise = offsets[first + size - 1] - start
            off = offsets[at] - np.repeat(start, size) - rank * np.repeat(rise, size) // np.repeat(run, size)
            good = np.maximum.reduceat(np.abs(off), np.cumsum(size) - size) <= error
            held = np.repeat(good, size)
            self.residuals[at[held]] = off[held]
            for name, value in (("first", first), ("start", start), ("rise", rise), ("run", run)):
                setattr(self, name, np.concatenate([getattr(self, name), value[good]]))
            first, size = first[~good], size[~good]
            half = size // 2
            first, size = np.concatenate([first, first + half]), np.concatenate([half, size - half])
        order = np.argsort(self.first)
        self.first, self.start, self.rise, self.run = (x[order] for x in (self.first, self.start, self.rise, self.run))

    def offset(self, item: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """The offset after ``rank`` entries of list ``item``; 0 before the first."""
        at = self.begins[item] + rank - 1
        out, some = np.zeros(len(at), np.int64), rank > 0
        at = at[some]
        line = np.searchsorted(self.first, at, "right") - 1
        out[some] = self.start[line] + (at - self.first[line]) * self.rise[line] // self.run[line] + self.residuals[at]
        return out


def _cuts():
    """Tokens of a text and the characters before its two cuts, which two random numbers choose."""
    def run(text: pa.Array, one: pa.Array, two: pa.Array) -> pa.Array:
        draws, out = np.stack([one.to_numpy(), two.to_numpy()]), np.zeros((3, len(text)), np.int64)
        for i, j, data, offs in texts(text):
            ends, n = token_ends(data, offs)
            index, cut = RankIndex(ends, n), np.sort(draws[:, i:j] % (n + 1), 0)
            out[:, i:j] = n, *(index.offset(np.arange(j - i), c) for c in cut)
        return pa.StructArray.from_arrays([pa.array(x) for x in out], ["n", "first", "second"])

    return F.arrow_udf(run, "n long, first long, second long").asNondeterministic()


def fill_in_middle(docs: DataFrame, *, doc: str = "doc_id", text: str = "text", seed: int = 42, percent: int = 50,
                   suffix_first: int = 80) -> DataFrame:
    """One row per document: ``doc``, ``n``, ``form``, ``prefix_chars``, ``middle_chars``, ``output``.

    Of the texts ``percent`` per cent are rearranged, the others stay ``plain``,
    as do empty ones and those that hold one of the three markers. Of the
    rearranged ones ``suffix_first`` per cent start with the suffix (``spm``),
    the others with the prefix (``psm``). Seed and id alone decide, so repeated
    rows and reruns agree, and all rows without an id draw alike. A null text is
    empty. Other columns are ignored.
    """
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc).cast("string"), F.lit(""))), 256)
    draw = [F.conv(F.substring(key, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]
    own = docs.select(F.col(doc), F.coalesce(F.col(text), F.lit("")).alias("body"), F.array(*draw).alias("draw"))
    cut = own.withColumn("cut", _cuts()("body", F.col("draw")[0], F.col("draw")[1]))
    marked = reduce(Column.__or__, [F.contains("body", F.lit(m)) for m in (PREFIX, SUFFIX, MIDDLE)])
    form = (F.when((F.col("body") == "") | marked | (F.col("draw")[2] % 100 >= percent), "plain")
            .when(F.col("draw")[3] % 100 < suffix_first, "spm").otherwise("psm"))
    first, second = F.col("cut.first").cast("int"), F.col("cut.second").cast("int")
    prefix = F.substring("body", F.lit(1), first)
    middle = F.substring("body", first + 1, second - first)
    suffix = F.substring("body", second + 1, F.length("body"))
    marks = {m: F.lit(m) for m in (PREFIX, SUFFIX, MIDDLE)}
    output = (F.when(F.col("form") == "plain", F.col("body"))
              .when(F.col("form") == "psm", F.concat(marks[PREFIX], prefix, marks[SUFFIX], suffix, marks[MIDDLE], middle))
              .otherwise(F.concat(marks[SUFFIX], suffix, marks[PREFIX], prefix, marks[MIDDLE], middle)))
    moved = F.col("form") != "plain"
    return cut.withColumn("form", form).select(
        F.col(doc), F.col("cut.n").alias("n"), "form", F.when(moved, F.col("cut.first")).alias("prefix_chars"),
        F.when(moved, F.col("cut.second") - F.col("cut.first")).alias("middle_chars"), output.alias("output"))


def restored(output: str = "output", form: str = "form") -> Column:
    """The original text of a rearranged one."""
    part = "(?s)^{}(.*?){}(.*?){}(.*)$".format
    return (F.when(F.col(form) == "psm", F.regexp_replace(output, part(PREFIX, SUFFIX, MIDDLE), "$1$3$2"))
            .when(F.col(form) == "spm", F.regexp_replace(output, part(SUFFIX, PREFIX, MIDDLE), "$2$3$1"))
            .otherwise(F.col(output)))


def infill_report(docs: DataFrame) -> DataFrame:
    """One row per document with checksums of its rearranged and its restored text."""
    return fill_in_middle(docs).select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                                       F.sha2(restored(), 256).alias("restored_sha256"))
