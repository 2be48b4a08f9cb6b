"""Pack tokenised documents into sequences of a fixed length.

Lengths are at most the sequence length, so a table of how many pieces have each
length describes the whole packing problem, whatever the corpus size. The driver
solves that table: pairs that fill a sequence exactly, and other sets that the
dominance criterion of Martello and Toth proves to be part of some best packing,
are fixed first; best fit, longest first, places the rest. The pieces are then
matched with the places by their rank among the pieces of their length.
"""

from __future__ import annotations

import base64
import os
import zlib
from bisect import bisect_left, insort
from collections import Counter
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from depotline.session import run_folder

#: Texts that byte_bpe_50k turns into one id, wherever they stand.
_WHOLE = {"<|endoftext|>": 50256}
#: How it cuts the rest of a text before it merges bytes.
_CUT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=1)
def _encoder(ranks: str):
    """Token ids of a text as little-endian 32-bit numbers."""
    import tiktoken

    with open(ranks, "rb") as lines:
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding("bytes", pat_str=_CUT, mergeable_ranks=table, special_tokens=_WHOLE)
    return lambda text: np.array(encoding.encode(text, allowed_special="all"), "<u4").tobytes()


def token_pieces(docs: DataFrame, ranks: str, *, doc: str = "doc_id", text: str = "text", length: int = 1024,
                 end: int = 2, keep_ids: bool = True) -> DataFrame:
    """Tokenise whole texts, add the id ``end`` and cut what is longer than ``length``.

    All pieces but the first have exactly ``length`` tokens. Returns ``doc``,
    ``piece``, ``start``, ``length``, ``ids_crc32``, ``ids`` (if asked for) and
    the pair ``part``, ``rank`` that numbers the pieces of each length.
    """
    kind = docs.schema[doc].dataType
    fields = [T.StructField(doc, kind), T.StructField("piece", T.IntegerType())] + [T.StructField(n, T.LongType()) for n in (
        "start", "length", "ids_crc32", "part", "rank")]
    if keep_ids:
        fields.append(T.StructField("ids", T.BinaryType()))
    last = np.array([end], "<u4").tobytes()

    def cut(batches):
        encode, seen, part = _encoder(ranks), Counter(), TaskContext.get().partitionId()
        for batch in batches:
            rows, cols = [], [[] for _ in range(7)]
            for i, value in enumerate(batch.column(1)):
                ids = encode(value.as_py() or "") + last
                n = len(ids) // 4
                head = n % length or length
                for k, start in enumerate([0, *range(head, n, length)]):
                    stop = head if k == 0 else start + length
                    own = ids[4 * start: 4 * stop]
                    rows.append(i)
                    for c, v in zip(cols, (k, start, stop - start, zlib.crc32(own), part, seen[stop - start], own)):
                        c.append(v)
                    seen[stop - start] += 1
            arrays = [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(cols[0], pa.int32())]
            arrays += [pa.array(c, pa.int64()) for c in cols[1:6]]
            if keep_ids:
                arrays.append(pa.array(cols[6], pa.binary()))
            yield pa.RecordBatch.from_arrays(arrays, names=[f.name for f in fields])

    return docs.select(doc, text).mapInArrow(cut, T.StructType(fields))


def plan_packing(counts: dict[int, int], size: int) -> list[tuple[int, int, int, int, int]]:
    """Where pieces go, given how many there are of each length.

    Returns rows (length, first rank, pieces, first sequence, offset): the pieces
    of that length with ranks from ``first rank`` on lie one in each of as many
    sequences, from ``first sequence`` on, at ``offset``.
    """
    left = {n: c for n, c in counts.items() if c > 0}
    lengths, used, rows, sequences = sorted(left), Counter(), [], 0

    def put(n: int, count: int, first: int, offset: int) -> None:
        rows.append((n, used[n], count, first, offset))
        used[n] += count
        left[n] -= count
        if not left[n]:
            del left[n]
            lengths.remove(n)

    # Dominance: the longest piece with the longest partner that fits is part of
    # some best packing if the partner fills the sequence, or if no two of the
    # remaining pieces fit beside it. Without a partner it stays alone.
    open_bins: dict[int, list[list[int]]] = {}
    for n in sorted(lengths, reverse=True):
        while n in left:
            room = size - n
            at = bisect_left(lengths, room + 1) - 1
            partner = lengths[at] if at >= 0 else 0
            if partner == n and left[n] == 1:
                partner = lengths[at - 1] if at else 0
            if not partner:
                first, count = sequences, left[n]
                put(n, count, first, 0)
                sequences += count
                continue
            smallest = lengths[0]
            second = smallest if left[smallest] - (smallest == n) > 1 else next(
                (x for x in lengths[1:2]), size)
            if partner + n != size and smallest + second <= room:
                break
            count = left[n] // 2 if partner == n else min(left[n], left[partner])
            first = sequences
            sequences += count
            put(n, count, first, 0)
            put(partner, count, first, n)
    # Best fit, longest first; sequences with equal room are handled together.
    rooms: list[int] = []

    def add(room: int, first: int, count: int) -> None:
        if room and count:
            if room not in open_bins:
                open_bins[room] = []
                insort(rooms, room)
            open_bins[room].append([first, count])

    while left:
        n = lengths[-1]
        at = bisect_left(rooms, n)
        if at == len(rooms):
            # As many new sequences as the pieces of this length fill by themselves.
            each = size // n
            full, rest = divmod(left[n], each)
            first = sequences
            sequences += full + (rest > 0)
            for k in range(each):
                if full + (k < rest):
                    put(n, full + (k < rest), first, k * n)
            add(size - each * n, first, full)
            add(size - rest * n, first + full, int(rest > 0))
            continue
        room = rooms[at]
        first, count = open_bins[room].pop()
        if not open_bins[room]:
            del open_bins[room]
            rooms.pop(at)
        each = room // n
        full, rest = min(divmod(left[n], each), (count, 0))
        if full == 0:
            taken, depth = 1, rest
        else:
            taken, depth = full, each
        for k in range(depth):
            put(n, taken, first, size - room + k * n)
        add(room - depth * n, first, taken)
        add(room, first + taken, count - taken)
    return rows


def pack(pieces: DataFrame, size: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the pieces that ``token_pieces`` made.

    ``pieces`` must be a written table, since it is read more than once.
    """
    spark = pieces.sparkSession
    each = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = each.withColumn("before", F.sum("n").over(
        Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)))
    counts = {r.length: r.n for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    by_length: dict[int, list[np.ndarray]] = {}
    for n, *row in plan_packing(counts, size):
        by_length.setdefault(n, []).append(row)
    plan = spark.sparkContext.broadcast({n: np.array(rows).T for n, rows in by_length.items()})

    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        n, r = np.asarray(length), np.asarray(rank)
        sequence, offset = np.zeros(len(n), np.int64), np.zeros(len(n), np.int64)
        for k in np.unique(n):
            at = np.flatnonzero(n == k)
            start, _, first, where = plan.value[k]
            row = np.searchsorted(start, r[at], "right") - 1
            sequence[at], offset[at] = first[row] + r[at] - start[row], where[row]
        return pa.StructArray.from_arrays([pa.array(sequence), pa.array(offset)], ["sequence_id", "offset"])

    placed = F.arrow_udf(place, "sequence_id long, offset long").asNondeterministic()
    ranked = pieces.join(before.drop("n"), ["length", "part"]).withColumn(
        "place", placed("length", F.col("rank") + F.coalesce("before", F.lit(0))))
    return ranked.select(*[c for c in pieces.columns if c not in ("part", "rank")], "place.sequence_id", "place.offset")


def pack_documents(docs: DataFrame, ranks: str | None = None, *, size: int = 1024, keep_ids: bool = True) -> DataFrame:
    """Tokenise and pack ``docs``; ``ranks`` is the path of the tokenizer's rank file.

    By default that is ``byte_bpe_50k.tiktoken`` in the folder TOKENIZER_DIR. A
    null or empty text is a piece of one token, the end mark.
    """
    spark = docs.sparkSession
    ranks = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    folder = run_folder(spark, "token-pieces")
    token_pieces(docs, ranks, length=size, keep_ids=keep_ids).write.parquet(folder)
    return pack(spark.read.parquet(folder), size)


def packing_report(docs: DataFrame) -> DataFrame:
    """One row per piece with its place, and a checksum in place of its ids."""
    return pack_documents(docs, keep_ids=False)
