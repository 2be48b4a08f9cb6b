"""Join documents whose sets of word shingles have a high Jaccard similarity.

Equal sets are one set. MinHash signatures bring sets that may be similar into
one neighbourhood; there an exact join with set-relation skipping finds the
links. It keeps index lists of the sets' rarest shingles with the position of
each, skips the parts of a list whose sizes or positions cannot reach the
threshold, and lets a set take over the answers of a similar one: what that one
is already connected with isn't compared again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotline.llm.arrays import LOWER, NOT_SPACE, U64, Words, mix, texts
from depotline.llm.components import connected
from depotline.session import run_folder

_BANDS = 48


def signature_rows(percent: int) -> int:
    """Minima per signature, so that a pair at the threshold shares none of them with a probability of 1e-8 at most."""
    return max(1, int(np.log(1 - 1e-8 ** (1 / _BANDS)) / np.log(min(percent, 99) / 100)))


def shingle_sets(column: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Pieces of the column as (first row, offsets of the sets, their distinct shingles in order)."""
    for i, j, data, offs in texts(column):
        text, h = Words(LOWER[data], offs, NOT_SPACE).shingles(size)
        order = np.lexsort((h, text))
        text, h = text[order], h[order]
        new = np.ones(len(h), bool)
        new[1:] = (text[1:] != text[:-1]) | (h[1:] != h[:-1])
        text, h = text[new], h[new]
        yield i, np.searchsorted(text, np.arange(j - i + 1)), h


def _describe(size: int, rows: int):
    """A set's size, an identifier of its content and its signatures (none for an empty set)."""
    factors = (mix(np.arange(1, _BANDS * rows + 1, dtype=U64)) >> U64(32)).astype(np.uint32) | np.uint32(1)

    def run(column: pa.Array) -> pa.Array:
        counts, ids, bands = [], [], []
        for _, offs, h in shingle_sets(column, size):
            n = np.diff(offs)
            full = np.flatnonzero(n)
            begins = offs[:-1][full]
            name = np.zeros(len(n), U64)
            sign = np.zeros((len(n), _BANDS), U64)
            if len(full):
                name[full] = mix(np.add.reduceat(mix(h), begins) + n[full].astype(U64))
                low = (h >> U64(16)).astype(np.uint32)
                for b in range(_BANDS):
                    key = np.full(len(full), U64(b))
                    for factor in factors[b * rows: (b + 1) * rows]:
                        key = mix(key + np.minimum.reduceat(low * factor, begins))
                    sign[full, b] = key
            counts.append(n)
            ids.append(name.view(np.int64))
            bands += [row if k else row[:0] for row, k in zip(sign.view(np.int64), n)]
        join = lambda x: pa.array(np.concatenate(x) if x else [], pa.int64())
        return pa.StructArray.from_arrays([join(counts), join(ids), pa.array(bands, pa.list_(pa.int64()))], ["n", "id", "bands"])

    return F.arrow_udf(run, "n long, id long, bands array<long>").asNondeterministic()


def link_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the number of the first set that it is connected with by links.

    Two sets are linked if ``100 * common >= percent * union``.
    """
    k = len(sets)
    root = np.arange(k)
    if k < 2:
        return root
    values, inverse, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rare = np.empty(len(values), np.int64)
    rare[np.argsort(often, kind="stable")] = np.arange(len(values))
    size = np.array([len(s) for s in sets])
    ranked = [np.sort(x) for x in np.split(rare[inverse], np.cumsum(size)[:-1])]
    order = np.argsort(size, kind="stable")
    lists: dict[int, list[tuple[int, int]]] = {}
    last = -1  # the set whose answers the next one tries to take over
    apart = False  # whether the sets so far may form more than one component

    def linked(a: int, b: int) -> bool:
        common = len(np.intersect1d(ranked[a], ranked[b], assume_unique=True))
        return 100 * common >= percent * (size[a] + size[b] - common)

    def unite(a: int, b: int) -> None:
        low, high = sorted((root[a], root[b]))
        root[root == high] = low

    for x in order.tolist():
        n = int(size[x])
        if last >= 0 and linked(last, x):
            unite(last, x)
        else:
            apart = last >= 0
        seen: set[int] = set()
        # A smaller set needs this share of this one, so a link shows among the first shingles.
        prefix = n - -(-percent * n // 100) + 1
        for at, shingle in enumerate(ranked[x][:prefix].tolist()):
            held = lists.setdefault(shingle, [])
            own = root[x]
            if not apart:
                held.append((x, at))
                continue
            for y, where in reversed(held):
                m = int(size[y])
                if 100 * m < percent * n:
                    break  # all further ones are smaller still
                if y in seen or root[y] == own:
                    continue
                most = min(n - at, m - where)
                if (100 + percent) * most < percent * (n + m):
                    continue
                seen.add(y)
                if linked(x, y):
                    unite(x, y)
                    own = root[x]
            held.append((x, at))
        last = x
    return root


def grouped_rows(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Rows that are equal in the first ``keys`` columns, of batches sorted by them."""
    held: list[pa.RecordBatch] = []
    key = None
    for batch in batches:
        if not batch.num_rows:
            continue
        cols = np.stack([np.asarray(batch.column(i)) for i in range(keys)], 1)
        cuts = [0, *(np.flatnonzero((cols[1:] != cols[:-1]).any(1)) + 1).tolist(), len(cols)]
        for a, b in zip(cuts, cuts[1:]):
            if held and tuple(cols[a]) != key:
                yield pa.Table.from_batches(held)
                held = []
            key = tuple(cols[a])
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def _join_groups(rows: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (``a``, ``b``) that connect the sets of each (``place``, ``block``) as all of its links do."""
    def run(batches):
        for group in grouped_rows(batches, 2):
            ids = group["id"].to_numpy()
            _, first = np.unique(ids, return_index=True)
            if len(first) < 2:
                continue
            sets = []
            for _, offs, h in shingle_sets(group["body"].take(first), size):
                sets += np.split(h, offs[1:-1])
            root = link_sets(sets, percent)
            other = np.flatnonzero(root != np.arange(len(root)))
            if len(other):
                yield pa.RecordBatch.from_arrays([pa.array(ids[first][other]), pa.array(ids[first][root[other]])], names=["a", "b"])

    return (rows.select("place", "block", "id", "body").repartition("place", "block")
            .sortWithinPartitions("place", "block").mapInArrow(run, "a long, b long"))


def _neighbourhoods(distinct: DataFrame) -> DataFrame:
    """Sets with the smallest id (``place``) that shared signatures reach.

    A few signatures unite most copies of one text; the others are then
    compared between what is still apart, so large groups of copies stay cheap.
    """
    now = distinct.select("id", "doc", "copy", "bands", F.col("id").alias("place"))
    for start, count in ((1, 6), (7, _BANDS - 6)):
        signs = now.select("place", F.explode(F.slice("bands", start, count)).alias("sign")).repartition("sign").distinct()
        centre = signs.groupBy("sign").agg(F.min("place").alias("centre"), F.max("place").alias("last")).where("centre != last")
        links = signs.join(centre, "sign").where("place != centre").select("place", "centre").distinct()
        found = connected(links, "place", "centre").withColumnRenamed("id", "place")
        now = now.join(found, "place", "left").withColumn("place", F.coalesce("component", "place")).drop("component")
    return now.drop("bands")


def _may_be_among(keys: DataFrame, bits: int = 1 << 26):
    """Condition on a key, a long number, that holds for all of ``keys`` and few others.

    It looks up one bit of a bitmap whose size is fixed, so it lets more of the
    others through where there are more keys.
    """
    page = 1 << 15  # bits of one bitmap as Spark builds them
    spot = F.pmod(F.col("key"), F.lit(bits))
    pages = keys.groupBy(F.floor(spot / page).cast("int").alias("page")).agg(
        F.bitmap_construct_agg((spot % page).cast("long")).alias("bitmap")).collect()
    marked = np.zeros((bits // page, page // 8), np.uint8)
    for row in pages:
        marked[row["page"]] = np.frombuffer(row["bitmap"], np.uint8)
    marked = keys.sparkSession.sparkContext.broadcast(marked.ravel())

    def run(key: pa.Array) -> pa.Array:
        at = key.to_numpy() % bits
        return pa.array((marked.value[at >> 3] >> (at & 7)) & 1 == 1)

    return F.arrow_udf(run, "boolean")


def similar_groups(docs: DataFrame, *, doc: str = "doc_id", text: str = "text", size: int = 4, percent: int = 85,
                   block: int = 2000) -> DataFrame:
    """One row per document: ``doc``, ``n_shingles`` and ``component_id``.

    Documents are linked if their sets of distinct ``size``-word shingles have
    at least ``percent`` per cent of their union in common; ``component_id`` is
    the smallest id that links reach. Texts without words have an empty set and
    are linked with nothing; a repeated row of one id counts as one document.
    A neighbourhood of more than ``block`` sets is joined in blocks.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "similar-sets")
    described = docs.select(F.col(doc).alias("doc"), F.xxhash64(text).alias("copy"), _describe(size, signature_rows(percent))(text).alias("set"))
    described.select("doc", "copy", "set.*").write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")
    # A row with an id stands for its set if there is one.
    one = F.min(F.struct(F.isnull("doc").alias("unnamed"), "doc", "copy")).alias("one")
    (sets.where("n > 0").groupBy("id").agg(one, F.first("bands").alias("bands"))
     .select("id", "one.doc", "one.copy", "bands").write.parquet(f"{folder}/distinct"))
    near = _neighbourhoods(spark.read.parquet(f"{folder}/distinct"))
    near.join(near.groupBy("place").agg(F.count("*").alias("members")).where("members > 1"), "place").write.parquet(f"{folder}/near")
    near = spark.read.parquet(f"{folder}/near").withColumn("blocks", F.ceil(F.col("members") / block).cast("int"))
    # Most texts are near no other one; only those that may be wanted are sent through the join.
    wanted = _may_be_among(near.select(F.xxhash64("doc", "copy").alias("key")))
    bodies = docs.select(F.col(doc).alias("doc"), F.xxhash64(text).alias("copy"), F.col(text).alias("body"))
    bodies = bodies.where(wanted(F.xxhash64("doc", "copy")))
    # Rows without an id can repeat a text any number of times; one of them is enough.
    unnamed = bodies.where("doc is null").dropDuplicates(["copy"]).drop("doc").join(near.where("doc is null"), "copy")
    bodies = bodies.join(near, ["doc", "copy"]).unionByName(unnamed)
    # The first set of a place goes to all of its blocks and ties them together.
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    everywhere = F.sequence(F.lit(0), F.col("blocks") - 1)
    first = bodies.withColumn("block", F.explode(F.when(F.col("id") == F.col("place"), everywhere).otherwise(F.array(own))))
    _join_groups(first, size, percent).write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    large = near.where("blocks > 1")
    if not large.isEmpty():
        # In places of several blocks, what isn't connected with the first set yet is compared with every block.
        found = connected(links)
        state = large.select("id", "place", "blocks").join(found, "id", "left").withColumn("component", F.coalesce("component", "id"))
        main = state.where("id = place").select("place", F.col("component").alias("main"))
        rest = state.join(main, "place").where("component != main").select("id", "place", "blocks")
        rest.write.parquet(f"{folder}/rest")
        rest = spark.read.parquet(f"{folder}/rest")
        chunks = rest.groupBy("place").agg(F.ceil(F.count("*") / block).cast("int").alias("chunks"))
        chunk = F.pmod(F.xxhash64("id", F.lit(1)), F.col("chunks")).cast("int")
        to = lambda a, b: (a * F.col("chunks") + b).cast("int")
        many = bodies.where("blocks > 1").join(chunks, "place")
        against = many.withColumn("block", F.explode(F.transform(F.sequence(F.lit(0), F.col("chunks") - 1), lambda c: to(own, c))))
        asked = many.join(rest.select("id"), "id", "left_semi").withColumn(
            "block", F.explode(F.transform(everywhere, lambda b: to(b, chunk))))
        _join_groups(against.unionByName(asked), size, percent).write.parquet(f"{folder}/more")
        links = links.unionByName(spark.read.parquet(f"{folder}/more"))
    group = connected(links).withColumnRenamed("component", "group")
    member = sets.select("doc", "n", "id").join(group, "id", "left").withColumn(
        "group", F.when(F.col("n") > 0, F.coalesce("group", "id")))
    least = member.where("n > 0").groupBy("group").agg(F.min("doc").alias("least"))
    return member.join(least, "group", "left").select(
        F.col("doc").alias(doc), F.col("n").alias("n_shingles"), F.coalesce("least", "doc").alias("component_id"))
