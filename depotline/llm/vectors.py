"""Find all near-duplicate embeddings by comparing them inside cells around pivots.

A vector lives in the cell of the pivot that is most similar to it. It is also
sent to each earlier cell that reaches closer to it than similar vectors can be
apart, so every pair of similar vectors meets, and does so once. Large cells are
compared in blocks. Equal vectors stand for one, with their number as weight.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotline.llm.arrays import U64, mix
from depotline.llm.components import connected
from depotline.llm.setjoin import grouped_rows
from depotline.session import run_folder


def matrices(column: pa.Array):
    """(rows, matrix in double precision) for each length of vector; null vectors are left out."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    size = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    begins = np.cumsum(size) - size
    for d in np.unique(size[size > 0]).tolist():
        rows = np.flatnonzero(size == d)
        yield rows, flat[begins[rows][:, None] + np.arange(d)]


def unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _describe():
    """A hash of the vector's values and its length; no length for vectors that can't be compared."""
    def run(column: pa.Array) -> pa.Array:
        code, size = np.zeros(len(column), np.int64), np.zeros(len(column), np.int32)
        for rows, x in matrices(column):
            with np.errstate(all="ignore"):
                fine = np.isfinite(x).all(1) & (np.abs(x).max(1) > 0)
            rows, x = rows[fine], x[fine] + 0.0  # -0 becomes 0
            weight = mix(np.arange(1, x.shape[1] + 1, dtype=U64)) | U64(1)
            code[rows] = mix((mix(x.view(U64)) * weight).sum(1, dtype=U64)).view(np.int64)
            size[rows] = x.shape[1]
        return pa.StructArray.from_arrays([pa.array(code), pa.array(size, mask=size == 0)], ["code", "size"])

    return F.arrow_udf(run, "code long, size int").asNondeterministic()


def choose_pivots(column: pa.Array, least: float) -> dict[int, np.ndarray]:
    """For each length those of the vectors that are too far apart to share similar vectors."""
    out = {}
    for _, x in matrices(column):
        x, kept = unit(x).astype(np.float32), 0
        for row in x:
            if not kept or (x[:kept] @ row).max() < 2 * least * least - 1:
                x[kept] = row
                kept += 1
        out[x.shape[1]] = x[:kept].copy()
    return out


def _cells(pivots, least: float, part: int = 256):
    """The vector's own cell and the earlier ones that may hold vectors similar to it."""
    reach = np.sqrt(1 - min(least, 1.0) ** 2)

    def run(column: pa.Array) -> pa.Array:
        home, others = np.zeros(len(column), np.int32), [np.zeros(0, np.int32)] * len(column)
        for rows, x in matrices(column):
            p = pivots.value.get(x.shape[1])
            if p is None:
                continue
            x = unit(x).astype(np.float32)
            for i in range(0, len(rows), part):
                near = x[i: i + part] @ p.T
                own = near.argmax(1)
                # The sine of the angle to the border between two cells, times the distance of their pivots.
                beyond = near.max(1, keepdims=True) - near
                apart = np.sqrt(np.maximum(2 - 2 * (p[own] @ p.T), 0))
                sent = (beyond <= reach * apart + 1e-4) & (np.arange(len(p)) < own[:, None])
                home[rows[i: i + part]] = own
                for row, to in zip(rows[i: i + part], sent):
                    others[row] = np.flatnonzero(to).astype(np.int32)
        return pa.StructArray.from_arrays([pa.array(home), pa.array(others, pa.list_(pa.int32()))], ["home", "others"])

    return F.arrow_udf(run, "home int, others array<int>").asNondeterministic()


def unite(root: np.ndarray, one: np.ndarray, two: np.ndarray) -> None:
    """Let linked rows have the same root, the smallest one."""
    while True:
        a, b = root[one], root[two]
        apart = a != b
        if not apart.any():
            return
        one, two, a, b = one[apart], two[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root[:] = root[root]


def _compare(least: float, part: int = 256):
    """Number of links, and a connected vector, of the vectors of two blocks that link with each other."""
    def run(batches):
        for group in grouped_rows(batches, 3):
            i, j = group["i"][0].as_py(), group["j"][0].as_py()
            ids, copies, block = (group[c].to_numpy() for c in ("id", "copies", "block"))
            (_, x), = matrices(group["vector"])
            x = unit(x)
            rough, slack = x.astype(np.float32), 1e-7 * (x.shape[1] + 2)  # more than single precision can be off
            left, right = np.flatnonzero(block == i), np.flatnonzero(block == j)
            links, root, across = np.zeros(len(ids), np.int64), np.arange(len(ids)), rough[right].T
            for s in range(0, len(left), part):
                cosine = rough[left[s: s + part]] @ across
                a, b = np.nonzero(cosine >= least - slack)
                one, two, close = left[s + a], right[b], cosine[a, b] < least + slack
                linked = ~close
                for at in np.array_split(np.flatnonzero(close), close.sum() // 65536 + 1):
                    linked[at] = np.einsum("ij,ij->i", x[one[at]], x[two[at]]) >= least
                if i == j:
                    linked &= one < two
                one, two = one[linked], two[linked]
                np.add.at(links, one, copies[two])
                np.add.at(links, two, copies[one])
                unite(root, one, two)
            some = links > 0
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[some]), pa.array(links[some]), pa.array(ids[root[some]])], names=["id", "links", "root"])

    return run


def near_vectors(vectors: DataFrame, *, vec: str = "vec_id", vector: str = "embedding", label: str = "label",
                 least: float = 0.98, block: int = 4096) -> DataFrame:
    """One row per vector: ``vec``, ``n_links``, ``component_id`` and ``kept``.

    Vectors of one label and one length are linked if their cosine is at least
    ``least``; all links are found. Vectors without a label, null or zero vectors
    and those with null or non-finite values link with nothing. Cells hold about
    ``block`` vectors of a label, and larger ones are compared in blocks of that size.
    """
    spark, folder = vectors.sparkSession, run_folder(vectors.sparkSession, "near-vectors")
    own = vectors.select(F.col(vec).alias("id"), F.col(label).alias("label"), _describe()(vector).alias("d"))
    own.select("id", "label", "d.*").write.parquet(f"{folder}/codes")
    codes = spark.read.parquet(f"{folder}/codes")
    same = ["label", "size", "code"]
    (codes.where("label is not null and size is not null and id is not null").groupBy(same)
     .agg(F.min("id").alias("id"), F.count("*").alias("copies")).write.parquet(f"{folder}/distinct"))
    distinct = spark.read.parquet(f"{folder}/distinct")
    values = vectors.select(F.col(vec).alias("id"), F.col(vector).alias("vector")).dropDuplicates(["id"])
    # Codes are random numbers, so the smallest ones are a sample: one pivot for each block of the largest label.
    lengths = distinct.groupBy("label", "size").agg(F.count("*").alias("n")).groupBy("size").agg(
        F.max("n").alias("most"), F.sum("n").alias("total")).where(F.col("most") > block)
    sample = distinct.join(F.broadcast(lengths), "size").where(
        (F.col("code") / 2.0 ** 64 + 0.5) * F.col("total") * block < F.col("most"))
    found = values.join(sample.select("id"), "id", "left_semi").orderBy("id").select("vector").toArrow() if least > 0 else None
    pivots = spark.sparkContext.broadcast(choose_pivots(found["vector"], least) if found else {})
    (values.join(distinct.select("id", "label", "size", "copies"), "id").withColumn("cells", _cells(pivots, least)("vector"))
     .write.parquet(f"{folder}/rows"))
    rows = spark.read.parquet(f"{folder}/rows")
    cells = F.concat(F.array("cells.home"), "cells.others")
    cell = ["label", "size", "cell"]
    guest = F.col("cell") != F.col("cells.home")
    count = lambda what: F.ceil(F.sum(what.cast("int")) / block).cast("int")
    (rows.select("label", "size", "cells", F.explode(cells).alias("cell")).groupBy(cell)
     .agg(count(~guest).alias("homes"), count(guest).alias("guests")).where("homes > 0")
     .withColumn("place", F.monotonically_increasing_id()).write.parquet(f"{folder}/cells"))
    # Blocks of a cell's own vectors meet each other and themselves; its guests' blocks, numbered after them, meet only those.
    placed = rows.withColumn("cell", F.explode(cells)).join(spark.read.parquet(f"{folder}/cells"), cell)
    number = F.when(guest, F.col("homes") + F.pmod(F.xxhash64("id"), F.col("guests"))).otherwise(F.pmod(F.xxhash64("id"), F.col("homes")))
    last = F.when(guest, F.col("homes")).otherwise(F.col("homes") + F.col("guests")) - 1
    placed = placed.withColumn("block", number.cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), last)))
    (placed.select("place", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "id", "copies", "vector")
     .repartition("place", "i", "j").sortWithinPartitions("place", "i", "j")
     .mapInArrow(_compare(least), "id long, links long, root long").write.parquet(f"{folder}/links"))
    found = spark.read.parquet(f"{folder}/links")
    group = connected(found, "id", "root").withColumnRenamed("id", "first")
    links = found.groupBy(F.col("id").alias("first")).agg(F.sum("links").alias("links"))
    classes = (distinct.select(*same, F.col("id").alias("first"), "copies").join(links, "first", "left").join(group, "first", "left"))
    return codes.join(classes, same, "left").select(
        F.col("id").alias(vec), F.coalesce(F.coalesce("links", F.lit(0)) + F.col("copies") - 1, F.lit(0)).alias("n_links"),
        F.coalesce("component", "first", "id").alias("component_id"),
        F.coalesce("component", "first", "id").eqNullSafe(F.col("id")).alias("kept"))
