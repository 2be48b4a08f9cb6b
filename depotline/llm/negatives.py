"""Mine hard negatives for training an embedding model.

A hard negative of an anchor and one of its positives is a row with another
label that scores almost as high as the positive. Vectors become whole numbers,
so scores are exact. Anchors and rows are cut into blocks, and every pair of
blocks is one tile: a Strassen product of integer matrices. A tile keeps only
the best rows of each anchor, first of its own label, then of the other labels
inside the window under each positive; the best of all tiles are the answer.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotline.llm.setjoin import grouped_rows
from depotline.session import run_folder

#: Scaled vectors are shorter than the root of this, so that no score reaches it.
MOST = 1 << 48
_BEST = "anchor long, slot int, id long, score long"


def product(a: np.ndarray, b: np.ndarray, leaf: int = 16) -> np.ndarray:
    """Matrix product by Strassen's seven products of halves; odd sides are padded with a zero."""
    if min(*a.shape, b.shape[1]) <= leaf:
        return a @ b
    rows, columns = len(a), b.shape[1]
    a, b = (np.pad(x, [(0, n % 2) for n in x.shape]) for x in (a, b))
    (a11, a12), (a21, a22) = (np.hsplit(x, 2) for x in np.vsplit(a, 2))
    (b11, b12), (b21, b22) = (np.hsplit(x, 2) for x in np.vsplit(b, 2))
    p = product(a11 + a22, b11 + b22, leaf)
    q = product(a21 + a22, b11, leaf)
    r = product(a11, b12 - b22, leaf)
    s = product(a22, b21 - b11, leaf)
    t = product(a11 + a12, b22, leaf)
    u = product(a21 - a11, b11 + b12, leaf)
    v = product(a12 - a22, b21 + b22, leaf)
    return np.block([[p + s - t + v, r + t], [q + s, p - q + r + u]])[:rows, :columns]


def best_under(scores: np.ndarray, fits: np.ndarray, ids: np.ndarray, high: np.ndarray, low: np.ndarray,
               most: int) -> tuple[np.ndarray, ...]:
    """For each row and each of its windows the ``most`` best fitting columns: row, window, id and score.

    A window holds the scores from ``low`` to ``high``; equal scores go by the smaller id.
    """
    some = fits & (scores >= low.min(1, keepdims=True)) & (scores <= high.max(1, keepdims=True))
    row, column = np.nonzero(some)
    score = scores[row, column]
    order = np.lexsort((ids[column], -score, row))
    row, column, score = row[order], column[order], score[order]
    place = row * (2 * MOST) - score
    first = np.searchsorted(place, np.arange(len(scores))[:, None] * (2 * MOST) - high)
    at = first[:, :, None] + np.arange(most)
    inside = at < np.searchsorted(row, np.arange(len(scores)), "right")[:, None, None]
    at = np.where(inside, at, 0)
    if len(row):
        inside &= score[at] >= low[:, :, None]
    anchor, window, _ = np.nonzero(inside)
    at = at[inside]
    return anchor, window, ids[column[at]], score[at]


def _solve(most: int, percent: int | None):
    """The best rows of each anchor in a tile: of its label, or of others in the windows under its positives."""
    def run(batches):
        for tile in grouped_rows(batches, 4):
            vectors = tile["vector"].combine_chunks()
            x = vectors.flatten().to_numpy().reshape(len(vectors), tile["size"][0].as_py())
            ids, asks = tile["id"].to_numpy(), tile["asks"].to_numpy()
            label = tile["label"].combine_chunks().dictionary_encode().indices.to_numpy()
            a, b = np.flatnonzero(asks), np.flatnonzero(~asks)
            if not len(a) or not len(b):
                continue
            scores = product(x[a], x[b].T)
            same = label[a][:, None] == label[b]
            if percent is None:
                fits = same & (ids[a][:, None] != ids[b])
                kth = max(0, len(b) - most)
                low = np.partition(np.where(fits, scores, -MOST), kth, 1)[:, kth: kth + 1]
                high = np.full_like(low, MOST)
            else:
                tops = tile["positives"].take(pa.array(a)).to_pylist()
                high = np.array([t + [-MOST] * (most - len(t)) for t in tops])
                low, fits = -(-percent * high // 100), ~same
                low[high == -MOST] = MOST
            row, slot, found, score = best_under(scores, fits, ids[b], high, low, most)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[a][row]), pa.array(slot, pa.int32()), pa.array(found), pa.array(score)],
                names=["anchor", "slot", "id", "score"])

    return run


def _best(anchors: DataFrame, rows: DataFrame, keys: list[str], most: int, percent: int | None, block: int) -> DataFrame:
    """Compare anchors with the rows that are equal in ``keys``, tile by tile, and merge what the tiles found."""
    count = lambda df, size, name: df.groupBy(keys).agg(F.ceil(F.count("*") / size).cast("int").alias(name))
    blocks = count(anchors, max(1, block // 4), "down").join(count(rows, block, "across"), keys)
    own = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    asking = anchors.join(blocks, keys).withColumn("i", own("down")).withColumn("j", every("across"))
    asked = rows.join(blocks, keys).withColumn("j", own("across")).withColumn("i", every("down"))
    part = F.hash(*keys)
    columns = ["size", part.alias("part"), "i", "j", "id", "label", "vector", "positives"]
    tiles = (asking.select(*columns, F.lit(True).alias("asks"))
             .unionByName(asked.withColumn("positives", F.lit(None).cast("array<long>")).select(*columns, F.lit(False).alias("asks"))))
    found = (tiles.repartition("size", "part", "i", "j").sortWithinPartitions("size", "part", "i", "j")
             .mapInArrow(_solve(most, percent), _BEST))
    place = F.row_number().over(Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", place).where(F.col("rank") <= most)


def hard_negatives(vectors: DataFrame, anchor: str, *, vec: str = "vec_id", vector: str = "embedding", label: str = "label",
                   scale: int = 256, most: int = 5, percent: int = 80, block: int = 4096) -> DataFrame:
    """Hard negatives of every row that ``anchor``, a condition in SQL, holds for.

    A component x counts as floor(scale * x), and a score is the inner product
    with the anchor. Positives are the ``most`` best other rows of the anchor's
    label; negatives of each are the ``most`` best rows of other labels that
    reach ``percent`` per cent of its score and don't exceed it. Ties go to the
    smaller id. Returns ``anchor_id``, ``positive_id``, ``rank`` (of the
    negative, from 1), ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows without an id, a label or a vector, and vectors with null or non-finite
    components, take no part; neither do scaled vectors of a length of 2^24 or
    more, whose scores could leave 64 bits. Only vectors with equally many
    components are compared. Of rows with one id the one with the smallest
    label, then vector, counts. Other columns are ignored.
    """
    spark, folder = vectors.sparkSession, run_folder(vectors.sparkSession, "hard-negatives")
    x = F.transform(vector, lambda v: v.cast("double"))
    fine = F.forall(x, lambda v: v.isNotNull() & (F.abs(v) * scale < float(MOST)))
    whole = F.transform(x, lambda v: F.floor(v * scale))
    rows = (vectors.where(F.col(vec).isNotNull() & F.col(label).isNotNull() & fine)
            .select(F.col(vec).cast("long").alias("id"), F.expr(anchor).alias("asks"), F.col(label).alias("label"), whole.alias("vector"))
            .where(F.aggregate("vector", F.lit(0.0), lambda a, v: a + v.cast("double") * v) < float(MOST)))
    (rows.groupBy("id").agg(F.min(F.struct("label", "vector", "asks")).alias("row")).select("id", "row.*")
     .withColumn("size", F.size("vector")).write.parquet(f"{folder}/rows"))
    rows = spark.read.parquet(f"{folder}/rows")
    anchors = rows.where("asks").withColumn("positives", F.lit(None).cast("array<long>"))
    _best(anchors, rows, ["size", "label"], most, None, block).write.parquet(f"{folder}/positives")
    positives = spark.read.parquet(f"{folder}/positives")
    # An anchor has a handful of positives at most, so their list is short.
    tops = positives.groupBy(F.col("anchor").alias("id")).agg(F.sort_array(F.collect_list(F.struct("rank", "score"))).score.alias("positives"))
    found = _best(anchors.drop("positives").join(tops, "id"), rows, ["size"], most, percent, block)
    known = positives.select("anchor", (F.col("rank") - 1).alias("slot"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(known, ["anchor", "slot"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))


def negatives_report(embeddings: DataFrame) -> DataFrame:
    """Hard negatives of every hundredth vector; the labels of every seventh are shifted by one, as label noise."""
    shifted = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(embeddings.select("vec_id", "embedding", shifted.alias("label")), "vec_id % 100 = 0")
