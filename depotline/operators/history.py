"""Type-2 history: versions with ``active_from`` / ``active_to``.

A key's versions never overlap and leave no gaps; the newest ends at the open
end 2099-12-31. A merge recomputes the intervals of the keys a batch touches
only, so the result does not depend on how records were split into batches,
and a record whose (key, active_from) is already present changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotline.functions.times import open_end


def close_intervals(versions: DataFrame, key: str, start: str = "active_from", end: str = "active_to") -> DataFrame:
    """Set each version's end to the next version's start, the newest to the open end.

    The window holds one key's versions; a key gains one version per record
    fetched, so the partitions stay as small as a key's history.
    """
    w = Window.partitionBy(key).orderBy(F.col(start))
    nxt = F.lead(F.col(start)).over(w)
    cols = [c for c in versions.columns if c != end]
    return versions.select(*cols, F.coalesce(nxt, open_end()).alias(end))


def versions_from_records(records: DataFrame, key: str, start: str) -> DataFrame:
    """One version per distinct (key, start); exact repeated records count once.

    Repeats are dropped before the versions are brought together by key, so a
    record that was fetched countless times never fills its key's partition.
    """
    return records.dropDuplicates([key, start])


def scd2_merge(history: DataFrame, batch: DataFrame, key: str,
               start: str = "active_from", end: str = "active_to") -> DataFrame:
    """Splice new versions (``batch`` without ``end``) into a closed history.

    A new version ends the one that was valid at its start and takes over that
    one's end, unless another new version comes between. So only the stored
    versions next to a new one change, and only new versions are ever sorted. A
    version older than all of its key's ends where the first stored one starts.
    """
    value_cols = [c for c in history.columns if c != end]
    fresh = versions_from_records(batch.select(*value_cols), key, start)
    fresh = fresh.join(history.select(key, start), [key, start], "left_anti")
    stored = history.select(F.col(key).alias("_key"), F.col(start).alias("_from"), F.col(end).alias("_to"))
    inside = (F.col(key) == F.col("_key")) & (F.col("_from") < F.col(start)) & (F.col(start) < F.col("_to"))
    first = stored.groupBy(F.col("_key").alias(key)).agg(F.min("_from").alias("_first"))
    placed = fresh.join(stored, inside, "left").drop("_key").join(first, key, "left")
    following = F.lead(start).over(Window.partitionBy(key, "_from").orderBy(start))
    oldest = F.when(F.col(start) < F.col("_first"), F.col("_first"))
    spliced = placed.withColumn(end, F.coalesce(following, "_to", oldest, open_end()))
    cut = placed.where(F.col("_from").isNotNull()).groupBy(key, F.col("_from").alias(start)).agg(F.min(start).alias("_cut"))
    kept = history.join(cut, [key, start], "left").withColumn(end, F.coalesce("_cut", end))
    return kept.select(*history.columns).unionByName(spliced.select(*history.columns))


def history_from_records(records: DataFrame, key: str, start: str = "active_from",
                         end: str = "active_to") -> DataFrame:
    """A whole history built in one pass from dated records."""
    return close_intervals(versions_from_records(records, key, start), key, start, end)


def compact_history(history: DataFrame, key: str, value: str,
                    start: str = "active_from", end: str = "active_to") -> DataFrame:
    """Merge adjacent versions with equal values: a version opens only on a change."""
    w = Window.partitionBy(key).orderBy(F.col(start))
    prev = F.lag(F.col(value)).over(w)
    first = F.row_number().over(w) == 1
    opened = history.withColumn("_opens", first | ~prev.eqNullSafe(F.col(value)))
    kept = opened.where("_opens").drop("_opens", end)
    return close_intervals(kept, key, start, end)


def current_versions(history: DataFrame, end: str = "active_to") -> DataFrame:
    return history.where(F.col(end) == open_end())
