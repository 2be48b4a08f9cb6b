"""Reads of a growing source that lose nothing, however late a record becomes visible.

A record is a pair of id and time. Every record staged is kept in a narrow
ledger, in order of arrival, and a run stages what the ledger lacks, whatever
its time. To find it without reading the whole source again, a run counts the
rows of each day, one narrow scan, and reads only days whose count has changed
since the last run; sources only ever gain rows. A day without any row at the
last run is new as a whole, so only days that have grown are compared with the
ledger.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotline.session import computed_once

#: Arrival numbers of one run; the next run's are all larger.
RUN_SPAN = 1 << 47


def day_counts(source: DataFrame, time: str) -> dict[str, int]:
    """Rows of each day."""
    day = F.col(time).cast("date").cast("string")
    return {r["day"]: r["count"] for r in source.groupBy(day.alias("day")).count().collect()}


def within_days(time: str, days: set[str], held: dict[str, int]) -> Column:
    """Condition that a scan can use to skip whole row groups. Days that follow
    each other among those ``held`` by the source make one range."""
    ranges, last = [], None
    for day in sorted(held):
        if day not in days:
            last = None
        elif last is None:
            last = [day, day]
            ranges.append(last)
        else:
            last[1] = day
    parts = [(F.col(time) >= F.lit(a).cast("date").cast("timestamp_ntz"))
             & (F.col(time) < F.date_add(F.lit(b).cast("date"), 1).cast("timestamp_ntz")) for a, b in ranges]
    return reduce(Column.__or__, parts, F.lit(False))


def unseen(grown: DataFrame, known: DataFrame, key: str, time: str) -> DataFrame:
    """Those of some records that the ledger's rows ``known`` lack.

    Ids and times are compared first, so that only rows to be staged are moved
    whole. A record without an id is compared like any other.
    """
    same = F.col(key).eqNullSafe(F.col("record_id")) & (F.col(time) == F.col("record_ts"))
    fresh = grown.select(key, time).join(known.select("record_id", "record_ts"), same, "left_anti")
    fresh = computed_once(fresh.select(F.col(key).alias("record_id"), F.col(time).alias("record_ts")), "unseen-records")
    # True of every record: Spark makes a Bloom filter, which leaves out rows before the shuffle, only of filtered ones.
    return grown.join(fresh.where(F.year("record_ts") > 0), same, "left_semi")


def numbered(batch: DataFrame, key: str, time: str, run: int, run_at: Column) -> DataFrame:
    """Ledger rows of a batch: each of its records once, numbered by time, then id.

    Sorted ranges keep the order without a sort in one task, and bring the
    copies of a record together. Numbers have gaps between the ranges.
    """
    rows = batch.select(F.col(key).cast("string").alias("record_id"), F.col(time).alias("record_ts"))
    order = ["record_ts", "record_id"]
    return (rows.repartitionByRange(*order).dropDuplicates(order).sortWithinPartitions(*order)
            .select("record_id", "record_ts", run_at.alias("run_at"),
                    (F.monotonically_increasing_id() + F.lit(run * RUN_SPAN)).alias("arrival_no")))
