"""Resolving references to dimensions, with three policies for a missing parent.

* :func:`resolve_until_gap` loads rows in arrival order and stops at the first
  unresolved one; it and every later row wait for the next run.
* :func:`flag_references` + a filter skips each unresolved row on its own.
* :func:`resolve_all_or_nothing` holds back a whole group (an event and its
  lines) if any one of its references is missing.

Lookups are left joins against the distinct keys of a dimension. Spark's
adaptive execution broadcasts a dimension only when its measured size is under
the broadcast threshold; dimensions that grow with the facts (orders, seconds)
are joined by shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Lookup:
    """A reference ``column`` of the child that must be a ``key`` of ``parent``.
    ``unique`` says the parent holds each key once (no distinct needed); then
    its columns ``carry`` can come along, with an underscore before their names."""

    name: str
    column: str
    parent: DataFrame
    key: str
    unique: bool = False
    carry: tuple[str, ...] = ()


def flag_references(child: DataFrame, lookups: list[Lookup]) -> DataFrame:
    """Add ``_found_<name>`` for each lookup and ``_missing``, the names of the
    lookups that failed (a null reference fails)."""
    out = child
    for lk in lookups:
        keys = lk.parent.select(F.col(lk.key).alias(f"_key_{lk.name}"), *[F.col(c).alias(f"_{c}") for c in lk.carry]).where(
            F.col(f"_key_{lk.name}").isNotNull())
        if not lk.unique:
            keys = keys.distinct()
        out = out.join(keys, F.col(lk.column) == F.col(f"_key_{lk.name}"), "left")
        out = out.withColumn(f"_found_{lk.name}", F.col(f"_key_{lk.name}").isNotNull()).drop(
            f"_key_{lk.name}")
    missing = F.filter(
        F.array(*[F.when(~F.col(f"_found_{lk.name}"), F.lit(lk.name)) for lk in lookups]),
        lambda x: x.isNotNull(),
    )
    return out.withColumn("_missing", missing)


def is_resolved() -> Column:
    return F.size("_missing") == 0


def resolve_until_gap(flagged: DataFrame, order: list[str]):
    """Split into (loaded, pending) at the first unresolved row in ``order``.

    The position of that row is a scalar subquery, so both parts stay plans:
    nothing is written or sent to the driver to find it.
    """
    place = F.struct(*order)
    gap = flagged.where(~is_resolved()).agg(F.min(place)).scalar()
    ahead = F.coalesce(place < gap, F.lit(True))
    return flagged.where(ahead), flagged.where(~ahead)


def resolve_all_or_nothing(flagged: DataFrame, *group: str) -> DataFrame:
    """Add ``_group_resolved``: every row of the group resolved. A group is one
    event's payment lines, so the window stays as small as an order basket."""
    w = Window.partitionBy(*group)
    return flagged.withColumn("_group_resolved", F.bool_and(is_resolved()).over(w))
