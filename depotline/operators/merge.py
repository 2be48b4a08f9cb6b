"""Keyed merges of a batch into a target table.

Every merge is a pure function ``(target, batch) -> new target``. A batch may
repeat a key; an explicit ordering says which row came last. Picking a row
per key uses ``max``/``min`` aggregates of whole rows, which combine partially
on the map side, so a key that holds a large share of the rows does not land
whole in one task, as a window over that key would.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class DuplicateKeyError(ValueError):
    """A plain insert met a key that is already present."""


def _cols(names) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def _order_struct(order: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in order])


def pick_per_key(df: DataFrame, keys, order, last: bool = True) -> DataFrame:
    """One row per key: the row with the greatest (or least) ``order`` values.

    ``order`` should break every tie; rows equal in it must be copies.
    """
    keys, order = _cols(keys), _cols(order)
    others = [c for c in df.columns if c not in keys]
    if not others:
        return df.select(*keys).distinct()
    # A row begins with the columns that order it, so that none is moved twice.
    leading = [c for c in order if c in others]
    row = F.struct(*leading, *[c for c in others if c not in leading])
    best = F.max(row) if last else F.min(row)
    picked = df.groupBy(*keys).agg(best.alias("_row"))
    return picked.select(*keys, *[F.col("_row")[c].alias(c) for c in others]).select(*df.columns)


def key_is_complete(keys) -> Column:
    cond = F.lit(True)
    for k in _cols(keys):
        cond = cond & F.col(k).isNotNull()
    return cond


def with_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows that have one of the keys.

    The condition on the keys holds for each that can match. It is there since
    Spark makes a Bloom filter only of keys that are filtered themselves; with
    one, rows of a large table that match no key are not shuffled.
    """
    wanted = keys
    for k in keys.columns:
        wanted = wanted.where(F.length(F.col(k).cast("string")) >= 0)
    return rows.join(wanted, keys.columns, "left_semi")


def repeated_keys(df: DataFrame, keys) -> DataFrame:
    keys = _cols(keys)
    return df.groupBy(*keys).count().where(F.col("count") > 1)


def append_rows(target: DataFrame, batch: DataFrame, keys) -> DataFrame:
    """Plain insert. A key already in the target, or repeated in the batch,
    raises :class:`DuplicateKeyError` before anything is returned."""
    keys = _cols(keys)
    batch = batch.select(*target.columns)
    clash = batch.join(target.select(*keys), keys, "left_semi").limit(1).count()
    if clash:
        raise DuplicateKeyError(f"batch holds keys already present on {keys}")
    if repeated_keys(batch, keys).limit(1).count():
        raise DuplicateKeyError(f"batch repeats keys on {keys}")
    return target.unionByName(batch)


def insert_if_absent(target: DataFrame, batch: DataFrame, keys, order) -> DataFrame:
    """Add the first batch row of every key the target lacks; never change a row."""
    keys = _cols(keys)
    first = pick_per_key(batch, keys, order, last=False).select(*target.columns)
    fresh = first.join(target.select(*keys), keys, "left_anti")
    return target.unionByName(fresh).select(*target.columns)


def upsert(target: DataFrame, batch: DataFrame, keys, order=None, null_keys_match: bool = True) -> DataFrame:
    """Insert new keys and overwrite every non-key column of existing ones.

    Within the batch the last row per key (by ``order``) wins; without an
    order the batch must be unique on the keys. With ``null_keys_match``
    false, a row whose key has a null part matches nothing and is kept as its
    own row, as a database unique key treats nulls.
    """
    keys = _cols(keys)
    batch = batch.select(*target.columns)
    if not null_keys_match:
        complete = key_is_complete(keys)
        kept = target.where(~complete).unionByName(batch.where(~complete))
        merged = upsert(target.where(complete), batch.where(complete), keys, order)
        return merged.unionByName(kept).select(*target.columns)
    last = pick_per_key(batch, keys, order) if order is not None else batch
    kept = target.join(last.select(*keys), keys, "left_anti").select(*target.columns)
    return kept.unionByName(last)


def upsert_columns(target: DataFrame, batch: DataFrame, keys, update, order) -> DataFrame:
    """Overwrite only the ``update`` columns; the others keep the value they had
    when the key first arrived. A null in the batch overwrites."""
    keys, update = _cols(keys), _cols(update)
    fixed = [c for c in target.columns if c not in keys and c not in update]
    o = _order_struct(_cols(order))
    per_key = batch.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in update]), o).alias("_last"),
        F.min_by(F.struct(*[F.col(c) for c in fixed]), o).alias("_first"),
        F.lit(True).alias("_in_batch"),
    )
    t = target.withColumn("_in_target", F.lit(True))
    joined = t.join(per_key, keys, "full_outer")
    out = []
    for c in target.columns:
        if c in keys:
            out.append(F.col(c))
        elif c in update:
            out.append(F.when(F.col("_in_batch"), F.col("_last")[c]).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.when(F.col("_in_target"), F.col(c)).otherwise(F.col("_first")[c]).alias(c))
    return joined.select(*out)


def merge_groups(target: DataFrame, batch: DataFrame, keys) -> DataFrame:
    """Merge a freshly computed aggregate on its grain: recomputed groups are
    replaced, groups missing from the batch stay."""
    return upsert(target, batch, keys)


def upsert_with(target: DataFrame, batch: DataFrame, keys, update: dict[str, Callable[[Column, Column], Column]]) -> DataFrame:
    """Upsert with an expression per column.

    ``update`` maps a column to a function of the stored and the new row, both
    structs with all columns of ``target``; where a key is in both tables it
    gives the column's value, and every other column takes the new one. New keys
    are inserted as they are, rows that the batch lacks stay. Both tables must
    be unique on the keys.
    """
    keys, row = _cols(keys), F.struct(*target.columns)
    both = target.select(*keys, row.alias("_old")).join(batch.select(*keys, row.alias("_new")), keys, "full_outer")
    old, new = F.col("_old"), F.col("_new")

    def value(field) -> Column:
        c = field.name
        merged = update[c](old, new) if c in update else new[c]
        return F.when(new.isNull(), old[c]).when(old.isNull(), new[c]).otherwise(merged).cast(field.dataType).alias(c)

    return both.select(*[F.col(f.name) if f.name in keys else value(f) for f in target.schema.fields])
