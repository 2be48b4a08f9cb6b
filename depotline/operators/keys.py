"""Stable generated keys.

A key is a hash of the business key and, for versions, their start time. It
depends on nothing else, so reruns, retries and different batch splits give
the same value, unlike an identity sequence or ``monotonically_increasing_id``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

_SEPARATOR = "\u001f"


def _as_text(col: Column, dtype) -> Column:
    if isinstance(dtype, (TimestampNTZType, TimestampType)):
        text = F.date_format(col, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    else:
        text = col.cast("string")
    # A null and an empty text hash differently.
    return F.coalesce(F.concat(F.lit("v"), text), F.lit("n"))


def surrogate_key(df, *names: str) -> Column:
    """md5 of the named columns, each written as text."""
    types = {f.name: f.dataType for f in df.schema.fields}
    parts = [_as_text(F.col(n), types[n]) for n in names]
    return F.md5(F.concat_ws(_SEPARATOR, *parts))
