"""JSON payload expressions.

Payloads are read into ``map<string,string>``: a key's presence can then be
told apart from a JSON null, and numbers keep their exact text until they are
cast to decimals, so no value passes through a binary float.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# How nested records are written as JSON text in the staging layer.
JSON_WRITE_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "ignoreNullFields": "false",
}


def json_object(*cols) -> Column:
    """Write columns as one JSON object; nulls stay, times lose the fraction."""
    return F.to_json(F.struct(*cols), JSON_WRITE_OPTIONS)


def object_fields(text: Column) -> Column:
    """Top-level fields of a JSON object as text; null unless text is an object."""
    return F.from_json(text, "map<string,string>")


def object_list(text: Column) -> Column:
    """A JSON array of objects as a list of field maps; null if it is not one."""
    return F.from_json(text, "array<map<string,string>>")


def has_fields(fields: Column, names) -> Column:
    """True when every name is a key of the field map."""
    cond = F.lit(True)
    for name in names:
        cond = cond & F.map_contains_key(fields, F.lit(name))
    return cond


def decimal_field(fields: Column, name: str, precision: int = 19, scale: int = 5) -> Column:
    return fields[name].try_cast(f"decimal({precision},{scale})")


def int_field(fields: Column, name: str) -> Column:
    return fields[name].try_cast("int")


def long_field(fields: Column, name: str) -> Column:
    return fields[name].try_cast("bigint")


def sorted_json(text: Column) -> Column:
    """The same JSON with object keys in sorted order, for payloads compared
    or hashed as text."""
    return F.to_json(F.parse_json(text))
