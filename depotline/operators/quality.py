"""Constraint checks: NOT NULL and CHECK rules, unique and foreign keys.

Rules are Column conditions that hold for a good row. A null rule result
passes, as a database CHECK does. Checks either report failing rows or raise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


class ConstraintViolation(ValueError):
    """A table breaks one of its declared rules."""


def failed_rules(rules: dict[str, Column]) -> Column:
    """Array of the names of the rules a row breaks."""
    return F.filter(
        F.array(*[F.when(~F.coalesce(cond, F.lit(True)), F.lit(name)) for name, cond in rules.items()]),
        lambda x: x.isNotNull(),
    )


def rule_violations(df: DataFrame, rules: dict[str, Column], id_cols) -> DataFrame:
    """One row per (row, broken rule): the id columns and ``rule``."""
    return df.select(*id_cols, F.explode(failed_rules(rules)).alias("rule"))


def _broken_counts(rules: dict[str, Column]) -> list[Column]:
    return [F.count_if(~F.coalesce(cond, F.lit(True))).alias(name) for name, cond in rules.items()]


def refuse_broken(counts: dict[str, int], table: str) -> None:
    """Raise if any rule has rows that break it, naming each with their number."""
    broken = {name: n for name, n in counts.items() if n}
    if broken:
        raise ConstraintViolation(f"{table}: {', '.join(broken)} broken by rows: {broken}")


def check_rules(df: DataFrame, rules: dict[str, Column], table: str) -> None:
    """Raise if any row breaks a rule; one pass counts every rule at once."""
    refuse_broken(df.agg(*_broken_counts(rules)).first().asDict(), table)


def counting_broken(df: DataFrame, rules: dict[str, Column]) -> tuple[DataFrame, Observation]:
    """The same rows, and the number that break each rule once they have been
    written. Counting as the rows pass takes no scan of its own. A task that is
    run again counts its rows again, so only zero is sure to be exact."""
    seen = Observation()
    return df.observe(seen, *_broken_counts(rules)), seen


def conform(df: DataFrame, schema, defaults: dict | None = None) -> DataFrame:
    """Shape rows to a table's schema: cast every column to its type (a value
    that does not convert becomes null), add columns the rows lack with their
    default or null. An explicit null keeps its null; a default fills only a
    column that is absent altogether."""
    from pyspark.sql.types import StructType

    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    defaults = defaults or {}
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).try_cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(defaults.get(field.name)).cast(field.dataType).alias(field.name))
    return df.select(*cols)
