"""Unions across feeds whose column sets differ.

Columns are matched by exact name, never by position, and every type decision is
made from the schemas alone, so a type conflict is reported before any data is read.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType


class SchemaConflict(TypeError):
    """A column has different types in two inputs, or in an input and the target."""


def _fields(df: DataFrame) -> dict[str, StructField]:
    return {f.name: f for f in df.schema.fields}


def conform_schema(df: DataFrame, target: StructType) -> DataFrame:
    """Shape ``df`` to ``target``: missing columns become typed NULLs, extra columns
    are dropped, and columns come out in target order.

    Raises ``SchemaConflict`` when a present column's type differs from the target's.
    """
    have = _fields(df)
    cols = []
    for field in target.fields:
        src = have.get(field.name)
        if src is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif src.dataType != field.dataType:
            raise SchemaConflict(
                f"column {field.name!r} is {src.dataType.simpleString()}, "
                f"target wants {field.dataType.simpleString()}"
            )
        else:
            cols.append(df[field.name].alias(field.name))
    return df.select(*cols)


def merged_schema(dfs: Sequence[DataFrame]) -> StructType:
    """All columns of the inputs in first-seen order; a name must keep one type."""
    seen: dict[str, StructField] = {}
    for df in dfs:
        for f in df.schema.fields:
            prior = seen.get(f.name)
            if prior is None:
                seen[f.name] = StructField(f.name, f.dataType, True)
            elif prior.dataType != f.dataType:
                raise SchemaConflict(
                    f"column {f.name!r} is {prior.dataType.simpleString()} in one input "
                    f"and {f.dataType.simpleString()} in another"
                )
    return StructType(list(seen.values()))


def union_evolving(*dfs: DataFrame) -> DataFrame:
    """Bag union of inputs with different columns: union of their columns in
    first-seen order, NULL where an input lacks a column, repeats kept."""
    target = merged_schema(dfs)
    return union_to_schema(dfs, target)


def union_to_schema(dfs: Sequence[DataFrame], target: StructType) -> DataFrame:
    """Conform every input to ``target`` and stack them (bag union)."""
    shaped = [conform_schema(df, target) for df in dfs]
    return reduce(lambda a, b: a.union(b), shaped)
