"""Relational building blocks: group filters, semi-joins and de-duplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _list(x: str | Sequence[str]) -> list[str]:
    return [x] if isinstance(x, str) else list(x)


def groups_having(
    df: DataFrame, keys: str | Sequence[str], col: str, above: int = 0, out: str = "n"
) -> DataFrame:
    """Groups whose count of non-NULL ``col`` is above ``above``, with that count."""
    counts = df.groupBy(*_list(keys)).agg(F.count(col).alias(out))
    return counts.where(F.col(out) > F.lit(above))


def qualifying_groups(
    dim: DataFrame, facts: DataFrame, on: str | Sequence[str], predicate: Column
) -> DataFrame:
    """Rows of ``dim`` with at least one matching row of ``facts`` satisfying
    ``predicate``; each ``dim`` row appears once however many rows match."""
    return dim.join(facts.where(predicate), _list(on), "left_semi")


def distinct_rows(df: DataFrame) -> DataFrame:
    """Whole-row de-duplication (NULL equals NULL); partial aggregation on the map side."""
    return df.distinct()


def dedupe_by_key(
    df: DataFrame, keys: str | Sequence[str], order: Sequence[Column] | None = None
) -> DataFrame:
    """One row per key. With ``order``, the first row in that order survives (planned as
    a window group limit, so each task keeps one candidate per key before the
    exchange); without it, any one row survives."""
    keys = _list(keys)
    if not order:
        return df.dropDuplicates(keys)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
