"""Balances and type pivots over a ledger of signed money movements.

Amounts arrive as text and are parsed with ``amount_value``; sums are exact decimals
and are rounded half up to two places only at the end. All aggregations are plain
``groupBy`` aggregates, so Spark combines partial sums on the map side and a customer
holding a large share of the rows costs no more than any other key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomwork.functions.parsing import amount_value, round_money


def signed_amount(kind: Column | str, amount: Column | str, debit: str = "debit") -> Column:
    """The amount, negated when ``kind`` equals ``debit`` exactly.

    Any other kind, NULL included, keeps its sign; ``amount`` is a parsed decimal.
    """
    k = F.col(kind) if isinstance(kind, str) else kind
    a = F.col(amount) if isinstance(amount, str) else amount
    return F.when(k == F.lit(debit), -a).otherwise(a)


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def balance_signed(
    df: DataFrame,
    keys: str | Sequence[str],
    kind: str,
    amount_text: str,
    debit: str = "debit",
    out: str = "total_bal",
) -> DataFrame:
    """Net balance per key as the rounded sum of signed amounts.

    NULL when a group has no parseable amount. NULL keys form one group.
    """
    signed = signed_amount(kind, amount_value(amount_text), debit)
    return df.groupBy(*_keys(keys)).agg(round_money(F.sum(signed)).alias(out))


def pivot_sums(
    df: DataFrame,
    keys: str | Sequence[str],
    kind: str,
    amount_text: str,
    values: Sequence[str],
    rounded: bool = True,
) -> DataFrame:
    """One summed amount column per listed value of ``kind``.

    Equivalent to ``groupBy(keys).pivot(kind, values).sum(amount)``, written as
    conditional sums so it runs as a single aggregation. Every key gets a row, even
    when none of its rows has a listed kind; a column is NULL when the key has no
    parseable amount of that kind.
    """
    amount = amount_value(amount_text)
    k = F.col(kind)
    sums = []
    for v in values:
        total = F.sum(F.when(k == F.lit(v), amount))
        sums.append((round_money(total) if rounded else total).alias(v))
    return df.groupBy(*_keys(keys)).agg(*sums)


def balance_pivot(
    df: DataFrame,
    keys: str | Sequence[str],
    kind: str,
    amount_text: str,
    credit: str = "credit",
    debit: str = "debit",
    out: str = "total_bal",
) -> DataFrame:
    """Net balance per key as total credits minus total debits, from the pivot.

    NULL when either side has no parseable amount; other kinds are ignored.
    """
    pivot = pivot_sums(df, keys, kind, amount_text, [credit, debit], rounded=False)
    return pivot.select(
        *_keys(keys), round_money(F.col(credit) - F.col(debit)).alias(out)
    )
