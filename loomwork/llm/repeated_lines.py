"""Removal of lines that many documents share."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from loomwork.llm.staging import free_name, lookup
from loomwork.session import stage

_EDGES = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    """A line without white space at its ends, with A-Z in lower case."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.btrim(line, F.lit(_EDGES)), upper, upper.lower())


@F.pandas_udf(StringType())
def _without_lines(texts: pd.Series, dropped: pd.Series) -> pd.Series:
    """Texts without the lines of the given numbers, in one pass over each."""

    def kept(text, numbers):
        gone = set(numbers)
        return "\n".join(line for k, line in enumerate(text.split("\n")) if k not in gone)

    return pd.Series([t if d is None else kept(t, d) for t, d in zip(texts, dropped)], dtype=object)


def drop_repeated_lines(docs: DataFrame, min_documents: int = 10) -> DataFrame:
    """Remove every line whose key occurs in at least ``min_documents`` documents.

    ``docs`` needs ``doc_id`` and ``text``; the other columns are passed on, except
    ``n_lines`` and ``n_dropped``, which are replaced. Lines are exploded and counted by a
    128-bit hash of their key, once per document, with counts combined before the shuffle.
    Each document then gets the numbers of its dropped lines and is put together from the
    others in their order. Lines with an empty key always stay. Null text becomes empty
    text (one empty line). Rows that repeat a doc_id count as one document, and each loses
    its own lines.
    """
    docs = docs.drop("n_lines", "n_dropped").withColumn(
        "text", F.coalesce("text", F.lit(""))
    )
    text_hash, dropped_lines = (free_name(docs, name) for name in ("text_hash", "dropped_lines"))
    row = [F.col("doc_id"), F.xxhash64("text").alias(text_hash)]
    lines = (
        docs.select(*row, F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
        .withColumn("key", line_key(F.col("line")))
        .where("key != ''")
        .select(
            "doc_id",
            text_hash,
            "line_no",
            F.xxhash64("key").alias("key_a"),
            F.xxhash64(F.lit(1), "key").alias("key_b"),
        )
    )
    lines = stage(lines, "document-lines")
    frequent = stage(
        lines.select("key_a", "key_b", "doc_id")
        .distinct()
        .groupBy("key_a", "key_b")
        .count()
        .where(F.col("count") >= min_documents)
        .select("key_a", "key_b"),
        "repeated-lines",
    )
    dropped = stage(
        lookup(lines, frequent, ["key_a", "key_b"])
        .groupBy("doc_id", text_hash)
        .agg(F.collect_set("line_no").alias(dropped_lines)),
        "dropped-lines",
    )
    joined = lookup(docs.withColumn(text_hash, row[1]), dropped, ["doc_id", text_hash], "left")
    n_lines = F.size(F.split("text", "\n")).cast("long")
    n_dropped = F.greatest(F.size(dropped_lines), F.lit(0)).cast("long")
    return (
        joined.withColumn("n_lines", n_lines)
        .withColumn("n_dropped", F.coalesce(n_dropped, F.lit(0)))
        .withColumn("text", _without_lines("text", dropped_lines))
        .drop(text_hash, dropped_lines)
    )
