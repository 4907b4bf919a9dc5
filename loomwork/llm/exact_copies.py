"""Exact duplicate groups by distributed most-significant-first radix partitioning."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomwork.llm.staging import lookup
from loomwork.session import stage

#: White space that doesn't count when texts are compared.
IGNORED = " \t\n\x0b\x0c\r"


def exact_copy_groups(docs: DataFrame, first_digit: int = 64, growth: int = 16) -> DataFrame:
    """For every row of ``docs`` (``doc_id``, ``text``), the row that stands for its copies.

    Texts are equal when identical without white space; null counts as empty. Groups are
    split by successive digits of the text's bytes: the first has ``first_digit`` bytes,
    each later one ``growth`` times as many. A row leaves as soon as its group is a single
    row or its text has ended, so few rows are read far. Groups are compared by the bytes
    themselves, and counted before the shuffle, so a text with very many copies sends one
    row per task.

    Returns doc_id, keep_id (of the row with the most code points, then the smallest
    doc_id), group_size, kept and text_sha256 (of the text without white space). Rows that
    repeat a doc_id are rows like any others; with equal texts, both are marked as kept.
    """
    bare = F.encode(F.translate(F.coalesce("text", F.lit("")), IGNORED, ""), "UTF-8")
    rows = docs.select(
        "doc_id",
        F.coalesce(F.char_length("text"), F.lit(0)).alias("n"),
        bare.alias("rest"),
        F.lit(0).cast("long").alias("radix_group"),
    ).withColumn("text_sha256", F.sha2("rest", 256))
    width, done = first_digit, []
    while True:
        rows = rows.withColumn("digit", F.substring("rest", 1, width))
        best = F.max(F.struct("n", (-F.col("doc_id")).alias("minus_id")))
        shared = stage(
            rows.groupBy("radix_group", "digit")
            .agg(F.count("*").alias("group_size"), best.alias("best"))
            .where("group_size > 1")
            .select(
                "radix_group",
                "digit",
                "group_size",
                (-F.col("best.minus_id")).alias("keep_id"),
                F.monotonically_increasing_id().alias("next_group"),
            ),
            "radix-groups",
        )
        ended = F.col("next_group").isNull() | (F.octet_length("digit") < width)
        split = stage(
            lookup(rows, shared, ["radix_group", "digit"], "left").select(
                "doc_id",
                "n",
                "text_sha256",
                F.coalesce("group_size", F.lit(1)).alias("group_size"),
                F.when(F.col("next_group").isNull(), F.col("doc_id"))
                .otherwise(F.col("keep_id"))
                .alias("keep_id"),
                ended.alias("ended"),
                F.when(~ended, F.expr(f"substring(rest, {width + 1})")).alias("rest"),
                F.when(~ended, F.col("next_group")).alias("radix_group"),
            ),
            "radix-rows",
        )
        done.append(split.where("ended"))
        rows = split.where("not ended").select(
            "doc_id", "n", "rest", "radix_group", "text_sha256"
        )
        if rows.isEmpty():
            break
        width *= growth
    return reduce(DataFrame.unionByName, done).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )
