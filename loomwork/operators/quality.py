"""Data quality: validation with a quarantine, which splits rows into typed passing rows and
failing rows kept unchanged with the first rule they broke, and column profiles of tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from loomwork.session import stage

# Texts above this many bytes are told apart by their SHA-256 while they are counted.
LONG_TEXT_BYTES = 64


def first_failure(rules: Sequence[tuple[str, Column]]) -> Column:
    """Name of the first rule whose check is not true (false or NULL), else NULL."""
    reason = F.lit(None).cast("string")
    for name, ok in reversed(list(rules)):
        reason = F.when(F.coalesce(ok, F.lit(False)), reason).otherwise(F.lit(name))
    return reason


def write_validated(
    checked: DataFrame,
    typed: Sequence[Column],
    raw_columns: Sequence[str],
    valid_path: str,
    quarantine_path: str,
    reason_col: str = "_reason",
    mode: str = "errorifexists",
) -> tuple[int, int]:
    """Write passing rows (as ``typed``) and failing rows (raw plus ``reason``).

    ``checked`` carries ``reason_col`` from ``first_failure``. The two outputs are
    written as Parquet tables; the counts are read back from what was written, so
    they describe the committed tables.
    """
    valid = checked.where(F.col(reason_col).isNull()).select(*typed)
    bad = checked.where(F.col(reason_col).isNotNull()).select(
        *raw_columns, F.col(reason_col).alias("reason")
    )
    valid.write.mode(mode).parquet(valid_path)
    bad.write.mode(mode).parquet(quarantine_path)
    spark = checked.sparkSession
    return spark.read.parquet(valid_path).count(), spark.read.parquet(quarantine_path).count()


def _comparable(field: StructField) -> Column:
    """A value that groups exactly as the column's values do; NULL stays NULL."""
    value = F.col(f"`{field.name}`")
    if isinstance(field.dataType, StringType):
        data = value.cast("binary")
        digest = F.concat(F.lit("#").cast("binary"), F.unhex(F.sha2(data, 256)))
        short = F.concat(F.lit("=").cast("binary"), data)
        return F.when(F.octet_length(data) > LONG_TEXT_BYTES, digest).otherwise(short)
    return value


def _profile_column(table: str, df: DataFrame, field: StructField) -> DataFrame:
    """One row with the figures of one column."""
    text = isinstance(field.dataType, StringType)
    blank = F.col(f"`{field.name}`").rlike("^ *\\z") if text else F.lit(False)
    counted = (
        df.select(_comparable(field).alias("value"), F.coalesce(blank, F.lit(False)).alias("blank"))
        .groupBy("value", "blank")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    there = F.col("value").isNotNull()
    figures = {
        "row_count": F.sum("n"),
        "nulls": F.sum(F.when(~there, F.col("n"))),
        "blanks": F.sum(F.when(F.col("blank"), F.col("n"))),
        "distinct_values": F.count("value"),
        "top_count": F.max(F.when(there, F.col("n"))),
    }
    return counted.agg(
        *(F.coalesce(value, F.lit(0)).cast("long").alias(name) for name, value in figures.items())
    ).select(F.lit(table).alias("table_name"), F.lit(field.name).alias("column_name"), *figures)


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per column of every table: rows, NULLs, blank texts (only spaces, or empty), exact number
    of different values, and rows holding the most frequent one.

    Columns hold text, numbers, booleans, dates or timestamps. Each column is read and counted
    by itself, so a task never holds the different values of more than one, and numbers are
    kept as numbers. Equal values are counted before any exchange, so a value that fills a
    third of a column is a few rows there, and long texts travel as digests. One table is
    profiled after the other, as Spark plans a few columns together much faster than all.
    """
    profiles = []
    for table, df in tables.items():
        columns = [_profile_column(table, df, field) for field in df.schema.fields]
        if columns:
            profiles.append(stage(reduce(DataFrame.unionByName, columns), "column-profiles"))
    return reduce(DataFrame.unionByName, profiles)
