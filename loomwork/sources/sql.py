"""SQL text over named tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def register_views(**tables: DataFrame) -> None:
    """Make each DataFrame queryable from SQL under its keyword name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def sql_over(spark: SparkSession, text: str, **tables: DataFrame) -> DataFrame:
    """Register ``tables`` as temporary views and run ``text`` over them."""
    register_views(**tables)
    return spark.sql(text)
