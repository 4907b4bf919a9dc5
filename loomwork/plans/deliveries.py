"""Checks on a whole delivery of raw tables, before the reports run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loomwork.operators.quality import profile_columns
from loomwork.session import read_table

# The raw tables of one delivery.
DELIVERED = [
    "card_txns", "contacts", "employees", "departments", "movies", "ratings",
    "api_requests", "trades", "positions", "assets", "fever_readings", "hospital_days",
]


def feed_profile(spark: SparkSession, base: str) -> DataFrame:
    """A profile of every column of all raw tables, to spot broken feeds, missing values and
    skewed keys: ``table_name, column_name, row_count, nulls, blanks, distinct_values,
    top_count``."""
    return profile_columns({name: read_table(spark, base, name) for name in DELIVERED})
