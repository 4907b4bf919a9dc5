"""Skew reports over the ledger: partition profiles, salting and the salted join.

One customer holds about a tenth of the ledger; these jobs measure that and spread it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomwork.operators.skew import (
    partition_by_key,
    partition_counts,
    replicate_salts,
    salt_key,
    salted_join,
    skew_report,
    tag_partition,
)
from loomwork.session import read_table

PARTITIONS = 8
BUCKETS = 8


def ledger(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "card_txns")


def partition_row_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows per partition after hash-distributing the ledger by customer."""
    by_customer = partition_by_key(ledger(spark, base).select("customer_no"), PARTITIONS, "customer_no")
    return partition_counts(tag_partition(by_customer))


def customer_partition_check(spark: SparkSession, base: str) -> DataFrame:
    """Per customer, the partition holding its rows and its row count.

    Grouping by (customer, partition) reuses the hash distribution, so no second
    exchange runs; a customer split over two partitions would show up as two rows.
    """
    by_customer = partition_by_key(ledger(spark, base).select("customer_no"), PARTITIONS, "customer_no")
    return tag_partition(by_customer).groupBy("customer_no", "part_id").agg(
        F.count(F.lit(1)).alias("rows")
    )



def salt_hot_customers(spark: SparkSession, base: str, seed: int = 17) -> DataFrame:
    """Every ledger row with a salt in 0..7 and the salted key ``<customer>_<salt>``."""
    df = ledger(spark, base).select("txn_id", "customer_no")
    return salt_key(df, "customer_no", BUCKETS, seed)


def department_salt_copies(spark: SparkSession, base: str) -> DataFrame:
    """Each department row once per salt value 0..7."""
    return replicate_salts(read_table(spark, base, "departments"), BUCKETS)


DEPARTMENT_SALT_COPIES_SQL = """
SELECT dept_id, dept_name, CAST(s AS INTEGER) AS salt FROM departments, range(8) t(s)
"""


def salted_customer_join(spark: SparkSession, base: str) -> DataFrame:
    """The ledger joined to contacts on customer, hot customers spread over 8 salts."""
    contacts = read_table(spark, base, "contacts").select("customer_no", "customer_name", "occupation")
    return salted_join(ledger(spark, base), contacts, "customer_no", BUCKETS)


SALTED_CUSTOMER_JOIN_SQL = """
SELECT t.*, c.customer_name, c.occupation FROM card_txns t JOIN contacts c ON t.customer_no = c.customer_no
"""


def skew_partition_report(spark: SparkSession, base: str) -> DataFrame:
    """Partition sizes of the ledger by customer, before and after salting."""
    return skew_report(ledger(spark, base).select("customer_no"), "customer_no", PARTITIONS, BUCKETS)
