"""Holding feeds (trades, positions, assets): unions across differing columns,
per-investor totals and the masked export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from loomwork.functions.masking import mask_email
from loomwork.plans.contacts import duck_email_mask
from loomwork.functions.parsing import strip_space
from loomwork.operators.schema import union_evolving, union_to_schema
from loomwork.session import new_work_path, read_table
from loomwork.sources.files import read_delimited, write_delimited

FEEDS = ("trades", "positions", "assets")

# The fixed nine-column layout every feed is conformed to.
HOLDING_SCHEMA = StructType(
    [
        StructField("mail_id", StringType()),
        StructField("number_of_shares", IntegerType()),
        StructField("amount", LongType()),
        StructField("trade_no", StringType()),
        StructField("pos_no", StringType()),
        StructField("share_name", StringType()),
        StructField("asset_no", StringType()),
        StructField("asset_name", StringType()),
        StructField("asset_value", LongType()),
    ]
)


def feeds(spark: SparkSession, base: str) -> list[DataFrame]:
    return [read_table(spark, base, name) for name in FEEDS]


def feed_union_evolving(spark: SparkSession, base: str) -> DataFrame:
    """All feed rows under the union of their columns, in first-seen order."""
    return union_evolving(*feeds(spark, base))


FEED_UNION_EVOLVING_SQL = """
SELECT trade_no, mail_id, amount, number_of_shares, share_name,
       NULL::VARCHAR AS pos_no, NULL::VARCHAR AS asset_name, NULL::VARCHAR AS asset_no, NULL::BIGINT AS asset_value FROM trades
UNION ALL SELECT NULL, mail_id, amount, number_of_shares, share_name, pos_no, asset_name, NULL, NULL FROM positions
UNION ALL SELECT NULL, mail_id, amount, number_of_shares, share_name, NULL, asset_name, asset_no, asset_value FROM assets
"""


def feed_union_fixed(spark: SparkSession, base: str) -> DataFrame:
    """All feed rows conformed to the fixed nine-column layout."""
    return union_to_schema(feeds(spark, base), HOLDING_SCHEMA)


FEED_UNION_FIXED_SQL = """
SELECT mail_id, number_of_shares, amount, trade_no, NULL::VARCHAR AS pos_no, share_name,
       NULL::VARCHAR AS asset_no, NULL::VARCHAR AS asset_name, NULL::BIGINT AS asset_value FROM trades
UNION ALL SELECT mail_id, number_of_shares, amount, NULL, pos_no, share_name, NULL, asset_name, NULL FROM positions
UNION ALL SELECT mail_id, number_of_shares, amount, NULL, NULL, share_name, asset_no, asset_name, asset_value FROM assets
"""


def holdings_by_mail(spark: SparkSession, base: str) -> DataFrame:
    """Per normalised investor e-mail: rows per feed and amount and share totals."""
    tagged = [
        df.select(
            F.lower(strip_space("mail_id")).alias("mail"),
            F.lit(name).alias("_feed"),
            "amount",
            "number_of_shares",
        )
        for name, df in zip(FEEDS, feeds(spark, base))
    ]
    rows = tagged[0].unionByName(tagged[1]).unionByName(tagged[2]).where(F.col("mail").isNotNull())
    feed = F.col("_feed")
    return rows.groupBy("mail").agg(
        F.count_if(feed == "trades").alias("trade_rows"),
        F.count_if(feed == "positions").alias("position_rows"),
        F.count_if(feed == "assets").alias("asset_rows"),
        F.sum("amount").alias("amount_total"),
        F.sum("number_of_shares").cast("long").alias("shares_total"),
    )


HOLDINGS_BY_MAIL_SQL = """
WITH u AS (
  SELECT lower(trim(mail_id)) AS mail, 't' AS f, amount, number_of_shares FROM trades
  UNION ALL SELECT lower(trim(mail_id)), 'p', amount, number_of_shares FROM positions
  UNION ALL SELECT lower(trim(mail_id)), 'a', amount, number_of_shares FROM assets)
SELECT mail, count(*) FILTER (WHERE f = 't') AS trade_rows, count(*) FILTER (WHERE f = 'p') AS position_rows,
       count(*) FILTER (WHERE f = 'a') AS asset_rows, sum(amount)::BIGINT AS amount_total,
       sum(number_of_shares)::BIGINT AS shares_total
FROM u WHERE mail IS NOT NULL GROUP BY mail
"""


def holdings_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Shares per investor and share name on which trades, positions and assets disagree.

    Re-sent rows count once. A feed that doesn't mention a share has 0 of it.
    """
    keys = ("trade_no", "pos_no", "asset_no")
    sums = ("traded", "held", "reported")
    rows = [
        df.dropDuplicates([key]).select(
            F.lower(strip_space("mail_id")).alias("mail"),
            "share_name",
            *[(F.col("number_of_shares") if s == own else F.lit(None)).cast("long").alias(s) for s in sums],
        )
        for df, key, own in zip(feeds(spark, base), keys, sums)
    ]
    totals = (
        rows[0].unionByName(rows[1]).unionByName(rows[2])
        .where("mail IS NOT NULL AND share_name IS NOT NULL")
        .groupBy("mail", "share_name")
        .agg(*[F.coalesce(F.sum(s), F.lit(0)).cast("long").alias(s) for s in sums])
    )
    return totals.where("traded != held OR held != reported")


HOLDINGS_RECONCILIATION_SQL = """
WITH u AS (
  SELECT DISTINCT 't' AS f, trade_no AS no, mail_id, share_name, number_of_shares AS n FROM trades
  UNION ALL SELECT DISTINCT 'p', pos_no, mail_id, share_name, number_of_shares FROM positions
  UNION ALL SELECT DISTINCT 'a', asset_no, mail_id, share_name, number_of_shares FROM assets),
s AS (SELECT lower(trim(mail_id)) AS mail, share_name,
             coalesce(sum(n) FILTER (WHERE f = 't'), 0)::BIGINT AS traded,
             coalesce(sum(n) FILTER (WHERE f = 'p'), 0)::BIGINT AS held,
             coalesce(sum(n) FILTER (WHERE f = 'a'), 0)::BIGINT AS reported
      FROM u WHERE mail_id IS NOT NULL AND share_name IS NOT NULL GROUP BY ALL)
SELECT * FROM s WHERE traded <> held OR held <> reported
"""


def export_masked_feeds(spark: SparkSession, base: str, out: str) -> DataFrame:
    """Write the conformed feeds with masked e-mails as pipe-separated text with a
    header, and return the folder read back under the nine-column layout."""
    conformed = union_to_schema(feeds(spark, base), HOLDING_SCHEMA)
    masked = conformed.withColumn("mail_id", mask_email("mail_id"))
    write_delimited(masked, out, sep="|", header=True, mode="append")
    return read_delimited(spark, out, HOLDING_SCHEMA, sep="|", header=True, multiline=True)


def masked_feed_export(spark: SparkSession, base: str) -> DataFrame:
    """The masked holding export, written to a fresh folder and read back."""
    return export_masked_feeds(spark, base, new_work_path(spark, "masked-feeds"))


MASKED_FEED_EXPORT_SQL = f"""
SELECT {duck_email_mask('mail_id')} AS mail_id, * EXCLUDE (mail_id) FROM ({FEED_UNION_FIXED_SQL})
"""
