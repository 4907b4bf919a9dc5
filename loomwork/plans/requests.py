"""Request-log reports over ``api_requests``: JSON member extraction, declared and
inferred parsing, the multi-line text round trip and daily status counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from loomwork.functions.parsing import strict_date, strip_space
from loomwork.operators.nested import json_expand, json_member, member_present, parse_and_flatten
from loomwork.session import new_work_path, read_table
from loomwork.sources.files import read_delimited, write_delimited

REQUEST_LOG_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("req_date", StringType()),
        StructField("status", StringType()),
        StructField("request", StringType()),
    ]
)

# The declared layout of the Response member.
RESPONSE_SCHEMA = StructType(
    [
        StructField("MessageId", StringType()),
        StructField("Latitude", StringType()),
        StructField("Longitude", StringType()),
    ]
)


def requests(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "api_requests")


def write_request_log(df: DataFrame, out: str) -> None:
    """Append the log as pipe-separated text with a header; JSON fields holding line
    breaks, quotes or pipes are quoted with inner quotes doubled."""
    write_delimited(df, out, sep="|", header=True, mode="append")


def read_request_log(spark: SparkSession, path: str) -> DataFrame:
    """Read the pipe-separated log back without splitting multi-line records."""
    return read_delimited(spark, path, REQUEST_LOG_SCHEMA, sep="|", header=True, multiline=True)


def multiline_request_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """Write the request log as pipe-separated text and read it back intact."""
    out = new_work_path(spark, "request-log")
    write_request_log(requests(spark, base), out)
    return read_request_log(spark, out)


MULTILINE_REQUEST_ROUNDTRIP_SQL = "SELECT * FROM api_requests"


def declared_response_fields(df: DataFrame) -> DataFrame:
    """Lift Response.MessageId, Latitude and Longitude (case-sensitive) into columns."""
    return json_expand(df, "request", RESPONSE_SCHEMA, member="Response")


def requests_declared_json(spark: SparkSession, base: str) -> DataFrame:
    """The request log with the declared Response fields lifted into columns."""
    return declared_response_fields(requests(spark, base))


def requests_response_member(spark: SparkSession, base: str) -> DataFrame:
    """The request log with each request replaced by its Response member's JSON."""
    return json_member(requests(spark, base), "request", "Response", "response")


def requests_inferred_flat(spark: SparkSession, base: str) -> DataFrame:
    """The request log parsed under a schema inferred from all requests, flattened
    into ``request_<path>`` columns.

    Members such as Longitude and longitude become columns of their own, so the result
    belongs to a session that tells names apart by case; the caller's stays as it is.
    """
    own = spark.newSession()
    for key in ("spark.sql.session.timeZone", "spark.sql.shuffle.partitions"):
        own.conf.set(key, spark.conf.get(key))
    own.conf.set("spark.sql.caseSensitive", "true")
    return parse_and_flatten(requests(own, base), "request")


def request_status_daily(spark: SparkSession, base: str) -> DataFrame:
    """Distinct requests per day and normalised status, and how many had a location.

    Copies of a request share its id, so rows are reduced to one per id on a few
    small columns before counting.
    """
    df = requests(spark, base)
    slim = df.select(
        "id",
        strict_date("req_date", "yyyy-MM-dd").alias("day"),
        F.lower(strip_space("status")).alias("status"),
        member_present("request", ["Response", "Latitude"]).alias("_located"),
    ).where(F.col("day").isNotNull())
    one_per_id = slim.dropDuplicates(["id"])
    return one_per_id.groupBy("day", "status").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if("_located").alias("located")
    )


REQUEST_STATUS_DAILY_SQL = """
WITH t AS (
  SELECT id,
         CASE WHEN regexp_full_match(req_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(req_date, '%Y-%m-%d')::DATE END AS day,
         lower(trim(status)) AS status,
         CASE WHEN json_valid(request) AND json_type(request, '$.Response') = 'OBJECT'
                   AND json_type(request, '$.Response.Latitude') IS NOT NULL
                   AND json_type(request, '$.Response.Latitude') <> 'NULL' THEN id END AS loc
  FROM api_requests)
SELECT day, status, count(DISTINCT id) AS requests, count(DISTINCT loc) AS located
FROM t WHERE day IS NOT NULL GROUP BY day, status
"""
