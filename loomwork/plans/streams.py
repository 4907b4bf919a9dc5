"""Streaming reports run to completion over a table read as a file stream.

Each run uses a fresh checkpoint and sink under the work folder, runs the stream
until all available data is processed, restarts it once from its checkpoint (which
must add nothing), and returns what the sink holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loomwork.plans.ledger import DISTINCT_TXNS_SQL, NET_BALANCE_SIGNED_SQL
from loomwork.session import new_work_path, path_kind, table_path
from loomwork.streaming import jobs


def run_stream(
    spark: SparkSession, base: str, table: str, start, label: str, max_files: int | None = None
) -> str:
    """Stream ``table``, one file or a folder of them, to its end; returns the sink's path."""
    path = table_path(base, table)
    schema = spark.read.parquet(path).schema
    stored = path_kind(spark, path)
    checkpoint = new_work_path(spark, f"{label}-checkpoint")
    sink = new_work_path(spark, f"{label}-sink")
    for _ in range(2):
        if stored == "folder":
            src = jobs.file_stream(spark, path, schema, max_files)
        else:
            src = jobs.file_stream(spark, base, schema, max_files, f"{table}.parquet")
        jobs.run_to_end(start(src, checkpoint, sink))
    return sink


def stream_net_balance(spark: SparkSession, base: str) -> DataFrame:
    """Per-customer signed net balance maintained over the ledger stream."""
    sink = run_stream(spark, base, "card_txns", jobs.start_net_balance, "net-balance")
    return jobs.net_balance_result(spark, sink)


def stream_txn_dedupe(spark: SparkSession, base: str) -> DataFrame:
    """The ledger stream without re-sent rows."""
    sink = run_stream(spark, base, "card_txns", jobs.start_txn_dedupe, "txn-dedupe")
    return jobs.batches_result(spark, sink)


def stream_request_status_counts(spark: SparkSession, base: str) -> DataFrame:
    """Distinct requests per normalised status over the request-log stream."""
    sink = run_stream(spark, base, "api_requests", jobs.start_request_status_counts, "status-counts")
    return jobs.request_status_result(spark, sink)


def stream_fever_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Hourly on-time reading counts and peak temperature per hospital."""
    sink = run_stream(spark, base, "fever_readings", jobs.start_fever_hourly, "fever-hourly")
    return jobs.fever_hourly_result(spark, sink)


def stream_hospital_ingest(spark: SparkSession, base: str) -> DataFrame:
    """First-extract hospital reports appended by a restartable stream."""
    sink = run_stream(spark, base, "hospital_days", jobs.start_hospital_ingest, "hospital-ingest")
    return jobs.hospital_ingest_result(spark, sink)


STREAM_NET_BALANCE_SQL = NET_BALANCE_SIGNED_SQL
STREAM_TXN_DEDUPE_SQL = DISTINCT_TXNS_SQL
STREAM_HOSPITAL_INGEST_SQL = """
SELECT * EXCLUDE (first_batch) FROM (
  SELECT *, min(extract_batch) OVER (PARTITION BY hospital_code, report_date) AS first_batch FROM hospital_days)
WHERE extract_batch = first_batch
"""

STREAM_REQUEST_STATUS_COUNTS_SQL = """
SELECT lower(trim(status)) AS status, count(DISTINCT id) AS requests FROM api_requests GROUP BY 1
"""

STREAM_FEVER_HOURLY_SQL = """
WITH r AS (SELECT DISTINCT reading_id, hospital_code, date_time, temperature FROM fever_readings
           WHERE received_at <= date_time + INTERVAL 2 HOUR)
SELECT hospital_code, timezone('UTC', date_trunc('hour', timezone('UTC', date_time))) AS window_start, count(*) AS readings,
       max(CASE WHEN temperature BETWEEN 30.0 AND 45.0 THEN temperature END) AS max_temp
FROM r GROUP BY ALL
"""
