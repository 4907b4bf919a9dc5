"""Delimited round trips, the insert-only incremental load, the keyed merge and the
streaming restarts, on small hand-built rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from loomwork.streaming import jobs

# Made-up text with the characters that break naive CSV handling.
TRICKY = [
    (1, "", None, "plain", dt.datetime(2024, 1, 1, 0, 0, 0, 123456)),
    (2, None, "", ' lead and trail ', dt.datetime(2024, 1, 2)),
    (3, 'quote " inside', "line\nbreak", "pipe | and, comma", None),
    (4, "back\\slash", "tab\tchar", "Ünïcødé 😀", dt.datetime(2023, 12, 31, 23, 59, 59, 999999)),
]
SCHEMA = "id int, a string, b string, c string, t timestamp"


def _ledger_part(spark, folder, name, rows):
    schema = "txn_id long, customer_no long, txn_type string, amount string, posted_at timestamp"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, name))


def test_stream_restart_neither_loses_nor_double_counts(spark):
    work = tempfile.mkdtemp(prefix="loomwork-stream-")
    src, ckpt, sink, dsink, dckpt = (os.path.join(work, x) for x in ("src", "ckpt", "sink", "dsink", "dckpt"))
    t0 = dt.datetime(2024, 1, 1)
    part1 = [(1, 7, "credit", "10.00", t0), (2, 7, "debit", "4.00", t0), (2, 7, "debit", "4.00", t0)]
    part2 = [(3, 7, "Debit", "1.00", t0), (4, None, "credit", "n/a", t0), (2, 7, "debit", "4.00", t0)]
    _ledger_part(spark, src, "p1", part1)
    schema = spark.read.parquet(os.path.join(src, "p1")).schema
    def stream():
        return jobs.file_stream(spark, src + "/*", schema)

    jobs.run_to_end(jobs.start_net_balance(stream(), ckpt, sink))
    jobs.run_to_end(jobs.start_txn_dedupe(stream(), dckpt, dsink))
    _ledger_part(spark, src, "p2", part2)
    for _ in range(2):
        jobs.run_to_end(jobs.start_net_balance(stream(), ckpt, sink))
        jobs.run_to_end(jobs.start_txn_dedupe(stream(), dckpt, dsink))
    balances = {r.customer_no: r.total_bal for r in jobs.net_balance_result(spark, sink).collect()}
    assert balances == {7: 10.0 - 4.0 - 4.0 + 1.0 - 4.0, None: None}
    assert spark.read.parquet(dsink).count() == 4


def test_hospital_ingest_stream_restarts_without_duplicates(spark):
    work = tempfile.mkdtemp(prefix="loomwork-ingest-")
    src, ckpt, sink = (os.path.join(work, x) for x in ("src", "ckpt", "sink"))
    schema = "hospital_code string, report_date date, city string, beds_total int, admitted int, fever_cases int, extract_batch int"
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    # Made-up daily reports, for the test only.
    first = [("H1", d1, "X", 10, 1, 0, 1), ("H1", d1, "X", 10, 1, 0, 1), (None, d1, "Y", 5, 1, None, 1)]
    later = [("H1", d1, "X", 10, 9, 9, 2), ("H1", d2, "X", 10, 2, 1, 2), (None, d1, "Y", 5, 7, 7, 2)]
    spark.createDataFrame(first, schema).coalesce(1).write.parquet(os.path.join(src, "p1"))

    def run():
        stream = jobs.file_stream(spark, src + "/*", spark.read.parquet(os.path.join(src, "p1")).schema)
        jobs.run_to_end(jobs.start_hospital_ingest(stream, ckpt, sink))

    run()
    spark.createDataFrame(later, schema).coalesce(1).write.parquet(os.path.join(src, "p2"))
    run()
    run()
    got = sorted(map(tuple, jobs.batches_result(spark, sink).collect()), key=str)
    assert got == sorted(first + [later[1]], key=str)


def test_status_and_hourly_streams_equal_batch_answers_across_restarts(spark):
    work = tempfile.mkdtemp(prefix="loomwork-streams-")
    src = os.path.join(work, "src")
    t0 = dt.datetime(2024, 1, 1, 10, 15)
    # Made-up request rows and readings, for the test only.
    req_schema = "id long, req_date string, status string, request string"
    reqs1 = [(1, "2024-01-01", "Success", None), (1, "2024-01-01", "Success", None), (2, None, None, "{}")]
    reqs2 = [(3, "2024-01-02", "success ", None), (1, "2024-01-01", "Success", None), (4, "x", "Timeout", None)]
    read_schema = "reading_id long, patient_id long, hospital_code string, date_time timestamp, temperature double, received_at timestamp"
    reads1 = [(1, 1, "H", t0, 38.5, t0), (1, 1, "H", t0, 38.5, t0), (2, 2, "H", t0, 99.9, t0)]
    reads2 = [(3, 3, "H", t0, 37.0, t0 + dt.timedelta(hours=3)), (4, 4, "H", t0 + dt.timedelta(hours=1), None, t0)]
    parts = {"req": (req_schema, reqs1, reqs2), "read": (read_schema, reads1, reads2)}
    for name, (schema, first, _) in parts.items():
        spark.createDataFrame(first, schema).coalesce(1).write.parquet(os.path.join(src, name, "p1"))

    def run_all():
        for name, start in (("req", jobs.start_request_status_counts), ("read", jobs.start_fever_hourly)):
            folder = os.path.join(src, name)
            schema = spark.read.parquet(os.path.join(folder, "p1")).schema
            stream = jobs.file_stream(spark, folder + "/*", schema)
            jobs.run_to_end(start(stream, os.path.join(work, name + "-ckpt"), os.path.join(work, name + "-sink")))

    run_all()
    for name, (schema, _, second) in parts.items():
        spark.createDataFrame(second, schema).coalesce(1).write.parquet(os.path.join(src, name, "p2"))
    run_all()
    run_all()
    status = {r.status: r.requests for r in jobs.request_status_result(spark, os.path.join(work, "req-sink")).collect()}
    assert status == {"success": 2, None: 1, "timeout": 1}
    hourly = sorted(tuple(r) for r in jobs.fever_hourly_result(spark, os.path.join(work, "read-sink")).collect())
    assert hourly == [("H", dt.datetime(2024, 1, 1, 10), 2, 38.5), ("H", dt.datetime(2024, 1, 1, 11), 1, None)]


def test_status_counts_with_a_resend_horizon(spark):
    work = tempfile.mkdtemp(prefix="loomwork-horizon-")
    src = os.path.join(work, "src")
    schema = "id long, req_date string, status string, request string"
    # Made-up request rows, for the test only.
    first = [(1, "2024-01-01", "Success", None), (1, "2024-01-01", "Success", None), (2, None, "Timeout", None)]
    second = [(1, "2024-01-01", "Success", None), (2, None, "Timeout", None), (3, "2024-01-03", "success ", None)]
    spark.createDataFrame(first, schema).coalesce(1).write.parquet(os.path.join(src, "p1"))

    def run():
        stream = jobs.file_stream(spark, src + "/*", spark.read.parquet(os.path.join(src, "p1")).schema)
        q = jobs.start_request_status_counts(
            stream, os.path.join(work, "ckpt"), os.path.join(work, "sink"), resend_horizon="30 days"
        )
        jobs.run_to_end(q)

    run()
    spark.createDataFrame(second, schema).coalesce(1).write.parquet(os.path.join(src, "p2"))
    run()
    got = {r.status: r.requests for r in jobs.request_status_result(spark, os.path.join(work, "sink")).collect()}
    assert got == {"success": 2, "timeout": 1}
