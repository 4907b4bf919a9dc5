"""Streams over tables stored as several files, one file per micro-batch, give the batch answer."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from loomwork.plans import streams
from loomwork.streaming import jobs
from tests.compare import assert_same_bag, duck

CASES = {
    "card_txns": (jobs.start_txn_dedupe, jobs.batches_result, streams.STREAM_TXN_DEDUPE_SQL),
    "fever_readings": (jobs.start_fever_hourly, jobs.fever_hourly_result, streams.STREAM_FEVER_HOURLY_SQL),
    "hospital_days": (jobs.start_hospital_ingest, jobs.hospital_ingest_result, streams.STREAM_HOSPITAL_INGEST_SQL),
    "card_txns balances": (jobs.start_net_balance, jobs.net_balance_result, streams.STREAM_NET_BALANCE_SQL),
}


@pytest.mark.parametrize("case", CASES)
def test_several_files_give_the_batch_answer(spark, sf001, case):
    start, result, sql = CASES[case]
    table = case.split()[0]
    base = tempfile.mkdtemp(prefix="loomwork-folder-")
    rows = spark.read.parquet(os.path.join(sf001, f"{table}.parquet"))
    # Files hold rows of all dates, so a lower extract of a hospital report may come last.
    part = F.floor(F.rand(1) * 3)
    rows = rows.withColumn("_part", part).persist()
    for k in range(3):
        own = rows.where(F.col("_part") == k).drop("_part").coalesce(1)
        own.write.mode("append").parquet(os.path.join(base, f"{table}.parquet"))
    rows.unpersist()
    sink = streams.run_stream(spark, base, table, start, "folder-test", max_files=1)
    assert assert_same_bag(result(spark, sink), duck(sf001), sql) > 0
