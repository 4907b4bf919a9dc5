"""Reports whose answer is an estimate or depends on the physical layout: each one is
checked against its stated error bound or law, computed exactly here."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from loomwork.functions.parsing import amount_value, strip_space
from loomwork.plans import ledger, skew


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.1")


def test_quantiles_within_rank_error(spark, base):
    got = {r.category: r for r in ledger.approx_amount_quantiles(spark, base).collect()}
    src = ledger.ledger(spark, base).where(
        (F.col("txn_type") == "debit") & F.col("category").isNotNull()
    ).select(F.lower(strip_space("category")).alias("c"), amount_value("amount").cast("double").alias("a"))
    values = defaultdict(list)
    for r in src.where(F.col("a").isNotNull()).collect():
        values[r.c].append(r.a)
    assert set(got) == set(values)
    for cat, xs in values.items():
        xs.sort()
        n = len(xs)
        assert got[cat].n == n
        for q, v in ((0.5, got[cat].p50), (0.9, got[cat].p90), (0.99, got[cat].p99)):
            lo = sum(1 for x in xs if x < v)
            hi = sum(1 for x in xs if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_heavy_hitters(spark, base):
    df = ledger.ledger(spark, base)
    total = df.count()
    exact = {r.customer_no: r["count"] for r in df.where(F.col("customer_no").isNotNull()).groupBy("customer_no").count().collect()}
    got = {r.customer_no: r.rows_est for r in ledger.heavy_hitter_customers(spark, base).collect()}
    assert {c for c, n in exact.items() if n >= 0.01 * total} <= set(got)
    assert all(exact[c] >= 0.005 * total and abs(n - exact[c]) <= 0.001 * total for c, n in got.items())


def test_sample_size_and_repeatability(spark, base):
    n = ledger.ledger(spark, base).count()
    first = ledger.sampled_txns(spark, base).collect()
    assert abs(len(first) - 0.01 * n) <= 4 * math.sqrt(0.01 * 0.99 * n) + 1
    assert Counter(first) == Counter(ledger.sampled_txns(spark, base).collect())
    src = Counter(ledger.ledger(spark, base).collect())
    assert not Counter(first) - src


def test_salts_spread_hot_customers_evenly(spark, base):
    rows = skew.salt_hot_customers(spark, base).collect()
    per = defaultdict(Counter)
    for r in rows:
        assert 0 <= r.salt < 8
        assert r.salted_key == (None if r.customer_no is None else f"{r.customer_no}_{r.salt}")
        per[r.customer_no][r.salt] += 1
    for cust, salts in per.items():
        total = sum(salts.values())
        if cust is not None and total >= 8000:
            assert all(0.8 * total / 8 <= salts[s] <= 1.2 * total / 8 for s in range(8))
    again = skew.salt_hot_customers(spark, base).collect()
    assert Counter(rows) == Counter(again)


def test_partition_laws(spark, base):
    n = ledger.ledger(spark, base).count()
    counts = skew.partition_row_counts(spark, base).collect()
    assert len({r.part_id for r in counts}) == len(counts) <= 8
    assert sum(r.rows for r in counts) == n
    check = skew.customer_partition_check(spark, base).collect()
    assert len({r.customer_no for r in check}) == len(check)
    hot = max(check, key=lambda r: r.rows)
    assert max(r.rows for r in counts) >= hot.rows
    report = skew.skew_partition_report(spark, base).collect()
    by_layout = defaultdict(list)
    for r in report:
        by_layout[r.layout].append(r.rows)
    assert sum(by_layout["by_key"]) == sum(by_layout["by_salted_key"]) == n
    assert max(by_layout["by_salted_key"]) < max(by_layout["by_key"])
