"""Bucketed running sums and neighbour values equal their literal windows."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from loomwork.operators.windows import neighbor_value, quantile_bucket, running_totals


def _example(spark):
    return spark.createDataFrame([(1, 10, 1), (2, 20, 1), (10, 30, 1)], "id long, amt long, g int")


def test_small_example(spark):
    df = _example(spark)
    b = quantile_bucket(df, "id", 2)
    run = running_totals(df, "g", ["id"], "amt", b, "rs", "rc").orderBy("id").collect()
    assert [r.rs for r in run] == [10, 30, 60]
    assert [r.rs / r.rc for r in run] == [10, 15, 20]
    rem = running_totals(df, "g", ["id"], "amt", b, "rs", reverse=True).orderBy("id").collect()
    assert [r.rs for r in rem] == [60, 50, 30]
    prev = neighbor_value(df, "g", "id", "amt", b, previous=True, out="nb").orderBy("id").collect()
    assert [(r.nb if r._has_neighbor else 0) for r in prev] == [0, 10, 20]
    nxt = neighbor_value(df, "g", "id", "amt", b, previous=False, out="nb").orderBy("id").collect()
    assert [(r.nb if r._has_neighbor else 0) for r in nxt] == [20, 30, 0]


def _random_rows(n, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        g = rnd.choice([None, 1, 1, 1, 1, 2, 3])  # group 1 is hot
        amt = None if rnd.random() < 0.2 else rnd.randint(-50, 100)
        rows.append((i * 3 + rnd.randint(0, 2), amt, g))
    return rows


def test_bucketed_windows_equal_literal_windows(spark):
    df = spark.createDataFrame(_random_rows(800), "id long, amt long, g int").dropDuplicates(["id"])
    b = quantile_bucket(df, "id", 16)
    w = Window.partitionBy("g").orderBy("id")
    want = df.select(
        "id",
        F.sum("amt").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("run"),
        F.sum("amt").over(w.rowsBetween(0, Window.unboundedFollowing)).alias("rem"),
        F.lag("amt").over(w).alias("prev"),
        F.lead("amt").over(w).alias("nxt"),
        F.lag("id").over(w).isNotNull().alias("has_prev"),
    )
    run = running_totals(df, "g", ["id"], "amt", b, "run").select("id", "run")
    rem = running_totals(df, "g", ["id"], "amt", b, "rem", reverse=True).select("id", "rem")
    prev = neighbor_value(df, "g", "id", "amt", b, True, "prev", "has_prev").select("id", "prev", "has_prev")
    nxt = neighbor_value(df, "g", "id", "amt", b, False, "nxt").select("id", "nxt")
    got = run.join(rem, "id").join(prev, "id").join(nxt, "id")
    assert sorted(got.select(*want.columns).collect()) == sorted(want.collect())


def test_global_running_total_has_no_single_partition_exchange(spark):
    df = spark.createDataFrame(_random_rows(200), "id long, amt long, g int").dropDuplicates(["id"])
    out = running_totals(df, None, ["id"], "amt", quantile_bucket(df, "id", 8), "run")
    lines = out._jdf.queryExecution().executedPlan().toString().splitlines()
    # Only the per-bucket totals (one row per bucket) may meet in one partition.
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            assert "HashAggregate(keys=[_w_bucket" in lines[i + 1]
    assert any("Exchange hashpartitioning(_w_bucket" in line for line in lines)


def test_expand_copies_numbers_every_copy(spark):
    from loomwork.operators.windows import expand_copies

    df = spark.createDataFrame([("a", 1), ("b", 7), ("c", 8), ("d", 50)], "k string, n long")
    out = expand_copies(df, "n", "i", chunk=7, spread_by=["k"]).collect()
    got = sorted((r.k, r.i) for r in out)
    want = sorted((k, i) for k, n in [("a", 1), ("b", 7), ("c", 8), ("d", 50)] for i in range(1, n + 1))
    assert got == want


def test_running_balance_with_a_large_group_of_copies(spark):
    import datetime as dt
    import os
    import tempfile

    from loomwork.plans import ledger

    t0 = dt.datetime(2024, 1, 1)
    # Made-up ledger rows, for the test only: one posting re-sent 250 times.
    rows = [(1, 7, "c", "1/1/2024", "x", "credit", "5.00", t0, None)] * 250
    rows += [
        (2, 7, "c", "1/1/2024", "x", "debit", "2.50", t0 + dt.timedelta(minutes=1), None),
        (3, 7, "c", "1/1/2024", "x", "credit", "n/a", t0 - dt.timedelta(minutes=1), None),
        (4, 8, "c", "1/1/2024", "x", None, "1.00", t0, None),
        (5, None, "c", "1/1/2024", "x", "credit", "9.00", t0, None),
    ]
    schema = ("txn_id long, customer_no long, card_type string, txn_date string, category string, "
              "txn_type string, amount string, posted_at timestamp, memo string")
    base = tempfile.mkdtemp(prefix="loomwork-ledger-")
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(base, "card_txns.parquet"))
    got = sorted(tuple(r) for r in ledger.running_customer_balance(spark, base).collect())
    want = [(3, 7, t0 - dt.timedelta(minutes=1), None, None)]
    want += [(1, 7, t0, 5.0, 5.0 * k) for k in range(1, 251)]
    want += [(2, 7, t0 + dt.timedelta(minutes=1), -2.5, 1247.5), (4, 8, t0, 1.0, 1.0)]
    assert got == sorted(want)


def test_plain_frame_and_shift_operators(spark):
    from loomwork.operators.relational import groups_having
    from loomwork.operators.windows import frame_sum, group_total, shifted_value

    df = _example(spark)
    trailing = frame_sum(df, "g", ["id"], "amt", -1, 0, "t").orderBy("id").collect()
    leading = frame_sum(df, "g", ["id"], "amt", 0, 1, "t").orderBy("id").collect()
    assert [r.t for r in trailing] == [10, 30, 50] and [r.t for r in leading] == [30, 50, 30]
    lag = shifted_value(df, "g", ["id"], "amt", 1, 0, "x").orderBy("id").collect()
    lead = shifted_value(df, "g", ["id"], "amt", -1, 0, "x").orderBy("id").collect()
    assert [r.x for r in lag] == [0, 10, 20] and [r.x for r in lead] == [20, 30, 0]
    assert [r.tot for r in group_total(df, "g", "amt", "tot").collect()] == [60, 60, 60]
    rows = spark.createDataFrame([(1, 5), (1, None), (2, None), (3, 7)], "g int, v int")
    assert sorted(tuple(r) for r in groups_having(rows, "g", "v").collect()) == [(1, 1), (3, 1)]


def test_row_buckets_follow_time_and_row_counts(spark):
    import datetime as dt

    from loomwork.operators.windows import with_row_buckets

    t0 = dt.datetime(2024, 1, 1)
    rows = [(7, t0 + dt.timedelta(minutes=i)) for i in range(6000)] + [(7, None)]
    rows += [(8, t0), (8, t0 + dt.timedelta(days=3))]
    df = spark.createDataFrame(rows, "k long, ts timestamp")
    out = with_row_buckets(df, "k", "ts", 500, "b").collect()
    assert len(out) == len(rows)
    sizes = Counter(r.b for r in out if r.k == 7)
    assert len(sizes) >= 12 and max(sizes.values()) <= 500 + 60
    assert {r.b for r in out if r.k == 8} == {0}
    ordered = sorted((r.ts or dt.datetime.min, r.b) for r in out if r.k == 7)
    assert all(a[1] <= b[1] for a, b in zip(ordered, ordered[1:]))


def test_running_balance_over_many_buckets(spark, sf0001):
    from loomwork.plans.ledger import RUNNING_CUSTOMER_BALANCE_SQL, running_customer_balance
    from tests.compare import assert_same_bag, duck

    df = running_customer_balance(spark, sf0001, bucket_rows=20)
    assert assert_same_bag(df, duck(sf0001), RUNNING_CUSTOMER_BALANCE_SQL) > 0


def test_group_medians_are_exact(spark):
    import random
    import statistics
    from decimal import Decimal

    from loomwork.operators.windows import group_medians

    rnd = random.Random(3)
    groups = {k: [Decimal(rnd.choice([1, 5, 123, 99999, rnd.randint(1, 10**7)])) / 100 for _ in range(n)]
              for k, n in enumerate([1, 2, 3, 10, 501])}
    df = spark.createDataFrame([(k, v) for k, vs in groups.items() for v in vs], "k int, v decimal(28,8)")
    found = {r.k: (r["rows"], r.twice_median) for r in group_medians(df, "k", "v").collect()}
    assert found == {k: (len(vs), 2 * statistics.median(vs)) for k, vs in groups.items()}



def _odd_ledger(spark):
    """A folder with made-up ledger rows: copies, missing customers, odd amounts and kinds."""
    import datetime as dt
    import os
    import tempfile

    t0 = dt.datetime(2024, 1, 1)
    amounts = ["5.00", " 2.5 ", None, "", "n/a", "1e2", "-3"]
    kinds = ["debit", "credit", None, "Debit"]
    rows = [
        (i, [7, 7, 7, 8, None][i % 5], "c", "1/1/2024", "x", kinds[i % 4], amounts[i % 7], t0 + dt.timedelta(minutes=40 * (i // 2)), None)
        for i in range(60)
    ]
    rows += rows[:20] + [rows[5]] * 9
    schema = ("txn_id long, customer_no long, card_type string, txn_date string, category string, "
              "txn_type string, amount string, posted_at timestamp, memo string")
    base = tempfile.mkdtemp(prefix="loomwork-ledger-")
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(base, "card_txns.parquet"))
    return base


def test_running_balance_of_odd_rows_is_the_same_in_one_piece_and_in_buckets(spark):
    from loomwork.plans.ledger import running_customer_balance

    base = _odd_ledger(spark)
    whole = [tuple(r) for r in running_customer_balance(spark, base).collect()]
    rows = spark.read.parquet(f"{base}/card_txns.parquet").where("customer_no is not null").collect()
    value = {"5.00": 5, " 2.5 ": 2.5, "1e2": 100, "-3": -3}
    want, total = [], {}
    for r in sorted(rows, key=lambda r: (r.posted_at, r.txn_id)):
        v = value.get(r.amount)
        signed = v if v is None or r.txn_type != "debit" else -v
        if signed is not None:
            total[r.customer_no] = total.get(r.customer_no, 0) + signed
        want.append((r.txn_id, r.customer_no, r.posted_at, signed, total.get(r.customer_no)))
    assert Counter(whole) == Counter(want)
    # Customer 8 stays in one piece, customer 7 is cut.
    cut = [tuple(r) for r in running_customer_balance(spark, base, bucket_rows=20).collect()]
    assert Counter(cut) == Counter(want)


def test_running_balance_shuffles_ledger_rows_once(spark, sf0001):
    from loomwork.plans.ledger import running_customer_balance

    df = running_customer_balance(spark, sf0001)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "isFinalPlan=true" in plan and plan.count("Exchange hashpartitioning") == 1


def test_row_buckets_leave_rows_without_a_key_uncut(spark):
    import datetime as dt

    from loomwork.operators.windows import with_row_buckets

    t0 = dt.datetime(2024, 1, 1)
    rows = [(None, t0 + dt.timedelta(hours=i)) for i in range(50)] + [(7, None)] * 12
    rows += [(7, t0 + dt.timedelta(hours=i)) for i in range(50)]
    found = with_row_buckets(spark.createDataFrame(rows, "k long, ts timestamp"), "k", "ts", 10, "b").collect()
    assert len(found) == len(rows)
    assert {r.b for r in found if r.k is None} == {0}
    first = {r.b for r in found if r.k == 7 and r.ts is None}
    assert len(first) == 1 and first.pop() <= min(r.b for r in found if r.k == 7)


def test_medians_beside_rows_equal_the_medians_of_groups(spark):
    from decimal import Decimal

    from loomwork.operators.windows import group_medians, with_group_medians

    rnd = random.Random(5)
    rows = [(k, Decimal(rnd.choice([1, 5, rnd.randint(1, 10**6)])) / 100) for k in range(1, 30) for _ in range(k)]
    df = spark.createDataFrame(rows, "k int, v decimal(28,8)")
    beside = with_group_medians(df, "k", "v")
    assert Counter((r.k, r.v) for r in beside.collect()) == Counter(rows)
    found = beside.select("k", "rows", "twice_median").distinct()
    assert sorted(found.collect()) == sorted(group_medians(df, "k", "v").collect())
    assert found.schema["twice_median"].dataType == group_medians(df, "k", "v").schema["twice_median"].dataType


def test_unusual_debits_of_odd_rows(spark):
    import datetime as dt
    import os
    import tempfile

    from loomwork.plans.ledger import unusual_debits

    t0 = dt.datetime(2024, 1, 1)
    later = t0 + dt.timedelta(days=1)

    def row(i, customer, amount, kind="debit", at=t0):
        return (i, customer, "c", "1/1/2024", f"x{i}", kind, amount, at, None)

    # Made-up ledger rows: customers 1 and 2 usually spend 2, customer 3 has too few debits.
    rows = [row(i, 1 + i % 2, "2") for i in range(40)] + [row(50 + i, 3, "2") for i in range(8)]
    rows += [row(100, 1, " 100.01 "), row(101, 1, "100"), row(102, 2, "500"), row(103, 3, "900"), row(104, None, "900")]
    rows += [row(105, 1, "900", "credit"), row(106, 1, None), row(107, 1, "n/a"), row(108, 1, "-900"), row(109, 2, "0")]
    # Corrected later: to a usual amount, to an unusual one, and to another customer.
    rows += [row(110, 1, "900"), row(110, 1, "2", at=later), row(111, 2, "2"), row(111, 2, "700", at=later)]
    rows += [row(112, 1, "800"), row(112, 2, "800", at=later), row(102, 2, "500")]
    schema = ("txn_id long, customer_no long, card_type string, txn_date string, category string, "
              "txn_type string, amount string, posted_at timestamp, memo string")
    base = tempfile.mkdtemp(prefix="loomwork-ledger-")
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(base, "card_txns.parquet"))
    want = [(100, 1, "x100", t0, 100.01, 2.0), (102, 2, "x102", t0, 500.0, 2.0)]
    want += [(111, 2, "x111", later, 700.0, 2.0), (112, 2, "x112", later, 800.0, 2.0)]
    # All customers in one piece; customer 1 in parts; all of them in parts.
    for task_rows in (500_000, 27, 1):
        assert sorted(map(tuple, unusual_debits(spark, base, task_rows=task_rows).collect())) == want


def test_unusual_debits_shuffle_rows_by_transaction_and_by_customer_only(spark, sf0001):
    from loomwork.plans.ledger import unusual_debits

    df = unusual_debits(spark, sf0001)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "isFinalPlan=true" in plan and plan.count("Exchange hashpartitioning") == 2
