"""Balance and ranking rules on small hand-built rows."""

from __future__ import annotations

from loomwork.operators.ledger import balance_pivot, balance_signed, pivot_sums
from loomwork.plans.staff import longest_serving_df, tenure_over_ten_df


def test_pivot_and_signed_balances_differ_as_intended(spark):
    rows = [
        ("a", "credit", "10"), ("a", "debit", "4"),
        ("b", "debit", "5"),
        ("c", "credit", "3"), ("c", "debit", "1"), ("c", "refund", "2"),
        ("d", "Debit", "7"), ("d", None, "1"), ("d", "debit", "x"),
    ]
    df = spark.createDataFrame(rows, "k string, t string, a string")
    pivot = {r.k: r.total_bal for r in balance_pivot(df, "k", "t", "a").collect()}
    signed = {r.k: r.total_bal for r in balance_signed(df, "k", "t", "a").collect()}
    assert pivot == {"a": 6.0, "b": None, "c": 2.0, "d": None}
    assert signed == {"a": 6.0, "b": -5.0, "c": 4.0, "d": 8.0}
    wide = {r.k: (r.credit, r.debit, r.refund) for r in pivot_sums(df, "k", "t", "a", ["credit", "debit", "refund"]).collect()}
    assert wide["c"] == (3.0, 1.0, 2.0) and wide["d"] == (None, None, None)


def test_first_joiners_keep_ties_and_all_null_groups(spark):
    # Made-up staff rows, for the test only.
    emps = spark.createDataFrame(
        [
            (1, "ann", "01-01-2000", 10, 1), (2, "bo", "01-01-2000", 10, 1), (3, "cy", None, 10, 1),
            (4, "di", "05-05-2001", 10, 1), (5, "ed", None, 10, 2), (6, "fi", "31-02-2020", 10, 2),
            (7, "gu", "01-01-1990", 10, None), (8, "ha", "01-01-1990", 10, 99),
        ],
        "emp_id long, emp_name string, doj string, sal long, dept_id int",
    )
    depts = spark.createDataFrame([(1, "One"), (2, "Two"), (3, "Three")], "dept_id int, dept_name string")
    got = [tuple(r) for r in longest_serving_df(emps, depts).collect()]
    assert got == [(1, "ann", "One"), (2, "bo", "One"), (5, "ed", "Two"), (6, "fi", "Two")]
    vets = {r.emp_id: r.experience for r in tenure_over_ten_df(emps).collect()}
    assert vets == {1: 25, 2: 25, 4: 24, 7: 35, 8: 35}


def test_staff_reports_as_sql_equal_dataframe_reports(spark, data_dir):
    import os

    from loomwork.plans import staff
    from tests.compare import bag

    for folder in ("sf0.01", "odd"):
        base = os.path.join(data_dir, folder)
        emps, depts = staff.employees(spark, base), staff.departments(spark, base)
        via_sql = staff.staff_sql_reports(spark, emps, depts)
        via_df = {
            "tenure_over_ten": staff.tenure_over_ten_df(emps),
            "depts_with_veterans": staff.depts_with_veterans_df(emps, depts),
            "longest_serving_per_dept": staff.longest_serving_df(emps, depts),
            "dept_member_names": staff.dept_member_names_df(emps),
        }
        for name, df in via_df.items():
            assert via_sql[name].columns == df.columns
            assert bag(via_sql[name].collect()) == bag(df.collect()), name
        assert [r.emp_id for r in via_sql["longest_serving_per_dept"].collect()] == sorted(
            r.emp_id for r in via_df["longest_serving_per_dept"].collect()
        )


def test_validation_splits_every_row_once(spark, data_dir):
    import os
    import tempfile

    from loomwork.operators.quality import write_validated
    from loomwork.plans import ledger, staff

    base = os.path.join(data_dir, "odd")
    work = tempfile.mkdtemp(prefix="loomwork-valid-")
    src = ledger.ledger(spark, base)
    checked, typed = ledger.validate_ledger(src)
    good, bad = os.path.join(work, "good"), os.path.join(work, "bad")
    n_good, n_bad = write_validated(checked, typed, src.columns, good, bad)
    assert n_good + n_bad == src.count()
    reasons = {r.reason for r in spark.read.parquet(bad).select("reason").distinct().collect()}
    assert reasons <= {"missing customer", "bad amount", "bad date", "bad type"} and reasons
    quarantined = spark.read.parquet(bad).drop("reason")
    assert quarantined.columns == src.columns
    emps = staff.employees(spark, base)
    checked, typed = staff.validate_employees(emps, staff.departments(spark, base))
    n_good, n_bad = write_validated(checked, typed, emps.columns, os.path.join(work, "eg"), os.path.join(work, "eb"))
    assert n_good + n_bad == emps.count()
