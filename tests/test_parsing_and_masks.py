"""Parsing of raw text fields and the display masks, on small hand-built rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from loomwork.functions.masking import mask_email, mask_phone, register_mask_functions
from loomwork.functions.parsing import amount_value, rounded_quotient, strict_date, utc_date
from loomwork.operators.tenure import start_date, tenure_years


def test_amount_value_accepts_only_plain_numerals(spark):
    texts = ["3.25", " 45.00", "1e3", "-5", "+1.5", "12,50", "$20.00", "", None, "n/a", "1.2.3", ".5", "5."]
    df = spark.createDataFrame([(t,) for t in texts], "a string")
    got = [r[0] for r in df.select(amount_value("a")).collect()]
    want = [Decimal("3.25"), Decimal("45"), Decimal("1000"), Decimal("-5"), Decimal("1.5")] + [None] * 8
    assert got == want


def test_amount_sum_survives_junk_with_ansi_on(spark):
    assert spark.conf.get("spark.sql.ansi.enabled") == "true"
    df = spark.createDataFrame([("3.25",), ("x",), (None,)], "a string")
    assert df.agg(F.sum(amount_value("a"))).first()[0] == Decimal("3.25")


def test_strict_dates(spark):
    rows = [("2/28/2023",), ("2/30/2023",), (" 2/3/2023",), ("2024-03-05",), ("12/31/2024",), ("",), (None,)]
    df = spark.createDataFrame(rows, "d string")
    got = [r[0] for r in df.select(strict_date("d", "M/d/yyyy")).collect()]
    assert got == [dt.date(2023, 2, 28), None, None, None, dt.date(2024, 12, 31), None, None]
    rows = [("01-03-2012",), ("31-02-2020",), (" 01-03-2012",), ("2019-07-04",), ("1-3-2012",)]
    df = spark.createDataFrame(rows, "d string")
    got = [r[0] for r in df.select(strict_date("d", "dd-MM-yyyy")).collect()]
    assert got == [dt.date(2012, 3, 1), None, None, None, None]


def test_tenure_rounds_before_comparing(spark):
    as_of = dt.date(2025, 7, 1)
    starts = [as_of - dt.timedelta(days=3835), as_of - dt.timedelta(days=3836)]
    rows = [(d.strftime("%d-%m-%Y"),) for d in starts] + [("31-02-2020",)]
    df = spark.createDataFrame(rows, "doj string")
    got = [r[0] for r in df.select(tenure_years(start_date("doj"), as_of)).collect()]
    assert got == [10, 11, None]


def test_utc_date_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(dt.datetime(2024, 3, 15, 2, 0, tzinfo=dt.timezone.utc),)], "t timestamp")
        assert df.select(utc_date("t")).first()[0] == dt.date(2024, 3, 15)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_rounded_quotient_is_exact_half_up(spark):
    rows = [(Decimal("41"), 40), (Decimal("2.5"), 2), (Decimal("-2.5"), 2), (Decimal("1"), 3), (Decimal("0"), 0)]
    df = spark.createDataFrame(rows, "s decimal(28,8), n long")
    got = [r[0] for r in df.select(rounded_quotient("s", "n")).collect()]
    assert got == [1.03, 1.25, -1.25, 0.33, None]


# Made-up addresses and numbers, for the test only.
EMAILS = ["river@example.org", "ab@example.org", "abc@x@y", "plain", None, "finpel@", "@x.org", "Ünïcødé@example.org", "a😀b😀c@x.org"]
EMAILS_MASKED = ["r***r@example.org", "ab@example.org", "a*c@x", "p***n", "No Email", "f*****@", "@x.org", "Ü*****é@example.org", "a***c@x.org"]
PHONES = ["555-0100", "12", "", None, "+1 (555) 010"]
PHONES_MASKED = ["5******0", "12", "", "No Value", "+**********0"]


def test_masks(spark):
    df = spark.createDataFrame([(e,) for e in EMAILS], "e string")
    assert [r[0] for r in df.select(mask_email("e")).collect()] == EMAILS_MASKED
    df = spark.createDataFrame([(p,) for p in PHONES], "p string")
    assert [r[0] for r in df.select(mask_phone("p")).collect()] == PHONES_MASKED


def test_sql_masks_equal_column_masks(spark):
    register_mask_functions(spark)
    df = spark.createDataFrame([(e, p) for e, p in zip(EMAILS, PHONES + [None] * 4)], "e string, p string")
    df.createOrReplaceTempView("made_up_contacts")
    via_sql = spark.sql("SELECT mask_email(e), mask_phone(p) FROM made_up_contacts").collect()
    via_cols = df.select(mask_email("e"), mask_phone("p")).collect()
    assert [tuple(r) for r in via_sql] == [tuple(r) for r in via_cols]
    plan = spark.sql("SELECT mask_email(e) FROM made_up_contacts")._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan


def test_quotients_of_very_large_groups_round_exactly(spark):
    # The exact quotient lies just under the half-way point between 3.00 and 3.01.
    row = spark.sql("SELECT CAST('1201999999.99' AS DECIMAL(28,8)) AS t, 400000000L AS n")
    assert row.select(rounded_quotient("t", "n")).first()[0] == 3.0
