"""Reports over the card ledger ``card_txns`` (and the ``contacts`` list).

The ledger is the largest table and is skewed: one customer holds about a tenth of
all rows. Aggregations therefore combine on the map side before any exchange, joins
to contacts are left to adaptive execution (which broadcasts the contact keys only
when their measured size allows and splits skewed partitions otherwise), and running
balances use the bucketed prefix sum from ``operators.windows``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomwork.functions.masking import mask_email, mask_phone
from loomwork.functions.parsing import amount_value, round_money, strict_date, strip_space, utc_date
from loomwork.plans.contacts import duck_email_mask
from loomwork.operators.ledger import balance_pivot, balance_signed, pivot_sums, signed_amount
from loomwork.operators.quality import first_failure, write_validated
from loomwork.operators.relational import dedupe_by_key, distinct_rows, groups_having
from loomwork.operators.windows import (
    expand_copies,
    group_medians,
    running_totals,
    top_ranked,
    with_group_medians,
    with_row_buckets,
)
from loomwork.session import new_work_path, read_table
from loomwork.sources.files import read_delimited, read_mixed_delimited, write_delimited

# Layout of calendar days in ledger lines.
LEDGER_DATE_FORMAT = "M/d/yyyy"

# Running balances add up amounts to six decimals.
BALANCE_TYPE = "decimal(38,6)"

# SQL fragments shared by the equivalent SQL below: the parsed amount and the strict day.
_AMOUNT_SQL = (
    "CASE WHEN regexp_full_match(trim(amount), '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?') "
    "THEN CAST(trim(amount) AS DECIMAL(28,8)) END"
)
_DAY_SQL = (
    "CASE WHEN regexp_full_match(txn_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') "
    "THEN try_strptime(txn_date, '%m/%d/%Y')::DATE END"
)


def ledger(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "card_txns")


def net_balance_signed(spark: SparkSession, base: str) -> DataFrame:
    """Per customer: rounded sum of amounts with debits negated."""
    return balance_signed(ledger(spark, base), "customer_no", "txn_type", "amount")


NET_BALANCE_SIGNED_SQL = f"""
SELECT customer_no,
       CAST(round(sum(CASE WHEN txn_type = 'debit' THEN -({_AMOUNT_SQL}) ELSE {_AMOUNT_SQL} END), 2) AS DOUBLE) AS total_bal
FROM card_txns GROUP BY customer_no
"""


def net_balance_pivot(spark: SparkSession, base: str) -> DataFrame:
    """Per customer: total credits minus total debits, from a credit/debit pivot."""
    return balance_pivot(ledger(spark, base), "customer_no", "txn_type", "amount")


NET_BALANCE_PIVOT_SQL = f"""
SELECT customer_no,
       CAST(round(sum(CASE WHEN txn_type = 'credit' THEN {_AMOUNT_SQL} END)
                - sum(CASE WHEN txn_type = 'debit' THEN {_AMOUNT_SQL} END), 2) AS DOUBLE) AS total_bal
FROM card_txns GROUP BY customer_no
"""


def txn_type_pivot(spark: SparkSession, base: str) -> DataFrame:
    """Per customer: one rounded sum column each for credit, debit and refund."""
    return pivot_sums(
        ledger(spark, base), "customer_no", "txn_type", "amount", ["credit", "debit", "refund"]
    )


TXN_TYPE_PIVOT_SQL = f"""
SELECT customer_no,
       CAST(round(sum(CASE WHEN txn_type = 'credit' THEN {_AMOUNT_SQL} END), 2) AS DOUBLE) AS credit,
       CAST(round(sum(CASE WHEN txn_type = 'debit' THEN {_AMOUNT_SQL} END), 2) AS DOUBLE) AS debit,
       CAST(round(sum(CASE WHEN txn_type = 'refund' THEN {_AMOUNT_SQL} END), 2) AS DOUBLE) AS refund
FROM card_txns GROUP BY customer_no
"""


def daily_signed_flow(spark: SparkSession, base: str) -> DataFrame:
    """Per calendar day: credit total, debit total, net flow and row count.

    Rows whose day does not parse form one group that is dropped after aggregating,
    so each text date is parsed once per row.
    """
    df = ledger(spark, base)
    amount = amount_value("amount")
    kind = F.col("txn_type")
    zero = F.lit(0).cast("decimal(28,8)")
    sums = (
        df.groupBy(strict_date("txn_date", LEDGER_DATE_FORMAT).alias("day"))
        .agg(
            F.coalesce(F.sum(F.when(kind == "credit", amount)), zero).alias("_credit"),
            F.coalesce(F.sum(F.when(kind == "debit", amount)), zero).alias("_debit"),
            F.count(F.lit(1)).alias("rows"),
        )
        .where(F.col("day").isNotNull())
    )
    return sums.select(
        "day",
        round_money("_credit").alias("credit_total"),
        round_money("_debit").alias("debit_total"),
        round_money(F.col("_credit") - F.col("_debit")).alias("net_flow"),
        "rows",
    )


DAILY_SIGNED_FLOW_SQL = f"""
WITH t AS (SELECT {_DAY_SQL} AS day, txn_type, {_AMOUNT_SQL} AS amt FROM card_txns)
SELECT day,
       CAST(round(coalesce(sum(CASE WHEN txn_type = 'credit' THEN amt END), 0), 2) AS DOUBLE) AS credit_total,
       CAST(round(coalesce(sum(CASE WHEN txn_type = 'debit' THEN amt END), 0), 2) AS DOUBLE) AS debit_total,
       CAST(round(coalesce(sum(CASE WHEN txn_type = 'credit' THEN amt END), 0)
                - coalesce(sum(CASE WHEN txn_type = 'debit' THEN amt END), 0), 2) AS DOUBLE) AS net_flow,
       count(*) AS rows
FROM t WHERE day IS NOT NULL GROUP BY day
"""


def _debits_by_category(df: DataFrame) -> DataFrame:
    """Debit rows with a customer and a category; category spellings merged and the
    amount parsed (NULL when missing). Filters on raw columns reach the scan."""
    return df.where(
        (F.col("txn_type") == "debit")
        & F.col("customer_no").isNotNull()
        & F.col("category").isNotNull()
    ).select(
        "customer_no",
        "txn_date",
        F.lower(strip_space("category")).alias("category"),
        amount_value("amount").alias("amt"),
    )


def category_debit_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Debit spending per customer, calendar month and merged category.

    Rows without an amount or a parseable day are dropped as groups after the
    aggregation (counting only present amounts), so amounts and dates are parsed
    once per row.
    """
    return _monthly_category_spend(spark, base).select(
        "customer_no", "month", "category", round_money("_spend").alias("spend"), "lines"
    )


CATEGORY_DEBIT_BY_MONTH_SQL = f"""
WITH t AS (SELECT customer_no, lower(trim(category)) AS category, {_DAY_SQL} AS day, {_AMOUNT_SQL} AS amt
           FROM card_txns WHERE txn_type = 'debit' AND customer_no IS NOT NULL AND category IS NOT NULL)
SELECT customer_no, CAST(date_trunc('month', day) AS DATE) AS month, category,
       CAST(round(sum(amt), 2) AS DOUBLE) AS spend, count(*) AS lines
FROM t WHERE amt IS NOT NULL AND day IS NOT NULL GROUP BY ALL
"""


def _monthly_category_spend(spark: SparkSession, base: str) -> DataFrame:
    """Exact debit spend per customer, calendar month and merged category."""
    debits = _debits_by_category(ledger(spark, base))
    month = F.trunc(strict_date("txn_date", LEDGER_DATE_FORMAT), "month")
    grouped = debits.groupBy("customer_no", month.alias("month"), "category").agg(
        F.sum("amt").alias("_spend"), F.count("amt").alias("lines")
    )
    return grouped.where(F.col("month").isNotNull() & (F.col("lines") > 0))


def customer_category_trend(spark: SparkSession, base: str) -> DataFrame:
    """Per customer, merged category and calendar month with debit spend: the spend,
    the spend of the calendar month before (NULL when there was none) and the change.

    The comparison runs over the per-month table (at most one row per customer,
    category and month), never over ledger rows.
    """
    monthly = _monthly_category_spend(spark, base)
    w = Window.partitionBy("customer_no", "category").orderBy("month")
    prev_month = F.lag("month").over(w)
    prev_spend = F.when(prev_month == F.add_months("month", -1), F.lag("_spend").over(w))
    return monthly.withColumn("_prev", prev_spend).select(
        "customer_no",
        "category",
        "month",
        round_money("_spend").alias("spend"),
        round_money("_prev").alias("previous_spend"),
        round_money(F.col("_spend") - F.col("_prev")).alias("change"),
    )


CUSTOMER_CATEGORY_TREND_SQL = f"""
WITH t AS (SELECT customer_no, lower(trim(category)) AS category,
                  CAST(date_trunc('month', {_DAY_SQL}) AS DATE) AS month, {_AMOUNT_SQL} AS amt
           FROM card_txns WHERE txn_type = 'debit' AND customer_no IS NOT NULL AND category IS NOT NULL),
m AS (SELECT customer_no, category, month, sum(amt) AS spend FROM t
      WHERE amt IS NOT NULL AND month IS NOT NULL GROUP BY ALL),
p AS (SELECT *, CASE WHEN lag(month) OVER w = month - INTERVAL 1 MONTH THEN lag(spend) OVER w END AS prev
      FROM m WINDOW w AS (PARTITION BY customer_no, category ORDER BY month))
SELECT customer_no, category, month, CAST(round(spend, 2) AS DOUBLE) AS spend,
       CAST(round(prev, 2) AS DOUBLE) AS previous_spend, CAST(round(spend - prev, 2) AS DOUBLE) AS change
FROM p
"""


def top_categories_per_customer(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    """Each customer's ``k`` largest debit categories by spend, ties kept."""
    spend = (
        _debits_by_category(ledger(spark, base))
        .groupBy("customer_no", "category")
        .agg(F.sum("amt").alias("_spend"), F.count("amt").alias("_n"))
        .where(F.col("_n") > 0)
    )
    ranked = top_ranked(spend, "customer_no", [F.col("_spend").desc()], k, rank_col="rank")
    return ranked.select(
        "customer_no", "category", round_money("_spend").alias("spend"), F.col("rank").cast("int")
    )


TOP_CATEGORIES_PER_CUSTOMER_SQL = f"""
WITH t AS (SELECT customer_no, lower(trim(category)) AS category, sum({_AMOUNT_SQL}) AS spend
           FROM card_txns
           WHERE txn_type = 'debit' AND customer_no IS NOT NULL AND category IS NOT NULL
             AND ({_AMOUNT_SQL}) IS NOT NULL
           GROUP BY ALL),
r AS (SELECT *, rank() OVER (PARTITION BY customer_no ORDER BY spend DESC) AS rank FROM t)
SELECT customer_no, category, CAST(round(spend, 2) AS DOUBLE) AS spend, CAST(rank AS INTEGER) AS rank
FROM r WHERE rank <= 3
"""


def distinct_txns(spark: SparkSession, base: str) -> DataFrame:
    """The ledger without whole-row duplicates; corrections stay."""
    return distinct_rows(ledger(spark, base))


DISTINCT_TXNS_SQL = "SELECT DISTINCT * FROM card_txns"


def txn_latest_by_id(spark: SparkSession, base: str) -> DataFrame:
    """One row per ledger id: the posting with the greatest ``posted_at``."""
    return dedupe_by_key(ledger(spark, base), "txn_id", [F.col("posted_at").desc()])


TXN_LATEST_BY_ID_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY posted_at DESC) AS rn FROM card_txns)
WHERE rn = 1
"""


def orphan_txns(spark: SparkSession, base: str) -> DataFrame:
    """Ledger rows whose customer is missing or not in the contact list."""
    contacts = read_table(spark, base, "contacts").select("customer_no")
    return ledger(spark, base).join(contacts, "customer_no", "left_anti").select(
        *ledger(spark, base).columns
    )


ORPHAN_TXNS_SQL = """
SELECT * FROM card_txns t
WHERE t.customer_no IS NULL OR NOT EXISTS (SELECT 1 FROM contacts c WHERE c.customer_no = t.customer_no)
"""


def customer_statement(spark: SparkSession, base: str) -> DataFrame:
    """Per contact: masked details, ledger row count and signed net balance."""
    contacts = read_table(spark, base, "contacts")
    df = ledger(spark, base).where(F.col("customer_no").isNotNull())
    per_customer = df.groupBy("customer_no").agg(
        F.count(F.lit(1)).alias("txn_count"),
        round_money(F.sum(signed_amount("txn_type", amount_value("amount")))).alias("total_bal"),
    )
    return contacts.join(per_customer, "customer_no", "left").select(
        "customer_no",
        strip_space("customer_name").alias("customer_name"),
        mask_email("email").alias("masked_email"),
        mask_phone("mobile").alias("masked_mobile"),
        F.coalesce("txn_count", F.lit(0)).cast("long").alias("txn_count"),
        "total_bal",
    )


CUSTOMER_STATEMENT_SQL = f"""
WITH b AS (SELECT customer_no, count(*) AS n,
                  round(sum(CASE WHEN txn_type = 'debit' THEN -({_AMOUNT_SQL}) ELSE {_AMOUNT_SQL} END), 2) AS bal
           FROM card_txns WHERE customer_no IS NOT NULL GROUP BY customer_no)
SELECT c.customer_no, trim(c.customer_name) AS customer_name, {duck_email_mask('c.email')} AS masked_email,
       coalesce(CASE WHEN length(c.mobile) <= 2 THEN c.mobile
                     ELSE left(c.mobile, 1) || repeat('*', length(c.mobile) - 2) || right(c.mobile, 1) END,
                'No Value') AS masked_mobile,
       coalesce(b.n, 0) AS txn_count, CAST(b.bal AS DOUBLE) AS total_bal
FROM contacts c LEFT JOIN b ON c.customer_no = b.customer_no
"""


def running_customer_balance(
    spark: SparkSession, base: str, bucket_rows: int = 2_000_000
) -> DataFrame:
    """Running signed balance on each ledger row, per customer in posting order.

    The rows of a customer with at most ``bucket_rows`` rows are summed in one task, after
    a single shuffle. Larger customers are cut into buckets of about that size, which follow
    the posting time and are chained by carried totals. Their copies (rows equal in posting
    time and id) are collapsed to one row with a count by a map-side combined aggregation,
    so a large group of copies is never sorted in one task, and expanded again afterwards,
    the k-th copy adding k times the amount.
    """
    signed = signed_amount("txn_type", amount_value("amount")).alias("_signed")
    rows = with_row_buckets(
        ledger(spark, base).where(F.col("customer_no").isNotNull()), "customer_no", "posted_at", bucket_rows
    )
    order = ["posted_at", "txn_id"]

    # Dealt out before the summed value is derived, so that only one amount is shuffled.
    whole = (
        rows.where(F.col("_time_bucket") == 0)
        .select("txn_id", "customer_no", "posted_at", signed)
        .repartition("customer_no")
        .withColumn("_v", F.col("_signed").cast(BALANCE_TYPE))
    )
    balances = running_totals(whole, "customer_no", order, "_v", None, sum_col="_balance")

    collapsed = (
        rows.where(F.col("_time_bucket") > 0)
        .groupBy("customer_no", "_time_bucket", *order, signed)
        .agg(F.count(F.lit(1)).alias("_copies"))
        .withColumn("_v", (F.col("_signed") * F.col("_copies")).cast(BALANCE_TYPE))
    )
    running = running_totals(
        collapsed, "customer_no", order, "_v", F.col("_time_bucket"), sum_col="_end"
    )
    copies = expand_copies(running, "_copies", "_k", spread_by=order)
    # The sum at the end of a group of copies, less the copies still to come.
    at_copy = F.when(F.col("_signed").isNull(), F.col("_end")).otherwise(
        F.col("_end") - F.col("_v") + F.col("_signed") * F.col("_k")
    )
    columns = ["txn_id", "customer_no", "posted_at", "_signed", "_balance"]
    return (
        balances.select(*columns)
        .unionByName(copies.withColumn("_balance", at_copy).select(*columns))
        .select(
            *columns[:3],
            F.col("_signed").cast("double").alias("signed_amount"),
            round_money("_balance").alias("running_balance"),
        )
    )


RUNNING_CUSTOMER_BALANCE_SQL = f"""
WITH t AS (SELECT txn_id, customer_no, posted_at,
                  CASE WHEN txn_type = 'debit' THEN -({_AMOUNT_SQL}) ELSE {_AMOUNT_SQL} END AS s
           FROM card_txns WHERE customer_no IS NOT NULL)
SELECT txn_id, customer_no, posted_at, CAST(s AS DOUBLE) AS signed_amount,
       CAST(round(sum(s) OVER (PARTITION BY customer_no ORDER BY posted_at, txn_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 2) AS DOUBLE) AS running_balance
FROM t
"""


def unusual_debits(
    spark: SparkSession, base: str, factor: int = 50, least_rows: int = 10, task_rows: int = 500_000
) -> DataFrame:
    """Debits of more than ``factor`` times the customer's median debit, for customers
    with at least ``least_rows`` debits.

    Corrected ledger rows count as corrected. Amounts are compared as exact decimals.

    The debits of a customer are ranked in one task, unless the ledger has more than
    ``task_rows`` rows of that customer. The medians of those few customers are counted in
    parts and joined.
    """
    debits = (
        txn_latest_by_id(spark, base)
        .where((F.col("txn_type") == "debit") & F.col("customer_no").isNotNull())
        .select("txn_id", "customer_no", "category", "posted_at", amount_value("amount").alias("_amount"))
        .where(F.col("_amount") > 0)
    )
    # At most one customer per task_rows ledger rows.
    large = groups_having(ledger(spark, base), "customer_no", "customer_no", above=task_rows)
    in_parts = F.col("customer_no").isin([r.customer_no for r in large.collect()])
    cut = debits.where(in_parts)
    rated = with_group_medians(debits.where(~in_parts), "customer_no", "_amount").unionByName(
        cut.join(group_medians(cut, "customer_no", "_amount"), "customer_no")
    )
    # Twice the median is the sum of the two middle amounts, which needs no rounding.
    return (
        rated.where(F.col("rows") >= least_rows)
        .where(F.col("_amount") * 2 > F.col("twice_median") * factor)
        .select(
            "txn_id",
            "customer_no",
            "category",
            "posted_at",
            F.col("_amount").cast("double").alias("amount"),
            (F.col("twice_median").cast("double") / 2).alias("usual"),
        )
    )


UNUSUAL_DEBITS_SQL = f"""
WITH d AS (SELECT txn_id, customer_no, category, posted_at, {_AMOUNT_SQL} AS v FROM ({TXN_LATEST_BY_ID_SQL})
           WHERE txn_type = 'debit' AND customer_no IS NOT NULL),
m AS (SELECT customer_no, count(*) AS n, list_sort(list(v)) AS s FROM d WHERE v > 0 GROUP BY customer_no),
t AS (SELECT customer_no, s[(n + 1) // 2] + s[n // 2 + 1] AS twice FROM m WHERE n >= 10)
SELECT txn_id, d.customer_no, category, posted_at, v::DOUBLE AS amount, twice::DOUBLE / 2 AS usual
FROM d JOIN t ON d.customer_no = t.customer_no WHERE 2 * v > 50 * twice
"""


def sampled_txns(
    spark: SparkSession, base: str, fraction: float = 0.01, seed: int = 20240101
) -> DataFrame:
    """A repeatable Bernoulli sample: each row occurrence kept independently."""
    return ledger(spark, base).sample(withReplacement=False, fraction=fraction, seed=seed)


def approx_amount_quantiles(
    spark: SparkSession, base: str, accuracy: int = 10_000
) -> DataFrame:
    """Approximate median, 90th and 99th percentile debit amount per merged category.

    Uses Spark's mergeable quantile summaries (relative rank error ``1 / accuracy``),
    which combine on the map side; exact counts come with them.
    """
    df = ledger(spark, base).where(
        (F.col("txn_type") == "debit") & F.col("category").isNotNull()
    ).select(
        F.lower(strip_space("category")).alias("category"),
        amount_value("amount").cast("double").alias("amt"),
    )
    q = F.percentile_approx("amt", [0.5, 0.9, 0.99], accuracy)
    grouped = df.groupBy("category").agg(F.count("amt").alias("n"), q.alias("_q"))
    return grouped.where(F.col("n") > 0).select(
        "category",
        "n",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def heavy_hitter_customers(
    spark: SparkSession, base: str, share: float = 0.01
) -> DataFrame:
    """Customers holding at least ``share`` of all ledger rows, with their row counts.

    The per-customer counts combine on the map side; the total is one metadata-light
    count. Counts are exact, which is within any allowed estimation error.
    """
    df = ledger(spark, base)
    total = df.count()
    counts = df.where(F.col("customer_no").isNotNull()).groupBy("customer_no").agg(
        F.count(F.lit(1)).alias("rows_est")
    )
    return counts.where(F.col("rows_est") >= F.lit(share * total))


VALID_TXN_TYPES = ("credit", "debit", "refund")


def validate_ledger(df: DataFrame) -> tuple[DataFrame, list]:
    """Ledger rows tagged with the first failed rule, and the typed projection of
    passing rows (amount as decimal(18,2), day as a date, type normalised)."""
    amount = F.round(amount_value("amount"), 2).try_cast("decimal(18,2)")
    day = strict_date("txn_date", LEDGER_DATE_FORMAT)
    kind = F.lower(strip_space("txn_type"))
    checked = df.withColumns({"_amount": amount, "_day": day, "_kind": kind})
    checked = checked.withColumn(
        "_reason",
        first_failure(
            [
                ("missing customer", F.col("customer_no").isNotNull()),
                ("bad amount", F.col("_amount").isNotNull()),
                ("bad date", F.col("_day").isNotNull()),
                ("bad type", F.col("_kind").isin(*VALID_TXN_TYPES)),
            ]
        ),
    )
    typed = [
        "txn_id",
        "customer_no",
        "card_type",
        F.col("_day").alias("txn_day"),
        "category",
        F.col("_kind").alias("txn_type"),
        F.col("_amount").alias("amount"),
        "posted_at",
        "memo",
    ]
    return checked, typed


def load_validated_ledger(
    spark: SparkSession, df: DataFrame, valid_path: str, quarantine_path: str
) -> DataFrame:
    """Write valid typed ledger rows and the quarantine; return the valid table.

    Raises when the two written tables do not add up to the input row count.
    """
    checked, typed = validate_ledger(df)
    n_valid, n_bad = write_validated(checked, typed, df.columns, valid_path, quarantine_path)
    n_in = df.count()
    if n_valid + n_bad != n_in:
        raise RuntimeError(f"validation lost rows: {n_valid} + {n_bad} != {n_in}")
    return spark.read.parquet(valid_path)


def txn_load_validation(spark: SparkSession, base: str) -> DataFrame:
    """Typed ledger rows that pass validation; failures go to a quarantine table."""
    return load_validated_ledger(
        spark,
        ledger(spark, base),
        new_work_path(spark, "ledger-valid"),
        new_work_path(spark, "ledger-quarantine"),
    )


TXN_LOAD_VALIDATION_SQL = f"""
WITH t AS (SELECT *, CAST(round({_AMOUNT_SQL}, 2) AS DECIMAL(18,2)) AS amt, {_DAY_SQL} AS day,
                  lower(trim(txn_type)) AS kind FROM card_txns)
SELECT txn_id, customer_no, card_type, day AS txn_day, category, kind AS txn_type, amt AS amount, posted_at, memo
FROM t WHERE customer_no IS NOT NULL AND amt IS NOT NULL AND day IS NOT NULL AND kind IN ('credit', 'debit', 'refund')
"""


def export_ledger(spark: SparkSession, df: DataFrame, out: str) -> DataFrame:
    """Append the ledger as comma-separated files with a header to ``out`` and return
    the whole folder read back by header under the ledger's schema."""
    write_delimited(df, out, sep=",", header=True, mode="append")
    return read_delimited(spark, out, df.schema, sep=",", header=True, multiline=True)


def load_ledger_folder(spark: SparkSession, folder: str, schema: StructType, target: str) -> DataFrame:
    """Load comma-separated ledger files from several senders into the Parquet table
    ``target`` and return it.

    Each sender orders its columns as it likes and may leave some out: a value belongs to
    the column that its own file's header names.
    """
    rows = read_mixed_delimited(spark, folder, schema, multiline=True)
    rows.write.mode("append").parquet(target)
    return spark.read.schema(schema).parquet(target)


def delimited_export_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """One append of the ledger to a new CSV folder, read back."""
    return export_ledger(spark, ledger(spark, base), new_work_path(spark, "ledger-csv"))


DELIMITED_EXPORT_ROUNDTRIP_SQL = "SELECT * FROM card_txns"


def customer_monthly_statement(spark: SparkSession, base: str) -> DataFrame:
    """Per customer and calendar month of the ledger: opening balance, credits (every
    amount that is not a debit), debits, closing balance and row count.

    Balances chain months with a window over the small per-month table (at most one
    row per customer and month), never over ledger rows. Rows without a customer or
    whose day does not parse strictly are left out; amounts are exact decimals
    rounded half up on output.
    """
    df = ledger(spark, base).where(F.col("customer_no").isNotNull())
    day = strict_date("txn_date", LEDGER_DATE_FORMAT)
    amount = amount_value("amount")
    is_debit = F.col("txn_type") == F.lit("debit")
    monthly = (
        df.where(day.isNotNull())
        .groupBy("customer_no", F.trunc(day, "month").alias("month"))
        .agg(
            F.sum(F.when(~is_debit | F.col("txn_type").isNull(), amount)).alias("_credits"),
            F.sum(F.when(is_debit, amount)).alias("_debits"),
            F.count(F.lit(1)).alias("lines"),
        )
        .withColumn(
            "_net", F.coalesce("_credits", F.lit(0)) - F.coalesce("_debits", F.lit(0))
        )
    )
    upto = Window.partitionBy("customer_no").orderBy("month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    closing = F.sum("_net").over(upto)
    return monthly.select(
        "customer_no",
        "month",
        round_money(closing - F.col("_net")).alias("opening_balance"),
        round_money(F.coalesce("_credits", F.lit(0))).alias("credits"),
        round_money(F.coalesce("_debits", F.lit(0))).alias("debits"),
        round_money(closing).alias("closing_balance"),
        "lines",
    )


CUSTOMER_MONTHLY_STATEMENT_SQL = f"""
WITH t AS (SELECT customer_no, CAST(date_trunc('month', {_DAY_SQL}) AS DATE) AS month, txn_type,
                  {_AMOUNT_SQL} AS amt FROM card_txns WHERE customer_no IS NOT NULL),
m AS (SELECT customer_no, month,
             coalesce(sum(CASE WHEN txn_type IS DISTINCT FROM 'debit' THEN amt END), 0) AS credits,
             coalesce(sum(CASE WHEN txn_type = 'debit' THEN amt END), 0) AS debits, count(*) AS lines
      FROM t WHERE month IS NOT NULL GROUP BY ALL),
c AS (SELECT *, sum(credits - debits) OVER (PARTITION BY customer_no ORDER BY month
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS closing FROM m)
SELECT customer_no, month, CAST(round(closing - (credits - debits), 2) AS DOUBLE) AS opening_balance,
       CAST(round(credits, 2) AS DOUBLE) AS credits, CAST(round(debits, 2) AS DOUBLE) AS debits,
       CAST(round(closing, 2) AS DOUBLE) AS closing_balance, lines
FROM c
"""


def ledger_restatement(spark: SparkSession, base: str, closing_day: int = 5) -> DataFrame:
    """Per ledger month: lines and signed total as they stood when the month was closed, and
    as they stand now that late postings and corrections are in.

    A month closes at 00:00 UTC on day ``closing_day`` (1 to 28) of the next one. Of the
    versions of a transaction, the last one posted before a given time is valid then. A version
    whose day can't be read belongs to no month but still replaces earlier ones.

    Only the last version posted between two closes can be valid at any close, so versions
    are first cut down to one per transaction and closing period, on the map side too.
    """
    df = ledger(spark, base)
    month = F.trunc(strict_date("txn_date", LEDGER_DATE_FORMAT), "month")
    # The period named by month M runs from the closing day of M to that of the next month.
    period = F.trunc(F.date_sub(utc_date("posted_at"), closing_day - 1), "month")
    versions = (
        df.select(
            "txn_id",
            "posted_at",
            period.alias("_period"),
            month.alias("month"),
            signed_amount("txn_type", amount_value("amount")).alias("_signed"),
        )
        .groupBy("txn_id", "_period")
        .agg(F.max_by("month", "posted_at").alias("month"), F.max_by("_signed", "posted_at").alias("_signed"))
    )
    replaced = F.lead("_period").over(Window.partitionBy("txn_id").orderBy("_period"))
    valid = versions.withColumn("_replaced", replaced).where(F.col("month").isNotNull())
    final = F.col("_replaced").isNull()
    closed = (F.col("_period") <= F.col("month")) & (final | (F.col("_replaced") > F.col("month")))
    totals = valid.groupBy("month").agg(
        F.count_if(closed).alias("closed_lines"),
        F.sum(F.when(closed, F.col("_signed"))).alias("_closed"),
        F.count_if(final).alias("final_lines"),
        F.sum(F.when(final, F.col("_signed"))).alias("_final"),
    )
    # Months whose versions have all been replaced within a period are listed too.
    months = df.select(month.alias("month")).where(F.col("month").isNotNull()).distinct()
    zero = F.lit(0).cast("decimal(38,8)")
    return months.join(totals, "month", "left").select(
        "month",
        F.coalesce("closed_lines", F.lit(0)).cast("long").alias("closed_lines"),
        round_money(F.coalesce("_closed", zero)).alias("closed_net"),
        F.coalesce("final_lines", F.lit(0)).cast("long").alias("final_lines"),
        round_money(F.coalesce("_final", zero)).alias("final_net"),
    )


LEDGER_RESTATEMENT_SQL = f"""
WITH v AS (SELECT DISTINCT txn_id, timezone('UTC', posted_at) AS posted, date_trunc('month', {_DAY_SQL})::DATE AS month,
                  CASE WHEN txn_type = 'debit' THEN -({_AMOUNT_SQL}) ELSE {_AMOUNT_SQL} END AS amt FROM card_txns),
n AS (SELECT *, lead(posted) OVER (PARTITION BY txn_id ORDER BY posted) AS replaced,
             month + INTERVAL 1 MONTH + INTERVAL 4 DAYS AS close FROM v),
f AS (SELECT *, posted < close AND coalesce(replaced >= close, true) AS closed, replaced IS NULL AS final FROM n)
SELECT month, count(*) FILTER (WHERE closed) AS closed_lines,
       CAST(round(coalesce(sum(amt) FILTER (WHERE closed), 0), 2) AS DOUBLE) AS closed_net,
       count(*) FILTER (WHERE final) AS final_lines,
       CAST(round(coalesce(sum(amt) FILTER (WHERE final), 0), 2) AS DOUBLE) AS final_net
FROM f WHERE month IS NOT NULL GROUP BY month
"""
