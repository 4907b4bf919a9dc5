"""Staff reports over ``employees`` and ``departments``: tenure, rankings, membership,
validation and per-department window figures.

One department holds about a quarter of the staff. Rank filters are planned as window
group limits (each task keeps only candidate rows before the exchange), and running,
remaining and neighbour figures use the bucketed operators from
``operators.windows`` so no department is windowed as one partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomwork.functions.parsing import strip_space
from loomwork.operators.quality import first_failure, write_validated
from loomwork.operators.relational import qualifying_groups
from loomwork.operators.tenure import start_date, tenure_years
from loomwork.operators.windows import (
    default_buckets,
    group_total,
    neighbor_value,
    quantile_bucket,
    running_totals,
    top_ranked,
)
from loomwork.session import new_work_path, read_table
from loomwork.sources.sql import register_views

AS_OF = dt.date(2025, 7, 1)

# DuckDB form of the strict dd-MM-yyyy start date, shared by the equivalent SQL below.
_START_SQL = (
    "CASE WHEN regexp_full_match(doj, '[0-9]{2}-[0-9]{2}-[0-9]{4}') "
    "THEN try_strptime(doj, '%d-%m-%Y')::DATE END"
)
_TENURE_SQL = f"CAST(round(datediff('day', {_START_SQL}, DATE '2025-07-01') / 365.25) AS INTEGER)"


def employees(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "employees")


def departments(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "departments")


# ---------------------------------------------------------------- tenure and membership


def with_tenure(df: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    return df.withColumn("experience", tenure_years(start_date("doj"), as_of))


def tenure_over_ten_df(emps: DataFrame, as_of: dt.date = AS_OF, years: int = 10) -> DataFrame:
    return with_tenure(emps, as_of).where(F.col("experience") > years).select(
        "emp_id", "emp_name", "experience"
    )


def tenure_over_ten(spark: SparkSession, base: str) -> DataFrame:
    """Employees whose rounded tenure on the fixed day is above ten years."""
    return tenure_over_ten_df(employees(spark, base))


TENURE_OVER_TEN_SQL = f"""
SELECT emp_id, emp_name, {_TENURE_SQL} AS experience FROM employees WHERE {_TENURE_SQL} > 10
"""


def depts_with_veterans_df(
    emps: DataFrame, depts: DataFrame, as_of: dt.date = AS_OF, years: int = 10
) -> DataFrame:
    veteran = (F.col("experience") > years) & F.col("emp_id").isNotNull()
    return qualifying_groups(depts, with_tenure(emps, as_of), "dept_id", veteran).select(
        "dept_id", "dept_name"
    )


def depts_with_veterans(spark: SparkSession, base: str) -> DataFrame:
    """Departments with at least one employee of rounded tenure above ten years."""
    return depts_with_veterans_df(employees(spark, base), departments(spark, base))


DEPTS_WITH_VETERANS_SQL = f"""
SELECT d.dept_id, d.dept_name FROM departments d
WHERE EXISTS (SELECT 1 FROM employees e WHERE e.dept_id = d.dept_id AND e.emp_id IS NOT NULL
              AND {_TENURE_SQL} > 10)
"""


def longest_serving_df(emps: DataFrame, depts: DataFrame) -> DataFrame:
    first = top_ranked(
        emps.withColumn("_start", start_date("doj")),
        "dept_id",
        [F.col("_start").asc_nulls_last()],
        k=1,
    )
    return (
        first.join(depts, "dept_id", "inner")
        .select("emp_id", "emp_name", "dept_name")
        .orderBy("emp_id")
    )


def longest_serving_per_dept(spark: SparkSession, base: str) -> DataFrame:
    """Per department, the employee(s) who joined first, with the department name."""
    return longest_serving_df(employees(spark, base), departments(spark, base))


LONGEST_SERVING_PER_DEPT_SQL = f"""
WITH r AS (SELECT *, rank() OVER (PARTITION BY dept_id ORDER BY {_START_SQL} ASC NULLS LAST) AS rk
           FROM employees)
SELECT r.emp_id, r.emp_name, d.dept_name FROM r JOIN departments d ON r.dept_id = d.dept_id
WHERE rk = 1 ORDER BY r.emp_id
"""


def dept_member_names_df(emps: DataFrame) -> DataFrame:
    # De-duplicate (department, name) pairs with a shuffle first, so the final
    # collection per department holds each distinct name once.
    pairs = emps.select("dept_id", "emp_name").distinct()
    return pairs.groupBy("dept_id").agg(
        F.sort_array(F.collect_list("emp_name")).alias("names")
    ).select("names", "dept_id")


def dept_member_names(spark: SparkSession, base: str) -> DataFrame:
    """Per department id, the sorted list of distinct employee names."""
    return dept_member_names_df(employees(spark, base))


DEPT_MEMBER_NAMES_SQL = """
SELECT coalesce(list_sort(list_distinct(list(emp_name))), []) AS names, dept_id
FROM employees GROUP BY dept_id
"""


def top_earners_per_dept(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    """The ``k`` best-paid employees of each department, ties kept."""
    emps = employees(spark, base).where(F.col("sal").isNotNull())
    joined = emps.join(departments(spark, base), "dept_id", "inner")
    ranked = top_ranked(joined, "dept_id", [F.col("sal").desc()], k, rank_col="rank")
    return ranked.select(
        "dept_id", "dept_name", "emp_id", "emp_name", "sal", F.col("rank").cast("int")
    )


TOP_EARNERS_PER_DEPT_SQL = """
WITH r AS (SELECT e.dept_id, d.dept_name, e.emp_id, e.emp_name, e.sal,
                  rank() OVER (PARTITION BY e.dept_id ORDER BY e.sal DESC) AS rk
           FROM employees e JOIN departments d ON e.dept_id = d.dept_id WHERE e.sal IS NOT NULL)
SELECT dept_id, dept_name, emp_id, emp_name, sal, CAST(rk AS INTEGER) AS rank FROM r WHERE rk <= 3
"""


# ---------------------------------------------------------------- SQL text over named views

STAFF_REPORTS_SPARK_SQL = {
    "tenure_over_ten": """
        SELECT emp_id, emp_name, experience FROM (
          SELECT emp_id, emp_name,
                 CAST(round(datediff(DATE '{as_of}', start) / 365.25BD, 0) AS INT) AS experience
          FROM (SELECT *, CASE WHEN doj RLIKE '^[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}$'
                               THEN try_to_date(doj, 'dd-MM-yyyy') END AS start FROM employees))
        WHERE experience > 10""",
    "depts_with_veterans": """
        SELECT d.dept_id, d.dept_name FROM departments d LEFT SEMI JOIN (
          SELECT dept_id FROM (
            SELECT dept_id, emp_id,
                   CAST(round(datediff(DATE '{as_of}', CASE WHEN doj RLIKE '^[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}$'
                        THEN try_to_date(doj, 'dd-MM-yyyy') END) / 365.25BD, 0) AS INT) AS experience
            FROM employees)
          WHERE experience > 10 AND emp_id IS NOT NULL) v ON d.dept_id = v.dept_id""",
    "longest_serving_per_dept": """
        SELECT r.emp_id, r.emp_name, d.dept_name FROM (
          SELECT *, rank() OVER (PARTITION BY dept_id ORDER BY start ASC NULLS LAST) AS rk
          FROM (SELECT *, CASE WHEN doj RLIKE '^[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}$'
                               THEN try_to_date(doj, 'dd-MM-yyyy') END AS start FROM employees)) r
        JOIN departments d ON r.dept_id = d.dept_id
        WHERE r.rk = 1 ORDER BY r.emp_id""",
    "dept_member_names": """
        SELECT sort_array(collect_list(emp_name)) AS names, dept_id
        FROM (SELECT DISTINCT dept_id, emp_name FROM employees) GROUP BY dept_id""",
}


def staff_sql_reports(
    spark: SparkSession, emps: DataFrame, depts: DataFrame, as_of: dt.date = AS_OF
) -> dict[str, DataFrame]:
    """Register the tables as views ``employees`` and ``departments`` and run the four
    staff reports as SQL text over them."""
    register_views(employees=emps, departments=depts)
    return {
        name: spark.sql(text.format(as_of=as_of.isoformat()))
        for name, text in STAFF_REPORTS_SPARK_SQL.items()
    }


def sql_view_reports(spark: SparkSession, base: str) -> DataFrame:
    """The tenure report as run through SQL text over the registered views."""
    return staff_sql_reports(spark, employees(spark, base), departments(spark, base))[
        "tenure_over_ten"
    ]


SQL_VIEW_REPORTS_SQL = TENURE_OVER_TEN_SQL


# ---------------------------------------------------------------- validation


def validate_employees(emps: DataFrame, depts: DataFrame) -> tuple[DataFrame, list]:
    """Rows tagged with the first failed rule (join date, then department) and the
    typed projection of passing rows."""
    checked = emps.join(
        depts.select("dept_id", F.col("dept_name").alias("_dept_name")), "dept_id", "left"
    ).withColumn("_start", start_date("doj"))
    checked = checked.withColumn(
        "_reason",
        first_failure(
            [
                ("bad join date", F.col("_start").isNotNull()),
                ("unknown department", F.col("_dept_name").isNotNull()),
            ]
        ),
    )
    typed = [
        "emp_id",
        strip_space("emp_name").alias("emp_name"),
        F.col("_start").alias("doj"),
        "sal",
        "dept_id",
        F.col("_dept_name").alias("dept_name"),
    ]
    return checked, typed


def employee_validation(spark: SparkSession, base: str) -> DataFrame:
    """Typed staff rows that pass validation; failures go to a quarantine table."""
    emps = employees(spark, base)
    checked, typed = validate_employees(emps, departments(spark, base))
    valid_path = new_work_path(spark, "employees-valid")
    n_valid, n_bad = write_validated(
        checked, typed, emps.columns, valid_path, new_work_path(spark, "employees-quarantine")
    )
    n_in = emps.count()
    if n_valid + n_bad != n_in:
        raise RuntimeError(f"validation lost rows: {n_valid} + {n_bad} != {n_in}")
    return spark.read.parquet(valid_path)


EMPLOYEE_VALIDATION_SQL = f"""
SELECT e.emp_id, trim(e.emp_name) AS emp_name, {_START_SQL} AS doj, e.sal, e.dept_id, d.dept_name
FROM employees e JOIN departments d ON e.dept_id = d.dept_id WHERE {_START_SQL} IS NOT NULL
"""


# ---------------------------------------------------------------- window figures


def _id_bucket(df: DataFrame):
    return quantile_bucket(df, "emp_id", default_buckets(df))


def running_total_global(spark: SparkSession, base: str) -> DataFrame:
    """Running total and average of salary over all staff in id order."""
    df = employees(spark, base).select("emp_id", "sal")
    out = running_totals(df, None, ["emp_id"], "sal", _id_bucket(df), "running_total", "_n")
    return out.select(
        "emp_id",
        "sal",
        "running_total",
        F.try_divide(F.col("running_total").cast("double"), F.col("_n")).alias("running_average"),
    )


RUNNING_TOTAL_GLOBAL_SQL = """
SELECT emp_id, sal,
       sum(sal) OVER (ORDER BY emp_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS running_total,
       avg(sal) OVER (ORDER BY emp_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_average
FROM employees
"""


def running_by_dept(spark: SparkSession, base: str) -> DataFrame:
    """Running total and average of salary within each department in id order."""
    df = employees(spark, base).select("emp_id", "dept_id", "sal")
    out = running_totals(
        df, "dept_id", ["emp_id"], "sal", _id_bucket(df), "running_total_dept", "_n"
    )
    return out.select(
        "emp_id",
        "dept_id",
        "sal",
        "running_total_dept",
        F.try_divide(F.col("running_total_dept").cast("double"), F.col("_n")).alias(
            "running_avg_dept"
        ),
    )


RUNNING_BY_DEPT_SQL = """
SELECT emp_id, dept_id, sal,
       sum(sal) OVER w::BIGINT AS running_total_dept, avg(sal) OVER w AS running_avg_dept
FROM employees
WINDOW w AS (PARTITION BY dept_id ORDER BY emp_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def remaining_sum(spark: SparkSession, base: str) -> DataFrame:
    """Salary from each row to the end of its department, in id order.

    A reversed running sum: linear in the group size, unlike a frame that ends at
    unbounded following.
    """
    df = employees(spark, base).select("emp_id", "dept_id", "sal")
    return running_totals(
        df, "dept_id", ["emp_id"], "sal", _id_bucket(df), "remaining_sum", reverse=True
    )


REMAINING_SUM_SQL = """
SELECT emp_id, dept_id, sal,
       sum(sal) OVER (PARTITION BY dept_id ORDER BY emp_id
                      ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)::BIGINT AS remaining_sum
FROM employees
"""


def dept_total(spark: SparkSession, base: str) -> DataFrame:
    """Each employee row with its department's salary total."""
    df = employees(spark, base).select("emp_id", "dept_id", "sal")
    return group_total(df, "dept_id", "sal", "dept_total")


DEPT_TOTAL_SQL = """
SELECT emp_id, dept_id, sal, sum(sal) OVER (PARTITION BY dept_id)::BIGINT AS dept_total FROM employees
"""


def _neighbors(spark: SparkSession, base: str, previous: bool) -> DataFrame:
    df = employees(spark, base).select("emp_id", "dept_id", "sal")
    return neighbor_value(
        df, "dept_id", "emp_id", "sal", _id_bucket(df), previous=previous, out="_nb"
    )


def previous_amount(spark: SparkSession, base: str) -> DataFrame:
    """The previous employee's salary in the department, 0 on the first row."""
    nb = _neighbors(spark, base, previous=True)
    lag_amt = F.when(F.col("_has_neighbor"), F.col("_nb")).otherwise(F.lit(0)).cast("long")
    return nb.select("emp_id", "dept_id", "sal", lag_amt.alias("lag_amt"))


PREVIOUS_AMOUNT_SQL = """
SELECT emp_id, dept_id, sal, lag(sal, 1, 0) OVER (PARTITION BY dept_id ORDER BY emp_id) AS lag_amt
FROM employees
"""


def next_amount(spark: SparkSession, base: str) -> DataFrame:
    """The next employee's salary in the department, 0 on the last row."""
    nb = _neighbors(spark, base, previous=False)
    lead_amt = F.when(F.col("_has_neighbor"), F.col("_nb")).otherwise(F.lit(0)).cast("long")
    return nb.select("emp_id", "dept_id", "sal", lead_amt.alias("lead_amt"))


NEXT_AMOUNT_SQL = """
SELECT emp_id, dept_id, sal, lead(sal, 1, 0) OVER (PARTITION BY dept_id ORDER BY emp_id) AS lead_amt
FROM employees
"""


def _pair_sum(nb: DataFrame, out: str) -> DataFrame:
    both_null = F.col("sal").isNull() & F.col("_nb").isNull()
    total = F.coalesce("sal", F.lit(0)) + F.coalesce("_nb", F.lit(0))
    return nb.select(
        "emp_id", "dept_id", "sal", F.when(both_null, F.lit(None)).otherwise(total).cast("long").alias(out)
    )


def trailing_pair_sum(spark: SparkSession, base: str) -> DataFrame:
    """Previous plus current salary within the department, in id order."""
    return _pair_sum(_neighbors(spark, base, previous=True), "trailing_sum")


TRAILING_PAIR_SUM_SQL = """
SELECT emp_id, dept_id, sal,
       sum(sal) OVER (PARTITION BY dept_id ORDER BY emp_id ROWS BETWEEN 1 PRECEDING AND CURRENT ROW)::BIGINT AS trailing_sum
FROM employees
"""


def leading_pair_sum(spark: SparkSession, base: str) -> DataFrame:
    """Current plus next salary within the department, in id order."""
    return _pair_sum(_neighbors(spark, base, previous=False), "leading_sum")


LEADING_PAIR_SUM_SQL = """
SELECT emp_id, dept_id, sal,
       sum(sal) OVER (PARTITION BY dept_id ORDER BY emp_id ROWS BETWEEN CURRENT ROW AND 1 FOLLOWING)::BIGINT AS leading_sum
FROM employees
"""
