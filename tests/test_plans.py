"""Physical plans: filters and column pruning reach the scan, rank filters are cut
before the shuffle, and no Python worker runs outside the JSON helpers."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from loomwork.plans import  ledger, requests, staff
from loomwork.session import read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_balance_reads_only_needed_columns(spark, base):
    plan = plan_of(ledger.net_balance_signed(spark, base))
    assert "ReadSchema: struct<customer_no:bigint,txn_type:string,amount:string>" in plan


def test_rank_filters_run_before_the_exchange(spark, base):
    for df in (staff.longest_serving_per_dept(spark, base), ledger.txn_latest_by_id(spark, base)):
        assert "WindowGroupLimit" in plan_of(df) and "Partial" in plan_of(df)


@pytest.mark.parametrize(
    "fn",
    [
        ledger.net_balance_pivot,
        ledger.running_customer_balance,
        ledger.customer_statement,
        staff.running_by_dept,
        requests.request_status_daily,
    ],
)
def test_no_python_in_plan(spark, base, fn):
    plan = plan_of(fn(spark, base))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_json_helper_sees_only_flagged_rows(spark, base):
    plan = plan_of(requests.requests_response_member(spark, base))
    assert "ArrowEvalPython" in plan and "CASE WHEN RLIKE(request" in plan
