"""Every report that has an equivalent SQL statement returns exactly the rows DuckDB computes from
the same Parquet tables (sf0.01 sample and the table copy with odd rows)."""

from __future__ import annotations

import importlib
import os

import pytest

from tests.compare import assert_same_bag, duck

MODULES = ["ledger", "staff", "contacts", "holdings", "movies", "requests", "skew", "hospital", "streams"]


def _cases():
    out = []
    for mod_name in MODULES:
        mod = importlib.import_module(f"loomwork.plans.{mod_name}")
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[: -len("_SQL")].lower()
                if callable(getattr(mod, name, None)):
                    out.append((mod_name, name))
    return out


CASES = _cases()


@pytest.fixture(scope="module")
def cons(data_dir):
    return {d: duck(os.path.join(data_dir, d)) for d in ("sf0.01", "odd")}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("mod_name,name", CASES)
def test_report_matches_sql(spark, data_dir, cons, folder, mod_name, name):
    mod = importlib.import_module(f"loomwork.plans.{mod_name}")
    base = os.path.join(data_dir, folder)
    df = getattr(mod, name)(spark, base)
    rows = assert_same_bag(df, cons[folder], getattr(mod, name.upper() + "_SQL"))
    assert rows >= 0


def test_every_sql_case_found():
    assert len(CASES) >= 50
