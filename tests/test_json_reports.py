"""JSON reports on the request log equal a direct reading of each JSON document with
Python's own parser, number literals kept as written."""

from __future__ import annotations

import json
import os

import pytest

from loomwork.plans import requests


class Num(str):
    pass


def _load(text):
    if text is None or not text.strip().startswith("{"):
        return None
    try:
        doc = json.loads(text, parse_float=Num, parse_int=Num, object_pairs_hook=lambda p: dict(reversed(p)))
    except ValueError:
        return None
    return doc if isinstance(doc, dict) else None


def _text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return str.__str__(v)
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


@pytest.fixture(scope="module")
def rows(spark, data_dir):
    base = os.path.join(data_dir, "sf0.1")
    return base, spark.read.parquet(os.path.join(base, "api_requests.parquet")).collect()


def test_declared_fields(spark, rows):
    base, src = rows
    want = []
    for r in src:
        doc = _load(r.request)
        resp = doc.get("Response") if doc else None
        resp = resp if isinstance(resp, dict) else {}
        want.append((r.id, r.req_date, r.status, *(_text(resp.get(k)) for k in ("MessageId", "Latitude", "Longitude"))))
    got = [tuple(x) for x in requests.requests_declared_json(spark, base).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_inferred_leaves_hold_literals(spark, rows):
    base, src = rows
    got = requests.requests_inferred_flat(spark, base)
    assert got.columns[-1] == "request_Retry" and "request_Response_longitude" in got.columns
    by_id = {}
    for r in got.select("id", "request_Response_Latitude").collect():
        by_id.setdefault(r.id, set()).add(r.request_Response_Latitude)
    for r in src:
        doc = _load(r.request)
        resp = doc.get("Response") if doc else None
        lat = _text(resp.get("Latitude")) if isinstance(resp, dict) else None
        assert lat in by_id[r.id]


def _outside_strings(text):
    out, in_str, esc = [], False, False
    for ch in text:
        if in_str:
            esc = (not esc) and ch == "\\"
            if ch == '"' and not esc:
                in_str = False
            continue
        if ch == '"':
            in_str = True
        else:
            out.append(ch)
    return "".join(out)


def test_response_member_is_the_member_written_compactly(spark, rows):
    base, src = rows
    want = {}
    for r in src:
        doc = _load(r.request)
        want.setdefault(r.id, set()).add(None if doc is None or "Response" not in doc else repr(doc["Response"]))
    got = requests.requests_response_member(spark, base).collect()
    for r in got:
        expected = want[r.id]
        if r.response is None:
            assert None in expected or "None" in expected
            continue
        doc = _load('{"m":' + r.response + "}") if r.response[:1] in "{[" else None
        value = doc["m"] if doc is not None else r.response
        assert repr(value) in expected or repr(Num(value)) in expected or repr(str(value)) in expected
        if r.response[:1] in "{[":
            assert not any(ch.isspace() for ch in _outside_strings(r.response))


def test_text_after_the_document_is_malformed(spark):
    good = '{"Response":{"MessageId":1.50,"Latitude":"2"}}'
    bad = [good + " {}", good + " junk}", good + "]", good + ",{}", "[" + good + "]", "{", ""]
    df = spark.createDataFrame([(t,) for t in [good, *bad, None]], "request string")
    found = requests.declared_response_fields(df).collect()
    assert tuple(found[0]) == ("1.50", "2", None)
    assert all(tuple(r) == (None, None, None) for r in found[1:])


def test_declared_fields_are_read_without_python(spark, rows):
    plan = requests.requests_declared_json(spark, rows[0])._jdf.queryExecution().toString()
    assert "Python" not in plan and "Pandas" not in plan


def test_inferred_columns_that_differ_by_case_can_be_written(spark, data_dir, tmp_path):
    report = requests.requests_inferred_flat(spark, os.path.join(data_dir, "sf0.01"))
    out = str(tmp_path / "flat")
    report.write.parquet(out)
    found = report.sparkSession.read.parquet(out)
    assert found.columns == report.columns
    assert {"request_Response_Longitude", "request_Response_longitude"} <= set(found.columns)
    assert spark.conf.get("spark.sql.caseSensitive") == "false"
